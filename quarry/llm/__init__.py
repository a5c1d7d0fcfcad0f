"""Preparing text corpora for language-model training.

Each module holds one operator on a DataFrame of documents or web pages and,
beside it, a job that applies the operator to a folder of tables and returns
one row of results per document or page.  Nothing else in the library imports
this package.
"""
