"""quarry: a Spark-native analytics library for tabular data.

It takes tables from raw CSV and Parquet files to scored predictions:
loading and registering tables, profiling and exploring them with
DataFrames and SQL, building feature pipelines, training, tuning and
comparing MLlib models, and keeping run records and versioned models.

Subpackages:

* ``quarry.sources``   - file readers and writers, catalog tables and views
* ``quarry.functions`` - scalar column expressions (money, dates, hashing)
* ``quarry.operators`` - DataFrame operators: relational, exploration,
  sampling, deduplication, running totals
* ``quarry.ml``        - features, models, exact metrics, tuning, run records
* ``quarry.plans``     - the named jobs over the analytics tables
* ``quarry.streaming`` - incremental versions of two aggregations

``python -m quarry <job> <data_dir>`` runs one job from the command line.
"""

__version__ = "0.1.0"
