"""Named jobs over the analytics tables.

Each job is a function ``job(spark, data_dir, ...)`` that reads the
tables it needs from ``data_dir`` (a folder of ``<table>.parquet``) and
returns a DataFrame.  Jobs whose result SQL can state exactly carry that
SQL as a module constant named for what it computes; the tests run it in
DuckDB over the same files and compare.

* ``retail``     - invoice lines: totals by country, shares, revenue, ingest
* ``ratings``    - movie ratings: counts, months, histograms, samples, checks
* ``people``     - person records and the given-name register
* ``passengers`` - passenger list: filters, groups, profiles, lookup join
* ``ads``        - advert responses: splits, features, rules, classifiers
* ``housing``    - block groups: scaling, rule errors, regressors
* ``runs``       - training run records and model versions
* ``tables``     - catalog registration and format round trips
"""
