"""Writes, tables and merges: repeatable, idempotent and complete."""

import os

from pyspark.sql import functions as F

from quarry.plans import passengers, people, ratings, retail, tables


def _rows(df):
    return sorted(map(str, df.collect()))


def test_ratings_table_can_be_registered_twice(spark, sf_dir):
    first = ratings.ratings_table_register(spark, sf_dir, name="ratings_twice").count()
    again = ratings.ratings_table_register(spark, sf_dir, name="ratings_twice")
    assert again.count() == first == ratings._ratings(spark, sf_dir).count()
    assert [t.name for t in spark.catalog.listTables()].count("ratings_twice") == 1
    assert os.path.exists(os.path.join(sf_dir, "movie_ratings.parquet"))


def test_code_table_created_again_without_error(spark, sf_dir):
    a = _rows(tables.country_codes_table(spark, sf_dir, name="codes_twice"))
    b = _rows(tables.country_codes_table(spark, sf_dir, name="codes_twice"))
    assert a == b and len(a) == 40


def test_people_table_row_count(spark, sf_dir):
    n = people.people_table_row_count(spark, sf_dir, name="people_twice").first()[0]
    assert n == people._people(spark, sf_dir).count()
    assert people.people_table_row_count(spark, sf_dir, name="people_twice").first()[0] == n


def test_parquet_conversion_overwrites(spark, sf_dir, tmp_path):
    out = str(tmp_path / "p")
    first = _rows(passengers.passengers_parquet_conversion(spark, sf_dir, out))
    second = _rows(passengers.passengers_parquet_conversion(spark, sf_dir, out))
    assert first == second
    assert len(spark.read.parquet(out).columns) == 12


def test_typed_ingest_splits_every_line(spark, odd_dir, tmp_path):
    valid = retail.retail_typed_ingest(spark, odd_dir, str(tmp_path / "ingest"),
                                       "valid_t", "bad_t")
    bad = spark.table("bad_t")
    total = retail._lines(spark, odd_dir).count()
    assert valid.count() + bad.count() == total
    assert bad.where(F.col("reason") != "bad_date").count() == 0
    assert set(bad.columns) >= {"invoice_date", "reason"}


def test_partitioned_write_replaces_only_rewritten_months(spark, sf_dir, tmp_path):
    out = str(tmp_path / "by_month")
    full = retail.retail_partitioned_write(spark, sf_dir, out)
    n = full.count()
    one_month = full.where((F.col("invoice_year") == 2020) & (F.col("invoice_month") == 3))
    k = one_month.count()
    lines = retail._lines(spark, sf_dir)
    keep = lines.join(one_month.select(*lines.columns).limit(1), lines.columns, "left_semi")
    retail.write_partitioned_by_month(keep.limit(1), out)
    after = spark.read.parquet(out)
    assert after.count() == n - k + 1
    assert after.where(F.col("invoice_year").isNull()).count() == \
        full.where(F.col("invoice_year").isNull()).count()


def test_latest_ratings_shuffle_rows_once(spark):
    # Made-up ratings: equal times, repeated rows, and users, movies, ratings and times that are missing.
    rows = [(1, 1, 3.0, 5), (1, 1, 4.0, 5), (1, 1, 5.0, 4), (1, 1, 4.0, 5), (2, 1, None, 9), (2, 1, 2.0, 8),
            (3, 1, None, 7), (3, 1, 1.0, 7), (4, 1, 5.0, None), (4, 1, 1.0, 2), (5, 1, 5.0, None), (None, None, 1.0, 1), (None, None, 2.0, 1)]
    latest = ratings.latest_ratings(spark.createDataFrame(rows, ratings.RATING_COLUMNS))
    assert latest._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {tuple(r) for r in latest.collect()} == {
        (1, 1, 4.0, 5), (2, 1, None, 9), (3, 1, 1.0, 7), (4, 1, 1.0, 2), (5, 1, None, None), (None, None, 2.0, 1)}


def test_upsert_extends_an_existing_table(spark, small_dir, odd_dir, tmp_path):
    path = str(tmp_path / "current")
    ratings.ratings_latest_upsert(spark, small_dir, batches=1, path=path)
    both = ratings.ratings_latest_upsert(spark, odd_dir, batches=2, path=path)
    want = ratings.latest_ratings(ratings._ratings(spark, small_dir).union(ratings._ratings(spark, odd_dir)).dropna())
    assert _rows(both) == _rows(want.select(*both.columns))


def test_table_schemas_list_every_column_in_order(spark, sf_dir):
    rows = tables.table_schemas(spark, sf_dir).collect()
    got = {}
    for r in rows:
        got.setdefault(r["table_name"], []).append((r["position"], r["column_name"], r["data_type"]))
    assert set(got) == set(tables.ANALYTICS_TABLES)
    for name, cols in got.items():
        schema = spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet")).schema
        assert cols == [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    run_log = dict((c, t) for _, c, t in got["run_log"])
    assert run_log["params"] == "array<struct<key:string,value:string>>"
    assert run_log["start_time"] == "timestamp" and dict(
        (c, t) for _, c, t in got["movie_ratings"])["rating"] == "float"
