"""Stored column summaries: exact figures, quartiles within their rank error, no rereading."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import summaries as sm
from quarry.streaming import profiles


def check_column(row, values):
    """Exact figures and the quartiles' rank error against all values of a column."""
    kept = [v for v in values if v is not None]
    assert row["count"] == len(kept)
    if not kept:
        assert all(v is None for v in row[3:])
    elif isinstance(kept[0], str):
        assert (row["min_text"], row["max_text"], row["mean"], row["median"]) == (min(kept), max(kept), None, None)
    else:
        x = np.sort(np.array(kept, float))
        assert (row["min"], row["max"], row["min_text"]) == (x[0], x[-1], None)
        assert row["mean"] == pytest.approx(x.mean()) and row["stddev"] == (pytest.approx(x.std(ddof=1)) if len(x) > 1 else None)
        for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            first, last = np.searchsorted(x, row[name], "left") + 1, np.searchsorted(x, row[name], "right")
            aim = np.ceil(q * len(x))
            assert last >= first and first - 0.01 * len(x) <= aim <= last + 0.01 * len(x)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_profile_of_both_large_tables(spark, name):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = profiles.large_tables_profile(spark, data_dir).collect()
    assert len(rows) == 12
    for table in profiles.LARGE_TABLES:
        data = spark.read.parquet(f"{data_dir}/{table}.parquet")
        columns = dict(zip(data.columns, zip(*data.collect())))
        for row in (r for r in rows if r["table_name"] == table):
            check_column(row, columns[row["column_name"]])


def test_parts_merge_to_the_state_of_all_rows(spark):
    df = spark.range(30_000).select((F.rand(1) * 1000 + 1e6).alias("x"), F.when(F.col("id") == 7, 5).alias("rare"),
                                    F.lit(None).cast("int").alias("none"), F.concat(F.lit("t"), "id").alias("odd.name"))
    df = df.withColumn("part", F.expr("int(x) % 9"))
    states = [sm.summary_state(df.where(F.col("part") == n).drop("part"), "t") for n in range(10)]
    union = states[0]
    for state in states[1:]:
        union = union.union(state)
    for row in sm.summary_report(sm.merge_states(union)).collect():
        check_column(row, [r[0] for r in df.select(F.col(f"`{row['column_name']}`")).collect()])


def test_only_new_files_are_read(spark, tmp_path):
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    run = lambda: profiles.update_profile(spark, source, spark.range(0).schema, "t", f"{work}/progress", f"{work}/summary", files_per_batch=1)
    report = lambda: sm.summary_report(profiles.read_snapshot(spark, f"{work}/summary", sm.STATE)).first()
    spark.range(0, 100, numPartitions=2).write.parquet(source)
    run()
    assert (report()["count"], report()["max"]) == (100, 99)
    for old in (tmp_path / "in").glob("*.parquet"):
        old.write_bytes(b"no longer readable")  # made unreadable to show that no run opens it again
    spark.range(100, 150, numPartitions=1).write.mode("append").parquet(source)
    new = [f for f in (tmp_path / "in").glob("*.parquet") if f.read_bytes()[:4] == b"PAR1"]
    assert len(new) == 1
    run()
    run()
    assert (report()["count"], report()["max"], report()["mean"]) == (150, 149, 74.5)
