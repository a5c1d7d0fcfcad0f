"""Operators on small rows built here, including NULLs and ties."""

import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.ml import features as fx
from quarry.ml import metrics as mx
from quarry.operators import explore, relational
from quarry.operators.dedup import keep_preferred
from quarry.operators.running import running_totals


def test_histogram_bins_keep_empty_and_put_max_last(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,), (None,)], "v double")
    rows = explore.histogram(df, "v", 5).collect()
    assert [r["count"] for r in rows] == [2, 0, 0, 0, 1]
    assert rows[0]["lower"] == 0.0 and rows[-1]["upper"] == 10.0


def test_histogram_all_equal_values_fall_in_first_bin(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = explore.histogram(df, "v", 10).collect()
    assert rows[0]["count"] == 2 and sum(r["count"] for r in rows) == 2


def test_collapse_small_merges_strictly_below_threshold(spark):
    df = spark.createDataFrame([("a", 980), ("b", 10), ("c", 6), ("d", 4)], "k string, v bigint")
    out = {r["k"]: r["v"] for r in explore.collapse_small(df, "k", "v", 0.01).collect()}
    assert out == {"a": 980, "b": 10, "Others": 10}


def test_collapse_small_drops_non_positive_others(spark):
    df = spark.createDataFrame([("a", 100), ("b", -5)], "k string, v bigint")
    out = {r["k"]: r["v"] for r in explore.collapse_small(df, "k", "v", 0.01).collect()}
    assert out == {"a": 100}


def test_common_values_ignore_null_and_repeats(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "x string")
    right = spark.createDataFrame([("a",), ("c",), (None,)], "y string")
    assert [r[0] for r in relational.common_values(left, "x", right, "y").collect()] == ["a"]


def test_describe_counts_non_null_values(spark):
    df = spark.createDataFrame([(10,), (30,), (None,)], "v int")
    r = explore.describe_columns(df, ["v"]).first()
    assert (r["count"], r["mean"], r["min"], r["max"]) == (2, 20.0, 10.0, 30.0)
    assert r["stddev"] == pytest.approx(math.sqrt(200))


def test_exact_quartiles_match_brute_force(spark):
    rnd = random.Random(7)
    values = [rnd.choice([None, *range(20)]) for _ in range(301)]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = explore.exact_quantiles(df, ["v"]).first()
    xs = sorted(v for v in values if v is not None)
    for name, q in explore.QUARTILES:
        want = next(x for i, x in enumerate(xs) if i + 1 >= q * len(xs))
        assert got[name] == want


def test_running_totals_match_cumulative_sums(spark):
    rnd = random.Random(3)
    rows = [(g, float(k), rnd.randint(-5, 9)) for g in ("x", "y") for k in rnd.sample(range(1000), 150)]
    df = spark.createDataFrame(rows, "g string, k double, n int")
    got = {(r["g"], r["k"]): (r["cum_n"], r["total_n"])
           for r in running_totals(df, "k", ["n"], group_cols=["g"], ranges=8).collect()}
    for g in ("x", "y"):
        part = sorted((k, n) for gg, k, n in rows if gg == g)
        total, acc = sum(n for _, n in part), 0
        for k, n in part:
            acc += n
            assert got[(g, k)] == (acc, total)


def test_keep_preferred_reduces_a_hot_key(spark):
    rows = [(1, i % 7, i) for i in range(5000)] + [(2, 3, 1)]
    df = spark.createDataFrame(rows, "key int, t int, v int").repartition(8)
    out = {r["key"]: (r["t"], r["v"]) for r in
           keep_preferred(df, ["key"], [F.col("t"), F.col("v")]).collect()}
    assert out == {1: (6, 4997), 2: (3, 1)}


def test_roc_area_counts_ties_half(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, s double")
    assert mx.area_under_roc(df, "y", "s").first()[0] == pytest.approx(0.875)


def test_roc_area_null_when_a_class_is_missing(spark):
    df = spark.createDataFrame([(1, 0.1), (1, 0.5)], "y int, s double")
    assert mx.area_under_roc(df, "y", "s").first()[0] is None


def test_regression_errors_can_give_negative_r2(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 2.0), (3.0, 1.0)], "y double, p double")
    r = mx.regression_errors(df, "y", "p").first()
    assert r["rmse"] == pytest.approx(math.sqrt(8 / 3))
    assert r["mae"] == pytest.approx(4 / 3)
    assert r["r2"] == pytest.approx(-3.0)


def test_indexer_orders_by_count_then_text_and_keeps_a_slot(spark):
    train = spark.createDataFrame([(c,) for c in "bbaazzz"], "g string")
    stages = [fx.category_indexer("g", "idx"), fx.one_hot("idx", "ohe")]
    from pyspark.ml import Pipeline
    model = Pipeline(stages=stages).fit(train)
    probe = spark.createDataFrame([("z",), ("a",), ("b",), ("q",), (None,)], "g string")
    rows = model.transform(probe).select("g", "idx", fx.as_array("ohe").alias("o")).collect()
    got = {r["g"]: (r["idx"], r["o"]) for r in rows}
    assert got["z"] == (0.0, [1.0, 0.0, 0.0])
    assert got["a"] == (1.0, [0.0, 1.0, 0.0])
    assert got["b"] == (2.0, [0.0, 0.0, 1.0])
    assert got["q"] == (3.0, [0.0, 0.0, 0.0]) and got[None] == (3.0, [0.0, 0.0, 0.0])


def test_constant_column_scales_to_zero_and_half(spark):
    df = spark.createDataFrame([(1, 5.0, 1.0), (2, 5.0, 3.0)], "id int, c double, v double")
    std = {r["id"]: r["features"] for r in fx.std_scaled(df, ["c", "v"], ["id"]).collect()}
    mm = {r["id"]: r["features"] for r in fx.min_max_scaled(df, ["c", "v"], "id").collect()}
    assert std[1][0] == 0.0 and mm[1][0] == 0.5 and mm[2][1] == 1.0


def test_typed_csv_read_turns_bad_fields_into_null(spark, tmp_path):
    from quarry.sources.files import read_csv_typed
    path = tmp_path / "lines.csv"
    # A made-up line with an invoice number containing a letter.
    path.write_text("invoice,ts,qty\nK9,1/2/2020 3:04,-2\n")
    row = read_csv_typed(spark, str(path), "invoice int, ts timestamp, qty int").first()
    assert (row["invoice"], row["ts"], row["qty"]) == (None, None, -2)


def test_class_weights_sum_to_n_over_c(spark):
    df = spark.createDataFrame([(i, int(i < 3)) for i in range(10)], "id int, y int")
    rows = fx.class_weights(df, "y").collect()
    per_class = {}
    for r in rows:
        per_class[r["y"]] = per_class.get(r["y"], 0) + r["weight"]
    assert per_class[0] == pytest.approx(5.0) and per_class[1] == pytest.approx(5.0)


def test_binary_summary_equals_separate_metrics(spark):
    df = spark.createDataFrame([(0, 0.1, 0.0), (0, 0.5, 1.0), (1, 0.5, 1.0), (1, 0.9, 1.0)],
                               "y int, s double, p double")
    row = mx.binary_summary(df, "y", "s", "p").first()
    assert row["auc_roc"] == pytest.approx(0.875)
    assert row["auc_pr"] == pytest.approx(mx.area_under_pr(df, "y", "s").first()[0])
    assert row["accuracy"] == pytest.approx(0.75) and row["n"] == 4


def test_grouped_summary_equals_per_group_metrics(spark):
    rows = [("a", 0, 0.1, 0.0), ("a", 1, 0.9, 1.0), ("a", 0, 0.6, 1.0),
            ("b", 0, 0.1, 0.0), ("b", 0, 0.5, 1.0), ("b", 1, 0.5, 1.0), ("b", 1, 0.9, 1.0)]
    df = spark.createDataFrame(rows, "g string, y int, s double, p double")
    got = {r["g"]: r for r in mx.binary_summary(df, "y", "s", "p", ["g"]).collect()}
    for g in ("a", "b"):
        one = mx.binary_summary(df.where(F.col("g") == g), "y", "s", "p").first()
        assert got[g]["auc_roc"] == pytest.approx(one["auc_roc"])
        assert got[g]["auc_pr"] == pytest.approx(one["auc_pr"])
        assert got[g]["accuracy"] == pytest.approx(one["accuracy"]) and got[g]["n"] == one["n"]
    assert got["b"]["auc_roc"] == pytest.approx(0.875)


def test_text_summary(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), (None, 3), ("b", 4)], "t string, n int")
    row = explore.summarize_text_columns(df).first()
    assert (row["column_name"], row["count"], row["distinct"], row["min"], row["max"]) == \
        ("t", 3, 2, "a", "b")


def test_class_weights_count_null_as_a_class(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(9)] + [(9, None)], "id int, y int")
    got = {r["id"]: r["weight"] for r in fx.class_weights(df, "y").collect()}
    assert got[0] == pytest.approx(10 / (4 * 3)) and got[9] == pytest.approx(10 / 4)
