"""Properties over generated inputs, and the recorded design decisions."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.running import count_up_to
from quarry.operators import explore
from quarry.plans import ads

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)),
                  min_size=1, max_size=40)


@SETTINGS
@given(xs=values, bins=st.integers(1, 12))
def test_histogram_counts_every_non_null_value_once(spark, xs, bins):
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    rows = explore.histogram(df, "v", bins).collect()
    assert len(rows) == bins
    assert sum(r["count"] for r in rows) == sum(x is not None for x in xs)


@SETTINGS
@given(vals=st.lists(st.integers(-50, 1000), min_size=1, max_size=30),
       threshold=st.sampled_from([0.01, 0.05, 0.2]))
def test_merging_small_groups_keeps_the_positive_total(spark, vals, threshold):
    df = spark.createDataFrame([(f"g{i}", v) for i, v in enumerate(vals)], "k string, v bigint")
    out = explore.collapse_small(df, "k", "v", threshold).collect()
    total = sum(vals)
    big = [v for v in vals if not v < threshold * total]
    small = sum(v for v in vals if v < threshold * total)
    assert sorted(r["v"] for r in out) == sorted(big + ([small] if small > 0 else []))


def test_scaling_divides_by_training_deviation_without_centring(spark, sf_dir):
    report = ads.logistic_baseline_report(spark, sf_dir)
    scaler = report["model"].stages[-2]
    assert scaler.getOrDefault("withMean") is False
    train, _ = ads.split(ads.prepared(spark, sf_dir))
    pdf = train.select("age", "estimated_salary").toPandas()
    want = pdf.std(ddof=1).to_numpy()
    assert np.allclose(scaler.std.toArray()[:2], want, rtol=1e-9)
    whole = ads.prepared(spark, sf_dir).select("age", "estimated_salary").toPandas()
    assert not np.allclose(scaler.std.toArray()[:2], whole.std(ddof=1).to_numpy(), rtol=1e-9)


def test_fitted_features_are_not_centred(spark, sf_dir):
    feats = ads.ads_feature_fit(spark, sf_dir).select(F.col("features")[0].alias("age"))
    assert feats.agg(F.min("age")).first()[0] > 0


def test_count_up_to_matches_a_full_comparison(spark):
    arrays = [[], [1.0], [1.0, 1.0, 2.0], [float(i // 2) for i in range(40)]]
    rows = [(a, v) for a in arrays for v in (None, -1.0, 0.0, 1.0, 1.5, 7.0, 19.0, 99.0)]
    df = spark.createDataFrame(rows, "a array<double>, v double")
    for r in df.select("a", "v", count_up_to("a", F.col("v"), 40).alias("n")).collect():
        assert r["n"] == (0 if r["v"] is None else sum(x <= r["v"] for x in r["a"]))
