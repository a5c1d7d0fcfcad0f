"""Splits and samples: exact sizes, reproducibility, error laws."""

import math

from pyspark.sql import functions as F

from quarry.operators.sampling import sample_exact, train_test_split, undersample_majority
from quarry.plans import ads, ratings


def _multiset(rows):
    out = {}
    for r in rows:
        out[tuple(r)] = out.get(tuple(r), 0) + 1
    return out


def test_exact_sample_sizes_on_small_tables(spark):
    t199 = spark.range(199).withColumn("v", F.lit(1))
    t99 = spark.range(99).withColumn("v", F.lit(1))
    assert sample_exact(t199, fraction=0.01).count() == 1
    assert sample_exact(t99, fraction=0.01).count() == 0
    assert sample_exact(t199, n=57).count() == 57


def test_exact_sample_with_many_copies_of_one_row(spark):
    # A group of identical rows holding most of the table.
    df = spark.range(3000).select(F.when(F.col("id") < 2000, 0).otherwise(F.col("id")).alias("v"))
    ident = df.withColumn("_i", F.monotonically_increasing_id())
    got = sample_exact(ident, n=300, identity=["_i"]).collect()
    assert len(got) == 300
    copies = sum(1 for r in got if r["v"] == 0)
    assert abs(copies - 200) <= 4 * math.sqrt(300 * 2 / 9) + 3


def test_ratings_sample_is_exact_reproducible_and_unbiased(spark, sf_dir):
    table = ratings._ratings(spark, sf_dir)
    n_rows = table.count()
    first = ratings.ratings_one_percent_sample(spark, sf_dir).collect()
    second = ratings.ratings_one_percent_sample(spark, sf_dir).collect()
    assert len(first) == n_rows // 100
    assert _multiset(first) == _multiset(second)
    whole = _multiset(table.collect())
    assert all(whole.get(k, 0) >= c for k, c in _multiset(first).items())
    m = len(first)
    p = table.where(F.col("movie_id") == 2).count() / n_rows
    share = sum(1 for r in first if r["movie_id"] == 2) / m
    assert abs(share - p) <= 0.005 + 4 * math.sqrt(p * (1 - p) / m)


def test_sample_histogram_counts_sum_to_sampled_ratings(spark, sf_dir):
    hist = ratings.rating_sample_histogram(spark, sf_dir).collect()
    sample = ratings.ratings_one_percent_sample(spark, sf_dir)
    assert len(hist) == 10
    assert sum(r["count"] for r in hist) == sample.where(F.col("rating").isNotNull()).count()


def test_split_is_disjoint_complete_and_layout_free(spark, sf_dir):
    one = {r["user_id"]: r["split"] for r in ads.ads_train_test_split(spark, sf_dir).collect()}
    table = ads._ads(spark, sf_dir).repartition(7, "gender")
    train, test = train_test_split(table, "user_id", 0.8, 42)
    a = {r["user_id"] for r in train.collect()}
    b = {r["user_id"] for r in test.collect()}
    assert not (a & b) and len(a | b) == len(one)
    assert a == {k for k, v in one.items() if v == "train"}
    n = len(one)
    assert abs(len(a) / n - 0.8) <= 0.005 + 4 * math.sqrt(0.16 / n)


def test_undersampling_keeps_minority_and_balances(spark, sf_dir):
    table = ads._ads(spark, sf_dir).select("user_id", "purchased")
    counts = dict(table.groupBy("purchased").count().collect())
    minority = min(counts, key=counts.get)
    out = undersample_majority(table, "purchased", "user_id").collect()
    assert len({r["user_id"] for r in out}) == len(out)
    kept_min = sum(1 for r in out if r["purchased"] == minority)
    kept_maj = len(out) - kept_min
    n_min = counts[minority]
    assert kept_min == n_min
    assert abs(kept_maj - n_min) <= 4 * math.sqrt(n_min) + 0.01 * n_min


def test_approximate_quartiles_within_rank_error(spark, sf_dir):
    got = ratings.rating_quartiles_approx(spark, sf_dir).first()
    values = sorted(r[0] for r in ratings._ratings(spark, sf_dir, "rating")
                    .where(F.col("rating").isNotNull()).collect())
    n = len(values)
    for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        v = got[name]
        first = values.index(v) + 1
        last = n - values[::-1].index(v)
        target = math.ceil(q * n)
        assert first - 0.01 * n <= target <= last + 0.01 * n
    assert got["q1"] <= got["median"] <= got["q3"]


def test_preview_has_five_input_rows(spark, sf_dir):
    rows = ratings.ratings_preview(spark, sf_dir).collect()
    assert len(rows) == 5
    whole = _multiset(ratings._ratings(spark, sf_dir).collect())
    assert all(whole.get(k, 0) >= c for k, c in _multiset(rows).items())


def test_oversampling_repeats_minority_rows(spark):
    from quarry.operators.sampling import oversample_minority
    df = spark.createDataFrame([(i, int(i < 30)) for i in range(130)], "id int, y int")
    out = oversample_minority(df, "y", "id").collect()
    ones = [r["id"] for r in out if r["y"] == 1]
    zeros = [r["id"] for r in out if r["y"] == 0]
    assert len(zeros) == 100 and set(ones) == set(range(30))
    assert all(3 <= ones.count(i) <= 4 for i in range(30))
    assert abs(len(ones) - 100) <= 4 * math.sqrt(30) + 1


def test_boundary_refinement_matches_brute_force(spark, monkeypatch):
    from quarry.operators import sampling
    # Coarse bands (4, then 32, then 256 per range) force every refinement level.
    monkeypatch.setattr(sampling, "BOUNDARY_ROWS", 3)
    monkeypatch.setattr(sampling, "_SHIFTS", (62, 59, 56, 0))
    df = spark.range(5000).select((F.col("id") % 7).alias("v"), F.col("id").alias("i"))
    got = sorted(r["i"] for r in sampling.sample_exact(df, n=777, seed=5, identity=["i"]).collect())
    keyed = df.withColumn("_h", F.xxhash64(F.lit(5), F.col("i")))
    want = sorted(r["i"] for r in keyed.orderBy("_h").limit(777).collect())
    assert got == want
