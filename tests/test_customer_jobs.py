"""Segments, recommendations, survival, saved ensembles and the lasting run table."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.ml import tracking
from quarry.plans import ads, customers, housing, ratings, recommendations, survival
from quarry.session import fresh_dir, work_root


def test_segments_are_compact_and_ordered(spark, sf_dir):
    rows = customers.customer_segments(spark, sf_dir).toPandas()
    assert rows["customer_id"].is_unique and set(rows["segment"]) == {0, 1, 2, 3}
    means = rows.groupby("segment")["revenue"].mean()
    assert list(means) == sorted(means)
    figures = rows[["recency_days", "invoices", "revenue"]] / rows[["recency_days", "invoices", "revenue"]].std()
    own = figures - figures.groupby(rows["segment"]).transform("mean")
    assert (own ** 2).to_numpy().sum() <= 0.7 * ((figures - figures.mean()) ** 2).to_numpy().sum()


def test_importances_are_shares(spark, small_dir):
    rows = housing.housing_feature_importances(spark, small_dir).toPandas()
    assert len(rows) == 16 and (rows["importance"] >= 0).all()
    assert rows.groupby("model")["importance"].sum().tolist() == pytest.approx([1.0, 1.0], abs=1e-9)


def test_every_user_gets_unseen_movies(spark, sf_dir):
    got = recommendations.movie_recommendations(spark, sf_dir).toPandas()
    rows = spark.read.parquet(os.path.join(sf_dir, "movie_ratings.parquet"))
    valid = ratings.latest_ratings(rows.dropna()).where("rating between 0.5 and 5").toPandas()
    seen = rows.dropna(subset=["movie_id"]).select("user_id", "movie_id").distinct().toPandas().groupby("user_id")["movie_id"].agg(set)
    movies = set(valid["movie_id"])
    own = got.groupby("user_id")["movie_id"].agg(list)
    for user in set(valid["user_id"]):
        wanted = min(10, len(movies - seen[user]))
        found = own.get(user, [])
        assert len(found) == len(set(found)) == wanted and not seen[user] & set(found)
    assert got.groupby("user_id")["rank"].max().le(10).all()
    means = valid.groupby("movie_id")["rating"].mean()
    assert means[got["movie_id"]].mean() > valid["rating"].mean()
    errors = spark.table("movie_recommendation_errors").first()
    assert errors["rmse"] < errors["mean_rmse"]


def test_users_may_have_ids_beyond_32_bits(spark, tmp_path):
    # Made-up ratings: even users like even movies.
    rows = [(3_000_000_000 + u, m, 4.5 if u % 2 == m % 2 else 1.5, 1000 + m) for u in range(12) for m in range(14) if (u + m) % 5]
    spark.createDataFrame(rows, ratings.RATING_COLUMNS).write.parquet(str(tmp_path / "movie_ratings.parquet"))
    got = recommendations.movie_recommendations(spark, str(tmp_path), k=2).toPandas()
    assert set(got["user_id"]) == {r[0] for r in rows} and (got.groupby("user_id").size() == 2).all()
    assert not set(zip(got["user_id"], got["movie_id"])) & {r[:2] for r in rows}


@pytest.mark.parametrize("longest", [2048, 30, 3])
def test_recommendations_equal_those_of_all_pairs(spark, monkeypatch, longest):
    # Made-up features; movies 7 and 8 are rated alike, and some users have seen almost all movies.
    draw = np.random.default_rng(1)
    users = draw.normal(size=(60, 4)).astype(np.float32)
    movies = (draw.normal(size=(90, 4)) * draw.uniform(0.2, 2, (90, 1))).astype(np.float32)
    movies[7] = movies[8]
    seen = {(u, int(m)) for u in range(60) for m in draw.choice(90, 87 if u % 9 == 0 else 5, replace=False)}
    ratings_of = (users[:, None].astype(float) * movies[None]).sum(axis=2).astype(np.float32)
    wanted = [(u, rank, m, -rating) for u in range(60) for rank, (rating, m) in
              enumerate(sorted((-float(ratings_of[u, m]), m) for m in range(90) if (u, m) not in seen)[:5], 1)]
    monkeypatch.setattr(recommendations, "LONGEST", longest)
    monkeypatch.setattr(recommendations, "GROUP_ROWS", 16)
    table = lambda rows, name, kind: spark.createDataFrame(list(enumerate(rows.tolist())), f"{name} {kind}, features array<float>")
    work_root(spark)
    got = recommendations.unseen_recommendations(table(users, "user_id", "bigint"), table(movies, "movie_id", "int"),
                                                 spark.createDataFrame(list(seen), "user_id bigint, movie_id int"), 5)
    assert sorted(map(tuple, got.collect())) == wanted


def test_short_movies_are_not_compared(spark, monkeypatch):
    # Made-up features: no user can prefer any of the short movies to the long ones.
    monkeypatch.setattr(recommendations, "LONGEST", 20)
    monkeypatch.setattr(recommendations, "in_groups", lambda *_: pytest.fail("compared with all movies"))
    work_root(spark)
    movies = spark.createDataFrame([(m, [2.0 if m < 20 else 0.5, 0.1]) for m in range(100)], "movie_id int, features array<float>")
    users = spark.createDataFrame([(u, [1.0 + u, 0.2]) for u in range(9)], "user_id bigint, features array<float>")
    got = recommendations.unseen_recommendations(users, movies, spark.createDataFrame([(0, 1)], "user_id bigint, movie_id int"), 3)
    assert got.count() == 27 and got.where("user_id = 0 and movie_id = 1").isEmpty()


def test_survival_model_is_chosen_by_cross_validation(spark, sf_dir):
    path = fresh_dir(spark, "runs")
    rows = survival.passenger_survival_selection(spark, sf_dir, runs_path=path).collect()
    assert [r["model"] for r in rows] == ["LogisticRegression", "RandomForest"] and rows[0]["n_test"] == rows[1]["n_test"]
    assert [r["chosen"] for r in rows] == [r["cv_auc"] == max(x["cv_auc"] for x in rows) for r in rows]
    assert all(r["test_auc"] >= 0.8 and r["accuracy"] >= 0.72 for r in rows)
    assert tracking.read_runs(spark, path).count() == 2
    assert {r["column_name"]: r["nulls"] for r in spark.table("passenger_profile").collect()}["age"] > 0


def test_run_table_keeps_earlier_runs(spark, small_dir):
    path = fresh_dir(spark, "runs")
    first = ads.run_table_search(spark, small_dir, runs_path=path).toPandas()
    log = {r[0] for r in spark.read.parquet(os.path.join(small_dir, "run_log.parquet")).select("run_id").distinct().collect()}
    new = first[~first["run_id"].isin(log)]
    assert sorted(new["run_name"]) == ["baseline_lr", "rf_default"] and (new["status"] == "FINISHED").all()
    second = ads.run_table_search(spark, small_dir, runs_path=path).toPandas()
    assert second["run_id"].is_unique and set(first["run_id"]) < set(second["run_id"]) and len(second) == len(first) + 2


def test_chosen_ensemble_scores_all_responses(spark, small_dir, monkeypatch):
    monkeypatch.setattr(ads, "FOREST_GRID", [("numTrees", [5]), ("maxDepth", [3])])
    monkeypatch.setattr(ads, "BOOSTED_GRID", [("maxDepth", [2]), ("maxIter", [3])])
    rows = ads.tuned_ensemble_scoring(spark, small_dir)
    assert rows.count() == ads.prepared(spark, small_dir).count() and rows.select("family").distinct().count() == 1
    assert rows.where(~F.col("probability").between(0, 1) | ((F.col("probability") > 0.5) != (F.col("prediction") == 1))).isEmpty()
