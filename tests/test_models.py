"""Model jobs: the laws their results must satisfy on the analytics tables."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from quarry.ml import metrics as mx
from quarry.ml import models as mdl
from quarry.ml import tuning
from quarry.plans import ads, housing


def test_logistic_baseline(spark, sf_dir):
    report = ads.logistic_baseline_report(spark, sf_dir)
    row = report["summary"].first()
    kept = ads.prepared(spark, sf_dir).count()
    assert row["n_train"] + row["n_test"] == kept
    assert row["auc_roc"] >= 0.80 and row["accuracy"] >= 0.75
    assert 0.0 <= row["auc_pr"] <= 1.0
    assert sum(r["count"] for r in report["confusion"].collect()) == row["n_test"]


def test_exact_auc_matches_mllib_without_binning(spark, sf_dir):
    model = ads.logistic_baseline_report(spark, sf_dir)["model"]
    _, test = ads.split(ads.prepared(spark, sf_dir))
    scored = model.transform(test)
    ours = mx.area_under_roc(scored, "label", mx.positive_probability()).first()[0]
    ours_pr = mx.area_under_pr(scored, "label", mx.positive_probability()).first()[0]
    ev = BinaryClassificationEvaluator(labelCol="label", numBins=0)
    assert ours == pytest.approx(ev.evaluate(scored), abs=1e-12)
    assert ours_pr == pytest.approx(
        ev.setMetricName("areaUnderPR").evaluate(scored), abs=1e-12)


def test_forest_and_boosted_beat_floors(spark, sf_dir):
    rows = {r["model"]: r for r in ads.ads_forest_boosted_comparison(spark, sf_dir).collect()}
    assert set(rows) == {"RandomForest", "GBT"}
    for r in rows.values():
        assert r["auc_roc"] >= 0.85 and r["accuracy"] >= 0.80


def test_decision_trees_are_bounded(spark, sf_dir):
    for r in ads.ads_decision_tree(spark, sf_dir).collect():
        assert r["depth"] <= 5 and r["num_nodes"] <= 63 and r["num_nodes"] % 2 == 1
        assert r["auc_roc"] >= 0.80


def test_importances_sum_to_one(spark, sf_dir):
    rows = {r["feature"]: r["importance"]
            for r in ads.forest_feature_importances(spark, sf_dir).collect()}
    assert all(v >= 0 for v in rows.values())
    assert sum(rows.values()) == pytest.approx(1.0, abs=1e-9)
    assert rows["age"] + rows["estimated_salary"] > 0.5
    assert all(k in ("age", "estimated_salary") or k.startswith("gender_") for k in rows)


def test_regressors(spark, sf_dir):
    rows = housing.housing_regressor_comparison(spark, sf_dir).collect()
    assert {r["model"] for r in rows} == {"LinearRegression", "RandomForest", "GBT"}
    for r in rows:
        assert r["rmse"] >= r["mae"] >= 0 and r["r2"] >= 0.55


def test_saved_model_scores_equal_in_memory(spark, sf_dir, tmp_path):
    from pyspark.ml import Pipeline
    loaded = ads.model_save_load_scoring(spark, sf_dir, root=str(tmp_path), version=3)
    assert (tmp_path / "ads_purchase_v3").exists()
    data = ads.prepared(spark, sf_dir)
    model = Pipeline(stages=ads.feature_stages() + [mdl.logistic("label")]).fit(data)
    mem = {r["user_id"]: r["p"] for r in
           model.transform(data).select("user_id", mx.positive_probability().alias("p")).collect()}
    got = loaded.collect()
    assert len(got) == len(mem)
    assert all(mem[r["user_id"]] == r["probability"] for r in got)
    assert all(r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0) for r in got)
    joined = loaded.join(data.select("user_id", "label"), "user_id")
    assert mx.area_under_roc(joined, "label", "probability").first()[0] >= 0.80


def test_logistic_tuning_picks_best_cv_score(spark, sf_dir):
    rows = ads.ads_logistic_tuning(spark, sf_dir).collect()
    assert len(rows) == 4
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1
    assert best[0]["cv_auc"] == max(r["cv_auc"] for r in rows)
    assert best[0]["test_auc"] >= 0.80
    assert all(r["test_auc"] is None for r in rows if not r["is_best"])


def test_recorded_run_appends_next_version(spark, sf_dir):
    from quarry.plans import runs
    record = ads.recorded_training_run(spark, sf_dir, model_name="ads_purchase_lr").first()
    assert len(record["run_id"]) == 32 and int(record["run_id"], 16) >= 0
    assert record["status"] == "FINISHED" and record["start_time"] < record["end_time"]
    metrics = {m["key"]: m for m in record["metrics"]}
    assert set(metrics) == {"test_auc", "accuracy"} and all(m["step"] == 0 for m in metrics.values())
    params = {p["key"]: p["value"] for p in record["params"]}
    assert params["model"] == "LogisticRegression"
    earlier = (runs._runs(spark, sf_dir).where(F.col("model_name") == "ads_purchase_lr")
               .agg(F.max("model_version")).first()[0])
    assert record["model_version"] == (earlier or 0) + 1
    assert record["model_path"].endswith(f"/ads_purchase_lr_v{record['model_version']}")


def test_linear_coefficients_match_least_squares(spark, sf_dir):
    import numpy as np
    from quarry.functions.scalar import unit_hash
    rows = {r["feature"]: r["coefficient"]
            for r in housing.housing_linear_coefficients(spark, sf_dir).collect()}
    assert set(rows) == set(housing.FEATURES) | {"intercept"}
    train = (housing._housing(spark, sf_dir)
             .where(unit_hash("42", F.col("block_id")) < 0.8).toPandas())
    x = train[housing.FEATURES].to_numpy()
    x = x / x.std(axis=0, ddof=1)
    design = np.column_stack([x, np.ones(len(x))])
    beta, *_ = np.linalg.lstsq(design, train["price"].to_numpy(), rcond=None)
    got = np.array([rows[c] for c in housing.FEATURES] + [rows["intercept"]])
    assert np.allclose(got, beta, rtol=1e-6, atol=1e-8)


def test_tracked_baseline_and_tuned_runs(spark, sf_dir):
    rows = {r["run_name"]: r for r in ads.tracked_baseline_vs_tuned(spark, sf_dir).collect()}
    assert set(rows) == {"baseline_lr", "tuned_lr"}
    assert rows["baseline_lr"]["reg_param"] == 0.0 and rows["baseline_lr"]["elastic_net"] is None
    assert rows["tuned_lr"]["reg_param"] in (0.01, 0.1)
    assert rows["tuned_lr"]["elastic_net"] in (0.0, 0.5)
    assert all(r["model"] == "LogisticRegression" and 0.8 <= r["test_auc"] <= 1.0
               for r in rows.values())


def test_first_rounds_score_like_fits_of_their_own(spark, small_dir):
    train, _ = ads.split(ads.prepared(spark, small_dir))
    train, estimator = train.persist(), mdl.boosted_classifier(ads.LABEL)
    shared = tuning.cross_validate_boosted(train, ads.feature_stages(), estimator, [2, 3], [2, 5])
    single = tuning.cross_validate(train, ads.feature_stages(), estimator, [("maxDepth", [2, 3]), ("maxIter", [2, 5])])
    train.unpersist()
    assert shared.points == [{**p, "cv_metric": pytest.approx(p["cv_metric"], abs=1e-12)} for p in single.points]
    assert shared.best_index == single.best_index
    assert shared.best_model.stages[-1].toDebugString.split("\n", 1)[1] == single.best_model.stages[-1].toDebugString.split("\n", 1)[1]


@pytest.mark.parametrize("job,first,second", [("ads_forest_tuning", "num_trees", "max_depth"), ("ads_boosted_tuning", "max_depth", "max_iter")])
def test_ensemble_grids_have_one_winner(spark, small_dir, job, first, second):
    rows = getattr(ads, job)(spark, small_dir).collect()
    points = [(r[first], r[second]) for r in rows]
    assert len(set(points)) == 4 and points == sorted(points)
    top = max(r["cv_auc"] for r in rows)
    # Of equally good points the first in grid order wins.
    assert [r["is_best"] for r in rows].index(True) == [r["cv_auc"] for r in rows].index(top)
    assert [r["is_best"] for r in rows].count(True) == 1
    assert all((r["test_auc"] is not None) == r["is_best"] for r in rows)


def test_better_family_is_chosen_by_its_cv_score(spark, small_dir, monkeypatch):
    monkeypatch.setattr(ads, "FOREST_GRID", [("numTrees", [3]), ("maxDepth", [2, 3])])
    monkeypatch.setattr(ads, "BOOSTED_GRID", [("maxDepth", [2]), ("maxIter", [2, 3])])
    rows = {r["family"]: r for r in ads.ensemble_tuning_selection(spark, small_dir).collect()}
    forest, boosted = rows["RandomForest"], rows["GBT"]
    assert (forest["num_trees"], forest["max_iter"], boosted["num_trees"], boosted["max_depth"]) == (3, None, None, 2)
    assert forest["chosen"] != boosted["chosen"] and forest["chosen"] == (forest["cv_auc"] >= boosted["cv_auc"])
    assert all(0.5 <= r["test_auc"] <= 1 for r in rows.values())


def test_three_classifiers_share_one_test_set(spark, small_dir):
    rows = ads.ads_classifier_comparison(spark, small_dir).collect()
    assert [r["model"] for r in rows] == ["LogisticRegression", "RandomForest", "GBT"]
    _, test = ads.split(ads.prepared(spark, small_dir))
    assert {r["n_test"] for r in rows} == {test.count()} and all(0 <= r["accuracy"] <= 1 for r in rows)
