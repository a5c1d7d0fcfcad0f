"""Run-table reductions on run records built here (made up for the test)."""

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from quarry.ml import models as mdl
from quarry.ml import tracking

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _run(run_id, status, end, metrics, params=(("model", "LogisticRegression"),),
         name="m", version=1, start=0, run_name="baseline_lr", experiment="ads_x"):
    return (run_id, experiment, run_name, status, _ts(start), None if end is None else _ts(end),
            [list(p) for p in params],
            [(k, v, step, _ts(ts)) for k, v, step, ts in metrics],
            name, version, f"/models/{name}_v{version}", None)


def _table(spark, rows):
    return spark.createDataFrame(rows, tracking.RUN_SCHEMA)


def test_latest_runs_prefers_final_then_later_then_fuller(spark):
    rows = [
        _run("a", "RUNNING", None, [("test_auc", 0.5, 0, 1)]),
        _run("a", "FINISHED", 5, [("test_auc", 0.7, 0, 5), ("accuracy", 0.8, 0, 5)]),
        _run("a", "FINISHED", 5, [("test_auc", 0.7, 0, 5), ("accuracy", 0.8, 0, 5)]),
        _run("b", "RUNNING", None, [("test_auc", 0.6, 0, 1)]),
        _run("b", "RUNNING", None, [("test_auc", 0.6, 0, 1), ("accuracy", 0.9, 0, 1)]),
    ]
    out = {r["run_id"]: r for r in tracking.latest_runs(_table(spark, rows)).collect()}
    assert out["a"]["status"] == "FINISHED" and len(out["a"]["metrics"]) == 2
    assert out["b"]["status"] == "RUNNING" and len(out["b"]["metrics"]) == 2


def test_compare_runs_reads_latest_step_and_missing_params(spark):
    rows = [
        _run("a", "FINISHED", 5, [("test_auc", 0.7, 0, 5), ("test_auc", 0.9, 2, 6),
                                  ("test_auc", 0.8, 1, 7)],
             params=(("model", "LogisticRegression"), ("regParam", "0.1"))),
        _run("b", "FINISHED", 5, [("test_auc", float("nan"), 0, 5)],
             params=(("model", "RandomForestClassifier"), ("maxDepth", "<bound method getMaxDepth>"))),
        _run("c", "FAILED", 5, [], run_name=None),
        _run("d", "FINISHED", 5, [("test_auc", 0.99, 0, 5)], experiment="other"),
    ]
    out = {r["run_id"]: r for r in tracking.compare_runs(_table(spark, rows), "ads_x").collect()}
    assert set(out) == {"a", "b", "c"}
    assert out["a"]["test_auc"] == 0.9 and out["a"]["reg_param"] == "0.1"
    assert out["a"]["elastic_net"] is None
    assert math.isnan(out["b"]["test_auc"]) and out["b"]["max_depth"].startswith("<bound")
    assert out["c"]["test_auc"] is None


def test_summary_ignores_nan_and_null(spark):
    rows = [
        _run("a", "FINISHED", 5, [("test_auc", 0.6, 0, 5)]),
        _run("b", "FINISHED", 5, [("test_auc", float("nan"), 0, 5)]),
        _run("c", "FAILED", 5, []),
        _run("d", "FINISHED", 5, [("test_auc", 0.8, 0, 5)], run_name=None),
    ]
    out = {r["run_name"]: r for r in tracking.experiment_run_summary(_table(spark, rows)).collect()}
    base = out["baseline_lr"]
    assert (base["runs"], base["finished"], base["failed"]) == (3, 2, 1)
    assert base["best_auc"] == 0.6 and base["mean_auc"] == 0.6
    assert out[None]["runs"] == 1 and out[None]["best_auc"] == 0.8


def test_model_versions_latest_writer_wins(spark):
    rows = [
        _run("a", "FINISHED", 5, [("test_auc", 0.6, 0, 5)], name="m", version=1, start=0),
        _run("b", "FINISHED", 9, [("r2", 0.7, 0, 9)], name="m", version=1, start=8),
        _run("c", "FINISHED", 9, [("test_auc", 0.9, 0, 9)], name="m", version=2, start=8),
        _run("d", "FAILED", 9, [], name=None, version=None),
    ]
    out = [(r["model_name"], r["model_version"], r["run_id"], r["test_auc"], r["r2"])
           for r in tracking.model_versions(_table(spark, rows)).collect()]
    assert out == [("m", 1, "b", None, 0.7), ("m", 2, "c", 0.9, None)]


def test_parallel_runs_get_versions_of_their_own(spark, tmp_path):
    data = spark.createDataFrame([(1.0, 0), (2.0, 1), (3.0, 1), (0.5, 0)], "x double, label int")
    model = Pipeline(stages=[VectorAssembler(inputCols=["x"], outputCol="features"), mdl.decision_tree()]).fit(data)
    runs_path, models = str(tmp_path / "runs"), str(tmp_path / "models")

    def record(n):
        tracking.record_model(spark, runs_path, models, "ads_x", f"r{n}", "m", model, {"test_auc": n / 10}, T0, "DecisionTreeClassifier")

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(record, range(6)))
    rows = tracking.read_runs(spark, runs_path).collect()
    assert sorted(r["model_version"] for r in rows) == [1, 2, 3, 4, 5, 6]
    for r in rows:
        assert PipelineModel.load(r["model_path"]).transform(data).count() == 4


def test_next_version_and_append(spark, tmp_path):
    path = str(tmp_path / "runs")
    assert tracking.next_version(tracking.read_runs(spark, path), "m") == 1
    tracking.append_run(spark, path, tracking.new_record(
        "ads_x", "r", {"model": "LogisticRegression", "regParam": 0.1}, {"test_auc": 0.8},
        T0, model_name="m", version=4, path="/models/m_v4"))
    runs = tracking.read_runs(spark, path)
    assert runs.count() == 1 and tracking.next_version(runs, "m") == 5
