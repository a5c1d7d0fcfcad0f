"""A run table: one record per training run, in the exported run-log layout.

Columns: run_id, experiment, run_name, status, start/end time, params
(key/value text pairs), metrics (key, value, step, ts), model name,
version and path, note.  The table is a snapshot table: appending leaves
earlier records as they are, and small files are merged, so that a search over
very many runs reads few.  Exported logs may hold repeats and in-progress
records; :func:`latest_runs` reduces them to one final record per run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.dedup import keep_preferred
from quarry.sources.snapshots import append_snapshot, create_once, read_snapshot

RUN_SCHEMA = (
    "run_id string, experiment string, run_name string, status string, "
    "start_time timestamp, end_time timestamp, "
    "params array<struct<key:string,value:string>>, "
    "metrics array<struct<key:string,value:double,step:bigint,ts:timestamp>>, "
    "model_name string, model_version int, model_path string, note string")
RUN_COLUMNS = ["run_id", "experiment", "run_name", "status", "start_time", "end_time",
               "params", "metrics", "model_name", "model_version", "model_path", "note"]


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The run table at ``path``; an empty table if nothing was recorded yet."""
    return read_snapshot(spark, path, RUN_SCHEMA)


def latest_runs(runs: DataFrame) -> DataFrame:
    """One record per run_id: a finished or failed record beats a running
    one, then the later end time (NULL last), then more metric entries."""
    done = F.when(F.col("status").isin("FINISHED", "FAILED"), 1).otherwise(0)
    return keep_preferred(runs.select(*RUN_COLUMNS), ["run_id"],
                          [done, F.col("end_time"), F.size("metrics")])


def param(key: str, col: str = "params") -> Column:
    """The text of parameter ``key`` (first entry), NULL when absent."""
    found = F.filter(F.col(col), lambda p: p["key"] == F.lit(key))
    return F.try_element_at(found, F.lit(1))["value"]


def metric(key: str, col: str = "metrics") -> Column:
    """The value of metric ``key`` at its largest step, then latest ts;
    NULL when absent.  NaN values are kept."""
    found = F.filter(F.col(col), lambda m: m["key"] == F.lit(key))
    ranked = F.transform(found, lambda m: F.struct(m["step"].alias("step"), m["ts"].alias("ts"),
                                                   m["value"].alias("value")))
    return F.array_max(ranked)["value"]


def compare_runs(runs: DataFrame, experiment: str, more: Sequence[str] = ()) -> DataFrame:
    """One row per final run of an experiment with chosen params and
    metrics as columns, best test ROC area first.  ``more`` names further
    columns of the run table to show."""
    final = latest_runs(runs).where(F.col("experiment") == F.lit(experiment))
    return (final.select(
        "run_id", "run_name", "status", "start_time",
        param("model").alias("model"), param("regParam").alias("reg_param"),
        param("elasticNetParam").alias("elastic_net"), param("numTrees").alias("num_trees"),
        param("maxDepth").alias("max_depth"), metric("test_auc").alias("test_auc"),
        metric("accuracy").alias("accuracy"), *more)
        .orderBy(F.desc_nulls_last("test_auc"), F.asc("run_id")))


def model_versions(runs: DataFrame) -> DataFrame:
    """Every saved (model_name, model_version) with the run that wrote it
    last (latest start time, then larger run_id)."""
    final = latest_runs(runs).where(F.col("model_name").isNotNull()
                                    & F.col("model_version").isNotNull())
    owner = keep_preferred(final, ["model_name", "model_version"],
                           [F.col("start_time"), F.col("run_id")])
    return (owner.select(
        "model_name", "model_version", "run_id", param("model").alias("model"),
        metric("test_auc").alias("test_auc"), metric("r2").alias("r2"),
        F.col("start_time").alias("created_at"), "model_path", "note")
        .orderBy("model_name", "model_version"))


def experiment_run_summary(runs: DataFrame) -> DataFrame:
    """Runs, finished and failed counts, best and mean test ROC area
    (NULL and NaN ignored) per experiment and run name."""
    final = latest_runs(runs).withColumn("_auc", metric("test_auc"))
    auc = F.when(~F.isnan("_auc"), F.col("_auc"))
    return (final.groupBy("experiment", "run_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "FINISHED").alias("finished"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.max(auc).alias("best_auc"), F.avg(auc).alias("mean_auc"))
        .orderBy("experiment", F.asc_nulls_first("run_name")))


def next_version(runs: DataFrame, model_name: str) -> int:
    """1 + the largest version recorded for ``model_name`` (1 if none)."""
    top = (runs.where(F.col("model_name") == F.lit(model_name))
           .agg(F.max("model_version")).first()[0])
    return 1 if top is None else int(top) + 1


def claim_version(spark: SparkSession, models_root: str, model_name: str, first: int) -> int:
    """The smallest free version from ``first`` on, taken for the caller alone.

    A small file beside the models marks each taken version.  Only one caller
    can create it, so two runs that end at once never share a version."""
    version = first
    while not create_once(spark, f"{models_root.rstrip('/')}/_versions/{model_name}_v{version}", utc_now().isoformat()):
        version += 1
    return version


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def append_run(spark: SparkSession, runs_path: str, record: dict) -> DataFrame:
    """Append one record to the run table."""
    row = spark.createDataFrame([tuple(record.get(c) for c in RUN_COLUMNS)], RUN_SCHEMA)
    append_snapshot(row, runs_path)
    return row


def new_record(experiment: str, run_name: str, params: dict, metrics: dict,
               start: dt.datetime, end: dt.datetime | None = None,
               model_name: str | None = None, version: int | None = None,
               path: str | None = None, note: str | None = None) -> dict:
    end = end or utc_now()
    return {
        "run_id": uuid.uuid4().hex, "experiment": experiment, "run_name": run_name,
        "status": "FINISHED", "start_time": start, "end_time": end,
        "params": [(k, None if v is None else str(v)) for k, v in params.items()],
        "metrics": [(k, None if v is None else float(v), 0, end) for k, v in metrics.items()],
        "model_name": model_name, "model_version": version, "model_path": path, "note": note,
    }


def record_model(spark: SparkSession, runs_path: str, models_root: str, experiment: str,
                 run_name: str, model_name: str, model: PipelineModel, scores: dict,
                 start: dt.datetime, model_type: str, note: str | None = None) -> DataFrame:
    """Save a fitted pipeline as the model's next version and append its run
    record (the model type and every parameter of the final stage as text,
    the given metrics at step 0).  Returns the appended record."""
    version = claim_version(spark, models_root, model_name, next_version(read_runs(spark, runs_path), model_name))
    path = f"{models_root.rstrip('/')}/{model_name}_v{version}"
    model.save(path)
    fitted = model.stages[-1]
    params = {"model": model_type}
    for p in fitted.params:
        if fitted.isSet(p) or p.name in ("regParam", "elasticNetParam", "numTrees",
                                          "maxDepth", "maxIter", "stepSize"):
            if fitted.isDefined(p):
                params[p.name] = fitted.getOrDefault(p)
    record = new_record(experiment, run_name, params, scores, start,
                        model_name=model_name, version=version, path=path, note=note)
    return append_run(spark, runs_path, record)


def recorded_fit(spark: SparkSession, runs_path: str, models_root: str, experiment: str,
                 run_name: str, model_name: str, stages: list, estimator,
                 train: DataFrame, evaluate, note: str | None = None) -> DataFrame:
    """Fit features and estimator as one pipeline, evaluate it, save the
    whole pipeline as the model's next version and append a run record.

    ``evaluate(model) -> dict`` returns the metrics to record.  Returns
    the appended record.
    """
    start = utc_now()
    model = Pipeline(stages=list(stages) + [estimator]).fit(train)
    return record_model(spark, runs_path, models_root, experiment, run_name, model_name,
                        model, evaluate(model), start, type(estimator).__name__, note)


def import_runs(exported: DataFrame, runs_path: str) -> str:
    """Append an exported run log, unchanged, to the run table at ``runs_path``."""
    append_snapshot(exported.select(*RUN_COLUMNS), runs_path)
    return runs_path
