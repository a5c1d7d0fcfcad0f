"""Jobs over the exported training-run log: final records, comparisons,
model versions and per-experiment summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.ml import tracking
from quarry.sources.files import read_table

RUN_LOG = "run_log"


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RUN_LOG)


_LATEST = """latest AS (
  SELECT * FROM run_log
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY run_id
    ORDER BY CASE WHEN status IN ('FINISHED', 'FAILED') THEN 1 ELSE 0 END DESC,
             end_time DESC NULLS LAST, len(metrics) DESC) = 1)"""


def _metric_sql(key: str) -> str:
    return (f"list_max(list_transform(list_filter(metrics, lambda m: m.key = '{key}'), "
            f"lambda m: {{'step': m.step, 'ts': m.ts, 'value': m.value}})).value")


def _param_sql(key: str) -> str:
    return f"list_filter(params, lambda p: p.key = '{key}')[1].value"


RUN_LOG_LATEST_RUNS_SQL = f"WITH {_LATEST} SELECT * FROM latest"


def run_log_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One final record per run: finished or failed beats running, then the
    later end time, then more metric entries; repeats count once."""
    return tracking.latest_runs(_runs(spark, data_dir))


COMPARE_RUNS_SQL = f"""WITH {_LATEST}
SELECT run_id, run_name, status, start_time, {_param_sql('model')} AS model,
       {_param_sql('regParam')} AS reg_param, {_param_sql('elasticNetParam')} AS elastic_net,
       {_param_sql('numTrees')} AS num_trees, {_param_sql('maxDepth')} AS max_depth,
       {_metric_sql('test_auc')} AS test_auc, {_metric_sql('accuracy')} AS accuracy
FROM latest WHERE experiment = 'ads_classifier'
ORDER BY test_auc DESC NULLS LAST
"""


def compare_runs(spark: SparkSession, data_dir: str,
                 experiment: str = "ads_classifier") -> DataFrame:
    """Final runs of one experiment with params and latest metrics as columns."""
    return tracking.compare_runs(_runs(spark, data_dir), experiment)


MODEL_VERSIONS_SQL = f"""WITH {_LATEST},
owners AS (
  SELECT * FROM latest WHERE model_name IS NOT NULL AND model_version IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY model_name, model_version
                             ORDER BY start_time DESC, run_id DESC) = 1)
SELECT model_name, model_version, run_id, {_param_sql('model')} AS model,
       {_metric_sql('test_auc')} AS test_auc, {_metric_sql('r2')} AS r2,
       start_time AS created_at, model_path, note
FROM owners ORDER BY model_name, model_version
"""


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved model version with the run that last wrote it."""
    return tracking.model_versions(_runs(spark, data_dir))


EXPERIMENT_RUN_SUMMARY_SQL = f"""WITH {_LATEST},
a AS (SELECT experiment, run_name, status, {_metric_sql('test_auc')} AS auc FROM latest)
SELECT experiment, run_name, COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE status = 'FINISHED') AS finished,
       COUNT(*) FILTER (WHERE status = 'FAILED') AS failed,
       MAX(auc) FILTER (WHERE NOT isnan(auc)) AS best_auc,
       AVG(auc) FILTER (WHERE NOT isnan(auc)) AS mean_auc
FROM a GROUP BY experiment, run_name
"""


def experiment_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and run name: runs, finished, failed, best and mean
    held-out ROC area."""
    return tracking.experiment_run_summary(_runs(spark, data_dir))
