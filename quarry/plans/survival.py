"""Predict which passengers survive: profile, preparation, two models, one choice."""

from __future__ import annotations

from pyspark.ml.feature import Imputer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml import metrics as mx
from quarry.ml import models as mdl
from quarry.ml import tracking
from quarry.ml.features import feature_stages
from quarry.ml.tuning import cross_validate
from quarry.operators.explore import describe_columns, summarize_text_columns
from quarry.operators.sampling import fold_column, train_test_split
from quarry.session import fresh_dir
from quarry.sources.files import read_table

KEY, LABEL = "passenger_id", "survived"
NUMERIC = ["pclass", "age", "sib_sp", "parch", "fare"]
CATEGORICAL = ["sex", "embarked"]
FOREST_GRID = [("numTrees", [20, 50]), ("maxDepth", [3, 5])]


def preparation() -> list:
    """Missing numbers become the training median, missing categories all zeros."""
    filled = [f"{c}_filled" for c in NUMERIC]
    return [Imputer(strategy="median", inputCols=NUMERIC, outputCols=filled), *feature_stages(filled, CATEGORICAL)]


def profile(passengers: DataFrame) -> DataFrame:
    """Rows, nulls, smallest and largest value of each column used, and the mean of numbers."""
    numbers = describe_columns(passengers, [LABEL, *NUMERIC]).select(
        "column_name", "count", "mean", F.col("min").cast("string").alias("min"), F.col("max").cast("string").alias("max"))
    texts = summarize_text_columns(passengers, CATEGORICAL).select(
        "column_name", "count", F.lit(None).cast("double").alias("mean"), "min", "max")
    total = passengers.count()
    return numbers.unionByName(texts).select("column_name", F.lit(total).alias("rows"), (F.lit(total) - F.col("count")).alias("nulls"),
                                             "mean", "min", "max")


def passenger_survival_selection(spark: SparkSession, data_dir: str, experiment: str = "passenger_survival",
                                 runs_path: str | None = None) -> DataFrame:
    """Compare a logistic regression with a tuned forest and choose by
    cross-validated ROC area; held-out rows only report.

    The profile is left in the view ``passenger_profile``.  Each model is saved
    with its preparation and recorded as a run (appended to ``runs_path`` if given)."""
    runs_path, models_root = runs_path or fresh_dir(spark, "runs"), fresh_dir(spark, "models")
    passengers = read_table(spark, data_dir, "passengers", [KEY, LABEL, *NUMERIC, *CATEGORICAL])
    profile(passengers).createOrReplaceTempView("passenger_profile")
    typed = passengers.select(KEY, *CATEGORICAL, *(F.col(c).cast("double").alias(c) for c in [LABEL, *NUMERIC]), fold_column(F.col(KEY)).alias("fold"))
    train, test = (part.persist() for part in train_test_split(typed, KEY))
    rows = []
    for name, estimator, grid in (("LogisticRegression", mdl.logistic(LABEL), []), ("RandomForest", mdl.forest_classifier(LABEL), FOREST_GRID)):
        start = tracking.utc_now()
        result = cross_validate(train, preparation(), estimator, grid)
        best = result.points[result.best_index]
        scored = result.best_model.transform(test).select(LABEL, mx.positive_probability().alias("score"), "prediction")
        held_out = mx.binary_summary(scored, LABEL, "score", "prediction").first()
        tracking.record_model(spark, runs_path, models_root, experiment, name, f"{experiment}_{name.lower()}", result.best_model,
                              {"cv_best_auc": best["cv_metric"], "test_auc": held_out["auc_roc"], "accuracy": held_out["accuracy"]},
                              start, type(estimator).__name__)
        rows.append((name, best.get("numTrees"), best.get("maxDepth"), float(best["cv_metric"]), held_out["auc_roc"], held_out["accuracy"], held_out["n"]))
    train.unpersist()
    test.unpersist()
    chosen = max(rows, key=lambda r: r[3])[0]
    return spark.createDataFrame([(*r, r[0] == chosen) for r in rows], "model string, num_trees int, max_depth int, cv_auc double, "
                                                                       "test_auc double, accuracy double, n_test bigint, chosen boolean")
