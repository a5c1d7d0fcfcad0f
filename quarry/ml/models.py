"""Estimators with fixed seeds and MLlib defaults, and what fitted models report.

Only column names and seeds are set; everything else is MLlib's default:
logistic regression without penalty, forests of 20 trees of depth 5 with
32 bins, boosted trees of 20 rounds of depth 5 with step 0.1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier,
                                       LogisticRegression, RandomForestClassifier)
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

SEED = 42


def logistic(label: str = "label", features: str = "features", **params) -> LogisticRegression:
    return LogisticRegression(featuresCol=features, labelCol=label, **params)


def forest_classifier(label: str = "label", features: str = "features",
                      seed: int = SEED, **params) -> RandomForestClassifier:
    params = {"numTrees": 20, "maxDepth": 5, "maxBins": 32, "impurity": "gini", **params}
    return RandomForestClassifier(featuresCol=features, labelCol=label, seed=seed, **params)


def boosted_classifier(label: str = "label", features: str = "features",
                       seed: int = SEED, **params) -> GBTClassifier:
    params = {"maxIter": 20, "maxDepth": 5, "stepSize": 0.1, "lossType": "logistic", **params}
    return GBTClassifier(featuresCol=features, labelCol=label, seed=seed, **params)


def decision_tree(label: str = "label", features: str = "features", impurity: str = "gini",
                  seed: int = SEED, **params) -> DecisionTreeClassifier:
    params = {"maxDepth": 5, "maxBins": 32, **params}
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, impurity=impurity,
                                  seed=seed, **params)


def linear_regression(label: str = "label", features: str = "features",
                      **params) -> LinearRegression:
    return LinearRegression(featuresCol=features, labelCol=label, **params)


def forest_regressor(label: str = "label", features: str = "features",
                     seed: int = SEED, **params) -> RandomForestRegressor:
    params = {"numTrees": 20, "maxDepth": 5, **params}
    return RandomForestRegressor(featuresCol=features, labelCol=label, seed=seed, **params)


def boosted_regressor(label: str = "label", features: str = "features",
                      seed: int = SEED, **params) -> GBTRegressor:
    params = {"maxIter": 20, "maxDepth": 5, "stepSize": 0.1, "lossType": "squared", **params}
    return GBTRegressor(featuresCol=features, labelCol=label, seed=seed, **params)


def feature_importances(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """One row per named slot with its normalised impurity importance."""
    values = model.featureImportances.toArray().tolist()
    rows = [(n, float(v)) for n, v in zip(names, values)]
    return spark.createDataFrame(rows, "feature string, importance double")





def save_model(model: PipelineModel, root: str, name: str, version: int,
               overwrite: bool = False) -> str:
    """Save a fitted pipeline as ``<root>/<name>_v<version>``."""
    path = f"{root.rstrip('/')}/{name}_v{version}"
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path
