"""Grid search with k-fold cross-validation on reproducible folds.

Folds come from a hash of each row's key (``foldCol``), so the folds do
not depend on partitioning.  The estimator is a whole pipeline, so
feature statistics are fitted inside each fold on that fold's training
rows only.  Test rows are never passed in: choosing never sees them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class TuningResult:
    points: list[dict]        # one per grid point: param values and cv metric
    best_index: int
    best_model: PipelineModel


def auc_evaluator(label: str = "label", score: str = "rawPrediction") -> BinaryClassificationEvaluator:
    """Exact ROC area (no score binning)."""
    return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=score,
                                         metricName="areaUnderROC", numBins=0)


def cross_validate(train: DataFrame, stages: list, estimator, grid: Sequence[tuple],
                   fold_col: str = "fold", folds: int = 3, evaluator=None,
                   parallelism: int = 4) -> TuningResult:
    """Score every grid point by its mean metric over the folds, pick the
    best (ties go to the earlier point in grid order) and refit it on all
    of ``train``.

    ``grid`` is a sequence of (param, values) pairs; points run in the
    order of itertools.product over them, so earlier values win ties.
    """
    evaluator = evaluator or auc_evaluator(estimator.getLabelCol())
    builder = ParamGridBuilder()
    for param, values in grid:
        builder = builder.addGrid(getattr(estimator, param), list(values))
    maps = builder.build()
    pipe = Pipeline(stages=list(stages) + [estimator])
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=maps, evaluator=evaluator,
                        numFolds=folds, foldCol=fold_col, parallelism=parallelism,
                        seed=42)
    model = cv.fit(train)
    metrics = list(model.avgMetrics)
    better = max if evaluator.isLargerBetter() else min
    target = better(metrics)
    best = next(i for i, m in enumerate(metrics) if m == target)
    points = []
    for pm, m in zip(maps, metrics):
        point = {p.name: v for p, v in pm.items()}
        point["cv_metric"] = m
        points.append(point)
    return TuningResult(points=points, best_index=best, best_model=model.bestModel)


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The model after its first ``rounds`` rounds.

    Boosting only adds trees, so this equals a model fitted for that many rounds."""
    context = SparkContext._active_spark_context
    jvm, gateway, own = context._jvm.org.apache.spark.ml, context._gateway, model._java_obj
    trees = gateway.new_array(jvm.regression.DecisionTreeRegressionModel, rounds)
    weights = gateway.new_array(gateway.jvm.double, rounds)
    for i in range(rounds):
        trees[i], weights[i] = own.trees()[i], own.treeWeights()[i]
    short = GBTClassificationModel(jvm.classification.GBTClassificationModel(own.uid(), trees, weights))
    short._resetUid(model.uid)
    return model._copyValues(short)


def cross_validate_boosted(train: DataFrame, stages: list, estimator: GBTClassifier, depths: Sequence[int], rounds: Sequence[int],
                           fold_col: str = "fold", folds: int = 3, evaluator=None, parallelism: int = 4) -> TuningResult:
    """:func:`cross_validate` over depth x rounds of boosted trees with one fit per depth and fold.

    Each fit runs for the most rounds, and its first rounds serve the smaller
    counts.  The features are fitted once per fold.  Scores and choice are the
    same as with a fit of its own for every grid point.
    """
    evaluator = evaluator or auc_evaluator(estimator.getLabelCol())
    prepared = []
    for fold in range(folds):
        own = train.where(F.col(fold_col) != fold)
        features = Pipeline(stages=list(stages)).fit(own)
        prepared.append((features.transform(own).persist(), features.transform(train.where(F.col(fold_col) == fold)).persist()))

    def score(job):
        depth, (own, held_out) = job
        model = estimator.copy({estimator.maxDepth: depth, estimator.maxIter: max(rounds)}).fit(own)
        return [evaluator.evaluate(first_rounds(model, n).transform(held_out)) for n in rounds]

    with ThreadPool(parallelism) as pool:
        scores = pool.map(score, list(product(depths, prepared)), chunksize=1)
    for own, held_out in prepared:
        own.unpersist()
        held_out.unpersist()
    points = [{"maxDepth": depth, "maxIter": n, "cv_metric": sum(fold[j] for fold in scores[i * folds:(i + 1) * folds]) / folds}
              for i, depth in enumerate(depths) for j, n in enumerate(rounds)]
    target = (max if evaluator.isLargerBetter() else min)(p["cv_metric"] for p in points)
    best = next(i for i, p in enumerate(points) if p["cv_metric"] == target)
    chosen = estimator.copy({estimator.maxDepth: points[best]["maxDepth"], estimator.maxIter: points[best]["maxIter"]})
    return TuningResult(points=points, best_index=best, best_model=Pipeline(stages=[*stages, chosen]).fit(train))
