"""Exact evaluation metrics as distributed aggregations.

ROC and precision-recall areas come from one row per distinct score with
its positive and negative counts; cumulative counts in descending score
order are computed with ranged running sums
(:func:`quarry.operators.running.running_totals`), and each area is a
sum of trapezoids over those rows, so no step sorts all scores in one
task.  Rule and regression metrics are single aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.running import running_totals
from quarry.session import work_root


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def positive_probability(col: str = "probability") -> Column:
    """Probability of class 1 from a classifier's probability vector."""
    return vector_to_array(F.col(col))[1]


def score_curve(df: DataFrame, label, score, prediction=None,
                group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per distinct score s (descending): pos and neg at s, tp and fp
    (rows with score >= s), and the totals P and N.  With ``prediction``,
    also ``hits``: rows at s whose prediction equals the label.  With
    ``group_cols``, one curve per group (for example per model)."""
    g = list(group_cols)
    y, s = _c(label), _c(score)
    is_pos = (y == 1)
    sums = [F.sum(F.when(is_pos, 1).otherwise(0)).cast("bigint").alias("pos"),
            F.sum(F.when(is_pos, 0).otherwise(1)).cast("bigint").alias("neg")]
    if prediction is not None:
        hit = _c(prediction).cast("double") == y.cast("double")
        sums.append(F.sum(F.when(hit, 1).otherwise(0)).cast("bigint").alias("hits"))
    counts = (df.where(s.isNotNull() & y.isNotNull() & ~F.isnan(s.cast("double")))
              .groupBy(*g, s.cast("double").alias("threshold")).agg(*sums))
    if not df.is_cached:
        # The counts are read three times below; writing them once to the
        # shared checkpoint folder spares two more passes over the input.
        work_root(df.sparkSession)
        counts = counts.checkpoint(eager=True)
    ranked = running_totals(counts, "threshold", ["pos", "neg"], group_cols=g,
                            descending=True)
    extra = ["hits"] if prediction is not None else []
    return ranked.select(
        *g, "threshold", "pos", "neg", *extra,
        F.col("cum_pos").cast("bigint").alias("tp"), F.col("cum_neg").cast("bigint").alias("fp"),
        F.col("total_pos").cast("bigint").alias("P"), F.col("total_neg").cast("bigint").alias("N"))


def threshold_curve(df: DataFrame, label, score) -> DataFrame:
    """ROC and PR points at every distinct threshold, highest first."""
    curve = score_curve(df, label, score)
    return (curve.select(
        "threshold", "tp", "fp",
        F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("tpr"),
        F.try_divide(F.col("fp").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
        .alias("precision"))
        .orderBy(F.desc("threshold")))


def _roc_area() -> Column:
    """Aggregate over a score curve: trapezoid ROC area (ties count half)."""
    tp, pos, neg = (F.col(c).cast("double") for c in ("tp", "pos", "neg"))
    area = F.sum(neg * (tp * 2 - pos))
    denom = F.max(F.col("P").cast("double")) * F.max(F.col("N").cast("double")) * 2
    return F.try_divide(area, F.when(denom > 0, denom))


def _pr_area() -> Column:
    """Aggregate over a score curve: trapezoid PR area from recall 0 at the
    first threshold's precision."""
    tp, fp, pos, neg, p = (F.col(c).cast("double") for c in ("tp", "fp", "pos", "neg", "P"))
    tp0, fp0 = tp - pos, fp - neg
    prec = tp / (tp + fp)
    prec0 = F.when(tp0 + fp0 > 0, tp0 / (tp0 + fp0)).otherwise(prec)
    piece = (tp - tp0) / p * (prec + prec0) / 2
    return F.when(F.max(p) > 0, F.sum(piece))


def area_under_roc(df: DataFrame, label, score, out: str = "auc_roc") -> DataFrame:
    """Trapezoid area under the ROC curve; a tie counts half.  NULL when a
    class is empty."""
    return score_curve(df, label, score).agg(_roc_area().alias(out))


def area_under_pr(df: DataFrame, label, score, out: str = "auc_pr") -> DataFrame:
    """Trapezoid area under the precision-recall curve, which starts at
    recall 0 with the first threshold's precision.  NULL without positives."""
    return score_curve(df, label, score).agg(_pr_area().alias(out))


def binary_summary(df: DataFrame, label, score, prediction,
                   group_cols: Sequence[str] = ()) -> DataFrame:
    """ROC area, PR area, accuracy and row count of scored rows in one
    aggregation over the score curve (rows with a NULL score are left out);
    one row per group with ``group_cols``."""
    curve = score_curve(df, label, score, prediction, group_cols)
    n = F.sum(F.col("pos") + F.col("neg"))
    return curve.groupBy(*group_cols).agg(_roc_area().alias("auc_roc"), _pr_area().alias("auc_pr"),
                     F.try_divide(F.sum("hits").cast("double"), n.cast("double")).alias("accuracy"),
                     F.coalesce(n, F.lit(0)).cast("bigint").alias("n"))


def accuracy(df: DataFrame, label, prediction, out: str = "accuracy") -> DataFrame:
    hit = F.when(_c(label).cast("double") == _c(prediction).cast("double"), 1.0).otherwise(0.0)
    return df.agg(F.avg(hit).alias(out))


def confusion_counts(df: DataFrame, label, prediction,
                     label_name: str = "label", prediction_name: str = "prediction") -> DataFrame:
    """Rows per (actual, predicted) pair that occurs, sorted."""
    return (df.groupBy(_c(label).alias(label_name), _c(prediction).alias(prediction_name))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(label_name, prediction_name))


def precision_recall_f1(df: DataFrame, label, prediction) -> DataFrame:
    """Precision, recall and F1 of the positive class (1); each NULL when
    its denominator is 0."""
    y = _c(label).cast("double") == 1.0
    p = _c(prediction).cast("double") == 1.0
    counts = df.agg(F.count_if(y & p).cast("double").alias("tp"),
                    F.count_if(~y & p).cast("double").alias("fp"),
                    F.count_if(y & ~p).cast("double").alias("fn"))
    precision = F.try_divide(F.col("tp"), F.when(F.col("tp") + F.col("fp") > 0,
                                                 F.col("tp") + F.col("fp")))
    recall = F.try_divide(F.col("tp"), F.when(F.col("tp") + F.col("fn") > 0,
                                              F.col("tp") + F.col("fn")))
    pr = counts.select(precision.alias("precision"), recall.alias("recall"))
    f1 = F.try_divide(F.col("precision") * F.col("recall") * 2,
                      F.when(F.col("precision") + F.col("recall") > 0,
                             F.col("precision") + F.col("recall")))
    return pr.select("precision", "recall", f1.alias("f1"))


def regression_errors(df: DataFrame, label, prediction,
                      group_cols: Sequence[str] = ()) -> DataFrame:
    """RMSE, MAE and R^2 = 1 - SSE / SST (about the mean of the label, not
    clamped) in one aggregation; one row per group with ``group_cols``."""
    y = _c(label).cast("double")
    e = y - _c(prediction).cast("double")
    stats = df.groupBy(*group_cols).agg(F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
                   F.sum(e * e).alias("sse"), (F.var_pop(y) * F.count(y)).alias("sst"))
    return stats.select(*group_cols, F.sqrt("mse").alias("rmse"), "mae",
                        (F.lit(1.0) - F.try_divide(F.col("sse"), F.when(F.col("sst") > 0,
                                                                         F.col("sst")))).alias("r2"))


def compare_classifiers(models: Sequence[tuple[str, object]], test: DataFrame,
                        label: str = "label") -> DataFrame:
    """Score every fitted classifier on the same test rows and report ROC
    area, PR area, accuracy and test size per model.  The scored rows of
    all models are stacked with a model column, so one grouped pass
    computes every model's metrics."""
    stacked = None
    for name, model in models:
        scored = model.transform(test).select(
            F.lit(name).alias("model"), F.col(label).alias("_y"),
            positive_probability().alias("_s"), F.col("prediction").alias("_p"))
        stacked = scored if stacked is None else stacked.unionByName(scored)
    return binary_summary(stacked, "_y", "_s", "_p", ["model"]).withColumnRenamed("n", "n_test")


def compare_regressors(models: Sequence[tuple[str, object]], test: DataFrame,
                       label: str = "label") -> DataFrame:
    """RMSE, MAE and R^2 of every fitted regressor on the same test rows, in
    one grouped aggregation over the stacked predictions."""
    stacked = None
    for name, model in models:
        scored = model.transform(test).select(F.lit(name).alias("model"),
                                              F.col(label).alias("_y"), "prediction")
        stacked = scored if stacked is None else stacked.unionByName(scored)
    return regression_errors(stacked, "_y", "prediction", ["model"])
