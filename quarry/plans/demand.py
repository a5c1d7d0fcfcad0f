"""Predict each product's revenue of the coming month from its past months."""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import line_amount, parse_invoice_date
from quarry.ml import metrics as mx
from quarry.ml import models as mdl
from quarry.ml import tracking
from quarry.ml.features import feature_stages
from quarry.ml.tuning import cross_validate
from quarry.operators.sampling import fold_column
from quarry.operators.summaries import summary_report, summary_state
from quarry.session import fresh_dir, in_utc, work_root
from quarry.sources.files import read_table

LABEL = "log_revenue"
FEATURES = ["last", "second_last", "third_last", "year_ago", "mean_3", "mean_12", "months_sold", "idle_months", "age", "season_sin", "season_cos"]
FOREST_GRID = [("numTrees", [20, 50]), ("maxDepth", [3, 5])]
#: The last months are kept for testing.
TEST_MONTHS = 12


def profile(lines: DataFrame) -> DataFrame:
    """Type, nulls and distribution of every column."""
    types = F.create_map(*[F.lit(x) for pair in lines.dtypes for x in pair])
    found = summary_report(summary_state(lines, "retail_lines"))
    return found.withColumn("data_type", types[F.col("column_name")]).withColumn("nulls", F.lit(lines.count()) - F.col("count"))


def product_months(lines: DataFrame) -> DataFrame:
    """One row per product and month (numbered from year 0) after that of its
    first sale, up to the month after the table's last.

    The lines are read once, into what each product earned in a month; all else
    comes from these sums.  The label, ln(1 + revenue), is null in the coming month; the features only
    look at earlier months, and months without sales count as 0."""
    work_root(lines.sparkSession)
    ts = parse_invoice_date("invoice_date")
    # Unreadable dates leave after the sums: a test of the month before them would parse every date again.
    sold = (lines.where(F.col("quantity") > 0).select("stock_code", (F.year(ts) * 12 + F.month(ts) - 1).alias("month"),
                                                      line_amount("quantity", "unit_price").alias("amount"))
            .groupBy("stock_code", "month").agg(F.sum("amount").cast("double").alias("revenue")).checkpoint()
            .where(F.col("month").isNotNull()))
    last = sold.agg(F.max("month")).first()[0]
    every = (sold.groupBy("stock_code").agg(F.min("month").alias("first"))
             .withColumn("month", F.explode(F.sequence("first", F.lit(0 if last is None else last + 1)))))
    value = F.log1p(F.greatest(F.coalesce("revenue", F.lit(0.0)), F.lit(0.0)))
    own = Window.partitionBy("stock_code").orderBy("month")
    before = lambda n: own.rowsBetween(-n, -1)
    ago = lambda n: F.lag("y", n, 0.0).over(own)
    angle = F.col("month") % 12 * (2 * 3.141592653589793 / 12)
    features = {"last": ago(1), "second_last": ago(2), "third_last": ago(3), "year_ago": ago(12), "mean_3": F.avg("y").over(before(3)),
                "mean_12": F.avg("y").over(before(12)), "months_sold": F.sum(F.when(F.col("y") > 0, 1.0).otherwise(0.0)).over(before(12)),
                "idle_months": F.col("month") - F.coalesce(F.max(F.when(F.col("y") > 0, F.col("month"))).over(before(10_000)), F.col("first")),
                "age": F.col("month") - F.col("first"), "season_sin": F.sin(angle), "season_cos": F.cos(angle)}
    return (every.join(sold, ["stock_code", "month"], "left").withColumn("y", value)
            .select("stock_code", "month", "first", F.when(F.col("month") <= last, F.col("y")).alias(LABEL),
                    *[f.cast("double").alias(name) for name, f in features.items()])
            .where(F.col("month") > F.col("first")).drop("first"))


@in_utc
def retail_revenue_prediction(spark: SparkSession, data_dir: str, experiment: str = "retail_revenue",
                              runs_path: str | None = None, forecast_path: str | None = None) -> DataFrame:
    """Compare least squares with a tuned forest, choose by cross-validated
    error, and forecast the coming month.

    The last twelve months only report errors.  The profile of the lines is
    left in the view ``retail_line_profile``.  Each model is saved with its
    preparation and recorded as a run (appended to ``runs_path`` if given).  The
    chosen one's forecast for every product is written to ``forecast_path`` and
    named ``retail_revenue_forecast``."""
    runs_path, models_root = runs_path or fresh_dir(spark, "runs"), fresh_dir(spark, "models")
    lines = read_table(spark, data_dir, "retail_lines")
    profile(lines).createOrReplaceTempView("retail_line_profile")
    months = product_months(lines).withColumn("fold", fold_column(F.concat_ws(":", "month", "stock_code"))).persist()
    known = months.where(F.col(LABEL).isNotNull())
    cut = (known.agg(F.max("month")).first()[0] or 0) - TEST_MONTHS
    train, test = known.where(F.col("month") <= cut).persist(), known.where(F.col("month") > cut)
    found = []
    for name, estimator, grid in (("LinearRegression", mdl.linear_regression(LABEL), []), ("RandomForest", mdl.forest_regressor(LABEL), FOREST_GRID)):
        start = tracking.utc_now()
        result = cross_validate(train, feature_stages(FEATURES), estimator, grid, evaluator=RegressionEvaluator(labelCol=LABEL, metricName="rmse"))
        best = result.points[result.best_index]
        errors = mx.regression_errors(result.best_model.transform(test), LABEL, "prediction").first()
        scores = {"cv_rmse": float(best["cv_metric"]), **errors.asDict()}
        tracking.record_model(spark, runs_path, models_root, experiment, name, f"{experiment}_{name.lower()}", result.best_model,
                              scores, start, type(estimator).__name__)
        found.append((result.best_model, (name, best.get("numTrees"), best.get("maxDepth"), *scores.values(), test.count())))
    model, chosen = min(found, key=lambda f: f[1][3])
    forecast_path = forecast_path or fresh_dir(spark, "revenue_forecast")
    coming = model.transform(months.where(F.col(LABEL).isNull()))
    coming.select("stock_code", F.floor(F.col("month") / 12).cast("int").alias("year"), (F.col("month") % 12 + 1).alias("month"),
                  F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("revenue")).write.mode("overwrite").parquet(forecast_path)
    spark.read.parquet(forecast_path).createOrReplaceTempView("retail_revenue_forecast")
    train.unpersist()
    months.unpersist()
    return spark.createDataFrame([(*row, row[0] == chosen[0]) for _, row in found],
                                 "model string, num_trees int, max_depth int, cv_rmse double, rmse double, mae double, r2 double, "
                                 "n_test bigint, chosen boolean")
