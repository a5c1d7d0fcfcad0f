"""Jobs over the housing block groups: scaling, a fixed price rule and
three regressors compared on one held-out set."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalar import unit_hash
from quarry.ml import features as fx
from quarry.ml import metrics as mx
from quarry.ml import models as mdl
from quarry.sources.files import read_table

HOUSING = "housing"
KEY = "block_id"
LABEL = "price"
FEATURES = ["med_inc", "house_age", "ave_rooms", "ave_bedrms", "population", "ave_occup",
            "latitude", "longitude"]
TRAIN_FRACTION = 0.8
SPLIT_SEED = 42


def _housing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HOUSING)


def feature_columns(df: DataFrame) -> list[str]:
    """Every column but the key and the label, in table order."""
    return [c for c in df.columns if c not in (KEY, LABEL)]


HOUSING_MIN_MAX_SCALED_SQL = "WITH m AS (SELECT " + ", ".join(
    f"MIN({c}) AS lo_{c}, MAX({c}) AS hi_{c}" for c in FEATURES) + """ FROM housing)
SELECT block_id, [""" + ", ".join(
    f"CASE WHEN hi_{c} = lo_{c} THEN 0.5 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END"
    for c in FEATURES) + "] AS features FROM housing, m"


def housing_min_max_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature rescaled to [0, 1] by its table minimum and maximum."""
    df = _housing(spark, data_dir)
    return fx.min_max_scaled(df, feature_columns(df), KEY)


HOUSING_NUMERIC_FEATURES_SQL = "WITH s AS (SELECT " + ", ".join(
    f"STDDEV_SAMP({c}) AS s_{c}" for c in FEATURES) + """ FROM housing)
SELECT block_id, [""" + ", ".join(
    f"CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN 0.0 ELSE {c} / s_{c} END" for c in FEATURES) + \
    "] AS features, price AS label FROM housing, s"


def housing_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All columns but key and label assembled and divided by their sample
    standard deviation (not centred)."""
    df = _housing(spark, data_dir)
    scaled = fx.std_scaled(df, feature_columns(df), [KEY, LABEL])
    return scaled.select(KEY, "features", F.col(LABEL).alias("label"))


HOUSING_RULE_ERRORS_SQL = """
WITH e AS (SELECT price, price - 0.45 * med_inc AS e FROM housing)
SELECT SQRT(AVG(e * e)) AS rmse, AVG(ABS(e)) AS mae,
       1 - SUM(e * e) / (VAR_POP(price) * COUNT(price)) AS r2
FROM e
"""


def housing_rule_errors(spark: SparkSession, data_dir: str, slope: float = 0.45) -> DataFrame:
    """RMSE, MAE and R^2 of predicting price as slope x median income."""
    df = _housing(spark, data_dir).select(LABEL, (F.lit(slope) * F.col("med_inc")).alias("p"))
    return mx.regression_errors(df, LABEL, "p")


def housing_regressor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear, forest and boosted regressors on one seeded 80/20 split;
    features scaled by training deviations; held-out RMSE, MAE and R^2."""
    df = _housing(spark, data_dir)
    cols = feature_columns(df)
    inside = unit_hash(str(SPLIT_SEED), F.col(KEY)) < F.lit(TRAIN_FRACTION)
    train, test = df.where(inside), df.where(~inside)
    # Features are fitted once on the training rows and shared by all models.
    features = Pipeline(stages=fx.feature_stages(cols)).fit(train)
    train_x = features.transform(train).persist()
    test_x = features.transform(test).persist()
    fitted = [(name, est.fit(train_x)) for name, est in (
        ("LinearRegression", mdl.linear_regression(LABEL)),
        ("RandomForest", mdl.forest_regressor(LABEL)),
        ("GBT", mdl.boosted_regressor(LABEL)))]
    rows = [(r["model"], r["rmse"], r["mae"], r["r2"])
            for r in mx.compare_regressors(fitted, test_x, LABEL).collect()]
    train_x.unpersist()
    test_x.unpersist()
    order = {name: i for i, (name, _) in enumerate(fitted)}
    rows.sort(key=lambda r: order[r[0]])
    return spark.createDataFrame(rows, "model string, rmse double, mae double, r2 double")


def housing_linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the least-squares price model on the training split,
    one row per feature (in the scaled units the model sees) plus the
    intercept, largest absolute effect first."""
    df = _housing(spark, data_dir)
    cols = feature_columns(df)
    inside = unit_hash(str(SPLIT_SEED), F.col(KEY)) < F.lit(TRAIN_FRACTION)
    model = Pipeline(stages=fx.feature_stages(cols) + [mdl.linear_regression(LABEL)]).fit(
        df.where(inside))
    fitted = model.stages[-1]
    rows = [(c, float(v)) for c, v in zip(cols, fitted.coefficients.toArray().tolist())]
    rows.append(("intercept", float(fitted.intercept)))
    out = spark.createDataFrame(rows, "feature string, coefficient double")
    return out.orderBy(F.desc(F.abs("coefficient")), "feature")


def housing_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each feature in the decrease of variance that the forest's and
    the boosted trees' splits bring; both learn from the training split."""
    df = _housing(spark, data_dir)
    cols = feature_columns(df)
    train = df.where(unit_hash(str(SPLIT_SEED), F.col(KEY)) < F.lit(TRAIN_FRACTION))
    scaled = Pipeline(stages=fx.feature_stages(cols)).fit(train).transform(train).persist()
    found = [mdl.feature_importances(spark, est.fit(scaled), cols).select(F.lit(name).alias("model"), "feature", "importance")
             for name, est in (("RandomForest", mdl.forest_regressor(LABEL)), ("GBT", mdl.boosted_regressor(LABEL)))]
    scaled.unpersist()
    return found[0].unionByName(found[1])
