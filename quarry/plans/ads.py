"""Jobs over the advert responses: splits, features, fixed-rule metrics and
classifiers.

Preparation shared by the model jobs: rows with a NULL age or salary
leave; the label is ``purchased``; each row goes to the training part
when the hash of its user id falls below 0.8, so the split is the same
on any cluster; cross-validation folds come from a second, independent
hash.  Features are fitted on training rows only (inside each fold when
tuning), from age, salary and the one-hot gender.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalar import unit_hash
from quarry.ml import features as fx
from quarry.ml import metrics as mx
from quarry.ml import models as mdl
from quarry.ml import tracking
from quarry.ml.tuning import cross_validate, cross_validate_boosted
from quarry.operators.sampling import (fold_column, oversample_minority, split_label,
                                       undersample_majority)
from quarry.session import fresh_dir
from quarry.sources.files import read_table

ADS = "ad_responses"
LABEL = "label"
NUMERIC = ["age", "estimated_salary"]
CATEGORICAL = ["gender"]
TRAIN_FRACTION = 0.8
SPLIT_SEED = 42

# Tuning grids: (parameter, values), earlier values winning ties.
LOGISTIC_GRID = [("regParam", [0.01, 0.1]), ("elasticNetParam", [0.0, 0.5])]
FOREST_GRID = [("numTrees", [20, 50]), ("maxDepth", [3, 5])]
BOOSTED_GRID = [("maxDepth", [3, 5]), ("maxIter", [20, 50])]


def _ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ADS)


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with age and salary, a numeric label and a fold number."""
    return (_ads(spark, data_dir)
            .where(F.col("age").isNotNull() & F.col("estimated_salary").isNotNull())
            .withColumn(LABEL, F.col("purchased").cast("double"))
            .withColumn("fold", fold_column(F.col("user_id"), 3)))


def split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    inside = unit_hash(str(SPLIT_SEED), F.col("user_id")) < F.lit(TRAIN_FRACTION)
    return df.where(inside), df.where(~inside)


def feature_stages() -> list:
    return fx.feature_stages(NUMERIC, CATEGORICAL)


def _scored(model, test: DataFrame) -> DataFrame:
    """Test rows with label, positive-class score and prediction, cached
    because several metrics read them."""
    return (model.transform(test)
            .select(LABEL, mx.positive_probability().alias("score"), "prediction")
            .persist())


def _evaluate(model, test: DataFrame) -> dict:
    """Exact test ROC and PR areas, accuracy and test size, in one pass over
    the scored test rows."""
    scored = _scored(model, test)
    row = mx.binary_summary(scored, LABEL, "score", "prediction").first()
    scored.unpersist()
    return {"auc_roc": row["auc_roc"], "auc_pr": row["auc_pr"],
            "accuracy": row["accuracy"], "n_test": row["n"]}


# ---------------------------------------------------------------- split

ADS_TRAIN_TEST_SPLIT_SQL = """
SELECT user_id,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR)), 1, 8)) AS BIGINT)
                 / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split
FROM ad_responses
"""


def ads_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each response assigned to 'train' (about 80%) or 'test' by a seeded
    hash of its user id: the same whatever the partitioning or order."""
    return _ads(spark, data_dir).select(
        "user_id", split_label(F.col("user_id"), TRAIN_FRACTION, SPLIT_SEED).alias("split"))


# ---------------------------------------------------------------- features

_CATS_SQL = """cats AS (
  SELECT gender, CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, gender) - 1 AS DOUBLE) AS idx
  FROM {src} WHERE gender IS NOT NULL GROUP BY gender),
k AS (SELECT COUNT(*) AS k FROM cats)"""

GENDER_INDEX_SQL = f"""
WITH {_CATS_SQL.format(src="ad_responses")}
SELECT a.user_id, a.gender, COALESCE(cats.idx, CAST(k.k AS DOUBLE)) AS gender_idx
FROM ad_responses a LEFT JOIN cats ON a.gender = cats.gender, k
"""


def gender_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender categories numbered by falling count (ties by text); NULL and
    unseen texts get the extra index k."""
    ads = _ads(spark, data_dir).select("user_id", "gender")
    model = fx.category_indexer("gender", "gender_idx").fit(ads)
    return model.transform(ads)


GENDER_ONE_HOT_SQL = f"""
WITH {_CATS_SQL.format(src="ad_responses")}
SELECT a.user_id,
       list_transform(range(k.k), lambda j: CASE WHEN cats.idx = j THEN 1.0 ELSE 0.0 END)
         AS gender_ohe
FROM ad_responses a LEFT JOIN cats ON a.gender = cats.gender, k
"""


def gender_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """k indicator slots per row; NULL gender gives k zeros."""
    ads = _ads(spark, data_dir).select("user_id", "gender")
    stages = [fx.category_indexer("gender", "gender_idx"), fx.one_hot("gender_idx", "ohe")]
    model = Pipeline(stages=stages).fit(ads)
    return model.transform(ads).select("user_id", fx.as_array("ohe").alias("gender_ohe"))


ADS_FEATURE_FIT_SQL = f"""
WITH kept AS (SELECT * FROM ad_responses WHERE age IS NOT NULL AND estimated_salary IS NOT NULL),
{_CATS_SQL.format(src="kept")},
raw AS (
  SELECT kept.user_id,
         [CAST(age AS DOUBLE), CAST(estimated_salary AS DOUBLE)]
         || list_transform(range(k.k), lambda j: CASE WHEN cats.idx = j THEN 1.0 ELSE 0.0 END) AS v
  FROM kept LEFT JOIN cats ON kept.gender = cats.gender, k),
cells AS (SELECT user_id, UNNEST(generate_series(1, len(v))) AS pos, UNNEST(v) AS x FROM raw),
sd AS (SELECT pos, STDDEV_SAMP(x) AS s FROM cells GROUP BY pos)
SELECT user_id, list(CASE WHEN s IS NULL OR s = 0 THEN 0.0 ELSE x / s END ORDER BY cells.pos)
       AS features
FROM cells JOIN sd ON cells.pos = sd.pos GROUP BY user_id
"""


def ads_feature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit indexing, one-hot, assembly and uncentred scaling on the kept rows
    and emit each row's feature vector as an array."""
    kept = prepared(spark, data_dir)
    model = Pipeline(stages=feature_stages()).fit(kept)
    return model.transform(kept).select("user_id", fx.as_array("features").alias("features"))


ADS_CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT purchased, COUNT(*) AS n_c FROM ad_responses GROUP BY purchased),
t AS (SELECT SUM(n_c) AS n, COUNT(*) AS classes FROM c)
SELECT a.user_id, a.purchased, CAST(t.n AS DOUBLE) / (CAST(t.classes AS DOUBLE) * c.n_c) AS weight
FROM ad_responses a JOIN c ON a.purchased = c.purchased, t
"""


def ads_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training weights N / (C x N_c) that balance the purchase classes."""
    ads = _ads(spark, data_dir).select("user_id", "purchased")
    return fx.class_weights(ads, "purchased").select("user_id", "purchased", "weight")


ADS_REBALANCED_TRAINING_SQL = """
WITH c AS (SELECT purchased, COUNT(*) AS n FROM ad_responses GROUP BY purchased),
mn AS (SELECT purchased, n FROM c ORDER BY n, CAST(purchased AS VARCHAR) LIMIT 1),
mj AS (SELECT purchased, n FROM c ORDER BY n DESC, CAST(purchased AS VARCHAR) LIMIT 1)
SELECT a.user_id, a.purchased FROM ad_responses a, mn, mj
WHERE a.purchased <> mj.purchased
   OR CAST(('0x' || substr(md5('rebalance42:' || CAST(a.user_id AS VARCHAR)), 1, 8)) AS BIGINT)
      / 4294967296.0 < CAST(mn.n AS DOUBLE) / mj.n
"""


def ads_rebalanced_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """All minority-class rows and a seeded 1-in-(n_maj/n_min) subset of the
    majority class."""
    ads = _ads(spark, data_dir).select("user_id", "purchased")
    return undersample_majority(ads, "purchased", "user_id", seed=SPLIT_SEED)


# ---------------------------------------------------------------- fixed salary rule

_SALARY = """WITH s AS (SELECT purchased, CAST(estimated_salary AS DOUBLE) / 150000.0 AS score
           FROM ad_responses WHERE estimated_salary IS NOT NULL)"""
_CURVE = _SALARY + """,
c AS (SELECT score, SUM(CASE WHEN purchased = 1 THEN 1 ELSE 0 END) AS pos,
             SUM(CASE WHEN purchased = 1 THEN 0 ELSE 1 END) AS neg FROM s GROUP BY score),
r AS (SELECT score, pos, neg, SUM(pos) OVER (ORDER BY score DESC) AS tp,
             SUM(neg) OVER (ORDER BY score DESC) AS fp,
             SUM(pos) OVER () AS p, SUM(neg) OVER () AS n FROM c)"""


def _salary_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    score = F.col("estimated_salary").cast("double") / F.lit(150000.0)
    return (_ads(spark, data_dir).where(F.col("estimated_salary").isNotNull())
            .select("purchased", score.alias("score"),
                    F.when(score > 0.5, 1.0).otherwise(0.0).alias("prediction")))


SALARY_SCORE_ROC_AREA_SQL = _CURVE + """
SELECT CASE WHEN MAX(p) > 0 AND MAX(n) > 0
            THEN SUM(CAST(neg AS DOUBLE) * (2.0 * tp - pos)) / (2.0 * MAX(p) * MAX(n)) END AS auc_roc
FROM r
"""


def salary_score_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of salary / 150000 as a purchase score."""
    return mx.area_under_roc(_salary_scored(spark, data_dir), "purchased", "score")


SALARY_SCORE_PR_AREA_SQL = _CURVE + """,
q AS (SELECT *, tp - pos AS tp0, fp - neg AS fp0,
             CAST(tp AS DOUBLE) / (tp + fp) AS prec FROM r)
SELECT CASE WHEN MAX(p) > 0 THEN SUM(
         (CAST(tp AS DOUBLE) - tp0) / p *
         (prec + CASE WHEN tp0 + fp0 > 0 THEN CAST(tp0 AS DOUBLE) / (tp0 + fp0) ELSE prec END) / 2)
       END AS auc_pr
FROM q
"""


def salary_score_pr_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precision-recall area of the salary score."""
    return mx.area_under_pr(_salary_scored(spark, data_dir), "purchased", "score")


SALARY_SCORE_THRESHOLD_CURVE_SQL = _CURVE + """
SELECT score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN p > 0 THEN CAST(tp AS DOUBLE) / p END AS tpr,
       CASE WHEN n > 0 THEN CAST(fp AS DOUBLE) / n END AS fpr,
       CAST(tp AS DOUBLE) / (tp + fp) AS precision
FROM r ORDER BY threshold DESC
"""


def salary_score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and PR points of the salary score at every distinct threshold."""
    return mx.threshold_curve(_salary_scored(spark, data_dir), "purchased", "score")


SALARY_RULE_ACCURACY_SQL = _SALARY + """
SELECT AVG(CASE WHEN (CASE WHEN score > 0.5 THEN 1 ELSE 0 END) = purchased THEN 1.0 ELSE 0.0 END)
       AS accuracy FROM s
"""


def salary_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of predicting a purchase when the salary score exceeds 0.5."""
    return mx.accuracy(_salary_scored(spark, data_dir), "purchased", "prediction")


SALARY_RULE_CONFUSION_SQL = _SALARY + """
SELECT purchased, CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END AS prediction, COUNT(*) AS count
FROM s GROUP BY 1, 2 ORDER BY 1, 2
"""


def salary_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per (purchased, prediction) pair of the salary rule."""
    return mx.confusion_counts(_salary_scored(spark, data_dir), "purchased", "prediction",
                               "purchased", "prediction")


SALARY_RULE_PRECISION_RECALL_F1_SQL = _SALARY + """,
c AS (SELECT COUNT(*) FILTER (WHERE purchased = 1 AND score > 0.5) AS tp,
             COUNT(*) FILTER (WHERE purchased <> 1 AND score > 0.5) AS fp,
             COUNT(*) FILTER (WHERE purchased = 1 AND NOT score > 0.5) AS fn FROM s),
pr AS (SELECT CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
              CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) END AS recall FROM c)
SELECT precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM pr
"""


def salary_rule_precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the purchase class under the salary rule."""
    return mx.precision_recall_f1(_salary_scored(spark, data_dir), "purchased", "prediction")


# ---------------------------------------------------------------- models

def logistic_baseline_report(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Baseline logistic regression: summary row and test confusion counts."""
    data = prepared(spark, data_dir)
    train, test = split(data)
    model = Pipeline(stages=feature_stages() + [mdl.logistic(LABEL)]).fit(train)
    scored = _scored(model, test)
    sizes = {r["part"]: r["n"] for r in data.groupBy(
        F.when(unit_hash(str(SPLIT_SEED), F.col("user_id")) < TRAIN_FRACTION, "train")
        .otherwise("test").alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    summary = mx.binary_summary(scored, LABEL, "score", "prediction").first()
    row = (sizes.get("train", 0), sizes.get("test", 0),
           summary["auc_roc"], summary["auc_pr"], summary["accuracy"])
    summary = spark.createDataFrame(
        [row], "n_train bigint, n_test bigint, auc_roc double, auc_pr double, accuracy double")
    confusion = mx.confusion_counts(scored, LABEL, "prediction", "actual", "predicted")
    return {"summary": summary, "confusion": confusion, "model": model}


def ads_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC area, PR area and accuracy of a baseline logistic regression.

    The confusion counts of the same rows are reported in the temporary view
    ``ads_logistic_baseline_confusion`` (actual, predicted, count)."""
    report = logistic_baseline_report(spark, data_dir)
    counts = report["confusion"]
    spark.createDataFrame(counts.collect(), counts.schema).createOrReplaceTempView(
        "ads_logistic_baseline_confusion")
    return report["summary"]


def _tuning_rows(result, test: DataFrame, names: list[tuple[str, str, str]]) -> list[tuple]:
    best_eval = _evaluate(result.best_model, test)
    rows = []
    for i, point in enumerate(result.points):
        values = []
        for param, _, kind in names:
            v = point[param]
            values.append(int(v) if kind == "int" else float(v))
        is_best = i == result.best_index
        rows.append((*values, float(point["cv_metric"]), is_best,
                     best_eval["auc_roc"] if is_best else None))
    return rows


def _tune(spark: SparkSession, data_dir: str, estimator, grid) -> tuple:
    data = prepared(spark, data_dir)
    train, test = split(data)
    train = train.persist()
    if isinstance(estimator, GBTClassifier):
        values = dict(grid)
        result = cross_validate_boosted(train, feature_stages(), estimator, values["maxDepth"], values["maxIter"])
    else:
        result = cross_validate(train, feature_stages(), estimator, grid, fold_col="fold")
    train.unpersist()
    return result, test


def ads_logistic_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-fold cross-validated ROC area over regularisation x elastic-net
    mixing; the winner is refit on all training rows and scored on test."""
    result, test = _tune(spark, data_dir, mdl.logistic(LABEL), LOGISTIC_GRID)
    rows = _tuning_rows(result, test, [("regParam", "reg_param", "float"),
                                       ("elasticNetParam", "elastic_net", "float")])
    return spark.createDataFrame(rows, "reg_param double, elastic_net double, cv_auc double, "
                                       "is_best boolean, test_auc double")


def ads_forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-fold cross-validated ROC area of forests over trees x depth."""
    result, test = _tune(spark, data_dir, mdl.forest_classifier(LABEL), FOREST_GRID)
    rows = _tuning_rows(result, test, [("numTrees", "num_trees", "int"),
                                       ("maxDepth", "max_depth", "int")])
    return spark.createDataFrame(rows, "num_trees int, max_depth int, cv_auc double, "
                                       "is_best boolean, test_auc double")


def ads_boosted_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-fold cross-validated ROC area of boosted trees over depth x rounds."""
    result, test = _tune(spark, data_dir, mdl.boosted_classifier(LABEL), BOOSTED_GRID)
    rows = _tuning_rows(result, test, [("maxDepth", "max_depth", "int"),
                                       ("maxIter", "max_iter", "int")])
    return spark.createDataFrame(rows, "max_depth int, max_iter int, cv_auc double, "
                                       "is_best boolean, test_auc double")


def _compare(spark: SparkSession, data_dir: str, named: list[tuple[str, object]]) -> list[dict]:
    """Fit the feature stages once on the training rows, then each estimator
    on the same cached feature table; score all models on the same test
    rows in one grouped pass."""
    data = prepared(spark, data_dir)
    train, test = split(data)
    features = Pipeline(stages=feature_stages()).fit(train)
    train_x = features.transform(train).persist()
    test_x = features.transform(test).persist()
    fitted = [(name, est.fit(train_x)) for name, est in named]
    scores = {r["model"]: r for r in mx.compare_classifiers(fitted, test_x, LABEL).collect()}
    train_x.unpersist()
    test_x.unpersist()
    return [{"model": name, "fitted": PipelineModel(stages=features.stages + [m]),
             "auc_roc": scores[name]["auc_roc"], "accuracy": scores[name]["accuracy"],
             "n_test": scores[name]["n_test"]} for name, m in fitted]


def ads_forest_boosted_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default forest and boosted classifiers on the same split: held-out
    ROC area and accuracy."""
    res = _compare(spark, data_dir, [("RandomForest", mdl.forest_classifier(LABEL)),
                                     ("GBT", mdl.boosted_classifier(LABEL))])
    return spark.createDataFrame([(r["model"], r["auc_roc"], r["accuracy"]) for r in res],
                                 "model string, auc_roc double, accuracy double")


def ads_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression, forest and boosted trees on one held-out set."""
    res = _compare(spark, data_dir, [("LogisticRegression", mdl.logistic(LABEL)),
                                     ("RandomForest", mdl.forest_classifier(LABEL)),
                                     ("GBT", mdl.boosted_classifier(LABEL))])
    return spark.createDataFrame(
        [(r["model"], r["auc_roc"], r["accuracy"], r["n_test"]) for r in res],
        "model string, auc_roc double, accuracy double, n_test bigint")


def ads_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single trees split by Gini and by entropy, compared on held-out rows."""
    res = _compare(spark, data_dir, [(imp, mdl.decision_tree(LABEL, impurity=imp))
                                     for imp in ("gini", "entropy")])
    rows = [(r["model"], r["fitted"].stages[-1].depth, r["fitted"].stages[-1].numNodes,
             r["auc_roc"], r["accuracy"]) for r in res]
    return spark.createDataFrame(
        rows, "impurity string, depth int, num_nodes int, auc_roc double, accuracy double")


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each named feature slot in the default forest."""
    data = prepared(spark, data_dir)
    train, _ = split(data)
    model = Pipeline(stages=feature_stages() + [mdl.forest_classifier(LABEL)]).fit(train)
    names = [n.replace("gender_ohe_", "gender_", 1) for n in fx.slot_names(model, train)]
    return mdl.feature_importances(spark, model.stages[-1], names)


def model_save_load_scoring(spark: SparkSession, data_dir: str, root: str | None = None,
                            name: str = "ads_purchase", version: int = 1) -> DataFrame:
    """Fit the whole pipeline on all kept rows, save it as version N
    (replacing it), load the saved copy and score every kept row with it."""
    root = root or fresh_dir(spark, "models")
    data = prepared(spark, data_dir)
    model = Pipeline(stages=feature_stages() + [mdl.logistic(LABEL)]).fit(data)
    path = mdl.save_model(model, root, name, version, overwrite=True)
    loaded = PipelineModel.load(path)
    return loaded.transform(data).select(
        "user_id", mx.positive_probability().alias("probability"), "prediction")


# ---------------------------------------------------------------- recorded runs

def _runs_dir(spark: SparkSession, runs_path: str | None) -> tuple[str, str]:
    """The run table to append to (a new one unless given) and a folder for models."""
    return runs_path or fresh_dir(spark, "runs"), fresh_dir(spark, "models")


def tracked_baseline_vs_tuned(spark: SparkSession, data_dir: str,
                              experiment: str = "ads_logistic",
                              runs_path: str | None = None) -> DataFrame:
    """Record a baseline and a cross-validated logistic regression as runs
    (params, held-out ROC area, saved pipelines) and compare them.  With
    ``runs_path`` the runs are appended to that run table."""
    runs_path, models_root = _runs_dir(spark, runs_path)
    data = prepared(spark, data_dir)
    train, test = split(data)
    train, test = train.persist(), test.persist()

    def evaluate(model):
        e = _evaluate(model, test)
        return {"test_auc": e["auc_roc"], "accuracy": e["accuracy"]}

    tracking.recorded_fit(spark, runs_path, models_root, experiment, "baseline_lr",
                          "ads_baseline_lr", feature_stages(),
                          mdl.logistic(LABEL, regParam=0.0), train, evaluate)
    start = tracking.utc_now()
    result = cross_validate(train, feature_stages(), mdl.logistic(LABEL), LOGISTIC_GRID)
    # Cross-validation already refit the winner on all training rows.
    tracking.record_model(spark, runs_path, models_root, experiment, "tuned_lr", "ads_tuned_lr",
                          result.best_model, evaluate(result.best_model), start,
                          "LogisticRegression")
    train.unpersist()
    test.unpersist()
    runs = tracking.latest_runs(tracking.read_runs(spark, runs_path))
    baseline = F.col("run_name") == "baseline_lr"
    return (runs.where(F.col("experiment") == experiment).select(
        "run_name", tracking.param("model").alias("model"),
        tracking.param("regParam").cast("double").alias("reg_param"),
        F.when(~baseline, tracking.param("elasticNetParam").cast("double")).alias("elastic_net"),
        tracking.metric("test_auc").alias("test_auc")).orderBy("run_name"))


def ensemble_tuning_selection(spark: SparkSession, data_dir: str,
                              experiment: str = "ads_ensembles",
                              runs_path: str | None = None) -> DataFrame:
    """Tune forest and boosted classifiers by cross-validation, save and
    record each family's best as a run (appended to ``runs_path`` if given),
    and choose the family by its CV score."""
    runs_path, models_root = _runs_dir(spark, runs_path)
    rows = []
    for family, est, grid in (("RandomForest", mdl.forest_classifier(LABEL), FOREST_GRID),
                              ("GBT", mdl.boosted_classifier(LABEL), BOOSTED_GRID)):
        start = tracking.utc_now()
        result, test = _tune(spark, data_dir, est, grid)
        best = result.points[result.best_index]
        test_eval = _evaluate(result.best_model, test)
        tracking.record_model(spark, runs_path, models_root, experiment, f"{family.lower()}_tuned",
                              f"{experiment}_{family.lower()}", result.best_model,
                              {"cv_best_auc": best["cv_metric"], "test_auc": test_eval["auc_roc"],
                               "accuracy": test_eval["accuracy"]}, start, type(est).__name__)
        rows.append((family, best.get("numTrees"), best.get("maxDepth"), best.get("maxIter"),
                     float(best["cv_metric"]), test_eval["auc_roc"]))
    top = max(r[4] for r in rows)
    chosen = next(r[0] for r in rows if r[4] == top)
    out = [(f, None if t is None else int(t), int(d), None if i is None else int(i), cv, ta,
            f == chosen) for f, t, d, i, cv, ta in rows]
    return spark.createDataFrame(
        out, "family string, num_trees int, max_depth int, max_iter int, cv_auc double, "
             "test_auc double, chosen boolean")


def recorded_training_run(spark: SparkSession, data_dir: str, experiment: str = "ads_classifier",
                          run_name: str = "baseline_lr", model_name: str = "ads_classifier_lr",
                          estimator=None, runs_path: str | None = None) -> DataFrame:
    """Train and evaluate one estimator, save its pipeline as the model's
    next version and append a run record to the run table at ``runs_path``.
    A table that holds no runs yet starts as the exported run log.  Returns
    the appended record."""
    runs_path, models_root = _runs_dir(spark, runs_path)
    if tracking.read_runs(spark, runs_path).isEmpty():
        tracking.import_runs(read_table(spark, data_dir, "run_log"), runs_path)
    data = prepared(spark, data_dir)
    train, test = split(data)
    est = estimator or mdl.logistic(LABEL)

    def evaluate(model):
        e = _evaluate(model, test)
        return {"test_auc": e["auc_roc"], "accuracy": e["accuracy"]}

    record = tracking.recorded_fit(spark, runs_path, models_root, experiment, run_name,
                                   model_name, feature_stages(), est, train, evaluate)
    run_id = record.first()["run_id"]
    return tracking.read_runs(spark, runs_path).where(F.col("run_id") == run_id)


def run_table_search(spark: SparkSession, data_dir: str, experiment: str = "ads_classifier",
                     runs_path: str | None = None) -> DataFrame:
    """Train and record a logistic regression and a forest, then search the
    run table for all runs of the experiment, best test ROC area first.

    The run table at ``runs_path`` lasts: later calls append to it.  One that
    holds no runs yet starts with the final records of the exported log."""
    runs_path, _ = _runs_dir(spark, runs_path)
    if tracking.read_runs(spark, runs_path).isEmpty():
        tracking.import_runs(tracking.latest_runs(read_table(spark, data_dir, "run_log")), runs_path)
    for run_name, model_name, estimator in (("baseline_lr", "ads_classifier_lr", mdl.logistic(LABEL)),
                                            ("rf_default", "ads_classifier_rf", mdl.forest_classifier(LABEL))):
        recorded_training_run(spark, data_dir, experiment, run_name, model_name, estimator, runs_path)
    return tracking.compare_runs(tracking.read_runs(spark, runs_path), experiment, ["model_path"]).select(
        "run_id", "run_name", "status", "start_time", "model", "test_auc", "accuracy", "model_path")


def tuned_ensemble_scoring(spark: SparkSession, data_dir: str, experiment: str = "ads_ensembles",
                           runs_path: str | None = None) -> DataFrame:
    """Tune and save both ensembles, load the chosen one and score every
    response that has an age and a salary."""
    runs_path, _ = _runs_dir(spark, runs_path)
    family = ensemble_tuning_selection(spark, data_dir, experiment, runs_path).where("chosen").first()["family"]
    runs = tracking.read_runs(spark, runs_path).where(
        (F.col("experiment") == experiment) & (F.col("run_name") == f"{family.lower()}_tuned"))
    model = PipelineModel.load(runs.orderBy(F.desc("start_time")).first()["model_path"])
    probability = mx.positive_probability()
    return model.transform(prepared(spark, data_dir)).select(
        "user_id", split_label(F.col("user_id"), TRAIN_FRACTION, SPLIT_SEED).alias("split"), F.lit(family).alias("family"),
        probability.alias("probability"), F.when(probability > 0.5, 1.0).otherwise(0.0).alias("prediction"))


ADS_OVERSAMPLED_TRAINING_SQL = """
WITH c AS (SELECT purchased, COUNT(*) AS n FROM ad_responses GROUP BY purchased),
m AS (SELECT MAX(n) AS n_max FROM c),
r AS (SELECT a.user_id, a.purchased, CAST(m.n_max AS DOUBLE) / c.n AS ratio,
             CAST(('0x' || substr(md5('oversample42:' || CAST(a.user_id AS VARCHAR)), 1, 8))
                  AS BIGINT) / 4294967296.0 AS u
      FROM ad_responses a JOIN c ON a.purchased = c.purchased, m),
k AS (SELECT user_id, purchased,
             CAST(floor(ratio) AS BIGINT) + CASE WHEN u < ratio - floor(ratio) THEN 1 ELSE 0 END
             AS copies FROM r)
SELECT user_id, purchased FROM (SELECT user_id, purchased, unnest(range(copies)) AS i FROM k)
"""


def ads_oversampled_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every response, with rows of the smaller purchase class repeated so
    each class reaches about the size of the larger one (seeded)."""
    ads = _ads(spark, data_dir).select("user_id", "purchased")
    return oversample_minority(ads, "purchased", "user_id", seed=SPLIT_SEED)
