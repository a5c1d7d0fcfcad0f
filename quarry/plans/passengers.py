"""Jobs over the ship passenger list: filters, groups, profiles, a lookup
join and the Parquet conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.explore import describe_columns, summarize_columns
from quarry.session import fresh_dir
from quarry.sources.files import lookup_table, read_parquet_columns, read_table, write_parquet

PASSENGERS = "passengers"
ANALYSIS_COLUMNS = ["passenger_id", "survived", "pclass", "sex", "age", "fare"]

# Travel class labels: (pclass, class_label).
CLASS_LABELS = [(1, "1st"), (2, "2nd"), (3, "3rd")]


def _passengers(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, PASSENGERS, list(cols) if cols else None)


SURVIVORS_SQL = "SELECT * FROM passengers WHERE survived = 1"


def survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _passengers(spark, data_dir).where(F.col("survived") == 1)


FIRST_CLASS_AGED_30_PLUS_SQL = "SELECT * FROM passengers WHERE pclass = 1 AND age >= 30"


def first_class_aged_30_plus(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-class passengers aged 30 or more; NULL age never qualifies."""
    return _passengers(spark, data_dir).where((F.col("pclass") == 1) & (F.col("age") >= 30))


PASSENGERS_BY_CLASS_SQL = """
SELECT pclass, COUNT(*) AS cnt, AVG(fare) AS avg_fare, MAX(age) AS max_age
FROM passengers GROUP BY pclass ORDER BY pclass
"""


def passengers_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger count, mean fare and oldest age per class."""
    return (_passengers(spark, data_dir, "pclass", "fare", "age").groupBy("pclass")
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg("fare").alias("avg_fare"),
                 F.max("age").alias("max_age"))
            .orderBy(F.asc_nulls_last("pclass")))


SURVIVORS_BY_SEX_SQL = """
SELECT sex, COUNT(*) AS count FROM passengers WHERE survived = 1
GROUP BY sex ORDER BY count DESC
"""


def survivors_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors per sex text, most frequent first."""
    return (_passengers(spark, data_dir, "sex", "survived").where(F.col("survived") == 1)
            .groupBy("sex").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_last("sex")))


PASSENGERS_DESCRIBE_SQL = """
SELECT 'age' AS column_name, COUNT(age) AS count, AVG(age) AS mean, STDDEV_SAMP(age) AS stddev,
       MIN(age) AS min, MAX(age) AS max FROM passengers
UNION ALL
SELECT 'fare', COUNT(fare), AVG(fare), STDDEV_SAMP(fare), MIN(fare), MAX(fare) FROM passengers
"""


def passengers_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample stddev, min and max of age and fare."""
    return describe_columns(_passengers(spark, data_dir, "age", "fare"), ["age", "fare"])


_NUMERIC = ["passenger_id", "survived", "pclass", "age", "sib_sp", "parch", "fare"]

PASSENGERS_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean,
       STDDEV_SAMP({c}) AS stddev, CAST(MIN({c}) AS DOUBLE) AS min,
       CAST(quantile_disc({c}, 0.25) AS DOUBLE) AS q1,
       CAST(quantile_disc({c}, 0.5) AS DOUBLE) AS median,
       CAST(quantile_disc({c}, 0.75) AS DOUBLE) AS q3, CAST(MAX({c}) AS DOUBLE) AS max
FROM passengers""" for c in _NUMERIC)


def passengers_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric summary with exact quartiles for each numeric column."""
    return summarize_columns(_passengers(spark, data_dir, *_NUMERIC), _NUMERIC)


PASSENGER_CLASS_LABELS_SQL = """
SELECT p.passenger_id, p.pclass, l.class_label, p.fare
FROM passengers p JOIN (VALUES (1, '1st'), (2, '2nd'), (3, '3rd')) l(pclass, class_label)
ON p.pclass = l.pclass
"""


def passenger_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class label from a three-row literal lookup (broadcast: its size is
    fixed) attached by an inner join on pclass."""
    labels = lookup_table(spark, CLASS_LABELS, "pclass int, class_label string")
    return (_passengers(spark, data_dir, "passenger_id", "pclass", "fare")
            .join(F.broadcast(labels), "pclass", "inner")
            .select("passenger_id", "pclass", "class_label", "fare"))


PASSENGERS_PARQUET_CONVERSION_SQL = """
SELECT passenger_id, survived, pclass, sex, age, fare FROM passengers
"""


def passengers_parquet_conversion(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Write the whole passenger list as Parquet (replacing earlier output
    at ``out_dir``), then read back only the analysis columns."""
    out_dir = out_dir or fresh_dir(spark, "passengers_parquet")
    write_parquet(_passengers(spark, data_dir), out_dir, mode="overwrite")
    return read_parquet_columns(spark, out_dir, ANALYSIS_COLUMNS)


PASSENGER_DERIVED_FEATURES_SQL = r"""
WITH t AS (SELECT ticket, COUNT(*) AS n FROM passengers GROUP BY ticket),
p AS (SELECT *, trim(coalesce(cabin, ''), ' ') AS place, regexp_extract(name, '^[^,]*,([^.]*)\.', 1) AS own FROM passengers)
SELECT passenger_id, CASE WHEN contains(name, ',') THEN trim(split_part(name, ',', 1), ' ') END AS surname,
       CASE WHEN regexp_matches(name, '^[^,]*,[^.]*\.') THEN trim(own, ' ') END AS title, CAST(sib_sp + parch + 1 AS BIGINT) AS family_size,
       t.n AS ticket_group, fare / t.n AS fare_per_person, nullif(left(place, 1), '') AS deck,
       CASE WHEN place = '' THEN 0 ELSE len(regexp_split_to_array(place, ' +')) END AS cabins
FROM p JOIN t ON p.ticket = t.ticket
"""


def passenger_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surname and title, family and ticket group sizes, fare per person, deck
    and number of cabins, which survival models usually add."""
    rows = _passengers(spark, data_dir, "passenger_id", "name", "sib_sp", "parch", "ticket", "fare", "cabin")
    groups = rows.groupBy("ticket").agg(F.count(F.lit(1)).alias("ticket_group"))
    titled, place = r"^[^,]*,([^.]*)\.", F.trim(F.coalesce("cabin", F.lit("")))
    return rows.join(groups, "ticket").select(
        "passenger_id", F.when(F.col("name").contains(","), F.trim(F.substring_index("name", ",", 1))).alias("surname"),
        F.when(F.col("name").rlike(titled), F.trim(F.regexp_extract("name", titled, 1))).alias("title"),
        (F.col("sib_sp").cast("bigint") + F.col("parch") + 1).alias("family_size"), "ticket_group",
        (F.col("fare") / F.col("ticket_group")).alias("fare_per_person"), F.when(place != "", F.left(place, F.lit(1))).alias("deck"),
        F.when(place != "", F.size(F.split(place, " +"))).otherwise(0).alias("cabins"))
