"""Jobs over the movie ratings table (the largest table, skewed by movie).

Per-movie and per-month statistics are plain grouped aggregates: Spark
combines each group inside every map task before the shuffle, so the
movie holding a tenth of all rows sends one partial row per task.
Samples and quantiles avoid global sorts (see
:mod:`quarry.operators.sampling` and :mod:`quarry.operators.explore`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import epoch_to_timestamp, round_mean
from quarry.operators.explore import approx_quantiles, histogram
from quarry.operators.sampling import row_identity, sample_exact
from quarry.session import fresh_dir, in_utc, work_root
from quarry.sources import catalog
from quarry.sources.files import read_table, table_path
from quarry.sources.snapshots import append_snapshot, read_snapshot

RATINGS = "movie_ratings"
RATING_COLUMNS = "user_id bigint, movie_id int, rating float, time_recorded bigint"


def _ratings(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, RATINGS, list(cols) if cols else None)


RATINGS_ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM movie_ratings"


def ratings_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rating rows, repeats and rows with nulls included."""
    return _ratings(spark, data_dir).agg(F.count(F.lit(1)).alias("row_count"))


def ratings_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any n rating rows for a quick look (reads only the first splits)."""
    return _ratings(spark, data_dir).limit(n)


MOVIE_RATING_SUMMARY_SQL = """
SELECT movie_id, COUNT(rating) AS rating_count, AVG(rating) AS avg_rating,
       MAX(rating) AS max_rating
FROM movie_ratings GROUP BY movie_id
"""


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie (NULL movie as one group): count, mean and maximum of the
    non-null ratings."""
    return (_ratings(spark, data_dir, "movie_id", "rating").groupBy("movie_id")
            .agg(F.count("rating").alias("rating_count"),
                 F.avg("rating").alias("avg_rating"),
                 F.max("rating").alias("max_rating")))


RATINGS_BY_MONTH_SQL = """
SELECT CAST(month(to_timestamp(time_recorded) AT TIME ZONE 'UTC') AS INT) AS month,
       CAST(ROUND(CAST(AVG(rating) AS DECIMAL(38,12)), 3) AS DOUBLE) AS avg_rating
FROM movie_ratings GROUP BY 1 ORDER BY avg_rating ASC
"""


def month_of_epoch(col: str = "time_recorded"):
    return F.month(epoch_to_timestamp(col))


@in_utc
def ratings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per month of the year (UTC, years pooled; NULL time is
    its own row), rounded half up to 3 places, lowest first."""
    return (_ratings(spark, data_dir, "rating", "time_recorded")
            .groupBy(month_of_epoch().alias("month"))
            .agg(round_mean("rating", 3).alias("avg_rating"))
            .orderBy(F.asc_nulls_last("avg_rating"), F.asc_nulls_last("month")))


RATINGS_CALENDAR_MONTH_TREND_SQL = """
SELECT CAST(year(to_timestamp(time_recorded) AT TIME ZONE 'UTC') AS INT) AS year,
       CAST(month(to_timestamp(time_recorded) AT TIME ZONE 'UTC') AS INT) AS month,
       CAST(ROUND(CAST(AVG(rating) AS DECIMAL(38,12)), 3) AS DOUBLE) AS avg_rating,
       COUNT(rating) AS rating_count
FROM movie_ratings GROUP BY 1, 2
"""


@in_utc
def ratings_calendar_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and number of ratings per calendar year and month (UTC),
    in order of time; ratings without a time are one row at the end."""
    at = epoch_to_timestamp("time_recorded")
    return (_ratings(spark, data_dir, "rating", "time_recorded")
            .groupBy(F.year(at).alias("year"), F.month(at).alias("month"))
            .agg(round_mean("rating", 3).alias("avg_rating"), F.count("rating").alias("rating_count"))
            .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month")))


RATINGS_TIMESTAMPED_SQL = """
SELECT user_id, movie_id, rating, to_timestamp(time_recorded) AS recorded_at
FROM movie_ratings
"""


@in_utc
def ratings_timestamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with epoch seconds turned into a timestamp."""
    return _ratings(spark, data_dir).select(
        "user_id", "movie_id", "rating",
        epoch_to_timestamp("time_recorded").alias("recorded_at"))


def _edges_sql(table: str, col: str) -> str:
    return f"""
WITH v AS (SELECT CAST({col} AS DOUBLE) AS v FROM {table}
           WHERE {col} IS NOT NULL AND NOT isnan({col})),
b AS (SELECT MIN(v) AS lo, MAX(v) AS hi FROM v),
e AS (SELECT lo, (hi - lo) / 10 AS w FROM b),
bins AS (SELECT CAST(i AS INT) AS bin, lo + i * w AS lower, lo + (i + 1) * w AS upper
         FROM e, range(0, 10) r(i)),
c AS (SELECT CASE WHEN w = 0 THEN 0 ELSE
                CAST(len(list_filter(list_transform(range(1, 10), lambda i: lo + i * w),
                                     lambda x: v >= x)) AS INT) END AS bin, COUNT(*) AS n
      FROM v, e GROUP BY 1)
SELECT bins.bin, lower, upper, CAST(COALESCE(n, 0) AS BIGINT) AS count
FROM bins LEFT JOIN c ON bins.bin = c.bin ORDER BY bins.bin
"""


RATING_HISTOGRAM_SQL = _edges_sql("movie_ratings", "rating")


def rating_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of all non-null ratings, empty bins kept."""
    return histogram(_ratings(spark, data_dir, "rating"), "rating", bins)


def one_percent_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                       seed: int = 42) -> DataFrame:
    """Exactly floor(fraction x rows) rating rows, uniformly, seeded.

    Each row is identified by its file and position, so copies of the same
    rating are drawn independently and the draw ignores partitioning.
    """
    rows = row_identity(_ratings(spark, data_dir), table_path(data_dir, RATINGS))
    sample = sample_exact(rows, fraction=fraction, seed=seed,
                          identity=["_src_file", "_src_row"])
    return sample.drop("_src_file", "_src_row")


def ratings_one_percent_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded uniform sample of exactly one percent of the rating rows."""
    return one_percent_sample(spark, data_dir)


def rating_sample_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histogram of the ratings in the one percent sample.

    The sample is written once to the shared checkpoint folder, so the
    histogram's two passes (bounds, then counts) read the small sample
    instead of drawing it from the whole table twice.
    """
    work_root(spark)
    sample = one_percent_sample(spark, data_dir).select("rating").checkpoint(eager=True)
    return histogram(sample, "rating", 10)


def rating_quartiles_approx(spark: SparkSession, data_dir: str,
                            relative_error: float = 0.001) -> DataFrame:
    """Approximate quartiles of all non-null ratings from one sketch pass."""
    return approx_quantiles(_ratings(spark, data_dir, "rating"), "rating",
                            [0.25, 0.5, 0.75], ["q1", "median", "q3"], relative_error)


RATINGS_QUALITY_CHECK_SQL = """
WITH g AS (SELECT user_id, movie_id, rating, time_recorded, COUNT(*) AS n
           FROM movie_ratings GROUP BY ALL),
p AS (SELECT user_id, movie_id, COUNT(*) AS d, SUM(n) AS rows_
      FROM g WHERE movie_id IS NOT NULL GROUP BY ALL)
SELECT 'null_rating' AS "check", CAST(COALESCE(SUM(n) FILTER (WHERE rating IS NULL), 0) AS BIGINT) AS bad_rows FROM g
UNION ALL SELECT 'rating_out_of_range', CAST(COALESCE(SUM(n) FILTER (WHERE rating IS NOT NULL AND NOT (
  rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2))), 0) AS BIGINT) FROM g
UNION ALL SELECT 'null_time', CAST(COALESCE(SUM(n) FILTER (WHERE time_recorded IS NULL), 0) AS BIGINT) FROM g
UNION ALL SELECT 'null_movie', CAST(COALESCE(SUM(n) FILTER (WHERE movie_id IS NULL), 0) AS BIGINT) FROM g
UNION ALL SELECT 'repeated_row', CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) FROM g
UNION ALL SELECT 'rerated_pair', CAST(COALESCE(SUM(rows_) FILTER (WHERE d > 1), 0) AS BIGINT) FROM p
"""

QUALITY_CHECKS = ("null_rating", "rating_out_of_range", "null_time", "null_movie",
                  "repeated_row", "rerated_pair")


def valid_rating(col: str = "rating"):
    """A rating is valid when it is one of 0.5, 1.0, ..., 5.0."""
    r = F.col(col)
    return (r >= 0.5) & (r <= 5.0) & ((r * 2) == F.floor(r * 2))


def ratings_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each validity check, all six checks always present.

    One scan: the table is reduced to distinct rows with their multiplicity,
    those to (user, movie) pairs carrying the per-check row counts, and a
    last aggregation adds them up.  Both reductions combine inside each map
    task first, so a group of copies holding a third of the table costs one
    partial row per task.
    """
    cols = ["user_id", "movie_id", "rating", "time_recorded"]
    g = _ratings(spark, data_dir).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))

    def n_if(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0)))

    pairs = g.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("d"), F.sum("n").alias("rows"),
        n_if(F.col("rating").isNull()).alias("null_rating"),
        n_if(F.col("rating").isNotNull() & ~F.coalesce(valid_rating(), F.lit(False)))
        .alias("rating_out_of_range"),
        n_if(F.col("time_recorded").isNull()).alias("null_time"),
        F.sum(F.col("n") - 1).alias("repeated_row"))
    keyed = F.col("movie_id").isNotNull() & F.col("user_id").isNotNull()
    totals = pairs.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("null_rating", "rating_out_of_range", "null_time")],
        F.coalesce(F.sum(F.when(F.col("movie_id").isNull(), F.col("rows"))), F.lit(0))
        .cast("bigint").alias("null_movie"),
        F.coalesce(F.sum("repeated_row"), F.lit(0)).cast("bigint").alias("repeated_row"),
        F.coalesce(F.sum(F.when(keyed & (F.col("d") > 1), F.col("rows"))), F.lit(0))
        .cast("bigint").alias("rerated_pair"))
    stacked = totals.unpivot([], list(QUALITY_CHECKS), "check", "bad_rows")
    order = F.array_position(F.array(*[F.lit(c) for c in QUALITY_CHECKS]), F.col("check"))
    return stacked.orderBy(order)


# ---------------------------------------------------------------- tables

RATINGS_TABLE_REGISTER_SQL = "SELECT * FROM movie_ratings"


def ratings_table_register(spark: SparkSession, data_dir: str,
                           name: str = "movie_ratings_ext") -> DataFrame:
    """Drop and re-create an external table with declared column types over
    the existing ratings files, then read every row through its name."""
    return catalog.create_typed_table(spark, name, table_path(data_dir, RATINGS),
                                      RATING_COLUMNS, fmt="parquet", replace=True)


# ---------------------------------------------------------------- upsert

RATINGS_LATEST_UPSERT_SQL = """
SELECT user_id, movie_id,
       arg_max(rating, (time_recorded, rating)) AS rating,
       MAX(time_recorded) AS time_recorded
FROM movie_ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND time_recorded IS NOT NULL
GROUP BY user_id, movie_id
"""

def latest_ratings(df: DataFrame) -> DataFrame:
    """One row per (user, movie): the largest time, then the largest rating.

    Time and rating are compared as one value, so the rows are shuffled once,
    after each task has reduced its own.  Ratings without a time don't count."""
    latest = F.max(F.when(F.col("time_recorded").isNotNull(), F.struct("time_recorded", "rating")))
    return (df.groupBy("user_id", "movie_id").agg(latest.alias("latest"))
            .select("user_id", "movie_id", "latest.rating", "latest.time_recorded"))


def merge_batch(path: str, batch: DataFrame) -> None:
    """Merge one batch of ratings into the current-ratings table at ``path``.

    Only the batch is written; what it replaces is left out when reading and
    dropped when parts of the table are merged.  Merging a batch again changes
    nothing, and readers always see a complete table."""
    append_snapshot(latest_ratings(batch.dropna(subset=["movie_id", "rating", "time_recorded"])), path, latest_ratings)


def current_ratings(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`merge_batch` keeps: one row per user and movie."""
    return latest_ratings(read_snapshot(spark, path, RATING_COLUMNS))


def in_batches(rows: DataFrame, batches: int) -> DataFrame:
    """Number rows of known file and position (see ``row_identity``) by ``batch``:
    consecutive stretches of about equal size, in file order."""
    sizes = rows.groupBy("_src_file").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("_src_file")) - F.col("n")
    starts = sizes.select("_src_file", before.alias("start"), F.sum("n").over(Window.partitionBy()).alias("total"))
    place = (F.col("start") + F.col("_src_row")) * batches / F.col("total")
    return rows.join(starts, "_src_file").withColumn("batch", F.floor(place).cast("int")).drop("_src_file", "_src_row", "start", "total")


def ratings_latest_upsert(spark: SparkSession, data_dir: str, batches: int = 4,
                          table: str = "current_ratings", path: str | None = None) -> DataFrame:
    """Merge the ratings, cut into ``batches`` consecutive batches in file
    order, one after another into a persistent current-ratings table.

    The table lies at ``path``, where later calls find and extend it; without
    a path each call starts a new one.  ``table`` names a view of it."""
    path = path or fresh_dir(spark, "current_ratings")
    rows = row_identity(_ratings(spark, data_dir), table_path(data_dir, RATINGS))
    # Written once by batch, so that each merge reads its own batch only.
    staged = fresh_dir(spark, "rating_batches")
    in_batches(rows, batches).hint("rebalance", "batch").write.partitionBy("batch").parquet(staged)
    for n in range(batches):
        merge_batch(path, spark.read.schema(RATING_COLUMNS + ", batch int").parquet(staged).where(F.col("batch") == n).drop("batch"))
    return catalog.create_view(spark, table, current_ratings(spark, path))


RATINGS_USER_ACTIVITY_SQL = """
SELECT user_id, COUNT(*) AS row_count, COUNT(rating) AS rating_count, AVG(rating) AS avg_rating,
       to_timestamp(MIN(time_recorded)) AS first_rated_at,
       to_timestamp(MAX(time_recorded)) AS last_rated_at
FROM movie_ratings GROUP BY user_id
"""


@in_utc
def ratings_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rows, non-null ratings, mean rating and first and last
    rating time, most active first.  Shows the heavy tail of user activity
    (and automated raters) before per-user analysis."""
    return (_ratings(spark, data_dir, "user_id", "rating", "time_recorded").groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count("rating").alias("rating_count"),
                 F.avg("rating").alias("avg_rating"),
                 epoch_to_timestamp(F.min("time_recorded")).alias("first_rated_at"),
                 epoch_to_timestamp(F.max("time_recorded")).alias("last_rated_at"))
            .orderBy(F.desc("row_count"), "user_id"))
