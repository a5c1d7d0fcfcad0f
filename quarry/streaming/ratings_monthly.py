"""Month-of-year rating averages kept current while ratings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalar import epoch_to_timestamp
from quarry.session import fresh_dir, in_utc
from quarry.sources.files import table_path
from quarry.sources.snapshots import read_snapshot
from quarry.streaming.running import file_stream, run_until_caught_up

RATING_SCHEMA = "user_id bigint, movie_id int, rating float, time_recorded bigint"


def monthly_state(ratings: DataFrame) -> DataFrame:
    """Running sum and count of non-null ratings per month of the year
    (UTC); NULL time is its own group.  Sums and counts merge exactly
    across batches, unlike averages."""
    return (ratings.groupBy(F.month(epoch_to_timestamp("time_recorded")).alias("month"))
            .agg(F.sum(F.col("rating").cast("double")).alias("rating_sum"),
                 F.count("rating").alias("rating_count")))


def monthly_averages(state: DataFrame) -> DataFrame:
    """Rounded mean rating per month from the running state, lowest first."""
    mean = F.try_divide(F.col("rating_sum"), F.col("rating_count").cast("double"))
    return (state.select("month", F.round(mean.cast("decimal(38,12)"), 3).cast("double")
                         .alias("avg_rating"))
            .orderBy(F.asc_nulls_last("avg_rating"), F.asc_nulls_last("month")))


@in_utc
def update_monthly_ratings(spark: SparkSession, source: str, checkpoint: str,
                           output_path: str, files_per_batch: int | None = None) -> None:
    """Fold every newly arrived ratings file into the running state and
    replace the result table at ``output_path``."""
    stream = file_stream(spark, source, spark.createDataFrame([], RATING_SCHEMA).schema,
                         files_per_batch)
    run_until_caught_up(monthly_state(stream), checkpoint, output_path)


RATINGS_STREAM_MONTHLY_SQL = """
SELECT CAST(month(to_timestamp(time_recorded) AT TIME ZONE 'UTC') AS INT) AS month,
       CAST(ROUND(CAST(AVG(rating) AS DECIMAL(38,12)), 3) AS DOUBLE) AS avg_rating
FROM movie_ratings GROUP BY 1
"""


def ratings_stream_monthly(spark: SparkSession, data_dir: str,
                           work: str | None = None) -> DataFrame:
    """Run the monthly-average stream over the ratings files, stop, restart
    it from its checkpoint, and return the month averages it maintains."""
    work = work or fresh_dir(spark, "ratings_stream")
    source = table_path(data_dir, "movie_ratings")
    for _ in range(2):
        update_monthly_ratings(spark, source, f"{work}/checkpoint", f"{work}/result")
    return monthly_averages(read_snapshot(spark, f"{work}/result"))
