"""Column summaries of the largest tables, updated from newly arrived files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.operators.summaries import STATE, merge_states, summary_report, summary_state
from quarry.session import fresh_dir
from quarry.sources.files import read_table, table_path
from quarry.sources.snapshots import append_snapshot, read_snapshot
from quarry.streaming.running import file_stream

LARGE_TABLES = ("movie_ratings", "retail_lines")


def update_profile(spark: SparkSession, source: str, schema: StructType, table_name: str, checkpoint: str, store: str,
                   files_per_batch: int | None = None) -> None:
    """Add the rows of files that arrived at ``source`` since the last call to
    the summary stored at ``store``.  Earlier files are not read again, and a
    batch that is delivered twice counts once."""
    def add(batch: DataFrame, number: int) -> None:
        append_snapshot(summary_state(batch, table_name), store, merge_states, feed=table_name, batch=number)

    stream = file_stream(spark, source, schema, files_per_batch)
    (stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def large_tables_profile(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Counts, means, deviations, bounds and approximate quartiles of every
    column of the ratings and the retail lines.  With the same ``work`` folder
    a later call reads only files that are new."""
    work = work or fresh_dir(spark, "profile")
    for table in LARGE_TABLES:
        update_profile(spark, table_path(data_dir, table), read_table(spark, data_dir, table).schema, table, f"{work}/{table}", f"{work}/summary")
    return summary_report(read_snapshot(spark, f"{work}/summary", STATE))
