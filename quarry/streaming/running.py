"""Shared plumbing for the streaming aggregations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarry.sources.snapshots import replace_snapshot


def file_stream(spark: SparkSession, path: str, schema: StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``path``, oldest first.

    ``path`` may be a folder that receives new files, or one file (then its
    folder is watched for files of that name only).
    """
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_until_caught_up(running: DataFrame, checkpoint: str, output_path: str,
                        name: str | None = None) -> StreamingQuery:
    """Process every file present now, then stop.  A later call with the
    same checkpoint continues with files that arrived since.

    Every batch replaces the snapshot table at ``output_path`` with its complete
    running result: readers always find a whole one, and a batch delivered
    again writes the same content."""
    writer = (running.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: replace_snapshot(batch, output_path))
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query
