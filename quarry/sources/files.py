"""Parquet files and small literal tables.

Parquet is the working format: it is columnar, so a projection reads
only the named columns and filters are pushed into the scan.  Raw CSV is
read once and converted, see :mod:`quarry.sources.raw_csv`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one table of a data folder, optionally only some columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_parquet_columns(spark: SparkSession, path: str,
                         cols: Sequence[str]) -> DataFrame:
    """Read only ``cols``; the scan's ReadSchema holds just these columns."""
    return spark.read.parquet(path).select(*cols)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] | None = None) -> str:
    """Write Parquet and return the path.

    With ``partition_by`` and mode ``overwrite`` the session's partition
    overwrite mode decides whether untouched partitions survive; see
    :func:`quarry.plans.retail.write_partitioned_by_month`.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str,
                   header: bool = True, sep: str = ",",
                   mode: str = "PERMISSIVE",
                   timestamp_format: str | None = None) -> DataFrame:
    """Read CSV with a declared schema; fields bind by position and a value
    that does not parse becomes NULL in PERMISSIVE mode.  To keep such values,
    use :func:`quarry.sources.raw_csv.load_typed`."""
    reader = (spark.read.schema(schema)
              .option("header", header).option("sep", sep)
              .option("mode", mode))
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    return reader.csv(path)


def lookup_table(spark: SparkSession, rows: Sequence[tuple],
                 schema: StructType | str) -> DataFrame:
    """A small dimension table made from literal rows."""
    return spark.createDataFrame(list(rows), schema)
