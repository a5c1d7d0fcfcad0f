"""Named tables and views in the session catalog.

Tables created here are external: they name existing files, so dropping
a table never deletes its data and the load can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.sources.raw_csv import CSV_TEXT


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _options(options: dict[str, str] | None) -> str:
    return f" OPTIONS ({', '.join(f'{_literal(k)} {_literal(v)}' for k, v in options.items())})" if options else ""


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists; an external table's files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def create_parquet_table(spark: SparkSession, name: str, path: str,
                         replace: bool = True) -> DataFrame:
    """Name existing Parquet files as a table; the schema comes from the files."""
    if replace:
        drop_table(spark, name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} USING parquet "
              f"LOCATION {_literal(path)}")
    return spark.table(name)


def create_csv_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Name a folder of CSV files as a table without declaring types: the
    header names the columns, and all are text.  An earlier table of that
    name is dropped, its files stay."""
    drop_table(spark, name)
    spark.sql(f"CREATE TABLE {_quote(name)} USING csv{_options(CSV_TEXT)} LOCATION {_literal(path)}")
    return spark.table(name)


def create_typed_table(spark: SparkSession, name: str, path: str,
                       schema: StructType | str, fmt: str = "csv",
                       options: dict[str, str] | None = None,
                       replace: bool = True) -> DataFrame:
    """Name files as a table with declared column types (format ``fmt``)."""
    if replace:
        drop_table(spark, name)
    ddl = schema if isinstance(schema, str) else ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({ddl}) USING {fmt}"
              f"{_options(options)} LOCATION {_literal(path)}")
    return spark.table(name)


def create_view(spark: SparkSession, name: str, df_or_sql) -> DataFrame:
    """Create or replace a temporary view from a DataFrame or SQL text."""
    df = spark.sql(df_or_sql) if isinstance(df_or_sql, str) else df_or_sql
    df.createOrReplaceTempView(name)
    return spark.table(name)


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run one SQL statement; a trailing ``;`` is allowed."""
    return spark.sql(text.strip().rstrip(";"), args=args)
