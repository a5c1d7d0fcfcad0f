"""Catalog tables, schemas and raw CSV files."""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession

from quarry.session import fresh_dir, in_utc
from quarry.sources import catalog
from quarry.sources.files import read_table, table_path
from quarry.sources.raw_csv import CSV_TEXT, load_typed, read_csv_text

ANALYTICS_TABLES = ["movie_ratings", "retail_lines", "country_codes", "people", "name_counts",
                 "passengers", "ad_responses", "housing", "run_log"]
CODE_COLUMNS = ("country_common string, iso3 string, iso2 string, numeric_code string, "
                "continent string")


COUNTRY_CODES_TABLE_SQL = "SELECT * FROM country_codes"


def country_codes_table(spark: SparkSession, data_dir: str,
                        name: str | None = None) -> DataFrame:
    """Name the country code file as an all-text table, created only if it
    does not exist yet, and read it through that name.  The default name
    is derived from the file's path, so each folder has a table of its own."""
    path = table_path(data_dir, "country_codes")
    name = name or f"country_codes_{crc32(path.encode()):08x}"
    if not spark.catalog.tableExists(name):
        catalog.create_typed_table(spark, name, path, CODE_COLUMNS, fmt="parquet",
                                   replace=False)
    return spark.table(name)


RETAIL_COLUMNS = ("invoice_no string, stock_code string, description string, quantity int, invoice_date string, "
                  "unit_price double, customer_id bigint, country string")
#: What the columns of raw retail lines are declared to hold; cancellations have no such invoice number.
RETAIL_TYPES = {"invoice_no": "int", "stock_code": "string", "description": "string", "quantity": "int",
                "invoice_date": "timestamp", "unit_price": "double", "customer_id": "int", "country": "string"}


def retail_csv_table(spark: SparkSession, csv_dir: str, name: str = "retail_lines_csv") -> DataFrame:
    """Name a folder of retail CSV files as a table with declared types (an
    earlier table of that name is dropped, its files stay) and read every
    line through the name."""
    return catalog.create_typed_table(spark, name, csv_dir, RETAIL_COLUMNS, fmt="csv", options=CSV_TEXT)


def name_register_csv_table(spark: SparkSession, csv_dir: str, name: str = "name_register_csv") -> DataFrame:
    """Name a folder of register CSV files as an all-text table and read every row through the name."""
    return catalog.create_csv_table(spark, name, csv_dir)


@in_utc
def retail_csv_rejects(spark: SparkSession, csv_dir: str, out_dir: str | None = None,
                       loaded_table: str = "retail_lines_loaded", rejects_table: str = "retail_lines_rejects") -> DataFrame:
    """Load raw retail CSV with declared types and report the lines that don't fit them.

    Lines that fit go to a typed table and the others, as text with the names
    of the columns at fault, to a table of rejects, both under ``out_dir`` and
    named as given.  Returns the rejects."""
    loaded, rejects = load_typed(read_csv_text(spark, csv_dir), RETAIL_TYPES, out_dir or fresh_dir(spark, "retail_load"))
    catalog.create_view(spark, loaded_table, loaded)
    return catalog.create_view(spark, rejects_table, rejects)


def table_schemas(spark: SparkSession, data_dir: str,
                  tables: list[str] | None = None) -> DataFrame:
    """Every column of every table with its position and DDL type name.
    Only file footers are read; the listing is built from the schemas."""
    rows = []
    for t in tables or ANALYTICS_TABLES:
        schema = read_table(spark, data_dir, t).schema
        rows += [(t, i + 1, f.name, f.dataType.simpleString().lower())
                 for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")
