"""Readers, writers, snapshot tables and catalog tables."""

from quarry.sources.catalog import create_csv_table, create_parquet_table, create_typed_table, create_view, drop_table, run_sql
from quarry.sources.files import lookup_table, read_parquet, read_parquet_columns, read_table, table_path, write_parquet
from quarry.sources.raw_csv import column_types, load_typed, read_csv_inferred, read_csv_text, write_csv

__all__ = [
    "create_csv_table", "create_parquet_table", "create_typed_table", "create_view", "drop_table", "run_sql",
    "lookup_table", "read_parquet", "read_parquet_columns", "read_table", "table_path", "write_parquet",
    "column_types", "load_typed", "read_csv_inferred", "read_csv_text", "write_csv",
    
]
