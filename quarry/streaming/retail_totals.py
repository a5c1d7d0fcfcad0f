"""Net quantity and line count per country kept current as lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import fresh_dir
from quarry.sources.files import table_path
from quarry.sources.snapshots import read_snapshot
from quarry.streaming.running import file_stream, run_until_caught_up

RETAIL_SCHEMA = ("invoice_no string, stock_code string, description string, quantity int, "
                 "invoice_date string, unit_price double, customer_id bigint, country string")


def country_state(lines: DataFrame) -> DataFrame:
    """Net quantity (returns negative) and line count per exact country text."""
    return (lines.groupBy("country")
            .agg(F.sum("quantity").cast("bigint").alias("net_quantity"),
                 F.count(F.lit(1)).alias("line_count")))


def update_country_totals(spark: SparkSession, source: str, checkpoint: str,
                          output_path: str, files_per_batch: int | None = None) -> None:
    stream = file_stream(spark, source, spark.createDataFrame([], RETAIL_SCHEMA).schema,
                         files_per_batch)
    run_until_caught_up(country_state(stream), checkpoint, output_path)


RETAIL_STREAM_COUNTRY_TOTALS_SQL = """
SELECT country, CAST(SUM(quantity) AS BIGINT) AS net_quantity, COUNT(*) AS line_count
FROM retail_lines GROUP BY country
"""


def retail_stream_country_totals(spark: SparkSession, data_dir: str,
                                 work: str | None = None) -> DataFrame:
    """Run the country-totals stream over the retail files, stop, restart it
    from its checkpoint, and return the totals it maintains."""
    work = work or fresh_dir(spark, "retail_stream")
    source = table_path(data_dir, "retail_lines")
    for _ in range(2):
        update_country_totals(spark, source, f"{work}/checkpoint", f"{work}/result")
    return read_snapshot(spark, f"{work}/result").orderBy(F.desc("net_quantity"), "country")
