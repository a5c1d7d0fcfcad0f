"""Jobs over the retail invoice lines and the country code list.

Country totals are computed once per country with a partial aggregation
(map-side combine), so the home market holding most lines costs no more
shuffle than any other country.  The code list is a small dimension and
is broadcast after a bounded count.  Money is multiplied and summed as
exact decimals and turned into doubles last.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from quarry.functions.scalar import line_amount, parse_invoice_date
from quarry.operators.explore import collapse_small, share_of_total
from quarry.operators.matching import latest_covering
from quarry.operators.relational import top_k
from quarry.session import fresh_dir, in_utc
from quarry.sources import catalog
from quarry.sources.files import read_table, write_parquet

RETAIL = "retail_lines"
CODES = "country_codes"


def _lines(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, RETAIL, list(cols) if cols else None)


def _codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CODES, ["country_common", "iso3"])


def _country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_lines(spark, data_dir, "country", "quantity")
            .groupBy(F.col("country").alias("country_name"))
            .agg(F.sum("quantity").cast("bigint").alias("total_quantity")))


def _coded_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = _codes(spark, data_dir)
    totals = _country_totals(spark, data_dir)
    return (totals.join(codes, totals["country_name"] == codes["country_common"], "inner")
            .select("country_name", "total_quantity", F.col("iso3").alias("alpha3_code")))


# ---------------------------------------------------------------- totals

COUNTRY_NET_QUANTITY_SQL = """
SELECT country AS country_name, CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM retail_lines GROUP BY country ORDER BY total_quantity DESC
"""


def country_net_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net quantity per country text as typed, returns subtracted, largest first."""
    return _country_totals(spark, data_dir).orderBy(
        F.desc("total_quantity"), F.asc("country_name"))


COUNTRY_TOTALS_WITH_CODES_SQL = """
WITH t AS (SELECT country, SUM(quantity) AS q FROM retail_lines GROUP BY country)
SELECT t.country AS country_name, CAST(t.q AS BIGINT) AS total_quantity, c.iso3 AS alpha3_code
FROM t JOIN country_codes c ON t.country = c.country_common
ORDER BY total_quantity DESC
"""


def country_totals_with_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net quantity per country with its three-letter code; countries whose
    text matches no code exactly drop out."""
    return _coded_totals(spark, data_dir).orderBy(
        F.desc("total_quantity"), F.asc("country_name"))


COUNTRY_TOTALS_OUTER_SQL = """
WITH t AS (SELECT country, SUM(quantity) AS q FROM retail_lines GROUP BY country)
SELECT COALESCE(t.country, c.country_common) AS country_name,
       CAST(t.q AS BIGINT) AS total_quantity, c.iso3 AS alpha3_code
FROM t FULL OUTER JOIN country_codes c ON t.country = c.country_common
"""


def country_totals_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net quantity per country with its code, keeping countries without a
    code and codes without sales (full outer join)."""
    totals = _country_totals(spark, data_dir)
    codes = _codes(spark, data_dir)
    joined = totals.join(codes, totals["country_name"] == codes["country_common"], "full")
    return joined.select(
        F.coalesce("country_name", "country_common").alias("country_name"),
        "total_quantity", F.col("iso3").alias("alpha3_code"))


COUNTRY_CODE_SHARES_SQL = """
WITH t AS (SELECT country, SUM(quantity) AS q FROM retail_lines GROUP BY country),
k AS (SELECT c.iso3 AS alpha3_code, t.q FROM t JOIN country_codes c ON t.country = c.country_common)
SELECT alpha3_code, CAST(q AS BIGINT) AS total_quantity,
       CASE WHEN SUM(q) OVER () = 0 THEN NULL
            ELSE CAST(q AS DOUBLE) * 100.0 / CAST(SUM(q) OVER () AS DOUBLE) END AS share_pct
FROM k
"""


def country_code_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coded country's percentage of the coded total (pie chart figures)."""
    coded = _coded_totals(spark, data_dir).select("alpha3_code", "total_quantity")
    return share_of_total(coded, "total_quantity").orderBy(
        F.desc("total_quantity"), F.asc("alpha3_code"))


COUNTRY_QUANTITY_SHARES_SQL = """
WITH t AS (SELECT country, SUM(quantity) AS q FROM retail_lines GROUP BY country),
k AS (SELECT c.iso3 AS label, t.q FROM t JOIN country_codes c ON t.country = c.country_common),
tot AS (SELECT SUM(q) AS total FROM k),
big AS (SELECT label, q FROM k, tot WHERE q >= 0.01 * total),
small AS (SELECT 'Others' AS label, SUM(q) AS q FROM k, tot WHERE q < 0.01 * total
          HAVING SUM(q) > 0),
u AS (SELECT * FROM big UNION ALL SELECT * FROM small)
SELECT label, CAST(q AS BIGINT) AS quantity,
       CAST(q AS DOUBLE) * 100.0 / CAST(SUM(q) OVER () AS DOUBLE) AS share_pct
FROM u ORDER BY label = 'Others', q DESC, label
"""


def country_quantity_shares(spark: SparkSession, data_dir: str,
                            threshold: float = 0.01) -> DataFrame:
    """Net quantity per coded country with small countries merged into
    'Others', and each output row's share of the output total.

    Steps: net quantity per country text (partial aggregation) -> inner
    join to the code list (broadcast) -> countries strictly below
    ``threshold`` x total merge into one last row, kept only if its sum is
    positive -> shares over the rows that remain -> largest first.
    """
    coded = _coded_totals(spark, data_dir).select(
        F.col("alpha3_code").alias("label"), F.col("total_quantity").alias("quantity"))
    merged = collapse_small(coded, "label", "quantity", Decimal(str(threshold)))
    shared = share_of_total(merged, "quantity")
    return (shared.orderBy("_last", F.desc("quantity"), F.asc("label"))
            .select("label", "quantity", "share_pct"))


NEGATIVE_QUANTITY_COUNT_SQL = """
SELECT COUNT(*) AS negative_quantity_count FROM retail_lines WHERE quantity < 0
"""


def negative_quantity_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a negative quantity (returns and cancellations)."""
    return (_lines(spark, data_dir, "quantity").where(F.col("quantity") < 0)
            .agg(F.count(F.lit(1)).alias("negative_quantity_count")))


# ---------------------------------------------------------------- sales

RETAIL_SALES_LINES_SQL = """
SELECT stock_code, quantity, unit_price, country AS country_name,
       CAST(ROUND(CAST(quantity AS DECIMAL(12,0)) * CAST(unit_price AS DECIMAL(20,6)), 2)
            AS DOUBLE) AS total_amount
FROM retail_lines WHERE quantity > 0
"""


def sales_lines(lines: DataFrame) -> DataFrame:
    """Lines with quantity above 0 and their exact amount in cents."""
    return (lines.where(F.col("quantity") > 0)
            .select("stock_code", "quantity", "unit_price",
                    F.col("country").alias("country_name"),
                    line_amount("quantity", "unit_price").cast("double").alias("total_amount")))


def retail_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales view: positive quantities only, with each line's amount."""
    return sales_lines(_lines(spark, data_dir, "stock_code", "quantity", "unit_price", "country"))


TOP_SALES_LINES_SQL = RETAIL_SALES_LINES_SQL.strip() + """
ORDER BY total_amount DESC, stock_code ASC, country_name ASC, quantity DESC LIMIT 5
"""


def top_sales_lines(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k sales lines with the largest amounts (a per-task top-k, then a
    merge of k rows per task)."""
    return top_k(retail_sales_lines(spark, data_dir), "total_amount", k,
                 tie_break=[F.asc("stock_code"), F.asc("country_name"), F.desc("quantity")])


RETAIL_COUNTRIES_SQL = """
SELECT DISTINCT country AS country_name FROM retail_lines WHERE quantity > 0
"""


def retail_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct country texts among the sales lines."""
    return (_lines(spark, data_dir, "country", "quantity").where(F.col("quantity") > 0)
            .select(F.col("country").alias("country_name")).distinct())


_VALID_DATE_SQL = """CASE WHEN regexp_matches(invoice_date,
        '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$')
        AND CAST(split_part(split_part(invoice_date, ' ', 1), '/', 3) AS INT) >= 1
     THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END"""

MONTHLY_REVENUE_SQL = f"""
WITH s AS (
  SELECT {_VALID_DATE_SQL} AS ts,
         ROUND(CAST(quantity AS DECIMAL(12,0)) * CAST(unit_price AS DECIMAL(20,6)), 2) AS amount
  FROM retail_lines WHERE quantity > 0)
SELECT CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month,
       CAST(SUM(amount) AS DOUBLE) AS revenue
FROM s WHERE ts IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def _dated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir, "country", "quantity", "unit_price", "invoice_date")
    return (lines.where(F.col("quantity") > 0)
            .select("country", parse_invoice_date("invoice_date").alias("ts"),
                    line_amount("quantity", "unit_price").alias("amount"))
            .where(F.col("ts").isNotNull()))


@in_utc
def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales revenue per calendar month (UTC) of lines with a readable date."""
    return (_dated_sales(spark, data_dir)
            .groupBy(F.year("ts").alias("year"), F.month("ts").alias("month"))
            .agg(F.sum("amount").cast("double").alias("revenue"))
            .orderBy("year", "month"))


MONTHLY_BESTSELLERS_SQL = f"""
WITH s AS (
  SELECT stock_code, quantity, {_VALID_DATE_SQL} AS ts,
         ROUND(CAST(quantity AS DECIMAL(12,0)) * CAST(unit_price AS DECIMAL(20,6)), 2) AS amount
  FROM retail_lines WHERE quantity > 0),
m AS (SELECT year(ts) * 12 + month(ts) - 1 AS no, stock_code, SUM(quantity) AS units, SUM(amount) AS revenue
      FROM s WHERE ts IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY no ORDER BY units DESC, stock_code) AS rank FROM m)
SELECT CAST(a.no // 12 AS INT) AS year, CAST(a.no % 12 + 1 AS INT) AS month, a.rank, a.stock_code, CAST(a.units AS BIGINT) AS units,
       CAST(a.revenue AS DOUBLE) AS revenue, b.rank AS previous_rank
FROM r a LEFT JOIN r b ON b.no = a.no - 1 AND b.stock_code = a.stock_code WHERE a.rank <= 10 ORDER BY 1, 2, 3
"""


@in_utc
def monthly_bestsellers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the most units sold in each month, with each
    one's rank among all products of the month before (null if unsold then)."""
    lines = _lines(spark, data_dir, "stock_code", "quantity", "unit_price", "invoice_date").where(F.col("quantity") > 0)
    ts = parse_invoice_date("invoice_date")
    sold = (lines.select("stock_code", "quantity", line_amount("quantity", "unit_price").alias("amount"),
                         (F.year(ts) * 12 + F.month(ts) - 1).alias("no")).where(F.col("no").isNotNull())
            .groupBy("no", "stock_code").agg(F.sum("quantity").cast("bigint").alias("units"), F.sum("amount").cast("double").alias("revenue")))
    ranked = sold.withColumn("rank", F.row_number().over(Window.partitionBy("no").orderBy(F.desc("units"), "stock_code")))
    before = Window.partitionBy("stock_code").orderBy("no")
    previous = F.when(F.lag("no").over(before) == F.col("no") - 1, F.lag("rank").over(before))
    return (ranked.withColumn("previous_rank", previous).where(F.col("rank") <= k)
            .select(F.floor(F.col("no") / 12).cast("int").alias("year"), (F.col("no") % 12 + 1).alias("month"),
                    "rank", "stock_code", "units", "revenue", "previous_rank").orderBy("year", "month", "rank"))


COUNTRY_MONTHLY_REVENUE_SQL = f"""
WITH s AS (
  SELECT country, {_VALID_DATE_SQL} AS ts,
         ROUND(CAST(quantity AS DECIMAL(12,0)) * CAST(unit_price AS DECIMAL(20,6)), 2) AS amount
  FROM retail_lines WHERE quantity > 0)
SELECT country AS country_name, CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month,
       CAST(SUM(amount) AS DOUBLE) AS revenue, COUNT(*) AS line_count
FROM s WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""


@in_utc
def country_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and line count per country text and calendar month."""
    return (_dated_sales(spark, data_dir)
            .groupBy(F.col("country").alias("country_name"),
                     F.year("ts").alias("year"), F.month("ts").alias("month"))
            .agg(F.sum("amount").cast("double").alias("revenue"),
                 F.count(F.lit(1)).alias("line_count"))
            .orderBy("country_name", "year", "month"))


COUNTRY_REVENUE_GROWTH_SQL = f"""
WITH s AS (
  SELECT c.iso3 AS alpha3_code, year({_VALID_DATE_SQL}) AS year,
         ROUND(CAST(quantity AS DECIMAL(12,0)) * CAST(unit_price AS DECIMAL(20,6)), 2) AS amount
  FROM retail_lines JOIN country_codes c ON country = c.country_common WHERE quantity > 0),
y AS (SELECT alpha3_code, CAST(year AS INT) AS year, CAST(SUM(amount) AS DOUBLE) AS revenue
      FROM s WHERE year IS NOT NULL GROUP BY 1, 2)
SELECT y.*, p.revenue AS previous_revenue,
       CASE WHEN p.revenue <> 0 THEN 100 * (y.revenue - p.revenue) / p.revenue END AS growth_pct
FROM y LEFT JOIN y p ON p.alpha3_code = y.alpha3_code AND p.year = y.year - 1
ORDER BY alpha3_code, year
"""

_YEARLY_REVENUE = """
SELECT c.iso3 AS alpha3_code, year(s.ts) AS year, CAST(SUM(s.amount) AS DOUBLE) AS revenue
FROM dated_sales s JOIN sales_countries c ON s.country = c.country_common
GROUP BY c.iso3, year(s.ts)
"""
_GROWTH = """
SELECT y.alpha3_code, y.year, y.revenue, p.revenue AS previous_revenue,
       100 * try_divide(y.revenue - p.revenue, p.revenue) AS growth_pct
FROM country_yearly_revenue y LEFT JOIN country_yearly_revenue p
  ON p.alpha3_code = y.alpha3_code AND p.year = y.year - :years_back
ORDER BY y.alpha3_code, y.year
"""


@in_utc
def country_revenue_growth(spark: SparkSession, data_dir: str, years_back: int = 1) -> DataFrame:
    """Yearly revenue per coded country and its change on an earlier year.

    Leaves the views ``dated_sales`` (country, ts, amount), ``sales_countries``
    and ``country_yearly_revenue`` for further queries."""
    catalog.create_view(spark, "dated_sales", _dated_sales(spark, data_dir))
    catalog.create_view(spark, "sales_countries", _codes(spark, data_dir))
    catalog.create_view(spark, "country_yearly_revenue", _YEARLY_REVENUE)
    return catalog.run_sql(spark, _GROWTH, {"years_back": years_back})


TOP_CUSTOMERS_BY_REVENUE_SQL = """
SELECT customer_id,
       CAST(SUM(ROUND(CAST(quantity AS DECIMAL(12,0)) * CAST(unit_price AS DECIMAL(20,6)), 2))
            AS DOUBLE) AS revenue,
       COUNT(DISTINCT invoice_no) AS invoices
FROM retail_lines WHERE quantity > 0 AND customer_id IS NOT NULL
GROUP BY customer_id ORDER BY revenue DESC, customer_id ASC LIMIT 10
"""


def top_customers_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the largest gross sales revenue and their
    distinct invoice counts; ties by customer id."""
    lines = (_lines(spark, data_dir, "customer_id", "invoice_no", "quantity", "unit_price")
             .where((F.col("quantity") > 0) & F.col("customer_id").isNotNull()))
    # Reduce to one row per (customer, invoice) first: the distinct count
    # then needs no second pass over the lines.
    per_invoice = (lines.groupBy("customer_id", "invoice_no")
                   .agg(F.sum(line_amount("quantity", "unit_price")).alias("amount")))
    per_customer = per_invoice.groupBy("customer_id").agg(
        F.sum("amount").alias("revenue_exact"),
        F.count("invoice_no").alias("invoices"))
    top = per_customer.orderBy(F.desc("revenue_exact"), F.asc("customer_id")).limit(k)
    return top.select("customer_id", F.col("revenue_exact").cast("double").alias("revenue"),
                      "invoices")


# ---------------------------------------------------------------- ingest

RETAIL_TYPED_INGEST_SQL = f"""
SELECT invoice_no, stock_code, description, quantity,
       ({_VALID_DATE_SQL}) AT TIME ZONE 'UTC' AS invoice_ts, unit_price, customer_id, country,
       starts_with(invoice_no, 'C') AS is_cancellation
FROM retail_lines WHERE ({_VALID_DATE_SQL}) IS NOT NULL
"""

_RAW_COLUMNS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date",
                "unit_price", "customer_id", "country"]
_VALID_COLUMNS = ("invoice_no string, stock_code string, description string, quantity int, "
                  "invoice_ts timestamp, unit_price double, customer_id bigint, "
                  "country string, is_cancellation boolean")
_QUARANTINE_COLUMNS = ("invoice_no string, stock_code string, description string, "
                       "quantity int, invoice_date string, unit_price double, "
                       "customer_id bigint, country string, reason string")


def typed_ingest(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Parse invoice dates and split lines into valid and quarantined ones.

    One pass over the input writes one Parquet folder with a ``lane``
    partition ('valid' or 'quarantine'); the valid lane keeps the typed
    columns, the quarantine lane the original text and reason 'bad_date'.
    Returns the two lane folders.
    """
    ts = parse_invoice_date("invoice_date")
    typed = lines.select(*_RAW_COLUMNS, ts.alias("invoice_ts")).select(
        "*",
        F.col("invoice_no").startswith("C").alias("is_cancellation"),
        F.when(F.col("invoice_ts").isNull(), F.lit("bad_date")).alias("reason"),
        F.when(F.col("invoice_ts").isNull(), F.lit("quarantine"))
        .otherwise(F.lit("valid")).alias("lane"))
    write_parquet(typed, out_dir, mode="overwrite", partition_by=["lane"])
    return f"{out_dir}/lane=valid", f"{out_dir}/lane=quarantine"


@in_utc
def retail_typed_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        valid_table: str = "retail_lines_valid",
                        quarantine_table: str = "retail_lines_quarantine") -> DataFrame:
    """Type the raw lines, write valid ones as a table and quarantine lines
    whose date cannot be read; returns the valid table."""
    out_dir = out_dir or fresh_dir(spark, "retail_ingest")
    valid_dir, bad_dir = typed_ingest(_lines(spark, data_dir), out_dir)
    catalog.create_typed_table(spark, quarantine_table, bad_dir, _QUARANTINE_COLUMNS,
                               fmt="parquet")
    return catalog.create_typed_table(spark, valid_table, valid_dir, _VALID_COLUMNS,
                                      fmt="parquet")


RETAIL_PARTITIONED_WRITE_SQL = f"""
SELECT * EXCLUDE (ts), CAST(year(ts) AS INT) AS invoice_year,
       CAST(month(ts) AS INT) AS invoice_month
FROM (SELECT *, {_VALID_DATE_SQL} AS ts FROM retail_lines)
"""

def write_partitioned_by_month(lines: DataFrame, out_dir: str) -> str:
    """Write lines partitioned by invoice year and month.  Partitions present
    in ``lines`` are replaced; other partitions already in ``out_dir`` stay."""
    ts = parse_invoice_date("invoice_date")
    dated = lines.select("*", F.year(ts).alias("invoice_year"),
                         F.month(ts).alias("invoice_month"))
    # Rebalance groups rows by partition value so each month is written by
    # few tasks, while adaptive execution splits a month that holds a large
    # share of the lines and merges small ones.
    dated = dated.hint("rebalance", "invoice_year", "invoice_month")
    (dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("invoice_year", "invoice_month").parquet(out_dir))
    return out_dir


@in_utc
def retail_partitioned_write(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Write the lines as a folder partitioned by invoice year and month
    (unreadable dates in one NULL partition) and read the folder back."""
    out_dir = out_dir or fresh_dir(spark, "retail_by_month")
    lines = _lines(spark, data_dir)
    write_partitioned_by_month(lines, out_dir)
    schema = StructType(lines.schema.fields + [StructField("invoice_year", IntegerType()),
                                               StructField("invoice_month", IntegerType())])
    return spark.read.schema(schema).parquet(out_dir)


RETAIL_INVOICE_TOTALS_SQL = """
SELECT invoice_no, COUNT(*) AS line_count, CAST(SUM(quantity) AS BIGINT) AS net_quantity,
       CAST(SUM(ROUND(CAST(quantity AS DECIMAL(12,0)) * CAST(unit_price AS DECIMAL(20,6)), 2))
            AS DOUBLE) AS amount,
       starts_with(invoice_no, 'C') AS is_cancellation
FROM retail_lines GROUP BY invoice_no
"""


def retail_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice: lines, net quantity, exact amount (returns negative) and
    whether it is a cancellation; the basis for invoice-size reports."""
    lines = _lines(spark, data_dir, "invoice_no", "quantity", "unit_price")
    return (lines.groupBy("invoice_no")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum("quantity").cast("bigint").alias("net_quantity"),
                 F.sum(line_amount("quantity", "unit_price")).cast("double").alias("amount"))
            .withColumn("is_cancellation", F.col("invoice_no").startswith("C")))


RETAIL_CANCELLATION_PAIRS_SQL = f"""
WITH l AS (SELECT *, row_number() OVER () AS line, ({_VALID_DATE_SQL}) AT TIME ZONE 'UTC' AS ts FROM retail_lines),
c AS (SELECT * FROM l WHERE starts_with(invoice_no, 'C') AND quantity < 0),
o AS (SELECT * FROM l WHERE NOT starts_with(invoice_no, 'C') AND quantity > 0),
p AS (SELECT c.line, o.invoice_no, o.quantity, o.ts, row_number() OVER (
          PARTITION BY c.line ORDER BY o.ts DESC, o.quantity DESC, o.invoice_no) AS place
      FROM c JOIN o ON c.customer_id = o.customer_id AND c.stock_code = o.stock_code
                   AND o.ts <= c.ts AND o.quantity >= -c.quantity)
SELECT c.invoice_no AS cancel_invoice_no, c.customer_id, c.stock_code, c.quantity AS cancelled_quantity,
       c.ts AS cancelled_at, p.invoice_no AS original_invoice_no, p.quantity AS original_quantity, p.ts AS original_at
FROM c LEFT JOIN p ON c.line = p.line AND p.place = 1
"""


@in_utc
def retail_cancellation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cancelled line with the sales line it reverses: the customer's
    latest earlier one of the same product that was large enough.

    Lines without a customer or a valid date have none."""
    lines = _lines(spark, data_dir, "invoice_no", "customer_id", "stock_code", "quantity", "invoice_date").select(
        "customer_id", "stock_code", F.col("invoice_no").alias("name"), F.col("quantity").cast("bigint").alias("amount"),
        parse_invoice_date("invoice_date").alias("at"))
    is_cancelled = F.col("name").startswith("C")
    cancelled = lines.where(is_cancelled & (F.col("amount") < 0)).withColumn("amount", -F.col("amount"))
    found = latest_covering(cancelled, lines.where(~is_cancelled & (F.col("amount") > 0)), ["customer_id", "stock_code"])
    return found.select(
        F.col("name").alias("cancel_invoice_no"), "customer_id", "stock_code", (-F.col("amount")).cast("int").alias("cancelled_quantity"),
        F.col("at").alias("cancelled_at"), F.col("found_name").alias("original_invoice_no"),
        F.col("found_amount").cast("int").alias("original_quantity"), F.col("found_at").alias("original_at"))


RETAIL_LINES_STANDARDISED_SQL = r"""
WITH l AS (SELECT *, trim(regexp_replace(upper(country), '[ \t\r\n]+', ' ', 'g')) AS place,
                  trim(regexp_replace(upper(description), '[ \t\r\n]+', ' ', 'g')) AS form FROM retail_lines),
c AS (SELECT *, trim(regexp_replace(upper(country_common), '[ \t\r\n]+', ' ', 'g')) AS place FROM country_codes),
k AS (SELECT l.country, first(c.iso3 ORDER BY c.country_common <> l.country, c.iso3) AS iso3
      FROM (SELECT DISTINCT country, place FROM l) l JOIN c ON l.place = c.place GROUP BY l.country),
n AS (SELECT stock_code, form, COUNT(*) AS n FROM l WHERE form <> '' GROUP BY 1, 2),
p AS (SELECT stock_code, first(form ORDER BY n DESC, form) AS product_name FROM n GROUP BY 1)
SELECT l.invoice_no, l.stock_code, l.quantity, l.unit_price, l.customer_id, k.iso3 AS alpha3_code, p.product_name
FROM l LEFT JOIN k ON l.country = k.country LEFT JOIN p ON l.stock_code = p.stock_code
"""


def standard_form(text: str) -> Column:
    """Upper case, each run of spaces, tabs and line breaks one space, none at either end."""
    return F.trim(F.regexp_replace(F.upper(text), r"[ \t\r\n]+", " "))


def retail_lines_standardised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its country's code and its product's most frequent name,
    whatever case and spacing they were typed in.

    The country list goes to every task; a task holds its products' names and
    streams the lines past them.  So no task sorts lines or holds them, although
    most come from the home market."""
    lines, codes = _lines(spark, data_dir), _codes(spark, data_dir)
    coded = (codes.groupBy(standard_form("country_common").alias("place"))
             .agg(F.collect_list(F.struct("country_common", "iso3")).alias("spellings")))
    typed_alike = F.transform("spellings", lambda c: F.struct((c["country_common"] != F.col("country")).alias("other"), c["iso3"].alias("iso3")))
    names = (lines.select("stock_code", standard_form("description").alias("name")).where(F.col("name") != "")
             .groupBy("stock_code", "name").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("stock_code").agg(F.min(F.struct(-F.col("n"), "name"))["name"].alias("product_name")))
    return (lines.withColumn("place", standard_form("country")).join(F.broadcast(coded), "place", "left")
            .withColumn("alpha3_code", F.array_min(typed_alike)["iso3"]).join(names.hint("shuffle_hash"), "stock_code", "left")
            .select("invoice_no", "stock_code", "quantity", "unit_price", "customer_id", "alpha3_code", "product_name"))
