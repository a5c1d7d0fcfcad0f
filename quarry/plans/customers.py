"""Jobs on who buys what: retention, customer segments and products bought together."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import line_amount, parse_invoice_date
from quarry.ml.features import feature_stages
from quarry.plans.retail import RETAIL, _VALID_DATE_SQL
from quarry.session import in_utc, work_root
from quarry.sources.files import read_table


def customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with a customer and a readable date: customer, invoice, time and amount."""
    lines = read_table(spark, data_dir, RETAIL, ["customer_id", "invoice_no", "quantity", "unit_price", "invoice_date"])
    return (lines.where((F.col("quantity") > 0) & F.col("customer_id").isNotNull())
            .select("customer_id", "invoice_no", parse_invoice_date("invoice_date").alias("ts"),
                    line_amount("quantity", "unit_price").alias("amount"))
            .where(F.col("ts").isNotNull()))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', {_VALID_DATE_SQL}) AS DATE) AS month
           FROM retail_lines WHERE quantity > 0 AND customer_id IS NOT NULL AND ({_VALID_DATE_SQL}) IS NOT NULL),
f AS (SELECT customer_id, MIN(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, m.month) AS INT) AS months_later,
       COUNT(*) AS customers, s.cohort_size, COUNT(*) / s.cohort_size AS retention
FROM m JOIN f USING (customer_id) JOIN s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2, s.cohort_size
"""


@in_utc
def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months.

    Lines are reduced to the months in which a customer buys, so the window
    over a customer never holds more rows than there are months."""
    months = (customer_sales(spark, data_dir)
              .select("customer_id", F.trunc("ts", "month").alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("customer_id"))
    later = (months.withColumn("cohort_month", first)
             .withColumn("months_later", F.months_between("month", "cohort_month").cast("int"))
             .groupBy("cohort_month", "months_later").agg(F.count(F.lit(1)).alias("customers")))
    size = F.first("customers").over(Window.partitionBy("cohort_month").orderBy("months_later"))
    return (later.withColumn("cohort_size", size)
            .withColumn("retention", F.col("customers") / F.col("cohort_size"))
            .orderBy("cohort_month", "months_later"))


@in_utc
def customer_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: days since the last sale (up to the latest of all sales),
    distinct invoices and revenue."""
    per_invoice = (customer_sales(spark, data_dir).groupBy("customer_id", "invoice_no")
                   .agg(F.max(F.to_date("ts")).alias("day"), F.sum("amount").alias("amount")))
    per_customer = per_invoice.groupBy("customer_id").agg(
        F.max("day").alias("day"), F.count(F.lit(1)).alias("invoices"),
        F.sum("amount").cast("double").alias("revenue"))
    work_root(spark)
    per_customer = per_customer.checkpoint()
    latest = per_customer.agg(F.max("day")).first()[0]
    return per_customer.select("customer_id", F.date_diff(F.lit(latest).cast("date"), "day").alias("recency_days"),
                               "invoices", "revenue")


def customer_segments(spark: SparkSession, data_dir: str, segments: int = 4) -> DataFrame:
    """Customers in segments by recency, number of invoices and revenue.

    k-means on the three figures, each divided by its standard deviation;
    segments are numbered by rising mean revenue."""
    figures = customer_figures(spark, data_dir)
    stages = feature_stages(["recency_days", "invoices", "revenue"])
    model = Pipeline(stages=[*stages, KMeans(k=segments, seed=42, maxIter=100, tol=1e-6, predictionCol="cluster")]).fit(figures)
    found = model.transform(figures)
    by_revenue = found.groupBy("cluster").agg(F.avg("revenue").alias("mean")).orderBy("mean", "cluster").collect()
    number = F.array_position(F.array(*[F.lit(r["cluster"]) for r in by_revenue]), F.col("cluster")) - 1
    return found.select("customer_id", "recency_days", "invoices", "revenue", number.cast("int").alias("segment"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT invoice_no, stock_code FROM retail_lines WHERE quantity > 0),
n AS (SELECT COUNT(DISTINCT invoice_no) AS n FROM b),
c AS (SELECT stock_code, COUNT(*) AS c FROM b GROUP BY 1),
p AS (SELECT x.stock_code AS product_a, y.stock_code AS product_b, COUNT(*) AS baskets
      FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.stock_code < y.stock_code GROUP BY 1, 2)
SELECT product_a, product_b, baskets, baskets / n AS support, baskets / a.c AS a_to_b,
       baskets / b.c AS b_to_a, (baskets / a.c) / (b.c / n) AS lift
FROM p JOIN c a ON a.stock_code = product_a JOIN c b ON b.stock_code = product_b, n
WHERE 100 * baskets >= n
"""


def products_bought_together(spark: SparkSession, data_dir: str, least_percent: int = 1) -> DataFrame:
    """Product pairs on at least ``least_percent`` of all invoices, with the
    strength of each link.

    Both products of such a pair are on as many invoices themselves.  All
    others leave first, so a basket keeps few products, and its pairs are
    counted within each task before the shuffle."""
    work_root(spark)
    baskets = (read_table(spark, data_dir, RETAIL, ["invoice_no", "stock_code", "quantity"])
               .where("quantity > 0").select("invoice_no", "stock_code").distinct().checkpoint())
    total = baskets.select("invoice_no").distinct().count()
    enough = F.lit(100) * F.col("baskets") >= F.lit(least_percent * total)
    products = baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("baskets")).where(enough)
    kept = (baskets.join(products, "stock_code").groupBy("invoice_no")
            .agg(F.array_sort(F.collect_list(F.struct("stock_code", "baskets"))).alias("basket")))
    pairs = (kept.select("basket", F.posexplode("basket").alias("place", "a"))
             .select("a", F.explode(F.slice("basket", F.col("place") + 2, F.size("basket"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets")).where(enough))
    a_to_b = F.col("baskets") / F.col("a.baskets")
    return pairs.select(
        F.col("a.stock_code").alias("product_a"), F.col("b.stock_code").alias("product_b"), "baskets",
        (F.col("baskets") / F.lit(total)).alias("support"), a_to_b.alias("a_to_b"),
        (F.col("baskets") / F.col("b.baskets")).alias("b_to_a"),
        (a_to_b / (F.col("b.baskets") / F.lit(total))).alias("lift"))
