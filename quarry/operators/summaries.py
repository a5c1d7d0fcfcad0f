"""Column summaries that are kept up to date from new rows alone.

The state of a column is one row: exact counts, moments and bounds, and for
numbers a KLL sketch, from which quartiles are read within a stated rank error.
States of separate rows merge into the state of all, so a stored summary never
needs the earlier rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.explore import QUARTILES, numeric_columns

#: Items per level of a sketch.  With 2,000 of them a quantile's rank is off by
#: less than 0.2 % of the values, merged sketches included.
SKETCH_ITEMS = 2000

STATE = ("table_name string, column_name string, count bigint, mean double, squares double, min double, max double, "
         "sketch binary, min_text string, max_text string")


def summary_state(df: DataFrame, table_name: str) -> DataFrame:
    """The state of every numeric and text column of ``df``, from one pass.

    ``squares`` is the sum of squared differences from the mean.  Text columns
    have the smallest and largest text instead of figures.  Columns of other
    types only have a count."""
    numeric, text = set(numeric_columns(df)), {c for c, kind in df.dtypes if kind == "string"}
    none = lambda kind: F.lit(None).cast(kind)
    facts = []
    for c in df.columns:
        own, x = F.col(f"`{c}`"), F.col(f"`{c}`").cast("double")
        figures = ([F.avg(x), F.var_pop(x) * F.count(own), F.min(x), F.max(x), F.kll_sketch_agg_double(x, SKETCH_ITEMS)]
                   if c in numeric else [none("double")] * 4 + [none("binary")])
        bounds = [F.min(own), F.max(own)] if c in text else [none("string")] * 2
        names = [f.split()[0] for f in STATE.split(", ")]
        facts.append(F.struct(*[v.alias(n) for v, n in zip([F.lit(table_name), F.lit(c), F.count(own), *figures, *bounds], names)]))
    return df.agg(F.array(*facts).alias("facts")).select(F.inline("facts"))


def merge_states(states: DataFrame) -> DataFrame:
    """One state per table and column, as if all rows had been summarised at once."""
    keys = ["table_name", "column_name"]
    n, mean = F.col("count"), F.col("mean")
    # The spread between the parts' means adds to the squares within the parts.
    centre = F.try_divide(F.sum(n * mean), F.sum(F.when(mean.isNotNull(), n)))
    merged = states.groupBy(*keys).agg(
        F.sum(n).alias("count"), centre.alias("mean"), F.sum("squares").alias("within"),
        F.collect_list(F.struct(n.alias("n"), mean.alias("mean"))).alias("parts"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.kll_merge_agg_double("sketch", SKETCH_ITEMS).alias("sketch"), F.min("min_text").alias("min_text"), F.max("max_text").alias("max_text"))
    between = F.aggregate("parts", F.lit(0.0), lambda total, p: total + F.coalesce(p["n"] * F.pow(p["mean"] - F.col("mean"), 2.0), F.lit(0.0)))
    return merged.select(*keys, "count", "mean", (F.col("within") + between).alias("squares"), "min", "max",
                         F.when(F.col("mean").isNotNull(), F.col("sketch")).alias("sketch"), "min_text", "max_text")


def summary_report(states: DataFrame) -> DataFrame:
    """Readable figures of merged states: sample deviation and quartiles in place of squares and sketch."""
    quartiles = [F.when(F.col("mean").isNotNull(), F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name) for name, q in QUARTILES]
    deviation = F.when(F.col("count") > 1, F.sqrt(F.col("squares") / (F.col("count") - 1)))
    return merge_states(states).select("table_name", "column_name", "count", "mean", deviation.alias("stddev"),
                                       "min", *quartiles, "max", "min_text", "max_text")
