"""Cumulative sums over an ordered column without a single-task window.

A window ordered over a whole table runs in one task.  Here the ordered
column is cut into ranges at approximate quantiles; each range is summed
(a small table of range totals), each range's offset is the sum of the
ranges before it, and the running sum inside a range is a window
partitioned by that range.  The result is exact; the quantiles only
balance the work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_up_to(ascending: str, value: Column, longest: int) -> Column:
    """How many elements of an ascending array column are at most ``value``.

    Found by bisection, so the cost grows with the logarithm of ``longest``,
    which no array exceeds.  A null value counts none.
    """
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(longest.bit_length()))])
    fits = lambda n: (n <= F.size(ascending)) & (F.try_element_at(F.col(ascending), n) <= value)
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(fits(n + step), n + step).otherwise(n))


def running_totals(df: DataFrame, order_col: str, sum_cols: Sequence[str],
                   group_cols: Sequence[str] = (), descending: bool = False,
                   ranges: int | None = None) -> DataFrame:
    """Add ``cum_<c>`` (sum of ``c`` over rows up to and including this one in
    the order) and ``total_<c>`` (sum over the group) for each ``c``.

    ``df`` must hold one row per distinct (group, order value), as after a
    ``groupBy`` on them; ``order_col`` must be numeric.  With
    ``descending`` the running sum starts at the largest value.  There are
    as many ranges as shuffle partitions unless ``ranges`` is given.
    """
    g = list(group_cols)
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sign = -1.0 if descending else 1.0
    keyed = df.withColumn("_k", F.col(order_col).cast("double") * F.lit(sign))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = F.percentile_approx("_k", probs, 10_000)
    if g:
        splits = keyed.groupBy(*g).agg(cuts.alias("_splits"))
        ranged = keyed.join(splits, g, "left")
    else:
        found = keyed.agg(cuts.alias("_splits")).first()["_splits"] or []
        edges = sorted({float(x) for x in found})
        ranged = keyed.withColumn(
            "_splits", F.array(*[F.lit(x) for x in edges]).cast("array<double>"))
    ranged = ranged.withColumn("_r", count_up_to("_splits", F.col("_k"), ranges)).drop("_splits")

    part = g + ["_r"]
    range_sums = ranged.groupBy(*part).agg(
        *[F.sum(c).alias(f"_rs_{c}") for c in sum_cols])
    before = Window.partitionBy(*g).orderBy("_r").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = range_sums.select(
        *part,
        *[F.coalesce(F.sum(f"_rs_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
          for c in sum_cols],
        *[F.sum(f"_rs_{c}").over(whole).alias(f"total_{c}") for c in sum_cols])

    inside = Window.partitionBy(*part).orderBy("_k").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(offsets, part, "inner")
    out = out.withColumns({
        f"cum_{c}": F.col(f"_off_{c}") + F.sum(c).over(inside) for c in sum_cols})
    return out.drop("_k", "_r", *[f"_off_{c}" for c in sum_cols])
