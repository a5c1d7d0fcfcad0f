"""Column profiles, histograms and shares of a total.

Profiles are one aggregation pass whose single wide row is unpivoted, so
values stay numeric.  Exact quantiles use ranged running counts
(:mod:`quarry.operators.running`) rather than an aggregate that buffers
every distinct value in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quarry.operators.running import running_totals
from quarry.session import work_root

QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _long_form(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) pairs: one row per input row and column."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in cols])).alias("_p")).select("_p.*")


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev (NULL below two values), min and max of
    the non-null values of each column, one row per column."""
    stats = []
    for c in cols:
        x = F.col(c).cast("double")
        stats.append(F.struct(
            F.lit(c).alias("column_name"), F.count(x).alias("count"),
            F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"),
            F.min(x).alias("min"), F.max(x).alias("max")))
    return df.agg(F.array(*stats).alias("_s")).select(F.explode("_s").alias("_p")).select("_p.*")


def summarize_text_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """For text columns: non-null count, distinct count and the smallest and
    largest value, one row per column, from one aggregation pass."""
    cols = list(cols) if cols else [f.name for f in df.schema.fields
                                    if f.dataType.simpleString() == "string"]
    stats = [F.struct(F.lit(c).alias("column_name"), F.count(c).alias("count"),
                      F.count_distinct(c).alias("distinct"), F.min(c).alias("min"),
                      F.max(c).alias("max")) for c in cols]
    return df.agg(F.array(*stats).alias("_s")).select(F.explode("_s").alias("_p")).select("_p.*")


def exact_quantiles(df: DataFrame, cols: Sequence[str],
                    probs: Sequence[tuple[str, float]] = QUARTILES) -> DataFrame:
    """For each column and (name, q): the smallest value v with at least
    q x count values <= v (NULLs ignored).  One row per column."""
    counted = (_long_form(df, cols).where(F.col("value").isNotNull())
               .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    if not df.is_cached:
        # The counts are read several times below; writing them once to the
        # shared checkpoint folder keeps the input to a single scan.
        work_root(df.sparkSession)
        counted = counted.checkpoint(eager=True)
    ranked = running_totals(counted, "value", ["n"], group_cols=["column_name"])
    return ranked.groupBy("column_name").agg(*[
        F.min(F.when(F.col("cum_n") >= F.col("total_n") * F.lit(q), F.col("value"))).alias(name)
        for name, q in probs])


def summarize_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """describe_columns plus exact quartiles, for the numeric columns."""
    cols = list(cols) if cols else numeric_columns(df)
    base = describe_columns(df, cols)
    quant = exact_quantiles(df, cols)
    order = {c: i for i, c in enumerate(cols)}
    out = base.join(quant, "column_name", "left")
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    return (out.withColumn("_pos", pos[F.col("column_name")]).orderBy("_pos")
            .select("column_name", "count", "mean", "stddev", "min",
                    "q1", "median", "q3", "max"))


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float],
                     names: Sequence[str], relative_error: float = 0.001) -> DataFrame:
    """Quantiles from one pass of mergeable sketches; each answer's rank is
    within ``relative_error`` x n of the exact rank."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    qs = F.percentile_approx(F.col(col).cast("double"), list(probs), accuracy)
    row = df.where(F.col(col).isNotNull()).agg(qs.alias("_q"))
    return row.select(*[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins from the smallest to the largest non-null value.

    Bin b covers [lo + b*w, lo + (b+1)*w); a value on an inner edge goes to
    the upper bin and the maximum to the last.  Empty bins are kept; if
    all values are equal they fall in bin 0.  The bounds (two numbers)
    are computed first; then each row's bin is counted in one pass.
    """
    x = F.col(col).cast("double")
    vals = df.select(x.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    bounds = vals.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    spark = df.sparkSession
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return frame.select("bin", F.lit(None).cast("double").alias("lower"),
                            F.lit(None).cast("double").alias("upper"),
                            F.lit(0).cast("bigint").alias("count"))
    width = (hi - lo) / bins
    edges = [lo + b * width for b in range(bins + 1)]
    inner = F.array(*[F.lit(e) for e in edges[1:bins]])
    position = F.size(F.filter(inner, lambda e: F.col("_v") >= e))
    binned = vals.select((position if width > 0 else F.lit(0)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    all_edges = F.array(*[F.lit(e) for e in edges])
    return (frame.join(counts, "bin", "left")
            .select("bin", F.element_at(all_edges, F.col("bin") + 1).alias("lower"),
                    F.element_at(all_edges, F.col("bin") + 2).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
            .orderBy("bin"))


def share_of_total(totals: DataFrame, value: str, out: str = "share_pct") -> DataFrame:
    """Each row's percentage of the column total (NULL when the total is 0).

    ``totals`` is a grouped result, small by construction; it is written once
    so that the total and the shares come from one computation of it.
    """
    work_root(totals.sparkSession)
    totals = totals.checkpoint()
    total = totals.agg(F.sum(value)).first()[0]
    share = F.try_divide(F.col(value) * F.lit(100.0), F.lit(total).cast("double"))
    if total is None or total == 0:
        share = F.lit(None).cast("double")
    return totals.withColumn(out, share)


def collapse_small(totals: DataFrame, label: str, value: str,
                   threshold: float = 0.01, other: str = "Others") -> DataFrame:
    """Merge groups whose value is strictly below threshold x total into one
    last row labelled ``other``, emitted only if its sum is above 0."""
    work_root(totals.sparkSession)
    totals = totals.checkpoint()
    total = totals.agg(F.sum(value)).first()[0] or 0
    cut = F.lit(threshold) * F.lit(total)
    small = F.col(value) < cut
    big = totals.where(~small).select(F.col(label), F.col(value), F.lit(0).alias("_last"))
    merged = (totals.where(small).agg(F.sum(value).alias(value))
              .where(F.col(value) > 0)
              .select(F.lit(other).alias(label), F.col(value), F.lit(1).alias("_last")))
    return big.unionByName(merged)
