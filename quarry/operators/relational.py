"""Relational operators that take more than one Spark call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def common_values(left: DataFrame, lcol: str, right: DataFrame, rcol: str,
                  out: str | None = None) -> DataFrame:
    """Distinct non-null values present in both columns, compared exactly.

    Each side is reduced to its distinct values first (a partial
    aggregation before the shuffle), then a left-semi join keeps the
    values the right side also has.
    """
    out = out or lcol
    lv = left.select(F.col(lcol).alias(out)).where(F.col(out).isNotNull()).distinct()
    rv = right.select(F.col(rcol).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return lv.join(rv, lv[out] == rv["_v"], "left_semi")


def top_k(df: DataFrame, by: str, k: int, descending: bool = True,
          tie_break: Sequence[Column] = ()) -> DataFrame:
    """The k highest (or lowest) rows under a total order.

    Spark plans this as a per-partition top-k followed by one merge of
    k rows per partition, so only k rows per task travel.
    """
    first = F.desc_nulls_last(by) if descending else F.asc_nulls_last(by)
    return df.orderBy(first, *tie_break).limit(k)
