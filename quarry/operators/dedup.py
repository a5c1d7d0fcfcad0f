"""One record per key, chosen by a stated preference.

Spark reduces each key inside every map task before the shuffle: a key
holding a third of all rows sends one partial result per task, not its
rows.  As whole rows are compared, each task sorts its rows by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_preferred(df: DataFrame, keys: Sequence[str],
                   preference: Sequence[Column]) -> DataFrame:
    """For each key keep the whole row that is largest under ``preference``
    (compared left to right; NULL is smallest).  Rows that tie on every
    preference are broken by a hash of the whole row, so the pick does
    not depend on row order; equal rows are interchangeable."""
    cols = df.columns
    order = F.struct(*preference, F.xxhash64(*cols).alias("_tie"))
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), order).alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in cols])
