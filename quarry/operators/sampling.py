"""Reproducible splits and exact-size samples.

Randomness comes from hashing a stable row identity, never from the
partition layout, so the same seed and data give the same rows on any
cluster size.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.scalar import unit_hash

# The boundary range is cut into finer ranges until it holds at most this
# many rows; only that last piece is ordered.
BOUNDARY_ROWS = 200_000
_SHIFTS = (48, 32, 16, 0)


def split_label(key, train_fraction: float = 0.8, seed: int = 42,
                names: tuple[str, str] = ("train", "test")) -> Column:
    """'train' for a share ``train_fraction`` of keys, else 'test', by hash."""
    return F.when(unit_hash(str(seed), key) < F.lit(train_fraction),
                  F.lit(names[0])).otherwise(F.lit(names[1]))


def train_test_split(df: DataFrame, key: str, train_fraction: float = 0.8,
                     seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Disjoint, complete split on the hash of a unique key."""
    inside = unit_hash(str(seed), F.col(key)) < F.lit(train_fraction)
    return df.where(inside), df.where(~inside)


def fold_column(key, folds: int = 3, salt: str = "fold") -> Column:
    """Fold number 0..folds-1 from the hash of a unique key."""
    return F.least(F.floor(unit_hash(salt, key) * folds),
                   F.lit(folds - 1)).cast("int")


def row_identity(df: DataFrame, path: str) -> DataFrame:
    """Add ``_src_file`` and ``_src_row`` to a table read from ``path``: the
    file's place below the table's parent folder, and the row's position in
    it.  They tell equal rows apart, in partition folders too, and stay the
    same wherever the table is copied and however it is read."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    file = F.concat(F.lit(name), F.substring_index(F.col("_metadata.file_path"), f"/{name}", -1))
    return df.select("*", file.alias("_src_file"),
                     F.col("_metadata.row_index").alias("_src_row"))


def sample_exact(df: DataFrame, n: int | None = None,
                 fraction: float | None = None, seed: int = 42,
                 identity: Sequence[str] | None = None) -> DataFrame:
    """Exactly ``n`` rows (or floor(fraction x rows)), uniformly without
    replacement.

    Every row gets a 64-bit hash of the seed and its identity columns
    (all columns by default).  The rows with the n smallest hashes form
    the sample.  Counting rows per range of hash values (at most 65,536
    ranges, so the counts are small) locates the range where the n-th row
    falls; rows in lower ranges are taken whole, and the boundary range is
    cut again until it is small enough to order.  No step gathers the
    sample or the table in one task.
    """
    if (n is None) == (fraction is None):
        raise ValueError("give exactly one of n and fraction")
    ident = list(identity) if identity else df.columns
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in ident])
    keyed = df.withColumn("_h", h)

    taken = F.lit(False)
    boundary = F.lit(True)
    remaining = n
    for shift in _SHIFTS:
        band = F.shiftright(F.col("_h"), shift) if shift else F.col("_h")
        counts = sorted(
            (r["_b"], r["_n"]) for r in
            keyed.where(boundary).groupBy(band.alias("_b"))
            .agg(F.count(F.lit(1)).alias("_n")).collect())
        if remaining is None:
            total = sum(c for _, c in counts)
            remaining = int(Fraction(str(fraction)) * total)
        if remaining <= 0:
            return df.limit(0)
        before = 0
        chosen, inside = None, 0
        for b, c in counts:
            if before + c >= remaining:
                chosen, inside = b, c
                break
            before += c
        if chosen is None:
            return df
        taken = taken | (boundary & (band < F.lit(chosen)))
        boundary = boundary & (band == F.lit(chosen))
        remaining -= before
        if inside == remaining:
            taken = taken | boundary
            remaining = 0
            break
        if inside <= BOUNDARY_ROWS:
            break
    whole = keyed.where(taken)
    if remaining > 0:
        edge = keyed.where(boundary).orderBy("_h").limit(remaining)
        whole = whole.unionByName(edge)
    return whole.drop("_h")


def undersample_majority(df: DataFrame, label: str, key: str,
                         seed: int = 42) -> DataFrame:
    """Keep every row of the smaller class and each row of the larger class
    with probability n_min / n_maj (by hash of the key, so reproducible).
    Only the per-class counts reach the driver."""
    counts = {r[label]: r["n"] for r in
              df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return df
    ordered = sorted(counts.items(), key=lambda kv: (kv[1], str(kv[0])))
    (_, n_min), (majority, n_maj) = ordered[0], ordered[-1]
    keep = unit_hash(f"rebalance{seed}", F.col(key)) < F.lit(n_min / n_maj)
    return df.where((F.col(label) != F.lit(majority)) | keep)


def oversample_minority(df: DataFrame, label: str, key: str, seed: int = 42) -> DataFrame:
    """Repeat rows of every smaller class so each class reaches about the
    size of the largest: with ratio r = n_max / n_c, each row appears
    floor(r) times plus once more with probability r - floor(r) (by hash
    of the key).  Rows are repeated inside their tasks with
    ``explode(sequence)``; only per-class counts reach the driver."""
    counts = {r[label]: r["n"] for r in
              df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return df
    n_max = max(counts.values())
    ratio = F.lit(None).cast("double")
    for value, n in counts.items():
        ratio = F.when(F.col(label) == F.lit(value), F.lit(n_max / n)).otherwise(ratio)
    whole = F.floor(ratio)
    extra = (unit_hash(f"oversample{seed}", F.col(key)) < (ratio - whole)).cast("int")
    copies = F.coalesce(whole.cast("int") + extra, F.lit(1))
    return (df.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
            .drop("_copy"))
