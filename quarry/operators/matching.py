"""Match each event with the latest earlier one that is large enough."""

from __future__ import annotations

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

FOUND = "found_name string, found_amount long, found_at timestamp"


def latest_covering(wants: DataFrame, offers: DataFrame, by: list[str]) -> DataFrame:
    """Add to each row of ``wants`` the latest offer, up to its own time, of at least its amount.

    Both tables have the columns ``by``, ``name`` (string), ``amount`` (long)
    and ``at`` (timestamp).  Of offers at the same time the larger wins, then
    the smaller name.  One row per row of ``wants`` with ``found_name``,
    ``found_amount`` and ``found_at``, null where nothing fits; a null in
    ``by``, ``at`` or ``amount`` fits nothing.  An offer may serve many rows.

    Both tables are sorted by time together and read once.  Of the offers so
    far only those that no later one exceeds are remembered, so a key with very
    many rows on both sides takes neither all their pairs nor much memory.
    """
    columns = [*by, "name", "amount", "at"]
    needed = [*by, "amount", "at"]
    wants, offers = wants.select(columns), offers.select(columns).dropna(subset=needed)
    complete = wants.dropna(subset=needed)
    relevant = offers.join(complete.select(by).distinct(), by, "left_semi")
    events = relevant.withColumn("is_want", F.lit(False)).unionByName(complete.withColumn("is_want", F.lit(True)))
    ordered = events.repartition(*by).sortWithinPartitions(*by, "at", "is_want", "amount", F.desc("name"))

    def match(batches):
        key, open_offers = None, []  # amounts fall from the first to the last, so their negatives are in order
        for batch in batches:
            rows, found = [], []
            keys = zip(*(batch.column(c).to_pylist() for c in by))
            rest = (batch.column(c).to_pylist() for c in ("name", "amount", "is_want"))
            times = batch.column("at").cast(pa.int64()).to_pylist()
            for n, (own, name, amount, is_want, at) in enumerate(zip(keys, *rest, times)):
                if own != key:
                    key, open_offers = own, []
                if is_want:
                    place = bisect_right(open_offers, -amount, key=lambda offer: offer[0])
                    negative, *other = open_offers[place - 1] if place else (None, None, None)
                    rows.append(n)
                    found.append((other[0], None if negative is None else -negative, other[1]))
                else:
                    while open_offers and open_offers[-1][0] >= -amount:
                        open_offers.pop()
                    open_offers.append((-amount, name, at))
            if rows:
                names, amounts, at = zip(*found)
                own = batch.select(columns).take(pa.array(rows))
                kind = batch.schema.field("at").type
                yield pa.record_batch([*own.columns, pa.array(names, pa.string()), pa.array(amounts, pa.int64()),
                                       pa.array(at, pa.int64()).cast(kind)], names=[*columns, "found_name", "found_amount", "found_at"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wants.schema)
    incomplete = wants.where(" or ".join(f"`{c}` is null" for c in needed)).selectExpr(
        "*", "cast(null as string) found_name", "cast(null as long) found_amount", "cast(null as timestamp) found_at")
    return ordered.mapInArrow(match, f"{schema}, {FOUND}").unionByName(incomplete)
