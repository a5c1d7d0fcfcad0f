"""Near-duplicate documents: SimHash fingerprints that differ in few bits.

Two fingerprints within ``r`` bits of each other share a value that lies at
most half of ``r`` from both.  So every distinct fingerprint stands for all
values within half the radius (its ball), and only fingerprints whose balls
meet can be linked.  A ball of radius 2 over 64 bits has 2,081 values; they
are dealt to buckets by a short parity code of the value, and as the values
of one ball fall into few buckets, a fingerprint travels once per bucket and
its values there are unpacked on arrival.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.components import connected_components
from quarry.session import work_root
from quarry.sources.files import read_table

#: Values that one bucket holds on average, and that one pass unpacks at most.
BUCKET_VALUES = 1 << 20


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of a UTF-8 text: the majority of its shingles' hash bits.

    A-Z count as lower case and words end at ASCII white space.  A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle_words, len(words))
    stops = ends[size - 1:].tolist()
    starts = [0, *(ends[:len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops)), "<u8", len(stops))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int, column: str = "fingerprint") -> DataFrame:
    """Add the SimHash fingerprint of ``text`` as a long."""
    @F.pandas_udf("long")
    def fingerprint(text):
        import pandas as pd
        return pd.Series(np.array([simhash(x, shingle_words) for x in text], np.uint64).view(np.int64))

    return docs.withColumn(column, fingerprint(F.col("text").cast("binary")))


def ball(radius: int) -> np.ndarray:
    """Every 64-bit mask with at most ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for n in range(radius + 1)
                     for bits in combinations(range(64), n)], np.uint64)


def parity_code(values: np.ndarray, bits: int) -> np.ndarray:
    """Code of ``bits`` bits; each is the parity of its share of a value's bits."""
    code = np.zeros(values.shape, np.int64)
    for j in range(bits):
        mask = np.uint64(sum(1 << b for b in range(j, 64, bits)))
        code |= (np.bitwise_count(values & mask) & 1).astype(np.int64) << j
    return code


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components as the links (a, b), with one link per node at most."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        for side in (left, right):
            np.minimum.at(new, side, least)
            np.minimum.at(new, label[side], least)
        new = new[new]
        if (new == label).all():
            moved = label != np.arange(len(nodes))
            return nodes[moved], nodes[label[moved]]
        label = new


def links_in_bucket(prints: np.ndarray, bucket: int, bits: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints whose balls meet at a value of this bucket.

    All that share a value are linked to the one nearest to it, which links
    as many components as all their pairs would.  Each link is verified.
    """
    masks = ball((radius + 1) // 2)
    codes, offsets = parity_code(masks, bits), parity_code(prints, bits) ^ bucket
    groups = [(np.flatnonzero(offsets == code), masks[codes == code]) for code in np.unique(offsets)]
    slices = -(-sum(len(rows) * len(m) for rows, m in groups) // (8 * BUCKET_VALUES))
    found_a, found_b = [], []
    for part in range(slices):
        values, owners = [], []
        for rows, m in groups:
            value = (prints[rows][:, None] ^ m).ravel()
            owner = np.repeat(rows, len(m))
            if slices > 1:
                here = (value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(slices) == part
                value, owner = value[here], owner[here]
            values.append(value)
            owners.append(owner)
        value, owner = np.concatenate(values), np.concatenate(owners)
        ordered = np.sort(value)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(shared):
            continue
        place = np.minimum(np.searchsorted(shared, value), len(shared) - 1)
        met = shared[place] == value
        value, member = value[met], prints[owner[met]]
        away = np.bitwise_count(value ^ member)
        order = np.lexsort((member, away, value))
        value, member = value[order], member[order]
        first = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
        hub = np.repeat(member[first], np.diff(np.r_[first, len(value)]))
        right = (hub != member) & (np.bitwise_count(hub ^ member) <= radius)
        pairs = np.unique(np.stack([hub[right], member[right]]), axis=1)
        found_a.append(pairs[0])
        found_b.append(pairs[1])
    if not found_a:
        return np.array([], np.uint64), np.array([], np.uint64)
    return _forest(np.concatenate(found_a), np.concatenate(found_b))


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``radius`` bits.

    ``prints`` has one row per distinct ``fingerprint``.  The number of
    buckets follows the number of fingerprints.
    """
    values = prints.count() * len(ball((radius + 1) // 2))
    bits = min(32, max(4, (values // BUCKET_VALUES).bit_length()))
    reach = np.unique(parity_code(ball((radius + 1) // 2), bits))

    def deal(batches):
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            buckets = (parity_code(own.view(np.uint64), bits)[:, None] ^ reach).ravel()
            for at in range(0, len(buckets), 1 << 20):
                yield pa.record_batch([buckets[at:at + (1 << 20)], np.repeat(own, len(reach))[at:at + (1 << 20)]],
                                      names=["bucket", "fingerprint"])

    def meet(key, table):
        own = table.column("fingerprint").to_numpy().view(np.uint64)
        a, b = links_in_bucket(own, key[0].as_py(), bits, radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (prints.select("fingerprint").mapInArrow(deal, "bucket long, fingerprint long")
            .groupBy("bucket").applyInArrow(meet, "a long, b long"))


def rooted_groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """:func:`near_duplicate_groups` with ``root``, a fingerprint that tells groups apart."""
    work_root(docs.sparkSession)
    prints = with_fingerprint(docs.select("doc_id", "text"), shingle_words).select("doc_id", "fingerprint").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).checkpoint()
    roots = connected_components(fingerprint_links(distinct, max_bits))
    linked = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = linked.where("n > 1 or root is not null").withColumn("root", F.coalesce("root", "fingerprint"))
    named = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = linked.join(named, "root").select("fingerprint", "component_id", "root")
    return prints.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("root", "fingerprint").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, max_bits: int = 3) -> DataFrame:
    """Give each document its fingerprint and the group it belongs to.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and links chain.  ``docs`` needs ``doc_id`` and ``text``; other
    columns are ignored.  One row per input row: ``doc_id``, ``fingerprint``
    (long) and ``component_id``, the smallest ``doc_id`` of its group.  A null
    text counts as empty, and all texts without words share a group.  Rows
    without ``doc_id`` belong to groups but never name them, unless no row of
    the group has one: then ``component_id`` is null.
    """
    return rooted_groups(docs, shingle_words, max_bits).drop("root")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 5, max_bits: int = 3) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group, all columns.

    Where documents share an id, their fingerprints tell them apart; equal ones
    count once.  Otherwise the id alone finds the document, and each text is
    fingerprinted once.
    """
    groups = rooted_groups(docs, shingle_words, max_bits)
    if groups.groupBy("doc_id").count().where("count > 1").isEmpty():
        kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept"))
        return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
    kept = (groups.groupBy("root", "component_id")
            .agg(F.min(F.when(F.col("doc_id").eqNullSafe(F.col("component_id")), F.col("fingerprint"))).alias("print")))
    marked = with_fingerprint(docs, shingle_words, "_print")
    found = marked.join(kept, marked["doc_id"].eqNullSafe(kept["component_id"]) & (marked["_print"] == kept["print"]), "left_semi")
    return found.dropDuplicates(["doc_id", "_print"]).drop("_print")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: 4-word shingles, 4 bits."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents", ["doc_id", "text"]), 4, 4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
