"""Near-duplicate documents: word shingles that overlap by a stated share.

Signatures come from circulant MinHash.  One permutation scatters the shingles
of a document over 32-bit positions; a second one, shifted by k places, orders
them, and the smallest value under shift k is coordinate k.  Bands of
coordinates deal documents to buckets.  Every bucket names its smallest member
as hub, and documents that share a bucket meet again at its hub, where their
whole shingle sets are compared.

A document travels once per hub, not once per bucket or pair.  The sets are
first compared with the hub alone; only hubs whose members are still apart
then compare those members with all others, in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.components import connected_components
from quarry.session import work_root
from quarry.sources.files import read_table

#: Bands and coordinates per band.  Two sets that share 80 % meet in a band with
#: probability 0.8 ** 4, so all bands miss them with probability 7e-10.
BANDS, BAND_ROWS = 40, 4
#: Shingles that one block of a hub's members holds on average (8 bytes each).
BLOCK_SHINGLES = 4_000_000
#: Rows of 40 bytes that may be sent to all tasks at once.
SENT_ROWS = 1_000_000


def shingle_set(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a UTF-8 text.

    A-Z count as lower case and words end at ASCII white space.  A text with
    fewer words than a shingle is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.array([], np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle_words, len(words))
    stops = ends[size - 1:].tolist()
    starts = [0, *(ends[:len(words) - size] + 1).tolist()]
    digest = xxhash.xxh3_64_intdigest
    return np.unique(np.fromiter((digest(joined[a:b]) for a, b in zip(starts, stops)), np.uint64, len(stops)))


def scatter(x: np.ndarray) -> np.ndarray:
    """First permutation of the 32-bit numbers."""
    x = x * np.uint32(0x9E3779B1)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x85EBCA77)
    return x ^ (x >> np.uint32(13))


def signature(shingles: np.ndarray, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """The smallest value of the second permutation under each of ``size`` shifts."""
    places = scatter((shingles >> np.uint64(32)).astype(np.uint32))
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    least = np.full(size, 2**32 - 1, np.uint32)
    for at in range(0, len(places), 512):
        x = places[None, at:at + 512] + shifts
        x *= np.uint32(0xC2B2AE3D)
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x27D4EB2F)
        x ^= x >> np.uint32(15)
        least = np.minimum(least, x.min(axis=1))
    return least


def with_signature(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the shingle set (null if it is empty) and ``buckets``."""
    def sign(batches):
        for batch in batches:
            counts, digests, buckets = [], [], []
            for text in batch.column(1):
                own = shingle_set(text.as_py(), shingle_words)
                counts.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                bands = signature(own).reshape(BANDS, BAND_ROWS) if len(own) else []
                buckets.append(np.array([xxhash.xxh3_64_intdigest(b.tobytes(), n) for n, b in enumerate(bands)], np.uint64).view(np.int64))
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                                   pa.array(buckets, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "digest", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, buckets array<long>")


def shingle_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``node``, ``size`` and ``shingles`` (hashes as bytes) of the ``wanted`` rows ``(node, digest, least)``.

    ``least`` is a ``doc_id`` that holds the set, so only such documents are
    hashed again.  Up to ``SENT_ROWS`` wanted rows go to all tasks, which
    saves dealing out the texts by ``doc_id``.
    """
    def unpack(batches):
        for batch in batches:
            node, digest, text = batch.columns
            sets = [shingle_set(t.as_py(), shingle_words) for t in text]
            same = pa.array([xxhash.xxh3_128_digest(s.tobytes()) == d for s, d in zip(sets, digest.to_pylist())], pa.bool_())
            yield pa.record_batch([node, pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                                  names=["node", "size", "shingles"]).filter(same)

    if wanted.count() <= SENT_ROWS:
        wanted = F.broadcast(wanted)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return (texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["least"])).select("node", "digest", "text")
            .mapInArrow(unpack, "node long, size long, shingles binary").dropDuplicates(["node"]))


def alike(common, size_a, size_b, percent: int):
    """Whether two sets share at least ``percent`` of their union."""
    return 100 * common >= percent * (size_a + size_b - common)


def links_in_block(sets: list[np.ndarray], rows: np.ndarray, group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the groups of alike sets; ``rows`` are compared with all.

    ``group`` numbers what is linked already.  A row's common shingles with
    every other set are counted at once, through lists of the sets that hold
    each shingle.  At most one link is returned per pair of joined groups.
    """
    sizes = np.array([len(s) for s in sets])
    _, names = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(names, kind="stable")]
    bounds = np.r_[0, np.cumsum(np.bincount(names))]
    starts, label, links = np.r_[0, np.cumsum(sizes)], group.copy(), []
    for i in rows:
        own = names[starts[i]:starts[i + 1]]
        common = np.bincount(np.concatenate([holders[bounds[v]:bounds[v + 1]] for v in own]), minlength=len(sets))
        near = np.flatnonzero(alike(common, sizes[i], sizes, percent) & (label != label[i]))
        joined, first = np.unique(label[near], return_index=True)
        links += [(i, j) for j in near[first]]
        label[np.isin(label, joined)] = label[i]
    return links


def compare_with_hub(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows ``(hub, node)`` of ``stars`` whose sets are alike, as links ``(a, b)``."""
    @F.pandas_udf("boolean")
    def near(a, b):
        import pandas as pd
        pairs = ((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b))
        return pd.Series([alike(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent) for x, y in pairs], dtype=bool)

    low, high = F.least("n_hub", "size") * 100, F.greatest("n_hub", "size") * percent
    return (stars.where("hub != node").join(sets, "node")
            .join(sets.select(F.col("node").alias("hub"), F.col("size").alias("n_hub"), F.col("shingles").alias("of_hub")), "hub")
            .where(low >= high).where(near("of_hub", "shingles")).select(F.col("hub").alias("a"), F.col("node").alias("b")))


def compare_apart(stars: DataFrame, sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Links between members of a hub that are not in its group yet and all other members.

    Both sides are cut into blocks.  A cell ``(i, j)`` compares block i of the
    members apart with block j of all.
    """
    def meet(key, table):
        nodes = table.column("node").to_numpy()
        _, group = np.unique(table.column("root").to_numpy(), return_inverse=True)
        links = links_in_block([np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")],
                               np.flatnonzero(table.column("row").to_numpy(zero_copy_only=False)), group, percent)
        return pa.table({"a": pa.array([nodes[i] for i, _ in links], pa.int64()), "b": pa.array([nodes[j] for _, j in links], pa.int64())})

    known = sets.select("node", "size").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).checkpoint()
    placed = (stars.join(known, "node").join(known.select(F.col("node").alias("hub"), F.col("root").alias("hub_root")), "hub")
              .withColumn("apart", F.col("root") != F.col("hub_root")))
    blocks = lambda size: F.ceil(F.sum(size) / BLOCK_SHINGLES).cast("int")
    cuts = placed.groupBy("hub").agg(blocks(F.col("size")).alias("columns"), blocks(F.when(F.col("apart"), F.col("size"))).alias("rows"))
    i, j = (F.pmod(F.xxhash64("node"), F.col(side)).cast("int") for side in ("rows", "columns"))
    cell = lambda i, j: F.struct(i.alias("i"), j.alias("j"))
    own_column = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda x: cell(x, j))
    own_row = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda x: cell(i, x))
    members = (placed.join(cuts.where("rows > 0"), "hub")
               .select("hub", "node", "root", "apart", i.alias("own"),
                       F.explode(F.when(F.col("apart"), F.array_union(own_column, own_row)).otherwise(own_column)).alias("cell"))
               .select("hub", "node", "root", (F.col("apart") & (F.col("own") == F.col("cell.i"))).alias("row"), "cell.i", "cell.j"))
    return members.join(sets.select("node", "shingles"), "node").groupBy("hub", "i", "j").applyInArrow(meet, "a long, b long")


def overlap_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles overlap by ``percent`` of their union.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Links
    chain.  One row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` of the group.  A null text or one
    without words has no shingles and is linked with nothing.  Rows without
    ``doc_id`` belong to groups but name them only if no row there has one:
    then ``component_id`` is null.  An empty table gives an empty result.
    """
    work_root(docs.sparkSession)
    signed = with_signature(docs, shingle_words).checkpoint()
    classes = (signed.where("digest is not null").groupBy("digest")
               .agg(F.min("doc_id").alias("least"), F.first("buckets").alias("buckets"))
               .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    dealt = classes.select("node", F.explode("buckets").alias("bucket"))
    hubs = dealt.groupBy("bucket").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    stars = dealt.join(hubs, "bucket").select("hub", "node").distinct().checkpoint()
    met = classes.select("node", "digest", "least").join(stars.select("node").distinct(), "node").checkpoint()
    sets = shingle_sets(docs, met, shingle_words).checkpoint()
    first = compare_with_hub(stars, sets, percent).checkpoint()
    links = first.union(compare_apart(stars, sets, connected_components(first), percent))
    placed = met.join(connected_components(links), "node")
    named = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = placed.join(named, "root").select("digest", "component_id", F.lit(True).alias("linked"))
    alone = classes.select("digest", "least").join(groups, "digest", "left").select(
        "digest", F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("least")).alias("component_id"))
    return signed.select("doc_id", "n_shingles", "digest").join(alone, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def overlap_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of the ``documents`` table by four-word shingles; the document that names a group is kept."""
    groups = overlap_groups(read_table(spark, data_dir, "documents", ["doc_id", "text"]), 4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
