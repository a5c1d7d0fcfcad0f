"""Comparable document fingerprints: quartile digests of byte triplets.

Every run of three bytes is hashed into one of 512 counters.  The digest keeps
two bits per counter, the quartile its count falls into, and a code of the
length.  Texts that share much of their wording differ in few quartiles.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.sources.files import read_table

BUCKETS = 512
#: Difference of two unrelated digests: the mean distance of two random quartiles, per bucket.
UNRELATED = 1.25 * BUCKETS
#: What one step of the length code (a factor of 1.5) adds to a difference.
LENGTH_STEP = 8
NO_ID = 2**63 - 1


def triplet_counts(data: bytes) -> np.ndarray:
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, max(0, len(data) - 2), 1 << 20):
        b = np.frombuffer(data[at:at + (1 << 20) + 2], np.uint8).astype(np.uint32)
        h = b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA77) ^ b[2:] * np.uint32(0xC2B2AE3D)
        h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        counts += np.bincount(h >> np.uint32(23), minlength=BUCKETS)
    return counts


def digest(data: bytes) -> np.ndarray:
    """Length code, then each bucket's quartile (0 to 3)."""
    counts = triplet_counts(data)
    cuts = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    length = round(math.log(len(data) + 1, 1.5))
    return np.r_[length, (counts[:, None] > cuts).sum(axis=1)].astype(np.uint8)


def to_text(code: np.ndarray) -> str:
    """The digest as hexadecimal digits: two of length, then one for two buckets."""
    pairs = code[1:].reshape(-1, 4) << np.array([6, 4, 2, 0], np.uint8)
    return bytes([code[0], *np.bitwise_or.reduce(pairs, axis=1)]).hex()


def from_text(text: str) -> np.ndarray:
    data = np.frombuffer(bytes.fromhex(text), np.uint8)
    return np.r_[data[:1], ((data[1:, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3).ravel()]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal digests, falling with their difference to 0 for unrelated ones."""
    steps = np.abs(a.astype(np.int64) - b)
    return max(0.0, 1 - (int(steps[1:].sum()) + LENGTH_STEP * int(steps[0])) / UNRELATED)


def with_digest(docs: DataFrame, column: str = "digest") -> DataFrame:
    """Add the digest of ``text`` (null counts as empty) as hexadecimal text."""
    @F.pandas_udf("string")
    def of(text):
        return text.map(lambda x: to_text(digest(x or b"")))

    return docs.withColumn(column, of(F.coalesce(F.col("text").cast("binary"), F.lit(b""))))


def in_order(docs: DataFrame) -> DataFrame:
    """Deal documents to partitions by ranges of ``doc_id``, each with its successor.

    Adds ``part`` and ``borrowed``.  A partition holds one range in ascending
    order and after it, marked as borrowed, the first document of the next
    range (after the last range: of the first).  Rows without ``doc_id`` come
    last; equal ids are ordered by text.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce("doc_id", F.lit(NO_ID)).alias("key"))
    cuts = keyed.approxQuantile("key", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    splits = [-math.inf, *sorted(set(cuts)), math.inf]
    if len(splits) == 2:
        splits.insert(1, 0.0)
    cut = lambda df: Bucketizer(splits=splits, inputCol="key", outputCol="part").transform(df)
    dealt = cut(keyed).withColumn("part", F.col("part").cast("int"))
    firsts = sorted(dealt.groupBy("part").agg(F.min("key")).collect())
    heads = [(key, part) for (_, key), (part, _) in zip(firsts, firsts[-1:] + firsts[:-1])]
    heads = docs.sparkSession.createDataFrame(heads, "key long, part int")
    borrowed = keyed.join(F.broadcast(heads), "key").select("doc_id", "text", "key", "part")
    return (dealt.withColumn("borrowed", F.lit(False)).union(borrowed.withColumn("borrowed", F.lit(True)))
            .repartitionById(len(splits) - 1, F.col("part")).sortWithinPartitions("part", "borrowed", "key", "text"))


FIELDS = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
          "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}


def edited_digests(docs: DataFrame) -> DataFrame:
    """Compare each document's digest with an edited text's and the next document's.

    The edited text ends in the start of the next document: the last half of
    its characters (rounded down) are replaced by as many of the successor's,
    or all if that is shorter.  ``docs`` needs ``doc_id`` and ``text``; other
    columns are ignored.  One row per input row; a null text counts as empty,
    and a lone document is its own successor.
    """
    def compare(batches):
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, part, borrowed in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if borrowed and last is None:
                    continue
                data = text.encode()
                code = digest(data)
                if last:
                    own_id, own, own_code = last
                    half = len(own) // 2
                    edited = (own[:len(own) - half] + text[:half]).encode()
                    edited_code = digest(edited)
                    rows.append((own_id, len(own), hashlib.sha256(edited).hexdigest(), to_text(own_code),
                                 to_text(edited_code), likeness(own_code, edited_code), likeness(own_code, code)))
                last = None if borrowed else (doc_id, text, code)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, FIELDS.values())],
                                  names=list(FIELDS))

    return in_order(docs).select("doc_id", "text", "part", "borrowed").mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the ``documents`` table, held against edited and neighbouring texts."""
    return edited_digests(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
