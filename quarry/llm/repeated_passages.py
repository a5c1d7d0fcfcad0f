"""Remove passages that an earlier document already holds.

A window is a run of 13 words.  Windows whose smallest three-word hash is the
same one follow each other, so they travel as one packed string to a bucket
chosen by those three words.  Equal windows meet there, sorting finds the
first document of each, and the strings go back to where they came from.

Documents are dealt to parts by ``doc_id``.  A part sends each distinct string
once, so a passage that very many documents share loads its bucket with one
row per part.  Parts and buckets follow the size of the texts; a task handles
its own one after the other, so it holds one at a time.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.byte_pairs import pack, unpack
from quarry.sources.files import read_table

WINDOW, KEY_WORDS = 13, 3
#: Windows that are sorted at a time, if very many strings have the same key.
SORTED_WINDOWS = 1_000_000


def packed_windows(words: list[bytes]):
    """Yield ``(first word, windows, string, key)`` for each run of windows with the same key.

    The key is the run's own three words with the smallest hash; equal windows
    have equal keys in every text.
    """
    if len(words) < WINDOW:
        return
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    crc = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    mixed = (crc[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ crc[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)) + crc[2:] * np.uint64(0x165667B19E3779F9)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    at = np.lib.stride_tricks.sliding_window_view(mixed, WINDOW - KEY_WORDS + 1).argmin(axis=1) + np.arange(len(words) - WINDOW + 1)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    count = np.diff(np.r_[first, len(at)])
    key = at[first]
    for n, size, a, b, c, d in zip(*(x.tolist() for x in (first, count, starts[first], ends[first + count + WINDOW - 2],
                                                          starts[key], ends[key + KEY_WORDS - 1]))):
        yield n, size, joined[a:b], joined[c:d]


def windows_of(string: bytes) -> list[bytes]:
    ends = [i for i, c in enumerate(string) if c == 32] + [len(string)]
    return [string[a:b] for a, b in zip([0, *(e + 1 for e in ends)], ends[WINDOW - 1:])]


def first_documents(entries: list[tuple[bytes, int, bool]]) -> dict[int, list[int | None]]:
    """The first document of each window, for the entries that share any.

    An entry is a string of windows, the first document of its part that holds
    it, and whether more do.  Of windows in one document only, that is None.
    """
    out: dict[int, list[int | None]] = {}
    slices = 1 + sum(string.count(b" ") + 2 - WINDOW for string, _, _ in entries) // SORTED_WINDOWS
    for own in range(slices):
        rows = sorted((window, doc_id, n, place, several) for n, (string, doc_id, several) in enumerate(entries)
                      for place, window in enumerate(windows_of(string)) if slices == 1 or zlib.crc32(window) % slices == own)
        for _, same in groupby(rows, key=lambda r: r[0]):
            same = list(same)
            if same[0][1] != same[-1][1] or any(r[4] for r in same):
                for _, _, n, place, _ in same:
                    out.setdefault(n, [None] * (entries[n][0].count(b" ") + 2 - WINDOW))[place] = same[0][1]
    return out


def without_repeats(docs: DataFrame, part_bytes: int = 64 << 20) -> DataFrame:
    """Drop every word covered by a window that starts in a document with a smaller ``doc_id``.

    Words end at ASCII white space.  ``docs`` needs ``doc_id`` (long) and
    ``text``; other columns are ignored.  One row per input row: ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``, the words kept, joined by single
    spaces.  Null texts have no words.  Rows without ``doc_id`` are neither
    earlier nor later than others: they keep all words.  The same holds among
    rows that share an id.

    A part holds about ``part_bytes`` of text, or less if shuffles have more
    partitions than that makes.  Each part sends to each bucket, so raise it
    with the memory of a task for a corpus of many terabytes.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(tasks, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes)

    @F.arrow_udf("binary")
    def packed(text):
        return pa.array([pack(t) for t in text.to_pylist()], pa.binary())

    dealt = docs.select(F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(parts)).cast("int").alias("part"),
                        "doc_id", packed(F.coalesce(F.col("text").cast("binary"), F.lit(b""))).alias("data")).repartition(tasks, "part")

    def send(key, table):
        buckets: dict[int, dict[bytes, list]] = defaultdict(dict)
        for doc_id, data in sorted(r for r in zip(table["doc_id"].to_pylist(), table["data"].to_pylist()) if r[0] is not None):
            for _, _, string, own in packed_windows(unpack(data).split()):
                entry = buckets[zlib.crc32(own) % parts].setdefault(string, [doc_id, False, own])
                entry[1] |= entry[0] != doc_id
        data = [pack((list(b), *map(list, zip(*b.values())))) for b in buckets.values()]
        return pa.table({"bucket": pa.array(buckets, pa.int32()), "part": pa.array([key[0].as_py()] * len(data), pa.int32()),
                         "data": pa.array(data, pa.binary())})

    def meet(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, bucket in groupby(rows, key=lambda r: r[0]):
            by_key: dict[bytes, list] = defaultdict(list)
            for _, part, data in bucket:
                for string, doc_id, several, own in zip(*unpack(data)):
                    by_key[own].append((string, doc_id, several, part))
            back: dict[int, list] = defaultdict(list)
            for entries in by_key.values():
                if len(entries) > 1 or entries[0][2]:
                    for n, owners in first_documents([e[:3] for e in entries]).items():
                        back[entries[n][3]].append((entries[n][0], owners))
            for part, found in back.items():
                yield pa.record_batch([pa.array([part], pa.int32()), pa.array([pack(found)])], names=["part", "found"])

    def remove(own, found):
        owners = dict(x for data in found["found"].to_pylist() for x in unpack(data))
        out = []
        for doc_id, data in zip(own["doc_id"].to_pylist(), own["data"].to_pylist()):
            words = unpack(data).split()
            covered = bytearray(len(words))
            for first, _, string, _ in packed_windows(words) if owners and doc_id is not None else ():
                for n, owner in enumerate(owners.get(string, ()), first):
                    if owner is not None and owner < doc_id:
                        covered[n:n + WINDOW] = b"\1" * WINDOW
            removed = sum(covered)
            kept = b" ".join(w for w, c in zip(words, covered) if not c) if removed else b" ".join(words)
            out.append((doc_id, len(words), removed, kept.decode()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                        names=["doc_id", "n_words", "n_removed", "text"])

    found = (dealt.groupBy("part").applyInArrow(send, "bucket int, part int, data binary")
             .repartitionById(tasks, F.pmod("bucket", F.lit(tasks))).sortWithinPartitions("bucket").mapInArrow(meet, "part int, found binary"))
    return dealt.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that earlier documents already hold in 13-word windows."""
    found = without_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
