"""Benchmark decontamination: find test questions and answers inside documents.

Test items are cut into windows of consecutive normalised words.  One
Aho-Corasick automaton over all windows reads each document once, word by
word, and every find is mapped back to its place in the original text.
"""

import re
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.sources.files import read_table

#: Windows that one automaton holds; more are searched in further passes.
AUTOMATON_WINDOWS = 200_000
#: A-Z in lower case; ASCII other than letters and digits ends a word.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
FOUND = "array<struct<first:int,last:int,start:int,end:int>>"


def item_windows(benchmark: DataFrame, window: int, least_words: int = 1) -> DataFrame:
    """Distinct ``(words, item_id)`` for each run of ``window`` words of an item.

    An item of fewer words is one window; one of fewer than ``least_words``
    or without words has none.
    """
    def cut(batches):
        for batch in batches:
            out = [(b" ".join(words[i:i + window]), item)
                   for item, text in zip(*(c.to_pylist() for c in batch.columns))
                   for words in [(text or b"").translate(WORD_BYTES).split()] if len(words) >= max(1, least_words)
                   for i in range(max(1, len(words) - window + 1))]
            yield pa.record_batch([pa.array([w for w, _ in out], pa.binary()),
                                   pa.array([i for _, i in out], pa.string())], names=["words", "item_id"])

    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    return items.mapInArrow(cut, "words binary, item_id string").distinct()


class WindowFinder:
    """An Aho-Corasick automaton whose letters are words.

    It reads only stretches of a text in which every two neighbouring words are
    neighbours in some window, too, and which are as long as the shortest
    window.  No window can occur elsewhere, and most texts have no such stretch.
    """

    def __init__(self, windows: list[tuple[bytes, str | None]]):
        items: dict[bytes, list[str]] = {}
        for words, item in windows:
            items.setdefault(words, []).extend([] if item is None else [item])
        self.number = {w: n for n, w in enumerate({w for words in items for w in words.split()}, 1)}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for words, found in items.items():
            key = tuple(map(self.number.__getitem__, words.split()))
            self.automaton.add_word(key, (len(key), found))
        self.automaton.make_automaton()
        keys = [[self.number[w] for w in words.split()] for words in items]
        self.shortest = min(map(len, keys), default=1)
        self.pairs = np.zeros(1 << max(16, (16 * sum(map(len, keys))).bit_length()), bool)
        for key in keys:
            self.pairs[self.places(np.array(key))] = True

    def places(self, letters: np.ndarray) -> np.ndarray:
        """Where ``pairs`` tells of each letter and the next; few other pairs share a place."""
        return (letters[:-1] * 0x9E3779B1 + letters[1:]) % len(self.pairs)

    def stretches(self, letters: np.ndarray) -> list[tuple[int, int]]:
        """First and last word of each stretch that may hold windows."""
        if self.shortest == 1:
            return [(0, len(letters) - 1)] if letters.any() else []
        edges = np.flatnonzero(np.diff(self.pairs[self.places(letters)], prepend=False, append=False))
        return [(a, b) for a, b in edges.reshape(-1, 2).tolist() if b - a >= self.shortest - 1]

    def find(self, text: bytes | None) -> tuple[int, list[dict], list[str]]:
        """Number of words, covered stretches (words and code points), items found."""
        plain = (text or b"").translate(WORD_BYTES)
        words = plain.split()
        letters = np.fromiter(map(self.number.get, words, repeat(0)), np.int64, len(words))
        spans: list[list[int]] = []
        items: set[str] = set()
        for begin, end in self.stretches(letters):
            for last, (size, found) in self.automaton.iter(tuple(letters[begin:end + 1].tolist())):
                items.update(found)
                last += begin
                first = last - size + 1
                while spans and spans[-1][1] >= first - 1:
                    first = min(first, spans.pop()[0])
                spans.append([first, last])
        if not spans:
            return len(words), [], []
        places = [m.span() for m in re.finditer(rb"[^ ]+", plain)]
        out, at, points = [], 0, 0
        for a, b in spans:
            edges = []
            for edge in (places[a][0], places[b][1]):
                points += len(text[at:edge].decode("utf-8", "replace"))
                at = edge
                edges.append(points)
            out.append({"first": a, "last": b, "start": edges[0], "end": edges[1]})
        return len(words), out, sorted(items)


def joined_spans(found):
    """Stretches of several passes, sorted and merged where they touch."""
    out = []
    for span in sorted((dict(x.asDict() if hasattr(x, "asDict") else x) for x in found), key=lambda x: x["first"]):
        if out and span["first"] <= out[-1]["last"] + 1:
            if span["last"] > out[-1]["last"]:
                out[-1] |= {"last": span["last"], "end": span["end"]}
        else:
            out.append(span)
    return out


def shared_windows(benchmark: DataFrame, window: int, least_words: int = 1):
    """Yield the windows for one pass after another, as broadcasts of bounded size."""
    windows = item_windows(benchmark, window, least_words)
    passes = max(1, -(-windows.count() // AUTOMATON_WINDOWS))
    for n in range(passes):
        own = windows.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == n).collect()
        yield benchmark.sparkSession.sparkContext.broadcast([(bytes(r["words"]), r["item_id"]) for r in own])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find the benchmark's word windows in every document.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored.  One row per input row: ``doc_id``,
    ``n_words``, ``found`` (covered stretches: first and last word, start and
    end in code points of the original text), ``items`` (sorted ids as text).
    Null texts have no words.  An item without an id still covers words but is
    not listed; items that share an id count once.

    Windows beyond ``AUTOMATON_WINDOWS`` are dealt by hash to further passes
    over the documents, whose finds are merged, so memory stays bounded.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary").alias("text"))
    parts = []
    for shared in shared_windows(benchmark, window):

        def scan(batches, shared=shared):
            finder = WindowFinder(shared.value)
            for batch in batches:
                found = [finder.find(text) for text in batch.column(2).to_pylist()]
                yield pa.record_batch(
                    [*batch.columns[:2], pa.array([f[0] for f in found], pa.int64()),
                     pa.array([f[1] for f in found], pa.list_(pa.struct([(k, pa.int32()) for k in ("first", "last", "start", "end")]))),
                     pa.array([f[2] for f in found], pa.list_(pa.string()))],
                    names=["row", "doc_id", "n_words", "found", "items"])

        kind = docs.schema["doc_id"].dataType.simpleString()
        parts.append(rows.mapInArrow(scan, f"row long, doc_id {kind}, n_words long, found {FOUND}, items array<string>"))
    if len(parts) == 1:
        return parts[0].drop("row")
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    return every.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.udf(joined_spans, FOUND)(F.flatten(F.collect_list("found"))).alias("found"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).drop("row")


def clean_test(shared):
    """A column function that is true for texts without any of the shared windows."""
    @F.pandas_udf("boolean")
    def is_clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = WindowFinder(shared.value)
        for texts in batches:
            yield texts.map(lambda text: not finder.find(text)[1]).astype(bool)

    return is_clean


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, least_words: int = 1) -> DataFrame:
    """Keep the documents that hold no window of the benchmark; all columns stay.

    Items of fewer than ``least_words`` words drop nothing: a one-word answer
    stands in many texts that have nothing to do with the benchmark.
    """
    for shared in shared_windows(benchmark, window, least_words):
        docs = docs.where(clean_test(shared)(F.col("text").cast("binary")))
    return docs


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside 10-word windows of benchmark items, and which items."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("found", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("found") > 0).alias("contaminated"), "found")
