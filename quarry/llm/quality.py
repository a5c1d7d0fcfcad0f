"""Text quality scores: boosted trees over statistics of the whole text.

The statistics look at the text alone: kinds of characters, word lengths,
repetition, and the worst line by each of them, so junk inside an otherwise
clean document shows.
"""

from __future__ import annotations

from collections import Counter
from itertools import compress, count
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.boosting import BoostedTrees, fit
from quarry.sources.files import read_table

#: Labelled documents that the model is fitted on at most.
TRAINING_ROWS = 20_000
#: Kinds of bytes that are counted: upper and lower case, digits, white space, full stops and commas, !, |, other symbols.
KINDS = np.array([0 if 65 <= b <= 90 else 1 if 97 <= b <= 122 else 2 if 48 <= b <= 57 else 3 if b in b" \t\n\r\v\f"
                  else 4 if b in b".,;:'\"?-()" else 5 if b == 33 else 6 if b == 124 else 7 if b < 128 else 8
                  for b in range(256)], np.uint8)
#: Number of features.
WIDTH = 30


def quantiles(ordered: np.ndarray, shares: tuple[float, ...]) -> list[float]:
    """Linear quantiles of sorted numbers, as ``np.quantile`` gives them, which takes far longer for few numbers."""
    out = []
    for share in shares:
        place = share * (len(ordered) - 1)
        low = int(place)
        a, b = int(ordered[low]), int(ordered[min(low + 1, len(ordered) - 1)])
        part = place - low
        out.append(a + (b - a) * part if part < 0.5 else b - (b - a) * (1 - part))
    return out


def statistics(text: bytes | None) -> np.ndarray:
    """Features of a UTF-8 text; a null or empty one gives zeros."""
    data = text or b""
    words = data.split()
    if not words:
        return np.zeros(WIDTH)
    lines = data.split(b"\n")
    lengths = np.fromiter(map(len, lines), np.int64, len(lines)) + 1
    lengths[-1] -= 1
    lengths = lengths[:len(lines) - (lengths[-1] == 0)]
    # Bytes of each kind in each line, counted in one pass.
    cells = np.repeat(np.arange(0, 9 * len(lengths), 9), lengths) + KINDS[np.frombuffer(data, np.uint8)]
    counts = np.bincount(cells, minlength=9 * len(lengths)).reshape(-1, 9)
    shares = counts.sum(axis=0) / len(data)
    worst = (counts[:, [0, 2, 5, 6, 7]] / (lengths + 20)[:, None]).max(axis=0)
    repeated = list(compress(count(), map(eq, words, words[1:])))
    distinct = len(set(words)) / len(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    blocks = [n / min(50, len(words) - 1 - 50 * block) for block, n in Counter(i // 50 for i in repeated).items()] or [0.0]
    long_lines = [line for line in lines if len(line) > 20]
    return np.array([np.log1p(len(data)), np.log1p(len(words)), *shares, *worst, len(repeated) / len(words), max(blocks),
                     distinct, distinct * np.log1p(len(words)), sizes.mean(), sizes.std(), sizes.max(), len(lines) / len(words),
                     1 - len(set(long_lines)) / max(1, len(long_lines)), shares[0] / (shares[1] + 0.01), lengths.max() / len(data),
                     *quantiles(np.sort(sizes), (0.25, 0.75, 0.95))])


def is_held_out(doc_id) -> F.Column:
    """A third of all ids, by checksum, is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit the model on at most ``max_rows`` labelled documents, chosen by a hash of the id.

    ``labels`` needs ``doc_id`` and ``quality`` (0 or 1; nulls are left out,
    and of differing labels the lower counts).  Held-out ids are never used.
    """
    sample = (labels.where(~is_held_out("doc_id")).where("quality in (0, 1) and doc_id is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def measure(batches):
        for batch in batches:
            yield pd.DataFrame({"features": [statistics(t).tolist() for t in batch["text"]], "quality": batch["quality"]})

    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(sample), "doc_id")
            .select("text", "quality").mapInPandas(measure, "features array<double>, quality int").limit(max_rows).toPandas())
    features = np.array(rows["features"].tolist()).reshape(len(rows), WIDTH)
    return fit(features, rows["quality"].to_numpy())


def with_quality(docs: DataFrame, model: BoostedTrees, column: str = "score") -> DataFrame:
    """Add the model's probability that a document is of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text):
        return pd.Series(shared.value.scores(np.array([statistics(t) for t in text]).reshape(len(text), WIDTH)))

    return docs.withColumn(column, score(F.col("text").cast("binary")))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Drop the documents that the model scores below ``least``; all columns stay."""
    return with_quality(docs, train_quality_model(docs, labels), "_quality").where(F.col("_quality") >= least).drop("_quality")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the ``labels`` table."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    scored = with_quality(docs, train_quality_model(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
