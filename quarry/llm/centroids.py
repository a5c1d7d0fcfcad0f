"""Exact integer k-means: every vector finds its centroid in a vantage-point tree.

The tree over the centroids is rebuilt each round and travels with the tasks.
Each vector opens the tree node with the smallest lower bound first and stops
once every open bound lies beyond the best distance found.  Bounds equal to it
are still opened, so that of equally near centroids the smaller number wins.
Distances and sums are integers throughout: neither the order of rows nor
their partitioning changes a result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.session import work_root
from quarry.sources.files import read_table

#: Centroids in a leaf of the tree.
LEAF = 2


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of integers."""
    return ((a - b) ** 2).sum(axis=-1)


def build_tree(centroids: np.ndarray) -> list[tuple[np.ndarray, list[tuple[int, float, float]]]]:
    """Tree nodes, the root first: the centroids to measure there and the subtrees.

    An inner node measures its vantage centroid.  Its two subtrees, given as
    ``(node, low, high)``, hold the centroids whose distance to it lies between
    these bounds.
    """
    nodes = []

    def add(numbers):
        at = len(nodes)
        nodes.append((numbers, []))
        if len(numbers) > LEAF:
            away = squared(centroids[numbers], centroids[numbers[0]])
            order = np.argsort(away[1:], kind="stable") + 1
            nodes[at] = numbers[:1], [(add(numbers[half]), away[half].min() ** 0.5, away[half].max() ** 0.5)
                                      for half in np.array_split(order, 2)]
        return at

    add(np.arange(len(centroids)))
    return nodes


def nearest(nodes: list, centroids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties go to the smaller number.

    All vectors search at once, each along its own best-first order.
    """
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    found = np.full(len(vectors), len(centroids))
    bounds = np.full((len(vectors), len(nodes)), np.inf)
    bounds[:, 0] = 0
    rows = np.arange(len(vectors))
    while len(rows):
        chosen = bounds[rows].argmin(axis=1)
        # The margin covers the rounding of square roots.
        open_ = bounds[rows, chosen] <= np.sqrt(best[rows]) * (1 + 1e-12) + 1e-6
        rows, chosen = rows[open_], chosen[open_]
        bounds[rows, chosen] = np.inf
        for node in np.unique(chosen):
            here = rows[chosen == node]
            measured, below = nodes[node]
            for number in measured:
                d = squared(vectors[here], centroids[number])
                better = (d < best[here]) | ((d == best[here]) & (number < found[here]))
                best[here[better]], found[here[better]] = d[better], number
            for child, low, high in below:
                away = np.sqrt(d)
                bounds[here, child] = np.maximum(0, np.maximum(low - away, away - high))
    return found, best


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``whole``, the components times ``scale`` rounded down, of the usable vectors."""
    largest = 2**27 / scale  # squared distances of 64 such components fit a long
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) <= largest, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.size("embedding") == size).where(usable).select("vec_id", whole.alias("whole"))


def rows_of(batch, size: int) -> np.ndarray:
    return batch.column("whole").flatten().to_numpy().reshape(-1, size)


def next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Move every centroid to the mean of its vectors, rounded down; one without vectors stays.

    Each task adds up its own vectors, so a cluster sends one row per task.
    """
    nodes, size = build_tree(centroids), centroids.shape[1]

    def add_up(batches):
        totals = np.zeros((len(centroids), size + 1), np.int64)
        for batch in batches:
            own = rows_of(batch, size)
            cluster, _ = nearest(nodes, centroids, own)
            for number in np.unique(cluster):
                part = own[cluster == number]
                totals[number] += np.r_[part.sum(axis=0), len(part)]
        held = np.flatnonzero(totals[:, -1])
        yield pa.record_batch([pa.array(held, pa.int64()), pa.array(list(totals[held]), pa.list_(pa.int64()))], names=["cluster", "totals"])

    sums = (vectors.mapInArrow(add_up, "cluster long, totals array<long>").select("cluster", F.posexplode("totals"))
            .groupBy("cluster", "pos").agg(F.sum("col").alias("total")))
    moved, totals = centroids.copy(), np.zeros((len(centroids), size + 1), np.int64)
    for cluster, pos, total in sums.collect():  # one number per centroid and component
        totals[cluster, pos] = total
    held = totals[:, -1] > 0
    moved[held] = totals[held, :-1] // totals[held, -1:]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
                    seed: int = 1) -> DataFrame:
    """Assign each vector to one of ``clusters`` centroids after ``rounds`` rounds.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors without exactly ``size`` components, with a null or non-finite one
    or one beyond 2**27 / ``scale`` are left out.  The first centroids are the
    vectors whose ``sha256("<seed>:<vec_id>")`` is smallest (no id counts as
    empty text, repeated ids as vectors of their own); fewer vectors give fewer
    centroids, and an empty table gives an empty result.

    One row per vector: ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances added up over the cluster
    and over all) and ``centroid_sha256`` of the centroid's components.
    """
    spark = vectors.sparkSession
    work_root(spark)
    whole = whole_vectors(vectors, size, scale).checkpoint()
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r["whole"] for r in whole.orderBy(order, "whole").limit(clusters).collect()], np.int64).reshape(-1, size)
    for _ in range(rounds):
        centroids = next_centroids(whole, centroids)
    nodes = build_tree(centroids)

    def assign(batches):
        for batch in batches:
            cluster, distance = nearest(nodes, centroids, rows_of(batch, size))
            yield pa.record_batch([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                                  names=["vec_id", "cluster", "distance"])

    assigned = whole.mapInArrow(assign, f"vec_id {dict(whole.dtypes)['vec_id']}, cluster int, distance long").checkpoint()
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame([(n, inertia.get(n, 0), sum(inertia.values()), d) for n, d in enumerate(digests)],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the ``embeddings`` table after three rounds."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
