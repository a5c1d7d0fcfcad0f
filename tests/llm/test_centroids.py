"""Tree search and clusters against plain loops over all centroids."""

import hashlib
import math

import numpy as np
import pytest

from quarry.llm import centroids as ce


def plain_clusters(rows, clusters, rounds, size, scale=64):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in first[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        held = [[v for _, v in kept if near(v)[1] == n] for n in range(len(centres))]
        centres = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for c, vs in zip(centres, held)]
    placed = [(i, *near(v)[::-1]) for i, v in kept]
    total = sum(d for _, _, d in placed)
    return [(i, n, d, sum(e for _, m, e in placed if m == n), total,
             hashlib.sha256(",".join(map(str, centres[n])).encode()).hexdigest()) for i, n, d in placed]


@pytest.mark.parametrize("count", [1, 2, 3, 5, 16, 40])
def test_nearest_matches_full_search_with_ties(count):
    rng = np.random.default_rng(count)
    centroids = rng.integers(-3, 3, (count, 3))
    vectors = rng.integers(-4, 4, (500, 3))
    found, best = ce.nearest(ce.build_tree(centroids), centroids, vectors)
    away = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (found == away.argmin(axis=1)).all() and (best == away.min(axis=1)).all()


def test_search_leaves_out_far_centroids(monkeypatch):
    centroids = np.repeat(np.arange(64)[:, None] * 1000, 4, axis=1)
    measured = []
    plain = ce.squared
    nodes = ce.build_tree(centroids)
    monkeypatch.setattr(ce, "squared", lambda a, b: measured.append(len(a)) or plain(a, b))
    found, _ = ce.nearest(nodes, centroids, centroids + 1)
    assert (found == np.arange(64)).all() and sum(measured) < 64 * 64 / 4


def test_clusters_match_plain_loops(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(i % 3, 0.4, 4)]) for i in range(60)]
    rows += rows[:3] + [(None, rows[5][1]), (70, None), (71, []), (72, [1.0, None, 0.0, 0.0]), (73, [math.nan] * 4),
                        (74, [math.inf, 0.0, 0.0, 0.0]), (75, [0.0] * 5), (76, [1e30] * 4), (77, [-0.01, 0.0, 2.0, 1.0])]
    df = spark.createDataFrame([(i, v, 9) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    want = plain_clusters([r for r in rows if r[0] != 76], 5, 3, 4)
    got = ce.cluster_vectors(df.repartition(3), clusters=5, size=4).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_fewer_vectors_than_clusters_and_empty_table(spark):
    df = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<float>")
    assert [(r["cluster"], r["distance"]) for r in ce.cluster_vectors(df, size=2).collect()] == [(0, 0), (0, 0)]
    assert ce.cluster_vectors(df.where("vec_id > 5"), size=2).count() == 0


def test_query_matches_plain_loops_on_the_whole_table(spark, small_dir):
    df = ce.embedding_clusters(spark, small_dir)
    assert dict(df.dtypes) == {"vec_id": "bigint", "cluster": "int", "distance": "bigint", "cluster_inertia": "bigint",
                               "inertia": "bigint", "centroid_sha256": "string"}
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, df.collect())) == sorted(plain_clusters(rows, 16, 3, 64))
