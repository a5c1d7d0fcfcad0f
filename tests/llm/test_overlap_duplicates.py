"""Shingle overlap groups against pairwise comparison of the plain sets."""

import random

import numpy as np

from quarry.llm import overlap_duplicates as od


def plain_set(text, k):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def plain_groups(ids, sets, percent=80):
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    return [min(ids[j] for j in range(len(ids)) if root[j] == root[i]) for i in range(len(ids))]


def edited_copies(rng, n, words=80):
    """Copies of one made-up text, each with a few changed words, so that many pairs lie near the threshold."""
    base = [f"w{rng.randrange(500)}" for _ in range(words)]
    texts = []
    for _ in range(n):
        own = list(base)
        for _ in range(rng.randrange(1, 8)):
            own[rng.randrange(words)] = f"x{rng.randrange(10_000)}"
        texts.append(" ".join(own))
    return texts


def test_groups_match_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(5)
    texts = [None, "", " \t", "One two", "one TWO", "one two three four", "É b c d e", "é b c d e", "a " * 3000]
    for n in (2, 5, 60):
        texts += edited_copies(rng, n)
    texts += texts[20:24]
    ids = rng.sample(range(1000), len(texts))
    df = spark.createDataFrame([(i, t, b"clash") for i, t in zip(ids, texts)], "doc_id long, text string, node binary")
    sets = [plain_set(t, 4) for t in texts]
    want = {i: (len(s), c) for i, s, c in zip(ids, sets, plain_groups(ids, sets))}
    for block in (od.BLOCK_SHINGLES, 1000):
        monkeypatch.setattr(od, "BLOCK_SHINGLES", block)
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in od.overlap_groups(df, 4).collect()}
        assert got == want


def test_alike_sets_share_a_band():
    rng = np.random.default_rng(2)
    for size in (5, 9, 90, 900):
        for _ in range(100):
            both = rng.integers(0, 2**63, size * 10 // 9, dtype=np.uint64)
            cut = len(both) // 10
            a, b = (od.signature(x).reshape(od.BANDS, -1) for x in (both[cut:], both[:len(both) - cut]))
            assert (a == b).all(axis=1).any()


def test_signature_estimates_the_overlap():
    rng = np.random.default_rng(3)
    both = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    same = np.mean([(od.signature(both[i:i + 2000], 400) == od.signature(both[i + 500:i + 2500], 400)).mean() for i in (0, 200, 400)])
    assert abs(same - 0.6) < 0.06


def test_rows_without_id_and_empty_table(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (7, "t u v w x"), (None, "t u v w x"), (3, None), (3, None)]
    got = od.overlap_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in got) == [
        (0, 2, 7), (0, 3, 0), (0, 3, 0), (3, 0, 3), (3, 0, 3), (7, 2, 7)]
    assert od.overlap_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_query_columns(spark, small_dir):
    df = od.overlap_duplicates(spark, small_dir)
    assert dict(df.dtypes) == {"doc_id": "bigint", "n_shingles": "bigint", "component_id": "bigint", "kept": "boolean"}
    assert df.where("kept").count() == df.select("component_id").distinct().count()
