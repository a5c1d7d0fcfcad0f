"""SimHash groups against pairwise comparison of every fingerprint."""

import random

import numpy as np
import xxhash

from quarry.llm import near_duplicates as nd
from quarry.llm.components import connected_components
from quarry.session import work_root


def plain_simhash(text, k):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    """doc position -> smallest position reachable over links of at most radius bits."""
    root = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_fingerprint_matches_plain_definition():
    for text in [None, "", "  \t", "One", "a b c", "Éa B c d E f g h É", "x " * 70000]:
        data = None if text is None else text.encode()
        assert nd.simhash(data, 4) == plain_simhash(text, 4)


def test_groups_match_pairwise_comparison(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=200)) for _ in range(12)]
    texts = [None, "", " "]
    for text in base:
        texts += [text, text.upper()]
        for _ in range(4):
            own = text.split()
            own[rng.randrange(200)] = "changed"
            texts.append(" ".join(own))
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    for radius in (1, 3, 4):
        got = {r["doc_id"]: r for r in nd.near_duplicate_groups(df, 4, radius).collect()}
        prints = [plain_simhash(t, 4) for t in texts]
        assert [got[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
        assert [got[i]["component_id"] for i in range(len(texts))] == plain_groups(prints, radius)


def test_links_reach_every_pair_in_a_tight_cluster():
    rng = np.random.default_rng(1)
    centre = int(rng.integers(1 << 62))
    prints = {centre}
    while len(prints) < 60:
        prints.add(centre ^ sum(1 << int(b) for b in rng.choice(64, 3, replace=False)))
    prints = np.array(sorted(prints), np.uint64)
    a, b = zip(*[nd.links_in_bucket(prints, bucket, 4, 4) for bucket in range(16)])
    a, b = np.concatenate(a), np.concatenate(b)
    assert (np.bitwise_count(a ^ b) <= 12).all()
    roots, _ = nd._forest(a, b)
    assert len(roots) == len(prints) - 1


def test_one_document_per_group_stays_with_all_columns(spark):
    rows = [(5, "a b c d e f", 1), (2, "a b c d e f", 2), (2, "a b c d e f", 2), (None, "x y z q", 3),
            (None, "x y z q", 4), (9, None, 5), (7, "", 6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, root int")
    kept = nd.keep_one_per_group(df, 4, 4)
    assert kept.columns == df.columns
    got = {(r["doc_id"], r["text"]) for r in kept.collect()}
    assert kept.count() == 3 and got == {(2, "a b c d e f"), (None, "x y z q"), (7, "")}


def test_unrelated_documents_that_share_an_id_both_stay(spark):
    rows = [(1, "a b c d e f g"), (1, "t u v w x y z"), (2, "a b c d e f g")]
    kept = nd.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"), 4, 4)
    assert sorted(map(tuple, kept.collect())) == rows[:2]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicate_groups(df).count() == 0
    assert nd.keep_one_per_group(df).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    work_root(spark)
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 140)}
