"""Removed words against a dictionary of every window."""

import random

from quarry.llm import repeated_passages as rp


def plain(rows):
    first = {}
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    for doc_id, words in texts:
        if doc_id is not None:
            for n in range(len(words) - 12):
                key = tuple(words[n:n + 13])
                first[key] = min(doc_id, first.get(key, doc_id))
    out = []
    for doc_id, words in texts:
        gone = {k for n in range(len(words) - 12) if doc_id is not None and first[tuple(words[n:n + 13])] < doc_id for k in range(n, n + 13)}
        out.append((doc_id, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out, key=str)


def test_removed_words_match_plain_search(spark):
    rng = random.Random(4)
    few, many = ["a", "b", "é"], [f"w{i}" for i in range(2000)]
    passage = " ".join(rng.choices(many, k=60))
    rows = [(i, " ".join(rng.choices(few, k=rng.choice([5, 12, 13, 14, 60])))) for i in range(40)]
    rows += [(i, " ".join(rng.choices(many, k=40)) + "\n" * (i % 3) + " " + passage[rng.randrange(90):] + " " + " ".join(rng.choices(many, k=9)))
             for i in range(40, 140)]
    rows += [(200 - i, passage) for i in range(30)] + [(300, "same " * 500), (301, "same " * 40), (302, "x same " * 40)]
    rows += [(None, passage), (None, None), (5, passage), (5, passage), (400, None), (401, ""), (-7, passage[100:300])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, part int").repartition(6)
    assert sorted(map(tuple, rp.without_repeats(df).collect()), key=str) == plain(rows)
    assert sorted(map(tuple, rp.without_repeats(df, part_bytes=500).collect()), key=str) == plain(rows)
    assert rp.without_repeats(df.limit(0)).count() == 0


def test_windows_sorted_in_slices_have_the_same_first_documents(monkeypatch):
    rng = random.Random(2)
    entries = [(" ".join(rng.choices("ab", k=rng.randrange(13, 30))).encode(), rng.randrange(50), rng.random() < 0.1) for _ in range(300)]
    want = rp.first_documents(entries)
    monkeypatch.setattr(rp, "SORTED_WINDOWS", 100)
    assert want and rp.first_documents(entries) == want


def test_windows_are_packed_whole():
    rng = random.Random(1)
    for length in (12, 13, 14, 400):
        words = [rng.choice([b"a", b"bb", b"c", b"dd"]) for _ in range(length)]
        found = [w for _, n, s, _ in rp.packed_windows(words) for w in rp.windows_of(s)]
        assert found == [b" ".join(words[i:i + 13]) for i in range(length - 12)]
