"""Benchmark finds against a search that tries every window at every word."""

import random
import re

import pytest

from quarry.llm import decontamination as dc

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lowered(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def plain_overlap(text, items, window):
    found = list(re.finditer(WORD, lowered(text)))
    words = [m.group() for m in found]
    hit, ids = set(), set()
    for item, item_text in items:
        own = re.findall(WORD, lowered(item_text))
        size = min(window, len(own))
        for i in range(max(1, len(own) - window + 1) if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[i:i + size]:
                    hit.update(range(at, at + size))
                    ids |= {str(item)} if item is not None else set()
    return len(words), hit, sorted(ids), found


@pytest.mark.parametrize("limit", [dc.AUTOMATON_WINDOWS, 7])
def test_finds_match_plain_search(spark, monkeypatch, limit):
    monkeypatch.setattr(dc, "AUTOMATON_WINDOWS", limit)
    rng = random.Random(5)
    vocabulary = ["a", "b", "C", "é", "Ü", "x9", "don"]
    make = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, make(n)) for i, n in enumerate([0, 1, 3, 4, 5, 9, 12])] + [(10, None), (None, "q r s t"), (2, "zz yy xx ww")]
    items[1] = (1, "lonely")
    docs = [(i, make(60)) for i in range(15)] + [(20, None), (21, ""), (21, "Lonely"), (None, "é q R s, t zz YY xx ww"),
                                                (22, "é" * 3 + " " + items[6][1] * 2)]
    df = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, items string")
    got = sorted(dc.benchmark_overlap(df, spark.createDataFrame(items, "item_id long, text string"), 4).collect(),
                 key=lambda r: (r["doc_id"] is None, r["doc_id"], r["n_words"]))
    for row, (doc_id, text) in zip(got, sorted(docs, key=lambda d: (d[0] is None, d[0], len(d[1] or ""))), strict=True):
        n, hit, ids, places = plain_overlap(text, items, 4)
        spans = [(x["first"], x["last"]) for x in row["found"]]
        assert (row["doc_id"], row["n_words"], row["items"]) == (doc_id, n, ids)
        assert {w for a, b in spans for w in range(a, b + 1)} == hit and sum(b - a + 1 for a, b in spans) == len(hit)
        assert [(x["start"], x["end"]) for x in row["found"]] == [(places[a].start(), places[b].end()) for a, b in spans]


@pytest.mark.parametrize("limit", [dc.AUTOMATON_WINDOWS, 2])
def test_clean_documents_stay_whole(spark, monkeypatch, limit):
    monkeypatch.setattr(dc, "AUTOMATON_WINDOWS", limit)
    docs = spark.createDataFrame([(1, "x a-B c d e", 1), (2, "a b c", 2), (3, None, 3), (None, "b c d e f", 4)], "doc_id long, text string, found int")
    items = spark.createDataFrame([(1, "A b c D e!"), (2, "q r s t u v")], "item_id long, text string")
    kept = dc.drop_contaminated(docs, items, 4)
    assert kept.columns == docs.columns and sorted(r["found"] for r in kept.collect()) == [2, 3]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert dc.benchmark_overlap(docs, items).count() == 0
    row = dc.benchmark_overlap(spark.createDataFrame([(1, "a b")], docs.schema), items).first()
    assert (row["n_words"], row["found"], row["items"]) == (2, [], [])
