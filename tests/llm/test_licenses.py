"""License phrases against a search at every word, and notices quoted with changes."""

import os
import random
import re

from quarry.llm import licenses as li


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    at = [(n, label) for label, phrase in li.PHRASES for n in range(len(words)) if words[n:n + len(phrase.split())] == phrase.split()]
    starts = [n for n, _ in at]
    return len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at}))


def check(spark, df):
    rows = df.select("doc_id", "text").collect()
    got = li.license_scan(df).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()
    assert sorted(map(tuple, got), key=str) == sorted(((i, *plain(t)) for i, t in rows), key=str)


def test_phrases_match_plain_search(spark):
    rng = random.Random(6)
    words = "gnu general public license Apache LICENSE cc by mit is É x1 K".split()
    texts = [None, "", " ", "license", "MIT", "mit license", "(CC-BY)", "İ mİt license"]
    texts += ["".join(rng.choice(words) + rng.choice([" ", "-", ", ", "\n", "_"]) for _ in range(rng.randrange(80))) for _ in range(200)]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "cc by", "x", 1), (9, "cc by cc by", "x", 1), (9, "cc by cc by", "x", 1)]
    check(spark, spark.createDataFrame(rows, "doc_id long, text string, label string, row int").repartition(3))
    check(spark, spark.createDataFrame([], "doc_id long, text string"))


def test_table_matches_plain_search(spark):
    check(spark, spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")))


def test_changed_notices_are_still_found(spark):
    notice = dict(li.NOTICES)["bsd"]
    texts = [notice, notice.replace("binary forms", "compiled binary forms"), notice.replace("are permitted ", ""), " ".join(reversed(notice.split())),
             "redistribution and use", "Licensed under CC BY-NC 4.0."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["labels"], r["score"]) for r in li.license_scan(df).collect()}
    assert [got[i][0] for i in range(6)] == ["bsd", "bsd", "bsd", "", "", "cc-by,cc-by-nc"]
    assert got[0][1] == 1 and 0.75 <= got[1][1] < 1 and got[3][1] == 0


def test_related_licenses_get_their_own_labels(spark):
    gnu = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published"
    want = {
        gnu.format("library", "Lesser General"): "lgpl",
        gnu.format("program", "Affero General"): "agpl",
        gnu.format("program", "General"): "gpl",
        "CC BY; " * 9: "cc-by",
        "CC BY; " * 9 + "licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa",
        "Creative Commons Attribution-ShareAlike 3.0 Unported": "cc-by-sa",
        "Licensed under the GNU Lesser General Public License, version 3": "lgpl-3.0",
        "of the and or under the terms of the " * 50: "",
    }
    df = spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in li.license_scan(df).collect()}
    assert [got[n] for n in range(len(want))] == list(want.values())


def test_spans_of_notices_are_given_once(spark):
    notice = dict(li.NOTICES)["isc"]
    df = spark.createDataFrame([(1, f"x y {notice} z {notice.replace('any purpose', 'any good purpose')}")], "doc_id long, text string")
    size = len(notice.split())
    spans = [(r["first"], r["last"]) for r in li.license_spans(df).where("label = 'isc'").orderBy("first").collect()]
    assert spans == [(2, size + 1), (3 + size, 3 + 2 * size)]
