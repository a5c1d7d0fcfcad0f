"""Digests, and the neighbours they are compared with, against a plain loop."""

import hashlib
import os

import numpy as np

from quarry.llm import digests as dg


def plain(rows):
    """Expected (doc_id, n_chars, sha256 of the edited text, fingerprint) rows."""
    rows = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is None, r[0], r[1]))
    out = []
    for n, (i, text) in enumerate(rows):
        half, after = len(text) // 2, rows[(n + 1) % len(rows)][1]
        edited = text[:len(text) - half] + after[:half]
        out.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest(), dg.to_text(dg.digest(text.encode()))))
    return sorted(out, key=str)


def test_neighbours_match_plain_order(spark):
    texts = ["", "é", "ab", "one two three" * 9, None, "long " * 5000, "ß", "ab", "ñandú" * 11]
    rows = [(i * i * 7 - 40, texts[i % 9]) for i in range(60)] + [(None, "no id"), (None, None), (9, "twice"), (9, "two")]
    for own in (rows, rows[:1], [(2, "x"), (1, "yz")]):
        df = spark.createDataFrame([(*r, 1) for r in own], "doc_id long, text string, part int")
        got = dg.edited_digests(df).collect()
        assert sorted(((r[0], r[1], r[2], r[3]) for r in got), key=str) == plain(own)
    assert dg.edited_digests(df.limit(0)).count() == 0


def test_counts_match_a_loop_and_text_form_is_lossless():
    data = bytes(range(256)) * 3 + b"tail"
    assert dg.triplet_counts(data).sum() == len(data) - 2
    assert dg.triplet_counts(data * 3000).sum() == len(data) * 3000 - 2
    code = dg.digest(data)
    assert (dg.from_text(dg.to_text(code)) == code).all()
    assert dg.likeness(code, code) == 1 and dg.digest(b"").sum() == 0


def test_edited_texts_are_nearer_than_neighbours(spark):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rows = dg.edited_digests(df).toPandas()
    assert len(rows) == df.count()
    assert (rows.near_edited > rows.near_next).mean() > 0.98
    assert rows[["near_edited", "near_next"]].stack().between(0, 1).all()
    assert np.mean(rows.near_edited) > 0.4


def test_digest_column(spark):
    df = spark.createDataFrame([(1, "abc", 5), (2, None, 6)], "doc_id long, text string, digest int")
    rows = dg.with_digest(df, "print").collect()
    assert [r["print"] for r in rows] == [dg.to_text(dg.digest(b"abc")), dg.to_text(dg.digest(b""))]
