"""Encoding against the tokenizer library on whole texts, and exact round trips."""

import os

import pytest
from hypothesis import given, settings, strategies as st

from quarry.llm import byte_pairs as bp

ODD = [None, "", " ", "  a", "a  b\n\n c\t", "don't we'll I'M", "Ünï çödé ñ ß", "漢字 かな 12３４ Ⅻ ²", "\x1c \x85\xa0x y", "a" * 3000,
       "<|endoftext|> x", "🙂🙂 ok", "x\r\n\r\ny", "_a_ 'tis '", " \n", "é" * 50 + " 7" * 40, "º½ ×÷"]


VOCABULARY = bp.encoder(bp.read_ranks())


def whole(text):
    return VOCABULARY.encode_ordinary(text or "")


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"], max_codepoint=0x2100) | st.sampled_from(" \n'stréÉ9_×"), max_size=40))
def test_words_join_to_the_text_and_encode_alone(text):
    words = bp.split_words(text)
    assert "".join(words) == text
    assert [i for w in words for i in whole(w)] == whole(text)


@pytest.mark.parametrize("held", [bp.HELD_WORDS, 5])
def test_ids_and_round_trip(spark, monkeypatch, held):
    monkeypatch.setattr(bp, "HELD_WORDS", held)
    rows = [(i, t, "clash") for i, t in enumerate(ODD * 3)] + [(None, "no id", "x"), (3, "twice", "x"), (3, "twice", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    got = bp.with_decoded(bp.encode(df)).collect()
    key = lambda r: (r[0] is None, r[0], r[1])
    assert sorted(((r["doc_id"], r["ids"]) for r in got), key=key) == sorted(((i, whole(t)) for i, t, _ in rows), key=key)
    assert sorted(bytes(r["decoded"]) for r in got) == sorted((t or "").encode() for _, t, _ in rows)
    again = bp.encode(df, decode_again=True).collect()
    assert sorted(bytes(r["decoded"]) for r in again) == sorted((t or "").encode() for _, t, _ in rows)
    assert bp.with_decoded(bp.encode(df.limit(0))).count() == 0


def test_other_vocabulary_and_unknown_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    df = spark.createDataFrame([(1, "Größe und Maß")], "doc_id long, text string")
    assert bytes(bp.with_decoded(bp.encode(df, path), path).first()["decoded"]).decode() == "Größe und Maß"
    with pytest.raises(Exception, match="not in the vocabulary|out of bounds"):
        bp.with_decoded(spark.createDataFrame([([1, None],)], "ids array<int>")).collect()
