"""Fixed formats against plain patterns, and credentials on made-up texts.

All addresses, numbers and passwords here are made up for the tests.
"""

import os
import random
import re

import pytest
from hypothesis import given, settings, strategies as st

from quarry.llm import personal_data as pd_

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_finds(text):
    def holds(kind, own):
        digits = [int(d) for d in re.findall("[0-9]", own)]
        if kind == "ip":
            return all(int(p) <= 255 for p in own.split("."))
        if kind == "card":
            total = sum(d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(reversed(digits)))
            return 16 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15
    return [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if holds(k, m.group())]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["a", "Z_", "@", ".", "1", "25", "300", "+", "-", " ", "(", ")", "é", "4111111111111111",
                                 "a@b.co", "10.0.0.1", "+1 (269) 555-3296", "0012"]), max_size=14).map("".join))
def test_fixed_formats_match_plain_patterns(text):
    assert pd_.fixed_formats(text) == plain_finds(text)


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1((" * 50_000, "a@" * 150_000):
        assert not [f for f in pd_.fixed_formats(text) if f[0] != "ip"]


def test_redaction_joins_overlaps():
    assert pd_.redacted("call 12345 now", [("phone", 5, 8), ("card", 6, 10)]) == "call <phone> now"
    assert pd_.redacted("ab", [("ip", 0, 1), ("ip", 1, 2)]) == "<ip><ip>"


def test_model_finds_credentials_it_was_not_told_of(spark):
    rng = random.Random(2)
    code = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    texts = [f"the anthem of version 2.{i} and item{i} on page-{i}-of-the-book was password={code(18)} here" for i in range(200)]
    texts += [f'a b token = "{code(40)}" c, chapter-{i}-of-novels-read' for i in range(200)]
    texts += [f"see {code(40)} for it", "nothing of note in 2021 or 4.0.", None, ""]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    got = {r["doc_id"]: r["text"] for r in pd_.redact(df).collect()}
    assert all("<secret>" in got[i] and "the-book" in got[i] for i in range(200))
    assert got[400] == "see <secret> for it" and [got[i] for i in (401, 402, 403)] == texts[401:]
    assert pd_.redact(df.limit(0)).count() == 0 and pd_.redact(df).columns == df.columns


def test_a_document_full_of_numbers_does_not_hide_credentials(spark):
    rng = random.Random(4)
    code = lambda: "".join(rng.choices("0123456789abcdef", k=24))
    log = " ".join(f"line-{i}-of-the-log" for i in range(30_000))
    texts = [log] + [f"the chapter-{i}-of-novels was password={code()} here" for i in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r["doc_id"]: r["text"] for r in pd_.redact(df).collect()}
    assert got[0] == log and all(got[i] == f"the chapter-{i - 1}-of-novels was password=<secret> here" for i in range(1, 201))


@pytest.mark.parametrize("total", [2_000, 60_000])
def test_rare_credentials_are_found_among_many_documents(spark, total):
    rng = random.Random(7)
    code = lambda: "".join(rng.choices("0123456789abcdef", k=24))
    planted = {total // 7 * n + 3: code() for n in range(6)}
    texts = [(i, f"chapter-{i}-of-novels was password={planted[i]} here" if i in planted else f"chapter-{i}-of-novels was item{i} of 2021-05-{i % 28}")
             for i in range(total)]
    df = pd_.redact(spark.createDataFrame(texts, "doc_id long, text string"))
    got = {r["doc_id"]: r["text"] for r in df.where("text like '%<secret>%' or text like '%password%'").collect()}
    assert got == {i: f"chapter-{i}-of-novels was password=<secret> here" for i in planted}


def test_model_learns_from_every_proposal_of_every_document(spark):
    texts = [" ".join(f"line-{i * n}-of-the-log" for n in range(10)) for i in range(30_000)] + ["a password=0123456789abcdef b"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = pd_.training_groups(df)
    assert groups.groupby("secret")["size"].sum().to_dict() == {False: 300_000, True: 1} and len(groups) <= pd_.GROUPS


def test_one_credential_and_long_quoted_ones(spark):
    phrase = " ".join(["correct horse"] * 40)
    texts = [f"page {i} of book-{i}-of-many" for i in range(300)] + [f'a password = "{phrase}" b']
    got = pd_.redact(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("doc_id >= 299").orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [texts[299], 'a password = "<secret>" b']


def test_named_values_without_digits_are_found(spark):
    rng = random.Random(6)
    code = lambda: "".join(rng.choices("0123456789abcdef", k=24))
    texts = [f'the chapter-{i}-of-novels, "wonderful" note:something and password = "{code()}" here' for i in range(300)]
    own = ['a password = "correct-horse-battery" b', "a token=QwErTyUiOpAsDf b", 'a "password": "correct horse battery" b', "x\npassword: swordfish\ny"]
    plain = ["The secret: always smile at people.", 'a "wonderful" day: sunshine all over']
    df = spark.createDataFrame(list(enumerate(texts + own + plain)), "doc_id long, text string")
    got = [r["text"] for r in pd_.redact(df).orderBy("doc_id").collect()]
    assert got[300:304] == ['a password = "<secret>" b', "a token=<secret> b", 'a "password": "<secret>" b', "x\npassword: <secret>\ny"]
    assert got[304:] == plain and all(t.count("<secret>") == 1 and '"wonderful" note:something' in t for t in got[:300])


def test_job_agrees_with_plain_patterns_on_the_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = sorted((str(r[0]), [f"{k}:{a}:{b}" for k, a, b in plain_finds(r[1] or "")]) for r in texts)
    rows = pd_.personal_data(spark, folder).collect()
    assert sorted((str(r["doc_id"]), [s for s in r["spans"].split(",") if s and not s.startswith("secret")]) for r in rows) == want
