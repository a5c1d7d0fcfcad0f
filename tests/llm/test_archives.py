"""Archives: round trip of records, merged order, and references between equal payloads."""

import hashlib
import random

from pyspark.sql import functions as F

from quarry.llm import archives as ar
from quarry.session import fresh_dir


def test_loser_tree_merges_like_sorting():
    rng = random.Random(0)
    for k in (0, 1, 2, 3, 5, 8, 13):
        runs = [sorted(((str(rng.randrange(9)), "t", rng.choice([None, 1, 2]), "", "", 0, 0, "", f"f{r}", n, 1) for n in range(rng.randrange(9))), key=ar.order)
                for r in range(k)]
        assert list(ar.merge_runs(runs)) == sorted((e for r in runs for e in r), key=ar.order)


def test_slices_merge_in_order_and_only_overlapping_ones_are_held(monkeypatch):
    monkeypatch.setattr(ar, "HELD_CAPTURES", 20)
    rng = random.Random(1)
    entries = [(f"{rng.randrange(300):04}", "t", rng.choice([None, 1, 2]), "", "", 0, 0, "", "f", n, 1) for n in range(2000)]
    ordered = sorted(entries, key=ar.order)
    slices = sorted((sorted(rng.sample(ordered[at:at + 20], 20), key=ar.order)[half::2] for at in range(0, 2000, 20) for half in (0, 1)),
                    key=lambda s: ar.order(s[0]))
    taken = []
    merged = ar.merge_slices(taken.append(len(s)) or s for s in slices)
    assert [next(merged) for _ in range(10)] == ordered[:10] and sum(taken) < 100
    assert list(merged) == ordered[10:]
    wide = sorted((sorted(entries[n::40], key=ar.order) for n in range(40)), key=lambda s: ar.order(s[0]))
    assert list(ar.merge_slices(iter(wide))) == ordered


def test_large_records_get_archives_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(ar, "ARCHIVE_BYTES", 5000)
    monkeypatch.setattr(ar, "RECORDS_PER_ARCHIVE", 5)
    rows = [(n, f"http://a.example/{n}", str(n) * (3000 if n % 4 == 0 else 90)) for n in range(1, 10)]
    path = fresh_dir(spark, "test-archives")
    ar.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), path)
    got = ar.capture_index(spark, path).collect()
    assert {r["page_id"]: r["payload_bytes"] for r in got} == {n: len(h) for n, _, h in rows}
    sizes = spark.read.format("binaryFile").load(path).select("length").collect()
    assert len(sizes) == 4 and max(r["length"] for r in sizes) < 5000


def test_records_survive_the_round_trip_in_order(spark):
    long_text = "WARC/1.1\r\n\r\n" * 90
    rows = [(1, "http://b.example.com/x?y=1", long_text, "2020-01-03T00:00:00Z"), (2, "https://a.example.com", long_text, "2020-01-02T00:00:00Z"),
            (3, "http://b.example.com/x?y=1", "é" * 600, "2020-01-01T00:00:00Z"), (3, "http://b.example.com/x?y=1", "é" * 600, "2020-01-01T00:00:00Z"),
            (4, None, None, "2020"), (5, "not a url\r\nX: y", "short", "2020"), (6, "http://[bad", "short", "2020"), (None, "http://c.example", long_text, "2020"),
            (7, "http://d.example/", "\r\n\r\n", "2020")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, at string, digest string").repartition(4)
    path = fresh_dir(spark, "test-archives")
    ar.write_archives(df, path, F.col("at"))
    got = ar.capture_index(spark, path).orderBy("part", "place").collect()
    assert [ar.order(r[2:]) for r in got] == sorted(ar.order(r[2:]) for r in got)
    want = []
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        same = [i for i, _, h, _ in rows if h == html and i is not None]
        other = max(same) if len(data) >= 1000 and max(same) != page_id else None
        want.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "response" if other is None else "revisit", other))
    assert sorted(((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in got), key=str) == sorted(want, key=str)
    row = next(r for r in got if r["page_id"] == 7)
    data = bytes(spark.read.format("binaryFile").load(row["archive"]).first()["content"])[row["offset"]:row["offset"] + row["length"]]
    assert data.startswith(b"WARC/1.1\r\nWARC-Type: response") and data.endswith(b"\r\n\r\n\r\n\r\n")


def test_empty_table(spark):
    path = fresh_dir(spark, "test-archives")
    ar.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert ar.capture_index(spark, path).count() == 0
