"""Web captures as WARC archives, and one ordered index over all of them.

Records are written as text by Spark, so archives can lie wherever Spark
writes.  Each archive's captures are sorted where it is read, which gives one
sorted run per archive.  For each range of addresses the runs' slices arrive by
their first capture, and a loser tree merges those that overlap, which gives
the captures of every address in the order of time.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from datetime import datetime, timezone
from itertools import groupby, islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.llm.byte_pairs import pack, unpack
from quarry.session import fresh_dir
from quarry.sources.files import read_table

#: Payloads below this many bytes are stored again rather than referred to.
LEAST_SHARED = 1000
#: Archives are read whole, so these bound what a task holds; a larger record has an archive of its own.
RECORDS_PER_ARCHIVE, ARCHIVE_BYTES = 1000, 256 << 20
#: Captures that are looked at, at most, to place each bound between ranges of the index.
KEYS_PER_RANGE = 50
#: Captures that a merge collects before it passes on those that are complete.
HELD_CAPTURES = 50_000
RECORD_ID = "urn:x-capture:"
INDEX = {"url_key": pa.string(), "captured_at": pa.string(), "page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(),
         "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "archive": pa.string(),
         "offset": pa.int64(), "length": pa.int64()}
#: A part of an archive's sorted run: its range, what orders its first capture, and the packed captures.
SLICE = {"part": pa.int32(), "url_key": pa.string(), "captured_at": pa.string(), "page_id": pa.int64(), "archive": pa.string(),
         "offset": pa.int64(), "run": pa.binary()}
SQL_TYPES = {pa.int32(): "int", pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}


def write_archives(pages: DataFrame, path: str, captured_at: Column | None = None) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` into a new folder.

    Of equal payloads of at least ``LEAST_SHARED`` bytes, that with the largest
    ``page_id`` is stored and the others refer to it (``revisit``).  A null
    payload counts as empty.  Rows without an id refer to a stored one like any
    other, but are only referred to by none.
    """
    now = F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]", "").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"), (now if captured_at is None else captured_at).alias("date"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary"))).withColumn("size", F.octet_length("html"))
    stored = (rows.where(F.col("size") >= LEAST_SHARED).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Written as a table, the repeated payloads' list has a known size: while that is small, Spark joins it without moving any page.
    repeated = fresh_dir(pages.sparkSession, "repeated")
    stored.write.parquet(repeated)
    stored = pages.sparkSession.read.parquet(repeated)
    refers = F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    block = F.when(refers, http).otherwise(F.concat(http, "html"))
    profile = "\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <" + RECORD_ID
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(refers, F.concat(F.lit("revisit" + profile), "stored", F.lit(">"))).otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), "url", F.lit("\r\nWARC-Date: "), "date", F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit("\r\n\r\n"), block)
    records = rows.join(stored, "digest", "left").select("size", record.alias("record"))
    is_large = F.col("size") > ARCHIVE_BYTES // RECORDS_PER_ARCHIVE
    largest = pages.agg(F.max(F.octet_length("html"))).first()[0] or 0

    def write(part: DataFrame, per_archive: int) -> None:
        (part.select("record").write.mode("append").option("lineSep", "\r\n\r\n")
         .option("maxRecordsPerFile", per_archive).text(path))

    write(records.where(~is_large), RECORDS_PER_ARCHIVE)
    if largest > ARCHIVE_BYTES // RECORDS_PER_ARCHIVE:
        write(records.where(is_large), max(1, ARCHIVE_BYTES // largest))


def columns(fields: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {SQL_TYPES[kind]}" for name, kind in fields.items())


def url_key(url: str) -> str:
    """Address in sorting order: host from right to left, then the rest."""
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + ("?" + parts.query if parts.query else "")


def read_records(name: str, data: bytes, verify: bool = True):
    """Yield an index entry for every record of an archive, in the archive's order.

    ``verify`` compares payloads with their checksums.
    """
    at = 0
    number = lambda text: int(text) if text else None
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in data[at:head_end - 4].decode().split("\r\n")[1:])
        end = head_end + int(head["Content-Length"])
        payload_at = data.index(b"\r\n\r\n", head_end, end) + 4
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        size = int(re.search(rb"Content-Length: (\d+)", data[head_end:payload_at])[1])
        if verify and head["WARC-Type"] == "response" and (size, digest) != (end - payload_at, hashlib.sha1(memoryview(data)[payload_at:end]).hexdigest()):
            raise ValueError(f"damaged record at byte {at} of {name}")
        own_id, refers_to = (number(head.get(k, "").strip("<>").removeprefix(RECORD_ID)) for k in ("WARC-Record-ID", "WARC-Refers-To"))
        yield (url_key(head["WARC-Target-URI"]), head["WARC-Date"], own_id, head["WARC-Target-URI"], head["WARC-Type"], refers_to,
               size, digest, name, at, end - at)
        at = end + 4


def order(entry) -> tuple:
    """Address, time, then the record itself."""
    return entry[0], entry[1], -1 if entry[2] is None else entry[2], entry[8], entry[9]


def merge_runs(runs):
    """Merge sorted runs with a loser tree: one comparison per level for each entry."""
    runs = [iter(r) for r in runs]
    size = max(1, len(runs))
    following = lambda r: next(((order(e), e) for e in runs[r]), None) if r < len(runs) else None
    heads = [following(r) for r in range(size)]
    before = lambda a, b: heads[b] is None or heads[a] is not None and heads[a][0] <= heads[b][0]
    losers = [0] * size

    def play(node: int) -> int:
        if node >= size:
            return node - size
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if before(a, b) else (b, a)
        return winner

    winner = play(1) if size > 1 else 0
    while heads[winner] is not None:
        yield heads[winner][1]
        heads[winner] = following(winner)
        node = (winner + size) // 2
        while node:
            if not before(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2


def merge_slices(slices):
    """Merge sorted slices that arrive in the order of their first entries.

    An entry is passed on once no later slice can start before it, so only
    slices that overlap are held, however many there are.
    """
    held, count, most = [], 0, HELD_CAPTURES
    for run in slices:
        if count >= most:
            cuts = [bisect_left(own, order(run[0]), key=order) for own in held]
            yield from merge_runs([own[:cut] for own, cut in zip(held, cuts)])
            held = [own[cut:] for own, cut in zip(held, cuts) if cut < len(own)]
            count = sum(map(len, held))
            most = max(HELD_CAPTURES, 2 * count)
        held.append(run)
        count += len(run)
    yield from merge_runs(held)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Read archives back and return all captures, ordered by address and time.

    One row per record: the address and its sorting key, time, page, kind, size
    and checksum of the full payload, and where the record lies.  ``part`` and
    ``place`` number the rows: together they follow the order over all archives.
    Payloads are checked against their checksums; a damaged one is an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = files.select("path", "content")
    rate = max(1, files.count() * RECORDS_PER_ARCHIVE // (KEYS_PER_RANGE * parts))

    def sample(batches):
        for batch in batches:
            keys = [pack(order(e)) for name, data in zip(*(c.to_pylist() for c in batch.columns))
                    for e in read_records(name, data, verify=False) if zlib.crc32(repr(order(e)).encode()) % rate == 0]
            yield pa.record_batch([pa.array(keys, pa.binary())], names=["key"])

    keys = sorted(unpack(r["key"]) for r in runs.mapInArrow(sample, "key binary").collect())
    cuts = [keys[len(keys) * n // parts] for n in range(1, parts)] if keys else []

    def slices(batches):
        for batch in batches:
            for name, data in zip(*(c.to_pylist() for c in batch.columns)):
                run = sorted(read_records(name, data), key=order)
                found = [(part, list(own)) for part, own in groupby(run, key=lambda e: bisect_right(cuts, order(e)))]
                first = zip(*((part, *order(own[0]), pack(own)) for part, own in found))
                if found:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(first, SLICE.values())], names=list(SLICE))

    def merge(batches):
        part = 0

        def arriving():
            nonlocal part
            for batch in batches:
                for part, packed in zip(*(c.to_pylist() for c in batch.columns)):
                    yield unpack(packed)

        merged, place = merge_slices(arriving()), 0
        while rows := list(islice(merged, 10_000)):
            yield pa.record_batch([pa.array([part] * len(rows), pa.int32()), pa.array(range(place, place + len(rows)), pa.int64()),
                                   *(pa.array(c, t) for c, t in zip(zip(*rows), INDEX.values()))], names=["part", "place", *INDEX])
            place += len(rows)

    return (runs.mapInArrow(slices, columns(SLICE)).repartitionById(parts, F.col("part"))
            .sortWithinPartitions(*list(SLICE)[1:-1]).select("part", "run")
            .mapInArrow(merge, f"part int, place long, {columns(INDEX)}"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``pages`` table as archives in the shared folder and index what was written."""
    path = fresh_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return capture_index(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                             "url_key", "captured_at", "archive", "offset", "length", "part", "place")
