"""Byte-level BPE: texts to token ids and back.

A text is cut into words, and a word's ids depend on the word alone.  So each
distinct word of the corpus is encoded once, wherever it occurs, and its ids
are joined back to the parts of the corpus that use it, where every document
is put together again in the order of its words.
"""

import base64
import os
import pickle
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.sources.files import read_table

#: How the vocabulary's texts are cut into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ANY_WORD = regex.compile(SPLIT)
#: The same for texts of ASCII and accented Latin letters, which takes half the time.
LATIN = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
LATIN_TEXT = re.compile("[\t\n\r\x20-\x7e\xc0-\xff]*")
LATIN_WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LATIN}]+| ?[0-9]+| ?[^\s{LATIN}0-9]+|\s+(?!\S)|\s+")
#: White space of such texts before a space.  Any other space begins a word.
WIDE_SPACES = ("  ", "\n ", "\t ", "\r ")
#: Distinct words that a task holds before it passes them on.
HELD_WORDS = 1_000_000


def split_words(text: str) -> list[str]:
    """Cut a text into pieces that can be encoded one by one.

    A piece is a word of ``SPLIT`` or, where every space begins a word, all
    words up to the next space, which is found much faster.
    """
    if not LATIN_TEXT.fullmatch(text):
        return ANY_WORD.findall(text)
    if any(wide in text for wide in WIDE_SPACES):
        return LATIN_WORD.findall(text)
    return text.replace(" ", "\0 ").split("\0")


def read_ranks(path: str | None = None) -> bytes:
    """A vocabulary file: a base64 token and its rank per line.

    ``path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def token_ranks(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


def encoder(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=token_ranks(ranks), special_tokens={})


def token_table(ranks: bytes) -> pa.Array:
    """The bytes of each token, by id."""
    tokens = [None] * (1 + max(token_ranks(ranks).values()))
    for token, rank in token_ranks(ranks).items():
        tokens[rank] = token
    return pa.array(tokens, pa.binary())


def join_tokens(ids: pa.ListArray, table: pa.Array) -> pa.Array:
    """Join every list of ids with the token table and string its bytes together."""
    found = table.take(ids.flatten())
    if found.null_count:
        raise ValueError("an id is not in the vocabulary")
    if not len(found):
        return pa.array([b""] * len(ids), pa.binary())
    ends = np.frombuffer(found.buffers()[1], np.int32, len(found) + 1)
    counts = np.cumsum([0, *(n or 0 for n in ids.value_lengths().to_pylist())])
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends[counts].tobytes()), found.buffers()[2]])


def encode_word(words: tiktoken.Encoding, word: str) -> bytes:
    """The word's ids as 16-bit numbers; a vocabulary has 65,536 tokens at most."""
    return np.array(words.encode_ordinary(word), "<u2").tobytes()


def pack(value) -> bytes:
    return zstandard.compress(pickle.dumps(value), 3)


def unpack(data: bytes):
    return pickle.loads(zstandard.decompress(data))


def encode(docs: DataFrame, ranks_path: str | None = None, decode_again: bool = False) -> DataFrame:
    """Token ids of every document: ``doc_id`` and ``ids`` (array of int), one row per input row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text has no ids.  Strings of special tokens are ordinary text.
    ``decode_again`` adds ``decoded``, the bytes that the ids stand for, in the
    same pass; :func:`with_decoded` does so for ids from elsewhere.

    The corpus is handled in as many parts as it is read in, so their size
    follows ``spark.sql.files.maxPartitionBytes`` and not the corpus.  A task
    puts its parts together one by one and holds the words of one at a time.  A
    word is sent once per part, however often it occurs there, so common words
    weigh no more than others; words and texts travel compressed.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_ranks(ranks_path))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    read = docs.select(F.spark_partition_id().alias("part"), "doc_id",
                       F.coalesce("text", F.lit("")).alias("text"))

    def distinct_words(batches):
        held: set[str] = set()
        part = 0

        def packed():
            own = defaultdict(list)
            for word in sorted(held):
                own[zlib.crc32(word.encode()) % parts].append(word)
            held.clear()
            return pa.record_batch([pa.array(own, pa.int32()), pa.array([part] * len(own), pa.int32()),
                                    pa.array(map(pack, own.values()), pa.binary())], names=["bucket", "part", "data"])

        for batch in batches:
            for part, text in zip(*(c.to_pylist() for c in batch.columns)):
                held.update(split_words(text))
                if len(held) > HELD_WORDS:
                    yield packed()
        yield packed()

    def encode_words(batches):
        vocabulary = encoder(shared.value)  # not kept between tasks, as workers outlive this job
        known: dict[str, bytes] = {}
        for batch in batches:
            for part, data in zip(*(c.to_pylist() for c in batch.columns)):
                words = unpack(data)
                if len(known) > HELD_WORDS:
                    known.clear()
                known.update((w, encode_word(vocabulary, w)) for w in words if w not in known)
                both = pack((words, [known[w] for w in words]))
                yield pa.record_batch([pa.array([part], pa.int32()), pa.array([both])], names=["part", "data"])

    @F.pandas_udf("binary")
    def packed_text(text):
        return text.map(pack)

    def assemble(batches):
        known: dict[str, bytes] = {}
        table, vocabulary = token_table(shared.value) if decode_again else None, None
        current = None
        for batch in batches:
            doc_ids, found, held = [], [], 0
            for n, (part, doc_id, is_text, data) in enumerate(zip(*(c.to_pylist() for c in batch.columns)), 1):
                if part != current:
                    known.clear()
                    current = part
                if is_text:
                    words = split_words(unpack(data))
                    try:
                        own = b"".join(map(known.__getitem__, words))
                    except KeyError:  # this part was read in other pieces the second time
                        vocabulary = vocabulary or encoder(shared.value)
                        known.update((w, encode_word(vocabulary, w)) for w in set(words) - known.keys())
                        own = b"".join(map(known.__getitem__, words))
                    doc_ids.append(doc_id)
                    found.append(own)
                    held += len(own)
                else:
                    known.update(zip(*unpack(data)))
                if held > 1 << 22 or n == len(batch):
                    ends = np.cumsum([0, *(len(x) // 2 for x in found)], dtype=np.int32)
                    ids = np.frombuffer(b"".join(found), "<u2").astype(np.int32)
                    out = {"doc_id": pa.array(doc_ids, batch.schema.field("doc_id").type),
                           "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))}
                    if decode_again:
                        out["decoded"] = join_tokens(out["ids"], table)
                    yield pa.record_batch(out)
                    doc_ids, found, held = [], [], 0

    kind = docs.schema["doc_id"].dataType
    words = (read.select("part", "text").mapInArrow(distinct_words, "bucket int, part int, data binary")
             .repartitionById(parts, F.col("bucket")).select("part", "data").mapInArrow(encode_words, "part int, data binary")
             .select("part", F.lit(None).cast(kind).alias("doc_id"), F.lit(False).alias("is_text"), "data"))
    texts = read.select("part", "doc_id", F.lit(True).alias("is_text"), packed_text("text").alias("data"))
    return (words.union(texts).repartitionById(parts, F.pmod("part", F.lit(parts)))
            .sortWithinPartitions("part", "is_text").select("part", "doc_id", "is_text", "data")
            .mapInArrow(assemble, f"doc_id {kind.simpleString()}, ids array<int>" + ", decoded binary" * decode_again))


def with_decoded(encoded: DataFrame, ranks_path: str | None = None, column: str = "decoded") -> DataFrame:
    """Add the bytes that ``ids`` stand for, looked up in the vocabulary's token table.

    The table is sent to every task; its size is that of the vocabulary.  Ids
    outside it, and null ones, raise an error.  Null ``ids`` count as empty.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = token_table(shared.value)
        for ids in batches:
            yield join_tokens(ids, table)

    return encoded.withColumn(column, decode(F.col("ids")))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the ``documents`` table and decode the ids again, as checksums."""
    found = encode(read_table(spark, data_dir, "documents", ["doc_id", "text"]), decode_again=True)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
