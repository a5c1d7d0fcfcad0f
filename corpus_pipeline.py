"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept and returns those
it keeps, with the same columns; the last returns their token ids.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm import byte_pairs, decontamination, near_duplicates, personal_data, quality
from quarry.session import fresh_dir
from quarry.sources.files import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the ``labels`` table, accepts."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs, shingle_words=4, max_bits=4)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the ``benchmark`` table; a passage has five words or more."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), least_words=5)


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def document_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_pairs.encode(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark passages", unseen_documents),
    ("personal data", private_documents),
    ("tokens", document_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written to the shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs


def measured(docs: DataFrame) -> DataFrame:
    """Add ``_words``, the number of words of ``text``, and ``_checksum``, by which equal texts meet."""
    @F.pandas_udf("int")
    def word_count(text):
        return text.map(lambda t: len((t or b"").split()))  # as bytes, which are cut at ASCII white space alone

    return docs.withColumns({"_words": word_count(F.col("text").cast("binary")), "_checksum": F.sha2("text", 256)})


def token_counts(ids: DataFrame) -> DataFrame:
    return ids.select("doc_id", F.size("ids").alias("n_tokens"))


def sizes_by_source(docs: DataFrame, tokens: DataFrame) -> DataFrame:
    """:func:`source_sizes` of documents that are :func:`measured`, with their :func:`token_counts`."""
    lengths = tokens.groupBy("doc_id").agg(F.max("n_tokens").alias("n_tokens"))
    # Equal texts meet by their checksum, not by source, so a large source is spread over all tasks.
    texts = (docs.select("doc_id", "source", "_words", "_checksum").join(lengths, "doc_id", "left").groupBy("source", "_checksum")
             .agg(F.count("*").alias("copies"), F.sum("_words").alias("words"), F.sum("n_tokens").alias("tokens")))
    repeated = F.when(F.col("_checksum").isNotNull(), F.col("copies") - 1).otherwise(0)
    return texts.groupBy("source").agg(F.sum("copies").alias("documents"), F.sum("words").alias("words"),
                                       F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.sum(repeated).alias("duplicates"))


def counts_by_text(docs: DataFrame, tokens: DataFrame) -> DataFrame:
    """``_checksum`` and ``n_tokens`` of every text of :func:`measured` documents whose ``doc_id`` is theirs alone."""
    own = docs.groupBy("doc_id").agg(F.min("_checksum").alias("_checksum"), F.count("*").alias("n")).where("n = 1 and _checksum is not null")
    return own.join(tokens, "doc_id").groupBy("_checksum").agg(F.max("n_tokens").alias("n_tokens"))


def original_token_counts(docs: DataFrame, rows: DataFrame, known: DataFrame, folder: str) -> DataFrame:
    """:func:`token_counts` of :func:`measured` documents; texts in ``known``, as :func:`counts_by_text` gives it, aren't encoded again.

    ``rows`` has the ``doc_id`` and ``_checksum`` of ``docs``, so that their
    texts are read once.  The other texts and all counts are written below ``folder``.
    """
    spark = docs.sparkSession
    known.write.parquet(f"{folder}/known")
    known = spark.read.parquet(f"{folder}/known")
    (docs.where("_checksum is not null").select("_checksum", "text").join(known, "_checksum", "left_anti")
     .withColumnRenamed("_checksum", "doc_id").write.parquet(f"{folder}/others"))
    others = token_counts(byte_pairs.encode(spark.read.parquet(f"{folder}/others"))).groupBy("doc_id").agg(F.max("n_tokens").alias("n_tokens"))
    (rows.join(known.union(others), "_checksum", "left")
     .select("doc_id", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens")).write.parquet(f"{folder}/tokens"))
    return spark.read.parquet(f"{folder}/tokens")


def source_sizes(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents, words, tokens and repeated texts of every ``source``; ``ids`` holds the documents' token ids."""
    return sizes_by_source(measured(docs), token_counts(ids))


def source_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each stage leaves of every source, and how many documents it drops.

    Stage 0 is the ``documents`` table.  ``duplicates`` counts documents whose
    text another one of the same source has, without the first; null texts are
    no duplicates.  Tokens are those of the original text until the last stage,
    which counts them without personal data.  A source that a stage empties
    stays in the report; an empty table gives an empty one.

    A text's measures travel with it as columns and are taken anew where a
    stage changes texts, so the sizes are summed up without reading texts.
    The last stage encodes the texts that are left; of the original ones, only
    those that were dropped or changed on the way are encoded besides.
    """
    originals, folder = measured(read_table(spark, sf_dir, "documents")), fresh_dir(spark, "source_report")
    originals.select("doc_id", "source", "_words", "_checksum").write.parquet(f"{folder}/0")
    names = ["documents", *(name for name, _ in STAGES)]
    docs, left = originals, [spark.read.parquet(f"{folder}/0")]
    for n, (_, stage) in enumerate(STAGES, 1):
        result = stage(spark, docs, sf_dir)
        (measured(result) if stage is private_documents else result).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
        left.append(docs)
    last, ids = left[-2], token_counts(left.pop())
    tokens = original_token_counts(originals, left[0], counts_by_text(last, ids), folder)
    sizes = [*(sizes_by_source(docs, tokens) for docs in left), sizes_by_source(last, ids)]
    found = sizes[0].withColumn("stage", F.lit(0))
    for n, size in enumerate(sizes[1:], 1):
        found = found.union(size.withColumn("stage", F.lit(n)))
    measures = ["documents", "words", "tokens", "duplicates"]
    # One row per source holds all its stages, so those that found nothing count as zero.
    wide = found.groupBy("source").pivot("stage", list(range(len(names)))).agg(*(F.sum(m).alias(m) for m in measures))
    size_of = lambda n, measure: F.coalesce(F.col(f"{n}_{measure}"), F.lit(0)).cast("long")
    rows = F.array(*(F.struct(F.lit(n).alias("stage_number"), F.lit(name).alias("stage"), *(size_of(n, m).alias(m) for m in measures),
                              (size_of(max(n - 1, 0), "documents") - size_of(n, "documents")).alias("dropped")) for n, name in enumerate(names)))
    return wide.select("source", F.inline(rows))
