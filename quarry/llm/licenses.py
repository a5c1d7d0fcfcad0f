"""License notices in documents, found by votes for diagonals.

Every pair of neighbouring words of a document is joined to the places where a
known notice has the same pair.  A match votes for its diagonal: its place in
the document less its place in the notice.  A notice quoted whole collects all
its votes on one diagonal; one with words added or left out spreads them over
neighbouring diagonals, which are merged.  What was found of the notice then
decides whether it is quoted.  Everything is a DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from quarry.sources.files import read_table

#: Phrases that name a license wherever they stand.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
#: The GNU licenses: label, name and what their notices call the work.
GNU = [("gpl", "general", "program"), ("lgpl", "lesser general", "library"), ("agpl", "affero general", "program")]
#: The parts of Creative Commons licenses, short and long.
TERMS = [("nc", "noncommercial"), ("sa", "sharealike"), ("nd", "noderivatives"), ("nc sa", "noncommercial sharealike"), ("nc nd", "noncommercial noderivatives")]
#: Usual wordings of public licenses, recognised if most of their words stand there in order.
#: Words in brackets tell a license from its relatives and must all be there.
NOTICES = [
    ("apache-2.0", "licensed under the [apache license version 2 0]"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl-2.0", "this source code form is subject to the terms of the [mozilla public license v 2 0]"),
    ("cc0-1.0", "licensed under [cc0 1 0]"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    *((label, f"this {work} is free software you can redistribute it and or modify it under the terms of the [gnu {name} public license]")
      for label, name, work in GNU),
    *((f"{label}-{version}.0", f"licensed under the [gnu {name} public license version {version}]") for label, name, _ in GNU for version in (2, 3)),
    *((f"cc-by-{short.replace(' ', '-')}", f"licensed under [cc by {short} {version} 0]") for short, _ in TERMS for version in (3, 4)),
    *((f"cc-by-{short.replace(' ', '-')}", f"creative commons [attribution {name} {version} 0]") for short, name in TERMS for version in (3, 4)),
]
#: Share of a notice's word pairs that must be found, and how far diagonals may lie apart.
LEAST_COVER, DRIFT = 0.75, 3


def words_of(text: Column) -> Column:
    """Words of ASCII letters and digits and any other characters, A-Z in lower case.

    The Kelvin sign is the one other character whose lower case is a plain letter.
    """
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def word_pairs(words: Column) -> Column:
    """An empty string, then each word with the next one, then a null."""
    following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    return F.concat(F.array(F.lit("")), F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b)))


def required_pairs(text: str) -> list[int]:
    """Places of the word pairs inside the brackets of a notice."""
    before, _, rest = text.partition("[")
    first = len(before.split()) + 1
    return list(range(first, first + len(rest.partition("]")[0].split()) - 1))


def template_pairs(spark: SparkSession, phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]]) -> DataFrame:
    """Each notice's word pairs and their places; the empty pair stands for the document itself."""
    rows = [(n, label, n < len(phrases), text, required_pairs(text if n >= len(phrases) else f"[{text}]"))
            for n, (label, text) in enumerate([*phrases, *notices])]
    known = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip(("notice", "label", "is_phrase", "text"), row)),
                               F.array(*map(F.lit, row[-1])).cast("array<int>").alias("required")) for row in rows))
    pairs = (spark.range(1).select(F.inline(known)).withColumn("words", words_of(F.col("text")))
             .select("notice", "label", "is_phrase", "required", (F.size("words") - 1).alias("size"), F.posexplode(word_pairs(F.col("words"))).alias("place", "known"))
             .where("known <> ''"))
    document = spark.range(1).selectExpr("-1", "cast(null as string)", "true", "cast(array() as array<int>)", "0", "0", "''")
    return pairs.union(document).withColumn("hash", F.xxhash64("known"))


def license_spans(docs: DataFrame, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Spans of words that quote a phrase or notice, and one row per document without a label.

    Columns: ``row`` (a number for the input row), ``doc_id``, ``n_words``,
    ``label``, ``is_phrase``, ``first`` and ``last`` word, ``cover`` (share of
    the notice found).  Phrases must stand there whole.  A span is verified by
    the places of the notice that were found: each counts once, however often
    its words are repeated, and those that name the license must all be there.
    """
    words = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("words"))
    pairs = (words.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), F.posexplode(word_pairs(F.col("words"))).alias("at", "pair"))
             .withColumn("hash", F.xxhash64("pair")))
    known = template_pairs(docs.sparkSession, phrases, notices)
    votes = pairs.join(F.broadcast(known), (pairs["hash"] == known["hash"]) & (pairs["pair"] == known["known"]))
    own = ["row", "doc_id", "n_words", "notice", "label", "is_phrase", "required", "size"]
    # A diagonal meets each place of a notice at most once, so its lists are as short as the notice.
    lines = (votes.groupBy(*own, (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.collect_list("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last")))
    near = Window.partitionBy("row", "notice").orderBy("diagonal").rangeBetween(-DRIFT, DRIFT)
    phrase = F.col("is_phrase")
    or_near = lambda column, all_near: F.when(phrase, F.col(column)).otherwise(all_near.over(near))
    merged = (lines.withColumn("first", or_near("first", F.min("first"))).withColumn("last", or_near("last", F.max("last")))
              .withColumn("places", F.when(phrase, F.col("places")).otherwise(F.array_distinct(F.flatten(F.collect_list("places").over(near)))))
              .withColumn("cover", F.when(F.col("notice") < 0, 0.0).otherwise(F.size("places") / F.col("size")))
              .where((F.col("notice") < 0) | (F.col("cover") >= F.when(phrase, 1.0).otherwise(LEAST_COVER)) & (F.size(F.array_except("required", "places")) == 0)))
    # Neighbouring diagonals of one quotation see the same places; the best of them stands for it.
    rank = F.struct("cover", -F.col("diagonal"))
    return (merged.withColumn("best", F.max(rank).over(near)).where(phrase | (F.col("best") == rank))
            .select("row", "doc_id", "n_words", "label", "is_phrase", (F.col("first") - 1).cast("long").alias("first"), F.col("last").cast("long").alias("last"), "cover"))


def license_scan(docs: DataFrame, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Licenses named in every document, one row per input row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``n_base`` counts the phrases' places, ``first_word`` and ``last_word`` are
    the smallest and largest of their starts (null without any),
    ``base_labels`` their labels and ``labels`` those of notices as well.
    ``score`` is the largest share of a phrase or notice that was found.  A
    null text has no words.
    """
    phrase = F.col("is_phrase") & F.col("label").isNotNull()
    joined = lambda label: F.array_join(F.array_sort(F.collect_set(label)), ",")
    return (license_spans(docs, phrases, notices).groupBy("row", "doc_id", "n_words")
            .agg(F.count_if(phrase).alias("n_base"), F.min(F.when(phrase, F.col("first"))).alias("first_word"),
                 F.max(F.when(phrase, F.col("first"))).alias("last_word"), joined(F.when(phrase, F.col("label"))).alias("base_labels"),
                 joined(F.col("label")).alias("labels"), F.max("cover").alias("score")).drop("row"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in the ``documents`` table."""
    return license_scan(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
