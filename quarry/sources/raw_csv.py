"""Header CSV text read without losing values: safe types, and rejects for lines that don't fit.

CSV fields are text.  They are read as such, with quotes, line breaks, outer
spaces, nulls and empty texts intact, and only then turned into other types:
into declared ones, where a line that doesn't fit is reported with the columns
at fault, or into the narrowest type that every value of a column fits.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalar import parse_invoice_date

# Quotes are doubled and backslashes plain.  An empty field is null and a quoted empty one is
# empty text: reading tells them apart if nulls stand for a text that no field holds.
CSV_TEXT = {"header": "true", "multiLine": "true", "escape": '"', "emptyValue": "", "nullValue": "\u0001",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

WHOLE = r"\A-?(0|[1-9][0-9]*)\z"
NUMBER = r"\A(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|-?Infinity)\z"
#: What a column declared as a number may hold: signs and leading zeros too.
WHOLE_TYPED = r"\A[+-]?[0-9]+\z"
NUMBER_TYPED = r"\A([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)\z"
#: Types a column can be given, narrowest first.
TYPES = ("int", "bigint", "double", "string")


def write_csv(df: DataFrame, path: str) -> str:
    """Write a folder of CSV files with headers.  A file that holds line
    breaks is read by one task, so adaptive execution sizes them by bytes."""
    df.hint("rebalance").write.options(**CSV_TEXT | {"emptyValue": '""', "nullValue": ""}).csv(path)
    return path


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text, named by the header."""
    return spark.read.options(**CSV_TEXT).csv(path)


def narrowest(text: Column) -> Column:
    """Place in ``TYPES`` of the narrowest type that a text fits; null for null, which fits all."""
    whole = F.when(text.try_cast("int").isNotNull(), 0).when(text.try_cast("bigint").isNotNull(), 1).otherwise(3)
    return F.when(text.isNotNull(), F.when(text.rlike(WHOLE), whole).when(text.rlike(NUMBER), 2).otherwise(3))


def column_types(lines: DataFrame) -> DataFrame:
    """Infer a type for every text column in one pass over the data.

    One row per column: ``column_name``; ``data_type``, the first of int,
    bigint, double and string that all its values fit (string if it has
    none); ``nulls``; and ``not_numbers``, the values that are no number.  Codes
    with leading zeros, signs or spaces stay text.  The widest type of two
    parts of the data is the type of both, so files can be read in any order.
    """
    # Texts are matched in a projection of their own, so that all facts of a column share one match.
    places = lines.select(*[narrowest(F.col(f"`{c}`")).alias(c) for c in lines.columns])
    facts = [F.struct(F.lit(c).alias("column_name"), F.max(F.col(f"`{c}`")).alias("widest"),
                      F.count_if(F.col(f"`{c}`").isNull()).alias("nulls"),
                      F.count_if(F.col(f"`{c}`") == 3).alias("not_numbers")) for c in lines.columns]
    name = F.element_at(F.array(*map(F.lit, TYPES)), F.col("widest") + 1)
    return (places.agg(F.array(*facts).alias("facts")).select(F.inline("facts"))
            .select("column_name", F.coalesce(name, F.lit("string")).alias("data_type"), "nulls", "not_numbers"))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with the types that :func:`column_types` finds (one extra pass)."""
    lines = read_csv_text(spark, path)
    types = {r["column_name"]: r["data_type"] for r in column_types(lines).collect()}
    return lines.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in lines.columns])


def parsed(text: Column, kind: str) -> Column:
    """A text as a value of a declared type; null if it doesn't fit."""
    if kind == "string":
        return text
    if kind == "timestamp":
        return parse_invoice_date(text)
    return F.when(text.rlike(WHOLE_TYPED if kind in ("int", "bigint") else NUMBER_TYPED), text.try_cast(kind))


def load_typed(lines: DataFrame, types: Mapping[str, str], path: str) -> tuple[DataFrame, DataFrame]:
    """Load text ``lines`` into a typed table and a table of rejects, in one pass.

    ``types`` declares int, bigint, double, timestamp (invoice dates) or
    string for each column.  A line is loaded if every value that isn't null
    fits.  Both tables lie under ``path``; returns ``(loaded, rejects)``: the
    rejects hold the texts as they were and ``bad_columns``, in table order.
    """
    text = {c: F.col(f"`{c}`") for c in types}
    bad = F.filter(F.array(*[F.when(text[c].isNotNull() & parsed(text[c], kind).isNull(), F.lit(c)) for c, kind in types.items()]), F.isnotnull)
    fits = F.size("bad_columns") == 0
    # Loaded lines leave the texts null and rejects the typed values, so that neither takes space twice.
    (lines.withColumn("bad_columns", bad).select(
        F.when(fits, "loaded").otherwise("rejects").alias("lane"),
        F.when(fits, F.struct(*[parsed(text[c], kind).alias(c) for c, kind in types.items()])).alias("typed"),
        F.when(~fits, F.struct(*text.values(), "bad_columns")).alias("raw"))
     .write.partitionBy("lane").parquet(path))
    both = lines.sparkSession.read.parquet(path)
    return both.where("lane = 'loaded'").select("typed.*"), both.where("lane = 'rejects'").select("raw.*")
