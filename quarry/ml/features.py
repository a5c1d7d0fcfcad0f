"""Feature stages built from MLlib transformers.

Fitting any of them computes small statistics (category counts, column
deviations) with distributed aggregations; only those statistics reach
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (MinMaxScaler, OneHotEncoder, StandardScaler,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def category_indexer(col: str, out: str | None = None) -> StringIndexer:
    """Number k categories 0..k-1 by falling frequency, ties by text; NULL
    and categories unseen when fitting get k."""
    return StringIndexer(inputCol=col, outputCol=out or f"{col}_idx",
                         handleInvalid="keep", stringOrderType="frequencyDesc")


def one_hot(col: str, out: str | None = None) -> OneHotEncoder:
    """k indicator slots for a k-category index; index k (NULL or unseen)
    is all zeros."""
    return OneHotEncoder(inputCols=[col], outputCols=[out or f"{col}_ohe"], dropLast=True)


def feature_stages(numeric: Sequence[str], categorical: Sequence[str] = (),
                   out: str = "features", scale: bool = True,
                   center: bool = False) -> list:
    """Index and one-hot each categorical column, assemble numeric columns
    first and indicators after, then divide each slot by its sample
    standard deviation (not centred unless ``center``)."""
    stages = []
    assembled = list(numeric)
    for c in categorical:
        stages.append(category_indexer(c, f"{c}_idx"))
        stages.append(one_hot(f"{c}_idx", f"{c}_ohe"))
        assembled.append(f"{c}_ohe")
    raw = f"{out}_raw" if scale else out
    stages.append(VectorAssembler(inputCols=assembled, outputCol=raw, handleInvalid="error"))
    if scale:
        stages.append(StandardScaler(inputCol=raw, outputCol=out, withMean=center, withStd=True))
    return stages



def as_array(col: str) -> F.Column:
    """A vector column as array<double>."""
    return vector_to_array(F.col(col), "float64")


def slot_names(model: PipelineModel, df: DataFrame,
               features_col: str = "features_raw") -> list[str]:
    """Names of the assembled vector's slots, from the assembler's output
    metadata: numeric columns by name, indicators as '<column>_<category>'.
    Only the (empty) schema of a transform is inspected."""
    meta = model.transform(df.limit(0)).schema[features_col].metadata
    attrs = meta.get("ml_attr", {}).get("attrs", {})
    slots = sorted((a["idx"], a["name"]) for group in attrs.values() for a in group)
    return [name for _, name in slots]


def min_max_scaled(df: DataFrame, cols: Sequence[str], key: str,
                   out: str = "features") -> DataFrame:
    """(x - min) / (max - min) per column over the whole table; a constant
    column gives 0.5.  Returns key and the scaled array."""
    stages = [VectorAssembler(inputCols=list(cols), outputCol="_raw"),
              MinMaxScaler(inputCol="_raw", outputCol="_scaled")]
    model = Pipeline(stages=stages).fit(df)
    return model.transform(df).select(key, as_array("_scaled").alias(out))


def std_scaled(df: DataFrame, cols: Sequence[str], keep: Sequence[str],
               out: str = "features") -> DataFrame:
    """Each column divided by its sample standard deviation, not centred;
    a constant column gives 0."""
    model = Pipeline(stages=feature_stages(cols, (), "_scaled")).fit(df)
    return model.transform(df).select(*keep, as_array("_scaled").alias(out))


def class_weights(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Weight N / (C x N_c) for each row, balancing the classes: every
    class's weights sum to N / C.  The weights, one row per class, are
    joined to the rows; NULL is a class of its own."""
    every = Window.partitionBy()
    counts = df.groupBy(F.col(label).alias("_class")).agg(F.count(F.lit(1)).alias("_n"))
    weights = counts.select("_class", (F.sum("_n").over(every) / (F.count(F.lit(1)).over(every) * F.col("_n")))
                            .cast("double").alias(out))
    return df.join(weights, df[label].eqNullSafe(weights["_class"]), "left").drop("_class")
