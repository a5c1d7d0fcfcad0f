"""Advert responses scored by a saved model as they arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml.metrics import positive_probability
from quarry.plans.ads import model_save_load_scoring
from quarry.session import fresh_dir
from quarry.sources.files import table_path
from quarry.sources.snapshots import append_snapshot, read_snapshot
from quarry.streaming.running import file_stream

RESPONSES = "user_id bigint, gender string, age int, estimated_salary int, purchased int"
SCORES = "user_id bigint, probability double, prediction double"


def score_arrivals(spark: SparkSession, source: str, model_path: str, checkpoint: str, output_path: str,
                   files_per_batch: int | None = None) -> None:
    """Score every response that arrived at ``source`` since the last call.

    Scores are appended to the table ``<output_path>/scores``.  Responses
    without age or salary get none and go unchanged to ``<output_path>/unscored``.
    Both tables leave out a batch they already hold, so a run that was stopped
    between the two goes on without losing or repeating a response."""
    model = PipelineModel.load(model_path)
    complete = F.col("age").isNotNull() & F.col("estimated_salary").isNotNull()

    def write(batch: DataFrame, number: int) -> None:
        scored = model.transform(batch.where(complete)).select("user_id", positive_probability().alias("probability"))
        append_snapshot(scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)),
                        f"{output_path}/scores", feed="responses", batch=number)
        append_snapshot(batch.where(~complete), f"{output_path}/unscored", feed="responses", batch=number)

    stream = file_stream(spark, source, spark.createDataFrame([], RESPONSES).schema, files_per_batch)
    (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def ads_stream_scoring(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Fit and save a model version, score the advert responses with it as a
    stream, and return all scores."""
    work = work or fresh_dir(spark, "scoring")
    model_save_load_scoring(spark, data_dir, root=f"{work}/models")
    score_arrivals(spark, table_path(data_dir, "ad_responses"), f"{work}/models/ads_purchase_v1", f"{work}/progress", work)
    return read_snapshot(spark, f"{work}/scores", SCORES)
