"""Streaming scoring and latency monitoring of recorded responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxscore.operators.evaluation import TIMEOUT_SECONDS, scored_pairs
from boxscore.sources.storage import append_batch, read_latest


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_scores(
    stream: DataFrame, test_cases: DataFrame, results_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append the score of every newly arrived response to a results table.

    Scoring drops re-logged copies of a ``response_id`` with a
    de-duplication state and joins the static test cases.  The Parquet sink's
    commit log makes the output exactly-once across restarts.
    """
    scores = scored_pairs(test_cases, stream).select(
        "response_id", "run_id", "case_name", "query", "response",
        "n_criteria", "n_met", "success_rate", "response_time",
    )
    writer = (
        scores.writeStream.format("parquet")
        .option("path", results_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start()


def hourly_latency(responses: DataFrame, limit_seconds: float = TIMEOUT_SECONDS) -> DataFrame:
    """Per UTC hour of ``started_at``: volume, mean latency, timeouts and empty responses."""
    return responses.groupBy(F.window("started_at", "1 hour").alias("w")).agg(
        F.count("*").alias("responses"),
        F.avg("response_time").alias("mean_response_time"),
        F.sum((F.col("response_time") > F.lit(limit_seconds)).cast("bigint")).alias("timeouts"),
        F.sum(F.col("response").isNull().cast("bigint")).alias("empty"),
    ).select(
        F.col("w.start").alias("window_start"),
        "responses",
        "mean_response_time",
        F.coalesce("timeouts", F.lit(0)).cast("bigint").alias("timeouts"),
        F.coalesce("empty", F.lit(0)).cast("bigint").alias("empty"),
    )


def start_latency(
    stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain hourly latency figures from a response stream.

    Windows are never closed by a watermark: a late response updates its
    hour (state holds one small aggregate per hour), and each micro-batch
    appends new figures for the hours it changed.
    """
    hourly = hourly_latency(stream.dropDuplicates(["response_id"]))

    def apply(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, table_path, batch_id)

    writer = hourly.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_latency(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest figures of every hour."""
    return read_latest(spark, table_path, ["window_start"])
