"""Stateful streaming views over scoring activity.

``latest scores``: a streaming aggregation keyed by customer_id keeps the best
row under the order (received_at, request_id, position); every micro-batch
appends the customers whose row changed to a log partitioned by batch id
(overwritten on replay), and the current table is read by taking each
customer's greatest row.  Because the choice is a maximum under a total order,
late requests never replace newer ones and re-delivered rows change nothing.

``outcome counts``: distinct requests counted per (client, status) with
streaming aggregation in complete mode; the result has one row per pair, so
each micro-batch writes it whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlab.sources.payloads import with_row_outcome
from churnlab.streaming.scoring import PREDICTION_SCHEMA, PREDICTIONS, dedupe, keep_state_on_disk

LATEST_ORDER = ("received_at", "request_id", "position")


def _best(df: DataFrame) -> DataFrame:
    row = F.struct(*[F.col(c) for c in LATEST_ORDER], F.col("prediction"), F.col("prob_1"))
    return df.groupBy("customer_id").agg(F.max(row).alias("_b"))


def start_latest_scores(spark: SparkSession, scoring_out: str, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Follow the scoring stream's predictions and upsert each customer's
    newest score into ``table``."""
    keep_state_on_disk(spark)
    preds = (
        spark.readStream.schema(PREDICTION_SCHEMA).parquet(os.path.join(scoring_out, PREDICTIONS))
        .where(F.col("customer_id").isNotNull())
    )
    best = _best(preds)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("customer_id", "_b.*").write.mode("overwrite").parquet(
            os.path.join(table, f"batch={batch_id}"))

    writer = best.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_scores(spark: SparkSession, table: str) -> DataFrame:
    """The current score of each customer from the upsert log."""
    log = spark.read.parquet(table).drop("batch")
    best = _best(log)
    return best.select("customer_id", "_b.request_id", "_b.received_at", "_b.prediction", "_b.prob_1")


def start_outcome_counts(requests: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                         watermark: str | None = None) -> StreamingQuery:
    """Running counts of distinct requests and their records per (client, status)."""
    counts = with_row_outcome(dedupe(requests, watermark)).groupBy("client", "status").agg(
        F.count(F.lit(1)).alias("n_requests"), F.sum("n_records").cast("bigint").alias("n_records")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}"))

    writer = counts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_counts(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete counts written by the outcome-count stream."""
    df = spark.read.parquet(table)
    newest = df.agg(F.max("batch")).first()[0]
    return df.where(F.col("batch") == newest).drop("batch")


def compact_current_scores(spark: SparkSession, table: str, out: str) -> str:
    """Write the current scores as one compacted table at ``out`` (a new path).

    A following stream can start its upsert log from this snapshot: reads
    still take each customer's greatest row, so the snapshot and later
    batches combine exactly.
    """
    current = _best(spark.read.parquet(table).drop("batch")).select("customer_id", "_b.*")
    current.write.mode("errorifexists").parquet(os.path.join(out, "batch=-1"))
    return out
