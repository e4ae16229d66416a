"""Queries over the run log: current model, recent runs, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.sources.payloads import accept_repeated_keys
from churnlab.sources.run_log import METRIC_FIELDS, canonical_object_text, flatten_runs, read_run_log
from churnlab.sources.tables import TRAINING_RUNS, table_path

RUN_COLUMNS = ("run_seq", "trained_at", "model_type", "hyperparameters") + METRIC_FIELDS


def runs_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_run_log(spark, table_path(data_dir, TRAINING_RUNS))


def model_status_of(runs: DataFrame) -> DataFrame:
    """One row: whether any run exists, and the newest run's details."""
    latest = F.max_by(F.struct(*[F.col(c) for c in RUN_COLUMNS]), F.col("run_seq"))
    return flatten_runs(runs).agg((F.count(F.lit(1)) > 0).alias("is_trained"), latest.alias("_l")).select(
        "is_trained", *[F.col(f"_l.{c}").alias(c) for c in RUN_COLUMNS]
    )


def model_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a trained model exists, and the current one's time, configuration
    and metrics."""
    return model_status_of(runs_of(spark, data_dir))


_FLAT = "SELECT run_seq, trained_at, model_type, hyperparameters, " + ", ".join(
    f"metrics.{m} AS {m}" for m in METRIC_FIELDS
) + ", model_path FROM training_runs"

MODEL_STATUS_SQL = f"""
WITH r AS ({_FLAT}), top AS (SELECT * FROM r ORDER BY run_seq DESC LIMIT 1)
SELECT (SELECT count(*) FROM r) > 0 AS is_trained, {", ".join(f"top.{c}" for c in RUN_COLUMNS)}
FROM (SELECT 1) one LEFT JOIN top ON true
"""


def run_history_of(runs: DataFrame, limit: int | None = 5, model_type: str | None = None) -> DataFrame:
    """The ``limit`` newest runs (all when None), filtered by model type first,
    with the newest kept run marked ``is_last``."""
    if limit is not None and limit < 1:
        from churnlab.spec import VALIDATION_ERROR, ChurnError

        raise ChurnError(VALIDATION_ERROR, "limit must be at least 1")
    flat = flatten_runs(runs).drop("model_path")
    if model_type:
        flat = flat.where(F.col("model_type") == model_type)
    if limit is not None:
        flat = flat.orderBy(F.desc("run_seq")).limit(limit)
    # The log has one row per training job, so one window over it is cheap.
    newest = F.max("run_seq").over(Window.partitionBy())
    return flat.withColumn("is_last", F.col("run_seq") == newest)


def run_history(spark: SparkSession, data_dir: str, limit: int | None = 5, model_type: str | None = None) -> DataFrame:
    """Most recent logged runs, optionally of one model type."""
    return run_history_of(runs_of(spark, data_dir), limit, model_type)


RUN_HISTORY_SQL = f"""
WITH r AS ({_FLAT}), k AS (SELECT * FROM r ORDER BY run_seq DESC LIMIT 5)
SELECT {", ".join(RUN_COLUMNS)}, run_seq = max(run_seq) OVER () AS is_last FROM k
"""


def compare_runs_of(runs: DataFrame, metric: str = "roc_auc") -> DataFrame:
    """Runs ranked by a test metric; ties share a rank and skip the next."""
    if metric not in ("roc_auc", "accuracy", "f1"):
        from churnlab.spec import VALIDATION_ERROR, ChurnError

        raise ChurnError(VALIDATION_ERROR, f"unknown metric {metric}")
    scored = runs.select("run_seq", "model_type", "hyperparameters", F.col(f"metrics.{metric}").alias("value"))
    scored = scored.where(F.col("value").isNotNull())
    return scored.withColumn("rank", F.rank().over(Window.orderBy(F.desc("value"))).cast("int"))


def compare_runs(spark: SparkSession, data_dir: str, metric: str = "roc_auc") -> DataFrame:
    """Logged runs ranked by a test metric (default ROC AUC)."""
    return compare_runs_of(runs_of(spark, data_dir), metric)


COMPARE_RUNS_SQL = """
SELECT run_seq, model_type, hyperparameters, metrics.roc_auc AS value,
       CAST(rank() OVER (ORDER BY metrics.roc_auc DESC) AS INTEGER) AS rank
FROM training_runs WHERE metrics.roc_auc IS NOT NULL
"""


def best_run_per_model_type_of(runs: DataFrame) -> DataFrame:
    """Per model type: run count and the run with the best ROC AUC (the later
    run on a tie)."""
    auc = F.col("metrics.roc_auc")
    best = F.max(F.when(auc.isNotNull(), F.struct(auc.alias("roc_auc"), F.col("run_seq"), F.col("hyperparameters"))))
    return runs.groupBy("model_type").agg(F.count(F.lit(1)).alias("n_runs"), best.alias("_b")).select(
        "model_type", "n_runs", F.col("_b.run_seq").alias("run_seq"),
        F.col("_b.hyperparameters").alias("hyperparameters"), F.col("_b.roc_auc").alias("roc_auc"),
    )


def best_run_per_model_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best logged run of each model type by ROC AUC."""
    return best_run_per_model_type_of(runs_of(spark, data_dir))


BEST_RUN_PER_MODEL_TYPE_SQL = """
WITH b AS (SELECT model_type, run_seq, hyperparameters, metrics.roc_auc AS roc_auc,
                  row_number() OVER (PARTITION BY model_type ORDER BY metrics.roc_auc DESC, run_seq DESC) AS rn
           FROM training_runs WHERE metrics.roc_auc IS NOT NULL),
n AS (SELECT model_type, count(*) AS n_runs FROM training_runs GROUP BY model_type)
SELECT n.model_type, n.n_runs, b.run_seq, b.hyperparameters, b.roc_auc
FROM n LEFT JOIN b ON b.model_type = n.model_type AND b.rn = 1
"""


def run_log_scan_of(runs: DataFrame) -> DataFrame:
    """Flat runs with the hyperparameters in one canonical text form."""
    accept_repeated_keys(runs.sparkSession)
    return flatten_runs(runs).withColumn("hyperparameters_sorted", canonical_object_text("hyperparameters"))


def run_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run log as flat rows; an absent log reads as empty."""
    return run_log_scan_of(runs_of(spark, data_dir))
