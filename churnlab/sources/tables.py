"""Reading the stored tables of a data folder, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHURN_ROWS = "churn_rows"
CHURN_CSV = "churn_csv"
SCORE_REQUESTS = "score_requests"
ACTIVE_CUSTOMERS = "active_customers"
TRAINING_RUNS = "training_runs"
TRAIN_REQUESTS = "train_requests"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints, models and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local session without one gets a fresh folder of its own; on a cluster, where
    executors could not see it, a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.removeprefix("file:")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="churnlab-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().removeprefix("file:")


def new_work_path(spark: SparkSession, kind: str) -> str:
    """A new, unused path under the shared folder for one job's output."""
    return os.path.join(shared_dir(spark), "churnlab", kind, uuid.uuid4().hex)
