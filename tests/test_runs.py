"""Run log reads, appends and queries on a small log built here."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from churnlab.plans import runs


def test_repeated_override_keys_read_alike_in_every_session(spark):
    logged = spark.createDataFrame([('{"C": 1, "C": 2.0}',)], "hyperparameters string").select(
        F.lit(1).alias("run_seq"), F.current_timestamp().alias("trained_at"), F.lit("logreg").alias("model_type"), "hyperparameters",
        F.lit(None).cast("struct<accuracy:double,f1:double,roc_auc:double,n_train_rows:bigint,n_test_rows:bigint>").alias("metrics"),
        F.lit("m").alias("model_path"))
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    assert runs.run_log_scan_of(logged).first()["hyperparameters_sorted"] is not None
