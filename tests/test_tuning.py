"""Cross-validation: balanced folds, statistics that never see their own fold, and the jobs on top."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnlab.operators import features, split
from tests.conftest import data_root

DIR = os.path.join(data_root(), "sf0.001")


def churn_rows(spark, folder=DIR):
    return spark.read.parquet(os.path.join(folder, "churn_rows.parquet"))


def test_folds_are_balanced_and_repeatable(spark):
    rows = churn_rows(spark)
    dealt = {r["record_id"]: (r["churn"], r["fold"]) for r in split.assign_folds(rows, 3).collect()}
    assert len(dealt) == rows.where("churn is not null").count()
    sizes = Counter(dealt.values())
    for label in (0, 1):
        counts = [sizes[label, k] for k in range(3)]
        assert max(counts) - min(counts) <= 1
    again = {r["record_id"]: (r["churn"], r["fold"]) for r in split.assign_folds(rows.orderBy(F.desc("record_id")).repartition(5), 3).collect()}
    assert again == dealt
