"""Forests of deep trees on made-up rows."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from churnlab.operators import forest, train


@pytest.fixture(scope="module")
def rows(spark):
    """1,500 rows whose label is mostly chance, so that trees grow deep."""
    rng = np.random.default_rng(3)
    made = [(i, [float(rng.integers(25)), float(rng.integers(25)), float(rng.integers(2)), float(i % 7)], int(rng.random() < 0.4)) for i in range(1500)]
    df = spark.createDataFrame(made, "record_id long, x array<double>, churn long")
    return df.select("record_id", "churn", array_to_vector("x").alias("features")).persist()


def fitted(rows, **overrides):
    counts = {r["churn"]: r["count"] for r in rows.groupBy("churn").count().collect()}
    return train.fit_classifier(rows, train.parse_config("random_forest", overrides), counts)


def test_deep_trees_take_no_pass_for_each_level(spark, rows):
    sc = spark.sparkContext
    sc.setJobGroup("deep-forest", "")
    try:
        fitted(rows, n_estimators=10)
        assert len(sc.statusTracker().getJobIdsForGroup("deep-forest")) < 15
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_rows_are_drawn_as_often_as_asked():
    ids = np.arange(200_000, dtype=np.uint64) * np.uint64(977)
    estimator = train.build_classifier(train.parse_config("random_forest", {"max_samples": 0.5}), {0: 5, 1: 5}, False)
    times = forest.drawn(ids, 3, forest.draw_table(estimator))
    assert times.mean() == pytest.approx(0.5, abs=0.01) and times.var() == pytest.approx(0.5, abs=0.02)
