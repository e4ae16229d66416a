"""Distributed running totals and exact quantiles agree with brute force,
on both the driver-finished path and the distributed path."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.functions.ordered import exact_quantile_values, with_totals_before


def test_running_totals_match_brute_force_across_buckets(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), k, rng.randint(0, 5)) for k in range(300)]
    df = spark.createDataFrame(rows, "g string, key long, v long")
    out = with_totals_before(df, ["g"], "key", ["v"], keys_per_bucket=7).collect()
    assert len(out) == len(rows)
    for r in out:
        want = sum(v for g, k, v in rows if g == r["g"] and k < r["key"])
        assert r["v_before"] == want


def test_exact_median_matches_numpy(spark):
    rng = random.Random(5)
    rows = [("x", float(rng.randint(0, 50))) for _ in range(101)]
    rows += [("y", rng.random()) for _ in range(64)]  # even count
    rows += [("z", 7.0)]
    df = spark.createDataFrame(rows, "c string, value double")
    got = {r["c"]: r["value"] for r in exact_quantile_values(df, "c", "value", 0.5, keys_per_bucket=5).collect()}
    for c in "xyz":
        assert got[c] == pytest.approx(float(np.median([v for g, v in rows if g == c])), abs=1e-12)


def test_median_of_one_to_four_is_two_and_a_half(spark):
    df = spark.createDataFrame([("c", float(v)) for v in (1, 2, 3, 4)], "c string, value double")
    assert exact_quantile_values(df, "c", "value").first()["value"] == 2.5
    assert exact_quantile_values(df, "c", "value", keys_per_bucket=1).first()["value"] == 2.5
