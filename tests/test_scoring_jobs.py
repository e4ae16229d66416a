"""Aligned model input and the distribution of scores, against plain loops."""

import math
import os
from collections import Counter

import pytest

from churnlab.plans import scoring
from churnlab.spec import CHURN, ChurnError
from tests.conftest import data_root

DIR = os.path.join(data_root(), "sf0.001")


def rows_of(spark, name):
    return spark.read.parquet(os.path.join(DIR, f"{name}.parquet")).collect()


def test_aligned_rows(spark):
    names = ["customer_id", *CHURN.numeric, *CHURN.categorical]
    good = [tuple(r[n] for n in names) for r in rows_of(spark, "active_customers")]
    good = {r for r in good if not any(v is None or v != v for v in r)}
    got = scoring.align_features(spark, DIR)
    assert got.columns == names
    assert {tuple(r) for r in got.collect()} == good
    with pytest.raises(ChurnError):
        scoring.align_features(spark, DIR, strict=True)
    assert scoring.aligned(got, strict=True).count() == len(good)
    with pytest.raises(ChurnError):
        scoring.aligned(got.drop("region"))


def test_score_distribution(spark):
    region = {r.customer_id: r.region for r in rows_of(spark, "active_customers")}
    last = {}
    for r in sorted(rows_of(spark, "customer_scores"), key=lambda r: (r.scored_at, r.score_id)):
        last[r.run_seq, r.customer_id] = r.prob_1
    n, total = Counter(), Counter()
    for (run, customer), p in last.items():
        if customer in region and p is not None and 0 <= p <= 1:
            b = max(b for b in range(10) if p >= b / 10)
            n[run, region[customer], b] += 1
            total[run, region[customer]] += 1
    expected = {
        (*k, b, n[(*k, b)], t, math.floor(n[(*k, b)] / t * 10000 + 0.5) / 10000) for k, t in total.items() for b in range(10)
    }
    assert {tuple(r) for r in scoring.score_distribution(spark, DIR).collect()} == expected
