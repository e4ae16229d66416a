"""Training rows without copies and feature drift, against plain loops over the same rows."""

import os
from collections import Counter

import pytest

from churnlab.plans import upkeep
from churnlab.spec import CHURN
from tests.conftest import data_root


def rows_of(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()]


def plain(value):
    return "NaN" if value != value else value


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_newest_exports(spark, size):
    folder = os.path.join(data_root(), size)
    newest, merged = {}, Counter()
    for r in rows_of(spark, folder, "churn_rows"):
        if r["churn"] is None:
            continue
        key = (r["customer_id"],)
        if r["customer_id"] == upkeep.UNMATCHED:
            key += tuple(plain(r[c]) for c in (*CHURN.numeric, *CHURN.categorical, "churn"))
        merged[key] += 1
        if key not in newest or r["record_id"] > newest[key]["record_id"]:
            newest[key] = r
    expected = Counter((*map(plain, r.values()), merged[k]) for k, r in newest.items())
    got = upkeep.deduplicate_training_rows(spark, folder)
    assert Counter(tuple(map(plain, r)) for r in got.collect()) == expected


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_drift(spark, size):
    folder = os.path.join(data_root(), size)
    sides = [[r for r in rows_of(spark, folder, "churn_rows") if r["churn"] is not None], rows_of(spark, folder, "active_customers")]
    expected = {}
    for region in {r["region"] for side in sides for r in side}:
        for feature in (*CHURN.numeric, "device_type", "payment_method"):
            values = [[r[feature] for r in side if r["region"] == region and r[feature] is not None and r[feature] == r[feature]] for side in sides]
            before, now = (Counter(v) for v in values)
            drift = None
            if before and now:
                share = lambda counts, fits: sum(n for v, n in counts.items() if fits(v)) / sum(counts.values())
                if feature in CHURN.numeric:
                    drift = max(abs(share(before, lambda v: v <= at) - share(now, lambda v: v <= at)) for at in before | now)
                else:
                    drift = sum(abs(share(before, lambda v: v == at) - share(now, lambda v: v == at)) for at in before | now) / 2
            expected[region, feature] = (len(values[0]), len(values[1]), drift)
    got = {(r.region, r.feature): (r.n_train, r.n_current, r.drift) for r in upkeep.model_drift_by_segment(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, (n_train, n_current, drift) in expected.items():
        assert got[key][:2] == (n_train, n_current)
        assert got[key][2] == (None if drift is None else pytest.approx(drift, abs=1e-12))
