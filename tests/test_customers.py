"""Jobs around current customers against plain Python over the same stored rows."""

import math
import os
from collections import Counter
from statistics import fmean, median, pstdev

import pytest
from pyspark.sql import functions as F
from churnlab.plans import modelling, profiling, upkeep
from churnlab.spec import CHURN
from tests.conftest import data_root

DIR = os.path.join(data_root(), "sf0.001")
MODEL_ORDER = [*CHURN.numeric, *CHURN.categorical]


def rows_of(spark, name, folder=DIR):
    return [r.asDict(recursive=True) for r in spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()]


def complete(row):
    return all(row[c] is not None and row[c] == row[c] for c in MODEL_ORDER)


@pytest.fixture(scope="module")
def by_hand(spark):
    """customer_id -> (intercept, effect of each feature on the log-odds), from the coefficients alone."""
    rows = [r for r in rows_of(spark, "churn_rows") if r["churn"] is not None]
    scale = {}
    for c in CHURN.numeric:
        known = [r[c] for r in rows if r[c] is not None and r[c] == r[c]]
        filled = known + [median(known)] * (len(rows) - len(known))
        scale[c] = fmean(filled), pstdev(filled)
    weight = {r["name"]: r["coefficient"] for r in modelling.train_logreg(spark, DIR).collect()}
    effects = {}
    for r in filter(complete, rows_of(spark, "active_customers")):
        found = {c: (r[c] - scale[c][0]) / scale[c][1] * weight[c] for c in CHURN.numeric}
        found |= {c: weight.get(f"{c}={r[c]}", 0.0) for c in CHURN.categorical}
        effects[r["customer_id"]] = weight["intercept"], found
    return effects


def test_probabilities_classes_and_top_risks(spark, by_hand):
    want = {i: 1 / (1 + math.exp(-start - sum(found.values()))) for i, (start, found) in by_hand.items()}
    got = {r["customer_id"]: (r["prob_0"], r["prob_1"]) for r in modelling.predict_proba(spark, DIR).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[i][1] - p) < 1e-4 and abs(got[i][0] - 1 + p) < 1e-4 for i, p in want.items())
    classes = {r["customer_id"]: r["prediction"] for r in modelling.predict_class(spark, DIR).collect()}
    assert all(classes[i] == (p > 0.5) for i, p in want.items() if abs(p - 0.5) > 1e-4)
    top = modelling.top_risk_customers(spark, DIR, k=10).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert [r["prob_1"] for r in top] == pytest.approx(sorted(want.values(), reverse=True)[:10], abs=1e-4)


def test_one_spelling(spark):
    texts = ["Europe", " EUROPE ", " asia\t", "", " 　", None, "antarctica", " Antarctica", "eu rope", "EUROPÉ"]
    df = spark.createDataFrame([(t,) for t in texts], "region string")
    cleaned = upkeep.one_spelling(df, {"region": upkeep.KNOWN_VALUES["region"]})
    want = ["europe", "europe", "asia", None, None, None, "antarctica", " Antarctica", "eu rope", "EUROPÉ"]
    assert [r["region"] for r in cleaned.collect()] == want
    assert upkeep.one_spelling(cleaned, {"region": upkeep.KNOWN_VALUES["region"]}).collect() == cleaned.collect()
    both = upkeep.harmonize_categories(spark, DIR)
    assert Counter(r["source"] for r in both.collect()) == {
        "training": len(rows_of(spark, "churn_rows")), "current": len(rows_of(spark, "active_customers"))}


def test_approximate_profiles(spark):
    rows = rows_of(spark, "churn_rows")
    ids = {r["customer_id"] for r in rows}
    estimate = profiling.approx_distinct_customers(spark, DIR).first()
    assert any(isinstance(v, int) and abs(v - len(ids)) <= 0.1 * len(ids) for v in estimate.asDict().values())
    known = {c: sorted(r[c] for r in rows if r["churn"] is not None and r[c] is not None and r[c] == r[c]) for c in CHURN.numeric}
    for r in profiling.approx_median_impute(spark, DIR).collect():
        values = known[r["column"]]
        near = [values[int(len(values) * q)] for q in (0.49, 0.51)]
        assert near[0] <= r["fill"] <= near[1]
