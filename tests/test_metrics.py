"""Evaluation operators on small scored tables built here."""

import random

import pytest

from churnlab.operators import metrics


def scored(spark, rows):
    return spark.createDataFrame(rows, "churn bigint, prediction bigint, score double, region string")


def test_auc_counts_ties_half(spark):
    df = scored(spark, [(1, 1, 0.8, "a"), (1, 1, 0.5, "a"), (0, 0, 0.5, "a"), (0, 0, 0.1, "a")])
    r = metrics.roc_auc(df).first()
    assert (r["n_pos"], r["n_neg"], r["roc_auc"]) == (2, 2, 0.875)


def test_auc_is_null_with_one_class(spark):
    df = scored(spark, [(1, 1, 0.8, "a"), (1, 0, 0.3, "a")])
    assert metrics.roc_auc(df).first()["roc_auc"] is None


# Published confusion cells (tp, fp, fn, tn) with their accuracy and F1.
CELLS = [
    (2, 6, 79, 313, 0.7875, 0.0449),
    (44, 128, 37, 191, 0.5875, 0.3478),
    (9, 13, 72, 306, 0.7875, 0.1748),
    (28, 83, 53, 236, 0.6600, 0.2917),
    (3, 2, 78, 317, 0.8000, 0.0698),
]


@pytest.mark.parametrize("tp,fp,fn,tn,acc,f1", CELLS)
def test_accuracy_and_f1_of_published_cells(spark, tp, fp, fn, tn, acc, f1):
    rows = [(1, 1, 0.9, "a")] * tp + [(0, 1, 0.9, "a")] * fp + [(1, 0, 0.1, "a")] * fn + [(0, 0, 0.1, "a")] * tn
    df = scored(spark, rows)
    assert metrics.accuracy(df).first()["accuracy"] == pytest.approx(acc, abs=1e-4)
    assert metrics.f1(df).first()["f1"] == pytest.approx(f1, abs=1e-4)
    cm = {(r["churn"], r["prediction"]): r["n"] for r in metrics.confusion_matrix(df).collect()}
    assert cm == {(1, 1): tp, (0, 1): fp, (1, 0): fn, (0, 0): tn}


def test_f1_is_zero_without_positives(spark):
    df = scored(spark, [(0, 0, 0.1, "a"), (0, 0, 0.2, "a")])
    assert metrics.f1(df).first()["f1"] == 0.0


def brute_auc(rows):
    pos = [s for y, _, s, _ in rows if y == 1]
    neg = [s for y, _, s, _ in rows if y == 0]
    credit = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return credit / (len(pos) * len(neg))


def test_exact_auc_and_curve_match_brute_force_with_many_buckets(spark, monkeypatch):
    rng = random.Random(11)
    rows = [(int(rng.random() < 0.3), 0, round(rng.random(), 2), rng.choice(["a", None])) for _ in range(400)]
    df = scored(spark, rows)
    import churnlab.functions.ordered as ordered

    monkeypatch.setattr(ordered, "KEYS_PER_BUCKET", 9)
    got = metrics.roc_auc(df, rounded=False).first()["roc_auc"]
    assert got == pytest.approx(brute_auc(rows), abs=1e-12)
    by_region = {r["region"]: r["roc_auc"] for r in metrics.metrics_by_group(df, ["region"]).collect()}
    for g in ("a", None):
        sub = [r for r in rows if r[3] == g]
        assert by_region[g] == pytest.approx(round(brute_auc(sub) + 1e-12, 4), abs=1e-4)
    pos = sum(1 for r in rows if r[0] == 1)
    neg = len(rows) - pos
    curves = metrics.roc_curve(df, score="score").collect()
    for r in curves:
        t = r["threshold"]
        assert r["tpr"] == pytest.approx(sum(1 for y, _, s, _ in rows if y == 1 and s >= t) / pos)
        assert r["fpr"] == pytest.approx(sum(1 for y, _, s, _ in rows if y == 0 and s >= t) / neg)


def test_binned_auc_is_close_to_exact(spark):
    rng = random.Random(2)
    rows = [(int(rng.random() < 0.4), 0, rng.random(), "a") for _ in range(2000)]
    df = scored(spark, rows)
    approx = metrics.approx_roc_auc(df).first()
    assert approx["roc_auc"] == pytest.approx(brute_auc(rows), abs=0.005)
    assert approx["n_pos"] + approx["n_neg"] == 2000
