"""Model fitting, evaluation, publishing and scoring on the smallest stored tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.operators import metrics, train
from churnlab.plans import modelling, preparation
from churnlab.spec import ChurnError
from tests.conftest import data_root


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def newton_logreg(x, y, c=1.0, w=None):
    """Minimise C * sum(w * logloss) + 0.5 * |beta|^2 with a free intercept."""
    n, p = x.shape
    w = np.ones(n) if w is None else w
    a = np.hstack([np.ones((n, 1)), x])
    theta = np.zeros(p + 1)
    reg = np.eye(p + 1)
    reg[0, 0] = 0.0
    for _ in range(100):
        prob = 1 / (1 + np.exp(-a @ theta))
        grad = c * a.T @ (w * (prob - y)) + reg @ theta
        hess = c * (a.T * (w * prob * (1 - prob))) @ a + reg
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return theta


def test_logreg_matches_newton_solve(spark, small):
    rows = preparation.assemble_features(spark, small).collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["churn"] for r in rows], dtype=float)
    want = newton_logreg(x, y)
    got = modelling.train_logreg(spark, small).orderBy("position").collect()
    assert got[0]["name"] == "intercept" and len(got) == x.shape[1] + 1
    for r, w in zip(got, want):
        assert abs(r["coefficient"] - w) <= max(1e-4, 1e-3 * abs(w))


def test_unknown_configurations_are_rejected_before_training():
    with pytest.raises(ChurnError) as e:
        train.parse_config("boosting", {})
    assert e.value.code == "validation_error"
    with pytest.raises(ChurnError) as e:
        train.parse_config("logreg", {"learning_rate": 0.1})
    assert e.value.code == "data_error"
    with pytest.raises(ChurnError) as e:
        train.parse_config("logreg", {"C": "abc"})
    assert e.value.code == "data_error"
    assert train.parse_config(None, None) == train.TrainConfig("logreg", {})


def test_metrics_of_several_models_in_one_pass(spark):
    rng = np.random.default_rng(5)
    rows = [(g, int(rng.random() < 0.3), round(float(rng.random()), 1)) for g in (1, 2) for _ in range(200)] + [(3, 0, 0.5), (3, 0, 0.7)]
    got = metrics.model_metrics(spark.createDataFrame(rows, "model int, churn long, prob_1 double"), group_cols=["model"], rounded=False)
    for r in got.collect():
        y, p = (np.array([row[i] for row in rows if row[0] == r["model"]]) for i in (1, 2))
        assert r["accuracy"] == pytest.approx(np.mean((p > 0.5) == y))
        tp = np.sum((p > 0.5) & (y == 1))
        assert r["f1"] == pytest.approx(2 * tp / (np.sum(p > 0.5) + np.sum(y)))
        better = np.sign(p[y == 1][:, None] - p[y == 0][None]) / 2 + 0.5
        assert r["roc_auc"] == (pytest.approx(better.mean()) if y.any() else None)


def test_balanced_weights_equalise_label_totals():
    w = train.class_weight_map({"class_weight": "balanced"}, {0: 80, 1: 20})
    assert w[0] * 80 == pytest.approx(w[1] * 20)


def test_held_out_ranking_covers_the_test_side(spark, small):
    ranked = modelling.held_out_risk_ranking(spark, small)
    sizes = preparation.split_sizes(spark, small)
    counts = {r["churn"]: r["count"] for r in ranked.groupBy("churn").count().collect()}
    assert counts == {c: sizes.test(c) for c in sizes.class_counts}
    rows = ranked.collect()
    assert min(r["rank"] for r in rows) == 1


def test_forest_is_repeatable_and_useful(spark, small):
    a = modelling.train_random_forest(spark, small, n_estimators=20, max_depth=8).first()
    b = modelling.train_random_forest(spark, small, n_estimators=20, max_depth=8).first()
    assert a == b
    assert a["roc_auc"] > 0.70


def test_scoring_needs_a_trained_model(spark):
    folder = os.path.join(data_root(), "sf0.001")
    workspace = modelling.new_workspace(spark, folder)  # the stored runs' models are not here
    with pytest.raises(ChurnError) as e:
        modelling.score_active_customers(spark, folder, workspace.log_path)
    assert e.value.code == "model_not_trained"
    modelling.train_churn_model(spark, folder, workspace=workspace)
    valid, _ = modelling.valid_active(spark, folder)
    assert modelling.score_active_customers(spark, folder, workspace.log_path).count() == valid.count()


def test_training_follows_a_grown_table(spark, tmp_path):
    source = os.path.join(data_root(), "sf0.001")
    rows = spark.read.parquet(os.path.join(source, "churn_rows.parquet"))
    spark.read.parquet(os.path.join(source, "training_runs.parquet")).write.parquet(str(tmp_path / "training_runs.parquet"))
    table = str(tmp_path / "churn_rows.parquet")
    rows.write.parquet(table)
    before = modelling.train_churn_model(spark, str(tmp_path), test_size=0.25, seed=3).first()
    rows.withColumn("record_id", F.col("record_id") + 10**9).write.mode("append").parquet(table)
    after = modelling.train_churn_model(spark, str(tmp_path), test_size=0.25, seed=3).first()
    total = rows.where("churn is not null").count()
    assert before["n_train_rows"] + before["n_test_rows"] == total
    assert after["n_test_rows"] == -(-2 * total // 4) and after["n_train_rows"] == 2 * total - after["n_test_rows"]


@pytest.mark.parametrize("depth, expected", [(30, 30), (None, 30), (31, None)])
def test_depth_beyond_the_largest_is_an_error(spark, depth, expected):
    config = train.TrainConfig("random_forest", {"max_depth": depth})
    if expected:
        assert train.build_classifier(config, {0: 5, 1: 5}, False).getMaxDepth() == expected
    else:
        with pytest.raises(ChurnError, match="max_depth"):
            train.build_classifier(config, {0: 5, 1: 5}, False)


def test_shallow_forests_hold_no_node_for_each_row_and_tree(spark):
    def keeps_nodes(**overrides):
        return train.build_classifier(train.parse_config("random_forest", overrides), {0: 8, 1: 2}, False).getCacheNodeIds()

    assert not keeps_nodes(n_estimators=300, max_depth=5)
    assert keeps_nodes() and keeps_nodes(max_depth=20)
