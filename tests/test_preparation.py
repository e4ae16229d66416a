"""Gap filling, split sizes and membership, scaling and encoding on built rows."""

import pytest
from pyspark.sql import functions as F

from churnlab.operators import features, impute, split
from churnlab.spec import ChurnError, FeatureSpec

ONE = FeatureSpec(id_col="id", numeric=("x",), doubles=("x",), categorical=("c",), label="y",
                  table_order=("x", "c"))


def test_median_and_mode_fills(spark):
    df = spark.createDataFrame(
        [(1, 1.0, "b", 0), (2, 2.0, "a", 1), (3, 3.0, "b", 0), (4, 4.0, "a", 1), (5, None, None, 0),
         (6, float("nan"), None, 1)],
        "id long, x double, c string, y long")
    fills = impute.compute_fills(df, ONE)
    assert fills.medians["x"] == 2.5 and fills.median_missing["x"] == 2
    assert fills.modes["c"] == "a" and fills.mode_counts["c"] == 2 and fills.mode_missing["c"] == 2
    filled = {r["id"]: (r["x"], r["c"]) for r in impute.fill_gaps(df, fills, ONE).collect()}
    assert filled[5] == (2.5, "a") and filled[6] == (2.5, "a") and filled[1] == (1.0, "b")


def test_all_missing_column_is_an_error(spark):
    df = spark.createDataFrame([(1, None, "a", 0)], "id long, x double, c string, y long")
    with pytest.raises(ChurnError) as e:
        impute.compute_fills(df, ONE)
    assert e.value.code == "data_error"


def test_published_split_sizes():
    s = split.split_sizes({0: 1597, 1: 403}, 0.2)
    assert (s.train[0], s.train[1], s.test(0), s.test(1)) == (1278, 322, 319, 81)
    s = split.split_sizes({0: 160, 1: 40}, 0.2)
    assert (s.n_train, s.n_test) == (160, 40)


def test_leftover_rows_go_to_largest_remainders():
    s = split.split_sizes({0: 5, 1: 5, 2: 1}, 0.5)  # n_train 5: floors 2, 2, 0; leftover 1
    assert sum(s.train.values()) == 5
    assert s.train == {0: 2, 1: 2, 2: 1}


def test_split_membership_is_exact_and_independent_of_partitioning(spark):
    rows = [(i, int(i % 5 == 0)) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "record_id long, churn long")
    spec = FeatureSpec("record_id", (), (), (), "churn", ())
    sizes = split.split_sizes(split.class_counts(df, spec), 0.2)
    a = {r["record_id"]: r["split"] for r in split.assign_split(df, sizes, 42, spec).collect()}
    b = {r["record_id"]: r["split"] for r in split.assign_split(df.repartition(7).orderBy(F.rand(1)), sizes, 42, spec).collect()}
    assert a == b and len(a) == 2000
    for c in (0, 1):
        n_train = sum(1 for rid, s in a.items() if s == "train" and rows[rid - 1][1] == c)
        assert n_train == sizes.train[c]
    import hashlib

    for c in (0, 1):
        ids = sorted((hashlib.md5(f"42:{i}".encode()).hexdigest(), i) for i, y in rows if y == c)
        want = {i for _, i in ids[: sizes.train[c]]}
        assert want == {i for i, s in a.items() if s == "train" and rows[i - 1][1] == c}


def test_a_single_row_label_cannot_be_stratified():
    with pytest.raises(ChurnError):
        split.check_stratifiable(split.split_sizes({0: 10, 1: 1}, 0.2))


def test_population_scaling_and_exact_encoding(spark):
    train = spark.createDataFrame([(1, 1.0, "a", 0), (2, 2.0, "b", 1), (3, 3.0, "", 0), (4, 4.0, "a", 1)],
                                  "id long, x double, c string, y long")
    stats = features.fit_feature_stats(train, ONE)
    assert stats.means["x"] == 2.5 and stats.stds["x"] == pytest.approx(1.118034, abs=1e-6)
    assert stats.categories["c"] == ["", "a", "b"]
    score = spark.createDataFrame([(10, 2.5, "a"), (11, 2.5, "b"), (12, 2.5, "z"), (13, 2.5, None), (14, 2.5, "")],
                                  "id long, x double, c string")
    vecs = {r["id"]: r["features"] for r in features.assemble_features(score, stats, ONE, keep=("id",)).collect()}
    assert vecs[10] == [0.0, 0.0, 1.0, 0.0]
    assert vecs[11] == [0.0, 0.0, 0.0, 1.0]
    assert vecs[12] == [0.0, 0.0, 0.0, 0.0]
    assert vecs[13] == [0.0, 0.0, 0.0, 0.0]
    assert vecs[14] == [0.0, 1.0, 0.0, 0.0]
    idx = {r["id"]: r["index"] for r in features.one_hot_indexes(score, stats, "id", ONE).collect()}
    assert idx == {10: 1, 11: 2, 12: None, 13: None, 14: 0}


def test_constant_column_is_divided_by_one(spark):
    df = spark.createDataFrame([(1, 3.0, "a", 0), (2, 3.0, "a", 1)], "id long, x double, c string, y long")
    assert features.fit_feature_stats(df, ONE).stds["x"] == 1.0


def test_constant_column_scales_to_zero(spark):
    # The mean of 29 times 9.99 is off by a rounding error, which must not become a deviation.
    df = spark.createDataFrame([(i, 9.99, "a", 0) for i in range(29)], "id long, x double, c string, y long")
    assert features.fit_feature_stats(df, ONE).stds["x"] == 1.0


def test_align_features_keeps_model_order(spark):
    from churnlab.spec import CHURN

    cols = ["extra", "churn", "customer_id"] + list(reversed(CHURN.table_order))
    df = spark.createDataFrame([tuple(range(len(cols)))], ", ".join(f"{c} long" for c in cols))
    assert features.align_features(df, "customer_id").columns == ["customer_id", *CHURN.features]
    assert features.align_features(df, "customer_id", with_label=True).columns[-1] == "churn"


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=200, deadline=None)
@given(counts=st.dictionaries(st.integers(0, 5), st.integers(1, 5000), min_size=1, max_size=4),
       test_size=st.floats(0.05, 0.95))
def test_split_sizes_are_exact_and_proportional(counts, test_size):
    import math

    s = split.split_sizes(counts, test_size)
    n = sum(counts.values())
    assert s.n_test == math.ceil(test_size * n) and s.n_train == n - s.n_test
    for c, k in counts.items():
        assert 0 <= s.train[c] <= k
        assert abs(s.train[c] - k * s.n_train / n) < 1


def test_split_needs_no_join_and_divides_repeated_ids_exactly(spark):
    rows = [(i // 4, int(i % 4 == 0)) for i in range(400)] + [(7, None)]
    df = spark.createDataFrame(rows, "record_id long, churn long")
    spec = FeatureSpec("record_id", (), (), (), "churn", ())
    sizes = split.split_sizes(split.class_counts(df, spec), 0.25)
    out = split.assign_split(df, sizes, 42, spec)
    assert "Join" not in out._jdf.queryExecution().optimizedPlan().toString()
    got = {(r["churn"], r["split"]): r["count"] for r in out.groupBy("churn", "split").count().collect()}
    assert got == {(c, side): n for c in (0, 1) for side, n in (("train", sizes.train[c]), ("test", sizes.test(c)))}
