"""Each job with an expected-result SQL statement returns the same rows as DuckDB
running that statement over the same tables."""

import pytest

from churnlab.plans import preparation, profiling, requests, runs
from tests.oracle import assert_same

CASES = [
    (profiling, "dataset_info"), (profiling, "class_distribution"), (profiling, "null_report"),
    (profiling, "category_counts"), (profiling, "numeric_profile"), (profiling, "churn_rate_by_segment"),
    (profiling, "feature_schema"), (profiling, "dataset_preview"), (profiling, "validate_labelled"),
    (profiling, "impute_median"), (profiling, "impute_mode"), (profiling, "impute_table"),
    (preparation, "split_info"), (preparation, "stratified_split"), (preparation, "class_weights"),
    (preparation, "standard_scale"), (preparation, "one_hot_encode"), (preparation, "assemble_features"),
    (preparation, "unseen_categories"), (preparation, "prepare_train_test_tables"),
    (runs, "model_status"), (runs, "run_history"), (runs, "compare_runs"), (runs, "best_run_per_model_type"),
    (requests, "dedupe_score_requests"), (requests, "request_delays_by_client"),
    (requests, "rejected_active_customers"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_expected_sql(spark, module, name, folder):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(getattr(module, name)(spark, data_dir), data_dir, sql)
