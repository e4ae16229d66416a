"""Jobs stay on the JVM: no Python UDF appears in their physical plans."""

import contextlib
import io
import os

import pytest

from churnlab.plans import ingest, preparation, profiling, requests, runs
from tests.conftest import data_root

JOBS = [
    profiling.numeric_profile, profiling.churn_rate_by_segment, profiling.validate_labelled,
    preparation.stratified_split, preparation.assemble_features, preparation.one_hot_encode,
    requests.json_records, requests.validate_features, requests.request_outcomes, requests.request_delays_by_client,
    ingest.csv_quarantine, ingest.csv_infer_schema, runs.run_log_scan, runs.compare_runs,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf(spark, job):
    df = job(spark, os.path.join(data_root(), "sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scan_reads_only_needed_columns(spark):
    df = profiling.class_distribution(spark, os.path.join(data_root(), "sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    assert "ReadSchema: struct<churn:bigint>" in out.getvalue() or "struct<churn:bigint>" in out.getvalue()
