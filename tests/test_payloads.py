"""Scoring payload parsing and validation against a plain-Python statement of
the rules, on hand-made payloads and on the stored requests table."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from churnlab.plans import requests as Q
from tests import payload_rules as R
from tests.conftest import data_root

GOOD = ('"monthly_fee": 14.25, "usage_hours": 41, "support_requests": 0, "account_age_months": 17, '
        '"failed_payments": 0, "region": "asia", "device_type": "tablet", "payment_method": "paypal", '
        '"autopay_enabled": 1')

# Made-up payloads exercising every coercion rule and fault.
PAYLOADS = [
    "{" + GOOD + "}",
    "{" + GOOD + ', "customer_id": 42, "note": "x"}',
    "[{" + GOOD + "}, {" + GOOD.replace('"support_requests": 0', '"support_requests": "3"') + "}]",
    "{" + GOOD.replace('"support_requests": 0', '"support_requests": 3.5') + "}",
    "{" + GOOD.replace('"support_requests": 0', '"support_requests": "3.0"') + "}",
    "{" + GOOD.replace('"support_requests": 0', '"support_requests": 3.0') + "}",
    "{" + GOOD.replace('"support_requests": 0', '"support_requests": true') + "}",
    "{" + GOOD.replace('"support_requests": 0', '"support_requests": null') + "}",
    "{" + GOOD.replace('"monthly_fee": 14.25', '"monthly_fee": "abc"') + "}",
    "{" + GOOD.replace('"monthly_fee": 14.25', '"monthly_fee": "1d"') + "}",
    "{" + GOOD.replace('"monthly_fee": 14.25', '"monthly_fee": "nan"') + "}",
    "{" + GOOD.replace('"monthly_fee": 14.25', '"monthly_fee": "12.5"') + "}",
    "{" + GOOD.replace('"monthly_fee": 14.25', '"monthly_fee": false') + "}",
    "{" + GOOD.replace('"region": "asia"', '"region": 5') + "}",
    "{" + GOOD.replace('"region": "asia"', '"region": ""') + "}",
    "{" + GOOD.replace('"region": "asia", ', '') + "}",
    "{" + GOOD.replace('"customer_id"', '"x"') + ', "customer_id": "7"}',
    "[]",
    "[1, {" + GOOD + "}]",
    '{"monthly_fee": 14.25',
    "5",
    None,
    "not json",
]


@pytest.fixture(scope="module")
def hand_made(spark):
    rows = [(i, p) for i, p in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "request_id long, payload string").select(
        "request_id", F.lit(None).cast("timestamp").alias("received_at"), F.lit("web").alias("client"), "payload")


def expected(rows):
    valid, errors, outcomes = {}, set(), {}
    for rid, p in rows:
        outcomes[rid] = R.outcome(p)
        for pos, e in enumerate(R.elements(R.parse(p)) or []):
            if not isinstance(e, dict):
                continue
            vals, errs = R.check(e)
            if not errs:
                valid[(rid, pos)] = tuple(vals[c] for c in R.TABLE_ORDER)
            errors |= {(rid, pos, f, code) for f, code in errs}
    return valid, errors, outcomes


def compare(requests, rows):
    valid, errors, outcomes = expected(rows)
    got_valid = {(r[0], r[1]): tuple(r[2:]) for r in Q.valid_features(requests).collect()}
    got_errors = {tuple(r) for r in Q.field_errors(requests).collect()}
    got_out = {r["request_id"]: (r["status"], r["n_records"], r["n_invalid"]) for r in Q.outcomes(requests).collect()}
    assert got_valid == valid
    assert got_errors == errors
    assert got_out == outcomes


def test_hand_made_payloads(hand_made):
    compare(hand_made, [(i, p) for i, p in enumerate(PAYLOADS)])


def test_stored_requests(spark):
    d = os.path.join(data_root(), "sf0.01")
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT request_id, payload FROM '{d}/score_requests.parquet'").fetchall()
    compare(Q.distinct_requests(spark, d), rows)
