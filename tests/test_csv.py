"""CSV line ingest against a plain-Python statement of the rules."""

import math
import os

import duckdb
import pytest

from churnlab.sources import csv_lines as C
from tests import csv_rules as R
from tests.conftest import data_root

HEADER = "monthly_fee,usage_hours,support_requests,account_age_months,failed_payments,region,device_type,payment_method,autopay_enabled,churn"
# Made-up export lines with the faults the ingest must handle.
LINES = {
    "a.csv": ["﻿" + HEADER + "\r", "9.99,20.5,3,8,0,africa,\"desktop\",card,1,1\r", "\r",
              "29.99,NA,2,20,1,nan,mobile,card,1,0\r", HEADER + "\r", " 1 ,2, 007 ,3.0,0,\"a,b\",x,y,1,0\r",
              "1,2,3,4,5,asia,x,y,1\r", "1,2,3,4,5,asia,x,y,1,0,9\r", "1,2,3.5,4,5,asia,x,y,1,0\r",
              "abc,2,3,4,5,asia,x,y,1,one\r", "1e3,.5,#N/A,None,,  ,x,y,1,0\r"],
    "b.csv": ["churn,autopay_enabled,payment_method,device_type,region,failed_payments,account_age_months,"
              "support_requests,usage_hours,monthly_fee", "1,0,card,mobile,asia,0,5,1,2.5,9.99", "",
              "x,0,card,mobile,asia,0,5,1,bad,9.99"],
    "c.csv": ["customer_id," + HEADER, "77,9.99,20.5,3,8,0,africa,desktop,card,1,1",
              "77,9.99,20.5,3,8,0,africa,desktop,card,1,1"],
}


def lines_frame(spark, files):
    rows = [(f, i + 1, l) for f, ls in files.items() for i, l in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def same(a, b):
    return all(x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y)) for x, y in zip(a, b))


def check(spark, lines_df, file_lines):
    rows, quarantine, report = R.classify(file_lines)
    classified = C.classify_lines(lines_df)
    got_rows = {(r[0], r[1]): tuple(r[2:]) for r in C.typed_rows(classified).collect()}
    assert set(got_rows) == set(rows)
    assert all(same(got_rows[k], rows[k]) for k in rows)
    got_q = {(r[0], r[1]): (r[2], r[3], r[4]) for r in C.quarantine(classified).collect()}
    assert got_q == quarantine
    got_report = {r[0]: tuple(r[1:]) for r in C.file_report(classified).collect()}
    assert got_report == report


def test_hand_made_lines(spark):
    files = {f: [(i + 1, l) for i, l in enumerate(ls)] for f, ls in LINES.items()}
    check(spark, lines_frame(spark, LINES), files)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_lines(spark, folder):
    d = os.path.join(data_root(), folder)
    files = {}
    for f, n, l in duckdb.connect().execute(f"SELECT file_name, line_no, line FROM '{d}/churn_csv.parquet'").fetchall():
        files.setdefault(f, []).append((n, l))
    check(spark, spark.read.parquet(f"{d}/churn_csv.parquet"), files)


def test_inferred_types(spark):
    out = {r["column"]: (r["inferred_type"], r["n_non_null"], r["n_non_numeric"])
           for r in C.infer_schema(lines_frame(spark, LINES)).collect()}
    assert out["customer_id"] == ("bigint", 2, 0)
    assert out["usage_hours"][0] == "string"  # 'bad' in b.csv
    assert out["monthly_fee"][0] == "string"  # 'abc'
    assert out["region"][0] == "string"


def test_quotes_split_like_a_plain_reader(spark):
    from churnlab.sources.csv_lines import split_fields
    from tests.csv_rules import fields

    # Made-up lines with stray quotes, and one with very many quoted fields.
    lines = ['1.5,asia,0"', '"a,b",c', '"a""b",', '"', 'x"y,z"w,"', '""', ",".join(['"a,b"'] * 20_000)]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r.f for r in df.select(split_fields(df["line"]).alias("f")).collect()] == [fields(x) for x in lines]


def test_file_without_header_goes_to_quarantine(spark):
    # Made-up export whose first line is missing.
    lines = lines_frame(spark, LINES).where("not (file_name = 'c.csv' and line_no = 1)")
    lines = lines.union(spark.createDataFrame([("c.csv", 4, " ")], lines.schema))
    classified = C.classify_lines(lines)
    bad = C.quarantine(classified).where("file_name = 'c.csv'").orderBy("line_no").collect()
    assert [(r.line_no, r.reason, r.field) for r in bad] == [(2, "no_header", None), (3, "no_header", None)]
    report = C.file_report(classified).where("file_name = 'c.csv'").first()
    assert tuple(report) == ("c.csv", None, 3, 1, 0, 2)


def test_lines_and_headers_are_counted_in_one_pass(spark):
    def jobs(name, work):
        spark.sparkContext.setJobGroup(name, name)
        try:
            work()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    lines = lines_frame(spark, LINES)
    assert jobs("classify export lines", lambda: C.classify_lines(lines)) == jobs("count export lines", lines.count)


def test_each_number_is_read_once(spark):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = C.classify_lines(lines_frame(spark, LINES))._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.count("RLIKE") == sum(C.column_kind(c) != "string" for c in C.target_columns())


def test_missing_lines_and_repeated_headers(spark):
    # Made-up export: a null line, a header that comes twice and a null file name.
    header = "churn,monthly_fee,region"
    rows = [("a.csv", 1, header), ("a.csv", 1, header), ("a.csv", 2, None), ("a.csv", 3, "1,2.5,asia"),
            ("a.csv", 4, "x,y,asia"), ("a.csv", None, "0,1,"), (None, 1, header), (None, 2, "1,1,asia")]
    classified = C.classify_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    typed = C.typed_rows(classified).select("file_name", "line_no", "churn", "monthly_fee", "region").collect()
    assert sorted(map(tuple, typed), key=str) == sorted(
        2 * [("a.csv", 2, None, None, None), ("a.csv", 3, 1, 2.5, "asia"), ("a.csv", None, 0, 1.0, None)], key=str)
    assert sorted(map(tuple, C.quarantine(classified).collect()), key=str) == sorted(
        2 * [("a.csv", 4, "bad_value", "churn", "x,y,asia")] + [(None, 2, "no_header", None, "1,1,asia")], key=str)
