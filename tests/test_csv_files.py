"""Reading CSV export files into numbered lines, across file splits."""

import os
import tempfile

import pytest

from churnlab.sources import csv_files, csv_lines


def write_files(folder):
    header = "monthly_fee,usage_hours,support_requests,account_age_months,failed_payments,region,device_type,payment_method,autopay_enabled,churn"
    files = {
        "a.csv": ["﻿" + header + "\r"] + [f"{i}.5,2,{i % 5},4,0,asia,\"mobile\",card,1,{i % 2}\r" for i in range(3000)],
        "b.csv": [header] + [f"9.99,{i},1,2,0,\"eu,rope\",tablet,paypal,0,0" for i in range(500)] + ["", header],
    }
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
    return files


@pytest.mark.parametrize("split_bytes", [None, 4096])
def test_lines_are_numbered_per_file(spark, split_bytes):
    folder = tempfile.mkdtemp(prefix="exports-")
    files = write_files(folder)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    if split_bytes:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        got = {(os.path.basename(r["file_name"]), r["line_no"]): r["line"]
               for r in csv_files.read_lines(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {(name, i + 1): line.removeprefix("﻿") for name, lines in files.items() for i, line in enumerate(lines)}
    assert got == want


def test_files_feed_the_line_ingest(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    write_files(folder)
    classified = csv_lines.classify_lines(csv_files.read_lines(spark, folder))
    report = {os.path.basename(r["file_name"]): (r["n_lines"], r["n_skipped"], r["n_rows"], r["n_quarantined"])
              for r in csv_lines.file_report(classified).collect()}
    assert report == {"a.csv": (3001, 0, 3000, 0), "b.csv": (503, 2, 500, 0)}


def test_file_ingest_writes_rows_and_quarantine(spark):
    from churnlab.plans.ingest import ingest_csv_files

    folder = tempfile.mkdtemp(prefix="exports-")
    write_files(folder)
    out = tempfile.mkdtemp(prefix="ingest-")
    rows = ingest_csv_files(spark, folder, os.path.join(out, "run"))
    assert rows.count() == 3500
    assert spark.read.parquet(os.path.join(out, "run", "quarantine")).count() == 0
