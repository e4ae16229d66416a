"""Ingest of raw CSV export lines into the typed labelled table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnlab.sources import csv_lines
from churnlab.sources.tables import CHURN_CSV, new_work_path, read_table


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.classify_lines(read_table(spark, data_dir, CHURN_CSV))


def ingest_training_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed labelled rows and the quarantined lines; return the rows."""
    out = out_dir or new_work_path(spark, "ingest")
    lines = classified(spark, data_dir).persist()
    try:
        csv_lines.typed_rows(lines).write.mode("errorifexists").parquet(os.path.join(out, "rows"))
        csv_lines.quarantine(lines).write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    finally:
        lines.unpersist()
    return spark.read.parquet(os.path.join(out, "rows"))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines the typed ingest could not read, with the reason."""
    return csv_lines.quarantine(classified(spark, data_dir))


def csv_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: header, lines read, skipped, typed and quarantined."""
    return csv_lines.file_report(classified(spark, data_dir))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type of each CSV column, with counts of non-numeric values."""
    return csv_lines.infer_schema(read_table(spark, data_dir, CHURN_CSV))


def ingest_csv_files(spark: SparkSession, files_path: str, out_dir: str) -> DataFrame:
    """``ingest_training_csv`` for export files on storage: the files are read
    as numbered lines, then typed and quarantined the same way."""
    from churnlab.sources.csv_files import read_lines

    lines = csv_lines.classify_lines(read_lines(spark, files_path)).persist()
    try:
        csv_lines.typed_rows(lines).write.mode("errorifexists").parquet(os.path.join(out_dir, "rows"))
        csv_lines.quarantine(lines).write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine"))
    finally:
        lines.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "rows"))
