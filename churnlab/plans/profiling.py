"""Profiling and gap-filling jobs over the labelled training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import impute, profile
from churnlab.plans.sqlparts import (
    CATEGORICAL, IMPUTED, LABELLED, NUMERIC, categorical_long_sql, failing_list_sql,
    missing_sql, numeric_long_sql, round4_sql,
)
from churnlab.sources.tables import CHURN_ROWS, read_table
from churnlab.spec import CHURN

CHURN_COLUMNS = (
    "record_id", "customer_id", "monthly_fee", "usage_hours", "support_requests",
    "account_age_months", "failed_payments", "region", "device_type", "payment_method",
    "autopay_enabled", "churn",
)


def churn_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHURN_ROWS)


# --- table summaries -------------------------------------------------------

def dataset_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and names, with one row per label value."""
    return profile.dataset_info(churn_rows(spark, data_dir))


DATASET_INFO_SQL = f"""
SELECT (SELECT count(*) FROM churn_rows) AS n_rows,
       CAST({len(CHURN_COLUMNS)} AS INTEGER) AS n_columns,
       CAST([{", ".join(f"'{c}'" for c in CHURN_COLUMNS)}] AS VARCHAR[]) AS column_names,
       churn, count(*) AS n
FROM churn_rows WHERE churn IS NOT NULL GROUP BY churn ORDER BY churn
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label value."""
    return profile.class_distribution(churn_rows(spark, data_dir))


CLASS_DISTRIBUTION_SQL = """
SELECT churn, count(*) AS n FROM churn_rows WHERE churn IS NOT NULL GROUP BY churn ORDER BY churn
"""


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null, or NaN in doubles) per column."""
    return profile.null_report(churn_rows(spark, data_dir))


NULL_REPORT_SQL = "WITH t AS (SELECT count(*) AS _rows, " + ", ".join(
    f"count(*) FILTER (WHERE {missing_sql(c)}) AS {c}" for c in CHURN_COLUMNS
) + " FROM churn_rows) " + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS n_missing, {round4_sql(f'{c} / _rows')} AS share FROM t"
    for c in CHURN_COLUMNS
)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored value of each categorical, null included."""
    return profile.category_counts(churn_rows(spark, data_dir))


CATEGORY_COUNTS_SQL = f"""
WITH t AS (SELECT count(*) AS _rows FROM churn_rows),
l AS ({categorical_long_sql("churn_rows")})
SELECT feature, value, count(*) AS n, {round4_sql("count(*) / any_value(_rows)")} AS share
FROM l, t GROUP BY feature, value
"""


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, gaps, range, mean, deviation and exact median per numeric feature."""
    return profile.numeric_profile(churn_rows(spark, data_dir))


NUMERIC_PROFILE_SQL = f"""
WITH l AS ({numeric_long_sql("churn_rows")})
SELECT "column", count(value) AS n_present, count(*) - count(value) AS n_missing,
       min(value) AS min, max(value) AS max, avg(value) AS mean,
       stddev_pop(value) AS stddev_pop, median(value) AS median
FROM l GROUP BY "column"
"""


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per (region, device type, payment method) as stored."""
    return profile.churn_rate_by_segment(churn_rows(spark, data_dir))


CHURN_RATE_BY_SEGMENT_SQL = f"""
SELECT region, device_type, payment_method, count(*) AS n,
       count(*) FILTER (WHERE churn = 1) AS n_churned,
       {round4_sql("count(*) FILTER (WHERE churn = 1) / count(*)")} AS churn_rate
FROM churn_rows WHERE churn IS NOT NULL
GROUP BY region, device_type, payment_method
"""


def feature_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features in model order with type, role and stored category values."""
    return profile.feature_schema(churn_rows(spark, data_dir))


_TYPES = {"double": "float", "integer": "int", "string": "str"}
FEATURE_SCHEMA_SQL = "WITH c AS (SELECT " + ", ".join(
    f"array_agg(DISTINCT {c} ORDER BY {c}) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in CATEGORICAL
) + " FROM churn_rows) " + " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{n}' AS name, '{_TYPES[CHURN.kind(n)]}' AS type, "
    f"'{'numeric' if n in NUMERIC else 'categorical'}' AS role, "
    f"{('c.' + n) if n in CATEGORICAL else 'CAST(NULL AS VARCHAR[])'} AS categories, 'churn' AS target FROM c"
    for i, n in enumerate(CHURN.features)
)


def dataset_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First n records by id, as stored, with their validation errors."""
    return profile.dataset_preview(churn_rows(spark, data_dir), n)


LABELLED_FIELDS = CHURN.table_order + (CHURN.label,)

DATASET_PREVIEW_SQL = f"""
SELECT *, {failing_list_sql(LABELLED_FIELDS)} AS errors
FROM churn_rows ORDER BY record_id LIMIT 5
"""


def validate_labelled(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every record with whether it is a complete labelled record and which
    fields fail.  Complete and rejected records are also written to separate
    outputs under ``out_dir`` (a new folder under the shared folder by default)."""
    from churnlab.sources.tables import new_work_path

    write_validated_labelled(spark, data_dir, out_dir or new_work_path(spark, "validated"))
    return profile.validate_labelled(churn_rows(spark, data_dir))


VALIDATE_LABELLED_SQL = f"""
SELECT record_id, len(bad_fields) = 0 AS valid, bad_fields
FROM (SELECT record_id, {failing_list_sql(LABELLED_FIELDS)} AS bad_fields FROM churn_rows)
"""


def write_validated_labelled(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[str, str]:
    """Write complete labelled records and rejected ones (with their failing
    fields) to separate Parquet outputs under ``out_dir``."""
    valid, rejected = profile.split_valid_labelled(churn_rows(spark, data_dir))
    valid_path, rejected_path = f"{out_dir}/valid", f"{out_dir}/rejected"
    valid.write.mode("errorifexists").parquet(valid_path)
    rejected.write.mode("errorifexists").parquet(rejected_path)
    return valid_path, rejected_path


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quantiles 1%, 25%, 50%, 75%, 99% of each numeric feature."""
    return profile.approx_numeric_quantiles(churn_rows(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct customers with the exact row count."""
    return profile.approx_distinct_customers(churn_rows(spark, data_dir))


# --- gap filling -------------------------------------------------------------

def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.labelled_rows(churn_rows(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median fill value and gap count per numeric feature."""
    medians, missing = impute.median_fills(_labelled(spark, data_dir))
    rows = [(c, float(medians[c]), int(missing[c])) for c in NUMERIC]
    return spark.createDataFrame(rows, "column string, fill double, n_missing bigint")


IMPUTE_MEDIAN_SQL = f"""
WITH l AS ({numeric_long_sql(LABELLED)})
SELECT "column", median(value) AS fill, count(*) - count(value) AS n_missing FROM l GROUP BY "column"
"""


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent stored value, its count and the gap count per categorical."""
    modes, counts, missing = impute.mode_fills(_labelled(spark, data_dir))
    rows = [(c, modes[c], int(counts[c]), int(missing[c])) for c in CATEGORICAL]
    return spark.createDataFrame(rows, "column string, fill string, n bigint, n_missing bigint")


IMPUTE_MODE_SQL = f"""
WITH l AS ({categorical_long_sql(LABELLED, '"column"')}),
c AS (SELECT "column", value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY "column", value),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS rn FROM c),
m AS (SELECT "column", count(*) FILTER (WHERE value IS NULL) AS n_missing FROM l GROUP BY "column")
SELECT r."column", r.value AS fill, r.n, m.n_missing FROM r JOIN m ON r."column" = m."column" WHERE rn = 1
"""


def imputed_table(spark: SparkSession, data_dir: str):
    """(gap-free labelled table, fills) with fills computed over all labelled rows."""
    labelled = _labelled(spark, data_dir)
    fills = impute.compute_fills(labelled)
    return impute.fill_gaps(labelled, fills), fills


def impute_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap-free training table: medians and modes over the whole labelled
    table, before any split."""
    filled, _ = imputed_table(spark, data_dir)
    return filled.select("record_id", "customer_id", *NUMERIC, *CATEGORICAL, "churn")


IMPUTE_TABLE_SQL = f"SELECT * FROM {IMPUTED}"


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median fill values for very large tables."""
    return impute.approx_median_fills(_labelled(spark, data_dir))
