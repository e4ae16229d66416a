"""Jobs over scoring requests as received: de-duplication, delays, payload
records, field validation and per-request outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.columns import computed_once, failing_fields, spread
from churnlab.functions.ordered import exact_quantile_values, join_on
from churnlab.sources.payloads import accept_repeated_keys
from churnlab.sources import payloads
from churnlab.sources.tables import ACTIVE_CUSTOMERS, SCORE_REQUESTS, read_table
from churnlab.spec import CHURN


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id.  A redelivery repeats the whole row, so keeping
    any copy is exact; the shuffle is hashed on request_id alone."""
    return requests.dropDuplicates(["request_id"])


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    accept_repeated_keys(spark)
    raw = read_table(spark, data_dir, SCORE_REQUESTS)
    return spread(dedupe_requests(raw), source=raw)


def dedupe_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests with redelivered copies removed."""
    return distinct_requests(spark, data_dir).select("request_id", "received_at", "sent_at", "client", "payload")


DEDUPE_SCORE_REQUESTS_SQL = "SELECT DISTINCT request_id, received_at, sent_at, client, payload FROM score_requests"


def delays_by_client(requests: DataFrame) -> DataFrame:
    """Per client: requests, requests without a send time, exact median and
    largest delay (seconds), and requests delayed more than an hour."""
    delay = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / 1e6
    d = requests.select("client", delay.alias("delay"))
    stats = d.groupBy("client").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("delay").isNull()).alias("n_without_sent"),
        F.max("delay").alias("max_delay_s"),
        F.count_if(F.col("delay") > 3600).alias("n_over_1h"),
    )
    medians = exact_quantile_values(d.where(F.col("delay").isNotNull()), "client", "delay", 0.5).select(
        "client", F.col("value").alias("median_delay_s")
    )
    return join_on(stats, medians, ["client"], "left").select(
        "client", "n_requests", "n_without_sent", "median_delay_s", "max_delay_s", "n_over_1h"
    )


def request_delays_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send-to-arrival delays per client, to size stream lateness allowances."""
    return delays_by_client(distinct_requests(spark, data_dir))


REQUEST_DELAYS_BY_CLIENT_SQL = """
WITH r AS (SELECT DISTINCT * FROM score_requests),
d AS (SELECT client, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay FROM r)
SELECT client, count(*) AS n_requests, count(*) FILTER (WHERE delay IS NULL) AS n_without_sent,
       median(delay) AS median_delay_s, max(delay) AS max_delay_s,
       count(*) FILTER (WHERE delay > 3600) AS n_over_1h
FROM d GROUP BY client
"""


def records_of(requests: DataFrame) -> DataFrame:
    """One row per payload record of distinct requests."""
    return payloads.explode_records(requests)


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of each scoring payload, keeping its position."""
    recs = records_of(distinct_requests(spark, data_dir))
    return recs.select(
        "request_id", "position", "received_at", "client",
        payloads.record_customer_id(F.col("record")).alias("customer_id"),
        F.size("record").cast("int").alias("field_count"),
    )


def checked_records(requests: DataFrame) -> DataFrame:
    """Records with ``checked`` = struct(values, errors)."""
    return computed_once(payloads.with_checked(records_of(requests)))


def valid_features(requests: DataFrame) -> DataFrame:
    """Valid records with their nine coerced features."""
    return (
        checked_records(requests)
        .where(F.size("checked.errors") == 0)
        .select("request_id", "position", *[F.col(f"checked.values.{c}").alias(c) for c in CHURN.table_order])
    )


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid scoring record with its features coerced to their types."""
    return valid_features(distinct_requests(spark, data_dir))


def field_errors(requests: DataFrame) -> DataFrame:
    """One row per failing field of every record, with its error code."""
    return checked_records(requests).select(
        "request_id", "position", F.inline("checked.errors")
    )


def validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failing field of every scoring record, with an error code."""
    return field_errors(distinct_requests(spark, data_dir))


def outcomes(requests: DataFrame) -> DataFrame:
    """Per request: status, record count and invalid-element count."""
    return payloads.with_outcome(requests).select(
        "request_id", "client", "received_at", "status", "n_records", "n_invalid"
    )


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted or refused, per distinct scoring request, with record counts."""
    return outcomes(distinct_requests(spark, data_dir))


def rejected_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers that cannot be scored: a feature is null or NaN."""
    active = read_table(spark, data_dir, ACTIVE_CUSTOMERS)
    checked = active.select("customer_id", failing_fields(CHURN.table_order, CHURN.doubles).alias("bad_fields"))
    return checked.where(F.size("bad_fields") > 0)


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in CHURN.doubles else f"{c} IS NULL"


REJECTED_ACTIVE_CUSTOMERS_SQL = (
    "SELECT customer_id, bad_fields FROM (SELECT customer_id, CAST(list_filter(["
    + ", ".join(f"CASE WHEN {_missing(c)} THEN '{c}' END" for c in CHURN.table_order)
    + "], lambda x: x IS NOT NULL) AS VARCHAR[]) AS bad_fields FROM active_customers) WHERE len(bad_fields) > 0"
)
