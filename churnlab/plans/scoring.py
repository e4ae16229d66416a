"""Jobs around scored customers: model input and score drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.columns import failing_fields, round4
from churnlab.sources.tables import ACTIVE_CUSTOMERS, read_table
from churnlab.spec import CHURN, VALIDATION_ERROR, ChurnError, FeatureSpec

CUSTOMER_SCORES = "customer_scores"
BINS = 10


def aligned(customers: DataFrame, strict: bool = False, spec: FeatureSpec = CHURN) -> DataFrame:
    """customer_id and the features in training order, for complete rows only.

    A missing feature column is an error.  With ``strict`` so is any incomplete
    row, as the service refuses a whole request for one bad record.
    """
    names = [*spec.numeric, *spec.categorical]
    missing = [n for n in names if n not in customers.columns]
    if missing:
        raise ChurnError(VALIDATION_ERROR, f"missing columns: {', '.join(missing)}")
    checked = customers.select("customer_id", *names, failing_fields(names, spec.doubles).alias("_bad"))
    if strict:
        bad = checked.select(F.explode("_bad").alias("field")).distinct().collect()  # one row per feature at most
        if bad:
            raise ChurnError(VALIDATION_ERROR, f"missing values in: {', '.join(sorted(r.field for r in bad))}")
    return checked.where(F.size("_bad") == 0).drop("_bad")


def align_features(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Current customers as the model expects them."""
    return aligned(read_table(spark, data_dir, ACTIVE_CUSTOMERS), strict)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each run's churn probabilities spread over ten bins in each region, to
    watch drift between runs.  A customer's latest score of a run counts, if valid."""
    newest = F.max(F.struct("scored_at", "score_id", "prob_1"))["prob_1"].alias("prob_1")
    scores = read_table(spark, data_dir, CUSTOMER_SCORES).groupBy("run_seq", "customer_id").agg(newest)
    scores = scores.where("prob_1 between 0 and 1 and not isnan(prob_1)")
    regions = read_table(spark, data_dir, ACTIVE_CUSTOMERS).select("customer_id", "region")
    # Comparing with b / 10 itself keeps scores such as 0.3 out of the bin below.
    bin_of = sum([(F.col("prob_1") >= b / BINS).cast("int") for b in range(1, BINS)], F.lit(0))
    counts = scores.join(regions, "customer_id").groupBy("run_seq", "region").agg(
        F.count(F.lit(1)).alias("n_scored"), *[F.count_if(bin_of == b).alias(f"n{b}") for b in range(BINS)]
    )
    bins = F.array(*[F.struct(F.lit(b).alias("bin"), F.col(f"n{b}").alias("n")) for b in range(BINS)])
    return counts.select("run_seq", "region", F.inline(bins), "n_scored").withColumn("share", round4(F.col("n") / F.col("n_scored")))
