"""Gap filling: exact medians for numeric features, modes for categoricals.

Fill values are statistics (one per feature), so they are collected to the
driver and applied as literals: the filled table is a single projection that
stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.columns import present
from churnlab.functions.ordered import kept, quantile_of_counts
from churnlab.operators.reshape import melt
from churnlab.spec import CHURN, DATA_ERROR, ChurnError, FeatureSpec


@dataclass(frozen=True)
class Fills:
    """Per-feature fill values with the counts that justify them."""

    medians: dict[str, float]
    median_missing: dict[str, int]
    modes: dict[str, str]
    mode_counts: dict[str, int]
    mode_missing: dict[str, int]


def labelled_rows(df: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """Rows that can be used for training: the label is present."""
    return df.where(F.col(spec.label).isNotNull())


def _numeric_long(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    return melt(df, spec.numeric, "double", value_of=lambda n: present(n, n in spec.doubles))


def median_fills(df: DataFrame, spec: FeatureSpec = CHURN) -> tuple[dict[str, float], dict[str, int]]:
    """Exact median of the present values of each numeric feature (NaN is
    missing), and the number of missing values.  A feature with no present
    value is a data error."""
    # One pass over the table: the missing values are counted as one more value.
    counts = kept(_numeric_long(df, spec).groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n")))
    missing = counts.groupBy("column").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("n_missing"))
    medians = quantile_of_counts(counts.where(F.col("value").isNotNull()), "column", "value", 0.5)
    rows = missing.join(medians, "column", "left").collect()  # one row per feature
    fills = {r["column"]: r["value"] for r in rows}
    gaps = {r["column"]: r["n_missing"] for r in rows}
    for c in spec.numeric:
        if fills.get(c) is None:
            raise ChurnError(DATA_ERROR, f"column {c} has no value to compute a median from")
    return fills, gaps


def approx_median_fills(df: DataFrame, spec: FeatureSpec = CHURN, accuracy: int = 10_000) -> DataFrame:
    """Approximate medians from mergeable quantile sketches (rank error at most
    n/accuracy), for tables where even the distributed exact median is too
    costly.  Returns (column, fill, n_missing)."""
    long = _numeric_long(df, spec)
    return long.groupBy("column").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("fill"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
    )


def mode_fills(df: DataFrame, spec: FeatureSpec = CHURN) -> tuple[dict[str, str], dict[str, int], dict[str, int]]:
    """Most frequent stored value of each categorical (ties: smallest in binary
    order), its count and the number of nulls.  Values are counted with a
    map-side combined aggregation; the winner is a min over (-count, value)."""
    long = melt(df, spec.categorical, "string")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column").agg(
        F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("value")))).alias("best"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_missing"),
    )
    rows = best.collect()  # one row per feature
    modes, counts_, gaps = {}, {}, {}
    for r in rows:
        if r["best"] is None:
            raise ChurnError(DATA_ERROR, f"column {r['column']} has no value to compute a mode from")
        modes[r["column"]] = r["best"]["value"]
        counts_[r["column"]] = -r["best"]["neg_n"]
        gaps[r["column"]] = r["n_missing"]
    for c in spec.categorical:
        if c not in modes:
            raise ChurnError(DATA_ERROR, f"column {c} has no value to compute a mode from")
    return modes, counts_, gaps


def compute_fills(df: DataFrame, spec: FeatureSpec = CHURN) -> Fills:
    """Fill values over the given rows (callers pass the labelled rows)."""
    return Fills(*median_fills(df, spec), *mode_fills(df, spec))


def fill_gaps(df: DataFrame, fills: Fills, spec: FeatureSpec = CHURN) -> DataFrame:
    """Numeric features as doubles with null/NaN replaced by the median;
    null categoricals replaced by the mode; other values unchanged."""
    out = df
    for c in spec.numeric:
        out = out.withColumn(c, F.coalesce(present(c, c in spec.doubles).cast("double"), F.lit(float(fills.medians[c]))))
    for c in spec.categorical:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(fills.modes[c])))
    return out
