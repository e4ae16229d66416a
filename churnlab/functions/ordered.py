"""Distributed running totals and exact order statistics.

A global ``Window.orderBy`` sends every row to one task.  These helpers keep
the work spread out: rows are cut into key ranges (bucket boundaries come from
``percentile_approx`` over the distinct keys, so a hot key is one row and cannot
overload a range), per-range totals are summed on a table of at most
``groups x buckets`` rows, and only then does each range get its own window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.sources.tables import shared_dir

def kept(counts: DataFrame) -> DataFrame:
    """Grouped counts written to the shared folder, as several jobs read them."""
    shared_dir(counts.sparkSession)
    return counts.checkpoint()


# Target number of distinct keys ordered by one window task.
KEYS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 4096


def join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` treating null keys as equal (null forms its own
    group in grouped reports); keeps one copy of each key column."""
    l, r = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in cols]
    rest = [F.col(f"_r.{c}") for c in right.columns if c not in cols]
    return l.join(r, cond, how).select("_l.*", *rest)


# Bucket boundaries are broadcast only for at most this many groups.
MAX_BROADCAST_GROUPS = 10_000


def _bucket_count(df: DataFrame, group_cols: Sequence[str], keys_per_bucket: int) -> tuple[int, int]:
    """(buckets per group, number of groups) from one aggregation."""
    if group_cols:
        row = df.groupBy(*group_cols).count().agg(F.max("count"), F.count(F.lit(1))).first()
        largest, groups = row[0] or 0, row[1] or 0
    else:
        largest, groups = df.count(), 1
    return max(1, min(MAX_BUCKETS, math.ceil(largest / keys_per_bucket))), groups


def with_totals_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    keys_per_bucket: int = KEYS_PER_BUCKET,
) -> DataFrame:
    """Add ``<v>_before``: the sum of ``v`` over rows of the same group whose
    ``order_col`` is strictly smaller.

    ``df`` must hold one row per (group, key); aggregate it first.  The result
    has the same rows plus the new columns.
    """
    group_cols = list(group_cols)
    keyed = df if group_cols else df.withColumn("_g", F.lit(0))
    gcols = group_cols or ["_g"]
    buckets, groups = _bucket_count(df, group_cols, keys_per_bucket)

    if buckets == 1:
        ranged = keyed.withColumn("_bucket", F.lit(0))
    else:
        qs = [i / buckets for i in range(1, buckets)]
        bounds = keyed.groupBy(*gcols).agg(
            F.percentile_approx(order_col, qs, max(10_000, buckets * 20)).alias("_bounds")
        )
        # One row of at most MAX_BUCKETS values per group: broadcast when the
        # groups are checked to be few, else a shuffle join.
        side = F.broadcast(bounds) if groups <= MAX_BROADCAST_GROUPS else bounds
        ranged = join_on(keyed, side, gcols).withColumn(
            "_bucket",
            F.size(F.filter("_bounds", lambda b: b < F.col(order_col))),
        ).drop("_bounds")

    per_bucket = ranged.groupBy(*gcols, "_bucket").agg(
        *[F.sum(v).alias(v) for v in value_cols]
    )
    earlier_buckets = (
        Window.partitionBy(*gcols)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = per_bucket.select(
        *gcols,
        "_bucket",
        *[F.coalesce(F.sum(v).over(earlier_buckets), F.lit(0)).alias(f"_{v}_offset") for v in value_cols],
    )
    earlier_keys = (
        Window.partitionBy(*gcols, "_bucket")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    out = join_on(ranged, offsets, gcols + ["_bucket"])
    for v in value_cols:
        out = out.withColumn(
            f"{v}_before",
            F.col(f"_{v}_offset") + F.coalesce(F.sum(v).over(earlier_keys), F.lit(0)),
        )
    drop = ["_bucket"] + [f"_{v}_offset" for v in value_cols]
    if not group_cols:
        drop.append("_g")
    return out.drop(*drop)


def exact_quantile_values(
    long_df: DataFrame,
    group_col: str,
    value_col: str,
    q: float = 0.5,
    keys_per_bucket: int = KEYS_PER_BUCKET,
) -> DataFrame:
    """Exact quantile per group with linear interpolation between neighbours.

    ``long_df`` has one row per (group, value) occurrence; nulls must already be
    removed.  For q = 0.5 this is the median: the middle value, or the mean of
    the two middle values for an even count.  Occurrences are first counted per
    distinct value (map-side combined), so repeated values never meet in one
    buffer; ranks then come from distributed running totals.
    Returns (group_col, value, n) with n the count of values in the group.
    """
    counts = kept(long_df.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("_n")))
    return quantile_of_counts(counts, group_col, value_col, q, keys_per_bucket)


def quantile_of_counts(
    counts: DataFrame, group_col: str, value_col: str, q: float = 0.5, keys_per_bucket: int = KEYS_PER_BUCKET
) -> DataFrame:
    """``exact_quantile_values`` of values that are counted already: each (group, value)
    once, with its number of occurrences ``_n``."""
    ranked = with_totals_before(counts, [group_col], value_col, ["_n"], keys_per_bucket)
    totals = counts.groupBy(group_col).agg(F.sum("_n").alias("_total"))
    # Position h = q * (n - 1) (0-based); the answer mixes ranks floor(h), ceil(h).
    with_pos = join_on(ranked, totals, [group_col]).withColumn(
        "_h", F.lit(q) * (F.col("_total") - 1)
    ).withColumn("_lo", F.floor("_h")).withColumn("_hi", F.ceil("_h"))
    # A distinct value covers 0-based ranks [_n_before, _n_before + _n).
    covers = lambda r: (F.col("_n_before") <= F.col(r)) & (F.col(r) < F.col("_n_before") + F.col("_n"))
    picked = with_pos.where(covers("_lo") | covers("_hi")).groupBy(group_col).agg(
        F.max(F.when(covers("_lo"), F.col(value_col))).alias("_v_lo"),
        F.max(F.when(covers("_hi"), F.col(value_col))).alias("_v_hi"),
        F.first("_h").alias("_h"),
        F.first("_total").alias("n"),
    )
    frac = F.col("_h") - F.floor("_h")
    result = picked.select(
        group_col,
        (F.col("_v_lo").cast("double") + frac * (F.col("_v_hi").cast("double") - F.col("_v_lo").cast("double"))).alias("value"),
        "n",
    )
    return result
