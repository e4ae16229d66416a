"""Exact, repeatable stratified train/test split.

Sizes follow the largest-remainder rule per label.  Membership is decided by
ranking rows within their label on ``md5('<seed>:<id>')``, which depends only on
the seed and the row's id, never on input order or partitioning.  Ranking a
whole label at once would put most of the table in one task (there are only
two labels), so rows are first counted per (label, 16-bit hash prefix); whole
prefix buckets fall on one side, and only one boundary bucket per label is
ranked row by row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.spec import CHURN, DATA_ERROR, EMPTY_DATASET, ChurnError, FeatureSpec

# Hex digits of the md5 used as the bucket key (16 bits: 65,536 buckets).
PREFIX_DIGITS = 4
# More distinct labels than this is not a classification label.
MAX_LABELS = 1000


@dataclass(frozen=True)
class SplitSizes:
    """Row counts per label and side."""

    test_size: float
    class_counts: dict[int, int]
    train: dict[int, int]

    @property
    def n(self) -> int:
        return sum(self.class_counts.values())

    @property
    def n_train(self) -> int:
        return sum(self.train.values())

    @property
    def n_test(self) -> int:
        return self.n - self.n_train

    def test(self, label: int) -> int:
        return self.class_counts[label] - self.train[label]


def split_sizes(class_counts: dict[int, int], test_size: float = 0.2) -> SplitSizes:
    """Per-label train counts for a test share.

    n_test = ceil(test_size * n); each label gets floor(n_c * n_train / n)
    training rows and the leftover rows go to the largest remainders (the
    smaller label first on ties).
    """
    if not 0 < test_size < 1:
        raise ChurnError(DATA_ERROR, "test_size must lie strictly between 0 and 1")
    n = sum(class_counts.values())
    if n == 0:
        raise ChurnError(EMPTY_DATASET, "no labelled rows to split")
    n_test = math.ceil(test_size * n)
    n_train = n - n_test
    base = {c: (k * n_train) // n for c, k in class_counts.items()}
    remainder = {c: (k * n_train) % n for c, k in class_counts.items()}
    leftover = n_train - sum(base.values())
    for c in sorted(class_counts, key=lambda c: (-remainder[c], c))[:leftover]:
        base[c] += 1
    return SplitSizes(test_size, dict(class_counts), base)


def class_counts(df: DataFrame, spec: FeatureSpec = CHURN) -> dict[int, int]:
    """Rows per non-null label (a handful of rows reach the driver)."""
    rows = df.where(F.col(spec.label).isNotNull()).groupBy(spec.label).count().limit(MAX_LABELS + 1).collect()
    if len(rows) > MAX_LABELS:
        raise ChurnError(DATA_ERROR, "too many distinct labels for a classification split")
    return {r[spec.label]: r["count"] for r in rows}


def check_stratifiable(sizes: SplitSizes) -> None:
    """Stratification needs two rows per label and a label's worth on each side."""
    small = [c for c, k in sizes.class_counts.items() if k < 2]
    if small:
        raise ChurnError(DATA_ERROR, f"labels {small} have fewer than 2 rows")
    k = len(sizes.class_counts)
    if sizes.n_train < k or sizes.n_test < k:
        raise ChurnError(DATA_ERROR, "a side of the split has fewer rows than there are labels")


def split_hash(seed: int, id_col: str):
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def _per_label(label_col: str, values: dict[int, object], kind: str):
    """The value of each row's label, or null for a label without one."""
    expr = F.lit(None).cast(kind)
    for c, v in values.items():
        expr = F.when(F.col(label_col) == F.lit(c), F.lit(v).cast(kind)).otherwise(expr)
    return expr


def _hashed(df: DataFrame, seed: int, spec: FeatureSpec) -> DataFrame:
    """The labelled rows with their hash (_h) and the prefix bucket it falls in (_b)."""
    return (
        df.where(F.col(spec.label).isNotNull())
        .withColumn("_h", split_hash(seed, spec.id_col))
        .withColumn("_b", F.substring("_h", 1, PREFIX_DIGITS))
    )


def _buckets(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Size (_nb) of each label's prefix buckets and the label's rows before it (_before):
    at most labels x 65,536 rows at any table size."""
    lab = spec.label
    buckets = rows.groupBy(lab, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    earlier = Window.partitionBy(lab).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return buckets.select(lab, "_b", "_nb", F.coalesce(F.sum("_nb").over(earlier), F.lit(0)).alias("_before"))


def _in_hash_order(df: DataFrame, seed: int, spec: FeatureSpec) -> DataFrame:
    """The labelled rows with their hash (_h), the prefix bucket it falls in (_b), that
    bucket's size within the label (_nb) and the rows of the label before it (_before)."""
    rows = _hashed(df, seed, spec)
    return rows.join(F.broadcast(_buckets(rows, spec)), [spec.label, "_b"])


def assign_folds(df: DataFrame, folds: int, seed: int = 42, spec: FeatureSpec = CHURN) -> DataFrame:
    """Add ``fold`` (from 0) to every labelled row; a label's rows are dealt out in
    hash order, so its folds differ by one row at most."""
    placed = _in_hash_order(df, seed, spec)
    in_bucket = Window.partitionBy(spec.label, "_b").orderBy("_h", spec.id_col)
    place = F.col("_before") + F.row_number().over(in_bucket) - 1
    return placed.select(*df.columns, (place % folds).cast("int").alias("fold"))


def assign_split(df: DataFrame, sizes: SplitSizes, seed: int = 42, spec: FeatureSpec = CHURN) -> DataFrame:
    """Add ``split`` ('train' or 'test') to every labelled row of ``df``.

    The bucket in which each label's training rows end is looked up first (one row per
    label).  The hash alone then settles all other buckets' rows, without a shuffle.
    """
    lab = spec.label
    rows = _hashed(df, seed, spec)
    quota = _per_label(lab, sizes.train, "bigint")
    last = _buckets(rows, spec).where(F.col("_before") < quota).groupBy(lab).agg(
        F.max(F.struct("_b", "_before")).alias("at")).collect()
    last_bucket = _per_label(lab, {r[lab]: r["at"]["_b"] for r in last}, "string")
    before = _per_label(lab, {r[lab]: r["at"]["_before"] for r in last}, "bigint")
    side = lambda train: F.when(train, F.lit("train")).otherwise(F.lit("test"))

    in_last = F.coalesce(F.col("_b") == last_bucket, F.lit(False))
    settled = rows.where(F.col("_b").isNotNull() & ~in_last).withColumn("split", side(F.col("_b") < last_bucket))
    in_order = Window.partitionBy(lab).orderBy("_h", spec.id_col)  # one bucket per label
    ranked = rows.where(in_last).repartition(max(1, len(last)), lab).withColumn(
        "split", side(before + F.row_number().over(in_order) <= quota))
    cols = df.columns + ["split"]
    return settled.select(*cols).unionByName(ranked.select(*cols))


def split_report(sizes: SplitSizes, seed: int) -> list[tuple]:
    """Rows (split, label, n, n_rows, test_size, seed) for each side and label."""
    out = []
    for side in ("train", "test"):
        n_rows = sizes.n_train if side == "train" else sizes.n_test
        for c in sorted(sizes.class_counts):
            n = sizes.train[c] if side == "train" else sizes.test(c)
            out.append((side, c, n, n_rows, float(sizes.test_size), seed))
    return out


def balanced_weights(sizes: SplitSizes) -> dict[int, float]:
    """Training-side weight per label: n_train / (2 * n_label)."""
    return {c: sizes.n_train / (2 * n) for c, n in sizes.train.items() if n > 0}
