"""Jobs that keep a model in shape: rows without copies, one spelling for categories, drift since training."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.columns import present
from churnlab.functions.ordered import join_on, kept, with_totals_before
from churnlab.operators.impute import labelled_rows
from churnlab.operators.reshape import melt
from churnlab.plans.profiling import churn_rows
from churnlab.sources.tables import ACTIVE_CUSTOMERS, CHURN_ROWS, new_work_path, read_table
from churnlab.spec import CHURN, FeatureSpec

#: Stands for all accounts that could not be matched to a customer.
UNMATCHED = 100000000


def newest_exports(rows: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """The newest labelled row of each customer, with ``n_merged``, the rows it stands for.

    Unmatched accounts share one customer_id, so their rows are copies only when
    they agree in every feature and the label; nulls agree, and so do NaNs.
    """
    content = F.struct(*spec.numeric, *spec.categorical, spec.label)
    rest = [c for c in rows.columns if c != spec.id_col]
    merged = (
        labelled_rows(rows)
        .groupBy("customer_id", F.when(F.col("customer_id") == UNMATCHED, content).alias("_content"))
        .agg(F.max(F.struct(spec.id_col, *rest)).alias("_row"), F.count(F.lit(1)).alias("n_merged"))
    )
    return merged.select(*[F.col("_row")[c].alias(c) for c in rows.columns], "n_merged")


def deduplicate_training_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the training table without repeated exports, so that no customer is on
    both sides of a split."""
    out = os.path.join(out_dir or new_work_path(spark, "training"), "rows")
    newest_exports(churn_rows(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


#: Values that the text features are known to have.
KNOWN_VALUES = {
    "region": ("africa", "america", "asia", "europe"),
    "device_type": ("desktop", "mobile", "tablet"),
    "payment_method": ("card", "crypto", "paypal"),
}
#: The characters with the Unicode property White_Space.
WHITE_SPACE = r"[\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def one_spelling(df: DataFrame, known: dict[str, Sequence[str]] = KNOWN_VALUES) -> DataFrame:
    """The rows with known text values in one spelling: white space around them and the
    case of A to Z don't count.  Blank texts become null, other values stay as stored."""

    def cleaned(name: str) -> Column:
        bare = F.regexp_replace(name, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
        folded = F.translate(bare, UPPER, LOWER)
        return F.when(folded.isin(*known[name]), folded).when(bare != "", F.col(name))

    return df.withColumns({name: cleaned(name) for name in known})


def harmonize_categories(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the training and the customer table with one spelling for each category;
    returns the cleaned values of both, as the model would see them."""
    out = out_dir or new_work_path(spark, "one-spelling")
    rows = None
    for source, name, id_col in (("training", CHURN_ROWS, "record_id"), ("current", ACTIVE_CUSTOMERS, "customer_id")):
        path = os.path.join(out, f"{name}.parquet")
        one_spelling(read_table(spark, data_dir, name)).write.parquet(path)
        values = spark.read.parquet(path).select(F.lit(source).alias("source"), F.col(id_col).alias("id"), *KNOWN_VALUES)
        rows = values if rows is None else rows.unionByName(values)
    return rows


def _value_counts(before: DataFrame, now: DataFrame, segment: str, names: Sequence[str], kind: str, spec: FeatureSpec) -> DataFrame:
    """How often each value of each feature occurs per segment, before (b) and now (n)."""
    value = lambda name: present(name, name in spec.doubles)
    sides = [
        melt(df, names, kind, [segment], value).select("*", F.lit(b).alias("b"), F.lit(1 - b).alias("n"))
        for df, b in ((before, 1), (now, 0))
    ]
    return kept(sides[0].unionByName(sides[1]).groupBy(segment, "column", "value").agg(F.sum("b").alias("b"), F.sum("n").alias("n")))


def drift(before: DataFrame, now: DataFrame, segment: str = "region", spec: FeatureSpec = CHURN) -> DataFrame:
    """How far each feature's distribution moved within each segment, from 0 to 1.

    Numbers are compared by the largest gap between the two cumulative
    distributions, texts by half the summed gaps between the shares of their
    values.  A segment without values on one side has a null drift.
    """
    groups = [segment, "column"]

    def moved(names: Sequence[str], kind: str) -> DataFrame:
        counts = _value_counts(before, now, segment, names, kind, spec)
        known = F.col("value").isNotNull()
        totals = counts.groupBy(*groups).agg(
            *[F.coalesce(F.sum(F.when(known, F.col(c))), F.lit(0)).alias(total) for c, total in (("b", "n_train"), ("n", "n_current"))]
        )
        values = counts.where(known)
        if kind == "double":
            values = with_totals_before(values, groups, "value", ["b", "n"])
            values = values.withColumns({c: F.col(c) + F.col(f"{c}_before") for c in "bn"})
        gap = F.abs(F.try_divide("b", "n_train") - F.try_divide("n", "n_current"))
        largest = F.max(gap) if kind == "double" else F.sum(gap) / 2
        gaps = join_on(values, totals, groups).groupBy(*groups).agg(largest.alias("drift"))
        return join_on(totals, gaps, groups, "left")

    texts = [c for c in spec.categorical if c != segment]
    return moved(spec.numeric, "double").unionByName(moved(texts, "string")).withColumnRenamed("column", "feature")


def model_drift_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers against the labelled training rows, per region, to tell when to retrain."""
    return drift(labelled_rows(churn_rows(spark, data_dir)), read_table(spark, data_dir, ACTIVE_CUSTOMERS))
