"""Profiling a labelled table: sizes, label counts, gaps, values and ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions.columns import failing_fields, is_missing, present, round4
from churnlab.functions.ordered import exact_quantile_values
from churnlab.operators.reshape import melt, order_by_name
from churnlab.spec import CHURN, ChurnError, FeatureSpec, VALIDATION_ERROR


def class_distribution(df: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """Rows per non-null label value (repeats count each time)."""
    lab = spec.label
    return (
        df.where(F.col(lab).isNotNull())
        .groupBy(lab)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(lab)
    )


def dataset_info(df: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """Table size and names with one row per non-null label.

    ``n_rows`` counts every row, null labels included; the per-label counts come
    from the same single aggregation pass.
    """
    lab = spec.label
    per_label = df.groupBy(lab).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()  # over the handful of label groups only
    return (
        per_label.withColumn("n_rows", F.sum("n").over(everything))
        .where(F.col(lab).isNotNull())
        .select(
            F.col("n_rows").cast("bigint").alias("n_rows"),
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
            F.col(lab).alias(lab),
            "n",
        )
        .orderBy(lab)
    )


def null_report(df: DataFrame) -> DataFrame:
    """Missing values per column (null, plus NaN in double columns)."""
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(c, c in doubles)).alias(c) for c in df.columns],
    )
    long = melt(row, df.columns, "bigint", keep=["_rows"])
    return long.select(
        "column",
        F.col("value").alias("n_missing"),
        round4(F.col("value") / F.col("_rows")).alias("share"),
    )


def category_counts(df: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """Rows per stored value (null included) of each categorical feature."""
    long = melt(df, spec.categorical, "string").withColumnRenamed("column", "feature")
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    rows = df.count()  # a scalar; Parquet answers it from file footers
    return counts.select(
        "feature", "value", "n", round4(F.col("n") / F.lit(rows)).alias("share")
    )


def numeric_profile(df: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """Counts, gaps, range, mean, population deviation and exact median of each
    numeric feature; NaN counts as missing."""
    long = melt(
        df, spec.numeric, "double",
        value_of=lambda n: present(n, n in spec.doubles),
    )
    stats = long.groupBy("column").agg(
        F.count("value").alias("n_present"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("stddev_pop"),
    )
    medians = exact_quantile_values(
        long.where(F.col("value").isNotNull()), "column", "value", 0.5
    ).select("column", F.col("value").alias("median"))
    return (
        stats.join(medians, "column", "left")
        .orderBy(order_by_name("column", spec.numeric))
        .select("column", "n_present", "n_missing", "min", "max", "mean", "stddev_pop", "median")
    )


def churn_rate_by_segment(df: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """Label-1 share for each combination of the categorical values as stored."""
    lab = spec.label
    return (
        df.where(F.col(lab).isNotNull())
        .groupBy(*spec.categorical)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col(lab) == 1).alias("n_churned"),
        )
        .withColumn("churn_rate", round4(F.col("n_churned") / F.col("n")))
    )


# Type names reported per feature, as the service documents its schema.
TYPE_NAMES = {"double": "float", "integer": "int", "string": "str"}


def feature_schema(df: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """Each model feature with its type, role and (for categoricals) the sorted
    distinct stored values of the whole table."""
    cats = df.agg(*[
        F.array_sort(F.collect_set(c)).alias(c) for c in spec.categorical
    ])  # one row; distinct category values are a model parameter
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(name).alias("name"),
            F.lit(TYPE_NAMES[spec.kind(name)]).alias("type"),
            F.lit("numeric" if name in spec.numeric else "categorical").alias("role"),
            (F.col(name) if name in spec.categorical else F.lit(None).cast("array<string>")).alias("categories"),
            F.lit(spec.label).alias("target"),
        )
        for i, name in enumerate(spec.features)
    ]
    return cats.select(F.inline(F.array(*rows)))


def labelled_errors(spec: FeatureSpec = CHURN):
    """Names of the nine features and the label that are missing, in table order."""
    return failing_fields(spec.table_order + (spec.label,), spec.doubles)


def validate_labelled(df: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """Every row with ``valid`` and its failing fields."""
    return df.select(
        spec.id_col,
        labelled_errors(spec).alias("bad_fields"),
    ).select(spec.id_col, (F.size("bad_fields") == 0).alias("valid"), "bad_fields")


def split_valid_labelled(df: DataFrame, spec: FeatureSpec = CHURN) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with ``bad_fields``) of a labelled table."""
    checked = df.withColumn("bad_fields", labelled_errors(spec))
    valid = checked.where(F.size("bad_fields") == 0).drop("bad_fields")
    rejected = checked.where(F.size("bad_fields") > 0)
    return valid, rejected


def dataset_preview(df: DataFrame, n: int = 5, spec: FeatureSpec = CHURN) -> DataFrame:
    """The first ``n`` rows by id, as stored, with their validation errors.

    The limit runs before validation, so only ``n`` rows are checked.
    """
    if n is None or n < 0:
        raise ChurnError(VALIDATION_ERROR, "n must be a non-negative integer")
    head = df.orderBy(spec.id_col).limit(n)
    return head.withColumn("errors", labelled_errors(spec))


def approx_numeric_quantiles(
    df: DataFrame,
    probabilities=(0.01, 0.25, 0.5, 0.75, 0.99),
    spec: FeatureSpec = CHURN,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per numeric feature (rank error at most n/accuracy)
    from mergeable sketches, one pass, no shuffle of the values themselves."""
    long = melt(df, spec.numeric, "double", value_of=lambda n: present(n, n in spec.doubles))
    probs = list(probabilities)
    per_col = long.where(F.col("value").isNotNull()).groupBy("column").agg(
        F.percentile_approx("value", probs, accuracy).alias("_values"),
        F.count(F.lit(1)).alias("n_present"),
    )
    return per_col.select(
        "column",
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("_values").alias("value"))),
        "n_present",
    ).select("column", "q", "value", "n_present")


def approx_distinct_customers(df: DataFrame, key: str = "customer_id", rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys, with the exact row count."""
    return df.agg(
        F.approx_count_distinct(key, rsd).cast("bigint").alias("n_customers"),
        F.count(F.lit(1)).alias("n_rows"),
    )
