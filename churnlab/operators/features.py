"""Feature preparation: standard scaling, one-hot encoding and assembly.

Statistics (means, population deviations, sorted category lists) are computed
with one aggregation each and frozen into stock MLlib stages, so a fitted model
is a plain ``PipelineModel`` that saves, loads and streams without custom code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, OneHotEncoderModel, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.operators.reshape import melt
from churnlab.spec import CHURN, FeatureSpec


@dataclass(frozen=True)
class FeatureStats:
    """Frozen preprocessing parameters fitted on a gap-free table."""

    means: dict[str, float]
    stds: dict[str, float]  # population deviation, 0 replaced by 1
    categories: dict[str, list[str]]  # sorted in binary string order

    def vector_names(self, spec: FeatureSpec = CHURN) -> list[str]:
        """Names of the assembled vector's entries, in order."""
        names = list(spec.numeric)
        for c in spec.categorical:
            names += [f"{c}={v}" for v in self.categories[c]]
        return names


def scale_stats(df: DataFrame, spec: FeatureSpec = CHURN) -> tuple[dict[str, float], dict[str, float]]:
    """Mean and population standard deviation of each numeric feature (one pass)."""
    row = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in spec.numeric],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in spec.numeric],
        *[(F.min(c) == F.max(c)).alias(f"one_{c}") for c in spec.numeric],
    ).first()
    means = {c: float(row[f"m_{c}"]) for c in spec.numeric}
    # Rounding can leave a constant column a tiny deviation, so its range decides.
    stds = {c: 1.0 if row[f"one_{c}"] else float(row[f"s_{c}"]) or 1.0 for c in spec.numeric}
    return means, stds


def category_lists(df: DataFrame, spec: FeatureSpec = CHURN) -> dict[str, list[str]]:
    """Distinct non-null stored values of each categorical, sorted by bytes.

    Values are deduplicated in a distributed aggregation; only the distinct
    category lists (the encoder's parameters) reach the driver.
    """
    distinct = melt(df, spec.categorical, "string").where(F.col("value").isNotNull()).distinct()
    lists = distinct.groupBy("column").agg(F.array_sort(F.collect_list("value")).alias("values")).collect()
    found = {r["column"]: list(r["values"]) for r in lists}
    return {c: found.get(c, []) for c in spec.categorical}


def fit_feature_stats(df: DataFrame, spec: FeatureSpec = CHURN) -> FeatureStats:
    """Means, population deviations and sorted categories of a gap-free table."""
    means, stds = scale_stats(df, spec)
    return FeatureStats(means, stds, category_lists(df, spec))


def _double_literal(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def _string_literal(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _index_sql(c: str, categories: list[str]) -> str:
    """0-based position of the stored value among the sorted categories, or
    len(categories) (the 'unknown' slot) when null or unseen.  Comparison is
    exact: case, spaces and the empty string are distinct values."""
    k = len(categories)
    if not categories:
        return f"CAST({k} AS DOUBLE)"
    arr = "array(" + ", ".join(_string_literal(v) for v in categories) + ")"
    return f"CAST(coalesce(nullif(array_position({arr}, `{c}`), 0) - 1, {k}) AS DOUBLE)"


def scaler_stage(stats: FeatureStats, spec: FeatureSpec = CHURN) -> SQLTransformer:
    """``z_<f> = (f - mean) / deviation`` for each numeric feature and
    ``<c>_idx``, the frozen category index of each categorical."""
    exprs = [
        f"(CAST(`{c}` AS DOUBLE) - {_double_literal(stats.means[c])}) / {_double_literal(stats.stds[c])} AS `z_{c}`"
        for c in spec.numeric
    ] + [f"{_index_sql(c, stats.categories[c])} AS `{c}_idx`" for c in spec.categorical]
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def encoder_stages(stats: FeatureStats, spec: FeatureSpec = CHURN) -> list[Transformer]:
    """One-hot encode each category index.

    Unseen and null values take the extra 'unknown' index, which the encoder's
    ``dropLast`` removes: they encode as all zeros, and every category keeps its
    own indicator.
    """
    cats = list(spec.categorical)
    sizes = [len(stats.categories[c]) + 1 for c in cats]
    return [_frozen_one_hot([f"{c}_idx" for c in cats], [f"{c}_vec" for c in cats], sizes)]


def _frozen_one_hot(inputs: list[str], outputs: list[str], sizes: list[int]) -> OneHotEncoderModel:
    """A one-hot encoder model with known category sizes (fitted on an empty
    frame carrying only the sizes as metadata, so no job runs)."""
    from pyspark.sql import SparkSession
    from pyspark.sql.types import DoubleType, StructField, StructType

    spark = SparkSession.builder.getOrCreate()  # fits may run in threads without an active session
    fields = []
    for name, size in zip(inputs, sizes):
        meta = {"ml_attr": {"type": "nominal", "num_vals": size}}
        fields.append(StructField(name, DoubleType(), True, metadata=meta))
    empty = spark.createDataFrame([], StructType(fields))
    # The 'unknown' slot is the last category, dropped by dropLast.
    return OneHotEncoder(inputCols=inputs, outputCols=outputs, dropLast=True, handleInvalid="error").fit(empty)


def assembler_stage(spec: FeatureSpec = CHURN, output: str = "features") -> VectorAssembler:
    return VectorAssembler(
        inputCols=[f"z_{c}" for c in spec.numeric] + [f"{c}_vec" for c in spec.categorical],
        outputCol=output,
    )


def preprocessing_stages(stats: FeatureStats, spec: FeatureSpec = CHURN) -> list[Transformer]:
    return [scaler_stage(stats, spec), *encoder_stages(stats, spec), assembler_stage(spec)]


def preprocessing_model(stats: FeatureStats, spec: FeatureSpec = CHURN) -> PipelineModel:
    return PipelineModel(stages=preprocessing_stages(stats, spec))


def standard_scale(df: DataFrame, stats: FeatureStats, spec: FeatureSpec = CHURN) -> DataFrame:
    """id and z-scored numerics."""
    return scaler_stage(stats, spec).transform(df).select(spec.id_col, *[f"z_{c}" for c in spec.numeric])


def one_hot_indexes(df: DataFrame, stats: FeatureStats, id_col: str, spec: FeatureSpec = CHURN) -> DataFrame:
    """One row per (id, categorical feature): the value's 0-based position in
    the sorted categories (null when null or unseen) and the category count.

    The lookup is an exact ``array_position`` against the frozen category list,
    the same rule the encoder stage applies.
    """
    rows = []
    for c in spec.categorical:
        cats = F.array(*[F.lit(v) for v in stats.categories[c]]) if stats.categories[c] else F.array().cast("array<string>")
        pos = F.array_position(cats, F.col(c))
        rows.append(F.struct(
            F.lit(c).alias("feature"),
            F.when(pos > 0, (pos - 1).cast("int")).alias("index"),
            F.lit(len(stats.categories[c])).cast("int").alias("n_categories"),
        ))
    return df.select(id_col, F.inline(F.array(*rows)))


def assemble_features(df: DataFrame, stats: FeatureStats, spec: FeatureSpec = CHURN,
                      keep: tuple[str, ...] = ("record_id", "churn")) -> DataFrame:
    """Model input vector of each row as an array of doubles."""
    out = preprocessing_model(stats, spec).transform(df)
    return out.select(*keep, vector_to_array("features").alias("features"))


def align_features(df: DataFrame, id_col: str, spec: FeatureSpec = CHURN,
                   with_label: bool = False) -> DataFrame:
    """The id and the features in model order (numerics, then categoricals),
    dropping every other column; the label follows when asked for."""
    cols = [id_col, *spec.features] + ([spec.label] if with_label else [])
    return df.select(*cols)
