"""Split and feature-preparation jobs over the gap-free training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import features, impute, split
from churnlab.plans.profiling import churn_rows, imputed_table
from churnlab.plans.sqlparts import CATEGORICAL, IMPUTED, LABELLED, NUMERIC
from churnlab.sources.tables import ACTIVE_CUSTOMERS, new_work_path, read_table
from churnlab.spec import CHURN, EMPTY_DATASET, ChurnError

TEST_SIZE = 0.2
SEED = 42


def split_sizes(spark: SparkSession, data_dir: str, test_size: float = TEST_SIZE) -> split.SplitSizes:
    return split.split_sizes(split.class_counts(churn_rows(spark, data_dir)), test_size)


def split_info(spark: SparkSession, data_dir: str, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Rows per side and label of the stratified split, with each label's share
    of its side.  The sizes depend only on the label counts."""
    sizes = split_sizes(spark, data_dir, test_size)
    rows = split.split_report(sizes, seed)
    df = spark.createDataFrame(rows, "split string, churn bigint, n bigint, n_rows bigint, test_size double, seed bigint")
    from churnlab.functions.columns import round4

    return df.select("split", "churn", "n", "n_rows", round4(F.col("n") / F.col("n_rows")).alias("ratio"),
                     "test_size", "seed")


# Per-label train quotas by the largest-remainder rule (labels are few).
QUOTAS_SQL = f"""
WITH counts AS (SELECT churn, count(*) AS n_c FROM {LABELLED} GROUP BY churn),
tot AS (SELECT sum(n_c) AS n, CAST(ceil(0.2 * sum(n_c)) AS BIGINT) AS n_test FROM counts),
base AS (SELECT churn, n_c, n, n - n_test AS n_train,
                (n_c * (n - n_test)) // n AS fl, (n_c * (n - n_test)) % n AS rem FROM counts, tot),
ranked AS (SELECT *, row_number() OVER (ORDER BY rem DESC, churn) AS rk,
                  n_train - sum(fl) OVER () AS leftover FROM base)
SELECT churn, n_c, n, n_train, fl + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS q FROM ranked
"""

SPLIT_INFO_SQL = f"""
WITH q AS ({QUOTAS_SQL}),
sides AS (SELECT 'train' AS split, churn, q AS n, n_train AS n_rows FROM q
          UNION ALL SELECT 'test', churn, n_c - q, n - n_train FROM q)
SELECT split, churn, CAST(n AS BIGINT) AS n, CAST(n_rows AS BIGINT) AS n_rows,
       floor(n / n_rows * 10000 + 0.5) / 10000 AS ratio, 0.2 AS test_size, CAST(42 AS BIGINT) AS seed
FROM sides
"""


def split_table(spark: SparkSession, data_dir: str, test_size: float = TEST_SIZE, seed: int = SEED):
    """(labelled rows with a ``split`` column, sizes)."""
    rows = churn_rows(spark, data_dir)
    sizes = split.split_sizes(split.class_counts(rows), test_size)
    return split.assign_split(rows, sizes, seed), sizes


def stratified_split(spark: SparkSession, data_dir: str, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Train or test for every labelled row, with exact sizes per label."""
    assigned, _ = split_table(spark, data_dir, test_size, seed)
    return assigned.select("record_id", "split")


STRATIFIED_SPLIT_SQL = f"""
WITH q AS ({QUOTAS_SQL})
SELECT k.record_id,
       CASE WHEN row_number() OVER (PARTITION BY k.churn ORDER BY md5('42:' || CAST(k.record_id AS VARCHAR)), k.record_id) <= q.q
            THEN 'train' ELSE 'test' END AS split
FROM {LABELLED} k JOIN q ON k.churn = q.churn
"""


def prepare_train_test_tables(spark: SparkSession, data_dir: str, test_size: float = TEST_SIZE, seed: int = SEED,
                              out_dir: str | None = None) -> DataFrame:
    """Write gap-free train and test tables whose fills come from the training side
    alone, so that held-out rows cannot influence a model; returns both."""
    out = out_dir or new_work_path(spark, "prepared")
    assigned, _ = split_table(spark, data_dir, test_size, seed)
    assigned = assigned.select("record_id", "customer_id", "split", *CHURN.table_order, "churn")
    training = assigned.where(F.col("split") == "train")
    if training.isEmpty():
        raise ChurnError(EMPTY_DATASET, "no labelled rows to prepare")
    impute.fill_gaps(assigned, impute.compute_fills(training)).write.partitionBy("split").parquet(out)
    return spark.read.parquet(out).select(assigned.columns)


PREPARE_TRAIN_TEST_TABLES_SQL = f"""
WITH q AS ({QUOTAS_SQL}),
sides AS (SELECT k.*, CASE WHEN row_number() OVER (
            PARTITION BY k.churn ORDER BY md5('42:' || CAST(k.record_id AS VARCHAR)), k.record_id) <= q.q
          THEN 'train' ELSE 'test' END AS split FROM {LABELLED} k JOIN q ON k.churn = q.churn),
medians AS (SELECT {", ".join(f"median({c}) FILTER (WHERE NOT isnan({c})) AS {c}" for c in NUMERIC)} FROM sides WHERE split = 'train'),
{", ".join(f"""mode_{c} AS (SELECT {c} FROM sides WHERE split = 'train' AND {c} IS NOT NULL
            GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)""" for c in CATEGORICAL)}
SELECT s.record_id, s.customer_id, s.split,
       {", ".join(f"coalesce(s.{c}, mode_{c}.{c}) AS {c}" if c in CATEGORICAL else
                  f"CAST(CASE WHEN s.{c} IS NULL OR isnan(s.{c}) THEN m.{c} ELSE s.{c} END AS DOUBLE) AS {c}" for c in CHURN.table_order)},
       s.churn
FROM sides s, medians m, {", ".join(f"mode_{c}" for c in CATEGORICAL)}
"""


def class_weights(spark: SparkSession, data_dir: str, test_size: float = TEST_SIZE) -> DataFrame:
    """Balanced weight per label on the training side: n_train / (2 n_label)."""
    sizes = split_sizes(spark, data_dir, test_size)
    weights = split.balanced_weights(sizes)
    rows = [(c, sizes.train[c], sizes.n_train, weights.get(c)) for c in sorted(sizes.train)]
    return spark.createDataFrame(rows, "churn bigint, n bigint, n_train bigint, weight double")


CLASS_WEIGHTS_SQL = f"""
WITH q AS ({QUOTAS_SQL})
SELECT churn, CAST(q AS BIGINT) AS n, CAST(n_train AS BIGINT) AS n_train, n_train / (2.0 * q) AS weight FROM q
"""


def feature_stats(spark: SparkSession, data_dir: str):
    """(gap-free table, preprocessing statistics fitted on all of it)."""
    filled, _ = imputed_table(spark, data_dir)
    return filled, features.fit_feature_stats(filled)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of the six numeric features with whole-table statistics."""
    filled, stats = feature_stats(spark, data_dir)
    return features.standard_scale(filled, stats)


_STATS = "SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, coalesce(nullif(stddev_pop({c}), 0), 1) AS s_{c}" for c in NUMERIC
) + " FROM imp"

STANDARD_SCALE_SQL = f"""
WITH imp AS (SELECT * FROM {IMPUTED}), st AS ({_STATS})
SELECT record_id, {", ".join(f"({c} - m_{c}) / s_{c} AS z_{c}" for c in NUMERIC)} FROM imp, st
"""


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACTIVE_CUSTOMERS)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of each current customer's categorical values among the training
    categories (null when null or unseen) and the category count."""
    _, stats = feature_stats(spark, data_dir)
    return features.one_hot_indexes(active_customers(spark, data_dir), stats, "customer_id")


_CATS = "SELECT " + ", ".join(
    f"array_agg(DISTINCT {c} ORDER BY {c}) AS {c}" for c in CATEGORICAL
) + " FROM imp"

ONE_HOT_ENCODE_SQL = f"""
WITH imp AS (SELECT * FROM {IMPUTED}), cats AS ({_CATS})
""" + " UNION ALL ".join(
    f"""SELECT a.customer_id, '{c}' AS feature,
        CAST(CASE WHEN list_position(cats.{c}, a.{c}) > 0 THEN list_position(cats.{c}, a.{c}) - 1 END AS INTEGER) AS index,
        CAST(len(cats.{c}) AS INTEGER) AS n_categories
        FROM active_customers a, cats"""
    for c in CATEGORICAL
)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gap-free training row's model input vector: six z-scores, then one
    indicator per sorted category of each categorical."""
    filled, stats = feature_stats(spark, data_dir)
    return features.assemble_features(filled, stats)


ASSEMBLE_FEATURES_SQL = f"""
WITH imp AS (SELECT * FROM {IMPUTED}), st AS ({_STATS}), cats AS ({_CATS})
SELECT record_id, churn,
       [{", ".join(f"(imp.{c} - m_{c}) / s_{c}" for c in NUMERIC)}]
       {"".join(f" || list_transform(cats.{c}, lambda v: CASE WHEN imp.{c} = v THEN 1.0 ELSE 0.0 END)" for c in CATEGORICAL)}
       AS features
FROM imp, st, cats
"""


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers' categorical values the training table never had
    (encoded as all zeros), with how many customers hold each."""
    filled, _ = imputed_table(spark, data_dir)
    from churnlab.operators.reshape import melt

    known = melt(filled, CATEGORICAL, "string").withColumnRenamed("column", "feature").distinct()
    current = melt(active_customers(spark, data_dir), CATEGORICAL, "string").withColumnRenamed("column", "feature")
    return (
        current.where(F.col("value").isNotNull())
        .join(known, ["feature", "value"], "left_anti")
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


UNSEEN_CATEGORIES_SQL = f"""
WITH imp AS (SELECT * FROM {IMPUTED}),
known AS ({" UNION ".join(f"SELECT '{c}' AS feature, {c} AS value FROM imp" for c in CATEGORICAL)}),
cur AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS value FROM active_customers" for c in CATEGORICAL)})
SELECT feature, value, count(*) AS n FROM cur
WHERE value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.feature = cur.feature AND k.value = cur.value)
GROUP BY feature, value
"""
