"""Training, evaluation and scoring jobs.

Training jobs write their run log and models to a workspace, and scoring jobs take
the log whose newest run they should use.  Every job computes from the tables it is
given; nothing is remembered between jobs.
"""

from __future__ import annotations

import json
import os
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.columns import computed_once, failing_fields, round4, spread
from churnlab.functions.ordered import kept
from churnlab.operators import features, impute, metrics, score, split, train
from churnlab.plans.profiling import churn_rows
from churnlab.sources import payloads
from churnlab.sources.model_store import load_current_model, save_model
from churnlab.sources.run_log import METRIC_FIELDS, Run, append_run, append_runs, initialise_run_log, read_run_log
from churnlab.sources.tables import ACTIVE_CUSTOMERS, TRAINING_RUNS, TRAIN_REQUESTS, new_work_path, read_table, table_path
from churnlab.spec import CHURN, EMPTY_DATASET, ChurnError

TEST_SIZE = 0.2
SEED = 42


class Workspace(NamedTuple):
    """Where training jobs log their runs and save their models."""

    log_path: str
    models_dir: str


def new_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """A writable workspace in the shared folder whose log starts with the stored runs."""
    root = new_work_path(spark, "workspace")
    log = os.path.join(root, "runs")
    initialise_run_log(read_run_log(spark, table_path(data_dir, TRAINING_RUNS)), log)
    return Workspace(log, os.path.join(root, "models"))


# --- shared preparation ---------------------------------------------------------

@dataclass
class Prepared:
    """Labelled rows as model input with their side of the split: record_id,
    customer_id, churn, split and features.  They are held for all fits to share
    until ``release``."""

    vectors: DataFrame
    sizes: split.SplitSizes
    stats: features.FeatureStats

    @property
    def train(self) -> DataFrame:
        return self.vectors.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.vectors.where(F.col("split") == "test")

    def release(self) -> None:
        self.vectors.unpersist()


def labelled_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled rows without gaps, in the partitions of the stored table."""
    labelled = impute.labelled_rows(churn_rows(spark, data_dir))
    if labelled.isEmpty():
        raise ChurnError(EMPTY_DATASET, "no labelled rows to train on")
    return impute.fill_gaps(labelled, impute.compute_fills(labelled))


def held(rows: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows dealt out and kept: fits iterate over them many times, a block of
    them in each task.  What is only counted before comes straight from the stored table."""
    return spread(rows, churn_rows(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)


def prepare(spark: SparkSession, data_dir: str, test_size: float = TEST_SIZE, seed: int = SEED) -> Prepared:
    """Impute over all labelled rows, split, fit preprocessing on train and assemble
    every row's features once."""
    filled = labelled_filled(spark, data_dir)
    sizes = split.split_sizes(split.class_counts(filled), test_size)
    split.check_stratifiable(sizes)
    assigned = held(split.assign_split(filled, sizes, seed), spark, data_dir)
    try:
        stats = features.fit_feature_stats(assigned.where(F.col("split") == "train"))
        assembled = features.preprocessing_model(stats).transform(assigned)
        vectors = assembled.select("record_id", "customer_id", "churn", "split", "features").persist(StorageLevel.MEMORY_AND_DISK)
        vectors.count()
    finally:
        assigned.unpersist()
    return Prepared(vectors, sizes, stats)


# --- training -------------------------------------------------------------------

RUN_RESULT_SCHEMA = (
    "run_seq bigint, model_type string, hyperparameters string, accuracy double, f1 double, "
    "roc_auc double, n_train_rows bigint, n_test_rows bigint"
)


def train_and_log(spark: SparkSession, data_dir: str, workspace: Workspace, model_type: str | None = "logreg",
                  hyperparameters: str | dict | None = "{}", test_size: float = TEST_SIZE, seed: int = SEED) -> dict:
    """Train one configuration, evaluate it on the held-out side, save the model
    and append the run.  Rejections (empty input, unknown type or override)
    happen before anything is written."""
    text = hyperparameters if isinstance(hyperparameters, str) else json.dumps(hyperparameters or {})
    config = train.parse_config(model_type, hyperparameters)
    prepared = prepare(spark, data_dir, test_size, seed)
    try:
        classifier = train.fit_classifier(prepared.train, config, prepared.sizes.train)
        result = metrics.model_metrics(score.score(classifier, prepared.test, ("churn",))).first().asDict()
    finally:
        prepared.release()
    result |= {"n_train_rows": prepared.sizes.n_train, "n_test_rows": prepared.sizes.n_test}
    path = save_model(train.with_preprocessing(classifier, prepared.stats), workspace.models_dir)
    seq = append_run(spark, workspace.log_path, config.model_type, text, result, path)
    return {"run_seq": seq, "model_type": config.model_type, "hyperparameters": text, **result, "model_path": path}


def train_churn_model(spark: SparkSession, data_dir: str, model_type: str = "logreg", hyperparameters: str = "{}",
                      test_size: float = TEST_SIZE, seed: int = SEED, workspace: Workspace | None = None) -> DataFrame:
    """Train, evaluate, save and log one configuration; returns the logged run.
    Without a workspace the run goes to a new one, after the stored runs."""
    workspace = workspace or new_workspace(spark, data_dir)
    r = train_and_log(spark, data_dir, workspace, model_type, hyperparameters, test_size, seed)
    return spark.createDataFrame([tuple(r[c.split()[0]] for c in RUN_RESULT_SCHEMA.split(", "))], RUN_RESULT_SCHEMA)


# --- whole-table logistic regression ----------------------------------------------

def whole_table_logreg(spark: SparkSession, data_dir: str, c: float = 1.0,
                       class_weight: str | dict | None = None) -> tuple[PipelineModel, features.FeatureStats]:
    """Logistic regression fitted on every gap-filled labelled row, with scaling
    and categories from the same rows."""
    filled = held(labelled_filled(spark, data_dir), spark, data_dir)
    try:
        stats = features.fit_feature_stats(filled)
        config = train.parse_config("logreg", {"C": c, "class_weight": class_weight})
        return train.fit_model(filled, config, stats, split.class_counts(filled)), stats
    finally:
        filled.unpersist()


def train_logreg(spark: SparkSession, data_dir: str, c: float = 1.0,
                 class_weight: str | dict | None = None) -> DataFrame:
    """Coefficients of the L2 logistic regression fitted on all gap-filled
    training rows: intercept first, then vector order."""
    model, stats = whole_table_logreg(spark, data_dir, c, class_weight)
    return spark.createDataFrame(train.logreg_coefficients(model, stats),
                                 "position int, name string, coefficient double")


def valid_active(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(scorable current customers, rejected ones with ``bad_fields``)."""
    active = read_table(spark, data_dir, ACTIVE_CUSTOMERS)
    checked = active.withColumn("bad_fields", failing_fields(CHURN.table_order, CHURN.doubles))
    return (checked.where(F.size("bad_fields") == 0).drop("bad_fields"),
            checked.where(F.size("bad_fields") > 0).select("customer_id", "bad_fields"))


def _whole_table_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = whole_table_logreg(spark, data_dir)
    valid, _ = valid_active(spark, data_dir)
    return score.score(model, valid, ("customer_id",))


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probabilities of scorable current customers (whole-table model)."""
    return score.rounded_probabilities(_whole_table_scores(spark, data_dir), ("customer_id",))


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted churn class of scorable current customers (whole-table model)."""
    return _whole_table_scores(spark, data_dir).select("customer_id", "prediction")


def top_risk_customers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k current customers most likely to churn (ties: smaller id first).

    ``orderBy().limit(k)`` plans as a distributed top-k: each partition keeps
    its k best rows, so only k rows per partition move.
    """
    top = _whole_table_scores(spark, data_dir).orderBy(F.desc("prob_1"), F.asc("customer_id")).limit(k)
    from pyspark.sql import Window

    order = Window.orderBy(F.desc("prob_1"), F.asc("customer_id"))  # over k rows
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "customer_id",
                      round4("prob_1").alias("prob_1"))


# --- held-out evaluation and forests ------------------------------------------------

def held_out_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-side customers ranked by the default model trained on the other side."""
    prepared = prepare(spark, data_dir)
    try:
        classifier = train.fit_classifier(prepared.train, train.TrainConfig(), prepared.sizes.train)
        scored = kept(score.score(classifier, prepared.test, ("record_id", "customer_id", "churn")))
    finally:
        prepared.release()
    ranked = score.rank_by_probability(scored)
    return ranked.select("record_id", "customer_id", "churn", round4("prob_1").alias("prob_1"),
                         F.col("rank").cast("bigint").alias("rank"))


def train_random_forest(spark: SparkSession, data_dir: str, n_estimators: int = 100,
                        max_depth: int | None = None, seed: int = 42) -> DataFrame:
    """Random forest on the training side; test-side metrics."""
    hp = {"n_estimators": n_estimators, "max_depth": max_depth, "random_state": seed}
    config = train.parse_config("random_forest", hp)
    prepared = prepare(spark, data_dir)
    try:
        classifier = train.fit_classifier(prepared.train, config, prepared.sizes.train)
        m = metrics.model_metrics(score.score(classifier, prepared.test, ("churn",))).first()
    finally:
        prepared.release()
    return spark.createDataFrame(
        [(prepared.sizes.n_train, prepared.sizes.n_test, m["accuracy"], m["f1"], m["roc_auc"])],
        "n_train_rows bigint, n_test_rows bigint, accuracy double, f1 double, roc_auc double",
    )


# --- scoring with the current model ---------------------------------------------------

def score_active_customers(spark: SparkSession, data_dir: str, log_path: str, out_dir: str | None = None) -> DataFrame:
    """Score every scorable current customer with the newest model of a run log;
    rejected customers (a feature null or NaN) are written aside with their fields.
    Fails with ``model_not_trained`` when the log has no usable run."""
    model, _ = load_current_model(spark, log_path)
    out = out_dir or new_work_path(spark, "scores")
    valid, rejected = valid_active(spark, data_dir)
    rejected.write.mode("errorifexists").parquet(os.path.join(out, "rejected"))
    scored = score.score(model, valid, ("customer_id",))
    predictions = scored.select(
        "customer_id", "prediction", round4(1 - F.col("prob_1")).alias("prob_0"), round4("prob_1").alias("prob_1")
    )
    predictions.write.mode("errorifexists").parquet(os.path.join(out, "predictions"))
    return spark.read.parquet(os.path.join(out, "predictions"))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the default model, load it in a new session and score the scorable
    current customers with it, without refitting."""
    workspace = new_workspace(spark, data_dir)
    train_and_log(spark, data_dir, workspace)
    fresh = spark.newSession()
    loaded, _ = load_current_model(fresh, workspace.log_path)
    valid, _ = valid_active(fresh, data_dir)
    return score.score(loaded, valid, ("customer_id",)).select("customer_id", "prediction", "prob_1")


# --- submitted configurations -------------------------------------------------------------

def check_train_requests(requests: DataFrame) -> DataFrame:
    """Status of each submitted configuration: 'validation_error' (not an
    object, bad model_type, hyperparameters not an object), 'data_error'
    (override not accepted for the type, or text where a number belongs) or
    'valid'; with the effective model type."""
    payloads.accept_repeated_keys(requests.sparkSession)
    # The body is parsed in a step of its own, as the checks below name it often.
    rows = computed_once(requests.withColumn("_body", payloads.as_object(payloads.parsed(F.col("body")))))
    body = F.col("_body")
    has_type = F.map_contains_key(body, "model_type")
    mt_value = body["model_type"]
    mt = F.when(F.schema_of_variant(mt_value) == "STRING", F.try_variant_get(mt_value, "$", "string"))
    effective = F.when(has_type, mt).otherwise(F.lit("logreg"))
    has_hp = F.map_contains_key(body, "hyperparameters")
    hp = payloads.as_object(body["hyperparameters"])
    accepted = F.when(effective == "logreg", F.array(*[F.lit(n) for n in train.ACCEPTED["logreg"]])).otherwise(
        F.array(*[F.lit(n) for n in train.ACCEPTED["random_forest"]]))
    numeric = F.array(*[F.lit(n) for n in train.NUMERIC_PARAMS])
    bad_name = F.exists(F.map_keys(hp), lambda k: ~F.array_contains(accepted, k))
    bad_value = F.exists(
        F.map_keys(hp),
        lambda k: F.array_contains(numeric, k) & (F.schema_of_variant(F.element_at(hp, k)) == "STRING"),
    )
    invalid = (
        body.isNull()
        | (has_type & ~F.coalesce(effective.isin(*train.MODEL_TYPES), F.lit(False)))
        | (has_hp & hp.isNull())
    )
    status = (
        F.when(invalid, F.lit("validation_error"))
        .when(F.coalesce(bad_name | bad_value, F.lit(False)), F.lit("data_error"))
        .otherwise(F.lit("valid"))
    )
    return rows.select("config_id", "submitted_at", "body", status.alias("status"), F.when(~invalid, effective).alias("model_type"))


def validate_train_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and effective model type of each submitted training configuration."""
    return check_train_requests(read_table(spark, data_dir, TRAIN_REQUESTS)).select("config_id", "status", "model_type")


def overrides_as_written(body: str) -> str:
    """The text of a configuration's hyperparameters, ``{}`` without any; the last one counts."""
    decoder, text, at = json.JSONDecoder(), "{}", body.index("{") + 1
    gap = re.compile(r"[\s,:]*")
    while body[at := gap.match(body, at).end()] != "}":
        key, at = decoder.raw_decode(body, at)
        start = gap.match(body, at).end()
        _, at = decoder.raw_decode(body, start)
        if key == "hyperparameters":
            text = body[start:at]
    return text


#: Configurations fitted at the same time; each fit is a series of small jobs.
PARALLEL_FITS = 4


def train_from_requests(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Train each valid submitted configuration, logging successful runs in
    submission order; failures report their code and log nothing.

    The configurations are a small control table (one row per request).  A few are
    fitted at a time, all on the same assembled rows.  Each model is saved and scores
    the held-out rows as soon as it is fitted, so that none is kept; the metrics of
    all come from one pass over these scores.
    """
    checked = check_train_requests(read_table(spark, data_dir, TRAIN_REQUESTS))
    configs = checked.orderBy("submitted_at", "config_id").collect()
    workspace = workspace or new_workspace(spark, data_dir)
    scores = new_work_path(spark, "submitted-scores")

    def fitted(place: int, prepared: Prepared) -> tuple[str, str] | ChurnError:
        """The overrides and where the model is, or why there is none."""
        try:
            text = overrides_as_written(configs[place]["body"])
            config = train.parse_config(configs[place]["model_type"], text)
            classifier = train.fit_classifier(prepared.train, config, prepared.sizes.train)
        except ChurnError as e:
            return e
        score.score(classifier, prepared.test, ("churn",)).write.parquet(os.path.join(scores, f"place={place}"))
        return text, save_model(train.with_preprocessing(classifier, prepared.stats), workspace.models_dir)

    valid = [place for place, c in enumerate(configs) if c["status"] == "valid"]
    done, measured, sizes = {}, {}, {}
    if valid:
        prepared = prepare(spark, data_dir)
        try:
            with ThreadPoolExecutor(PARALLEL_FITS) as pool:
                done = dict(zip(valid, pool.map(lambda place: fitted(place, prepared), valid)))
        finally:
            prepared.release()
        sizes = {"n_train_rows": prepared.sizes.n_train, "n_test_rows": prepared.sizes.n_test}
    trained = [place for place in valid if not isinstance(done[place], ChurnError)]
    if trained:
        rows = metrics.model_metrics(spark.read.parquet(scores), group_cols=["place"]).collect()  # one for each run
        measured = {r["place"]: r.asDict() | sizes for r in rows}
    runs = [Run(configs[place]["model_type"], done[place][0], measured[place], done[place][1]) for place in trained]
    logged = dict(zip(trained, zip(append_runs(spark, workspace.log_path, runs), runs)))

    def answer(place: int) -> tuple:
        config_id = configs[place]["config_id"]
        if place not in logged:
            return (config_id, done[place].code if place in done else configs[place]["status"]) + (None,) * 8
        seq, run = logged[place]
        return (config_id, "trained", seq, run.model_type, run.hyperparameters, *[run.metrics[m] for m in METRIC_FIELDS])

    return spark.createDataFrame([answer(i) for i in range(len(configs))], f"config_id bigint, status string, {RUN_RESULT_SCHEMA}")
