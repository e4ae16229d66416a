"""Training configurations and model fitting.

A configuration is a model type plus hyperparameter overrides named as the
service documents them; each name maps onto an MLlib parameter.  Logistic
regression minimises ``C * sum(w_i * loss_i) + 0.5 * |beta|^2`` with a free
intercept, which is MLlib's averaged objective with
``regParam = 1 / (C * sum(w))`` and no feature standardisation.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.operators.features import FeatureStats, preprocessing_model, preprocessing_stages
from churnlab.operators.forest import fit_forest
from churnlab.sources.tables import shared_dir
from churnlab.spec import CHURN, DATA_ERROR, VALIDATION_ERROR, ChurnError, FeatureSpec

MODEL_TYPES = ("logreg", "random_forest")

# Hyperparameter names accepted per model type.
ACCEPTED = {
    "logreg": ("C", "max_iter", "tol", "fit_intercept", "penalty", "l1_ratio", "class_weight",
               "solver", "n_jobs", "verbose", "random_state"),
    "random_forest": ("n_estimators", "max_depth", "random_state", "class_weight", "criterion",
                      "min_samples_leaf", "max_features", "bootstrap", "max_samples", "n_jobs", "verbose"),
}
# Names whose value must be a number (text there is a data error).
NUMERIC_PARAMS = ("C", "max_iter", "tol", "l1_ratio", "n_estimators", "max_depth", "random_state",
                  "min_samples_leaf", "max_samples", "n_jobs", "verbose")

LOGREG_MAX_ITER = 1000
LOGREG_TOL = 1e-9
FOREST_TREES = 100
FOREST_SEED = 42
# MLlib's deepest tree; an unlimited depth maps here.
FOREST_MAX_DEPTH = 30
# Deeper trees are grown by ``operators.forest``: MLlib passes over the table again for
# every few thousand nodes.
DEEPEST_IN_MLLIB = 5


@dataclass(frozen=True)
class TrainConfig:
    model_type: str = "logreg"
    hyperparameters: dict = field(default_factory=dict)


def parse_config(model_type: str | None, hyperparameters) -> TrainConfig:
    """Check a configuration; unknown types are validation errors, unknown or
    mistyped overrides are data errors."""
    mt = "logreg" if model_type is None else model_type
    if mt not in MODEL_TYPES:
        raise ChurnError(VALIDATION_ERROR, f"unknown model_type {model_type!r}")
    if isinstance(hyperparameters, str):
        try:
            hyperparameters = json.loads(hyperparameters)
        except ValueError as e:
            raise ChurnError(VALIDATION_ERROR, f"hyperparameters are not JSON: {e}") from e
    hp = {} if hyperparameters is None else hyperparameters
    if not isinstance(hp, dict):
        raise ChurnError(VALIDATION_ERROR, "hyperparameters must be an object")
    unknown = sorted(set(hp) - set(ACCEPTED[mt]))
    if unknown:
        raise ChurnError(DATA_ERROR, f"unknown hyperparameters for {mt}: {unknown}")
    for k, v in hp.items():
        if k in NUMERIC_PARAMS and isinstance(v, str):
            raise ChurnError(DATA_ERROR, f"hyperparameter {k} must be a number")
    return TrainConfig(mt, dict(hp))


def _number(hp: dict, name: str, default, kind=float, low=None, low_open=False):
    v = hp.get(name, default)
    if v is None:
        if name in hp and default is not None and name != "random_state":
            raise ChurnError(DATA_ERROR, f"hyperparameter {name} must be a number, not null")
        return None
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        raise ChurnError(DATA_ERROR, f"hyperparameter {name} must be a number")
    if kind is int and v != int(v):
        raise ChurnError(DATA_ERROR, f"hyperparameter {name} must be an integer")
    v = kind(v)
    if low is not None and (v <= low if low_open else v < low):
        raise ChurnError(DATA_ERROR, f"hyperparameter {name} is out of range")
    return v


def class_weight_map(hp: dict, train_counts: dict[int, int]) -> dict[int, float] | None:
    """Per-label row weights from ``class_weight``: 'balanced' gives
    n / (2 * n_label); a mapping gives its values (labels as keys)."""
    cw = hp.get("class_weight")
    if cw is None:
        return None
    if cw == "balanced":
        n = sum(train_counts.values())
        return {c: n / (2 * m) for c, m in train_counts.items() if m > 0}
    if isinstance(cw, dict):
        try:
            out = {int(c): float(w) for c, w in cw.items()}
        except (TypeError, ValueError) as e:
            raise ChurnError(DATA_ERROR, "class_weight must map labels to numbers") from e
        return {c: out.get(c, 1.0) for c in train_counts}
    raise ChurnError(DATA_ERROR, "class_weight must be 'balanced' or a mapping")


def build_classifier(config: TrainConfig, train_counts: dict[int, int], weighted: bool):
    """The MLlib estimator for a configuration (features 'features', label 'label')."""
    hp = config.hyperparameters
    common = {"featuresCol": "features", "labelCol": "label"}
    if weighted:
        common["weightCol"] = "weight"
    if config.model_type == "logreg":
        c = _number(hp, "C", 1.0, float, 0.0, low_open=True)
        weights = class_weight_map(hp, train_counts) or {k: 1.0 for k in train_counts}
        total_weight = sum(train_counts[k] * weights.get(k, 1.0) for k in train_counts)
        penalty = hp.get("penalty", "l2")
        elastic = {"l2": 0.0, "l1": 1.0}.get(penalty)
        if penalty == "elasticnet":
            elastic = _number(hp, "l1_ratio", None, float, 0.0)
            if elastic is None or elastic > 1:
                raise ChurnError(DATA_ERROR, "l1_ratio must lie in [0, 1] for an elastic-net penalty")
        reg = 0.0 if penalty in (None, "none") else 1.0 / (c * total_weight)
        if penalty not in (None, "none") and elastic is None:
            raise ChurnError(DATA_ERROR, f"unknown penalty {penalty!r}")
        fit_intercept = hp.get("fit_intercept", True)
        if not isinstance(fit_intercept, bool):
            raise ChurnError(DATA_ERROR, "fit_intercept must be true or false")
        return LogisticRegression(
            family="binomial",
            maxIter=_number(hp, "max_iter", LOGREG_MAX_ITER, int, 1),
            tol=_number(hp, "tol", LOGREG_TOL, float, 0.0),
            regParam=reg,
            elasticNetParam=elastic or 0.0,
            standardization=False,
            fitIntercept=fit_intercept,
            **common,
        )
    depth = _number(hp, "max_depth", None, int, 1)
    if depth is not None and depth > FOREST_MAX_DEPTH:
        raise ChurnError(DATA_ERROR, f"max_depth must be at most {FOREST_MAX_DEPTH}, or null for no limit of its own")
    criterion = hp.get("criterion", "gini")
    impurity = {"gini": "gini", "entropy": "entropy", "log_loss": "entropy"}.get(criterion)
    if impurity is None:
        raise ChurnError(DATA_ERROR, f"unknown criterion {criterion!r}")
    max_features = hp.get("max_features", "sqrt")
    if max_features is None:
        strategy = "all"
    elif max_features in ("sqrt", "log2"):
        strategy = max_features
    elif isinstance(max_features, bool):
        raise ChurnError(DATA_ERROR, "max_features must be 'sqrt', 'log2', a number or null")
    elif isinstance(max_features, int) and max_features >= 1:
        strategy = str(max_features)
    elif isinstance(max_features, float) and 0 < max_features <= 1:
        strategy = repr(max_features)
    else:
        raise ChurnError(DATA_ERROR, "max_features must be 'sqrt', 'log2', a number or null")
    bootstrap = hp.get("bootstrap", True)
    if not isinstance(bootstrap, bool):
        raise ChurnError(DATA_ERROR, "bootstrap must be true or false")
    n_train = sum(train_counts.values())
    max_samples = hp.get("max_samples")
    if max_samples is None:
        rate = 1.0
    elif isinstance(max_samples, float) and 0 < max_samples <= 1:
        rate = max_samples
    elif isinstance(max_samples, int) and not isinstance(max_samples, bool) and 1 <= max_samples <= n_train:
        rate = max_samples / n_train
    else:
        raise ChurnError(DATA_ERROR, "max_samples must be a share in (0, 1] or a row count")
    seed = _number(hp, "random_state", FOREST_SEED, int)
    return RandomForestClassifier(
        numTrees=_number(hp, "n_estimators", FOREST_TREES, int, 1),
        maxDepth=depth or FOREST_MAX_DEPTH,
        impurity=impurity,
        featureSubsetStrategy=strategy,
        bootstrap=bootstrap,
        subsamplingRate=rate,
        minInstancesPerNode=_number(hp, "min_samples_leaf", 1, int, 1),
        seed=FOREST_SEED if seed is None else seed,
        # A number per row and tree, held three times over, which outweighs the table for
        # many shallow trees.  Kept nodes are checkpointed every 10 levels.
        cacheNodeIds=(depth or FOREST_MAX_DEPTH) > DEEPEST_IN_MLLIB,
        checkpointInterval=10,
        **common,
    )


# Training rows per partition aimed at when spreading a forest fit.
FOREST_ROWS_PER_PARTITION = 200_000


def forest_partitions(n_rows: int) -> int:
    """Partitions for a forest fit.  Bootstrap samples are drawn per partition, so
    the number follows from the rows alone and never from the cluster."""
    return max(8, math.ceil(n_rows / FOREST_ROWS_PER_PARTITION))


def training_input(df: DataFrame, config: TrainConfig, train_counts: dict[int, int],
                   spec: FeatureSpec = CHURN, partitions: int | None = None) -> tuple[DataFrame, bool]:
    """The rows a fit reads: label as double and, when weighted, a weight.

    Forest fits draw bootstrap samples per partition, so the rows are spread
    over a fixed number of partitions by id and sorted within them: the same
    seed and rows then give the same forest however the input arrived.
    """
    weights = class_weight_map(config.hyperparameters, train_counts)
    out = df.withColumn("label", F.col(spec.label).cast("double"))
    if weights is not None:
        w = F.lit(1.0)
        for c, v in weights.items():
            w = F.when(F.col(spec.label) == c, F.lit(float(v))).otherwise(w)
        out = out.withColumn("weight", w)
    if config.model_type == "random_forest":
        n = partitions or forest_partitions(sum(train_counts.values()))
        out = out.repartition(n, spec.id_col).sortWithinPartitions(spec.id_col)
    return out, weights is not None


def fit_classifier(vectors: DataFrame, config: TrainConfig, train_counts: dict[int, int],
                   spec: FeatureSpec = CHURN) -> Model:
    """Fit the classifier alone, on rows whose ``features`` are assembled already."""
    shared_dir(vectors.sparkSession)  # checkpoint folder for iterative fits
    weights = class_weight_map(config.hyperparameters, train_counts)
    estimator = build_classifier(config, train_counts, weights is not None)
    if config.model_type == "random_forest" and estimator.getMaxDepth() > DEEPEST_IN_MLLIB:
        rows = vectors.withColumn("label", F.col(spec.label).cast("double"))
        return fit_forest(rows, estimator, weights, sum(train_counts.values()), spec.id_col)
    rows, _ = training_input(vectors, config, train_counts, spec)
    try:
        return estimator.fit(rows)
    except ChurnError:
        raise
    except Exception as e:  # a fit that fails on a hyperparameter value
        if "IllegalArgumentException" in type(e).__name__ or "requirement failed" in str(e):
            raise ChurnError(DATA_ERROR, f"fit failed: {e}") from e
        raise


def with_preprocessing(classifier: Model, stats: FeatureStats, spec: FeatureSpec = CHURN) -> PipelineModel:
    """One model from gap-free rows to probabilities."""
    return PipelineModel(stages=[*preprocessing_stages(stats, spec), classifier])


def fit_model(train: DataFrame, config: TrainConfig, stats: FeatureStats, train_counts: dict[int, int],
              spec: FeatureSpec = CHURN) -> PipelineModel:
    """Preprocessing and a classifier fitted on gap-free training rows."""
    vectors = preprocessing_model(stats, spec).transform(train)
    return with_preprocessing(fit_classifier(vectors, config, train_counts, spec), stats, spec)


def logreg_coefficients(model: PipelineModel, stats: FeatureStats, spec: FeatureSpec = CHURN) -> list[tuple]:
    """(position, name, coefficient): 0 is the intercept, then vector order."""
    lr = model.stages[-1]
    names = stats.vector_names(spec)
    coefs = lr.coefficients.toArray().tolist()
    return [(0, "intercept", float(lr.intercept))] + [(i + 1, n, float(c)) for i, (n, c) in enumerate(zip(names, coefs))]


