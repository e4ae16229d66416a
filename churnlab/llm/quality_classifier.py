"""Scoring document quality from trusted good texts and unlabelled ones.

Web corpora come with some texts known to be good and masses nobody has judged.
Positive-unlabelled learning fits a classifier to exactly that: the unlabelled risk
minus the positives' share of it stands for the risk on bad texts.  That difference
is kept from falling below zero, which is what overfitting would exploit.  The share
of good texts among the unlabelled (the class prior) is estimated beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.docs import flat_bytes, keyed, sampled, slices
from churnlab.llm.repeats import Rolling, folded_bytes, word_places

#: Documents of each kind, positive and unlabelled, that a fit uses at most.
MOST_ROWS = 20_000
HIDDEN = 24

_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>", b"|", b"!?", b".,;:", b"\n", b"{}[]()=_/\\\"'", bytes(range(128, 256)))
_CLASS_OF = np.zeros(256, dtype=np.uint8)
for _i, _bytes in enumerate(_CLASSES, 1):
    _CLASS_OF[list(_bytes)] = _i
FEATURES = len(_CLASSES) + 6


def features(column: pa.Array) -> np.ndarray:
    """Shares of character classes, sizes and repetition of each text, a row each."""
    flat, bounds = flat_bytes(column)
    n = len(column)
    text = np.repeat(np.arange(n), np.diff(bounds))
    classes = np.bincount(text * 16 + _CLASS_OF[flat], minlength=16 * n).reshape(n, 16)[:, 1 : len(_CLASSES) + 1]
    size = np.maximum(np.diff(bounds), 1)
    start, stop = word_places(flat, bounds)
    ends = np.searchsorted(start, bounds)
    words = np.diff(ends)
    hashes = Rolling(folded_bytes(flat)).of(start, stop)
    pairs = Rolling(hashes).grams(3) if len(hashes) > 3 else hashes[:0]
    distinct = np.ones((n, 2))
    for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
        if b - a > 3:
            distinct[i] = len(np.unique(hashes[a:b])) / (b - a) ** 0.9, len(np.unique(pairs[a : b - 2])) / (b - a - 2)
    length = np.bincount(np.repeat(np.arange(n), words), weights=stop - start, minlength=n) / np.maximum(words, 1)
    long_words = np.bincount(np.repeat(np.arange(n), words), weights=(stop - start) > 15, minlength=n) / np.maximum(words, 1)
    return np.column_stack([np.sqrt(classes / size[:, None]), np.log1p(words), words < 5, length, long_words, distinct])


class Model(NamedTuple):
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh(np.clip((x - self.mean) / self.scale, -6, 6) @ self.w1 + self.b1)
        return 1 / (1 + np.exp(-np.clip(hidden @ self.w2 + self.b2, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, seed: int = 1) -> Model:
    """Minimises the non-negative risk by gradient steps over random batches."""
    rng = np.random.default_rng(seed)
    both = np.concatenate([positive, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-6
    p, u = (np.clip((x - mean) / scale, -6, 6) for x in (positive, unlabelled))
    weights = [rng.normal(0, 0.3, (p.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)]
    first, second = [0.0] * 4, [0.0] * 4
    for step in range(1, steps + 1):
        xp, xu = p[rng.integers(0, len(p), 512)], u[rng.integers(0, len(u), 1024)]
        x = np.concatenate([xp, xu])
        hidden = np.tanh(x @ weights[0] + weights[1])
        score = 1 / (1 + np.exp(-(hidden @ weights[2] + weights[3])))
        sp, su = score[: len(xp)], score[len(xp) :]
        negative = -np.log(1 - su + 1e-9).mean() + prior * np.log(1 - sp + 1e-9).mean()
        if negative >= 0:
            slope = np.concatenate([prior * (sp - 1 - sp) / len(xp), su / len(xu)])
        else:  # step back from a risk that no set of bad texts could have
            slope = np.concatenate([prior * sp / len(xp), -su / len(xu)])
        back = slope[:, None] * weights[2] * (1 - hidden**2)
        slopes = [x.T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ slope + 1e-4 * weights[2], slope.sum(keepdims=True)]
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for i, g in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            weights[i] = weights[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return Model(mean, scale, *weights)


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        x = features(batch.column("body"))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * FEATURES, pa.int32()), pa.array(x.ravel()))
        yield pa.record_batch([lists], ["x"])


def _sample_features(rows: DataFrame, most: int) -> np.ndarray:
    """Features of at most about ``most`` rows, chosen by a hash of their key."""
    found = sampled(rows, "row_key", most, rows.count()).select("body").mapInArrow(_with_features, "x array<double>").toArrow().column("x").combine_chunks()
    return found.flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)


def train(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS) -> Model | None:
    """A model from documents labelled good (``quality`` 1) and a sample of all documents.

    The prior is the share of good ones among the labelled.  Without any good
    document there is no model.
    """
    judged = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    total, good = judged.agg(F.count(F.lit(1)), F.coalesce(F.sum("quality"), F.lit(0))).first()
    rows = keyed(docs).select("row_key", "id", "body")
    trusted = judged.where("quality = 1").select(F.col("doc_id").alias("id"))
    positive = _sample_features(rows.join(trusted, "id", "left_semi"), most_rows)
    unlabelled = _sample_features(rows, most_rows)
    if not len(positive):
        return None
    return fit(positive, unlabelled, min(0.99, good / total))


def score_quality(docs: DataFrame, model: Model | None) -> DataFrame:
    """row (the input row) and score, the probability that a text is good.

    Null texts are scored as empty ones; without a model every score is 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = model.score(features(batch.column("body"))) if model else np.full(batch.num_rows, 0.5)
            yield pa.record_batch([batch.column("row"), pa.array(score)], ["row", "score"])

    rows = keyed(docs).select("body", "row")
    return rows.mapInArrow(run, rows.select("row").schema.add("score", "double"))
