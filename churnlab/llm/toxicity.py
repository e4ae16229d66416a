"""Scoring toxicity by two language models, one of toxic and one of ordinary texts.

Both are Kneser-Ney models: a word's count in its class is discounted, and the
saved probability goes to words by the number of different words they follow.  That
backoff is counted over the whole corpus and shared, so rare words, on which the
few labelled texts say little, weigh the same in both.  Only words whose share of
toxic documents differs by more than chance explains keep counts of their own.

A word is judged by the word before it where the two together tell more than each
alone: such pairs keep discounted counts per class, and what the discount saves goes
to the other words by their own probability.  A text's score comes from the
difference of its log-likelihoods per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.docs import flat_bytes, keyed, sampled, slices, stored
from churnlab.llm.repeats import Rolling, folded_bytes, mixed, names

DISCOUNT = 0.75
#: Labelled documents that a word or pair with counts of its own is in at least.
LEAST_DOCS = 3
#: Labelled documents that the calibration uses at most.
MOST_ROWS = 200_000
#: Labelled ids that are sent to every task; more are joined by a shuffle.
MOST_SENT = 2_000_000
#: Share of the labelled documents from which a pair is common.
COMMON = 1 / 200
#: Bits that tell which word pairs to count, a power of two; every task gets them.
MARKS = 1 << 26

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Ratios(NamedTuple):
    """Log-likelihood ratios by hash, sorted by it."""

    key: np.ndarray
    ratio: np.ndarray

    def of(self, keys: np.ndarray, other: np.ndarray | float) -> np.ndarray:
        """The ratio of each key, or ``other`` where it has none."""
        if not len(self.key):
            return np.broadcast_to(other, keys.shape)
        at = np.minimum(np.searchsorted(self.key, keys), len(self.key) - 1)
        return np.where(self.key[at] == keys, self.ratio[at], other)


def _ratios(key: np.ndarray, ratio: np.ndarray) -> Ratios:
    order = np.argsort(key)
    return Ratios(key[order], ratio[order])


NONE = Ratios(np.zeros(0, np.uint64), np.zeros(0))


class Model(NamedTuple):
    """Ratios of the words with counts of their own and of any other word, of words after
    a given one, of what a given word leaves to all others after it, and calibration."""

    word: Ratios
    other: float
    pair: Ratios = NONE
    rest: Ratios = NONE
    slope: float = 1.0
    shift: float = 0.0


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Runs of letters as hashes without regard to case, and the bounds of each text."""
    flat, bounds = flat_bytes(column)
    inside = np.concatenate([_LETTER[flat], [False]])
    opening = inside.copy()
    opening[1:] &= ~inside[:-1]
    cut = bounds[:-1][bounds[:-1] < len(flat)]
    opening[cut] = inside[cut]
    start = np.flatnonzero(opening)
    closing = np.flatnonzero(~inside)
    stop = closing[np.searchsorted(closing, start)]
    stop = np.minimum(stop, np.concatenate([start[1:], [len(flat)]]))
    return Rolling(folded_bytes(flat)).of(start, stop), np.searchsorted(start, bounds)


def _inner(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places of the words that follow another one in their text."""
    inner = np.ones(len(words), dtype=bool)
    inner[bounds[:-1][bounds[:-1] < len(words)]] = False
    return np.flatnonzero(inner)


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(word ^ mixed(before + np.uint64(1)))


CLASS_COUNTS = ("n0", "n1", "docs0", "docs1")
WORD_COUNTS = "word long, n0 long, n1 long, docs0 long, docs1 long"
PAIR_COUNTS = f"before long, {WORD_COUNTS}"


def _by_class(keys: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """One place of each distinct key, and its occurrences and documents by class."""
    order = np.lexsort((doc, keys))
    k, d = keys[order], doc[order]
    new = np.concatenate([[True], k[1:] != k[:-1]])[: len(k)]
    first = new | np.concatenate([[True], d[1:] != d[:-1]])[: len(k)]
    at, bad = np.flatnonzero(new), toxic[d]
    kinds = (~bad, bad, first & ~bad, first & bad)
    return order[at], [pa.array(np.add.reduceat(x.astype(np.int64), at) if len(at) else at) for x in kinds]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, bounds = _tokens(batch.column("body"))
        doc = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        at, counts = _by_class(words, doc, batch.column("toxic").to_numpy() == 1)
        yield pa.record_batch([pa.array(words[at].view(np.int64)), *counts], names(WORD_COUNTS))


def _marked(marks: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Which pairs ``marks`` has a bit for."""
    place = pairs & np.uint64(MARKS - 1)
    return (marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _pair_counts(marks: np.ndarray | None = None):
    """Counts by class of all pairs of a word and its predecessor, or of the marked ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, bounds = _tokens(batch.column("body"))
            doc = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            at = _inner(words, bounds)
            pair = _pair(words[at - 1], words[at])
            if marks is not None:
                chosen = _marked(marks, pair)
                at, pair = at[chosen], pair[chosen]
            one, counts = _by_class(pair, doc[at], batch.column("toxic").to_numpy() == 1)
            at = at[one]
            yield pa.record_batch([pa.array(words[at - 1].view(np.int64)), pa.array(words[at].view(np.int64)), *counts], names(PAIR_COUNTS))

    return run


def _common_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where the bits of common pairs are.  A pair that is in COMMON of all documents is in as
    large a share of some batch, so each batch can drop what is rare in it."""
    for batch in batches:
        found = []
        for part in slices(iter([batch])):
            words, bounds = _tokens(part.column("body"))
            at = _inner(words, bounds)
            found.append(_pair(words[at - 1], words[at]))
        pairs, times = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
        yield _places(pairs[times >= COMMON * batch.num_rows])


def _pair_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _places(_pair(*(batch.column(c).to_numpy().view(np.uint64) for c in ("before", "word"))))


def _places(pairs: np.ndarray) -> pa.RecordBatch:
    """Places of the pairs' bits; Spark's bitmaps count from 1."""
    return pa.record_batch([pa.array((pairs & np.uint64(MARKS - 1)).view(np.int64) + 1)], ["place"])


def _marks(places: DataFrame) -> np.ndarray:
    """A bit for each of the places.  There is a fixed number of bits: with very many pairs,
    others share theirs and are counted in vain, but none is missed."""
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    marks = np.zeros(MARKS // 8, np.uint8)
    for r in places.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(bits).toLocalIterator():
        marks[(r.part - 1) * len(r.bits) : r.part * len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return marks


def _telling_pairs(marked: DataFrame, counts: DataFrame, n_docs: int, share: float, least: float) -> DataFrame:
    """Pairs whose share of toxic documents differs from what their words suggest by more
    than ``least`` deviations, with the counts of both words (b_ and w_).

    Without enough toxic documents a pair can't be more toxic than its words by that
    much.  So pairs are counted in toxic documents first, which are few.  Only those with
    enough, and common ones, which may also be less toxic than their words, are counted in
    all labelled documents.
    """
    base = share / (1 - share)
    lean = F.log((F.col("docs1") + share) / (F.col("docs0") + 1 - share) / base)
    first, second = (counts.select(*[F.col(c).alias(f"{side}_{c}") for c in ("word", "n0", "n1")], lean.alias(f"{side}_lean")) for side in "bw")
    odds = base * F.exp(F.col("b_lean") + F.col("w_lean"))  # of a toxic document with the pair, if its words add up
    enough = F.col("docs1") >= least**2 * F.col("odds")
    seen = F.col("docs0") + F.col("docs1")

    def counted(docs: DataFrame, marks: np.ndarray | None = None) -> DataFrame:
        sums = [F.sum(c).alias(c) for c in CLASS_COUNTS]
        pairs = docs.select("body", "toxic").mapInArrow(_pair_counts(marks), PAIR_COUNTS).groupBy("before", "word").agg(*sums)
        known = pairs.join(first, pairs["before"] == first["b_word"]).join(second, pairs["word"] == second["w_word"])
        return known.withColumn("odds", odds)

    toxic = counted(marked.where("toxic = 1")).where(enough).select("before", "word")
    places = toxic.mapInArrow(_pair_places, "place long").unionByName(marked.select("body").mapInArrow(_common_places, "place long"))
    pairs = counted(marked, _marks(places)).where(enough | (seen >= COMMON * n_docs))
    expected = F.col("odds") / (1 + F.col("odds"))
    deviation = F.abs(F.col("docs1") - seen * expected) / F.sqrt(seen * expected * (1 - expected))
    return pairs.where((seen >= LEAST_DOCS) & (deviation > least))


def _followed(own: np.ndarray):
    """Pairs of a word and its predecessor, each once a batch; words not in ``own`` share the number 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, bounds = _tokens(batch.column("body"))
            at = _inner(words, bounds)
            pair, first = np.unique(_pair(words[at - 1], words[at]), return_index=True)
            word = words[at][first]
            word = np.where(np.isin(word, own), word, np.uint64(0))
            yield pa.record_batch([pa.array(word.view(np.int64)), pa.array(pair.view(np.int64))], ["word", "pair"])

    return run


def _difference(model: Model, column: pa.Array) -> np.ndarray:
    """Toxic less ordinary log-likelihood of each text, per word; 0 without words."""
    words, bounds = _tokens(column)
    ratio = np.array(model.word.of(words, model.other))
    if len(model.pair.key):
        at = _inner(words, bounds)
        ratio[at] = model.pair.of(_pair(words[at - 1], words[at]), ratio[at] + model.rest.of(words[at - 1], 0.0))
    sums = np.concatenate([[0.0], np.cumsum(ratio)])[bounds]
    return np.diff(sums) / np.maximum(np.diff(bounds), 1)


def _with_pairs(model: Model, pairs: pd.DataFrame, totals: tuple[int, int], mass: dict[int, tuple[float, float]]) -> Model:
    """The model with the ratios of words after a given one; ``mass`` has the words with probabilities of their own."""
    if not len(pairs):
        return model
    before, word = (pairs[c].to_numpy(np.int64).view(np.uint64) for c in ("before", "word"))
    common = (pairs["w_n0"] + pairs["w_n1"]).to_numpy(float) / sum(totals)
    alone = np.array([mass.get(w, (p, p * np.exp(model.other))) for w, p in zip(word.tolist(), common)])
    first, row, group = np.unique(before, return_index=True, return_inverse=True)
    after, left = [], []
    for kind, n in enumerate(("n0", "n1")):
        times = np.maximum(pairs[f"b_{n}"].to_numpy(float)[row], 1)
        kept = np.maximum(pairs[n].to_numpy(float) - DISCOUNT, 0) / times[group]
        left.append(np.maximum(1 - np.bincount(group, kept), DISCOUNT / (times + 1)))
        after.append(kept + left[-1][group] * alone[:, kind])
    return model._replace(pair=_ratios(_pair(before, word), np.log(after[1] / after[0])), rest=_ratios(first, np.log(left[1] / left[0])))


def _calibrated(model: Model, x: np.ndarray, y: np.ndarray) -> Model:
    """Slope and shift of a logistic curve through the labelled differences, by Newton steps."""
    scale = x.std() + 1e-9
    z = np.column_stack([x / scale, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = z.T @ (y - p) - 1e-2 * w
        w = w + np.clip(np.linalg.solve((z.T * (p * (1 - p))) @ z + 1e-2 * np.eye(2), slope), -2, 2)
    return model._replace(slope=float(w[0] / scale), shift=float(w[1]))


def train(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS) -> Model | None:
    """The two models from all documents labelled in ``toxic`` (0 or 1) and a backoff
    from the whole corpus, calibrated on about ``most_rows`` labelled documents at most.

    Returns None unless both classes have a document with words.
    """
    judged = labels.where("toxic in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").alias("toxic"))
    rows = keyed(docs).select("id", "body")
    n_judged = judged.count()
    marked = rows.join(F.broadcast(judged) if n_judged <= MOST_SENT else judged, "id")
    sums = [F.sum(c).alias(c) for c in CLASS_COUNTS]
    counts = stored(marked.select("body", "toxic").mapInArrow(_word_counts, WORD_COUNTS).groupBy("word").agg(*sums), "word-counts")
    types, n0, n1 = counts.agg(F.count(F.lit(1)), F.sum("n0"), F.sum("n1")).first()
    if not types or not n0 or not n1:
        return None
    d1, total = marked.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    share = d1 / total
    seen = F.col("docs0") + F.col("docs1")
    surprise = (F.col("docs1") - seen * share) / F.sqrt(seen * (share * (1 - share)))
    # The largest deviation to expect by chance among so many words.
    telling = counts.where((seen >= LEAST_DOCS) & (F.abs(surprise) > (2 * np.log(types)) ** 0.5))
    own = telling.select("word", "n0", "n1").toPandas()
    word = own["word"].to_numpy(np.int64).view(np.uint64)
    # Both models share the backoff, so sketches of the pairs, exact for rare words, are close enough.
    pairs = rows.select("body").mapInArrow(_followed(word), "word long, pair long")
    followed = {r.word: r.n for r in pairs.groupBy("word").agg(F.approx_count_distinct("pair").alias("n")).collect()}
    backoff = np.array([followed.get(w, 0) for w in own["word"]]) / max(1, sum(followed.values()))

    mass = []
    for c, n in (("n0", n0), ("n1", n1)):
        count = own[c].to_numpy(float)
        kinds = counts.where(F.col(c) > 0).count()
        mass.append(np.maximum(count - DISCOUNT, 0) / n + DISCOUNT * kinds / n * backoff + 1e-12)
    other = float(np.log(max(1e-9, 1 - mass[1].sum())) - np.log(max(1e-9, 1 - mass[0].sum())))
    model = Model(_ratios(word, np.log(mass[1] / mass[0])), other)

    if 0 < share < 1:
        pairs = _telling_pairs(marked, counts, total, share, (2 * np.log(n0 + n1)) ** 0.5).toPandas()
        model = _with_pairs(model, pairs, (n0, n1), dict(zip(word.tolist(), zip(*mass))))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([pa.array(_difference(model, batch.column("body"))), batch.column("toxic")], ["x", "toxic"])

    some = rows.join(F.broadcast(sampled(judged, "id", most_rows, n_judged)), "id")
    sample = some.select("body", F.col("toxic").cast("double").alias("toxic")).mapInArrow(compared, "x double, toxic double").toPandas()
    return _calibrated(model, sample["x"].to_numpy(), sample["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: Model | None) -> DataFrame:
    """row (the input row) and score, the probability that a text is toxic.

    A null text scores like an empty one, whose likelihoods are equal; without a
    model every score is 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = np.zeros(batch.num_rows)
            if model:
                score = 1 / (1 + np.exp(-np.clip(model.slope * _difference(model, batch.column("body")) + model.shift, -30, 30)))
            yield pa.record_batch([batch.column("row"), pa.array(score)], ["row", "score"])

    rows = keyed(docs).select("body", "row")
    return rows.mapInArrow(run, rows.select("row").schema.add("score", "double"))
