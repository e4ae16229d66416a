"""Drawing training documents in proportion to how much they resemble a target collection.

Both collections become bags of words and word sequences, hashed into a fixed number
of buckets.  How much more often the target fills a bucket is that bucket's gain, and
a document's weight is the sum over its features.  Random noise from a document's id
turns the highest scores into a draw without replacement by these weights.

A regular expression of the tokenizers library splits texts and tells each word's
place; nothing is trained.  Texts are split once: their bucket numbers are written to
the shared folder, where counting and weighing read them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from churnlab.llm.docs import keyed, slices, stored
from churnlab.llm.ranking import numbered

#: Characters between words: ASCII but for digits and lower-case letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
#: Characters that are split at a time; a longer text is cut between words.
PIECE = 1 << 20
#: Features whose bucket a task remembers.
REMEMBERED = 1_000_000


class Features(NamedTuple):
    """Runs of 1 to ``longest`` words in a row, each hashed to one of ``buckets`` numbers."""

    longest: int = 1
    buckets: int = 10_000

    def of(self, docs: DataFrame) -> DataFrame:
        """row_key, doc_id, n_words and buckets (one number for each feature, repeats included)."""
        rows = keyed(docs).select("row_key", F.col("row")["doc_id"].cast("long").alias("doc_id"), "body")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            split, known = Split(Regex(f"{BETWEEN}+"), "removed"), {}
            for batch in slices(batches):
                found: list[int] = []
                ends, words = [0], []
                for body in batch.column("body").to_pylist():
                    words.append(self._add(body.lower().decode("utf-8", "replace"), split, known, found))
                    ends.append(len(found))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(found, dtype=np.int32)))
                columns = [batch.column("row_key"), batch.column("doc_id"), pa.array(words, pa.int64()), lists]
                yield pa.record_batch(columns, ["row_key", "doc_id", "n_words", "buckets"])

        return rows.mapInArrow(run, "row_key long, doc_id long, n_words long, buckets array<int>")

    def _add(self, text: str, split: Split, known: dict[str, int], found: list[int]) -> int:
        """Adds the buckets of a text's features; returns its number of words."""
        n_words, before = 0, []
        for piece in pieces(text):
            places = [place for _, place in split.pre_tokenize_str(piece)]
            n_words += len(places)
            words = before + [piece[a:b] for a, b in places]
            for size in range(1, self.longest + 1):
                # Windows that end in words of the piece before are counted there.
                first = max(0, len(before) - size + 1)
                for window in zip(*(words[first + i :] for i in range(size))):
                    feature = " ".join(window)
                    bucket = known.get(feature)
                    if bucket is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        bucket = known[feature] = zlib.crc32(feature.encode()) % self.buckets
                    found.append(bucket)
            before = words[len(words) - self.longest + 1 :] if self.longest > 1 else []
        return n_words


def pieces(text: str) -> Iterator[str]:
    """The text in parts of about PIECE characters that no word crosses."""
    at = 0
    while len(text) - at > PIECE and (cut := re.compile(BETWEEN).search(text, at + PIECE)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket holds."""
    counts = features.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect()  # a row per bucket
    held = np.zeros(buckets)
    held[[r.bucket for r in counts]] = [r["count"] for r in counts]
    return held


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier the target is to fill each bucket,
    every bucket counted once more than it occurs."""
    n = len(corpus)
    ratio = (target + 1) * (corpus.sum() + n) / ((corpus + 1) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weighed(gain: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("buckets")
            sums = np.concatenate([[0], np.cumsum(gain[lists.flatten().to_numpy()])])
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            columns = [*(batch.column(c) for c in ("row_key", "doc_id", "n_words")), pa.array(np.diff(ends)), pa.array(np.diff(sums[ends]))]
            yield pa.record_batch(columns, ["row_key", "doc_id", "n_words", "n_features", "weight"])

    return run


def noise(seed: int, doc_id: Column) -> Column:
    """A thousand times a standard Gumbel value that depends on the seed and the id alone."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def drawn(
    docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20, features: Features = Features(), seed: int = 2024
) -> DataFrame:
    """How well each document fits the texts of ``target``, and its place in the draw.

    Returns row_key, doc_id, n_words, n_features, weight, score and rank.  Of the
    documents with ``least_words`` words, ``percent`` in a hundred (rounded down)
    with the highest scores are drawn and ranked from 1; equal scores go by the
    smaller doc_id, missing ids last.  Other documents have no rank.  Null and empty
    texts have no features and weight 0.  Repeated rows are ranked one by one.
    """
    own = stored(features.of(docs), "word-buckets")
    wanted = features.of(target.select(F.lit(0).alias("doc_id"), "text"))
    gain = gains(histogram(wanted, features.buckets), histogram(own, features.buckets))
    weighed = own.mapInArrow(_weighed(gain), "row_key long, doc_id long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + noise(seed, F.col("doc_id"))), "importance")
    fit = F.col("n_words") >= least_words
    most = scored.where(fit).count() * percent // 100
    order = [(~fit).asc(), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row_key")]
    ranked = numbered(scored, order, "rank")
    return ranked.withColumn("rank", F.when(fit & (F.col("rank") <= most), F.col("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int, **options: object) -> DataFrame:
    """The drawn documents, columns unchanged.  Rows that agree in id and text stay or go together."""
    kept = drawn(docs, target, percent, **options).where("rank is not null").select("row_key").distinct()
    return keyed(docs).join(kept, "row_key", "left_semi").select("row.*")
