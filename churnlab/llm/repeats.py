"""Finding every window of text that also occurs earlier in the corpus.

Exact duplicate removal asks, for each run of ``window`` units (bytes or words),
whether the same run starts earlier anywhere.  Comparing all windows would
multiply the corpus, so windows are grouped by a landmark they contain:

1. Every window holds a *landmark*: the unit gram in it whose hash is smallest.
   Equal windows hold equal landmarks at equal places, and neighbouring windows
   mostly share one, so a landmark stands for about forty windows of bytes.
2. Landmarks seen only once are dropped: their windows are unique.
3. A *stretch* is the text of all windows in a row that share a landmark.  Whole
   copies have equal stretches; these meet in one count with their first place.
4. Only where one landmark has different stretches (the edges of copied
   passages) do windows need comparing: an ``index`` given by the caller does it.

All counts and joins are on hashes that Spark shuffles, so a passage held by a
third of all documents is combined before the shuffle and its join can be split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.docs import flat_bytes, slices, stored

_BASE = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)
_PLACE = np.uint64((1 << 26) - 1)
_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}
_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False


class Kind(NamedTuple):
    """What is compared: windows of so many units, landmarks of ``gram`` units."""

    unit: str  # "byte" or "word"
    window: int
    gram: int
    within: bool  # does an earlier start in the same document count too?


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a base modulo 2^64 and of its inverse, at least n of each."""
    if base not in _POWERS or len(_POWERS[base][0]) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        pair = []
        for b in (int(_BASE[base]), pow(int(_BASE[base]), -1, 2**64)):
            steps = np.full(size, b, dtype=np.uint64)
            steps[0] = 1
            pair.append(np.multiply.accumulate(steps))
        _POWERS[base] = (pair[0], pair[1])
    return _POWERS[base]


def mixed(x: np.ndarray) -> np.ndarray:
    """Hash values whose every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Rolling:
    """Hashes of any runs of a sequence of 64-bit values, from running sums."""

    def __init__(self, values: np.ndarray, base: int = 0):
        self.powers, self.inverse = _powers(base, len(values) + 1)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.inverse[start])

    def grams(self, n: int) -> np.ndarray:
        """The hash of each run of n values."""
        count = len(self.sums) - n
        return mixed((self.sums[n:] - self.sums[:count]) * self.inverse[:count])


def word_places(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and stop of every word in the texts that lie end to end in ``flat``."""
    inside = _WORD_BYTE[flat]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(flat))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def folded_bytes(flat: np.ndarray) -> np.ndarray:
    """Bytes as 64-bit values, A-Z like a-z."""
    return _FOLDED[flat]


def units_of(column: pa.Array, unit: str, fold: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The units of all texts in a row as 64-bit values, and the bounds of each text.
    With ``fold``, A-Z count as a-z."""
    flat, bounds = flat_bytes(column)
    values = folded_bytes(flat) if fold else _VALUES[flat]
    if unit == "byte":
        return values, bounds
    start, stop = word_places(flat, bounds)
    return Rolling(values).of(start, stop), np.searchsorted(start, bounds)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done * 2 <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[: len(x) - (width - done)], x[width - done :]) if done < width else x


class Stretches(NamedTuple):
    """Windows in a row that share a landmark: text number, landmark hash, and the
    first and one past the last window start, counted over all texts."""

    doc: np.ndarray
    landmark: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def stretches(sums: Rolling, bounds: np.ndarray, kind: Kind) -> Stretches:
    n = len(sums.sums) - 1
    if n < kind.window:
        empty = np.zeros(0, np.int64)
        return Stretches(empty, empty.astype(np.uint64), empty, empty)
    if n > int(_PLACE):
        raise ValueError("a single text is longer than 64 million units")
    grams = sums.grams(kind.gram)
    places = np.arange(len(grams), dtype=np.uint64)
    least = _sliding_min((grams & ~_PLACE) | places, kind.window - kind.gram + 1) & _PLACE
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(least)]
    start = np.flatnonzero(np.arange(len(least)) + kind.window <= bounds[1:][doc])
    if not len(start):
        return Stretches(start, start.astype(np.uint64), start, start)
    mark, own = least[start], doc[start]
    new = np.flatnonzero(np.concatenate([[True], (mark[1:] != mark[:-1]) | (own[1:] != own[:-1])]))
    end = np.concatenate([new[1:], [len(start)]]) - 1
    return Stretches(own[new], grams[mark[new].astype(np.int64)], start[new], start[end] + 1)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


STRETCH = "landmark long, content long, id long, row_key long, start int, n int"


def _stretches(kind: Kind) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each stretch, with a hash of its whole content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, bounds = units_of(batch.column("body"), kind.unit)
            sums = Rolling(values)
            found = stretches(sums, bounds, kind)
            yield pa.record_batch(
                [
                    _signed(found.landmark),
                    _signed(Rolling(values, 1).of(found.start, found.stop - 1 + kind.window)),
                    pa.array(batch.column("id").to_numpy()[found.doc]),
                    pa.array(batch.column("row_key").to_numpy()[found.doc]),
                    pa.array((found.start - bounds[found.doc]).astype(np.int32)),
                    pa.array((found.stop - found.start).astype(np.int32)),
                ],
                names(STRETCH),
            )

    return run


def names(schema: str) -> list[str]:
    return [x.split()[0] for x in schema.split(", ")]


def repeated_windows(rows: DataFrame, kind: Kind, index: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """row_key and spans (array of first and one past last unit) that repeated windows cover.

    ``rows`` comes from :func:`churnlab.llm.docs.keyed`.  ``index`` gets the texts
    and the stretches whose landmark has different stretches; it returns
    landmark, content and ``earlier``, the runs of windows in a stretch that first occur in another one.
    """
    if kind.window < 2:
        raise ValueError("a window needs two units or more")
    texts = rows.select("row_key", "id", "body")
    found = texts.mapInArrow(_stretches(kind), STRETCH)
    often = stored(found.groupBy("landmark").count().where("count > 1").select("landmark"), "landmarks")
    places = stored(found.join(often, "landmark"), "stretches")

    first = places.groupBy("landmark", "content").agg(
        F.min(F.struct("id", "start", "row_key", "n")).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    kinds = stored(first.select("landmark", "content", "copies", "first.*"), "kinds")
    contested = kinds.groupBy("landmark").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")
    earlier = index(texts, kinds.join(contested, "landmark"))
    known = (
        kinds.select("landmark", "content", "copies", F.col("id").alias("id0"), F.col("start").alias("start0"))
        .join(earlier, ["landmark", "content"], "left")
        .where("copies > 1 or earlier is not null")
    )
    later = F.col("id") != F.col("id0")
    if kind.within:
        later |= F.col("start") != F.col("start0")
    whole = F.array(F.struct(F.lit(0).alias("a"), F.col("n").alias("b")))
    runs = F.when(later, whole).otherwise(F.col("earlier"))
    return (
        places.join(known, ["landmark", "content"])
        .select("row_key", "start", F.explode(runs).alias("run"))
        .groupBy("row_key")
        .agg(
            F.collect_list(
                F.struct(
                    (F.col("start") + F.col("run.a")).alias("a"),
                    (F.col("start") + F.col("run.b") + (kind.window - 1)).alias("b"),
                )
            ).alias("spans")
        )
    )


def contested_texts(texts: DataFrame, stretches: DataFrame, cut: Callable, schema: str) -> DataFrame:
    """Texts joined with the stretches first found in them, as ``parts``, and handed to ``cut``."""
    parts = stretches.groupBy("row_key").agg(
        F.collect_list(F.struct("landmark", "content", "start", "n")).alias("parts")
    )
    return texts.join(parts, "row_key").mapInArrow(cut, schema)


class Parts(NamedTuple):
    """The listed stretches of a batch of texts: row in the batch, place in its values, and their own columns."""

    row: np.ndarray
    at: np.ndarray
    table: pa.StructArray

    def column(self, name: str) -> np.ndarray:
        return self.table.field(name).to_numpy(zero_copy_only=False)


def parts_of(batch: pa.RecordBatch, bounds: np.ndarray) -> Parts:
    column = batch.column("parts")
    sizes = np.diff(column.offsets.to_numpy())
    row = np.repeat(np.arange(batch.num_rows), sizes)
    table = column.flatten()
    return Parts(row, bounds[row] + table.field("start").to_numpy(), table)


def expanded(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place of runs given by start and size, and the number of its run."""
    run = np.repeat(np.arange(len(start)), size)
    return np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size) + start[run], run


WINDOWS = "head long, tail long, id long, at int, landmark long, content long, o int"


def windows_of(kind: Kind) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each window of the listed stretches: the hashes of all but its last
    and of all but its first unit, which together identify it, and its places in
    text and stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, bounds = units_of(batch.column("body"), kind.unit)
            parts = parts_of(batch, bounds)
            place, part = expanded(parts.at, parts.column("n"))
            row, sums = parts.row[part], Rolling(values)
            yield pa.record_batch(
                [
                    _signed(sums.of(place, place + kind.window - 1)),
                    _signed(sums.of(place + 1, place + kind.window)),
                    pa.array(batch.column("id").to_numpy()[row]),
                    pa.array((place - bounds[row]).astype(np.int32)),
                    pa.array(parts.column("landmark")[part]),
                    pa.array(parts.column("content")[part]),
                    pa.array((place - parts.at[part]).astype(np.int32)),
                ],
                names(WINDOWS),
            )

    return run


def merged(spans: np.ndarray) -> np.ndarray:
    """Overlapping and touching spans joined, in order."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > reach[:-1]]))
    return np.stack([spans[new, 0], reach[np.concatenate([new[1:], [len(spans)]]) - 1]], axis=1)
