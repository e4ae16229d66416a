"""Removing lines that many documents share, such as menus and licence notes.

Distinct line keys are counted once, then indexed in shards.  A shard places its
keys with a minimal perfect hash, so a fingerprint and a count array without gaps
hold all it knows.  Documents look their lines up in these arrays; line texts are
never shuffled.  The few keys that hold a ten-thousandth of all lines each go to
every task instead, so no shard gets a crowd of lookups for one key.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.docs import NO_ID, flat_bytes, keyed, slices, stored, with_text
from churnlab.llm.repeats import Rolling, folded_bytes, mixed, names, word_places

SHARD_KEYS = 200_000
#: Keys with at least this share of all lines; there can't be more than its inverse.
HOT_SHARE = 1e-4
MOST = 2**16 - 1

KEYS = "k1 long, k2 long, row_key long"
ARRAYS = "shard long, sizes array<int>, bits binary, prints binary, counts binary"


class Lines(NamedTuple):
    """All lines of a batch: bounds in its bytes, text number, and for those with a word two hashes of the key."""

    start: np.ndarray
    stop: np.ndarray
    doc: np.ndarray
    keyed: np.ndarray
    k1: np.ndarray
    k2: np.ndarray


def lines_of(column: pa.Array) -> Lines:
    flat, bounds = flat_bytes(column)
    breaks = np.flatnonzero(flat == 0x0A)
    start = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
    stop = np.sort(np.concatenate([bounds[1:], breaks]), kind="stable")
    per_text = np.searchsorted(breaks, bounds[1:]) - np.searchsorted(breaks, bounds[:-1]) + 1
    doc = np.repeat(np.arange(len(column)), per_text)
    first, last = word_places(flat, bounds)
    line = np.searchsorted(stop, first, side="right")  # the line that ends after the word's start
    keyed_lines, at = np.unique(line, return_index=True)
    end = last[np.concatenate([at[1:], [len(line)]]) - 1] if len(at) else at
    values = folded_bytes(flat)
    k1, k2 = (Rolling(values, base).of(first[at], end) for base in (0, 1))
    return Lines(start, stop, doc, keyed_lines, k1, k2)


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every distinct key of each document."""
    for batch in slices(batches):
        lines = lines_of(batch.column("body"))
        doc = lines.doc[lines.keyed]
        order = np.lexsort((lines.k2, lines.k1, doc))
        k1, k2, doc = lines.k1[order], lines.k2[order], doc[order]
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (doc[1:] != doc[:-1]) | (k1[1:] != k1[:-1]) | (k2[1:] != k2[:-1])
        own = pa.array(batch.column("row_key").to_numpy()[doc[new]])
        yield pa.record_batch([pa.array(k1[new].view(np.int64)), pa.array(k2[new].view(np.int64)), own], names(KEYS))


class PerfectHash:
    """Gives each of n distinct keys its own slot from 0 to n - 1.

    Keys alone at their place in a level's bit array stay there; the others try
    the next level.  A slot is the number of set bits before the key's own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.rank = np.cumsum(bits) - 1

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys + np.uint64(level * 0x632BE59BD9B4E019 % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        sizes, bits = [], [np.zeros(0, dtype=bool)]
        while len(keys):
            sizes.append(2 * len(keys))
            place = cls._place(keys, len(sizes), sizes[-1])
            alone = np.bincount(place, minlength=sizes[-1]) == 1
            bits.append(alone)
            keys = keys[~alone[place]]
        return cls(sizes, np.concatenate(bits))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; one that was never put in gets any slot, or -1."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes, 1):
            place = base + self._place(keys[left], level, size)
            here = self.bits[place]
            found[left[here]] = self.rank[place[here]]
            left, base = left[~here], base + size
        return found


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by shard, cut where the shard changes; a shard may come in several tables."""
    for batch in batches:
        shard = batch.column("shard").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
        yield from (pa.Table.from_batches([batch.slice(a, b - a)]) for a, b in zip(cuts, cuts[1:]) if b > a)


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def arrays(tables: list[pa.Table]) -> pa.RecordBatch:
        rows = pa.concat_tables(tables)
        k1, k2 = (rows.column(c).to_numpy().view(np.uint64) for c in ("k1", "k2"))
        index = PerfectHash.of(k1 ^ mixed(k2))
        slot = index.slots(k1 ^ mixed(k2))
        prints, counts = np.empty(len(k2), np.uint64), np.empty(len(k2), np.uint16)
        prints[slot] = k2
        counts[slot] = np.minimum(rows.column("count").to_numpy(), MOST)
        packed = [np.packbits(index.bits).tobytes(), prints.tobytes(), counts.tobytes()]
        return pa.record_batch(
            [pa.array([rows.column("shard")[0].as_py()]), pa.array([index.sizes], pa.list_(pa.int32())), *([x] for x in packed)],
            names(ARRAYS),
        )

    held: list[pa.Table] = []
    for table in _by_shard(batches):
        if held and held[0].column("shard")[0] != table.column("shard")[0]:
            yield arrays(held)
            held = []
        held.append(table)
    if held:
        yield arrays(held)


def _looked_up(least: int):
    """Keys found in at least ``least`` documents, among rows that follow their shard's arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_shard(batches):
            if rows.column("bits")[0].is_valid:
                own = {c: rows.column(c)[0].as_py() for c in ("sizes", "bits", "prints", "counts")}
                bits = np.unpackbits(np.frombuffer(own["bits"], np.uint8), count=sum(own["sizes"])).astype(bool)
                index = PerfectHash(own["sizes"], bits)
                prints, counts = np.frombuffer(own["prints"], np.uint64), np.frombuffer(own["counts"], np.uint16)
                rows = rows.slice(1)
            k1, k2 = (rows.column(c).to_numpy().view(np.uint64) for c in ("k1", "k2"))
            slot = index.slots(k1 ^ mixed(k2))
            often = (slot >= 0) & (prints[slot] == k2) & (counts[slot] >= least)
            yield from rows.select(["row_key", "k1"]).filter(pa.array(often)).to_batches()

    return run


def _without(hot: np.ndarray):
    """Each text without the lines whose keys are hot or listed for a text of its batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = lines_of(batch.column("body"))
            listed = batch.column("often").flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            gone = np.zeros(len(lines.start), dtype=bool)
            gone[lines.keyed] = np.isin(lines.k1, np.concatenate([hot, listed]))
            ends = np.searchsorted(lines.doc, np.arange(batch.num_rows + 1))
            total = np.diff(ends)
            dropped = np.diff(np.concatenate([[0], np.cumsum(gone)])[ends])
            bodies = batch.column("body").to_pylist()
            base = flat_bytes(batch.column("body"))[1]
            for i in np.flatnonzero(dropped).tolist():
                own = np.flatnonzero(~gone[ends[i] : ends[i + 1]]) + ends[i]
                spans = zip((lines.start[own] - base[i]).tolist(), (lines.stop[own] - base[i]).tolist(), strict=True)
                bodies[i] = b"\n".join([bodies[i][a:b] for a, b in spans])
            yield pa.record_batch(
                [batch.column("row"), pa.array(total), pa.array(dropped), pa.array(bodies, pa.binary())],
                ["row", "n_lines", "n_dropped", "kept"],
            )

    return run


def drop_shared_lines(docs: DataFrame, documents: int = 10) -> DataFrame:
    """Each document without the lines that at least ``documents`` documents hold.

    Lines are compared without white space at their ends and with A-Z lower-cased;
    blank lines always stay.  Returns row (the input row without its text),
    n_lines, n_dropped and kept (the other lines, joined by a line feed).  A null
    text is one empty line.  Every row counts as a document, repeated ones too.
    """
    if not 1 <= documents <= MOST:
        raise ValueError(f"documents must be from 1 to {MOST}")
    rows = keyed(docs)
    keys = rows.select("row_key", "body").mapInArrow(_line_keys, KEYS)
    counts = stored(keys.groupBy("k1", "k2").count(), "line-counts")
    distinct, lines = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("count"), F.lit(0))).first()
    share = max(documents, int(lines * HOT_SHARE) + 1)
    hot_keys = counts.where(F.col("count") >= share)
    hot = np.array([r.k1 for r in hot_keys.select("k1").collect()], dtype=np.int64).view(np.uint64)

    shard = F.pmod("k1", F.lit(distinct // SHARD_KEYS + 1)).alias("shard")
    parts = counts.select("*", shard).repartition("shard").sortWithinPartitions("shard")
    index = stored(parts.mapInArrow(_indexed, ARRAYS), "line-index")
    lookups = keys.where(~F.col("k1").isin(hot.view(np.int64).tolist())) if len(hot) else keys
    together = index.unionByName(lookups.select("*", shard), allowMissingColumns=True)
    often = (
        together.repartition("shard")
        .sortWithinPartitions("shard", F.col("bits").isNull())
        .mapInArrow(_looked_up(documents), "row_key long, k1 long")
        .groupBy("row_key")
        .agg(F.collect_set("k1").alias("often"))
    )
    rest = F.col("row").dropFields("text").alias("row")
    found = rows.select("row_key", "body", rest).join(often, "row_key", "left").select("body", "row", "often")
    schema = found.select("row").schema.add("n_lines", "long").add("n_dropped", "long").add("kept", "binary")
    return found.mapInArrow(_without(hot), schema)


def clean_lines(docs: DataFrame, documents: int = 10) -> DataFrame:
    """The documents without widely shared lines, columns unchanged."""
    return drop_shared_lines(docs, documents).select(*with_text("row", docs.columns, F.decode("kept", "UTF-8")))
