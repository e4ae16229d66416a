"""Removing long byte strings that already occurred earlier in the corpus.

Texts whose edges of copied passages differ are laid end to end in blocks and
indexed by a Burrows-Wheeler transform.  Starting from the empty string, breadth-
first backward extension visits the suffix intervals of ever longer strings; each
visit fixes a common-prefix length between two neighbours in suffix order, in
increasing order.  The search stops at the minimum length, and what is still
joined then shares at least that many bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.docs import NO_ID, flat_bytes, keyed, slices
from churnlab.llm.repeats import (
    WINDOWS,
    Kind,
    contested_texts,
    expanded,
    merged,
    names,
    parts_of,
    repeated_windows,
    windows_of,
)

#: Bytes of text that one index covers.
BLOCK_BYTES = 1 << 21
#: Landmarks with more variants than this are too large for one block; their
#: windows meet in a grouping by window hash instead.
BLOCK_VARIANTS = 5_000

RUNS = "landmark long, content long, earlier array<struct<a: int, b: int>>"
PIECES = "landmark long, content long, id long, start int, n int, piece binary"


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of a circular text in the order of the ``depth`` bytes that start there."""
    n = len(text)
    wrapped = np.concatenate([text, np.resize(text, 8)]).tobytes()
    key = np.ndarray(n, ">u8", wrapped, strides=(1,)).astype(np.uint64)
    known = 8
    while True:
        order = np.argsort(key)
        ranked = key[order]
        new = np.concatenate([[False], ranked[1:] != ranked[:-1]])
        if known >= depth or new.sum() == n - 1:
            return order
        rank = np.empty(n, dtype=np.uint64)
        rank[order] = np.cumsum(new).astype(np.uint64)
        step = min(known, depth - known)
        key = (rank << np.uint64(32)) | np.roll(rank, -step)
        known += step


def split_below(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Marks each place in suffix order that shares fewer than ``depth`` bytes with the one before it."""
    n = len(text)
    before = text[order - 1]
    by_byte = np.argsort(before, kind="stable")
    back = np.empty(n, dtype=np.int64)  # where the suffix that is one byte longer stands
    back[by_byte] = np.arange(n)
    same = np.concatenate([before[by_byte[1:]] == before[by_byte[:-1]], [False]])
    following = np.full(n, n, dtype=np.int64)
    following[by_byte[:-1][same[:-1]]] = by_byte[1:][same[:-1]]
    preceding = np.full(n, -1, dtype=np.int64)
    preceding[by_byte[1:][same[:-1]]] = by_byte[:-1][same[:-1]]

    split = np.zeros(n + 1, dtype=bool)
    split[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(depth):
        place, run = expanded(low, high - low)
        first = np.sort(back[place[preceding[place] < low[run]]])
        last = np.sort(back[place[following[place] >= high[run]]]) + 1
        new = ~split[last]
        low, high = first[new], last[new]
        if not len(high):
            break
        split[high] = True
    return split[:n]


def _repeats_in(block: pa.Table, length: int) -> pa.RecordBatch:
    """Runs of windows in each piece that start earlier in another piece of the block."""
    flat, bounds = flat_bytes(block.column("piece").combine_chunks())
    sizes = np.diff(bounds)
    starts = bounds[:-1] + np.arange(len(sizes))
    codes = np.zeros(256, dtype=np.uint8)
    used = np.unique(flat)  # UTF-8 never uses all byte values, so zero is free for the gap after each piece
    codes[used] = np.arange(1, len(used) + 1)
    text = np.zeros(len(flat) + len(sizes), dtype=np.uint8)
    text[expanded(starts, sizes)[0]] = codes[flat]

    order = suffix_order(text, length)
    group = np.empty(len(text), dtype=np.int64)
    group[order] = np.cumsum(split_below(text, order, length))
    place, piece = expanded(starts, block.column("n").to_numpy())
    group = group[place]
    shared = np.bincount(group)[group] > 1
    place, piece, group = place[shared], piece[shared], group[shared]
    ids, at = block.column("id").to_numpy()[piece], block.column("start").to_numpy()[piece] + place - starts[piece]
    by = np.lexsort((at, ids, group))
    head = np.flatnonzero(np.concatenate([[True], np.diff(group[by]) > 0])) if len(by) else by
    lead = by[np.repeat(head, np.diff(np.concatenate([head, [len(by)]])))]
    late = np.sort(by[(ids[by] != ids[lead]) | (at[by] != at[lead])])
    offset, piece = (place - starts[piece])[late], piece[late]
    return _runs(offset, piece, block)


def _runs(offset: np.ndarray, piece: np.ndarray, block: pa.Table) -> pa.RecordBatch:
    if not len(piece):
        new = end = piece
    else:
        new = np.flatnonzero(np.concatenate([[True], (np.diff(piece) != 0) | (np.diff(offset) != 1)]))
        end = np.concatenate([new[1:], [len(piece)]]) - 1
    owners, counts = np.unique(piece[new], return_counts=True)
    spans = pa.StructArray.from_arrays(
        [pa.array(offset[new].astype(np.int32)), pa.array((offset[end] + 1).astype(np.int32))], ["a", "b"]
    )
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), spans)
    keys = [pa.array(block.column(c).to_numpy()[owners]) for c in ("landmark", "content")]
    return pa.record_batch([*keys, lists], ["landmark", "content", "earlier"])


def _pieces(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            flat, bounds = flat_bytes(batch.column("body"))
            parts = parts_of(batch, bounds)
            sizes = parts.column("n") + length - 1
            place, _ = expanded(parts.at, sizes)
            pieces = pa.Array.from_buffers(
                pa.binary(),
                len(sizes),
                [None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.py_buffer(flat[place])],
            )
            own = [pa.array(parts.column(c)) for c in ("landmark", "content", "start", "n")]
            ids = pa.array(batch.column("id").to_numpy()[parts.row])
            yield pa.record_batch([*own[:2], ids, *own[2:], pieces], names(PIECES))

    return run


def _indexed(length: int):
    """Cuts rows sorted by landmark into blocks between landmarks and indexes each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in slices(batches, "piece", BLOCK_BYTES // 4):
            held.append(batch)
            size += int(flat_bytes(batch.column("piece"))[1][-1])
            if size >= BLOCK_BYTES:
                block = pa.Table.from_batches(held)
                marks = block.column("landmark").to_numpy()
                cut = int(np.argmax(marks == marks[-1]))  # the last landmark may go on
                if cut:
                    yield _repeats_in(block.slice(0, cut).combine_chunks(), length)
                    held, size = block.slice(cut).combine_chunks().to_batches(), 0
        if held:
            yield _repeats_in(pa.Table.from_batches(held).combine_chunks(), length)

    return run


def by_window_hash(texts: DataFrame, stretches: DataFrame, kind: Kind) -> DataFrame:
    """The same runs from grouping single windows by their hash, for landmarks with very many variants."""
    windows = contested_texts(texts, stretches, windows_of(kind), WINDOWS)
    first = windows.groupBy("head", "tail").agg(F.min(F.struct("id", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
    late = windows.join(first.where("n > 1"), ["head", "tail"]).where(F.struct("id", "at") > F.col("first"))
    return late.groupBy("landmark", "content").agg(
        F.transform(F.collect_set("o"), lambda o: F.struct(o.alias("a"), (o + 1).alias("b"))).alias("earlier")
    )


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Each document without the bytes covered by a ``length``-byte string that starts earlier.

    Earlier means in a smaller ``doc_id`` or at a smaller place of the same
    document, judged on the input.  Returns doc_id, n_bytes, removed (the maximal
    removed runs, in order) and kept (the other bytes, joined).  Null texts count
    as empty; a null doc_id comes after all others; rows equal in doc_id and text
    are one document and get equal results.
    """
    kind = Kind("byte", length, min(24, length), within=True)

    def index(texts: DataFrame, stretches: DataFrame) -> DataFrame:
        pieces = contested_texts(texts, stretches.where(f"variants <= {BLOCK_VARIANTS}"), _pieces(length), PIECES)
        blocks = pieces.repartition("landmark").sortWithinPartitions("landmark").mapInArrow(_indexed(length), RUNS)
        return blocks.unionByName(by_window_hash(texts, stretches.where(f"variants > {BLOCK_VARIANTS}"), kind))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            removed, kept = [], []
            for body, spans in zip(batch.column("body").to_pylist(), batch.column("spans"), strict=True):
                if not spans.is_valid:
                    removed.append([])
                    kept.append(body)
                    continue
                runs = merged(np.stack([spans.values.field(x).to_numpy() for x in "ab"], axis=1)).tolist()
                ends = [0, *(b for _, b in runs)]
                kept.append(b"".join(body[a:b] for a, b in zip(ends, [*(a for a, _ in runs), len(body)], strict=True)))
                removed.append([{"a": a, "b": b} for a, b in runs])
            sizes = pa.array(np.diff(flat_bytes(batch.column("body"))[1]))
            out = pa.struct([("a", pa.int32()), ("b", pa.int32())])
            yield pa.record_batch(
                [batch.column("id"), sizes, pa.array(removed, pa.list_(out)), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "removed", "kept"],
            )

    rows = keyed(docs)
    found = rows.select("row_key", "id", "body").join(repeated_windows(rows, kind, index), "row_key", "left")
    done = found.mapInArrow(cut, "id long, n_bytes long, removed array<struct<a: int, b: int>>, kept binary")
    return done.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "removed", "kept")
