"""Grouping near-copies of documents with compressed MinHash sketches.

A sketch holds 256 registers.  Each is the smallest hash of the document's word
shingles under one hash function, kept as in floating point: its leading-zero
count and ten mantissa bits, two bytes in all.  Documents whose registers agree
throughout a band become candidates, the share of agreeing registers (corrected
for chance agreement of the short registers) estimates their similarity, and
pairs that may reach the threshold are compared on their full shingle sets.

Copies with equal sets are one node throughout.  In each band's bucket every node
is first compared with one hub only, which joins most of a large group.  Only nodes
that are still apart are then compared with each other, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.docs import NO_ID, keyed, slices, stored
from churnlab.llm.graph import components
from churnlab.llm.repeats import Rolling, mixed, names, units_of

REGISTERS = 256
BANDS = 32  # of four registers each
MANTISSA_BITS = 10
#: Nodes of one bucket that are compared with each other at once.
BLOCK = 2_000
#: Estimates may fall short of the truth by so many standard deviations.
MARGIN = 3.5

_SEEDS = np.random.default_rng(7).integers(0, 2**63, (2, REGISTERS), dtype=np.uint64)
_SEEDS[1] |= np.uint64(1)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """The distinct word shingles of each text as sorted hashes; a shorter text is one shingle."""
    values, bounds = units_of(column, "word", fold=True)
    sums = Rolling(values)
    grams = sums.grams(words) if len(values) >= words else values[:0]
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= words:
            sets.append(np.unique(grams[a : b - words + 1]))
        else:
            sets.append(sums.of(np.array([a]), np.array([b])) if b > a else grams[:0])
    return sets


def registers(shingles: np.ndarray) -> np.ndarray:
    """Leading-zero count and first mantissa bits of the smallest hash per register."""
    least = np.full(REGISTERS, 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(shingles), 512):
        part = (shingles[at : at + 512, None] ^ _SEEDS[0]) * _SEEDS[1]
        np.minimum(least, (part ^ (part >> np.uint64(29))).min(axis=0), out=least)
    bits = least.astype(np.float64).view(np.uint64)  # exponent and mantissa are what is wanted
    return (bits >> np.uint64(52 - MANTISSA_BITS)).astype(np.uint16)


def estimate(agreeing: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of agreeing registers of sets of n and m shingles."""
    chance = 0.72 / 2**MANTISSA_BITS * n * m / (n + m) ** 2.0
    return (agreeing - chance) / (1 - chance)


def _least_estimate(threshold: float) -> float:
    return threshold - MARGIN * (threshold * (1 - threshold) / REGISTERS) ** 0.5


SKETCH = "row_key long, id long, n long, node long, sketch binary"


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("body"), words)
            # Equal sets have equal sums of mixed hashes.
            nodes = np.array([mixed(mixed(s).sum(keepdims=True))[0] if len(s) else 0 for s in sets], dtype=np.uint64)
            yield pa.record_batch(
                [
                    batch.column("row_key"),
                    batch.column("id"),
                    pa.array(np.array([len(s) for s in sets], dtype=np.int64)),
                    pa.array(nodes.view(np.int64)),
                    pa.array([registers(s).tobytes() for s in sets], pa.binary()),
                ],
                names(SKETCH),
            )

    return run


def _as_registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = _as_registers(batch.column("sketch")).view(np.uint64)[:, :BANDS]
        band = np.arange(BANDS, dtype=np.uint64)
        buckets = mixed(keys ^ (band * np.uint64(0x9E3779B97F4A7C15))).ravel().view(np.int64)
        nodes = np.repeat(batch.column("node").to_numpy(), BANDS)
        bands = np.tile(band.astype(np.int32), batch.num_rows)
        yield pa.record_batch([pa.array(buckets), pa.array(bands), pa.array(nodes)], ["bucket", "band", "node"])


def _likely(threshold: float):
    """Keeps pairs (u, v, with sizes and sketches) whose estimate may reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = (_as_registers(batch.column("sketch_u")) == _as_registers(batch.column("sketch_v"))).mean(axis=1)
            sizes = [batch.column(c).to_numpy() for c in ("n_u", "n_v")]
            keep = pa.array(estimate(same, *sizes) >= _least_estimate(threshold))
            yield batch.select(["u", "v"]).filter(keep)

    return run


def _pairs_in_blocks(threshold: float):
    """Likely pairs of nodes from different groups among the rows of each block, which arrive together.
    A pair that shares several buckets is given in the first only."""
    floor = _least_estimate(threshold)

    def pairs(block: pa.Table) -> pa.RecordBatch:
        nodes, group, side, n = (block.column(c).to_numpy() for c in ("node", "component", "side", "n"))
        sketch = _as_registers(block.column("sketch").combine_chunks())
        keys, band = sketch.view(np.uint64)[:, :BANDS], block.column("band")[0].as_py()
        pair = block.column("pair")[0].as_py()
        left = np.flatnonzero(side == pair[0])
        right = np.flatnonzero(side == pair[1])
        found: list[np.ndarray] = []
        for at in range(0, len(left), 32):
            own = left[at : at + 32]
            near = estimate((sketch[own, None] == sketch[right]).mean(axis=2), n[own, None], n[right]) >= floor
            a, b = np.nonzero(near & (group[own, None] != group[right]))
            a, b = own[a], right[b]
            once = ((keys[a] == keys[b]).argmax(axis=1) == band) & ((nodes[a] < nodes[b]) | (pair[0] != pair[1]))
            found.append(np.stack([a[once], b[once]]))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), int)
        u, v = np.maximum(nodes[a], nodes[b]), np.minimum(nodes[a], nodes[b])
        return pa.record_batch([pa.array(u), pa.array(v)], ["u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if held and b > a and held[-1].column("block")[0].as_py() != keys[a]:
                    yield pairs(pa.Table.from_batches(held))
                    held = []
                if b > a:
                    held.append(batch.slice(a, b - a))
        if held:
            yield pairs(pa.Table.from_batches(held))

    return run


def _alike(words: int, percent: int):
    """Keeps pairs whose full shingle sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(iter([whole]), "body_u"):
                keep = []
                for a, b in zip(*(shingle_sets(batch.column(c), words) for c in ("body_u", "body_v")), strict=True):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(100 * both >= percent * (len(a) + len(b) - both))
                yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    return run


def _ends(pairs: DataFrame, nodes: DataFrame, columns: list[str]) -> DataFrame:
    """Pairs (u, v) with columns of both nodes."""
    for end in "uv":
        pairs = pairs.join(nodes.select(F.col("node").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in columns)), end)
    return pairs


def near_copies(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Documents linked by shingle sets whose Jaccard similarity is at least ``percent``.

    A-Z are lower-cased; a text of fewer than ``words`` words is one shingle; one
    without words, or null, links with nothing.  Returns row_key, doc_id,
    n_shingles, component_id (the smallest doc_id that links lead to, its own
    included) and kept (true for the document that has it).  Of
    documents that share the smallest doc_id, one text is kept; a null doc_id comes after all others.
    """
    threshold = percent / 100
    texts = keyed(docs).select("row_key", "id", "body")
    sketches = stored(texts.mapInArrow(_sketches(words), SKETCH), "sketches")
    nodes = stored(
        sketches.where("n > 0").groupBy("node").agg(F.min(F.struct("id", "row_key", "n", "sketch")).alias("first"))
        .select("node", "first.*"),
        "nodes",
    )
    buckets = nodes.select("node", "sketch").mapInArrow(_bands, "bucket long, band int, node long")
    hubs = buckets.join(nodes.select("node", "id"), "node").groupBy("bucket").agg(
        F.min(F.struct("id", "node"))["node"].alias("hub"), F.count(F.lit(1)).alias("size")
    )
    buckets = stored(buckets.join(hubs.where("size > 1"), "bucket"), "buckets")

    def confirmed(pairs: DataFrame, kind: str) -> DataFrame:
        pairs = stored(pairs, f"{kind}-candidates")
        asked = pairs.select(F.col("u").alias("node")).union(pairs.select("v")).distinct().join(nodes, "node")
        bodies = stored(
            asked.select("node", "row_key").join(texts.select("row_key", "body"), "row_key")
            .dropDuplicates(["node"]).select("node", "body"),
            "texts",
        )
        return stored(_ends(pairs, bodies, ["body"]).mapInArrow(_alike(words, percent), "u long, v long"), kind)

    stars = buckets.where("node != hub").select(F.col("node").alias("u"), F.col("hub").alias("v")).distinct()
    likely = _ends(stars, nodes, ["n", "sketch"]).mapInArrow(_likely(threshold), "u long, v long")
    links = confirmed(likely, "links-to-hubs")

    grouped = buckets.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = grouped.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    sides = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.hash("node"), sides)
    blocks = (
        grouped.join(apart.select("bucket"), "bucket")
        .select("bucket", "band", "node", "component", own.alias("side"), F.explode(F.sequence(F.lit(0), sides - 1)).alias("other"))
        .withColumn("pair", F.array(F.least("side", "other"), F.greatest("side", "other")))
        .withColumn("block", F.xxhash64("bucket", "pair"))
        .join(nodes.select("node", "n", "sketch"), "node")
        .repartition("block")
        .sortWithinPartitions("block")
        .select("block", "band", "pair", "side", "node", "component", "n", "sketch")
    )
    more = blocks.mapInArrow(_pairs_in_blocks(threshold), "u long, v long").distinct()
    links = links.unionByName(confirmed(more, "links-between-groups"))

    found = nodes.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = found.groupBy("component").agg(F.min(F.struct("id", "row_key")).alias("least"))
    labels = found.select("node", "component").join(least, "component").select(
        "node", F.col("least.id").alias("component_id"), F.col("least.row_key").alias("kept_key")
    )
    return (
        sketches.join(labels, "node", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .select(
            "row_key",
            F.nullif("id", F.lit(NO_ID)).alias("doc_id"),
            F.col("n").alias("n_shingles"),
            F.nullif("component_id", F.lit(NO_ID)).alias("component_id"),
            F.coalesce(F.col("row_key") == F.col("kept_key"), F.lit(True)).alias("kept"),
        )
    )


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """One document of each group of near-copies, that with the smallest doc_id, columns unchanged.

    Equal ids are told apart by their text, and of rows equal in both any one stays.
    Documents without words are no copies of each other.
    """
    rows = near_copies(docs, words, percent).groupBy("row_key", "kept").agg(F.count_if(F.col("n_shingles") > 0).alias("copies"))
    marks = stored(rows.where("not kept or copies > 1"), "copies")
    repeated = marks.where("kept").select("row_key")
    single = keyed(docs).join(marks.select("row_key"), "row_key", "left_anti")
    return single.unionByName(keyed(docs).join(repeated, "row_key").dropDuplicates(["row_key"])).select("row.*")
