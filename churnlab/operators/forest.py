"""Random forests of deep trees.

MLlib counts every open node of a level on all partitions, so a tree that grows until
its leaves are pure costs a pass over the table for every few thousand nodes.  Here only
the nodes at the top, which hold too many rows for one task, are split from counts of all
partitions.  Below them the drawn rows of each tree are grouped by the node they reach,
and each group grows its part of the tree by itself.

The rules are MLlib's: binned features, a random choice of features at each node, rows
drawn with replacement for each tree, no split without a gain, and leaves below one node
that predict the same class joined.  The trees are a table, never held in one place.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.sources.tables import new_work_path

#: A node with more drawn rows than this is split from counts of all partitions.
ROWS_IN_ONE_TASK = 250_000
#: Rows handled at a time within a task.
BLOCK_ROWS = 65_536
#: Probabilities are added up in whole parts of this size, so that their order does not matter.
PARTS = 2**40
#: Trees of at most this size in all are sent to every task that scores rows.
SMALL_FOREST_BYTES = 32_000_000

#: Rows with feature <= bin go to node ``left``, others to the one after it; leaves have 0
#: there.  ``ones`` is the share of class 1; in the top of a tree it is missing where a
#: group of rows continues the tree.
NODE = np.dtype([("feature", "<i2"), ("bin", "u1"), ("left", "<i4"), ("ones", "<f8")])
PART = "tree int, node int, nodes binary"


class Rules(NamedTuple):
    """How trees grow."""

    bins: np.ndarray  # of each feature
    tried: int  # features at each node
    weights: tuple[float, float]  # of a row of each class
    entropy: bool
    least: int  # drawn rows in a leaf
    depth: int
    seed: int


class Splits(NamedTuple):
    """The best split of each node; ``gains`` is false where none gains anything."""

    gains: np.ndarray
    feature: np.ndarray
    bin: np.ndarray
    left: np.ndarray  # drawn rows by class and node
    right: np.ndarray


# --- growing --------------------------------------------------------------------------

def chosen_features(n_nodes: int, rules: Rules, *place: int) -> tuple[np.ndarray, np.ndarray]:
    """The features tried at each node of one level, and where the counts of their bins start."""
    order = np.random.default_rng([rules.seed % 2**63, *place]).random((n_nodes, len(rules.bins)), np.float32)
    chosen = order.argpartition(rules.tried - 1, axis=1)[:, : rules.tried]
    ends = rules.bins[chosen].ravel().cumsum()
    return chosen, np.concatenate([[0], ends]).astype(np.int64)


def bin_counts(cells: np.ndarray, labels: np.ndarray, times: np.ndarray, at: np.ndarray, chosen: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Drawn rows by class and bin of the features tried at each row's node."""
    flat, width, base = cells.reshape(-1), cells.shape[1], starts[:-1].reshape(chosen.shape)
    out = np.zeros(2 * starts[-1])
    step = max(BLOCK_ROWS // 4, len(out))  # so that a part stays in the processor's cache
    for i in range(0, len(at), step):
        node, row = at[i : i + step], np.arange(i, min(i + step, len(at)))
        keys = flat.take(chosen.take(node, axis=0) + (row * width)[:, None]) + base.take(node, axis=0)
        keys += (labels[i : i + step] * starts[-1])[:, None]
        out += np.bincount(keys.ravel(), np.repeat(times[i : i + step], chosen.shape[1]), len(out))
    return out.reshape(2, -1)


def purity(zeros: np.ndarray, ones: np.ndarray, rules: Rules) -> np.ndarray:
    """Grows as the classes separate; the gain of a split is what both sides have more than the whole."""
    a, b = zeros * rules.weights[0], ones * rules.weights[1]
    total = np.maximum(a + b, 1e-300)
    if rules.entropy:
        return sum(x * np.log(np.maximum(x, 1e-300) / total) for x in (a, b))
    return (a * a + b * b) / total


def best_splits(counts: np.ndarray, chosen: np.ndarray, starts: np.ndarray, rules: Rules) -> Splits:
    tried = chosen.shape[1]
    before = np.concatenate([np.zeros((2, 1)), counts.cumsum(axis=1)], axis=1)
    first = starts[:-1:tried]
    totals = before[:, starts[1::tried]] - before[:, first]
    left = before[:, 1:] - np.repeat(before[:, starts[:-1]], np.diff(starts), axis=1)
    cells = np.diff(starts[::tried])
    right = np.repeat(totals, cells, axis=1) - left
    value = purity(*left, rules) + purity(*right, rules)
    value[np.minimum(left.sum(axis=0), right.sum(axis=0)) < rules.least] = -np.inf
    most = np.maximum.reduceat(value, first)
    hits = np.flatnonzero(value == np.repeat(most, cells))
    best = hits[np.searchsorted(hits, first)]
    part = np.searchsorted(starts, best, "right") - 1
    gains = most - purity(*totals, rules) > 1e-12 * totals.sum(axis=0)
    return Splits(gains, chosen.ravel()[part], best - starts[part], left[:, best], right[:, best])


def leaves(totals: np.ndarray, rules: Rules) -> np.ndarray:
    """Nodes with these drawn rows by class, as leaves."""
    nodes = np.zeros(totals.shape[1], NODE)
    weighed = totals * np.array(rules.weights)[:, None]
    nodes["ones"] = weighed[1] / np.maximum(weighed.sum(axis=0), 1e-300)
    return nodes


def may_split(totals: np.ndarray, depth: int, rules: Rules) -> np.ndarray:
    return (totals.min(axis=0) > 0) & (totals.sum(axis=0) >= 2 * rules.least) & (depth < rules.depth)


def split_nodes(nodes: np.ndarray, where: np.ndarray, found: Splits, next_node: int) -> np.ndarray:
    """Enter the splits that gain something; returns the children's drawn rows by class."""
    into = where[found.gains]
    nodes["feature"][into], nodes["bin"][into] = found.feature[found.gains], found.bin[found.gains]
    nodes["left"][into] = next_node + 2 * np.arange(len(into))
    return np.stack([found.left[:, found.gains], found.right[:, found.gains]], axis=2).reshape(2, -1)


def joined(levels: list[np.ndarray]) -> np.ndarray:
    """One array of all levels, in which leaves below one node that predict the same class are that node."""
    nodes = np.concatenate(levels)
    gone = np.zeros(len(nodes), bool)
    end = len(nodes)
    for level in reversed(levels):
        inner = end - len(level) + np.flatnonzero(nodes["left"][end - len(level) : end])
        end -= len(level)
        a = nodes["left"][inner]
        same = (nodes["left"][a] == 0) & (nodes["left"][a + 1] == 0) & ((nodes["ones"][a] > 0.5) == (nodes["ones"][a + 1] > 0.5))
        nodes["left"][inner[same]] = 0
        gone[a[same]] = gone[a[same] + 1] = True
    place = np.cumsum(~gone) - 1
    nodes["left"] = np.where(nodes["left"] > 0, place[nodes["left"]], 0)
    return nodes[~gone]


def grown(cells: np.ndarray, labels: np.ndarray, times: np.ndarray, depth: int, rules: Rules, *place: int) -> np.ndarray:
    """The nodes that continue a tree, whose root is at ``depth``, for these drawn rows."""
    totals = np.bincount(labels, times, 2).reshape(2, 1)
    at = np.zeros(len(labels), np.int64)
    levels, n_nodes = [], 0
    while totals.shape[1]:
        level = leaves(totals, rules)
        levels.append(level)
        n_nodes += len(level)
        open_ = may_split(totals, depth, rules)
        if not open_.any():
            break
        rows = np.flatnonzero(np.append(open_, False)[at])
        cells, labels, times = cells.take(rows, axis=0), labels.take(rows), times.take(rows)
        at = (np.cumsum(open_) - 1)[at.take(rows)]
        chosen, starts = chosen_features(int(open_.sum()), rules, *place, depth)
        found = best_splits(bin_counts(cells, labels, times, at, chosen, starts), chosen, starts, rules)
        totals = split_nodes(level, np.flatnonzero(open_), found, n_nodes)
        right = cells.reshape(-1).take(found.feature.take(at) + np.arange(len(at)) * cells.shape[1]) > found.bin.take(at)
        child = np.where(found.gains, 2 * (np.cumsum(found.gains) - 1), totals.shape[1])  # rows that stay lie beyond the last
        at = np.minimum(child.take(at) + right, totals.shape[1])
        depth += 1
    return joined(levels)


def reached(nodes: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """The leaf of each row."""
    at = np.zeros(len(cells), np.int64)
    left, feature, ends = (np.ascontiguousarray(nodes[name]) for name in ("left", "feature", "bin"))
    flat, rows = cells.reshape(-1), np.arange(len(cells) if left[0] else 0)
    while len(rows):
        now = at.take(rows)
        now = left.take(now) + (flat.take(rows * cells.shape[1] + feature.take(now)) > ends.take(now))
        at[rows] = now
        rows = rows[left.take(now) > 0]
    return at


def whole_tree(top: np.ndarray, parts: dict[int, np.ndarray]) -> np.ndarray:
    """A tree's top with the nodes that continue it, by the node they continue."""
    nodes, end = [top.copy()], len(top)
    for node, part in parts.items():
        part = part.copy()
        part["left"] = np.where(part["left"] > 0, part["left"] + end - 1, 0)
        nodes[0][node] = part[0]
        nodes.append(part[1:])
        end += len(part) - 1
    return np.concatenate(nodes)


# --- rows as bins ---------------------------------------------------------------------

def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def bin_ends(features: DataFrame, most: int) -> list[np.ndarray]:
    """The last value of each bin but the highest, for each feature of the array ``x``: one bin
    for each value if there are at most ``most``, otherwise bins of about equally many rows."""

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, x in enumerate(_matrix(batch.column(0)).T if len(batch) else ()):
                if len(seen.get(i, ())) <= most:
                    seen[i] = np.union1d(seen.get(i, x[:0]), x)[: most + 1]
        yield pa.record_batch([pa.array(list(seen), pa.int32()), pa.array(list(seen.values()), pa.list_(pa.float64()))], ["i", "seen"])

    found: dict[int, set] = {}
    for r in features.mapInArrow(values, "i int, seen array<double>").collect():  # a row for each feature and partition
        found.setdefault(r["i"], set()).update(r["seen"])
    ends = [np.array(sorted(found[i])[:-1]) for i in range(len(found))]
    many = [i for i in found if len(found[i]) > most]
    if many:
        shares = [k / most for k in range(1, most)]
        for i, cuts in zip(many, features.agg(*[F.percentile_approx(F.col("x")[i], shares, 10_000) for i in many]).first()):
            ends[i] = np.unique(cuts)
    return ends


def binned(x: np.ndarray, ends: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(ends)], axis=1).astype(np.uint8)


def _blocks(ends: list[np.ndarray]) -> Callable:
    """Rows (id, label, x) as few large blocks: ids, and the bins with the label last, a column at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, cells = [], []

        def block() -> pa.RecordBatch:
            columns = [np.concatenate(ids).tobytes(), np.concatenate(cells).T.tobytes()]
            ids.clear(), cells.clear()
            return pa.record_batch([pa.array([c], pa.binary()) for c in columns], ["ids", "cells"])

        for batch in batches:
            if len(batch):
                label = batch.column("label").to_numpy().astype(np.uint8)
                ids.append(batch.column("id").to_numpy())
                cells.append(np.column_stack([binned(_matrix(batch.column("x")), ends), label]))
            if sum(map(len, ids)) >= BLOCK_ROWS:
                yield block()
        if ids:
            yield block()

    return run


def _rows(block: bytes, width: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(block, np.uint8).reshape(width, -1).T)


def _each_block(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for ids, cells in zip(batch.column("ids"), batch.column("cells")):
            yield np.frombuffer(ids.as_buffer(), np.uint64), _rows(cells.as_buffer(), width)


def draw_table(estimator: RandomForestClassifier) -> np.ndarray:
    """How often a tree draws a row, for each value of 16 random bits."""
    rate, bits = estimator.getSubsamplingRate(), (np.arange(2**16) + 0.5) / 2**16
    if not estimator.getBootstrap():
        return (bits < rate).astype(np.uint8)
    chances = [math.exp(-rate) * rate**k / math.factorial(k) for k in range(20)]
    return np.searchsorted(np.cumsum(chances), bits).astype(np.uint8)


def drawn(ids: np.ndarray, tree: int, table: np.ndarray) -> np.ndarray:
    """How often the tree draws each row: it follows from the row's id alone."""
    z = ids + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return table[z >> np.uint64(48)]


# --- the forest -----------------------------------------------------------------------

def _large_splits(blocks: DataFrame, tops: list[np.ndarray], large: dict[int, np.ndarray], depth: int,
                  table: np.ndarray, rules: Rules) -> dict[int, Splits]:
    """The best splits of each tree's ``large`` nodes, from counts of all partitions."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for ids, cells in _each_block(batches, len(rules.bins) + 1):
            for tree, nodes in large.items():
                place = np.full(len(tops[tree]), -1)
                place[nodes] = np.arange(len(nodes))
                times, at = drawn(ids, tree, table), place[reached(tops[tree], cells)]
                rows = np.flatnonzero((times > 0) & (at >= 0))
                tried = chosen_features(len(nodes), rules, tree, depth)
                sums[tree] = sums.get(tree, 0) + bin_counts(cells[rows], cells[rows, -1].astype(np.int64), times[rows], at[rows], *tried)
        yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["tree", "counts"])

    def split(group: pa.Table) -> pa.Table:
        tree = group.column("tree")[0].as_py()
        counts = sum(np.frombuffer(c.as_buffer()) for c in group.column("counts")).reshape(2, -1)
        found = best_splits(counts, *chosen_features(len(large[tree]), rules, tree, depth), rules)
        flat = np.stack([found.gains, found.feature, found.bin, *found.left, *found.right]).astype(np.float64)
        return pa.table([pa.array([tree], pa.int32()), pa.array([flat.tobytes()], pa.binary())], ["tree", "splits"])

    sums = blocks.mapInArrow(counted, "tree int, counts binary").groupBy("tree")
    rows = sums.applyInArrow(split, "tree int, splits binary").collect()  # a row for each tree
    flat = {r["tree"]: np.frombuffer(r["splits"]).reshape(7, -1) for r in rows}
    return {tree: Splits(f[0] > 0, f[1].astype(int), f[2].astype(int), f[3:5], f[5:7]) for tree, f in flat.items()}


def _grow_tops(blocks: DataFrame, n_rows: int, n_trees: int, table: np.ndarray, rules: Rules) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The nodes of each tree down to where one task can continue, and their depths."""
    root = np.array([(0, 0, 0, np.nan)], NODE)
    tops, depths = [root] * n_trees, [np.zeros(1, np.int64)] * n_trees
    large = {tree: np.array([0]) for tree in range(n_trees)} if n_rows * table.mean() > ROWS_IN_ONE_TASK else {}
    depth = 0
    while large:
        splits = _large_splits(blocks, tops, large, depth, table, rules)
        above, large = large, {}
        depth += 1
        for tree, found in splits.items():
            top, nodes = tops[tree].copy(), above[tree]
            top["ones"][nodes] = leaves(found.left + found.right, rules)["ones"]
            totals = split_nodes(top, nodes, found, len(top))
            children, more = leaves(totals, rules), may_split(totals, depth, rules)
            children["ones"][more] = np.nan
            too_large = len(top) + np.flatnonzero(more & (totals.sum(axis=0) > ROWS_IN_ONE_TASK))
            tops[tree] = np.concatenate([top, children])
            depths[tree] = np.concatenate([depths[tree], np.full(len(children), depth)])
            if len(too_large):
                large[tree] = too_large
    return tops, depths


def _grouped(tree: int, at: np.ndarray, continued: np.ndarray, cells: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """(tree, node, rows a column at a time) for each node that is continued."""
    order = np.argsort(at, kind="stable")
    nodes, starts = np.unique(at[order], return_index=True)
    for node, rows in zip(nodes.tolist(), np.split(order, starts[1:])):
        if continued[node]:
            yield tree, node, cells[rows].T.tobytes()


def _records(rows: list[tuple[int, int, bytes]], name: str) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary()))], ["tree", "node", name])


def _tasks(df: DataFrame, n_cells: float) -> int:
    """Partitions for rows that are handled once for each tree."""
    return max(3 * df.sparkSession.sparkContext.defaultParallelism, math.ceil(n_cells / 5_000_000))


def fit_forest(rows: DataFrame, estimator: RandomForestClassifier, class_weights: dict[int, float] | None,
               n_rows: int, id_col: str) -> ForestModel:
    """Fit the forest that ``estimator`` describes on ``rows`` with id, label and features."""
    seed, n_trees = estimator.getSeed(), estimator.getNumTrees()
    x = vector_to_array("features").alias("x")
    ends = bin_ends(rows.select(x), estimator.getMaxBins())
    bins = np.array([len(e) + 1 for e in ends])
    weights = class_weights or {}
    rules = Rules(
        bins, features_tried(estimator.getFeatureSubsetStrategy(), len(bins)), (weights.get(0, 1.0), weights.get(1, 1.0)),
        estimator.getImpurity() == "entropy", estimator.getMinInstancesPerNode(), estimator.getMaxDepth(), seed,
    )
    table, width = draw_table(estimator), len(bins) + 2
    numbered = rows.select(F.xxhash64(F.col(id_col), F.lit(seed)).alias("id"), "label", x)
    blocks = numbered.mapInArrow(_blocks(ends), "ids binary, cells binary").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tops, depths = _grow_tops(blocks, n_rows, n_trees, table, rules)

        def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, cells in _each_block(batches, width - 1):
                for tree, top in enumerate(tops):
                    times = drawn(ids, tree, table)
                    some = np.flatnonzero(times)
                    own = np.column_stack([cells[some], times[some]])
                    yield _records(list(_grouped(tree, reached(top, own), np.isnan(top["ones"]), own)), "rows")

        def continued(group: pa.Table) -> pa.Table:
            tree, node = (group.column(c)[0].as_py() for c in ("tree", "node"))
            own = np.concatenate([_rows(b.as_buffer(), width) for b in group.column("rows")])
            nodes = grown(own[:, :-2], own[:, -2].astype(np.int64), own[:, -1], int(depths[tree][node]), rules, tree, node)
            return pa.Table.from_batches([_records([(tree, node, nodes.tobytes())], "nodes")])

        groups = blocks.mapInArrow(dealt, "tree int, node int, rows binary").repartition(_tasks(rows, n_rows * n_trees), "tree", "node")
        path = new_work_path(rows.sparkSession, "forest")
        groups.groupBy("tree", "node").applyInArrow(continued, PART).write.parquet(path)
    finally:
        blocks.unpersist()
    return ForestModel(ends, tops, path)


def features_tried(strategy: str, n_features: int) -> int:
    """Features tried at a node, from MLlib's names for it, a share or a number."""
    if strategy in ("all", "auto", "sqrt", "log2", "onethird"):
        named = {"all": n_features, "log2": math.log2(n_features), "onethird": n_features / 3}
        return max(1, math.ceil(named.get(strategy, math.sqrt(n_features))))
    n = int(strategy) if strategy.isdigit() else math.ceil(float(strategy) * n_features)
    return min(n, n_features)


class ForestModel(Model, MLWritable, MLReadable):
    """A fitted forest, whose trees below their tops are a table at ``path``."""

    def __init__(self, ends: list[np.ndarray], tops: list[np.ndarray], path: str):
        super().__init__()
        self.ends, self.tops, self.path = ends, tops, path

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add ``probability``, the mean over all trees."""
        parts = dataset.sparkSession.read.schema(PART).parquet(self.path)
        small = (parts.agg(F.sum(F.length("nodes"))).first()[0] or 0) <= SMALL_FOREST_BYTES
        scored = self._with_small_forest(dataset, parts) if small else self._with_large_forest(dataset, parts)
        p = F.col("_ones") / F.lit(float(PARTS * len(self.tops)))
        return scored.withColumn("probability", array_to_vector(F.array(1 - p, p))).drop("_ones")

    def _with_small_forest(self, dataset: DataFrame, parts: DataFrame) -> DataFrame:
        below: dict[int, dict[int, np.ndarray]] = {}
        for r in parts.collect():  # SMALL_FOREST_BYTES at most
            below.setdefault(r["tree"], {})[r["node"]] = np.frombuffer(r["nodes"], NODE)
        trees, ends = [whole_tree(top, below.get(tree, {})) for tree, top in enumerate(self.tops)], self.ends

        @F.pandas_udf("long")
        def ones(x):
            import pandas as pd

            total = np.zeros(len(x), np.int64)
            cells = binned(np.stack(x.to_numpy()), ends) if len(x) else np.zeros((0, len(ends)), np.uint8)
            for nodes in trees:
                total += np.rint(nodes["ones"][reached(nodes, cells)] * PARTS).astype(np.int64)
            return pd.Series(total)

        return dataset.withColumn("_ones", ones(vector_to_array("features")))

    def _with_large_forest(self, dataset: DataFrame, parts: DataFrame) -> DataFrame:
        """Rows go to the trees' parts.  Rows with the same bins reach the same leaves, so each
        combination is looked up once."""
        ends, tops, width = self.ends, self.tops, len(self.ends)

        @F.pandas_udf("binary")
        def bins_of(x):
            import pandas as pd

            return pd.Series([r.tobytes() for r in binned(np.stack(x.to_numpy()), ends)] if len(x) else [], dtype=object)

        def as_rows(column) -> np.ndarray:
            return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)

        def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = as_rows(batch.column(0))
                for tree, top in enumerate(tops):
                    yield _records(list(_grouped(tree, reached(top, cells), np.full(len(top), True), cells)), "rows")

        def looked_up(asked: pa.Table, part: pa.Table) -> pa.Table:
            cells = np.concatenate([np.zeros((0, width), np.uint8), *(_rows(b.as_buffer(), width) for b in asked.column("rows"))])
            if len(cells) and len(part):
                nodes = np.frombuffer(part.column("nodes")[0].as_buffer(), NODE)
                ones = nodes["ones"][reached(nodes, cells)]
            else:  # a leaf of the top
                ones = np.full(len(cells), tops[asked.column("tree")[0].as_py()]["ones"][asked.column("node")[0].as_py()] if len(cells) else 0.0)
            starts = pa.py_buffer(np.arange(0, len(cells) * width + 1, width, dtype=np.int32))
            keys = pa.Array.from_buffers(pa.binary(), len(cells), [None, starts, pa.py_buffer(cells.tobytes())])
            return pa.table([keys, pa.array(np.rint(ones * PARTS).astype(np.int64))], ["_bins", "ones"])

        keyed = dataset.withColumn("_bins", bins_of(vector_to_array("features")))
        n = _tasks(dataset, 0)
        asked = keyed.select("_bins").distinct().mapInArrow(routed, "tree int, node int, rows binary").repartition(n, "tree", "node")
        found = asked.groupBy("tree", "node").cogroup(parts.repartition(n, "tree", "node").groupBy("tree", "node"))
        sums = found.applyInArrow(looked_up, "_bins binary, ones long").groupBy("_bins").agg(F.sum("ones").alias("_ones"))
        return keyed.join(sums, "_bins").drop("_bins")

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        tops = [{name: top[name].tolist() for name in NODE.names} for top in self.model.tops]
        about = {"ends": [e.tolist() for e in self.model.ends], "tops": tops}
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata=about)
        self.sparkSession.read.schema(PART).parquet(self.model.path).write.parquet(os.path.join(path, "trees"))


class _ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        about = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        tops = [np.array(list(zip(*(top[name] for name in NODE.names))), NODE) for top in about["tops"]]
        model = ForestModel([np.array(e) for e in about["ends"]], tops, os.path.join(path, "trees"))
        return model._resetUid(about["uid"])
