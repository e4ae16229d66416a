"""Ranked search for a set of texts among all documents, by max-sketches.

The index holds a small sketch of each document: every term hashes to a cell, and a
cell keeps the largest count of its terms.  Since a term's part of a score grows with
its count, looking a query up in a sketch gives a score that the document can't
exceed.  Documents are then scored exactly in descending order of that bound, until it
falls below the worst score that a query would still return.

Each task keeps its own best documents of every query, so only those are shuffled.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from heapq import heappush, heappushpop
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.docs import NO_ID, keyed, slices, stored

#: Query terms that are looked up in one pass over the index; more queries take more passes.
BLOCK_TERMS = 50_000
#: Terms whose document counts a task gathers before it hands them on.
HELD_TERMS = 500_000
#: Cells of a sketch for each term.
CELLS = 8
#: A larger count is kept as this one, which stands for any number.
MOST = 255
#: What a term's part of a score stays below, whatever its count.
LIMIT = 1_000_000

#: Letters A-Z become lower-case and other ASCII but for digits a blank; the bytes of other characters stay.
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(body: bytes) -> list[bytes]:
    return body.translate(_FOLDED).split()


class Index(NamedTuple):
    """Sketched documents, the number of documents with each term, and totals."""

    documents: DataFrame  # id, row_key, n_terms, sketch, body
    frequencies: DataFrame  # term, n
    n_docs: int  # documents with a term
    n_terms: int  # their terms, with repeats

    def weight(self, n: int) -> int:
        """How much a term in ``n`` documents tells."""
        return int(np.floor(1000 * np.log((2 * self.n_docs + 2) / (2 * n + 1))))


def _hashes(terms: Iterable[bytes], n: int) -> np.ndarray:
    """Two hashes of each term."""
    first = np.fromiter(map(zlib.crc32, terms), np.int64, n)
    return np.stack([first, (first * 0x9E3779B1 >> 15) & 0xFFFFFFFF])


def sketch(counts: Counter[bytes]) -> bytes:
    """The largest count in each cell.  A term has two cells, so that it rarely shares both;
    there are at least CELLS times as many cells as terms, a power of two."""
    cells = np.zeros(1 << (CELLS * len(counts) - 1).bit_length(), dtype=np.uint8)
    count = np.minimum(np.fromiter(counts.values(), np.int64, len(counts)), MOST)
    order = np.argsort(count, kind="stable")  # of several values for a cell the last one stays
    cell = _hashes(counts, len(counts)) & (len(cells) - 1)
    cells[cell[:, order].T] = count[order, None]
    return cells.tobytes()


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [Counter(terms_of(body)) for body in batch.column("body").to_pylist()]
        sketches = pa.array([sketch(counts) if counts else None for counts in found], pa.binary())
        totals = pa.array([counts.total() for counts in found], pa.int64())
        whole = pa.record_batch([*batch.columns, totals, sketches], [*batch.schema.names, "n_terms", "sketch"])
        yield whole.filter(sketches.is_valid())


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each term is; a term may come several times."""

    def rows() -> pa.RecordBatch:
        return pa.record_batch([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["term", "n"])

    seen: Counter[bytes] = Counter()
    for batch in slices(batches):
        for body in batch.column("body").to_pylist():
            seen.update(set(terms_of(body)))
        if len(seen) > HELD_TERMS:
            yield rows()
            seen.clear()
    yield rows()


def build_index(docs: DataFrame) -> Index:
    """The index of all documents that have a term, written to the shared folder."""
    rows = keyed(docs).select("id", "row_key", "body")
    documents = stored(rows.mapInArrow(_sketched, "id long, row_key long, body binary, n_terms long, sketch binary"), "sketches")
    counts = documents.select("body").mapInArrow(_frequencies, "term binary, n long")
    frequencies = stored(counts.groupBy("term").agg(F.sum("n").alias("n")), "term-counts")
    n_docs, n_terms = documents.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    return Index(documents, frequencies, n_docs, n_terms)


class Block(NamedTuple):
    """Queries that are answered in one pass: their terms that some document has, with weights."""

    terms: list[bytes]  # distinct terms of all queries
    queries: list[dict[int, int]]  # place in terms -> weight times occurrences
    n_docs: int
    n_terms: int
    k: int

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of each query among the given ones."""
        hashes = _hashes(self.terms, len(self.terms))
        at = np.concatenate([np.fromiter(q, np.int64, len(q)) for q in self.queries])
        weight = np.concatenate([np.fromiter(q.values(), np.int64, len(q)) for q in self.queries])
        first = np.cumsum([0, *(len(q) for q in self.queries)])[:-1]
        # The best (score, -id, -row_key) of each query, the worst of them first.
        best: list[list[tuple[int, int, int]]] = [[] for _ in self.queries]
        least = np.zeros(len(self.queries), dtype=np.int64)
        last_id = np.full(len(self.queries), -1, dtype=np.int64)
        for batch in slices(batches, size=1 << 18):
            ids, keys, n = (batch.column(c).to_numpy() for c in ("id", "row_key", "n_terms"))
            length = 75 + 25 * n * self.n_docs // self.n_terms
            count = np.arange(MOST + 1)
            part = 1_000_000_000 * count // (1000 * count + 12 * length[:, None])
            part[:, MOST] = LIMIT
            bound = np.empty((batch.num_rows, len(self.queries)), dtype=np.int64)
            for doc, cells in enumerate(batch.column("sketch")):
                cells = np.frombuffer(cells.as_buffer(), np.uint8)
                bound[doc] = np.add.reduceat(part[doc][cells[hashes & (len(cells) - 1)].min(axis=0)][at] * weight, first)
            counts: dict[int, Counter[bytes]] = {}
            hopeful = (bound > least) | ((bound == least) & (ids[:, None] < last_id))
            for q in np.flatnonzero(hopeful.any(axis=0)).tolist():
                docs = np.flatnonzero(hopeful[:, q])
                for doc in docs[np.argsort(-bound[docs, q], kind="stable")].tolist():
                    if bound[doc, q] < least[q]:
                        break
                    if doc not in counts:
                        counts[doc] = Counter(terms_of(batch.column("body")[doc].as_py()))
                    score = self.score(q, counts[doc], int(length[doc]))
                    if not score:
                        continue
                    found = (score, -int(ids[doc]), -int(keys[doc]))
                    if len(best[q]) < self.k:
                        heappush(best[q], found)
                    else:
                        heappushpop(best[q], found)
                    if len(best[q]) == self.k:
                        least[q], last_id[q] = best[q][0][0], -best[q][0][1]
        rows = [(q, -i, -key, score) for q, found in enumerate(best) for score, i, key in found]
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query", "id", "row_key", "score"])

    def score(self, query: int, counts: Counter[bytes], length: int) -> int:
        total = 0
        for place, weight in self.queries[query].items():
            count = counts.get(self.terms[place])
            if count:
                total += weight * (1_000_000_000 * count // (1000 * count + 12 * length))
        return total


def _blocks(queries: DataFrame) -> Iterator[list[tuple[object, list[bytes]]]]:
    """The distinct queries with their terms, some at a time."""
    held, size = [], 0
    for row in queries.distinct().toLocalIterator():
        terms = terms_of((row.text or "").encode())
        if held and size + len(terms) > BLOCK_TERMS:
            yield held
            held, size = [], 0
        if terms:
            held.append((row.item_id, terms))
            size += len(terms)
    if held:
        yield held


def search(index: Index, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores for each text of ``queries`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score.  Equal scores go by the smaller
    doc_id, missing ids last.  Documents without a term of the query are not returned,
    so empty and null texts on either side find nothing.  Repeated documents are found
    one by one, repeated queries answered once; different texts of one item_id are
    queries of their own.
    """
    spark: SparkSession = queries.sparkSession
    item_type = queries.schema["item_id"].dataType.simpleString()
    answers = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    for block in _blocks(queries.select("item_id", F.col("text").cast("string").alias("text"))):
        asked = {term for _, terms in block for term in terms}
        wanted = spark.createDataFrame([(bytearray(t),) for t in asked], "term binary")
        known = index.frequencies.join(F.broadcast(wanted), "term").collect()
        weight = {bytes(r.term): index.weight(r.n) for r in known}
        place = {term: i for i, term in enumerate(weight)}
        sums = [(item, {place[t]: n * weight[t] for t, n in Counter(terms).items() if t in place}) for item, terms in block]
        sums = [(item, terms) for item, terms in sums if terms]
        if not sums:
            continue
        found = index.documents.mapInArrow(
            Block(list(place), [terms for _, terms in sums], index.n_docs, index.n_terms, k).search,
            "query long, id long, row_key long, score long",
        )
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row_key")
        top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        items = spark.createDataFrame([(q, item) for q, (item, _) in enumerate(sums)], f"query long, item_id {item_type}")
        doc_id = F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id")
        answers = answers.unionByName(top.join(F.broadcast(items), "query").select("item_id", "rank", doc_id, "score"))
    return answers
