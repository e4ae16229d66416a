"""Removing word passages that an earlier document already holds.

Word windows are the edges of a de Bruijn graph: each leads from its first words
to its last ones.  Edges found in several documents are kept, and runs of them
without a branch between are compacted into paths by joining each edge with the
one that follows it.  A path remembers where it was first seen; a window belongs
to a copied span when its place there moves in step with its place in the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.llm.docs import NO_ID, keyed, slices, stored
from churnlab.llm.repeats import WINDOWS, Kind, contested_texts, merged, repeated_windows, windows_of


def compacted_paths(windows: DataFrame) -> DataFrame:
    """head, tail of each window that several documents hold, its first place (id0, at0)
    and the place in that document where its unbranched path begins (path)."""
    edges = windows.groupBy("head", "tail").agg(
        F.min(F.struct("id", "at")).alias("source"), F.max("id").alias("last_id")
    )
    edges = stored(
        edges.where("source.id < last_id").select("head", "tail", "source.id", "source.at"), "edges"
    )
    leaving = edges.groupBy(F.col("head").alias("node")).count().where("count = 1").select("node")
    entering = edges.groupBy(F.col("tail").alias("node")).agg(
        F.count(F.lit(1)).alias("n"), F.first("id").alias("id_before"), F.first("at").alias("at_before")
    )
    before = entering.where("n = 1").join(leaving, "node").drop("n")
    follows = (F.col("id_before") == F.col("id")) & (F.col("at_before") == F.col("at") - 1)
    in_source = Window.partitionBy("id").orderBy("at")
    return (
        edges.join(before, edges["head"] == before["node"], "left")
        .withColumn("begin", F.when(F.coalesce(follows, F.lit(False)), None).otherwise(F.col("at")))
        .select(
            "head", "tail", F.col("id").alias("id0"), F.col("at").alias("at0"),
            F.last("begin", ignorenulls=True).over(in_source).alias("path"),
        )
    )


def _spans_by_path(windows: DataFrame) -> DataFrame:
    """Runs of windows in each stretch that an earlier document holds."""
    on_path = windows.join(compacted_paths(windows), ["head", "tail"]).where("id0 < id")
    spans = on_path.groupBy("landmark", "content", "id0", "path", (F.col("at0") - F.col("o")).alias("step")).agg(
        F.min("o").alias("a"), (F.max("o") + 1).alias("b")
    )
    return spans.groupBy("landmark", "content").agg(F.collect_list(F.struct("a", "b")).alias("earlier"))


def remove_repeated_passages(docs: DataFrame, words: int = 13) -> DataFrame:
    """Each document without the words covered by ``words`` consecutive words that
    a document with a smaller ``doc_id`` also holds, judged on the input.

    Returns doc_id, n_words, n_removed and kept (the other words, joined by one
    space).  Null texts have no words; a null doc_id comes after all others; rows
    equal in doc_id count as one document, so they never remove each other's words.
    """
    kind = Kind("word", words, min(4, words), within=False)

    def index(texts: DataFrame, stretches: DataFrame) -> DataFrame:
        return _spans_by_path(stored(contested_texts(texts, stretches, windows_of(kind), WINDOWS), "windows"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, removed, kept = [], [], []
            for body, spans in zip(batch.column("body").to_pylist(), batch.column("spans"), strict=True):
                found = body.split()  # bytes split at ASCII white space only
                sizes.append(len(found))
                if spans.is_valid:
                    runs = merged(np.stack([spans.values.field(x).to_numpy() for x in "ab"], axis=1))
                    for a, b in runs[::-1].tolist():
                        del found[a:b]
                removed.append(sizes[-1] - len(found))
                kept.append(b" ".join(found))
            columns = [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.record_batch([batch.column("id"), *columns], ["id", "n_words", "n_removed", "kept"])

    rows = keyed(docs)
    found = rows.select("row_key", "id", "body").join(repeated_windows(rows, kind, index), "row_key", "left")
    done = found.mapInArrow(cut, "id long, n_words long, n_removed long, kept binary")
    return done.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_words", "n_removed", F.decode("kept", "UTF-8").alias("kept"))
