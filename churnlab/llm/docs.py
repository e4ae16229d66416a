"""Reading documents in a form that every corpus operator can work on.

Operators refer to a row by ``row_key``, a hash of its id and text, so repeated
ids and repeated rows need no special care: rows that agree in both are the same
document and get the same result.  A missing ``doc_id`` counts as one id larger
than all others, a missing text as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.sources.tables import new_work_path

NO_ID = 2**63 - 1
#: White space between words, as a Java character class and as characters.
SPACE = r"[\x20\x09-\x0D]"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def keyed(docs: DataFrame) -> DataFrame:
    """One row per input row: row_key, id, body (UTF-8 bytes) and row, the whole input row."""
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    return docs.select(
        F.xxhash64(docs["doc_id"], text).alias("row_key"),
        F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("id"),
        text.cast("binary").alias("body"),
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
    )


def with_text(row: str, columns: list[str], text: Column) -> list[Column]:
    """The columns of an input row, its text replaced."""
    return [(text if c == "text" else F.col(row)[c]).alias(c) for c in columns]


def stored(df: DataFrame, kind: str) -> DataFrame:
    """The rows written to the shared folder and read back: later jobs neither
    compute them again nor depend on the executors that made them."""
    spark: SparkSession = df.sparkSession
    path = new_work_path(spark, kind)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sampled(rows: DataFrame, key: str, most: int, count: int) -> DataFrame:
    """About ``most`` of the ``count`` rows, chosen by a hash of their key; all when there are no more."""
    steps = 1 << 53  # fine enough for any number of documents
    chosen = F.pmod(F.xxhash64(key, F.lit("fit")), F.lit(steps)) < int(min(1.0, most / max(1, count)) * steps)
    return rows.where(chosen)


def slices(batches: Iterator[pa.RecordBatch], column: str = "body", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces whose texts hold about ``size`` bytes; a longer text is a piece of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.asarray(buffer_offsets(batch.column(column))[1:], dtype=np.int64)
        at, base = 0, int(buffer_offsets(batch.column(column))[0])
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, base + size, side="right")))
            yield batch.slice(at, to - at)
            at, base = to, int(ends[to - 1])


def buffer_offsets(column: pa.Array) -> np.ndarray:
    """Where each value of a binary or string column starts and ends in its buffer."""
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    kind = np.dtype(np.int64 if wide else np.int32)
    return np.frombuffer(column.buffers()[1], kind, len(column) + 1, column.offset * kind.itemsize)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column as one byte array, and the bounds of each."""
    offsets = buffer_offsets(column).astype(np.int64)
    data = column.buffers()[2]
    n = int(offsets[-1] - offsets[0])
    flat = np.frombuffer(data, np.uint8, n, int(offsets[0])) if n else np.zeros(0, np.uint8)
    return flat, offsets - offsets[0]
