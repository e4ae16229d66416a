"""CSV export files on storage as a table of numbered text lines.

``spark.read.text`` reads files in splits, keeping line order within a split.
Each line's number in its file is its index within its split plus the number
of lines in the file's earlier splits.  Split sizes come from one small
aggregation (one row per split), so no file is ever read by a single task and
no window spans a whole file.  The result feeds ``csv_lines.classify_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) for every line of the files under ``path``.

    Lines are split on newline only, so a trailing carriage return stays part
    of the line, as the ingest expects.  The text reader drops a byte-order
    mark at the start of a file.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    # Ids rise by one along a partition, and a split's lines are contiguous in
    # its partition: the smallest id of a split marks its first line.
    splits = raw.groupBy("file_name", "_block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "_block", "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )  # one row per split
    return raw.join(offsets, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_before") + (F.col("_id") - F.col("_first")) + 1).alias("line_no"),
        "line",
    )
