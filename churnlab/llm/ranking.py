"""Numbering the rows of a large table in order."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.docs import stored

#: Spark's ids hold the partition above these bits and the place in it below.
PLACE_BITS = 33


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """The rows with their place in ``order``, from 1.

    Rows are sorted in ranges, none of which needs the others.  The number of rows
    before each range goes through the driver: one number for each shuffle partition.
    """
    placed = stored(rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "ordered")
    placed = placed.withColumn("_part", F.shiftright("_place", PLACE_BITS))
    sizes = sorted((r["_part"], r["count"]) for r in placed.groupBy("_part").count().collect())
    before = zip((part for part, _ in sizes), accumulate([0, *(n for _, n in sizes)]))
    starts = rows.sparkSession.createDataFrame(list(before), "_part long, _before long")
    place = F.col("_place").bitwiseAND((1 << PLACE_BITS) - 1)
    together = placed.join(F.broadcast(starts), "_part")
    return together.withColumn(name, F.col("_before") + place + 1).drop("_place", "_part", "_before")
