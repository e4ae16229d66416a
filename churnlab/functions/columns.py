"""Scalar column helpers: rounding, missing-value tests, field reports."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def round4(col: Column | str) -> Column:
    """Round half up to four places as ``floor(x * 10000 + 0.5) / 10000``.

    Spark's ``round``/``bround`` and other engines disagree on binary ties such
    as 1278/1600; this formula gives one answer everywhere.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c.cast("double") * 10000 + 0.5) / 10000


def is_missing(col: str, is_double: bool) -> Column:
    """True when the value is null, or NaN for a floating-point column."""
    c = F.col(col)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def present(col: str, is_double: bool) -> Column:
    """The value, or null when it is missing (NaN becomes null)."""
    c = F.col(col)
    if is_double:
        return F.when(~F.isnan(c), c)
    return c


def failing_fields(names: Iterable[str], doubles: Iterable[str]) -> Column:
    """Array of the names, in the given order, whose value is missing."""
    dbl = set(doubles)
    return F.array_compact(
        F.array(*[F.when(is_missing(n, n in dbl), F.lit(n)) for n in names])
    ).cast("array<string>")


def computed_once(df):
    """Re-emit the rows through a generator so that a later filter on these
    columns is not pushed below (and re-evaluated inside) the expressions that
    compute them.  Used after expensive per-row parsing."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


#: Rows that one task works on: 20 to 170 MB where they are held for several passes.
ROWS_PER_TASK = 500_000


def spread(df, source=None, n_rows=None):
    """``df`` in as many partitions as its work needs: one for each core at least, and
    one for every ``ROWS_PER_TASK`` rows of its source (``df`` itself unless given).

    Parquet packs many millions of short rows into one partition of the usual size,
    which then are one task's work, and one block when they are persisted.  Counting a
    stored table reads no column; ``n_rows`` is the number where it is known already.
    """
    src = df if source is None else source
    n_rows = src.count() if n_rows is None else n_rows
    target = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))
    if src.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
