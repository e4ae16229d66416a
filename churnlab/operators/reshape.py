"""Wide-to-long reshaping used by per-column reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = (),
         value_of=None) -> DataFrame:
    """One row per (input row, column): ``keep`` columns, ``column`` and ``value``.

    ``value_of(name) -> Column`` can transform each value before it is cast.
    """
    pick = value_of or (lambda n: F.col(n))
    pairs = F.array(*[
        F.struct(F.lit(n).alias("column"), pick(n).cast(value_type).alias("value"))
        for n in columns
    ])
    return df.select(*keep, F.inline(pairs))


def order_by_name(col: str, names: Sequence[str]) -> Column:
    """Position of a name in a fixed list, for ordering report rows."""
    return F.array_position(F.array(*[F.lit(n) for n in names]), F.col(col))
