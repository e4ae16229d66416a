"""Words and word shingles as built-in column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlab.llm.docs import SPACE

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The runs of characters between white space."""
    return F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def windows_of(words: Column, size: int) -> Column:
    """A hash for each ``size`` words in a row; none where there are fewer words."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    places = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    return let(hashes, lambda h: F.transform(places, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(size)])))
