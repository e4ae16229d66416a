"""Allowing or blocking web pages by URL rules and a list of blocked hosts.

The list is held as a cascade of Bloom filters.  The first holds the listed hosts,
the second all other hosts of the corpus that the first takes for listed, the third
the listed ones that the second takes for those, and so on until none is mistaken.
As the cascade is built over every host that occurs, its answers are exact, and
pages need no join with the list.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.docs import stored

HASHES = 4
BITS_PER_KEY = 8
#: Largest cascade that is sent to every task; a longer list is joined instead.
MOST_BYTES = 64 << 20

Cascade = list[np.ndarray]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits a URL, and its verdict; null where none fits.

    A rule is a verdict and a host with the start of a path, such as
    ``("block", "example.org/es/")``; it also holds for all subdomains.
    """
    text = verdict = F.lit(None).cast("string")
    for action, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        text, verdict = F.when(fits, F.lit(rule)).otherwise(text), F.when(fits, F.lit(action)).otherwise(verdict)
    return text, verdict


def _places(h1: np.ndarray, h2: np.ndarray, level: int, bits: int) -> np.ndarray:
    steps = np.arange(1, HASHES + 1, dtype=np.uint64)[:, None] + np.uint64(level * HASHES)
    mixed = (h1.view(np.uint64) + steps * (h2.view(np.uint64) | np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(20)) % np.uint64(bits)


def _passes(words: np.ndarray, level: int, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    at = _places(h1, h2, level, 64 * len(words))
    return ((words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=0)


def is_listed(cascade: Cascade, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """Exact for every key of the universe: the first level that a key fails decides."""
    passed = np.zeros(len(h1), dtype=np.int64)
    going = np.arange(len(h1))
    for level, words in enumerate(cascade):
        going = going[_passes(words, level, h1[going], h2[going])]
        passed[going] += 1
    return passed % 2 == 1


def _filter_of(keys: DataFrame, level: int, count: int) -> np.ndarray:
    """The bits of a Bloom filter over keys (h1, h2), gathered word by word."""
    size = count * BITS_PER_KEY // 64 + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _places(batch.column("h1").to_numpy(), batch.column("h2").to_numpy(), level, 64 * size).ravel()
            bit = np.left_shift(np.uint64(1), at & np.uint64(63))
            yield pa.record_batch([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array(bit.view(np.int64))], ["word", "bit"])

    words = np.zeros(size, dtype=np.uint64)
    found = keys.select("h1", "h2").mapInArrow(run, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits"))
    rows = found.toArrow()
    words[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return words


def build_cascade(universe: DataFrame) -> Cascade | None:
    """The cascade for keys (h1, h2, listed), or None when it would be too large to send out."""
    cascade: Cascade = []
    wanted, others = universe.where("listed"), universe.where("not listed")
    count = wanted.count()
    while count:
        if (sum(map(len, cascade)) * 8 + count * BITS_PER_KEY // 8) > MOST_BYTES:
            return None
        level = len(cascade)
        words = _filter_of(wanted, level, count)
        cascade.append(words)

        def mistaken(batches: Iterator[pa.RecordBatch], words=words, level=level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = _passes(words, level, batch.column("h1").to_numpy(), batch.column("h2").to_numpy())
                yield batch.filter(pa.array(keep))

        wanted, others = stored(others.mapInArrow(mistaken, others.schema), "mistaken"), wanted
        count = wanted.count()
    return cascade


def with_listed(df: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    """The rows with ``listed``: whether ``column`` is among the keys in the first column of ``listed``.
    A null is never listed."""
    own = listed.select(F.col(listed.columns[0]).alias("key")).where("key is not null").distinct()
    keys = df.select(F.col(column).alias("key")).where("key is not null").distinct()
    hashes = (F.xxhash64("key").alias("h1"), F.xxhash64("key", F.lit(1)).alias("h2"))
    universe = stored(keys.join(own.withColumn("listed", F.lit(True)), "key", "left").select(*hashes, F.coalesce("listed", F.lit(False)).alias("listed")), "keys")
    cascade = build_cascade(universe)
    df = df.drop("listed")
    if cascade is None:
        marked = df.join(own.withColumn("listed", F.lit(True)), df[column] == own["key"], "left").drop("key")
        return marked.withColumn("listed", F.coalesce("listed", F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h1, h2 = (batch.column(c).to_numpy() for c in ("h1", "h2"))
            valid = batch.column("known").to_numpy(zero_copy_only=False)
            yield pa.record_batch([batch.column("row"), pa.array(is_listed(cascade, h1, h2) & valid)], ["row", "listed"])

    key = F.col(column)
    rows = df.select(
        F.struct("*").alias("row"), F.xxhash64(key).alias("h1"), F.xxhash64(key, F.lit(1)).alias("h2"), key.isNotNull().alias("known")
    )
    return rows.mapInArrow(run, rows.select("row").schema.add("listed", "boolean")).select("row.*", "listed")


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], blocked: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    The longest fitting rule decides; without one, hosts in ``blocked`` are blocked
    and all others allowed.  A URL that is null or has no ``://`` has an empty host
    and path and is allowed.
    """
    parts = pages.select("page_id", host_of(pages["url"]).alias("host"), path_of(pages["url"]).alias("path"))
    text, verdict = rule_for(F.col("host"), F.col("path"), rules)
    by_list = F.when(F.col("listed"), F.lit("block")).otherwise(F.lit("allow"))
    return with_listed(parts, "host", blocked).select(
        "page_id", "host", "path", text.alias("rule"), F.coalesce(verdict, by_list).alias("verdict")
    )


def hosts_naming(pages: DataFrame, terms: Sequence[str]) -> DataFrame:
    """The hosts among the pages whose name holds one of the terms between dots and hyphens."""
    hosts = pages.select(host_of(pages["url"]).alias("host")).distinct()
    return hosts.where(F.arrays_overlap(F.split("host", "[.-]"), F.lit(list(terms))))
