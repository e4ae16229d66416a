"""Finding benchmark items inside training documents.

A test item of forty words leaves no trace in the sketch of a long document, so
only items are sketched: each keeps the smallest of its shingles under a number of
hash functions.  A document that contains the share c of an item holds each of
these shingles with probability c, whatever its own size.  Items are partitioned by
size: short ones keep all their shingles, longer ones a fixed number, and documents
too short for an item's class are left out.  Candidates are then verified by exact
containment.  Everything is built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.docs import keyed, stored
from churnlab.llm.words import let, lower_ascii, windows_of, words_of

#: Hash functions per item; an item with this many shingles or fewer keeps them all.
HASHES = 16
#: The least share of an item's sketch that a candidate holds.  At a containment of
#: 0.75, fewer than a quarter of 16 are held in one of ten million cases.
SKETCH_SHARE = 0.25


def shingles_of(text: Column, sizes: list[int]) -> Column:
    """The distinct word shingles of each of the sizes, A-Z lower-cased."""
    return let(words_of(lower_ascii(text)), lambda w: F.array_distinct(F.concat(*[windows_of(w, n) for n in sizes])))


def _sketch(shingles: Column) -> Column:
    """(function number, shingle) pairs: the smallest shingle under each hash function."""
    least = [F.array_min(F.transform(shingles, lambda s, i=i: F.struct(F.xxhash64(s, F.lit(i)), s.alias("s"))))["s"] for i in range(HASHES)]
    few = F.size(shingles) <= HASHES
    return F.when(few, shingles).otherwise(F.array(*least))


def contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least ``percent``
    of the word shingles: row_key, doc_id, item_id, n_shingles (of the item) and n_shared.

    Null and empty texts hold nothing and are held by nothing; an item of fewer than
    ``words`` words is one shingle, held wherever its words stand in a row.  Items equal in id
    and shingles count once.
    """
    items = stored(
        benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
        .select("item_id", "text", F.least(F.size(words_of(F.col("text"))), F.lit(words)).alias("length"))
        .select("item_id", "length", F.coalesce(*[F.when(F.col("length") == n, shingles_of(F.col("text"), [n])) for n in range(1, words + 1)]).alias("item"))
        .where("length > 0")
        .select("item_id", "length", "item", F.xxhash64("item_id", "item").alias("item_key"))
        .dropDuplicates(["item_key"]),
        "benchmark",
    )
    sizes = sorted({words, *[r.length for r in items.select("length").distinct().collect()]})
    sketches = items.select("item_key", F.size("item").alias("n"), F.explode(_sketch(F.col("item"))).alias("shingle"))
    sketches = sketches.groupBy("item_key", "n", "shingle").agg(F.count(F.lit(1)).alias("weight"))
    rows = keyed(docs).select("row_key", F.col("row.doc_id").alias("doc_id"), F.col("body").cast("string").alias("text"))
    held = rows.select("row_key", shingles_of(F.col("text"), sizes).alias("own"))
    held = held.select("row_key", F.size("own").alias("size"), F.explode("own").alias("shingle"))
    large_enough = F.col("size") * 100 >= F.col("n") * percent
    candidates = (
        held.join(sketches, "shingle")
        .where(large_enough)
        .groupBy("row_key", "item_key")
        .agg(F.sum("weight").alias("found"), F.first("n").alias("n"))
        .where(F.col("found") >= F.least("n", F.lit(HASHES)) * SKETCH_SHARE)
        .select("row_key", "item_key")
    )
    asked = rows.join(stored(candidates, "candidates").groupBy("row_key").agg(F.collect_list("item_key").alias("keys")), "row_key")
    checked = (
        asked.select("row_key", "doc_id", "keys", shingles_of(F.col("text"), sizes).alias("own"))
        .select("row_key", "doc_id", "own", F.explode("keys").alias("item_key"))
        .join(items, "item_key")
        .select(
            "row_key", "doc_id", "item_id", F.size("item").alias("n_shingles"),
            F.size(F.array_intersect("own", "item")).alias("n_shared"),
        )
    )
    return checked.where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged."""
    found = contaminated(docs, benchmark, words, percent).select("row_key").distinct()
    return keyed(docs).join(found, "row_key", "left_anti").select("row.*")
