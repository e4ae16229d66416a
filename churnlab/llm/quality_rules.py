"""Filtering documents by simple text statistics and a learned decision list.

Sequential covering learns one rule at a time.  A rule grows by the threshold that
best separates rejected from kept documents among those it still covers, is pruned
on documents held back for that, and then takes the documents it covers out of the
running.  The result is an ordered list of readable conditions that becomes one
conditional column expression.  Learning only needs counts per feature and
threshold, which Spark sums up.
"""

from __future__ import annotations

from functools import reduce
from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.docs import keyed, stored
from churnlab.llm.words import UPPER, let, windows_of, words_of

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
THRESHOLDS = 24
MOST_CONDITIONS = 3


class Condition(NamedTuple):
    feature: str
    above: bool
    limit: float

    def holds(self) -> Column:
        value = F.col(self.feature)
        return value >= self.limit if self.above else value < self.limit


Rule = list[Condition]


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _repeated_words(words: Column, size: int) -> Column:
    """Words inside windows of ``size`` words that occur at least twice in the text."""

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(
            placed,
            lambda p: F.filter(
                F.transform(p, lambda x, k: F.when((x.h == F.get(p, k - 1).h) | (x.h == F.get(p, k + 1).h), x.i)),
                lambda i: i.isNotNull(),
            ),
        )
        return let(
            F.array_sort(again),
            lambda at: F.aggregate(
                F.transform(at, lambda i, k: F.least(F.lit(size), F.coalesce(F.get(at, k + 1) - i, F.lit(size)))),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            ),
        )

    none = F.lit(0).cast("long")
    return let(windows_of(words, size), lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(none))


def text_statistics(docs: DataFrame) -> DataFrame:
    """row_key, doc_id and counts for each document; a null text has no words.

    n_words and word_chars count words and the characters in them, n_symbols the
    characters ``#*$%&|<>``, n_dup_lines the lines with a word that equal an earlier
    line, n_repeat_words the words in eight-word windows that occur twice or more.
    """
    rows = keyed(docs).select("row_key", F.col("row.doc_id").alias("doc_id"), F.col("body").cast("string").alias("text"))
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    about_words = let(
        words_of(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), _repeated_words(w, 8).alias("n_repeat_words"), F.size(F.array_distinct(w)).alias("n_distinct")
        ),
    )
    return rows.select(
        "row_key",
        "doc_id",
        about_words.alias("w"),
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        _count_of(text, SYMBOLS).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _count_of(text, UPPER).alias("n_upper"),
        _count_of(text, "0123456789").alias("n_digits"),
        _count_of(text, "!?").alias("n_marks"),
        F.size(F.split(text, "\n")).alias("n_lines"),
    ).select("*", "w.*").drop("w")


def with_features(statistics: DataFrame) -> tuple[DataFrame, list[str]]:
    """The statistics with the shares that rules are made of, and their names."""
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    shares = {
        "words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / chars,
        "upper_share": F.col("n_upper") / chars,
        "digit_share": F.col("n_digits") / chars,
        "mark_share": F.col("n_marks") / chars,
        "duplicate_line_share": F.col("n_dup_lines") / F.col("n_lines"),
        "repeated_word_share": F.col("n_repeat_words") / words,
        "distinct_word_share": F.col("n_distinct") / words,
    }
    return statistics.withColumns(shares), list(shares)


def _gain(p: int, n: int, p0: int, n0: int) -> float:
    """How much a condition that leaves p of p0 and n of n0 sharpens a rule."""
    return p * (log2(p / (p + n)) - log2(p0 / (p0 + n0))) if p else 0.0


def _best_condition(covered: DataFrame, limits: dict[str, list[float]]) -> Condition | None:
    """The threshold with the highest gain on covered documents, from one count per feature and interval."""
    cells = F.explode(
        F.array(*[
            F.struct(F.lit(f).alias("feature"), sum([(F.col(f) >= x).cast("int") for x in cuts], F.lit(0)).alias("interval"))
            for f, cuts in limits.items()
        ])
    ).alias("cell")
    counts = covered.select("bad", cells).groupBy("cell.feature", "cell.interval").agg(F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("all"))
    table = {(r.feature, r.interval): (r.bad, r["all"] - r.bad) for r in counts.collect()}
    best, found = 1e-9, None
    for feature, cuts in limits.items():
        row = [table.get((feature, i), (0, 0)) for i in range(len(cuts) + 1)]
        p0, n0 = (sum(c) for c in zip(*row, strict=True))
        for i, limit in enumerate(cuts, 1):
            p, n = (sum(c) for c in zip(*row[i:], strict=True))
            for above, gain in ((True, _gain(p, n, p0, n0)), (False, _gain(p0 - p, n0 - n, p0, n0))):
                if gain > best:
                    best, found = gain, Condition(feature, above, limit)
    return found


def all_hold(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, [c.holds() for c in rule])


def learn_rules(labelled: DataFrame, features: list[str]) -> list[Rule]:
    """An ordered list of rules that reject, from rows with the features and ``bad`` (0 or 1).

    A third of the rows prunes what the others grow.  Rules are added while they
    reject more bad than good documents there; each takes the rows it covers away,
    so the list ends.
    """
    quantiles = [F.percentile_approx(f, [i / THRESHOLDS for i in range(1, THRESHOLDS)], 1000).alias(f) for f in features]
    bad_quantiles = [F.percentile_approx(F.when(F.col("bad") == 1, F.col(f)), [0.05, 0.25, 0.5, 0.75, 0.95], 1000).alias(f"bad_{f}") for f in features]
    row = labelled.agg(*quantiles, *bad_quantiles).first()
    limits = {f: sorted({*(row[f] or []), *(row[f"bad_{f}"] or [])}) for f in features}
    pruning = F.pmod(F.xxhash64("row_key", F.lit("prune")), F.lit(3)) == 0
    rules: list[Rule] = []
    left = labelled
    while True:
        rule: Rule = []
        growing = left.where(~pruning)
        while len(rule) < MOST_CONDITIONS and (condition := _best_condition(growing, limits)):
            rule.append(condition)
            growing = growing.where(condition.holds())
        if not rule:
            break
        heads = [rule[: i + 1] for i in range(len(rule))]
        sums = [F.sum(F.when(all_hold(h), F.col("bad") * 2 - 1)).alias(f"d{i}") for i, h in enumerate(heads)]
        sizes = [F.count_if(all_hold(h)).alias(f"n{i}") for i, h in enumerate(heads)]
        held_back = left.where(pruning).agg(*sums, *sizes).first()
        worth = [(held_back[f"d{i}"] or 0) / (held_back[f"n{i}"] or 1) for i in range(len(heads))]
        best = max(range(len(heads)), key=lambda i: (worth[i], -i))
        if worth[best] <= 0:
            break
        rules.append(heads[best])
        left = left.where(~all_hold(heads[best]))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for documents to keep: the first rule that holds rejects."""
    if not rules:
        return F.lit(True)
    chain = F.when(all_hold(rules[0]), F.lit(False))
    for rule in rules[1:]:
        chain = chain.when(all_hold(rule), F.lit(False))
    return chain.otherwise(F.lit(True))


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of each document with base_failed and kept.

    The base check fails texts under 20 words and those with over 30 % of their
    words in repeated windows.  Others are judged by rules learned from ``labels``
    (doc_id, quality: 0 for bad); without labels of both kinds all are kept.
    """
    statistics, features = with_features(stored(text_statistics(docs), "text-statistics"))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = labels.where("quality in (0, 1)").groupBy("doc_id").agg((1 - F.max("quality")).alias("bad"))
    rules = learn_rules(stored(statistics.where(~base_failed).join(judged, "doc_id"), "labelled"), features)
    return statistics.withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & verdict(rules))
