"""Text statistics against plain counting, and learning of known rules."""

import random
import re
from collections import Counter

from churnlab.llm import quality_rules


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_statistics(spark):
    rng = random.Random(9)
    texts = [None, "", " \n", "a", "a b\na b\n a b\n\n", "# $x|\x0b\x0c&& é 𝒳", "x " * 40, "a b c d e f g h " * 2]
    texts += ["".join(rng.choice(["a ", "b ", "c ", "d\n", "é\t"]) for _ in range(rng.randrange(200))) for _ in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r.doc_id: tuple(r[c] for c in columns) for r in quality_rules.text_statistics(df).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_learns_conjunctions_in_order(spark):
    rng = random.Random(10)
    rows = []
    for i in range(3000):
        a, b, c = (rng.random() for _ in range(3))
        rows.append((i, a, b, c, int(a > 0.8 and b < 0.3 or c > 0.9)))
    df = spark.createDataFrame(rows, "row_key long, a double, b double, c double, bad int")
    rules = quality_rules.learn_rules(df, ["a", "b", "c"])
    wrong = df.where(quality_rules.verdict(rules) == (df["bad"] == 1)).count()
    assert wrong < 120
    assert {c.feature for rule in rules for c in rule} == {"a", "b", "c"}


def test_odd_rows(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(1, good, 5), (1, good, 6), (None, None, None), (2, "short", 7), (3, "again and " * 30, 8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 0)], "doc_id long, quality int")
    got = sorted((r.doc_id or 9, r.base_failed, r.kept) for r in quality_rules.apply_quality_rules(df, labels).collect())
    assert got == [(1, False, True), (1, False, True), (2, True, False), (3, True, False), (9, True, False)]
    assert quality_rules.apply_quality_rules(df.limit(0), labels.limit(0)).count() == 0
