"""Benchmark items inside documents, against a comparison of all pairs."""

import random
import re

from churnlab.llm import decontaminate


def shingles(text, size=5):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + size]) for i in range(len(w) - size + 1)}


def test_matches_all_pairs(spark):
    rng = random.Random(8)
    say = lambda n: [rng.choice("abcdefghij") + rng.choice("klmnop") for _ in range(n)]
    items = [(i, " ".join(say(n))) for i, n in enumerate([40, 60, 9, 12, 25, 5, 90])] + [(10, "One two"), (11, None), (12, "")]
    docs = [(i, " ".join(say(rng.randrange(0, 300)))) for i in range(30)]
    for i in range(60):  # items with some words changed, inside other text
        item = items[i % 7][1].split()
        for _ in range(rng.randrange(0, 4)):
            item[rng.randrange(len(item))] = "zz"
        docs.append((100 + i, " ".join(say(i) + item + say(3 * i)).upper().replace(" ", rng.choice([" ", "\n", "\t "]))))
    docs += [(200, "one TWO"), (201, "one two three"), (202, None), (203, ""), (204, "a b c d e f one two g h")]
    expected = set()
    for d, text in docs:
        for i, item in items:
            size = min(5, len((item or "").split()))
            own = shingles(item, size) if size else set()
            if own and 100 * len(own & shingles(text, size)) >= 75 * len(own):
                expected.add((d, i, len(own), len(own & shingles(text, size))))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = decontaminate.contaminated(df, spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r)[1:] for r in got.collect()} == expected
    assert len(expected) > 25
    assert (204, 10, 1, 1) in expected


def test_odd_rows(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "y"), (None, "a b c d e f", None), (2, None, None), (3, "g", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(5, "A b c d e F"), (5, "A b c d e F"), (None, None)], "item_id long, text string")
    got = decontaminate.drop_contaminated(df, items)
    assert got.columns == df.columns
    assert sorted(r.doc_id for r in got.collect()) == [2, 3]
    assert decontaminate.drop_contaminated(df, items.limit(0)).count() == 5
    assert decontaminate.drop_contaminated(df.limit(0), items).count() == 0
