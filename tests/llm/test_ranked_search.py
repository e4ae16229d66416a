"""Ranked search against scoring every document for every query."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from churnlab.llm import queries, ranked_search


def by_rule(docs, items, k=20):
    """(item_id, rank) -> (doc_id, score), by the formula."""

    def terms(text):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded))

    held = [(doc_id, c) for doc_id, text in docs if (c := terms(text))]
    n, total = len(held), sum(c.total() for _, c in held)
    df = Counter(term for _, c in held for term in c)
    out = {}
    for item_id, text in items:
        scores = []
        for doc_id, c in held:
            m = 75 + 25 * c.total() * n // total
            parts = [
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t, times in terms(text).items()
                if t in c
            ]
            scores.append((-sum(parts), doc_id if doc_id is not None else math.inf))
        for rank, (score, doc_id) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1):
            out[item_id, rank] = (doc_id if doc_id != math.inf else None, -score)
    return out


def found(rows):
    rows = rows.collect()
    out = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_documents(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert found(queries.ranked_documents(spark, folder)) == by_rule(docs, items)


def test_copies_long_texts_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 4)
    docs = [(i, "the red fox") for i in range(40, 10, -1)]
    docs += [(100, "fox " * 400 + "den"), (101, " ".join(f"w{i}" for i in range(5000)) + " fox"), (102, "Ünder_the-FOX"), (7, "den"), (7, "den")]
    docs += [(None, "red den"), (None, None), (1, ""), (2, " -- ")]
    items = [(1, "Fox, fox den"), (2, "red"), (3, "unknown words"), (4, None), (5, ""), (6, "ünder w17 w4999"), (2, "red")]
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int")
    asked = spark.createDataFrame(items, "item_id long, text string")
    index = ranked_search.build_index(df)
    for k in (1, 5, 50):
        assert found(ranked_search.search(index, asked, k)) == by_rule(docs, items[:6], k)
    assert ranked_search.search(ranked_search.build_index(df.limit(0)), asked).count() == 0
    assert ranked_search.search(index, asked.limit(0)).count() == 0


def test_sketch_never_counts_too_low():
    counts = Counter({f"t{i}".encode(): i % 300 + 1 for i in range(1000)})
    cells = np.frombuffer(ranked_search.sketch(counts), np.uint8)
    kept = cells[ranked_search._hashes(counts, len(counts)) & (len(cells) - 1)].min(axis=0)
    exact = np.minimum(list(counts.values()), ranked_search.MOST)
    assert (kept >= exact).all()
    assert (kept == exact).mean() > 0.8
