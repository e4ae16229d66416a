"""Widely shared lines, against plain counting."""

import random
from collections import Counter

import numpy as np
import pytest

from churnlab.llm import line_dedup

SPACE = " \t\n\x0b\x0c\r"


def plain(docs, least):
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))
    seen = Counter(k for _, t in docs for k in {key(x) for x in (t or "").split("\n")})
    out = {}
    for i, t in docs:
        lines = (t or "").split("\n")
        kept = [x for x in lines if not key(x) or seen[key(x)] < least]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize(("shard", "share"), [(200_000, 1e-4), (7, 0.05), (7, 1.0)])
def test_matches_plain_counting(spark, monkeypatch, shard, share):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", shard)
    monkeypatch.setattr(line_dedup, "HOT_SHARE", share)
    rng = random.Random(6)
    pool = ["Menu", " menu\t", "É home", "é home", "about us", "", " ", "a b", "A  b", "ab ", "x\r", "\x0bx"]
    pool += [f"line {i}" for i in range(60)]
    docs = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(0, 12)))) for i in range(80)]
    docs += [(90, None), (91, "\n\n"), (92, "menu"), (93, "menu\n"), (94, "about us\n" * 500)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = {r.row.doc_id: (r.n_lines, r.n_dropped, bytes(r.kept).decode()) for r in line_dedup.drop_shared_lines(df, 5).collect()}
    assert got == plain(docs, 5)


def test_perfect_hash_has_no_gaps():
    keys = np.random.default_rng(1).integers(0, 2**64, 5000, dtype=np.uint64)
    assert sorted(line_dedup.PerfectHash.of(keys).slots(keys)) == list(range(5000))


def test_odd_rows(spark):
    rows = [(1, "a\nb", "x"), (1, "a\nb", "x"), (None, "a", None), (None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, row string")
    got = line_dedup.clean_lines(df, 3)
    assert got.columns == df.columns
    assert sorted((r.doc_id or 9, r.text, r.row or "") for r in got.collect()) == [(1, "b", "x"), (1, "b", "x"), (9, "", ""), (9, "", "")]
    assert line_dedup.drop_shared_lines(df.limit(0)).count() == 0
