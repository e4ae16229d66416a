"""Groups of near-copies, against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from churnlab.llm import near_dedup
from churnlab.llm.graph import components


def plain(docs):
    sets = {}
    for i, text in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                x, y = sorted((group[a], group[b]))
                group = {k: x if v == y else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("block", [2_000, 5])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    docs = [(i, " ".join(word() for _ in range(rng.randrange(0, 90)))) for i in range(40)]
    base = [word() for _ in range(150)]
    for i in range(60):  # edits of one text, many too far from it but near each other
        copy = list(base)
        for _ in range(rng.randrange(0, 9)):
            copy[rng.randrange(150)] = word()
        docs.append((100 + i, " ".join(copy)))
        if i % 5 == 0:
            base = copy
    docs += [(200, "One two"), (201, "one\ttwo"), (202, None), (203, ""), (204, " \n"), (205, "one two three")]
    docs += [(206, docs[41][1].upper()), (207, "é " * 9), (208, "É " * 9)]
    ids = list(range(len(docs)))
    rng.shuffle(ids)
    docs = [(i, t) for i, (_, t) in zip(ids, docs)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_copies(df).collect()}
    assert got == plain(docs)


def test_registers_estimate_similarity():
    rng = np.random.default_rng(0)
    for share in (0.5, 0.8):
        x = rng.integers(0, 2**64, 3000, dtype=np.uint64)
        a, b = x[: int(len(x) * (1 + share) / 2)], x[int(len(x) * (1 - share) / 2) :]
        same = (near_dedup.registers(a) == near_dedup.registers(b)).mean()
        assert abs(near_dedup.estimate(same, len(a), len(b)) - share) < 0.12


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(300, 299), (299, 300), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 299: 299, 300: 299}


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(3, text, "a"), (3, text, "b"), (4, text, "c"), (None, text, None), (None, None, None), (5, "x", "d")]
    df = spark.createDataFrame(rows, "doc_id long, text string, node string")
    kept = near_dedup.drop_near_copies(df)
    assert kept.columns == df.columns
    got = sorted((r.doc_id or 9, r.node or "") for r in kept.collect())
    assert got in ([(3, "a"), (5, "d"), (9, "")], [(3, "b"), (5, "d"), (9, "")])
    nameless = spark.createDataFrame([(None, text), (None, text + " more"), (None, text), (None, ""), (None, "")], "doc_id long, text string")
    assert sorted(len(r.text) > 0 for r in near_dedup.drop_near_copies(nameless).collect()) == [False, False, True]
    assert near_dedup.near_copies(df.limit(0)).count() == 0
