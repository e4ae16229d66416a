"""Importance resampling against the rules in plain Python."""

import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest

from churnlab.llm import queries, resampling


def by_rule(docs, target, percent, least_words, longest=1, buckets=10_000, seed=2024):
    """doc_id -> (n_features, weight, score, rank) of distinct ids, one text at a time."""

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    own = {doc_id: features(text) for doc_id, text in docs}
    held = np.bincount([b for _, found in own.values() for b in found], minlength=buckets)
    wanted = np.bincount([b for text in target for b in features(text)[1]], minlength=buckets)
    gain = [
        math.floor(1000 * math.log((t + 1) * (held.sum() + buckets) / ((s + 1) * (wanted.sum() + buckets))))
        for s, t in zip(held.tolist(), wanted.tolist())
    ]
    out = {}
    for doc_id, (_, found) in own.items():
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        out[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((-out[i][2], i) for i, (n, _) in own.items() if n >= least_words)
    for rank, (_, doc_id) in enumerate(fit[: percent * len(fit) // 100], 1):
        out[doc_id][3] = rank
    return {doc_id: tuple(row) for doc_id, row in out.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_documents(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    got = queries.resampled_documents(spark, folder).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == by_rule(docs, target, 10, 20)
    assert len(got) == len(docs)


def test_word_runs_across_pieces(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIECE", 7)
    texts = ["One two-three  four FIVE six é ñandú seven", "", None, "x" * 30, "a b", " . ", "a b c a b c a b"]
    docs = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, "own") for i, t in docs], "doc_id long, text string, weight string")
    target = spark.createDataFrame([("a b c",), (None,)], "text string")
    features = resampling.Features(longest=3, buckets=64)
    got = resampling.drawn(df, target, 50, 2, features).collect()
    found = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got}
    assert found == by_rule(docs, ["a b c", None], 50, 2, longest=3, buckets=64)
    kept = resampling.resample(df, target, 50, least_words=2, features=features)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, row in found.items() if row[3]}


def test_odd_rows(spark):
    rows = [(1, "a b c")] * 3 + [(None, "a b c"), (2, None), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = resampling.drawn(df, df.select("text"), 100, 1).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4]
    assert [r.weight for r in got if r.n_words == 0] == [0, 0]
    assert resampling.drawn(df.limit(0), df, 10).count() == 0
    assert resampling.drawn(df, df.limit(0), 0).where("rank is not null").count() == 0
