"""Toxicity and quality models: accuracy on documents whose labels they never saw."""

import math
import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnlab.llm import docs, quality_classifier, queries, toxicity


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def held_out(spark, folder, scores, column):
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = scores.where("held_out").join(labels, "doc_id").select("score", "predicted", column).collect()
    return [(r.score, r.predicted, r[column]) for r in rows]


def test_quality_on_held_out_labels(spark, folder):
    rows = held_out(spark, folder, queries.quality(spark, folder), "quality")
    assert sum(p == y for _, p, y in rows) >= 0.95 * len(rows)


def test_toxicity_on_held_out_labels(spark, folder):
    rows = held_out(spark, folder, queries.toxicity(spark, folder), "toxic")
    assert sum(p == y for _, p, y in rows) >= 0.95 * len(rows)
    assert sum(p for _, p, y in rows if not y) == 0


def test_toxic_words_need_no_capitals_or_spaces(spark):
    # Made-up texts in which only "grumble" marks the toxic ones.
    plain = [(i, f"the cat sat on mat number {i % 7} and slept", 0) for i in range(150)]
    toxic = [(1000 + i, f"the cat sat, Grumble! on mat number {i % 7} and slept", 1) for i in range(50)]
    df = spark.createDataFrame(plain + toxic, "doc_id long, text string, toxic int")
    model = toxicity.train(df, df.select("doc_id", "toxic"))
    asked = [(1, "GRUMBLE"), (2, "a cat"), (3, ""), (None, None), (4, "cat-grumble-cat " + "the mat " * 2)]
    got = toxicity.score_toxicity(spark.createDataFrame(asked, "score long, text string").withColumn("doc_id", F.col("score")), model)
    assert [r.score > 0.5 for r in got.orderBy(F.col("row.score").asc_nulls_last()).collect()] == [True, False, False, True, False]


def test_ordinary_words_can_make_a_toxic_expression(spark):
    # Made-up texts: "red" and "kettle" are in all of them, "red kettle" only in toxic ones.
    plain = [(i, f"a kettle and the red ball on mat {'abcdefg'[i % 7]} near the door", 0) for i in range(300)]
    toxic = [(1000 + i, f"a ball and the red kettle on mat {'abcdefg'[i % 7]} near the door", 1) for i in range(60)]
    df = spark.createDataFrame(plain + toxic, "doc_id long, text string, toxic int")
    model = toxicity.train(df, df.select("doc_id", "toxic"))
    asked = [(1, "the door near a red kettle"), (2, "the door near a kettle red"), (3, "the red door near a kettle")]
    got = toxicity.score_toxicity(spark.createDataFrame(asked, "doc_id long, text string"), model)
    assert [r.score > 0.5 for r in got.orderBy("row.doc_id").collect()] == [True, False, False]


def test_marked_pairs(spark):
    pairs = np.random.default_rng(3).integers(0, 2**63, 5000).astype(np.uint64)
    places = spark.createDataFrame(toxicity._places(pairs[:2500]).to_pandas())
    marked = toxicity._marked(toxicity._marks(places), pairs)
    assert marked[:2500].all() and marked[2500:].sum() < 5


def by_rule(texts, share, least):
    """(before, word) -> counts of the pairs that tell more than their words, by plain loops."""
    words, pairs = defaultdict(lambda: [set(), set()]), defaultdict(lambda: [set(), set()])
    for i, (text, toxic) in enumerate(texts):
        found = re.findall("[a-z]+", text.lower())
        for word in found:
            words[word][toxic].add(i)
        for pair in zip(found, found[1:]):
            pairs[pair][toxic].add(i)
    lean = {w: math.log((len(d[1]) + share) / (len(d[0]) + 1 - share)) - math.log(share / (1 - share)) for w, d in words.items()}
    out = {}
    for pair, (ordinary, bad) in pairs.items():
        odds = share / (1 - share) * math.exp(sum(lean[w] for w in pair))
        seen, p = len(ordinary) + len(bad), odds / (1 + odds)
        enough = len(bad) >= least**2 * odds or seen >= toxicity.COMMON * len(texts)
        if enough and seen >= toxicity.LEAST_DOCS and abs(len(bad) - seen * p) > least * math.sqrt(seen * p * (1 - p)):
            out[pair] = len(ordinary), len(bad)
    return out


def test_telling_pairs_by_plain_loops(spark):
    # Made-up texts from a few words, in which "w1 w2" marks most of the toxic ones.
    rng = random.Random(4)
    texts = []
    for i in range(1500):
        toxic = int(rng.random() < 0.15)
        words = [f"{a}{b}" for a, b in zip(rng.choices("abcdefgh", k=12), rng.choices("klmnopq", k=12))]
        texts.append((" ".join(words + ["red", "kettle"] * (toxic and rng.random() < 0.9) + ["kettle", "red"] * (not toxic)), toxic))
    marked = spark.createDataFrame([(bytearray(t.encode()), y) for t, y in texts], "body binary, toxic int")
    sums = [F.sum(c).alias(c) for c in toxicity.CLASS_COUNTS]
    counts = marked.mapInArrow(toxicity._word_counts, toxicity.WORD_COUNTS).groupBy("word").agg(*sums)
    share = sum(y for _, y in texts) / len(texts)
    got = {(r.before, r.word): (r.docs0, r.docs1) for r in toxicity._telling_pairs(marked, counts, len(texts), share, 3.0).collect()}
    want = by_rule(texts, share, 3.0)
    number = lambda word: int(toxicity._tokens(pa.array([word.encode()]))[0].view(np.int64)[0])
    assert got == {(number(a), number(b)): n for (a, b), n in want.items()}
    assert ("red", "kettle") in want


def test_words_count_in_all_labelled_texts(spark):
    # Made-up texts; "grumble" marks 8 of 2,000, too few to be in a sample of 200.
    texts = [(i, "the cat sat on the mat " + ("grumble" if i % 250 == 0 else "and slept"), int(i % 10 == 0)) for i in range(2000)]
    df = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train(df, df.select("doc_id", "toxic"), most_rows=200)
    word, _ = toxicity._tokens(pa.array([b"grumble"]))
    assert word[0] in model.word.key


def test_without_rows_or_labels(spark):
    df = spark.createDataFrame([(1, "a b", "x"), (None, None, None)], "doc_id long, text string, row string")
    none = spark.createDataFrame([(None, None, None), (1, None, None)], "doc_id long, toxic int, quality int")
    assert toxicity.train(df, none) is None
    assert quality_classifier.train(df, none) is None
    assert [r.score for r in toxicity.score_toxicity(df, None).collect()] == [0.0, 0.0]
    assert [r.score for r in quality_classifier.score_quality(df, None).collect()] == [0.5, 0.5]
    assert toxicity.train(df.limit(0), none) is None


def test_samples_stay_near_their_size_among_any_number_of_rows(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("row_key"))
    assert docs.sampled(rows, "row_key", 30_000, 20_000).count() == 20_000
    assert 400 < docs.sampled(rows, "row_key", 500, 20_000).count() < 600
