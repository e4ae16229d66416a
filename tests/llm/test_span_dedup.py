"""Repeated word passages, against a plain search over all windows."""

import random
import re

from churnlab.llm import span_dedup


def plain(docs, n):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    first, out = {}, {}
    for i in sorted(words):
        for at in range(len(words[i]) - n + 1):
            first.setdefault(tuple(words[i][at : at + n]), i)
    for i, w in words.items():
        gone = set()
        for at in range(len(w) - n + 1):
            if first[tuple(w[at : at + n])] < i:
                gone.update(range(at, at + n))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_matches_plain_search(spark):
    rng = random.Random(4)
    say = lambda n: [rng.choice(["a", "b", "cé", "d e", "f"]) for _ in range(n)]
    passage = say(60)
    docs = [(i, " ".join(say(rng.randrange(0, 80)))) for i in range(25)]
    docs += [(30 + i, "\n".join(say(i) + passage[i : 60 - i] + say(3))) for i in range(15)]
    docs += [(50, " ".join(passage + say(2) + passage)), (51, None), (52, " \t"), (53, "a " * 300), (54, "a " * 40)]
    docs += [(60, docs[3][1] + "\t" + docs[30][1]), (61, docs[30][1])]
    rng.shuffle(docs)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in span_dedup.remove_repeated_passages(df).collect()}
    assert got == plain(docs, 13)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(1, text, "a"), (1, text, "b"), (2, text, "c"), (None, text, None), (None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, id string")
    got = sorted((r.doc_id or 9, r.n_words, r.n_removed) for r in span_dedup.remove_repeated_passages(df).collect())
    assert got == [(1, 20, 0), (1, 20, 0), (2, 20, 20), (9, 0, 0), (9, 20, 20)]
    assert span_dedup.remove_repeated_passages(df.limit(0)).count() == 0
