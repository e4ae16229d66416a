"""Repeated byte strings, against a plain search over all windows."""

import random

import numpy as np
import pytest

from churnlab.llm import suffix_dedup


def plain(docs, length):
    """The rule stated directly: every window, in order of document and place."""
    seen, out = {}, {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        body = (text or "").encode()
        gone = bytearray(len(body))
        for at in range(len(body) - length + 1):
            if seen.setdefault(body[at : at + length], (doc_id, at)) != (doc_id, at):
                gone[at : at + length] = b"\1" * length
        out[doc_id] = (len(body), sum(gone), bytes(b for b, g in zip(body, gone) if not g))
    return out


def test_split_matches_direct_comparison():
    rng = np.random.default_rng(1)
    for _ in range(30):
        text = np.append(rng.integers(1, 4, 300), 0).astype(np.uint8)
        text[100:160] = text[20:80]
        for depth in (5, 20):
            order = suffix_dedup.suffix_order(text, depth)
            rows = [np.resize(np.roll(text, -i), depth).tobytes() for i in order]
            assert rows == sorted(rows)
            expected = [True, *(a != b for a, b in zip(rows, rows[1:]))]
            assert suffix_dedup.split_below(text, order, depth).tolist() == expected


@pytest.mark.parametrize("variants", [5_000, 2])
def test_matches_plain_search(spark, monkeypatch, variants):
    monkeypatch.setattr(suffix_dedup, "BLOCK_VARIANTS", variants)
    rng = random.Random(3)
    say = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passage, line = say(300), say(120)
    docs = [(i, say(rng.randrange(0, 400))) for i in range(30)]
    docs += [(30 + i, say(i * 7) + passage[i * 3 :] + say(40)) for i in range(12)]
    docs += [(50, docs[5][1] + say(5) + docs[5][1]), (51, docs[31][1]), (52, None), (53, ""), (54, "x" * 500)]
    docs += [(60 + i, f"{line}{say(30)}{line}") for i in range(5)] + [(70, "x" * 120 + say(50) + "xy" * 200)]
    rng.shuffle(docs)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_bytes, sum(s.b - s.a for s in r.removed), bytes(r.kept))
           for r in suffix_dedup.remove_repeated_bytes(df).collect()}
    assert got == plain(docs, 100)


def test_odd_rows(spark):
    text = "0123456789" * 3 + "".join(chr(97 + i % 26 + i // 26) for i in range(150))
    rows = [(1, text, "a"), (1, text, "b"), (None, text, None), (None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, row_key string")
    got = sorted((r.doc_id or -1, r.n_bytes, len(r.kept)) for r in suffix_dedup.remove_repeated_bytes(df).collect())
    size = len(text.encode())
    assert got == [(-1, 0, 0), (-1, size, 0), (1, size, size), (1, size, size)]
    assert suffix_dedup.remove_repeated_bytes(df.limit(0)).count() == 0
