"""SentencePiece ids: those of the library, best total scores by trying all segmentations, exact round trips."""

import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from churnlab.llm import sentencepiece_codec as codec


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return codec.read_vocabulary(model_file)


@pytest.fixture(scope="module")
def words(vocabulary):
    return codec.Words(vocabulary)


def ids_of(words, text):
    return np.frombuffer(words.of(text), np.int32).tolist()


def test_best_total_score(vocabulary):
    """Where scores are no ranks, as in a vocabulary of probabilities, the total decides."""
    encoder = codec.Encoder(vocabulary._replace(ranked=False))
    scores = {p.replace(codec.SPACE, " "): s for p, _, s in vocabulary.pieces}
    by_id = {i: s for _, i, s in vocabulary.pieces}

    def best(text):
        if not text:
            return 0.0
        ends = [scores[text[:n]] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in scores]
        return max([*ends, encoder.missing + best(text[1:])])

    for word in [" hello", " therhing", "  ab", " ationble", " Éco", " x1y2", " zq"]:
        ids = encoder.word(word)
        assert sum(by_id[i] for i in ids) == best(word)


def test_character_without_piece_may_beat_a_piece():
    # "abc" is best as "ab" and a character of no piece: "bc" needs "a", which costs far more.
    pieces = [("a", 300, -100.0), ("ab", 301, -1.0), ("bc", 302, -50.0)]
    encoder = codec.Encoder(codec.Vocabulary(pieces, list(range(256)), []))
    assert encoder.word("abc") == [301, ord("c")]
    assert encoder.word("abca") == [301, ord("c"), 300]


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_round_trip(vocabulary, words, text):
    assert b"".join(vocabulary.content[i] for i in ids_of(words, text))[1:].decode() == text


@settings(max_examples=500, deadline=None)
@given(st.text(st.sampled_from("aaeeinorstthh  ..,'\n12²éñ語"), max_size=40))
def test_ids_of_the_library(library, words, text):
    assert ids_of(words, text) == library.encode(text)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_documents(spark, library, model_file, name):
    path = os.path.join(os.environ["TEST_DATA_DIR"], name, "documents.parquet")
    rows = codec.encode_documents(spark.read.parquet(path).select("text"), model_file).collect()
    assert [r.piece_ids for r in rows] == library.encode([r.text or "" for r in rows])


def test_documents(spark, model_file):
    rows = [(1, " two  blanks \n\ttab▁ ", "a"), (1, "", "b"), (None, None, None), (2, "x" * 30_000, "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    encoded = codec.encode_documents(df, model_file)
    assert encoded.columns == [*df.columns, "piece_ids"]
    got = codec.decode_documents(encoded, model_file).collect()
    assert sorted((r.text or "", r.decoded) for r in got) == sorted((t or "", t or "") for _, t, _ in rows)
    assert codec.encode_documents(df.limit(0), model_file).count() == 0
