"""Encoding documents as SentencePiece ids, and decoding them again.

An Aho-Corasick automaton over the vocabulary reads each word once.  At every
character its output links name all pieces that end there, and each relaxes the
best score of that place, so one pass gives the best segmentation.

A vocabulary made by merging pairs has ranks for scores, not probabilities.  Its
tokenizer merges neighbours in the order of rank until nothing is left to merge, and
a piece can only follow another one if merging would have left the two apart.  Only
such pieces may relax a place, which leaves exactly the tokenizer's segmentation.

Characters without a piece become byte pieces, so every text comes back exactly.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from churnlab.llm.docs import slices

SPACE = "▁"  # stands for a blank in pieces
#: Words whose segmentation a task remembers.
REMEMBERED = 800_000


class Vocabulary(NamedTuple):
    """Pieces with id and score, the ids of the 256 byte pieces, and the bytes each id stands for."""

    pieces: list[tuple[str, int, float]]
    byte_ids: list[int]
    content: list[bytes]
    ranked: bool = False  # whether scores tell the order of merges


def read_vocabulary(model_file: str) -> Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces, byte_ids, content = [], [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            content.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            content.append(b"")
        else:
            pieces.append((piece, i, model.get_score(i)))
            content.append(piece.replace(SPACE, " ").encode())
    if len({i for i in byte_ids if i}) < 256:
        raise ValueError("the model has no byte pieces, so some texts would not come back")
    if any(re.search(f"[^{SPACE}]{SPACE}", p) for p, _, _ in pieces):
        raise ValueError("the model has pieces that go on after a blank; words can't be encoded one by one")
    return Vocabulary(pieces, byte_ids, content, all(score == int(score) for _, _, score in pieces))


class Merges:
    """Which pieces can stand next to each other after merging by rank."""

    def __init__(self, pieces: list[tuple[str, int, float]]):
        self.rank = {piece.replace(SPACE, " "): score for piece, _, score in pieces}
        self.text = {i: piece.replace(SPACE, " ") for piece, i, _ in pieces}
        self.last_merge = cache(self._last_merge)

    def _last_merge(self, piece: str) -> tuple[float, str, str]:
        """The rank of a piece and the two neighbours it is made of; one character is there from the start."""
        parts, last = list(piece), (np.inf, "", "")
        while len(parts) > 1:
            joined = [self.rank.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            at = joined.index(max(joined))
            last = (joined[at], parts[at], parts[at + 1])
            parts[at : at + 2] = [last[1] + last[2]]
        return last

    def apart(self, left: str, right: str) -> bool:
        """Whether merging leaves the two next to each other.

        Their merges are undone, the latest first.  Whenever one is undone, the
        neighbours at the seam must not have been due before it; of equal merges the
        one further left is due first.
        """
        rank, last_merge = self.rank, self.last_merge
        (left_rank, _, inner_left), (right_rank, inner_right, _) = last_merge(left), last_merge(right)
        if left + right in rank:
            return False
        while left_rank < np.inf or right_rank < np.inf:
            if left_rank < right_rank:
                left = inner_left
                if rank.get(left + right, -np.inf) > left_rank:
                    return False
                left_rank, _, inner_left = last_merge(left)
            else:
                right = inner_right
                if rank.get(left + right, -np.inf) >= right_rank:
                    return False
                right_rank, inner_right, _ = last_merge(right)
        return True


class Followers(dict[int, bool]):
    """Whether each piece can come after a given one, found when first asked for."""

    def __init__(self, merges: Merges, before: int):
        self.merges, self.before = merges, before

    def __missing__(self, piece: int) -> bool:
        self[piece] = self.merges.apart(self.merges.text[self.before], self.merges.text[piece])
        return self[piece]


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.automaton = ahocorasick.Automaton()
        for piece, i, score in vocabulary.pieces:
            # Of ranked pieces only one can end each place, so they need no score.
            self.automaton.add_word(piece.replace(SPACE, " "), (len(piece), i, 0.0 if vocabulary.ranked else score))
        self.automaton.make_automaton()
        ids = [i for _, i, _ in vocabulary.pieces]
        self.all = dict.fromkeys(ids, True)  # what can follow a word's start or a character of no piece
        merges = Merges(vocabulary.pieces)
        self.followers = {i: Followers(merges, i) if vocabulary.ranked else self.all for i in ids}
        self.byte_ids = vocabulary.byte_ids
        self.missing = min(score for _, _, score in vocabulary.pieces) - 10.0
        self.characters = {piece.replace(SPACE, " ") for piece, _, _ in vocabulary.pieces if len(piece) == 1}

    def word(self, text: str) -> list[int]:
        """The best segmentation; a character without a piece costs more than any piece."""
        followers, strange = self.followers, not self.characters.issuperset(text)
        best = [0.0] + [-np.inf] * len(text)
        last_piece, next_pieces = [(1, -1)] * len(best), [self.all] * len(best)  # before and after each place
        settled = 0

        def settle(place: int) -> None:
            """At places up to this one no later piece ends, so a character of no piece may come last."""
            nonlocal settled
            while settled < place:
                settled += 1
                if text[settled - 1] not in self.characters and best[settled - 1] + self.missing > best[settled]:
                    best[settled] = best[settled - 1] + self.missing
                    last_piece[settled], next_pieces[settled] = (1, -1), self.all

        for last, (size, piece, score) in self.automaton.iter(text):
            if strange:
                settle(last)
            end = last + 1
            total = best[end - size] + score
            if total > best[end] and next_pieces[end - size][piece]:
                best[end], last_piece[end], next_pieces[end] = total, (size, piece), followers[piece]
        if strange:
            settle(len(text))
        at, out = len(text), []
        while at:
            size, piece = last_piece[at]
            out.extend([piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(text[at - 1].encode())])
            at -= size
        return out[::-1]


class Words(dict[str, bytes]):
    """The ids of each word as 32-bit numbers, found when a word is first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.encoder = vocabulary, Encoder(vocabulary)
        # Texts may also be cut after letters and digits, but for those that some piece joins to a sign.
        self.joined = {c for piece, _, _ in vocabulary.pieces for c in re.findall(rf"[^\W{SPACE}](?=\W)", piece)}

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.encoder.word(word)).tobytes()
        if len(word) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        """The ids of a text; like the original it starts with a blank that decoding drops."""
        if not text:
            return b""
        coarse = any(map(text.__contains__, self.joined))
        words = re.findall(" *[^ ]+| +" if coarse else r" *[^ \w]*\w+| *[^ \w]+| +", f" {text}")
        return b"".join(map(self.__getitem__, words))


#: The words of the vocabulary that this process used last, for its next tasks.
_latest: list[Words] = []


def words_of(vocabulary: Vocabulary) -> Words:
    if not _latest or _latest[0].vocabulary != vocabulary:
        _latest[:] = [Words(vocabulary)]
    return _latest[0]


def _schema(df: DataFrame, column: str, kind: DataType) -> StructType:
    return StructType([*df.schema.fields, StructField(column, kind)])


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """The documents with ``piece_ids``, an array of int; null and empty texts have none.

    ``model_file`` is read once, where the job is started.  A column that already
    has the name is replaced.
    """
    vocabulary = read_vocabulary(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = words_of(vocabulary)
        for batch in slices(batches, "text"):
            ids = [words.of(text or "") for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.record_batch([*batch.columns, lists], [*batch.schema.names, "piece_ids"])

    docs = docs.drop("piece_ids").withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(run, _schema(docs, "piece_ids", ArrayType(IntegerType())))


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """The rows with ``decoded``, the text that ``piece_ids`` stand for; null without ids."""
    content = read_vocabulary(model_file).content

    def text_of(ids: np.ndarray) -> str:
        return b"".join(map(content.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                lists = batch.column("piece_ids")
                ids, ends = lists.flatten().to_numpy(), np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
                texts = [text_of(ids[a:b]) for a, b in zip(ends, ends[1:])]
                texts = pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))
                yield pa.record_batch([*batch.columns, texts], [*batch.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(run, _schema(encoded, "decoded", StringType()))
