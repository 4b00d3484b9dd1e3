"""SentencePiece segmentation by one Viterbi pass over an Aho-Corasick automaton.

The automaton reports, at each position, every piece that ends there (its output
links run from the longest to the shortest), and the Viterbi recursion keeps the
best score up to that position.  Equal scores go to the earlier start, as in the
unigram model's own decoder.  A character that no piece covers scores ten below
the lowest piece and is written as its UTF-8 bytes.

Only the vocabulary comes from the model file.  A text can be cut wherever letters
meet marks and before spaces, except between two characters that some piece holds
together there, and each distinct chunk segmented once per task; the result is
that of one pass over the text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = "▁"
_CACHED_CHUNKS = 600_000
_LONG_CHUNK = 64
# Letters and digits, other marks, each with the spaces before them; spaces; line ends.
_CHUNKS = re.compile(r" *[^\W_]+| *(?:[^\w \n]|_)+| +|\n")
_PART_ROWS = 500


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with a plain space as word mark, their scores by id, and the ids of the 256 byte pieces."""

    pieces: dict[str, int]
    scores: list[float]
    byte_ids: list[int]

    @property
    def unknown_score(self) -> float:
        return min(self.scores[i] for i in self.pieces.values()) - 10

    @cached_property
    def chunks(self) -> re.Pattern:
        """How a text may be cut without cutting a piece."""
        joined = {(p[m.end() - 1], p[m.end()]) for p in self.pieces for m in _CHUNKS.finditer(p) if m.end() < len(p)}
        if not joined:
            return _CHUNKS
        held = "|".join(f"(?<={re.escape(a)})(?={re.escape(b)})" for a, b in sorted(joined))
        return re.compile(f"(?:{_CHUNKS.pattern})(?:(?:{held})(?:{_CHUNKS.pattern}))*")


def read_vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model with byte pieces.

    Scores of a unigram model are used as they are.  A merge model has ranks
    (whole numbers) instead of probabilities; rank r then gets the log-probability
    of Zipf's law, in steps of 1/64 so that sums are exact and ties are real.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    scores = [model.get_score(i) for i in ids]
    usable = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    if all(scores[i] == int(scores[i]) for i in usable):
        total = math.log(sum(1 / (r + 1) for r in range(len(usable))))
        scores = [-round((math.log(1 - s) + total) * 64) / 64 for s in scores]
    bytes_at = {model.id_to_piece(i): i for i in ids if model.is_byte(i)}
    return Vocabulary(
        {model.id_to_piece(i).replace(_SPACE, " "): i for i in usable}, scores, [bytes_at[f"<0x{b:02X}>"] for b in range(256)]
    )


class Matcher:
    """Finds the pieces in a text by where they end, and the longest first."""

    def __init__(self, vocabulary: Vocabulary):
        self._unknown = (1, vocabulary.unknown_score, -1)
        self._characters = {p for p in vocabulary.pieces if len(p) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, i in vocabulary.pieces.items():
            self._automaton.add_word(piece, (len(piece), vocabulary.scores[i], i))
        self._automaton.make_automaton()

    def __call__(self, text: str) -> Iterable[tuple[int, tuple[int, float, int]]]:
        """``(index of the last character, (length, score, id))``; id -1 stands for a character that is no piece."""
        found = self._automaton.iter(text)
        return found if self._characters.issuperset(text) else self._with_unknown(text, found)

    def _with_unknown(self, text: str, found: Iterator) -> Iterator:
        match = next(found, None)
        for last, character in enumerate(text):
            while match and match[0] == last:
                yield match
                match = next(found, None)
            if character not in self._characters:
                yield last, self._unknown


class ByChunk(dict):
    """Results of ``compute`` for short chunks of text, kept until there are too many."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, chunk: str):
        value = self.compute(chunk)
        if len(chunk) <= _LONG_CHUNK:
            if len(self) >= _CACHED_CHUNKS:
                self.clear()
            self[chunk] = value
        return value


def segmenter(vocabulary: Vocabulary) -> Callable[[str], list[int]]:
    """A function from a chunk to the ids of its best pieces."""
    matches = Matcher(vocabulary)

    def segment(chunk: str) -> list[int]:
        best, back = [0.0] + [-math.inf] * len(chunk), [None] * len(chunk)
        for last, match in matches(chunk):
            score = best[last + 1 - match[0]] + match[1]
            if score > best[last + 1]:
                best[last + 1], back[last] = score, match
        ids, end = [], len(chunk)
        while end:
            length, _, i = back[end - 1]
            if i >= 0:
                ids.append(i)
            else:
                ids.extend(vocabulary.byte_ids[b] for b in reversed(chunk[end - 1].encode("utf-8", "surrogatepass")))
            end -= length
        return ids[::-1]

    return segment


def piece_counter(vocabulary: Vocabulary) -> Callable[[str], int]:
    """A function from a chunk to the number of its best pieces, which it never lists."""
    matches = Matcher(vocabulary)

    def count(chunk: str) -> int:
        best, pieces = [0.0] + [-math.inf] * len(chunk), [0] * (len(chunk) + 1)
        for last, (length, score, i) in matches(chunk):
            score += best[last + 1 - length]
            if score > best[last + 1]:
                best[last + 1] = score
                pieces[last + 1] = pieces[last + 1 - length] + (1 if i >= 0 else len(chunk[last].encode("utf-8", "surrogatepass")))
        return pieces[-1]

    return count


def _in_parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The rows of all batches, few at a time, so that results of long texts do not pile up."""
    for rows in batches:
        for at in range(0, len(rows), _PART_ROWS):
            yield rows.iloc[at : at + _PART_ROWS]


def _encoder(vocabulary: Vocabulary) -> Callable[[str | None], np.ndarray | None]:
    chunks, known = vocabulary.chunks.findall, ByChunk(segmenter(vocabulary))
    return lambda t: None if t is None else np.fromiter(chain.from_iterable(map(known.__getitem__, chunks(" " + t) if t else ())), np.int32)


def _decoder(vocabulary: Vocabulary) -> Callable[[np.ndarray | None], str | None]:
    parts = [b""] * len(vocabulary.scores)
    for piece, i in vocabulary.pieces.items():
        parts[i] = piece.encode()
    for b, i in enumerate(vocabulary.byte_ids):
        parts[i] = bytes([b])
    return lambda ids: None if ids is None else b"".join(map(parts.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """The piece ids of each text; none for an empty text, null for a null."""

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoded = _encoder(vocabulary)
        for texts in _in_parts(batches):
            yield pd.Series(list(map(encoded, texts)))

    return ids(text)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """The texts whose piece ids are given; the exact inverse of ``encode``."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoded = _decoder(vocabulary)
        for lists in _in_parts(batches):
            yield pd.Series(list(map(decoded, lists)))

    return text(ids)


def encode_checked(text: Column | str, vocabulary: Vocabulary) -> Column:
    """``token_ids`` as given by ``encode``, and ``round_trip``: whether ``decode`` gives the text back."""

    @F.pandas_udf("token_ids array<int>, round_trip boolean")
    def checked(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoded, decoded = _encoder(vocabulary), _decoder(vocabulary)
        for texts in _in_parts(batches):
            ids = list(map(encoded, texts))
            yield pd.DataFrame({"token_ids": ids, "round_trip": [decoded(x) == t for x, t in zip(ids, texts)]})

    return checked(text)


def count_pieces(text: Column | str, vocabulary: Vocabulary) -> Column:
    """How many pieces ``encode`` gives for each text: 0 for an empty or null text."""

    @F.pandas_udf("bigint")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        chunks, known = vocabulary.chunks.findall, ByChunk(piece_counter(vocabulary))
        for texts in batches:
            yield pd.Series([sum(map(known.__getitem__, chunks(" " + t))) if t else 0 for t in texts], dtype="int64")

    return counts(text)
