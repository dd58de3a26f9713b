"""Byte-level byte-pair encoding and decoding of whole texts.

A text is split into words by the vocabulary's split pattern.  Each distinct word is encoded once by
folding ranked merges over its bytes: of all adjacent pieces whose concatenation is in the rank map,
the lowest rank is merged first, until no pair is left.  Decoding concatenates the pieces' bytes.

``encode`` and ``decode`` are column functions.  A NULL text encodes like an empty one, to an empty
array; NULL ids decode to empty bytes.  Ids outside the vocabulary are an error.
"""

from __future__ import annotations

import base64
import heapq
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# White space as Unicode defines it; Python's \s also holds the separators U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
CACHED_WORDS = 400_000
TEXTS_AT_ONCE = 500  # whose ids are held beside the batch that Spark sends
LONG_WORD = 300  # bytes


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank map of a vocabulary file: a base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def fold_merges(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: merge the adjacent pair of lowest rank, leftmost first, until none is left."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        return _fold_long_word(word, ranks)
    none = len(ranks) + 1_000_000_000
    starts = list(range(len(word) + 1))
    pairs = [ranks.get(word[i : i + 2], none) for i in range(len(word) - 1)]  # rank of each piece joined to the next
    while pairs and (lowest := min(pairs)) < none:
        at = pairs.index(lowest)
        del starts[at + 1], pairs[at]
        if at < len(pairs):
            pairs[at] = ranks.get(word[starts[at] : starts[at + 2]], none)
        if at:
            pairs[at - 1] = ranks.get(word[starts[at - 1] : starts[at + 1]], none)
    return [ranks[word[a:b]] for a, b in zip(starts, starts[1:], strict=False)]


def _fold_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same in time that grows little faster than the word, with pairs waiting in a heap."""
    size = len(word)
    end = list(range(1, size + 1))  # where the piece that starts here ends; 0 once it is merged away
    before = list(range(-1, size - 1))  # start of the piece before
    pairs = [(ranks[word[i : i + 2]], i) for i in range(size - 1) if word[i : i + 2] in ranks]
    heapq.heapify(pairs)
    while pairs:
        rank, left = heapq.heappop(pairs)
        right = end[left]
        if not right or right == size or ranks.get(word[left : end[right]]) != rank:
            continue  # one of the two pieces has been merged since
        end[left], end[right] = end[right], 0
        after = end[left]
        if after < size:
            before[after] = left
            if (grown := ranks.get(word[left : end[after]])) is not None:
                heapq.heappush(pairs, (grown, left))
        if left and (grown := ranks.get(word[before[left] : after])) is not None:
            heapq.heappush(pairs, (grown, before[left]))
    return [ranks[word[i : end[i]]] for i in range(size) if end[i]]


def _few_at_once(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same values in shorter arrays, so that a worker never holds the results of a whole batch."""
    for values in batches:
        for start in range(0, len(values), TEXTS_AT_ONCE):
            yield values.slice(start, TEXTS_AT_ONCE)


class Encoder(dict):
    """Ids of a piece of text between two word starts, as bytes of 32-bit integers, computed once for each distinct piece."""

    split = regex.compile(SPLIT_PATTERN)
    # A space before anything but white space always starts a word, so texts can be cut there.
    # Cutting at every space is the same unless white space follows one.
    uneven = re.compile(rf" (?:[{SPACE}]|\Z)")
    word_start = re.compile(rf" (?=[^{SPACE}])")

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        words = [piece] if piece[1:].isalpha() and piece[0] == " " else self.split.findall(piece)
        ids = array("i", chain.from_iterable(fold_merges(word.encode(), self.ranks) for word in words)).tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[piece] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        if self.uneven.search(text):
            starts = [0, *(m.start() for m in self.word_start.finditer(text)), len(text)]
            pieces = [text[a:b] for a, b in zip(starts, starts[1:], strict=False) if a < b]
        else:
            first, *rest = text.split(" ")
            pieces = [*filter(None, [first]), *(" " + piece for piece in rest)]
        return np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.int32)


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Ids of a text column, as an array of integers."""

    @arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks)
        for texts in _few_at_once(batches):
            found = [encoder.encode(text.as_py()) for text in texts]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int64)
            if ends[-1] >= 2**31:
                raise ValueError(f"over 2^31 ids in {len(texts)} texts")
            yield pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate([np.zeros(0, np.int32), *found]))

    return ids(text)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """Bytes of a column of id arrays: the pieces that the ids stand for, one after another."""

    @arrow_udf("binary")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece_of = {rank: piece for piece, rank in ranks.items()}.__getitem__
        for arrays in _few_at_once(batches):
            yield pa.array([b"".join(map(piece_of, x.values.to_numpy().tolist())) if x.is_valid else b"" for x in arrays], pa.binary())

    return pieces(ids)
