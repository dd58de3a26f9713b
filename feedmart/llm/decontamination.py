"""Benchmark decontamination: find training texts that hold test items.

The test items form an inverted index with BM25 weights, each item's weights divided by their sum, so
that a passage holding all of an item's words scores 1.  Every text is cut into overlapping passages,
each at least twice as long as the longest item, and every passage is a query that retrieves all
items above a threshold.  Block-max WAND finds them without scoring the others: the index knows the
largest weight of each word in each block of items.  Blocks where these cannot add up to the threshold
are passed over, and within a block so are all items up to the first where they can.

Retrieved items are then verified.  An item's last sentence is its answer, what precedes it the
question; an item without at least five words before its last sentence is all question.  An item counts
as leaked if the passage holds enough of the question's five-word shingles (of the whole question, if it
is shorter) and of the answer's words.

NULL and empty texts hold no items; NULL or wordless items are in no text.  Case, punctuation and
white space do not matter.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K1, B = 1.2, 0.75
SHINGLE = 5
BLOCKS = 64
MOST_INDEXED_CHARACTERS = 5_000_000
NOT_WORD = re.compile(r"[\W_]+")
LAST_SENTENCE = re.compile(r"(?s)^(.*[.!?])\s+(\S.*)$")
LEAK = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"


def words_of(text: str) -> list[str]:
    """Lower-case words without punctuation."""
    return [word for token in text.lower().split() if (word := NOT_WORD.sub("", token))]


class ItemIndex:
    """Inverted index of test items for block-max WAND."""

    def __init__(self, items: list[tuple[int, str]], document_counts: dict[str, int], total: int, mean_length: float):
        self.ids, self.questions, self.answers = [], [], []
        self.numbers: dict[str, int] = {}
        self.lists: list[Postings] = []
        self.longest = 0
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            counts = Counter(words)
            raw = {
                word: math.log1p((total - document_counts[word] + 0.5) / (document_counts[word] + 0.5))
                * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / mean_length))
                for word, n in counts.items()
            }
            whole = sum(raw.values())
            for word, weight in raw.items():
                number = self.numbers.setdefault(word, len(self.lists))
                if number == len(self.lists):
                    self.lists.append(([], []))
                self.lists[number][0].append(len(self.ids))
                self.lists[number][1].append(weight / whole)
            parts = LAST_SENTENCE.match(text.strip())
            question, answer = (words_of(parts[1]), words_of(parts[2])) if parts else (words, [])
            if len(question) < SHINGLE:
                question, answer = words, []
            self.ids.append(item_id)
            self.questions.append(shingles(question, min(SHINGLE, len(question))))
            self.answers.append(set(answer))
            self.longest = max(self.longest, len(words))
        self.block_size = max(1, -(-len(self.ids) // BLOCKS))
        self.largest = np.zeros((len(self.lists) + 1, BLOCKS))  # the last row is for words of no item
        for row, (numbers, weights) in zip(self.largest, self.lists, strict=False):
            np.maximum.at(row, np.array(numbers) // self.block_size, weights)

    def search(self, words: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """All items whose weights of these distinct words add up to ``threshold``."""
        bounds = self.largest[words]
        found = []
        for block in np.flatnonzero(bounds.sum(axis=0) >= threshold):
            held = np.flatnonzero(bounds[:, block])
            found += self._search_block(int(block), words[held].tolist(), bounds[held, block].tolist(), threshold)
        return found

    def _search_block(self, block: int, words: list[int], bounds: list[float], threshold: float) -> list[tuple[int, float]]:
        """WAND over one block, given the largest weight of each word there."""
        end, found = (block + 1) * self.block_size, []
        cursors = []  # item, place in the word's list, bound, word
        for word, bound in zip(words, bounds, strict=True):
            place = bisect_left(self.lists[word][0], block * self.block_size)
            cursors.append((self.lists[word][0][place], place, bound, word))
        while True:
            cursors.sort()
            pivot = next((c[0] for c, total in zip(cursors, accumulate(c[2] for c in cursors), strict=True) if total >= threshold), end)
            if pivot >= end:
                return found
            if cursors[0][0] == pivot:
                score = sum(self.lists[word][1][place] for item, place, _, word in cursors if item == pivot)
                if score >= threshold:
                    found.append((pivot, score))
                pivot += 1
            moved = []
            for item, place, bound, word in cursors:
                if item < pivot:
                    items = self.lists[word][0]
                    place = bisect_left(items, pivot, place)
                    item = items[place] if place < len(items) else end
                if item < end:
                    moved.append((item, place, bound, word))
            cursors = moved


def shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
    """Distinct runs of ``size`` words."""
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


class PassageSearch:
    """Leaked items of whole texts."""

    def __init__(self, index: ItemIndex, threshold: float, question: float, answer: float):
        self.index, self.threshold, self.question, self.answer = index, threshold, question, answer
        self.step = max(64, index.longest)
        self.number_of: dict[str, int] = {}

    def _numbers(self, tokens: list[str]) -> np.ndarray:
        """Index numbers of the tokens' words; the last number stands for all words of no item."""
        known, unknown = self.number_of, len(self.index.lists)
        if len(known) > 100_000:
            known.clear()
        for token in set(tokens).difference(known):
            known[token] = self.index.numbers.get(NOT_WORD.sub("", token), unknown)
        return np.fromiter(map(known.__getitem__, tokens), np.int32, len(tokens))

    def leaks(self, text: str | None) -> list[dict]:
        tokens = text.lower().split() if text else []
        numbers = self._numbers(tokens)
        best: dict[int, tuple] = {}
        for start in range(0, max(1, len(tokens) - self.step), self.step):
            retrieved = self.index.search(np.unique(numbers[start : start + 2 * self.step]), self.threshold)
            if not retrieved:
                continue
            words = words_of(" ".join(tokens[start : start + 2 * self.step]))
            vocabulary = set(words)
            for item, score in retrieved:
                questions, answers = self.index.questions[item], self.index.answers[item]
                question = len(questions & shingles(words, len(next(iter(questions))))) / len(questions)
                answer = len(answers & vocabulary) / len(answers) if answers else 1.0
                if question >= self.question and answer >= self.answer:
                    best[item] = max(best.get(item, (0.0,)), (score, question, answer))
        names = ("score", "question_overlap", "answer_overlap")
        return [{"item_id": self.index.ids[i], **dict(zip(names, best[i], strict=True))} for i in sorted(best)]


def build_indexes(items: DataFrame) -> list[ItemIndex]:
    """Indexes of a table with columns ``item_id`` and ``text``.

    Items are split by a hash of their text into as many indexes as keep each one under a fixed
    size, since workers hold one whole; the weights come from all items together.  Repeated rows
    count once.
    """
    items = items.select("item_id", "text").where("item_id is not null and text is not null").dropDuplicates()
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n")).first()["n"]
    parts = 1 + size // MOST_INDEXED_CHARACTERS
    counts: dict[str, int] = defaultdict(int)
    lengths: list[int] = []
    part_of = F.pmod(F.xxhash64("text"), F.lit(parts))
    for part in range(parts):
        for row in items.where(part_of == part).toLocalIterator():
            words = words_of(row["text"])
            lengths.append(len(words))
            for word in set(words):
                counts[word] += 1
    mean = max(1.0, sum(lengths) / max(1, len(lengths)))
    return [
        ItemIndex([tuple(r) for r in items.where(part_of == part).orderBy("item_id", "text").toLocalIterator()], counts, len(lengths), mean)
        for part in range(parts)
    ]


def leaked_items(text: Column, indexes: list[ItemIndex], threshold: float = 0.7, question: float = 0.6, answer: float = 0.5) -> Column:
    """Test items that a text column holds: an array of their ids, scores and overlaps."""

    def found_in(index: ItemIndex) -> Column:
        @F.arrow_udf(LEAK)
        def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            search = PassageSearch(index, threshold, question, answer)
            kind = pa.list_(pa.struct([("item_id", pa.int64()), *((n, pa.float64()) for n in ("score", "question_overlap", "answer_overlap"))]))
            for texts in batches:
                yield pa.array([search.leaks(text.as_py()) for text in texts], kind)

        return found(text)

    return F.concat(*(found_in(index) for index in indexes))
