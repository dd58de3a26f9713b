"""A bounded table of per-word vectors, filled as words are first met."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class WordRows(dict):
    """Maps a word to its row in ``rows``, computing the row on first sight.

    Text repeats a small set of words endlessly, so each worker computes a word once and then only
    looks it up.  ``make_room`` empties the table when it holds more than ``limit`` words, or words of
    more than ``letters`` letters together; call it between texts, never while row numbers are in use.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], width: int, limit: int = 150_000, letters: int = 4_000_000):
        super().__init__()
        self.compute = compute
        self.limit = limit
        self.letters = self.letters_left = letters
        self.rows = np.zeros((4096, width), np.float32)

    def numbers(self, words: list[str]) -> np.ndarray:
        """Row numbers of some words."""
        if new := [word for word in set(words) if word not in self]:
            first, after = len(self), len(self) + len(new)
            if after > len(self.rows):
                self.rows = np.concatenate([self.rows, np.zeros((max(after, len(self.rows)), self.rows.shape[1]), np.float32)])
            self.rows[first:after] = self.compute(new)
            self.letters_left -= sum(map(len, new))
            self.update(zip(new, range(first, after), strict=True))
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))

    def make_room(self) -> None:
        if len(self) > self.limit or self.letters_left < 0:
            self.clear()
            self.letters_left = self.letters
            self.rows = self.rows[:4096]
