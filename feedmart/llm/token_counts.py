"""Token counts of the sections of a text, from one encoding of the whole text.

Encoding sections one by one would give other tokens than the model will see, as words at section
ends are cut apart.  Here each text is encoded once, whole, and every token is then allocated to a
section by its place in the text.

Sections follow one another: they are given by their lengths in characters, such as those of the
fields from which the text was joined, or of its lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# How the vocabulary splits texts into words, in the syntax of the tiktoken library.
TIKTOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RULES = ("start", "majority")


def line_lengths(text: Column) -> Column:
    """Lengths of a text's lines, each with its line end."""
    lines = F.split(text, "\n")
    return F.transform(lines, lambda line, i: F.length(line) + (i < F.size(lines) - 1).cast("int"))


def section_tokens(text: Column, lengths: Column, ranks: dict[bytes, int], rule: str = "start") -> Column:
    """Tokens of each section, as an array in the order of ``lengths``.

    A token that crosses a boundary goes to the section in which it starts (rule ``start``), or to
    the section that holds most of its bytes, the earlier one of equals (``majority``).  A character
    that several tokens share counts as a part of each.  Text after the last section belongs to that
    section.  The sum over all sections is the text's token count.  The result is NULL where the text
    or the lengths are NULL, and empty where there are no sections.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    @F.arrow_udf("array<int>")
    def counted(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoding = tiktoken.Encoding("sections", pat_str=TIKTOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={})
        sizes = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
        sizes[list(ranks.values())] = [len(piece) for piece in ranks]
        for texts, sections in batches:
            yield pa.array([
                allocate(sizes[encoding.encode_to_numpy(text.as_py(), disallowed_special=())], text.as_py(), spans.values.to_numpy(zero_copy_only=False), rule)
                if text.is_valid and spans.is_valid else None
                for text, spans in zip(texts, sections, strict=True)
            ], pa.list_(pa.int32()))

    return counted(text, lengths)


def allocate(token_bytes: np.ndarray, text: str, lengths: np.ndarray, rule: str) -> np.ndarray:
    """Number of tokens in each section, given the tokens' lengths in bytes."""
    if not len(lengths):
        return np.zeros(0, np.int32)
    inner = np.minimum(np.cumsum(lengths[:-1]), len(text))  # starts of all sections but the first
    if not text.isascii():
        raw = np.frombuffer(text.encode(), np.uint8)
        inner = np.append(np.flatnonzero(raw & 0xC0 != 0x80), len(raw))[inner]
    ends = np.cumsum(token_bytes)
    starts = ends - token_bytes
    section = np.searchsorted(inner, starts, side="right")
    if rule == "majority":
        section = _largest_part(inner, starts, ends, section)
    return np.bincount(section, minlength=len(lengths)).astype(np.int32)


def _largest_part(inner: np.ndarray, starts: np.ndarray, ends: np.ndarray, section: np.ndarray) -> np.ndarray:
    """For each token the section that holds most of it."""
    best = section.copy()
    for token in np.flatnonzero(np.searchsorted(inner, ends, side="left") > section):
        reached = np.searchsorted(inner, ends[token], side="left")
        edges = np.concatenate([[starts[token]], inner[section[token] : reached], [ends[token]]])
        best[token] = section[token] + np.diff(edges).argmax()
    return best
