"""Stupid-backoff language-model scores of texts, from counts over the same collection.

The score of a word is the share of its context's occurrences that it follows.  Where the n-gram is
not in the count tables, which hold those seen at least twice, the score is that of the next shorter
n-gram times 0.4, down to the share of the single word.

Counting and scoring are joins on the n-gram, done in blocks.  Texts are packed into blocks of words;
each block's distinct n-grams are cut into parts by ranges of their hash and counted before they
travel.  One task gathers each part's counts from all blocks and answers every block with the totals
of its n-grams, from which the block's texts are scored.  However frequent an n-gram is, it costs one
entry for each block.

NULL texts and texts without words have no score (NULL).
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.tables import written_by_key

ORDER = 3
BACKOFF = 0.4
LEAST_COUNT = 2
BLOCK_WORDS = 1_000_000
PART_GRAMS = 3_000_000
SPARE_BITS = 30  # hashes are wide enough for one n-gram in 2^30 to share its hash with another


def _packed(texts: DataFrame) -> DataFrame:
    """Blocks of texts: their ids and lengths, the block's distinct words as hashes, and word numbers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, codes, numbers, held = [], [], [], {}, 0

        def block() -> pa.RecordBatch:
            hashes = b"".join(hashlib.blake2b(word.encode(), digest_size=8).digest() for word in numbers)
            row = {
                "block": uuid.uuid4().hex, "ids": ids, "lengths": np.array(lengths, np.int32).tobytes(), "words": hashes,
                "codes": _shrunk(np.concatenate([np.zeros(0, np.uint64), *codes])), "size": sum(lengths),
            }
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("block", pa.string()), ("ids", pa.list_(pa.int64())), ("lengths", pa.binary()), ("words", pa.binary()),
                ("codes", pa.binary()), ("size", pa.int64()),
            ]))

        for batch in batches:
            for text_id, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                tokens = (text.as_py() or "").lower().split()
                for token in set(tokens).difference(numbers):
                    numbers[token] = len(numbers)
                ids.append(text_id)
                lengths.append(len(tokens))
                codes.append(np.fromiter(map(numbers.__getitem__, tokens), np.uint64, len(tokens)))
                held += len(tokens)
                if held >= BLOCK_WORDS:
                    yield block()
                    ids, lengths, codes, numbers, held = [], [], [], {}, 0
        if ids:
            yield block()

    return texts.mapInArrow(pack, "block string, ids array<long>, lengths binary, words binary, codes binary, size long")


def _grams(block: Mapping, bits: int) -> np.ndarray:
    """Hash of the n-gram that ends at each word, a row for each order; 0 where the text is too short."""
    own = np.frombuffer(block["words"], np.uint64)[_grown(block["codes"], block["size"])]
    sizes = np.frombuffer(block["lengths"], np.int32)
    place = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = np.zeros((ORDER, len(own)), np.uint64)
    grams[0] = _spread(own, bits)
    for n in range(1, ORDER):
        grams[n, 1:] = _spread(grams[n - 1, :-1] * np.uint64(0x9E3779B97F4A7C15) + own[1:], bits)
        grams[n, place < n] = 0
    return grams


def _spread(values: np.ndarray, bits: int) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(32))) >> np.uint64(64 - bits)


def _counted(blocks: DataFrame, parts: int, bits: int) -> DataFrame:
    """Distinct n-grams of each block with their counts, cut into parts by ranges of the hash.

    Ascending hashes are stored as differences, which are small.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grams = _grams(row, bits)
                keys, counts = np.unique(grams[grams > 0], return_counts=True)
                cuts = np.searchsorted(keys, _bounds(parts, bits))
                pieces = [(part, slice(a, b)) for part, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part for part, _ in pieces], pa.int32()), "size": pa.array([p.stop - p.start for _, p in pieces], pa.int64()), "block": pa.array([row["block"]] * len(pieces), pa.string()),
                    "keys": pa.array([_shrunk(np.diff(keys[piece], prepend=np.uint64(0))) for _, piece in pieces], pa.binary()),
                    "counts": pa.array([_shrunk(counts[piece].astype(np.uint64)) for _, piece in pieces], pa.binary()),
                })

    return blocks.mapInArrow(count, "part int, size long, block string, keys binary, counts binary")


def _bounds(parts: int, bits: int) -> np.ndarray:
    return np.array([(part << bits) // parts for part in range(parts)] + [1 << bits], np.uint64)


def _shrunk(values: np.ndarray) -> bytes:
    """Whole numbers, compressed with all their lowest bytes first, then all second ones, and so on."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _grown(content: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(content), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _totals(rows: pd.DataFrame) -> pd.DataFrame:
    """Counts over all blocks of the n-grams of one part, for each block that holds them."""
    sizes = rows["size"].to_numpy()
    keys = np.concatenate([np.cumsum(_grown(k, n), dtype=np.uint64) for k, n in zip(rows["keys"], sizes, strict=True)])
    counts = np.concatenate([_grown(c, n) for c, n in zip(rows["counts"], sizes, strict=True)])
    order = np.argsort(keys, kind="stable")
    new = np.append(True, np.diff(keys[order]) > 0)
    totals = np.empty(len(keys), np.uint64)
    totals[order] = np.add.reduceat(counts[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    cut = np.split(totals, np.cumsum(sizes)[:-1])
    return pd.DataFrame({"block": rows["block"], "part": rows["part"], "size": sizes, "totals": [_shrunk(t) for t in cut]})


def _scored(total_words: int, bits: int):
    """Function that scores the texts of one block, given the totals of its n-grams."""

    def score(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = blocks.iloc[0]
        sizes = np.frombuffer(block["lengths"], np.int32)
        logs = np.zeros(0)
        if len(answers):
            answers = answers.sort_values("part")
            totals = np.concatenate([_grown(t, n) for t, n in zip(answers["totals"], answers["size"], strict=True)]).astype(np.float64)
            grams = _grams(block, bits)
            counts = np.zeros(grams.shape)
            counts[grams > 0] = totals[np.unique(grams[grams > 0], return_inverse=True)[1]]
            logs = np.log(counts[0] / total_words) + (ORDER - 1) * np.log(BACKOFF)
            for n in range(1, ORDER):
                found = np.flatnonzero(counts[n] >= LEAST_COUNT)
                logs[found] = np.log(counts[n, found] / counts[n - 1, found - 1]) + (ORDER - 1 - n) * np.log(BACKOFF)
        sums = np.diff(np.append(0, np.cumsum(logs))[np.append(0, np.cumsum(sizes))])
        return pd.DataFrame({"id": block["ids"], "words": sizes.astype(np.int64), "log_score": np.where(sizes > 0, sums, np.nan)})

    return score


def score(texts: DataFrame, spark: SparkSession) -> DataFrame:
    """Score every text of a table with columns ``id`` and ``text``.

    Returns ``id``, the number of ``words`` and ``log_score``, the sum of the words' log scores.
    """
    blocks = written_by_key(_packed(texts.select("id", "text")), spark, "word-blocks", "block")
    words = blocks.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("n")).first()["n"]
    parts = 1 + ORDER * words // PART_GRAMS
    bits = min(63, SPARE_BITS + (ORDER * words).bit_length())
    answers = (
        _counted(blocks, parts, bits)
        .groupBy("part").applyInPandas(_totals, "block string, part int, size long, totals binary")
    )
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(_scored(words, bits), "id long, words long, log_score double")
    return scored.select("id", "words", F.nanvl("log_score", F.lit(None).cast("double")).alias("log_score"))
