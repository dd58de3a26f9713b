"""Near-duplicate texts by weighted minwise hashing with darts.

A text is a weighted set of its five-word shingles.  Darts are thrown at the plane of element weights
and arrival times: each cell of one unit of weight by one unit of time holds a random number of them,
fixed by a hash of element and cell, so that every text that contains the element at that weight is
hit by the same darts.  Each dart belongs to one coordinate of the signature, and the earliest dart of
each coordinate is kept.  Two signatures agree in a coordinate with a probability equal to the texts'
weighted Jaccard similarity.  As heavy texts are hit early, a signature takes about the same number of
darts whatever the length of the text.

Signatures are joined in bands.  Texts that share a band are gathered, and within such gatherings the
exact similarity decides.  Classes are the connected components of the pairs that reach it.  Texts
with equal shingles are folded into one before, and large gatherings are compared in blocks, so no task
holds a whole one and no pairs are listed.

Case, punctuation and white space do not matter.  A text of fewer than five words is one shingle.  NULL
texts and texts without words are duplicates of nothing.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.tables import components, written

SHINGLE = 5
BANDS, BAND_ROWS = 40, 8
BLOCK_TEXTS = 400
NOT_WORD = re.compile(r"[\W_]+")
# Of all 64-bit hashes, those below the n-th number belong to cells with fewer than n darts.
DARTS_IN_CELL = (np.cumsum([np.exp(-1) / math.factorial(n) for n in range(9)]) * 2.0**64).astype(np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Shingler:
    """Hashes of a text's five-word shingles.

    Hashes of up to ``limit`` words are remembered between texts, which bounds the memory of a task.
    """

    limit = 100_000

    def __init__(self) -> None:
        self.hashes: dict[str, int] = {}

    def _hash(self, token: str) -> int:
        word = NOT_WORD.sub("", token)
        return xxhash.xxh3_64_intdigest(word) | 1 if word else 0

    def shingles(self, text: str | None) -> np.ndarray:
        """Hash of each shingle of the text, in order, repeated ones included."""
        tokens = text.lower().split() if text else []
        known = self.hashes
        new = set(tokens).difference(known)
        if len(known) + len(new) > self.limit:
            known.clear()
            new = set(tokens)
        for token in new:
            known[token] = self._hash(token)
        words = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
        words = words[words != 0]
        size = min(SHINGLE, len(words))
        if not size:
            return words
        found = np.zeros(len(words) - size + 1, np.uint64)
        for i in range(size):
            found = _mixed(found + words[i : i + len(found)])
        return found


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Signature of a weighted set: for each coordinate the hash of its earliest dart.

    ``elements`` are distinct 64-bit hashes and ``weights`` their positive weights.
    """
    cells = np.ceil(weights).astype(np.int64)
    element = np.repeat(np.arange(len(elements)), cells)
    level = np.arange(len(element)) - np.repeat(np.cumsum(cells) - cells, cells)
    ground = _mixed(elements[element] + np.uint64(0x9E3779B97F4A7C15) * (level.astype(np.uint64) + np.uint64(1)))
    signature, filled = np.zeros(size, np.uint64), np.zeros(size, bool)
    done, until = 0, max(1, round(size * (np.log(size) + 2) / weights.sum()))
    while not filled.all():
        times = np.arange(done, until, dtype=np.uint64)
        cell = _mixed(ground[:, None] ^ _mixed(times + np.uint64(1))[None, :])
        # A cell holds an n-th dart if its hash exceeds the probability of fewer than n.
        left, found = np.arange(cell.size), []
        for number, fewer in enumerate(DARTS_IN_CELL, 1):
            left = left[cell.ravel()[left] >= fewer]
            if not len(left):
                break
            found.append((left, _mixed(cell.ravel()[left] + np.uint64(0xD1B54A32D192ED03 * number % 2**64))))
        at, dart = (np.concatenate(parts) for parts in zip(*found, strict=True))
        if (cells != weights).any():  # darts can fly over a cell that its element fills in part
            row = at // len(times)
            hit = level[row] + _mixed(dart) / 2.0**64 < weights[element[row]]
            at, dart = at[hit], dart[hit]
        arrival = at % len(times) + (dart >> np.uint64(32)) / 2.0**32
        latest_first = np.argsort(-arrival)
        dart, coordinate = dart[latest_first], (dart[latest_first] % np.uint64(size)).astype(np.int64)
        earliest = np.zeros(size, np.uint64)
        earliest[coordinate] = dart  # of repeated places the last one stays
        reached = np.zeros(size, bool)
        reached[coordinate] = True
        signature = np.where(filled, signature, earliest)
        filled |= reached
        done, until = until, 2 * until
    return signature


def _sketches(texts: DataFrame) -> DataFrame:
    """Per id a fingerprint of the text's shingles and the hashes of its signature's bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, band = Shingler(), np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            ids, prints, bands = [], [], []
            for text_id, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                shingles = np.unique(shingler.shingles(text.as_py()))
                if len(shingles):
                    signature = dart_signature(shingles, np.ones(len(shingles)), BANDS * BAND_ROWS).reshape(BANDS, BAND_ROWS)
                    key = band
                    for column in signature.T:
                        key = _mixed(key + column)
                    ids.append(text_id)
                    prints.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    bands.append(key.view(np.int64))
            flat = pa.array(np.concatenate([np.zeros(0, np.int64), *bands]))
            ends = pa.array(np.arange(len(ids) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(prints, pa.binary()), pa.ListArray.from_arrays(ends, flat)], ["id", "fingerprint", "bands"])

    return texts.mapInArrow(sketch, "id long, fingerprint binary, bands array<long>")


def _linked(least: float):
    """Function that finds links between the texts of one block, or of two."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        shingler = Shingler()
        sets = [np.unique(shingler.shingles(text)) for text in rows["text"]]
        sizes, ids = np.array([len(s) for s in sets]), rows["id"].to_numpy()
        owner = np.repeat(np.arange(len(sets)), sizes)
        shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
        order = np.argsort(shingle, kind="stable")
        holders, first = owner[order], np.searchsorted(shingle[order], np.arange(shingle.max() + 2))
        ends = np.cumsum(sizes)
        group = np.arange(len(sets))  # texts that are linked so far; one link to each group is enough
        found = []
        for i in range(1, len(sets)):
            own = shingle[ends[i] - sizes[i] : ends[i]]
            common = np.bincount(np.concatenate([holders[first[s] : first[s + 1]] for s in own]), minlength=len(sets))[:i]
            near = np.flatnonzero(common >= least * (sizes[:i] + sizes[i] - common))
            for j in near:
                if group[j] != group[i]:
                    found.append((ids[i], ids[j]))
                    group[group == group[i]] = group[j]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return links


def classes(texts: DataFrame, spark: SparkSession, least: float = 0.8) -> DataFrame:
    """Classes of near-duplicate texts in a table with columns ``id`` (unique) and ``text``.

    Returns ``id`` and ``class_id``, the smallest id in the class, for every text that has a word.
    Texts of similarity ``least`` or more are linked; links make classes.  A pair at 0.8 shares a band,
    and so is compared, with a probability of 0.9994, and closer pairs with a higher one.
    """
    texts = texts.select("id", "text")
    sketches = written(_sketches(texts), spark, "sketches")
    folded = sketches.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    distinct = sketches.join(folded.select(F.col("first_id").alias("id")), "id", "left_semi")

    banded = distinct.select("id", F.explode("bands").alias("band"))
    firsts = banded.groupBy("band").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    firsts = written(firsts, spark, "shared-bands")
    gathered = components(banded.join(firsts, "band").select(F.col("id").alias("a"), "b"), spark)
    gathered = gathered.union(gathered.select(F.col("component").alias("node"), "component").distinct())

    blocks = gathered.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = gathered.join(blocks, "component").select(F.col("node").alias("id"), "component", "blocks", block.alias("block"))
    placed = (
        written(placed, spark, "gatherings").join(texts, "id")
        .select("id", "text", "component", "block", other.alias("other"))
        .select("id", "text", "component", F.least("block", "other").alias("block"), F.greatest("block", "other").alias("other"))
    )
    links = placed.groupBy("component", "block", "other").applyInPandas(_linked(least), "a long, b long")
    joined = components(links, spark)

    class_of = folded.join(joined, F.col("first_id") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "first_id").alias("class_id"))
    return sketches.select("id", "fingerprint").join(class_of, "fingerprint").select("id", "class_id")
