"""Words grouped with the more common spelling that they differ from by one letter.

Words are blocked by length and, within a length, by how many of their letters fall into each of a few
groups of letters.  One edit moves a word at most to a neighbouring block, so only blocks that are
neighbours are compared.  For two blocks, one product of their letter-count matrices gives the squared
distances of all pairs.  One replaced letter makes that distance 2 and one added letter makes it 1, so
the few pairs that are no further apart are kept, and their spellings are compared letter by letter.

Blocks are cut to a bounded number of words and letters, so no task holds more than two of those,
however common a length is.  Repeated words are counted together before any of this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.tables import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTER_RUNS = r"([A-Za-zÀ-ÿ]+)"
# Groups of letters of about equal weight in European languages; all other letters are one more group.
LETTER_GROUPS = ("eiy", "anm", "torl")
BLOCK_WORDS, BLOCK_LETTERS = 2_048, 1 << 20
PAIRS_AT_ONCE = 1 << 18


def letter_runs(text: Column) -> Column:
    """Maximal runs of Latin letters of a text, A to Z in lower case; NULL for a NULL text."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTER_RUNS), F.lit(1))


def common_words(words: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """Distinct values of ``word`` with their number ``n``, for words long and frequent enough."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def _blocks(words: DataFrame) -> DataFrame:
    """Words gathered in blocks: ``kind`` (length and letters in each group), ``part`` and the joined words."""
    counted = [F.length("word") - F.length(F.translate("word", group, "")) for group in LETTER_GROUPS]
    keyed = words.select("word", F.struct(F.length("word").alias("length"), F.array(*counted).alias("letters")).alias("kind"))
    sizes = keyed.groupBy("kind").agg(F.count("*").alias("size"))
    parts = F.ceil(F.greatest(F.col("size") / BLOCK_WORDS, F.col("size") * F.col("kind.length") / BLOCK_LETTERS))
    placed = keyed.join(sizes, "kind").withColumn("part", F.pmod(F.xxhash64("word"), parts))
    return placed.groupBy("kind", "part").agg(F.array_join(F.collect_list("word"), "").alias("words"))


def _neighbours(length: Column, letters: Column) -> Column:
    """Blocks that one edit of a word can lead to, each pair of blocks from one side only."""
    size = len(LETTER_GROUPS)
    moved = lambda changes: F.array(*[letters[i] + changes.get(i, 0) for i in range(size)])
    # An added letter falls into one of the groups or into none of them.
    found = [F.struct((length + 1).alias("length"), moved({i: 1}).alias("letters")) for i in range(size + 1)]
    # A replaced letter leaves its group for another, or stays in it.
    found.append(F.struct(length.alias("length"), moved({}).alias("letters")))
    found += [F.struct(length.alias("length"), moved({i: 1, j: -1}).alias("letters")) for i in range(size) for j in range(i + 1, size + 1)]
    return F.array(*found)


def _letter_matrix(words: str, length: int) -> np.ndarray:
    """Code points of joined words of one length, a row for each."""
    return np.frombuffer(words.encode("utf-32-le"), np.uint32).reshape(-1, length)


def _words(letters: np.ndarray) -> pa.Array:
    """Words from their code points."""
    joined = letters.astype("<u4").tobytes().decode("utf-32-le")
    return pa.array([joined[i : i + letters.shape[1]] for i in range(0, len(joined), letters.shape[1])], pa.string())


def _counts(letters: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """How often each word holds each letter of ``alphabet``."""
    places = np.searchsorted(alphabet, letters) + np.arange(len(letters))[:, None] * len(alphabet)
    return np.bincount(places.ravel(), minlength=len(letters) * len(alphabet)).reshape(len(letters), -1).astype(np.float32)


def near_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of words one edit apart; those of ``right`` are as long as those of ``left`` or longer by one letter."""
    alphabet = np.union1d(left, right)
    a, b = _counts(left, alphabet), _counts(right, alphabet)
    distances = a @ (-2 * b.T)  # squared: |a|^2 + |b|^2 - 2 ab
    distances += (a * a).sum(axis=1)[:, None]
    distances += (b * b).sum(axis=1)
    longer = right.shape[1] - left.shape[1]
    firsts, seconds = np.nonzero(distances == (1 if longer else 2))
    found = []
    for start in range(0, len(firsts), PAIRS_AT_ONCE):
        i, j = firsts[start : start + PAIRS_AT_ONCE], seconds[start : start + PAIRS_AT_ONCE]
        if longer:  # all letters before the added one are equal, and all after it
            before = np.logical_and.accumulate(left[i] == right[j, :-1], axis=1).sum(axis=1)
            after = np.logical_and.accumulate((left[i] == right[j, 1:])[:, ::-1], axis=1).sum(axis=1)
            near = before + after >= left.shape[1]
        else:
            near = (left[i] != right[j]).sum(axis=1) == 1
        found.append((i[near], j[near]))
    return tuple(np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*found)) if found else (firsts, seconds)


def near_words(words: DataFrame, spark: SparkSession) -> DataFrame:
    """All pairs of the distinct words of column ``word`` that are one edit apart, as ``a`` and ``b``, both ways round."""
    blocks = written(_blocks(words), spark, "word_blocks")
    near = F.explode(_neighbours(F.col("kind.length"), F.col("kind.letters"))).alias("near")
    numbered = blocks.select(F.col("kind").alias("near"), F.col("part").alias("near_part"))
    # Parts of one block meet once.
    once = (F.col("kind") != F.col("near")) | (F.col("part") <= F.col("near_part"))
    pairs = blocks.select("kind", "part", near).join(numbered, "near").where(once)
    with_words = pairs.join(blocks.withColumnRenamed("words", "a"), ["kind", "part"])
    spread = with_words.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "near", "near_part")
    others = blocks.select(F.col("kind").alias("near"), F.col("part").alias("near_part"), F.col("words").alias("b"))
    pairs = spread.join(others, ["near", "near_part"]).select(
        F.col("kind.length").alias("a_length"), F.col("near.length").alias("b_length"), "a", "b"
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a_length, b_length, a, b in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                left, right = _letter_matrix(a, a_length), _letter_matrix(b, b_length)
                firsts, seconds = near_pairs(left, right)
                if a == b:  # one block with itself gives each pair both ways round
                    firsts, seconds = firsts[firsts < seconds], seconds[firsts < seconds]
                if len(firsts):
                    yield pa.RecordBatch.from_arrays([_words(left[firsts]), _words(right[seconds])], names=["a", "b"])

    found = written(pairs.mapInArrow(compared, "a string, b string"), spark, "near_words")
    return found.union(found.select("b", "a"))


def _roots(forms: DataFrame, spark: SparkSession) -> DataFrame:
    """The last form that each ``word`` with a ``form`` leads to, as ``root``.

    Each pass doubles how far a word has been followed.  Counts at least double from a word to its
    form, so few passes are needed and no word leads back to itself.
    """
    reached = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), spark, "word_roots")
    while not reached.where("open").isEmpty():
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = reached.join(further, "root", "left")
        reached = written(
            moved.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")), spark, "word_roots"
        )
    return reached.select("word", "root")


def variants(words: DataFrame, spark: SparkSession, times: int = 2) -> DataFrame:
    """The form of each word: the commonest word one edit away, if it is ``times`` as common.

    Takes distinct words as ``word`` with their number ``n``, and returns for each ``form`` (the first
    in alphabetical order among equally common ones; NULL if none is common enough), ``root`` (the
    form's form and so on to the last; the word itself if it has none), ``n``, ``n_near`` (how many
    words are one edit away) and ``form_n``.  NULL and empty words are passed over; further columns
    of the input are not returned.
    """
    words = written(words.where("word <> ''").select("word", "n"), spark, "words")
    counted = near_words(words, spark).join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
    best = counted.groupBy("a").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("rank"), "b")).alias("best"))
    common = -F.col("best.rank") >= times * F.col("n")
    formed = written(
        words.join(best.withColumnRenamed("a", "word"), "word", "left").select(
            "word", F.when(common, F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, -F.col("best.rank")).alias("form_n"),
        ), spark, "word_forms",
    )
    return formed.join(_roots(formed.where("form is not null"), spark), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
