"""Piece encoding, spelling variants and the prefix trie, on small inputs made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from feedmart.llm import piece_bpe, prefix_trie, spelling_variants

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD_TEXTS = [
    None, "", " ", "   ", "  a  b ", "▁▁x▁", "it's 12,5 km\n\n \n\tend \n", "\x00 é🙂 日本語 <s></s><0x41>", "naïve " * 40, " " * 100 + "the",
    "a" * 5_000, "".join(random.Random(1).choices("abcdefgh", k=3_000)), "the cat " * 2_000,
]


def test_pieces_match_the_library_and_decode(spark):
    library, model = sentencepiece.SentencePieceProcessor(model_file=MODEL), piece_bpe.read_model(MODEL)
    letters = random.Random(2)
    texts = ODD_TEXTS + ["".join(letters.choices([*"aabcdethinr  ▁\n.,é🙂", "  ", "the", "ing"], k=30)) for _ in range(500)]
    table = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "id long, text string, ids string")
    ids = table.select("id", piece_bpe.encode(F.col("text"), model).alias("found"))
    for row in ids.select("id", "found", piece_bpe.decode(F.col("found"), model).alias("decoded")).collect():
        expected = library.encode(texts[row["id"]] or "")
        assert row["found"] == expected
        assert row["decoded"] == library.decode(expected)


def test_ids_that_form_no_character_decode_as_in_the_library(spark):
    library, model = sentencepiece.SentencePieceProcessor(model_file=MODEL), piece_bpe.read_model(MODEL)
    numbers = random.Random(3)
    ids = [[numbers.choice([0, numbers.randint(3, 258), numbers.randint(259, 31_999)]) for _ in range(6)] for _ in range(500)]
    rows = spark.createDataFrame([(i,) for i in [*ids, None]], "ids array<int>")
    decoded = [r[0] for r in rows.select(piece_bpe.decode(F.col("ids"), model)).collect()]
    assert decoded == [*map(library.decode, ids), ""]


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("block_words", [2_048, 7])
def test_variants_match_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block_words)
    letters = random.Random(4)
    words = {"".join(letters.choices("etaoé", k=letters.randint(3, 6))): letters.choice([3, 4, 7, 15, 40]) for _ in range(500)}
    words["x" * 3_000] = words["x" * 3_001] = 3
    near = {w: [x for x in words if one_edit_apart(w, x)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    rows = [(w, n, "extra") for w, n in words.items()] + [("", 9, ""), (None, 9, "")]
    found = spelling_variants.variants(spark.createDataFrame(rows, "word string, n long, root string"), spark).collect()
    assert {r["word"]: (r["form"], r["n_near"]) for r in found} == {w: (form[w], len(near[w])) for w in words}
    for row in found:
        last = row["word"]
        while form[last]:
            last = form[last]
        assert (row["root"], row["n"], row["form_n"]) == (last, words[row["word"]], words.get(form[row["word"]]))


def test_common_words_lower_only_plain_letters_and_count_all(spark):
    texts = spark.createDataFrame([("Éclair ÉCLAIR É'clair2 the",), ("éclair Éclair\nECLAIR",), (None,), ("",)], "text string")
    words = texts.select(F.explode(spelling_variants.letter_runs(F.col("text"))).alias("word"))
    assert {tuple(r) for r in spelling_variants.common_words(words, least=1).collect()} == {("Éclair", 3), ("éclair", 1), ("eclair", 1), ("clair", 1)}


def digest(*ids):
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_trie_of_shared_openings_copies_and_empty_conversations(spark):
    # Made-up chat turns: 40 copies of one conversation, one that goes on after it, one that branches off.
    copies = [(i, t, "user", x, "extra") for i in range(10, 50) for t, x in enumerate(["hi there", "two words"])]
    rows = [*copies, (3, 0, "user", "hi there", ""), (3, 1, "user", "two words", ""), (3, 2, "bot", "more", ""),
            (7, 0, "user", "hi there", ""), (7, None, None, None, "")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string")
    found = prefix_trie.conversations(table).union(spark.createDataFrame([(5, []), (6, None)], "conv_id long, turns array<string>"))
    nodes = {tuple(r) for r in prefix_trie.nodes(found, spark).collect()}
    none = digest()
    assert nodes == {
        (3, 0, None, 44, 2, 2, 40 * 2 + 40 * 2, digest(5, 6)),
        (3, 1, 3, 41, 1, 1, 160, none), (3, 2, 3, 41, 1, 1, 80, digest(*range(10, 50))), (3, 3, 3, 1, 0, 1, 0, digest(3)),
        (7, 1, 3, 1, 1, 1, 0, none), (7, 2, 7, 1, 0, 1, 0, digest(7)),
    }
    assert prefix_trie.nodes(found.limit(0), spark).count() == 0


def test_trie_is_the_same_however_it_is_cut(spark):
    turns = random.Random(6)
    rows = [(c, t, "user", turns.choice("ab")) for c in range(400) for t in range(turns.choice([1, 2, 3, 9]))]
    rows += [(c, t, "user", "deep") for c in (1_000, 1_001) for t in range(700)]
    found = prefix_trie.conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    seen = []
    for shards in ("1", "8", "40"):
        spark.conf.set("spark.sql.shuffle.partitions", shards)
        seen.append(sorted(map(str, prefix_trie.nodes(found, spark).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert seen[0] == seen[1] == seen[2]
