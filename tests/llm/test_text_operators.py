"""Text operators against brute force and exact round trips, on small texts made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from feedmart.llm import backoff_scores, byte_bpe, decontamination, language_id, near_duplicates, queries, samples, token_counts, toxicity

RANKS = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ODD_TEXTS = [
    None, "", " ", "  a  b ", "it's 12,5 km\n\n \n\tend \n", "\x1c\x1d x\x85y\xa0 z　", "naïve café 日本語 🙂🙂", "​   ",
    "a" * 5_000, "".join(random.Random(1).choices("abcdefgh", k=3_000)), "the cat " * 2_000,
]


def random_text(seed: int, words: int = 60) -> str:
    letters = random.Random(seed)
    return " ".join("".join(letters.choices("abcdefghijklmnop", k=6)) for _ in range(words))


def texts(spark, values, name="id"):
    """A table with an extra column whose name clashes with one that operators use inside."""
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(values)], f"{name} long, text string, component string")


def test_encoding_matches_tiktoken_and_decodes(spark):
    reference = tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})
    ids = texts(spark, ODD_TEXTS).select("id", byte_bpe.encode(F.col("text"), RANKS).alias("ids"))
    for row in ids.select("id", "ids", byte_bpe.decode(F.col("ids"), RANKS).alias("decoded")).collect():
        text = ODD_TEXTS[row["id"]] or ""
        assert row["ids"] == reference.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_encoding_holds_the_ids_of_few_texts_at_once(spark):
    batches = [pa.array([str(n) for n in range(1201)]), pa.array([], pa.string()), pa.array(["last", None])]
    short = list(byte_bpe._few_at_once(iter(batches)))
    assert max(map(len, short)) <= 500
    assert [value for values in short for value in values.to_pylist()] == [*map(str, range(1201)), "last", None]

    numbers = spark.range(0, 1201, 1, 1).select("id", F.col("id").cast("string").alias("text"))  # one batch
    ids = numbers.select("id", byte_bpe.encode(F.col("text"), RANKS).alias("ids"))
    decoded = ids.select("id", byte_bpe.decode(F.col("ids"), RANKS).cast("string").alias("text")).collect()
    assert sorted((row["id"], row["text"]) for row in decoded) == [(n, str(n)) for n in range(1201)]


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_line_tokens_add_up_to_the_whole_text(spark, rule):
    reference = tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})
    counts = token_counts.section_tokens(F.col("text"), token_counts.line_lengths(F.col("text")), RANKS, rule)
    for row in texts(spark, ODD_TEXTS).select("id", counts.alias("n")).collect():
        text = ODD_TEXTS[row["id"]]
        if text is None:
            assert row["n"] is None
        else:
            assert (len(row["n"]), sum(row["n"])) == (text.count("\n") + 1, len(reference.encode_ordinary(text)))


def test_each_token_counts_for_the_line_it_starts_in(spark, tmp_path):
    reference = tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})
    texts(spark, ODD_TEXTS).withColumnRenamed("id", "doc_id").write.parquet(str(tmp_path / "documents.parquet"))
    expected = set()
    for number, text in enumerate(value or "" for value in ODD_TEXTS):
        starts = reference.decode_with_offsets(reference.encode_ordinary(text))[1]
        lines = [text.count("\n", 0, start) for start in starts]
        expected |= {(number, line, lines.count(line)) for line in range(text.count("\n") + 1)}
    found = queries.line_token_counts(spark, str(tmp_path)).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_tokens_across_boundaries_follow_the_rule():
    sizes, lengths = np.array([4, 4]), np.array([3, 4, 1])  # tokens abcd efgh, sections abc defg h
    assert token_counts.allocate(sizes, "abcdefgh", lengths, "start").tolist() == [1, 1, 0]
    assert token_counts.allocate(np.array([1, 7]), "abcdefgh", lengths, "start").tolist() == [2, 0, 0]
    assert token_counts.allocate(np.array([1, 7]), "abcdefgh", lengths, "majority").tolist() == [1, 1, 0]


def test_near_duplicate_classes_match_brute_force(spark):
    base = random_text(1, 200).split()
    chain = [" ".join(["new%d" % j if j < 2 * i else w for j, w in enumerate(base)]) for i in range(12)]
    values = [None, "", "...", "one two", "One, two!", random_text(2), random_text(3), *chain, *[random_text(2).upper()] * 30]
    shingler = near_duplicates.Shingler()
    sets = {i: set(shingler.shingles(t).tolist()) for i, t in enumerate(values)}
    expected = {i: i for i, s in sets.items() if s}
    for i in expected:
        for j in [j for j in expected if j < i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]:
            low, high = sorted((expected[i], expected[j]))
            expected = {k: low if v == high else v for k, v in expected.items()}
    found = near_duplicates.classes(texts(spark, values), spark).collect()
    assert {row["id"]: row["class_id"] for row in found} == expected
    assert near_duplicates.classes(texts(spark, values).limit(0), spark).count() == 0


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    elements = rng.integers(1, 2**63, 300).astype(np.uint64)
    left, right = rng.uniform(0.1, 4, 300), rng.uniform(0.1, 4, 300)
    agree = near_duplicates.dart_signature(elements, left, 4_000) == near_duplicates.dart_signature(elements, right, 4_000)
    assert abs(agree.mean() - np.minimum(left, right).sum() / np.maximum(left, right).sum()) < 0.03


def test_large_gatherings_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 3)
    words = random_text(5, 100)
    found = near_duplicates.classes(texts(spark, [f"{words} end{i}" for i in range(20)]), spark)
    assert {row["class_id"] for row in found.collect()} == {0}


def test_leaks_are_found_wherever_they_stand(spark):
    items = [(1, random_text(10, 30) + ". " + random_text(11, 5) + "."), (2, random_text(12, 12)), (3, None), (4, ""), (2, random_text(12, 12))]
    one, two = items[0][1], items[1][1]
    filler = random_text(20, 500)
    values = [None, "", filler, f"{filler} {one.upper()} {filler}", f"{two}", f"{filler[:700]} {one}\n{two}", one[:60]]
    indexes = decontamination.build_indexes(spark.createDataFrame(items, "item_id long, text string"))
    found = texts(spark, values).select("id", decontamination.leaked_items(F.col("text"), indexes)["item_id"].alias("items"))
    assert {row["id"]: row["items"] for row in found.collect()} == {0: [], 1: [], 2: [], 3: [1], 4: [2], 5: [1, 2], 6: []}
    empty = decontamination.build_indexes(spark.createDataFrame([], "item_id long, text string"))
    assert texts(spark, values).where(F.size(decontamination.leaked_items(F.col("text"), empty)) > 0).count() == 0


def test_index_search_finds_all_items_above_the_threshold(spark):
    words = [f"w{i}" for i in range(40)]
    draw = random.Random(4)
    items = [(i, " ".join(draw.choices(words, k=8))) for i in range(300)]
    index = decontamination.build_indexes(spark.createDataFrame(items, "item_id long, text string"))[0]
    for _ in range(20):
        asked = np.array(sorted(index.numbers[w] for w in draw.sample(words, 15)))
        scores = {}
        for word in asked:
            for item, weight in zip(*index.lists[word], strict=True):
                scores[item] = scores.get(item, 0) + weight
        assert {i for i, _ in index.search(asked, 0.6)} == {i for i, s in scores.items() if s >= 0.6}


def test_backoff_scores_by_hand(spark):
    scored = {row["id"]: row for row in backoff_scores.score(texts(spark, ["a b", "a b", "a c", None, " "]), spark).collect()}
    # Six words: a three times, b twice, c once.  The pair "a b" is seen twice, "a c" once.
    first = np.log(0.4 * 0.4 * 3 / 6)
    assert scored[0]["log_score"] == pytest.approx(first + np.log(0.4 * 2 / 3))
    assert scored[2]["log_score"] == pytest.approx(first + np.log(0.4 * 0.4 * 1 / 6))
    assert (scored[3]["log_score"], scored[4]["log_score"], scored[4]["words"]) == (None, None, 0)
    assert backoff_scores.score(texts(spark, []), spark).count() == 0


def test_copies_do_not_shrink_a_sample(spark):
    copied = spark.range(30_000).selectExpr("if(id < 1000, concat('text ', id), 'copied') text", "'en' lang")
    sample, sizes = samples.per_label(copied, "lang", 400)
    assert 300 <= sample.count() <= 500 and sizes == {"en": 30_000}


def test_languages_of_seen_and_unseen_words(spark):
    rows = [row for i in range(3) for row in ((f"the house and the garden {i}", "en"), (f"das haus und der garten {i}", "de"), (None, "en"), ("x", None))]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    values = ["the garden", "und das", "gardening", "hausgarten der", "12 !", "", None]
    found = texts(spark, values).select("id", language_id.identify(F.col("text"), model).alias("p")).select("id", "p.*").collect()
    assert [row["lang_pred"] for row in sorted(found)] == ["en", "de", "en", "de", "und", "und", "und"]
    assert all(0 <= row["score"] <= 1 for row in found)


def test_texts_in_languages_never_learned_are_dropped(spark, monkeypatch):
    rows = [row for i in range(3) for row in ((f"the house and the garden {i}", "en"), (f"das haus und der garten {i}", "de"))]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    monkeypatch.setattr(corpus_pipeline.queries, "language_model", lambda *_: model)
    values = ["the garden and the house", "das haus der gardens", "сад и дом у реки " * 40, "talo ja puutarha joen rannalla " * 40, "12 !"]
    assert sorted(row["id"] for row in corpus_pipeline.drop_unknown_language(spark, texts(spark, values), "").collect()) == [0, 1]


def test_toxicity_is_learned_from_labelled_texts(spark):
    # "grobz" words are made up and stand for insults; about one word in twenty of a toxic text is one.
    def text(seed: int) -> str:
        draw = random.Random(seed)
        return " ".join(f"grobz{draw.choice('abcdefg')}" if seed % 2 and draw.random() < 0.05 or seed % 2 and i == 5 else word
                        for i, word in enumerate(random_text(seed % 97, 30 + seed % 200).split()))

    rows = [(text(i), i % 2) for i in range(600)]
    rows = [(i, *row) for i, row in enumerate([*rows, (None, 1), ("x", None)])]
    learned = spark.createDataFrame(rows, "id long, text string, label int")
    model = toxicity.fit(learned.select("id", "text"), learned.select("id", "label"), steps=150)
    held_out = [text(i) for i in range(1_000, 1_200)]
    found = texts(spark, [*held_out, None, "", " "]).select("id", toxicity.score(F.col("text"), model).alias("s")).orderBy("id").collect()
    scores = [row["s"] for row in found]
    assert np.mean([(s >= 0.5) == bool(i % 2) for i, s in enumerate(scores[:200])]) >= 0.95
    assert scores[200:] == [0, 0, 0] and 0 <= min(scores) <= max(scores) <= 1
    untaught = toxicity.fit(learned.select("id", "text").limit(0), learned.select("id", "label"))
    assert texts(spark, ["any text"]).select(toxicity.score(F.col("text"), untaught).alias("s")).first()["s"] < 0.01


def test_texts_without_letters_have_no_language(spark):
    rows = [("der hund und die katze", "de"), ("the dog and the cat", "en")] * 5
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    found = texts(spark, ["½ ² ①", "12,5 %", "the dog", None]).select("id", language_id.identify(F.col("text"), model).alias("p")).orderBy("id")
    assert [row["p"]["lang_pred"] for row in found.collect()] == ["und", "und", "en", "und"]


def test_labels_and_texts_of_two_tables_are_sampled_as_those_of_one(spark):
    learned = spark.createDataFrame([(i, f"text {i % 300}", i % 2) for i in range(900)], "id long, text string, label int")
    joined, sizes = samples.per_joined_label(learned.select("id", "text"), learned.select("id", "label"), 40)
    together, same_sizes = samples.per_label(learned, "label", 40)
    assert sizes == same_sizes == {0: 450, 1: 450}
    assert set(joined.collect()) == set(together.collect())


def test_pipeline_runs_from_end_to_end(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet").count()
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.columns == ["doc_id", "ids", "decoded_sha256"]
    assert documents / 2 < encoded.count() < documents
    decoded = encoded.select("doc_id", "decoded_sha256")
    texts_kept = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.sha2("text", 256).alias("sha256"))
    assert decoded.join(texts_kept, "doc_id").where("decoded_sha256 <> sha256").isEmpty()


def test_decontamination_remembers_a_bounded_number_of_words():
    search = decontamination.PassageSearch(decontamination.ItemIndex([(1, "one item")], {"one": 1, "item": 1}, 1, 2.0), 0.7, 0.6, 0.5)
    for text in range(3):
        assert search.leaks(" ".join(f"w{text}x{word}" for word in range(60_000))) == []
    assert len(search.number_of) <= 120_000


def test_shingles_remember_a_bounded_number_of_words(monkeypatch):
    monkeypatch.setattr(near_duplicates.Shingler, "limit", 100)
    shingler = near_duplicates.Shingler()
    for start in range(0, 600, 60):
        text = " ".join(f"word{i}" for i in range(start, start + 60))
        assert shingler.shingles(text).tolist() == near_duplicates.Shingler().shingles(text).tolist()
        assert len(shingler.hashes) <= 100


def test_gram_hashes_are_those_of_the_characters_bytes():
    text = "<naïve><слово><日本><x😀y>"
    found = toxicity.gram_hashes(text, (3, 4, 5))
    assert [hashes.tolist() for hashes in found] == [
        [zlib.crc32(text[i : i + n].encode()) for i in range(len(text) - n + 1)] for n in (3, 4, 5)
    ]


def test_new_words_of_many_texts_are_looked_up_together(monkeypatch):
    calls = []
    projections = toxicity.ToxicityModel.projections
    monkeypatch.setattr(toxicity.ToxicityModel, "projections", lambda model, words: calls.append(len(words)) or projections(model, words))
    monkeypatch.setattr(toxicity.F, "pandas_udf", lambda _: lambda scored: lambda text: scored)
    model = toxicity.ToxicityModel({}, toxicity._initial_weights(0, np.random.default_rng(1)))
    texts_ = [" ".join(f"word{i}x{chr(97 + j)}" for j in range(5)) for i in range(20)]
    together = next(toxicity.score(None, model)(iter([pd.Series([*texts_, None])])))
    assert len(calls) == 1 and together[20] == 0
    alone = [next(toxicity.score(None, model)(iter([pd.Series([text])])))[0] for text in texts_]
    assert np.allclose(together[:20], alone, atol=1e-6)
