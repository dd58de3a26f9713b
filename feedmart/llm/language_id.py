"""Language identification by word frequencies, with character n-grams for words never seen.

Each word of a text adds its log frequency in every language.  A word the model has not seen is
scored by its character n-grams instead, first the longest; only if none of those is known are
shorter ones tried.  The language with the highest sum wins, ties going to the first in
alphabetical order, and the score is its posterior probability.

That probability is among the learned languages only, so it is high for a long text in any other
language too.  What tells such a text apart is the share of its words that the model knows.

Texts that are NULL, empty or without any letter get ``und`` with score 0.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm import samples
from feedmart.llm.word_rows import WordRows

UNDETERMINED = "und"
LONGEST, SHORTEST = 5, 1
LETTERS = regex.compile(r"\p{L}+")


@dataclass
class LanguageModel:
    """Log frequencies of words and character n-grams: where each has its row, and a column for each language."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    table: np.ndarray
    usually_known: float = 0.0  # known share of the words of the texts learned from

    def word_scores(self, word: str) -> np.ndarray:
        """Log frequency of one lower-case word in each language, backing off to shorter n-grams."""
        if (known := self.words.get(word)) is not None:
            return self.table[known]
        for size in range(LONGEST, SHORTEST - 1, -1):
            if found := [self.grams[gram] for gram in _grams(word, size) if gram in self.grams]:
                return self.table[found].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)

    def known_share(self, word: str) -> float:
        """1 for a word seen in learning, otherwise the share of its longest n-grams that were."""
        if word in self.words:
            return 1.0
        longest = _grams(word, LONGEST)
        return sum(gram in self.grams for gram in longest) / max(1, len(longest))

    def token_scores(self, tokens: list[str]) -> np.ndarray:
        """For each token between spaces the summed scores of its words, how many words it holds, and how many are known."""
        table = np.zeros((len(tokens), len(self.languages) + 2), np.float32)
        for row, token in zip(table, tokens, strict=True):
            for word in [token] if token.isalpha() else LETTERS.findall(token):
                row[:-2] += self.word_scores(word)
                row[-2] += 1
                row[-1] += self.known_share(word)
        return table


def _grams(word: str, size: int) -> list[str]:
    """N-grams of a word with its ends marked; single characters go without marks, which every language has."""
    if size > 1:
        word = f"<{word}>"
    return [word[i : i + size] for i in range(len(word) - size + 1)]


def _log_frequencies(counts: dict[str, Counter], languages: list[str], least: int) -> tuple[list[str], np.ndarray]:
    """The keys that all languages together hold ``least`` times, and a row of smoothed log frequencies for each."""
    keys = Counter()
    for of_language in counts.values():
        keys.update(of_language)
    kept = [key for key, n in keys.items() if n >= least]
    table = np.array([[counts[lang][key] for lang in languages] for key in kept], np.float64).reshape(-1, len(languages))
    totals = np.array([sum(counts[lang].values()) for lang in languages])
    return kept, np.log((table + 0.1) / (totals + 0.1 * max(1, len(keys)))).astype(np.float32)


def fit(labelled: DataFrame, texts_per_language: int = 1_000) -> LanguageModel:
    """Learn from columns ``text`` and ``lang``; rows with a NULL in either are passed over.

    About ``texts_per_language`` whole texts of each language are used, picked by a hash of the
    text, which bounds the size of the model.  Their words are counted on the cluster.
    """
    sample, _ = samples.per_label(labelled, "lang", texts_per_language)
    counted = (
        sample.select("label", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word"))
        .groupBy("label", "word").count().toPandas()
    )
    words: dict[str, Counter] = defaultdict(Counter)
    grams: dict[str, Counter] = defaultdict(Counter)
    for lang, word, count in counted.itertuples(index=False):
        words[lang][word] = count
        for size in range(SHORTEST, LONGEST + 1):
            for gram in _grams(word, size):
                grams[lang][gram] += count
    languages = sorted(words)
    (known_words, of_words), (known_grams, of_grams) = (_log_frequencies(counts, languages, 2) for counts in (words, grams))
    model = LanguageModel(
        languages, {word: i for i, word in enumerate(known_words)}, {gram: i for i, gram in enumerate(known_grams, len(known_words))},
        np.concatenate([of_words, of_grams]),
    )
    known = sum(n * model.known_share(word) for of_language in words.values() for word, n in of_language.items())
    model.usually_known = known / max(1, sum(sum(of_language.values()) for of_language in words.values()))
    return model


def identify(text: Column, model: LanguageModel) -> Column:
    """Language of a text column, as a struct of ``lang_pred``, ``score`` and ``known``, the share of words known."""

    @F.pandas_udf("lang_pred string, score double, known double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rows = WordRows(model.token_scores, len(model.languages) + 2)
        for texts in batches:
            sums = np.zeros((len(texts), len(model.languages) + 2))
            for i, value in enumerate(texts):
                tokens = value.lower().split() if value else []
                if tokens:
                    rows.make_room()
                    numbers = rows.numbers(tokens)
                    sums[i] = rows.rows[numbers].sum(axis=0, dtype=np.float64)
            yield _decide(sums, model.languages)

    return predicted(text)


def _decide(sums: np.ndarray, languages: list[str]) -> pd.DataFrame:
    """The best language of each row of summed log frequencies; the last two columns count words and known ones."""
    logs, words, known = sums[:, :-2], sums[:, -2], sums[:, -1] / np.maximum(1, sums[:, -2])
    if not languages:
        return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(sums), "score": np.zeros(len(sums)), "known": known})
    best = logs.argmax(axis=1)
    score = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
    named = np.where(words > 0, np.array(languages, object)[best], UNDETERMINED)
    return pd.DataFrame({"lang_pred": named, "score": np.where(words > 0, score, 0.0), "known": known})
