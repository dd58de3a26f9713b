"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A text is cut into overlapping windows of words.  Every word enters the network as a sum of learned
vectors: one of the word itself, if it was common in training, and one of each of its character
n-grams, so that inflected and unseen words are recognised by their parts.  One recurrent pass runs
over each window forwards and one backwards; attention weighs the states of all words, and the
weighted state gives the window's score.  A text's score combines the mean and the largest score of
all its windows.

The network is trained here with plain numpy on a bounded sample of labelled texts.  NULL texts and
texts without any word score 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm import samples
from feedmart.llm.word_rows import WordRows

WINDOW, STEP = 64, 32  # words in a window, and from one window's start to the next
GRAM_SIZES = (3, 4, 5)
GRAM_ROWS = 1 << 15
WORD_SIZE, STATE_SIZE = 16, 8
WINDOWS_AT_ONCE = 512
NOT_LETTERS = re.compile(r"[\W\d_]+")
PADDING = -1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ 0xEDB88320, table >> 1).astype(np.uint32)
    return table


CRC_TABLE = _crc_table()


def gram_hashes(text: str, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each of the ascending ``sizes``, the CRC-32 of the UTF-8 bytes of every run of so many characters."""
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.flatnonzero(data & 0xC0 != 0x80)
    widths = np.diff(starts, append=len(data))
    crc, found = np.full(len(starts), 0xFFFFFFFF, np.uint32), []
    for size in range(1, sizes[-1] + 1):
        # Every run grows by its next character; the last run has none left.
        crc, start, width = crc[: max(0, len(starts) - size + 1)], starts[size - 1 :], widths[size - 1 :]
        for byte in range(width.max(initial=0)):
            longer = slice(None) if byte == 0 else np.flatnonzero(width > byte)
            crc[longer] = CRC_TABLE[(crc[longer] ^ data[start[longer] + byte]) & 0xFF] ^ crc[longer] >> 8
        if size in sizes:
            found.append(~crc)
    return found


@dataclass
class ToxicityModel:
    """Word numbers and the network's weights, by name."""

    words: dict[str, int]
    weights: dict[str, np.ndarray]

    def features(self, tokens: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the vector table that stand for each token, one token after another, and how many each has.

        They are those of its n-grams and, if it is known, of its word.
        """
        found = [self._features([NOT_LETTERS.sub("", token) for token in some]) for some in batched(tokens, 10_000)]
        flat, sizes = zip(*found, strict=True) if found else ([np.zeros(0, np.int32)], [np.zeros(0, np.int64)])
        return np.concatenate(flat), np.concatenate(sizes)

    def _features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        known = np.fromiter((self.words.get(word, -1) for word in words), np.int64, len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2  # a word stands between < and >
        counts = [np.maximum(lengths - n + 1, 0) for n in GRAM_SIZES]
        grams = sum(counts)
        sizes = np.maximum(grams + (known >= 0), 1)
        place = np.cumsum(sizes) - sizes
        flat = np.zeros(sizes.sum(), np.int32)
        flat[(place + grams)[known >= 0]] = GRAM_ROWS + known[known >= 0]
        ends = np.cumsum(lengths)
        left = np.repeat(ends, lengths) - np.arange(lengths.sum())  # letters from each one to its word's end
        for n, count, hashes in zip(GRAM_SIZES, counts, gram_hashes("".join([f"<{word}>" for word in words]), GRAM_SIZES), strict=True):
            first = np.flatnonzero(left >= n)
            flat[np.repeat(place - np.cumsum(count) + count, count) + np.arange(len(first))] = hashes[first] % GRAM_ROWS
            place = place + count
        return flat, sizes

    def projections(self, tokens: Iterable[str]) -> np.ndarray:
        """What each token adds to the gates of both directions."""
        found = []
        for some in batched(tokens, 10_000):
            flat, sizes = self.features(some)
            vectors = np.add.reduceat(self.weights["vectors"][flat], np.cumsum(sizes) - sizes)
            found.append(vectors / np.sqrt(sizes).astype(np.float32)[:, None] @ self.weights["into"] + self.weights["into_bias"])
        return np.concatenate(found)


def windows(numbers: np.ndarray) -> np.ndarray:
    """All overlapping windows of a text's word numbers; the last one ends at the text's end."""
    if len(numbers) <= WINDOW:
        return np.pad(numbers, (0, WINDOW - len(numbers)), constant_values=PADDING)[None]
    starts = np.append(np.arange(0, len(numbers) - WINDOW, STEP), len(numbers) - WINDOW)
    return numbers[starts[:, None] + np.arange(WINDOW)]


def _recur(gates: np.ndarray, carry: np.ndarray, seen: list | None = None) -> np.ndarray:
    """States of a gated recurrent unit over ``gates`` (step, window, 3 x state)."""
    size = len(carry)
    state = np.zeros((gates.shape[1], size), np.float32)
    states = np.empty((*gates.shape[:2], size), np.float32)
    for step, gate in enumerate(gates):
        carried = state @ carry
        both = _sigmoid(gate[:, : 2 * size] + carried[:, : 2 * size])
        keep, reset = both[:, :size], both[:, size:]
        fresh = np.tanh(gate[:, 2 * size :] + reset * carried[:, 2 * size :])
        if seen is not None:
            seen.append((state, keep, reset, fresh, carried[:, 2 * size :]))
        state = states[step] = fresh + keep * (state - fresh)
    return states


def _recur_back(slopes: np.ndarray, carry: np.ndarray, seen: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gates and of ``carry``, given those of the states."""
    into, of_carry = np.empty((*slopes.shape[:2], 3 * len(carry)), np.float32), np.zeros_like(carry)
    slope = np.zeros_like(slopes[0])
    for step in range(len(slopes) - 1, -1, -1):
        state, keep, reset, fresh, carried = seen[step]
        slope = slope + slopes[step]
        of_fresh = slope * (1 - keep) * (1 - fresh**2)
        of_keep = slope * (state - fresh) * keep * (1 - keep)
        of_reset = of_fresh * carried * reset * (1 - reset)
        into[step] = np.hstack([of_keep, of_reset, of_fresh])
        through = np.hstack([of_keep, of_reset, of_fresh * reset])
        of_carry += state.T @ through
        slope = slope * keep + through @ carry.T
    return into, of_carry


def _gates(table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Gate inputs by step and window; padding keeps the state as it is."""
    gates = table[numbers.T]
    padded = numbers.T == PADDING
    if padded.any():
        gates[padded] = 0
        for start in (0, 3 * STATE_SIZE):
            gates[..., start : start + STATE_SIZE][padded] = 30
    return gates


def _pool(states: np.ndarray, numbers: np.ndarray, weights: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention over steps, the pooled state and the logit of each window."""
    focus = np.where(numbers.T == PADDING, -1e9, states @ weights["focus"])
    attention = np.exp(focus - focus.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", attention, states)
    return attention, pooled, pooled @ weights["out"] + weights["out_bias"]


def _logits(table: np.ndarray, numbers: np.ndarray, weights: dict[str, np.ndarray]) -> np.ndarray:
    gates, half = _gates(table, numbers), 3 * STATE_SIZE
    forward = _recur(gates[..., :half], weights["carry_forward"])
    backward = _recur(gates[::-1, :, half:], weights["carry_backward"])[::-1]
    return _pool(np.concatenate([forward, backward], axis=2), numbers, weights)[2]


def _slopes(table: np.ndarray, numbers: np.ndarray, toxic: np.ndarray, weights: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Gradients of the mean logistic loss over some windows, also that of ``table``."""
    gates, half, ahead, back = _gates(table, numbers), 3 * STATE_SIZE, [], []
    forward = _recur(gates[..., :half], weights["carry_forward"], ahead)
    backward = _recur(gates[::-1, :, half:], weights["carry_backward"], back)[::-1]
    states = np.concatenate([forward, backward], axis=2)
    attention, pooled, logits = _pool(states, numbers, weights)
    error = ((_sigmoid(logits) - toxic) / len(toxic)).astype(np.float32)
    of_pooled = error[:, None] * weights["out"]
    of_attention = np.einsum("nh,tnh->tn", of_pooled, states)
    of_focus = attention * (of_attention - (attention * of_attention).sum(axis=0))
    of_states = (attention[..., None] * of_pooled + of_focus[..., None] * weights["focus"]).astype(np.float32)
    into_forward, carry_forward = _recur_back(of_states[..., :STATE_SIZE], weights["carry_forward"], ahead)
    into_backward, carry_backward = _recur_back(of_states[::-1, :, STATE_SIZE:], weights["carry_backward"], back)
    into = np.concatenate([into_forward, into_backward[::-1]], axis=2)
    real = numbers.T != PADDING
    return {
        "table": _sum_rows(numbers.T[real], into[real], len(table)),
        "carry_forward": carry_forward, "carry_backward": carry_backward,
        "focus": np.einsum("tn,tnh->h", of_focus, states), "out": error @ pooled, "out_bias": error.sum(keepdims=True),
    }


def _sum_rows(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the ``values`` that belong to each row number."""
    return np.stack([np.bincount(rows, column, size) for column in values.T], axis=1).astype(np.float32)


def _initial_weights(words: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    def drawn(*shape: int) -> np.ndarray:
        return rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

    return {
        "vectors": 0.1 * rng.normal(size=(GRAM_ROWS + words, WORD_SIZE)).astype(np.float32),
        "into": drawn(WORD_SIZE, 6 * STATE_SIZE), "into_bias": np.zeros(6 * STATE_SIZE, np.float32),
        "carry_forward": drawn(STATE_SIZE, 3 * STATE_SIZE), "carry_backward": drawn(STATE_SIZE, 3 * STATE_SIZE),
        "focus": drawn(2 * STATE_SIZE), "out": drawn(2 * STATE_SIZE), "out_bias": np.zeros(1, np.float32),
        "of_text": np.array([1, 0, 0], np.float32),
    }


def _train(model: ToxicityModel, numbers: np.ndarray, toxic: np.ndarray, tokens: Iterable[str], steps: int, rng: np.random.Generator) -> None:
    """Fit the weights to labelled windows with Adam, over ``steps`` batches of 256 windows."""
    weights = model.weights
    flat, sizes = model.features(tokens)
    starts = np.cumsum(sizes) - sizes
    trained = [name for name in weights if name != "of_text"]
    mean = {name: np.zeros_like(weights[name]) for name in trained}
    square = {name: np.zeros_like(weights[name]) for name in trained}
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(numbers), 256)
        own, local = np.unique(numbers[chosen], return_inverse=True)
        local = local.reshape(numbers[chosen].shape)
        if own[0] == PADDING:
            own, local = own[1:], local - 1
        counts = sizes[own]
        first = np.cumsum(counts) - counts
        rows = flat[np.repeat(starts[own] - first, counts) + np.arange(counts.sum())]
        owner, scale = np.repeat(np.arange(len(own)), counts), 1 / np.sqrt(counts).astype(np.float32)[:, None]
        vectors = np.add.reduceat(weights["vectors"][rows], first) * scale
        slopes = _slopes(vectors @ weights["into"] + weights["into_bias"], local, toxic[chosen], weights)
        of_table = slopes.pop("table")
        slopes["into"], slopes["into_bias"] = vectors.T @ of_table, of_table.sum(axis=0)
        slopes["vectors"] = _sum_rows(rows, ((of_table @ weights["into"].T) * scale)[owner], len(weights["vectors"]))
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for name in trained:
            mean[name] += 0.1 * (slopes[name] - mean[name])
            square[name] += 0.01 * (slopes[name] ** 2 - square[name])
            weights[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)


def _of_texts(logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean and largest window logit of each text, and a constant, given the windows of each."""
    starts = np.cumsum(counts) - counts
    return np.stack([np.add.reduceat(logits, starts) / counts, np.maximum.reduceat(logits, starts), np.ones(len(counts))], axis=1)


def fit(
    documents: DataFrame, labels: DataFrame, texts_per_label: int = 2_000, steps: int = 300, known_words: int = 5_000
) -> ToxicityModel:
    """Learn from texts (``id``, ``text``) and their labels (``id``, ``label``: 0 or 1).

    About ``texts_per_label`` whole texts of each label are used, whatever the size of the table;
    this bounds the memory and time of the training, which runs on the driver.
    """
    sample, sizes = samples.per_joined_label(documents, labels, texts_per_label)
    number: dict[str, int] = {}  # of each token
    texts, toxic = [], []
    for text, label in sample.orderBy(F.xxhash64("text"), "text", "label").toLocalIterator():
        if tokens := text.lower().split():
            texts.append(np.fromiter((number.setdefault(token, len(number)) for token in tokens), np.int32, len(tokens)))
            toxic.append(float(label))
    spread = np.bincount(np.concatenate([np.zeros(0, np.int32), *map(np.unique, texts)]), minlength=len(number))
    common: Counter[str] = Counter()
    for token, n in zip(number, spread.tolist(), strict=True):
        common[NOT_LETTERS.sub("", token)] += n
    rng = np.random.default_rng(7)
    known = {word: i for i, (word, n) in enumerate(common.most_common(known_words)) if n > 2}
    model = ToxicityModel(known, _initial_weights(known_words, rng))
    if not texts:
        model.weights["of_text"][:] = (0, 0, -30)
        return model
    toxic = np.array(toxic, np.float32)
    cut = [windows(text) for text in texts]
    numbers, counts = np.concatenate(cut), np.array([len(c) for c in cut])
    _train(model, numbers, np.repeat(toxic, counts), number, steps, rng)

    table = model.projections(number)
    logits = np.concatenate([_logits(table, numbers[i : i + WINDOWS_AT_ONCE], model.weights) for i in range(0, len(numbers), WINDOWS_AT_ONCE)])
    pooled, of_text = _of_texts(logits, counts), np.array([0.5, 0.5, 0.0])
    # Weighted so that both labels are as common as in the whole table, which makes scores probabilities.
    weight = np.where(toxic == 1, sizes.get(1, 0) / max(1, toxic.sum()), sizes.get(0, 0) / max(1, (1 - toxic).sum()))
    for _ in range(5_000):
        of_text -= 0.05 * (pooled.T @ (weight * (_sigmoid(pooled @ of_text) - toxic)) / weight.sum() + 0.001 * of_text)
    model.weights["of_text"] = of_text
    return model


def score(text: Column, model: ToxicityModel) -> Column:
    """Toxicity of a text column, from 0 to 1."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rows = WordRows(model.projections, 6 * STATE_SIZE)
        for texts in batches:
            scores = np.zeros(len(texts))
            waiting: list[list[str]] = []
            places: list[int] = []
            held = 0

            def settle() -> None:
                if waiting:
                    # Vectors of new words are computed for many texts at once, which is faster than for each.
                    numbers = np.split(rows.numbers([*chain.from_iterable(waiting)]), np.cumsum([len(tokens) for tokens in waiting[:-1]], dtype=int))
                    cut = [windows(text) for text in numbers]
                    together = np.concatenate(cut)
                    logits = [_logits(rows.rows, together[i : i + WINDOWS_AT_ONCE], model.weights) for i in range(0, len(together), WINDOWS_AT_ONCE)]
                    pooled = _of_texts(np.concatenate(logits), np.array([len(c) for c in cut]))
                    scores[places] = _sigmoid(pooled @ model.weights["of_text"])
                    waiting.clear()
                    places.clear()
                rows.make_room()

            for place, text in enumerate(texts):
                tokens = text.lower().split() if text else []
                if tokens:
                    waiting.append(tokens)
                    places.append(place)
                    held += 1 + max(0, -(-(len(tokens) - WINDOW) // STEP))  # as many windows as it will be cut into
                if held >= WINDOWS_AT_ONCE:
                    settle()
                    held = 0
            settle()
            yield pd.Series(scores)

    return scored(text)
