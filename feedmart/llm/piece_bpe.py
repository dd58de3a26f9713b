"""SentencePiece encoding and decoding of whole texts by a table of each prefix's last piece.

Merging the best-scored pair first splits any text in one way, and the last piece of every prefix of
it is unique.  That piece is found without merging: an automaton names all vocabulary pieces that end
at a position, and the right one is the piece that merging would leave next to the last piece of the
prefix before it.  Once the table is full, the pieces are read off backwards.  The work grows with the
length of the text, also where it has no spaces.

No vocabulary piece holds a space after another character, so texts are cut before each run of spaces
and each distinct stretch is encoded once.

``encode`` and ``decode`` are column functions.  A NULL or empty text has no ids; NULL ids decode to an
empty text.  Characters outside the vocabulary become the ids of their bytes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SPACE = "▁"  # stands for a space inside pieces
CACHED_STRETCHES = 600_000
CACHED_PAIRS = 2_000_000


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary of a merge-type model: ids and scores of pieces, and ids of the 256 bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    bytes: list[int]
    unknown: int
    controls: frozenset[int]
    digest: str  # of the model file

    def merged(self, text: str) -> list[str]:
        """A short text merged pair by pair: best score first, leftmost of equal ones."""
        pieces = list(text)
        while True:
            pairs = [(-self.scores[pair], i) for i in range(len(pieces) - 1) if (pair := pieces[i] + pieces[i + 1]) in self.scores]
            if not pairs:
                return pieces
            at = min(pairs)[1]
            pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]

    @cached_property
    def reachable(self) -> list[str]:
        """Pieces of several characters that merging can produce."""
        return [piece for piece in self.ids if len(piece) > 1 and self.merged(piece) == [piece]]


def read_model(path: str) -> PieceModel:
    """Read a model file; only merge-type models that leave texts as they are can be used."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        content = file.read()
    model.ParseFromString(content)
    kind, rules = type(model.pieces[0]), model.normalizer_spec
    plain = [(piece.piece, i, piece.score) for i, piece in enumerate(model.pieces) if piece.type == kind.NORMAL]
    of_bytes = {int(piece.piece[3:5], 16): i for i, piece in enumerate(model.pieces) if piece.type == kind.BYTE}
    usable = (
        model.trainer_spec.model_type == model.trainer_spec.BPE and len(of_bytes) == 256 and not rules.precompiled_charsmap
        and rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
        and not any(piece.type in (kind.USER_DEFINED, kind.UNUSED) for piece in model.pieces)
        and not any(SPACE in piece.lstrip(SPACE) for piece, _, _ in plain)
    )
    if not usable:
        raise ValueError(f"{path} is not a merge-type model with byte pieces that leaves texts as they are")
    return PieceModel(
        {piece: i for piece, i, _ in plain}, {piece: score for piece, _, score in plain}, [of_bytes[i] for i in range(256)],
        next(i for i, piece in enumerate(model.pieces) if piece.type == kind.UNKNOWN),
        frozenset(i for i, piece in enumerate(model.pieces) if piece.type == kind.CONTROL),
        hashlib.sha256(content).hexdigest(),
    )


class Encoder(dict):
    """Ids of a stretch of text, computed once; its key leaves out the first space."""

    stretch = re.compile(r" ( *[^ ]+| *)")

    def __init__(self, model: PieceModel, reachable: list[str]):
        super().__init__()
        self.model = model
        self.pairs = 0
        self.endings = ahocorasick.Automaton()
        for piece in reachable:
            self.endings.add_word(piece, (piece, len(piece), {}))  # and which pieces before it leave it as it is
        self.endings.make_automaton()

    def stays(self, left: str, right: str, known: dict[str, bool]) -> bool:
        """Whether merging leaves these two pieces apart when they are neighbours."""
        apart = self.model.merged(left + right) == [left, right]
        if self.pairs < CACHED_PAIRS:
            self.pairs += 1
            known[left] = apart
        return apart

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text in order."""
        last: list[str] = []  # the last piece of each prefix
        settled = 0
        for end, (piece, size, known) in self.endings.iter(text):
            if end < settled:
                continue
            if end > settled:  # where no piece of several characters fits, the last one stands alone
                last.extend(text[settled:end])
            settled = end
            if size <= end:
                before = last[end - size]
                if (apart := known.get(before)) is None:
                    apart = self.stays(before, piece, known)
                if not apart:
                    continue
            last.append(piece)
            settled = end + 1
        last.extend(text[settled:])
        found, end = [], len(text)
        while end:
            found.append(last[end - 1])
            end -= len(found[-1])
        return found[::-1]

    def __missing__(self, stretch: str) -> tuple[int, ...]:
        pieces = self.pieces((" " + stretch).replace(" ", SPACE))
        known = self.model.ids
        try:
            ids = tuple([known[piece] for piece in pieces])
        except KeyError:  # a character outside the vocabulary
            of_bytes = self.model.bytes
            ids = tuple(chain.from_iterable((known[x],) if x in known else map(of_bytes.__getitem__, x.encode()) for x in pieces))
        if len(self) < CACHED_STRETCHES:
            self[stretch] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            stretches = self.stretch.findall(" " + text)
        else:
            stretches = text.split(" ")
        return np.fromiter(chain.from_iterable(map(self.__getitem__, stretches)), np.int32)


_ENCODERS: dict[str, Encoder] = {}  # of this worker process, so that later tasks find stretches already encoded


def encode(text: Column, model: PieceModel) -> Column:
    """Ids of a text column, as an array of integers."""
    reachable = model.reachable

    @arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if model.digest not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[model.digest] = Encoder(model, reachable)
        encoder = _ENCODERS[model.digest]
        for texts in batches:
            found = [encoder.encode(text.as_py()) for text in texts]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int64)
            if ends[-1] >= 2**31:
                raise ValueError("over 2^31 ids in one Arrow batch; lower spark.sql.execution.arrow.maxRecordsPerBatch")
            yield pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate([np.zeros(0, np.int32), *found]))

    return ids(text)


def _text_of(ids: list[int], surface: dict[int, bytes], model: PieceModel) -> str:
    """Surfaces of some ids one after another, without the space that encoding put in front."""
    joined = b"".join([surface[i] for i in ids])
    if joined.startswith(b" "):
        first = next(i for i in ids if surface[i])
        if first not in (model.unknown, model.bytes[0x20]):
            joined = joined[1:]
    try:
        return joined.decode()
    except UnicodeDecodeError:
        text, at = [], 0
        while at < len(joined):  # each byte that starts no character stands for itself
            try:
                text.append(joined[at:].decode())
                break
            except UnicodeDecodeError as error:
                text.append(joined[at : at + error.start].decode() + "�")
                at += error.start + 1
        return "".join(text)


def decode(ids: Column, model: PieceModel) -> Column:
    """Text of a column of id arrays; bytes that form no character become U+FFFD, control ids nothing."""

    @arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        surface = {i: piece.replace(SPACE, " ").encode() for piece, i in model.ids.items()}
        surface |= {i: bytes([byte]) for byte, i in enumerate(model.bytes)} | dict.fromkeys(model.controls, b"")
        surface[model.unknown] = " ⁇ ".encode()
        for arrays in batches:
            yield pa.array([_text_of(x.values.to_numpy().tolist(), surface, model) if x.is_valid else "" for x in arrays], pa.string())

    return texts(ids)
