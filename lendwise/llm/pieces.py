"""Encoding texts into pieces with their places in the original text, and decoding them again.

A piece model normalises a text before it cuts it. Here that is done first, by the compiled character map in the model
file: the longest known sequence of characters is replaced at each place, and every normalised byte remembers the byte
that it comes from. The ``sentencepiece`` library then only cuts the normalised text, so that each piece can be traced
back. The ids are those that the library gives for the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from lendwise.llm.frames import map_batches, slices

_SPACE = "▁"  # what pieces have for a space
#: Kinds of pieces in a model file.
_UNKNOWN, _USER_DEFINED, _BYTE = 2, 4, 6


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of the fields of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte, at = message[at], at + 1
            value, shift = value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at:at + size]
            at += size


def character_map(compiled: bytes) -> dict[str, str]:
    """The replacements in a compiled character map: a double-array trie of the sequences, then the texts that replace them."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, texts = np.frombuffer(compiled[4:4 + size], "<u4").astype(np.int64), compiled[4 + size:]

    def below(node: np.ndarray) -> np.ndarray:
        """Where the children of each node begin."""
        return node ^ (units[node] >> 10 << ((units[node] & 512) >> 6))

    found, letters = {}, np.arange(1, 256)
    base, sequences = below(np.zeros(1, np.int64)), [b""]
    while len(base):
        child = np.minimum(base[:, None] ^ letters, len(units) - 1)
        parent, letter = np.nonzero(units[child] & 0x800000FF == letters)
        node = child[parent, letter]
        base, sequences = below(node), [sequences[p] + bytes([c + 1]) for p, c in zip(parent.tolist(), letter.tolist())]
        for i in np.flatnonzero(units[node] >> 8 & 1).tolist():
            start = int(units[base[i]] & 0x7FFFFFFF)
            found[sequences[i].decode()] = texts[start:texts.index(b"\0", start)].decode()
    return found


class Normalizer:
    """What a piece model does to a text before cutting it."""

    def __init__(self, settings: bytes):
        spec = dict(fields(settings))
        self.replacements = character_map(spec.get(2, b""))
        self.prefix, self.squeeze, self.escape = (bool(spec.get(i, 1)) for i in (3, 4, 5))
        self._longest = max(map(len, self.replacements), default=0)
        # A sequence can only start where its first two characters stand.
        single = "".join(re.escape(k) for k in self.replacements if len(k) == 1)
        first, second = ("".join(map(re.escape, {k[i] for k in self.replacements if len(k) > 1})) for i in (0, 1))
        starts = [p for p, some in ((f"[{first}](?=[{second}])", first), (f"[{single}]", single)) if some]
        self._starts = re.compile("|".join(starts)) if starts else None

    def _replaced(self, text: str) -> tuple[str, np.ndarray]:
        """The text after replacing the longest known sequence at each place, and the source of each byte and of the end."""
        done, parts, sources, at = 0, [], [], 0
        for match in self._starts.finditer(text) if self._starts else ():
            start = match.start()
            key = next((k for n in range(self._longest, 0, -1) if (k := text[start:start + n]) in self.replacements), None)
            if start < done or key is None:
                continue
            kept, new = text[done:start], self.replacements[key]
            parts += [kept, new]
            sources.append(np.arange(at, at := at + len(kept.encode()), dtype=np.int32))
            sources.append(np.full(len(new.encode()), at, np.int32))
            at, done = at + len(key.encode()), start + len(key)
        rest = text[done:]
        return "".join([*parts, rest]), np.concatenate([*sources, np.arange(at, at + len(rest.encode()) + 1, dtype=np.int32)])

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the byte of ``text`` that it comes from."""
        text, source = self._replaced(text)
        raw = np.frombuffer(text.encode(), np.uint8)
        if self.squeeze:  # spaces go at both ends, and all but the first in between
            space = raw == 32
            kept = ~(space & np.concatenate([[True], space[:-1]])[:len(space)])
            text = text.rstrip(" " + _SPACE * self.escape)
            end = len(text.encode())
            kept[end:] = False
            source = np.append(source[:-1][kept], source[end])
            text = re.sub(" +", " ", text.lstrip(" "))
            raw = raw[kept]
        if not text:
            return text, source
        if self.escape:
            source = np.repeat(source, np.append(np.where(raw == 32, len(_SPACE.encode()), 1), 1))
            text = text.replace(" ", _SPACE)
        if self.prefix:
            sign = _SPACE if self.escape else " "
            text, source = sign + text, np.concatenate([np.full(len(sign.encode()), source[0]), source])
        return text, source


class PieceEncoder:
    """Ids and original places of the pieces of texts, under the content of a model file."""

    def __init__(self, model: bytes):
        settings, pieces, trainer = b"", [], {}
        for field, value in fields(model):
            if field == 1:
                pieces.append(dict(fields(value)))
            elif field == 2:
                trainer = dict(fields(value))
            elif field == 3:
                settings = value
        kinds = [p.get(3, 1) for p in pieces]
        if _USER_DEFINED in kinds or trainer.get(24):
            raise ValueError("models with user-defined pieces or with spaces at the end of words are not supported")
        self.normalize = Normalizer(settings)
        self.library = SentencePieceProcessor(model_proto=model)
        # Fields that follow override those before them: no map, prefix, squeezing or escaping.
        nothing = bytes([2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0, 5 << 3, 0])
        self._cutter = SentencePieceProcessor(model_proto=model + bytes([3 << 3 | 2, len(nothing)]) + nothing)
        self._unknown = kinds.index(_UNKNOWN)
        self._width = np.array([1 if kind == _BYTE else len(p[1]) for p, kind in zip(pieces, kinds)], np.int32)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text its ids, and where each piece starts and ends in the text's UTF-8 bytes."""
        normalised = [self.normalize(t) for t in texts]
        found = []
        for (text, source), ids in zip(normalised, self._cutter.encode_as_numpy([t for t, _ in normalised], num_threads=1)):
            width = self._width[ids]
            if self._unknown in ids:  # an unknown piece is as long as the text that it stands for
                width = np.array([1 if self.library.is_byte(i) else len(p.encode()) for i, p in zip(ids.tolist(), self._cutter.encode(text, out_type=str))])
            end = np.cumsum(width)
            found.append((ids, source[end - width], source[end]))
        return found


_encoders: dict[int, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, kept by the worker between tasks."""
    key = hash(model)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of every whole text: doc_id, ids, and starts and ends, their places in the UTF-8 bytes of the text.

    The places leave no gap but where white space is dropped. A NULL or empty text has no pieces. Repeated rows return as
    often as they occur.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in slices(batches):
            found = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            edges = pa.array(np.concatenate([[0], np.cumsum([len(ids) for ids, _, _ in found])]), pa.int32())
            lists = [pa.ListArray.from_arrays(edges, pa.array(np.concatenate(part), pa.int32())) for part in zip(*found)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], names=["doc_id", "ids", "starts", "ends"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, cut, T.StructType([rows.schema["doc_id"], *(T.StructField(c, T.ArrayType(T.IntegerType())) for c in (
        "ids", "starts", "ends"))]))


def decode(tokens: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``tokens`` with ``text_col``, the text that the ids of each row stand for; empty where they are NULL."""
    model = tokens.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _encoder(model.value).library
        for batch in batches:
            texts = [library.decode(ids.as_py() or []) for ids in batch.column(ids_col)]
            yield batch.append_column(text_col, pa.array(texts, pa.string()))

    return map_batches(tokens, join, T.StructType([*tokens.schema, T.StructField(text_col, T.StringType())]))


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def digests(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What encoding and decoding every whole text gives, in short, to compare corpora or models without storing the pieces.

    Columns: doc_id, n_tokens, ids_sha256 (of the ids, separated by commas) and decoded_sha256 (of the text that they
    decode to). Rows are treated as by ``encode``.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in slices(batches):
            rows = []
            for ids, _, _ in encoder.encode([t or "" for t in batch.column("text").to_pylist()]):
                ids = ids.tolist()
                rows.append((len(ids), _digest(",".join(map(str, ids))), _digest(encoder.library.decode(ids))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows))],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, cut, T.StructType([rows.schema["doc_id"], T.StructField("n_tokens", T.LongType()),
                                                T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())]))
