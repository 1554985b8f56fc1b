"""SentencePiece encoding and decoding of whole documents.

A SentencePiece model writes each blank as a marker and merges characters into
pieces.  Where no piece of the vocabulary has a marker after another character,
pieces never reach from one marked word (a word with the markers before it) into
the next.  A text's ids are then those of its marked words, one after another.  Texts
repeat their words many times, so each task keeps a table of the distinct ones it
met: a word is segmented when it is first seen, and the ids of a text are looked up
by position.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake.llm.bpe import ragged
from reviewlake.llm.text import _BYTE_CODES, TextBlock, _slices, hash_spans, text_blocks

MARKER = "▁"
# Tokens of a text that are turned into bytes at a time.
_DECODE_TOKENS = 1 << 16
# Distinct words that a task keeps before it starts a new table.
TABLE_WORDS = 1 << 18
# Told apart from the same word inside a text, where its first blank is the marker.
_AT_START = np.uint64(0x9E3779B97F4A7C15)


class Model:
    """A SentencePiece model, and the table of the marked words segmented with it so far."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=content)
        numbers = range(self.processor.get_piece_size())
        pieces = [self.processor.id_to_piece(i) for i in numbers]
        probe = " a  \n\u3000\ufb01 "
        if any(MARKER in p.lstrip(MARKER) for p in pieces) or self.processor.decode(self.processor.encode(probe)) != probe:
            raise ValueError("only models that keep every character, with no piece across a word's start, are supported")
        # Ids of a marker that no word follows.
        self.blank = self.processor.encode("a ")[len(self.processor.encode("a")) :]
        self.piece_bytes = [
            bytes([int(p[1:-1], 16)]) if self.processor.is_byte(i) else p.replace(MARKER, " ").encode()
            for i, p in enumerate(pieces)
        ]
        # Ids that no text gives; a blank is never written as a byte.
        odd = [self.processor.is_control(i) or self.processor.is_unknown(i) or pieces[i] == "<0x20>" for i in numbers]
        self.no_text = np.array(odd)
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.edges = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Indices of the sorted ``keys`` that the table lacks."""
        if not len(self.keys):
            return np.arange(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.flatnonzero(self.keys[at] != keys)

    def add(self, keys: np.ndarray, words: list[str]) -> None:
        """Segment words that the table lacks; each is given without its first marker."""
        segmented = [ids or self.blank for ids in self.processor.encode(words, num_threads=1)]
        ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(segmented), np.int32)])
        edges = np.append(self.edges, self.edges[-1] + np.cumsum([len(ids) for ids in segmented], dtype=np.int64))
        every = np.concatenate([self.keys, keys])
        order = np.argsort(every, kind="stable")
        at, self.edges = ragged(edges, order)
        self.keys, self.ids = every[order], ids[at]


@functools.lru_cache(maxsize=2)
def open_model(content: bytes) -> Model:
    return Model(content)


def split(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Marked words of a block: byte positions, hashes, whether each begins its text, and each text's bounds among them."""
    data, offsets = block.data, block.offsets
    padded = np.concatenate([data, np.zeros(2, np.uint8)])
    shown = (data == 0xE2) & (padded[1:-1] == 0x96) & (padded[2:] == 0x81)  # the marker itself, in a text
    marks = (data == 32) | shown
    inside = marks.copy()
    inside[1:] |= shown[:-1]
    inside[2:] |= shown[:-2]
    begins = marks.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    begins[firsts] = True
    starts = np.flatnonzero(begins)
    at_start = np.zeros(len(data) + 1, bool)
    at_start[firsts] = True
    hashes = [np.zeros(0, np.uint64)]
    for low, high in _slices(data, offsets, lambda a, b: starts[np.searchsorted(starts, a) : np.searchsorted(starts, b)]):
        part = starts[np.searchsorted(starts, low) : np.searchsorted(starts, high)]
        hashes.append(hash_spans(data[low:high], part - low, _BYTE_CODES))
    found = np.concatenate(hashes)
    found[at_start[starts]] ^= _AT_START
    return starts, found, at_start[starts], np.searchsorted(starts, offsets)


def encode_block(block: TextBlock, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts of a block, and each text's bounds among them."""
    places, hashes, at_start, bounds = split(block)
    if not len(places):
        return np.zeros(0, np.int32), np.zeros(block.rows + 1, np.int64)
    keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    if len(model.keys) > TABLE_WORDS:
        model.clear()
    new = model.missing(keys)
    if len(new):
        raw, ends = block.data.tobytes(), np.append(places[1:], len(block.data))
        spans = zip(places[first[new]].tolist(), ends[first[new]].tolist(), at_start[first[new]].tolist(), strict=True)
        # The library puts a marker before what it is given.
        model.add(keys[new], [raw[a:b].decode("utf-8")[0 if whole else 1 :] for a, b, whole in spans])
    at, starts = ragged(model.edges, np.searchsorted(model.keys, keys)[inverse])
    return model.ids[at], starts[bounds]


def encode(
    docs: DataFrame, model_path: str, text: str = "text", ids: str = "ids", decoded: str | None = None
) -> DataFrame:
    """Add the token ids of every whole text as an array of int column ``ids``.

    The ids are those of the model file, without begin or end ids and without
    sampling.  A null or empty text gets an empty array.  With ``decoded``, a column
    of that name holds what :func:`decode` gives for the ids.  All rows and columns
    are kept, repeated rows too; existing columns of the names added are replaced.
    """
    content = model_content(model_path)
    added = [ids] if decoded is None else [ids, decoded]
    rest = [c for c in docs.columns if c.lower() not in {a.lower() for a in added}]
    place = [c.lower() for c in docs.columns].index(text.lower())
    # The text comes first, and by itself, so it may be named like a column added.
    own = docs.select(F.col(f"`{docs.columns[place]}`"), *(F.col(f"`{c}`") for c in rest))
    made = StructType.fromDDL(", ".join(f"`{a}` {t}" for a, t in zip(added, ("array<int>", "string"), strict=False)))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = open_model(content)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                flat, bounds = encode_block(block, model)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat))
                new = [lists] if decoded is None else [lists, _decoded(lists, model)]
                part = batch.slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *new], [*part.schema.names[1:], *added])

    return own.mapInArrow(encoded, StructType([*own.schema.fields[1:], *made.fields]))


def decode(encoded: DataFrame, model_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of the token ids in column ``ids`` as string column ``text``.

    Null ids give a null text, an empty list an empty one.  Rows and other columns
    are kept; an existing column named ``text`` is replaced.
    """
    content = model_content(model_path)
    rest = [c for c in encoded.columns if c.lower() != text.lower()]
    own = encoded.select(*(F.col(f"`{c}`") for c in rest))
    place = [c.lower() for c in rest].index(ids.lower())

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = open_model(content)
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                part = batch.slice(low, 1024)
                texts = _decoded(part.column(place), model)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, text])

    return own.mapInArrow(decoded, StructType(own.schema.fields.copy()).add(text, "string"))


def model_content(path: str) -> bytes:
    """Read a model file on the driver, for use in tasks."""
    with open(path, "rb") as f:
        return f.read()


def _decoded(lists: pa.ListArray, model: Model) -> pa.StringArray:
    """The text of each list of token ids; null for a null list."""
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    piece, texts, at = model.piece_bytes.__getitem__, [], 0
    for length in pc.list_value_length(lists).to_pylist():
        ids = flat[at : at + (length or 0)]
        at += len(ids)
        texts.append(None if length is None else _text_of(ids, piece, model))
    return pa.array(texts, pa.string())


def _text_of(ids: np.ndarray, piece, model: Model) -> str:
    if not model.no_text[ids].any():
        runs = (ids[i : i + _DECODE_TOKENS].tolist() for i in range(0, len(ids), _DECODE_TOKENS))
        data = b"".join(b"".join(map(piece, run)) for run in runs)
        try:
            return data.decode("utf-8")[data.startswith(b" ") :]
        except UnicodeDecodeError:
            pass
    # The library has rules of its own for such ids.
    return model.processor.decode(ids.tolist())
