"""Splitting and hashing the words of many texts at once.

Arrow hands a Python task a column of texts as one buffer of UTF-8 bytes plus
offsets.  The functions here work on that buffer with numpy, so a task makes
no Python object per word: they find where words start, and reduce each word
to a 64-bit hash that is the same in every task and every run.  Two different
words share a hash with a probability of about 2**-64.

Buffers are worked through in slices of about a megabyte, cut where no word
is split, so a very long text needs no more temporary memory than many short
ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20
BLOCK_BYTES = 2 << 20

# The word separators: blank and the control characters tab to carriage return.
SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"

_IS_SEPARATOR = np.zeros(256, bool)
_IS_SEPARATOR[list(SEPARATORS)] = True

_IS_SIGN = np.zeros(256, bool)
_IS_SIGN[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def seeded(seed: int, n: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(1 << 32)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15))


_BYTE_CODES = seeded(1, 256)
_WORD_CODES = _BYTE_CODES.copy()
_WORD_CODES[_IS_SEPARATOR] = 0
_FOLDED_CODES = _WORD_CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = _WORD_CODES[ord("a") : ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def _power_table(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 4096), _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
    return _powers


def hash_spans(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """One hash per span; a span reaches from its start to the next one (the last to the end)."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    terms = codes[data[starts[0] :]] * _power_table(int(lengths.max()))[place]
    return mix(np.add.reduceat(terms, starts - starts[0]))


class TextBlock(NamedTuple):
    """Consecutive rows of a batch with their texts; a null text is empty."""

    first: int
    rows: int
    data: np.ndarray
    offsets: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a column into runs of rows of about ``block_bytes`` of text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    n = len(column)
    if not n:
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + n + 1].astype(np.int64)
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        low, high = offsets[first], offsets[last]
        yield TextBlock(first, last - first, data[low:high], offsets[first : last + 1] - low)
        first = last


def _slices(data: np.ndarray, offsets: np.ndarray, may_cut) -> Iterator[tuple[int, int]]:
    """Cut at text starts and at places that ``may_cut(low, high)`` lists."""
    low, end = 0, len(data)
    while low < end:
        high = low + SLICE_BYTES
        if high >= end:
            yield low, end
            return
        at = int(offsets[np.searchsorted(offsets, high, "right") - 1])
        if at <= low:
            inside = may_cut(low, high)
            at = int(inside[-1]) if len(inside) else 0
        while at <= low:  # no place to cut so far: look further ahead
            ahead = int(offsets[np.searchsorted(offsets, high, "right")]) if high < end else end
            inside = may_cut(high, min(high + SLICE_BYTES, ahead))
            at = int(inside[0]) if len(inside) else 0
            high = min(high + SLICE_BYTES, ahead)
            at = at or (high if high == ahead else 0)
        yield low, at
        low = at


def find_words(
    block: TextBlock, fold_case: bool = False, split_signs: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions and hashes of all words of a block, and each text's bounds among them.

    Words are maximal runs of anything but :data:`SEPARATORS`.  With
    ``fold_case`` the letters A to Z count as a to z.  With ``split_signs`` runs of
    ASCII signs are words of their own.  Text ``i`` has the words
    ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    codes = _FOLDED_CODES if fold_case else _WORD_CODES
    data, offsets = block.data, block.offsets
    found, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for low, high in _slices(data, offsets, lambda a, b: a + np.flatnonzero(_IS_SEPARATOR[data[a:b]])):
        part = data[low:high]
        inside = ~_IS_SEPARATOR[part]
        begins = inside.copy()
        if split_signs:
            sign = _IS_SIGN[part]
            begins[1:] &= ~inside[:-1] | (sign[1:] != sign[:-1])
        else:
            begins[1:] &= ~inside[:-1]
        edges = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high)] - low
        begins[edges] = inside[edges]
        starts = np.flatnonzero(begins)
        found.append(hash_spans(part, starts, codes))
        places.append(starts + low)
    starts = np.concatenate(places)
    return starts, np.concatenate(found), np.searchsorted(starts, offsets)


def word_hashes(block: TextBlock, split_signs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and each text's bounds among them (see :func:`find_words`)."""
    return find_words(block, split_signs=split_signs)[1:]


def prefix_hashes(block: TextBlock, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first ``length`` bytes of the words at ``starts``, ignoring the case of A to Z.

    Words without further bytes are left out; returns the indices of the others and their hashes.
    """
    room = np.flatnonzero(np.diff(starts, append=len(block.data)) > length)
    inside = np.ones(len(room), bool)
    total = np.full(len(room), length, np.uint64)
    for k in range(length + 1):
        codes = _FOLDED_CODES[block.data[starts[room] + k]]
        inside &= codes != 0
        if k < length:
            total = total * _BASE + codes
    return room[inside], mix(total[inside])


def ngram_hashes(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words inside one text, and each text's bounds among them."""
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    edges = np.concatenate(([0], np.cumsum(counts)))
    if not edges[-1]:
        return np.zeros(0, np.uint64), edges
    at = np.arange(edges[-1]) + np.repeat(bounds[:-1] - edges[:-1], counts)
    total = words[at].copy()
    for k in range(1, n):
        total *= _BASE
        total += words[at + k]
    return mix(total), edges


def per_text_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each text's values (0 for a text without any)."""
    running = np.concatenate(([0], np.cumsum(values)))
    return running[bounds[1:]] - running[bounds[:-1]]


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name
