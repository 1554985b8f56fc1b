"""Byte-level BPE vocabularies: splitting texts into pre-tokens and encoding those.

A byte-level BPE tokenizer first splits a text into pre-tokens (a word with
its leading blank, a number, a run of signs, a run of white space) and then
merges bytes inside each one, never across.  Texts repeat their pre-tokens
many times, so here the split runs over a whole block of texts with numpy and
the tokenizer sees each distinct pre-token once.

The split gives exactly the library's own:

- contractions ('s 't 're 've 'm 'll 'd) where a pre-token starts with the
  apostrophe;
- otherwise runs of letters, of numbers, or of other signs, each with one
  blank before it;
- white space that no such run takes, less its last character when a run
  follows.

Which characters are letters, numbers and white space is asked of the
tokenizer itself, since Unicode versions differ between libraries.
"""

from __future__ import annotations

import functools
import json
from typing import NamedTuple

import numpy as np

from reviewlake.llm.text import _BYTE_CODES, TextBlock, _slices, hash_spans

SPACE, LETTER, NUMBER, OTHER = range(4)

# Planes that hold letters, numbers or white space; all other characters are signs.
_ASSIGNED = (range(0, 0xD800), range(0xE000, 0x40000))


class Vocabulary:
    """A byte-level BPE tokenizer file, and the classes of characters it tells apart."""

    def __init__(self, spec: str, classes: np.ndarray):
        self.spec = spec
        parsed = json.loads(spec)
        split = parsed.get("pre_tokenizer") or {}
        plain = (
            parsed["model"]["type"] == "BPE"
            and not parsed["model"].get("dropout")
            and not parsed["model"].get("ignore_merges")
            and not parsed.get("normalizer")
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
        )
        added = parsed.get("added_tokens", [])
        if not plain or any(t["single_word"] or t["lstrip"] or t["rstrip"] or " " in t["content"] for t in added):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self.added = [t["content"].encode() for t in added]
        self.added_ids = {t["content"]: t["id"] for t in added}
        self.merger = _merger(parsed)
        self.classes = _expand(classes)

    def encode_pretokens(self, words: list[str]) -> list[list[int]]:
        """Token ids of each pre-token."""
        merge, added = self.merger.encode_ordinary, self.added_ids
        return [merge(w) if w not in added else [added[w]] for w in words]


class Runs(NamedTuple):
    """What a task needs to build a :class:`Vocabulary`, which its worker then keeps."""

    spec: str
    classes: np.ndarray

    def open(self) -> Vocabulary:
        return _opened(self.spec, self.classes.tobytes())


@functools.lru_cache(maxsize=2)
def _opened(spec: str, runs: bytes) -> Vocabulary:
    return Vocabulary(spec, np.frombuffer(runs, np.int64).reshape(-1, 2))


def token_bytes(parsed: dict) -> dict[int, bytes]:
    """The bytes of each token id.

    A tokenizer file writes bytes as printable characters: those that are
    printable in Latin-1 as themselves, the others as the characters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    added = {t["id"]: t["content"].encode() for t in parsed.get("added_tokens", [])}
    return {i: bytes(byte_of[c] for c in t) for t, i in parsed["model"]["vocab"].items() if i not in added} | added


def _merger(parsed: dict):
    """An encoder of single pre-tokens, several times as fast as the full tokenizer.

    It merges by the id of the merged token, which is the order of the file's
    merges when ids follow that order; files where they don't are refused.
    """
    import tiktoken

    vocab = parsed["model"]["vocab"]
    merges = (m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"])
    order = [vocab[a + b] for a, b in merges]
    if any(a >= b for a, b in zip(order, order[1:], strict=False)):
        raise ValueError("the tokenizer's merges are not in the order of its ids")
    added = {t["id"] for t in parsed.get("added_tokens", [])}
    ranks = {data: i for i, data in token_bytes(parsed).items() if i not in added}
    return tiktoken.Encoding("pretokens", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})


@functools.lru_cache(maxsize=2)
def load(path: str) -> Runs:
    """Read a tokenizer file on the driver, for use in tasks."""
    with open(path, encoding="utf-8") as f:
        spec = f.read()
    from tokenizers import Tokenizer

    return Runs(spec, _class_runs(Tokenizer.from_str(spec)))


def _class_runs(tokenizer) -> np.ndarray:
    """(first code point, class) of each run of equal classes, as the tokenizer splits them.

    A text of all characters in order comes back cut where the class changes;
    one character of each piece then tells its class: after "a" a letter stays in
    one piece, after "1" a number does, after "!" a sign, and white space never.
    """
    points = np.concatenate([np.arange(r.start, r.stop) for r in _ASSIGNED])
    points = points[points != 32]  # the blank joins what follows it
    pieces = tokenizer.pre_tokenizer.pre_tokenize_str("".join(map(chr, points)))
    firsts = points[[offsets[0] for _, offsets in pieces]]
    kind = np.full(len(firsts), SPACE, np.uint8)
    for lead, value in (("a", LETTER), ("1", NUMBER), ("!", OTHER)):
        probe = "".join(f"\n{lead}{chr(c)}\n" for c in firsts)
        whole = {start for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(probe) if end - start >= 2}
        kind[[4 * i + 1 in whole for i in range(len(firsts))]] = value
    classes = np.full(0x110000, OTHER, np.uint8)
    classes[points] = np.repeat(kind, np.diff([offsets[0] for _, offsets in pieces], append=len(points)))
    classes[32] = SPACE
    changes = np.flatnonzero(np.diff(classes.astype(np.int16), prepend=-1))
    return np.stack([changes, classes[changes]], axis=1).astype(np.int64)


def _expand(runs: np.ndarray) -> np.ndarray:
    return np.repeat(runs[:, 1].astype(np.uint8), np.diff(runs[:, 0], append=0x110000))


def _added_spans(data: bytes, added: list[bytes]) -> list[tuple[int, int]]:
    """Where added tokens stand in the bytes, leftmost first, without overlap."""
    spans, at = [], 0
    while hits := [(data.find(a, at), -len(a)) for a in added if a in data[at:]]:
        start, length = min(hits)
        spans.append((start, start - length))
        at = start - length
    return spans


def split(block: TextBlock, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions and hashes of all pre-tokens, and each text's bounds among them."""
    data, offsets = block.data, block.offsets

    def may_cut(low: int, high: int) -> np.ndarray:
        """A blank or line end after a plain sign or letter always starts a pre-token."""
        here, before = data[low + 1 : high], data[low : max(high - 1, low)]
        return low + 1 + np.flatnonzero(((here == 32) | (here == 10)) & (before > 32) & (before < 127))

    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for low, high in _slices(data, offsets, may_cut):
        edges = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high)] - low
        starts = _split_slice(data[low:high], edges, vocabulary)
        hashes.append(hash_spans(data[low:high], starts, _BYTE_CODES))
        places.append(starts + low)
    found = np.concatenate(places)
    return found, np.concatenate(hashes), np.searchsorted(found, offsets)


def _split_slice(data: np.ndarray, edges: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    raw = data.tobytes()
    chars = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
    at_byte = np.flatnonzero((data & 0xC0) != 0x80)
    n = len(chars)
    kind = vocabulary.classes[chars]
    added = [s for s in _added_spans(raw, vocabulary.added)] if any(a in raw for a in vocabulary.added) else []
    # Places where the split starts afresh: text starts and both ends of added tokens.
    fresh = np.zeros(n + 3, bool)
    fresh[np.searchsorted(at_byte, edges)] = True
    fresh[[int(np.searchsorted(at_byte, x)) for span in added for x in span]] = True
    begins = fresh.copy()
    begins[0] = True
    begins[1:n] |= kind[1:] != kind[:-1]
    after_space = 1 + np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~fresh[1:n])
    begins[after_space - 1] = True
    begins[after_space] = chars[after_space - 1] != 32
    quote = np.flatnonzero(begins[:n] & (chars == 39))
    following = np.concatenate([chars, np.zeros(3, np.uint32)])
    one, two = following[quote + 1], following[quote + 2]
    open_one, open_two = ~fresh[quote + 1], ~fresh[quote + 2]
    short = quote[open_one & np.isin(one, [ord(c) for c in "stmd"])]
    pairs = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    long = quote[open_one & open_two & pairs]
    begins[short + 1] = False
    begins[short + 2] = True
    begins[long + 1] = begins[long + 2] = False
    begins[long + 3] = True
    for start, end in added:
        begins[np.searchsorted(at_byte, start) + 1 : np.searchsorted(at_byte, end)] = False
    return at_byte[np.flatnonzero(begins[:n])]


def distinct(block: TextBlock, places: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The distinct pre-tokens: sorted hashes, the index of each pre-token's own, and their strings."""
    keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    ends = np.append(places[1:], len(block.data))
    raw = block.data.tobytes()
    words = [raw[a:b].decode("utf-8") for a, b in zip(places[first].tolist(), ends[first].tolist(), strict=True)]
    return keys, inverse, words
