"""Byte-level BPE encoding and decoding of whole documents.

Encoding splits each text into pre-tokens and encodes every distinct one of a
block once.  Long texts take the tree way, so that no text is one task's work:

1. cut the text into parts, wherever the cuts fall, and encode the parts in
   parallel, as rows of their own;
2. join neighbours pairwise, up a tree.  At each join the tokens next to it
   may be wrong, so a window of tokens around it is encoded again and grows until
   both sides agree with it.

Two rules say when a side agrees.  Where a pre-token begins in any context (a blank
or line end after a plain sign or letter), tokens before and after it do not
depend on each other; a window that reaches such a place on both sides is exact.
A pre-token that is longer than a part, like a data blob without white space, has no
such place.  There the window has to give back its first token as the left side has
it and its last as the right side has it: a list of BPE tokens is the encoding of
its bytes when every two neighbours are the encoding of theirs, and each pair lies
inside the left side, the window or the right side.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm import pretokens
from reviewlake.llm.text import TextBlock, text_blocks, unused_name

# A text of so many characters is encoded in parts of as many bytes.
LONG_CHARS = 1 << 15
# Tokens of a text that are turned into bytes at a time.
_DECODE_TOKENS = 1 << 16


def ragged(offsets: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the items of the chosen lists, one after another, and the new offsets."""
    lengths = np.diff(offsets)[chosen]
    edges = np.concatenate(([0], np.cumsum(lengths)))
    return np.arange(edges[-1]) + np.repeat(offsets[:-1][chosen] - edges[:-1], lengths), edges


def encode_block(block: TextBlock, vocabulary: pretokens.Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts of a block, and each text's bounds among them."""
    places, hashes, bounds = pretokens.split(block, vocabulary)
    if not len(places):
        return np.zeros(0, np.int32), np.zeros(block.rows + 1, np.int64)
    _, inverse, words = pretokens.distinct(block, places, hashes)
    encoded = vocabulary.encode_pretokens(words)
    edges = np.concatenate(([0], np.cumsum([len(e) for e in encoded])))
    flat = np.fromiter(chain.from_iterable(encoded), np.int32, int(edges[-1]))
    at, starts = ragged(edges, inverse)
    return flat[at], starts[bounds]


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    ids: str = "ids",
    decoded: str | None = None,
    long_chars: int = LONG_CHARS,
) -> DataFrame:
    """Add the token ids of every whole text as an array of int column ``ids``.

    The ids are those of the tokenizer file with no special token added; the
    text of a special token becomes that token.  A null or empty text gets an
    empty array.  With ``decoded``, a column of that name holds what
    :func:`decode` gives for the ids; the task that encodes a text then decodes
    it too, so the texts go through Python once.  All rows and columns are
    kept; existing columns of the names added are replaced.
    """
    tokenizer = pretokens.load(tokenizer_path)
    added = [ids] if decoded is None else [ids, decoded]
    rest = [c for c in docs.columns if c.lower() not in {a.lower() for a in added}]
    own = docs.select(*(F.col(f"`{c}`") for c in rest))
    is_long = F.coalesce(F.length(text) >= long_chars, F.lit(False))
    types = ("array<int>", "string")
    schema = own.select("*", *(F.lit(None).cast(t).alias(a) for a, t in zip(added, types, strict=False))).schema
    place = rest.index(next(c for c in rest if c.lower() == text.lower()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = tokenizer.open()
        for batch in batches:
            for block in text_blocks(batch.column(place)):
                flat, bounds = encode_block(block, vocabulary)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat))
                new = [lists] if decoded is None else [lists, decode_lists(lists, tokenizer.spec)]
                part = batch.slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, *added])

    plain = own.where(~is_long).mapInArrow(encoded, schema)
    # Equal texts are encoded once; the digest stands for the text.
    key, found = unused_name(own, "key"), unused_name(own, "found")
    long = own.where(is_long).withColumn(key, F.sha2(F.col(text).cast("binary"), 256))
    by_text = _encode_in_parts(long.select(F.col(key).alias("key"), F.col(text).alias("text")), tokenizer, long_chars)
    joined = long.join(by_text.select(F.col("key").alias(key), F.col("ids").alias(found)), key)
    joined = joined.select(*(F.col(f"`{c}`") for c in rest), F.col(found).alias(ids))
    return plain.union(joined if decoded is None else decode(joined, tokenizer_path, ids, decoded))


def _encode_in_parts(texts: DataFrame, tokenizer: pretokens.Runs, part_bytes: int) -> DataFrame:
    """(key, ids) of each distinct text (key, text), whose parts are encoded as rows of their own."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = tokenizer.open()
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for block in text_blocks(batch.column(1), 1):
                places, _, _ = pretokens.split(block, vocabulary)
                for row in _parts(keys[block.first], block.data.tobytes(), places.tolist(), part_bytes):
                    yield pa.RecordBatch.from_pylist([row], PART)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, encode_bytes = text_encoder(tokenizer), bytes_encoder(tokenizer.spec)
        for batch in batches:
            pieces = zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True)
            lists = [encode_bytes(data) if single else encode_text(data) for data, single in pieces]
            columns = [*(batch.column(i) for i in (0, 1, 2)), pa.array(lists, pa.list_(pa.int32())), batch.column(4)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "stretch", "part", "ids", "single"])

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        encode_text, encode_bytes, token = text_encoder(tokenizer), bytes_encoder(tokenizer.spec), token_bytes(tokenizer.spec)
        ids: list[int] = []
        for _, stretch in rows.sort_values(["stretch", "part"]).groupby("stretch"):
            one, encode_window = (join, encode_bytes) if stretch["single"].iloc[0] else (join_texts, encode_text)
            ids += join_tree([list(x) for x in stretch["ids"]], encode_window, token, one)
        return pd.DataFrame({"key": [rows["key"].iloc[0]], "ids": [ids]})

    return (
        texts.dropDuplicates(["key"])
        .mapInArrow(parts, "key string, stretch long, part long, data binary, single boolean")
        .repartition("key", "stretch", "part")
        .mapInArrow(encoded, "key string, stretch long, part long, ids array<int>, single boolean")
        .groupBy("key")
        .applyInPandas(joined, "key string, ids array<int>")
    )


PART = pa.schema(
    [("key", pa.string()), ("stretch", pa.int64()), ("part", pa.int64()), ("data", pa.binary()), ("single", pa.bool_())]
)


def _parts(key: str, data: bytes, places: list[int], part_bytes: int) -> Iterator[dict]:
    """Rows of a text: each pre-token longer than a part by itself, and the text between those, both cut into parts."""
    stretches: list[tuple[int, int, bool]] = []
    run = 0
    ends = [*places[1:], len(data)]
    for i, (start, end) in enumerate(zip(places, ends, strict=True)):
        if end - start > part_bytes:
            # White space is split by what follows it, so its pre-tokens before a long one stand alone.
            first = i
            while first and places[first - 1] >= run and not data[places[first - 1] : ends[first - 1]].decode("utf-8").strip():
                first -= 1
            stretches.append((run, places[first], False))
            stretches += [(places[k], ends[k], True) for k in range(first, i + 1)]
            run = end
    stretches.append((run, len(data), False))
    for number, (start, end, single) in enumerate(stretches):
        at, part = start, 0
        while at < end:
            cut = min(at + part_bytes, end)
            while not single and cut < end and data[cut] & 0xC0 == 0x80:
                cut += 1  # not inside a character
            yield {"key": key, "stretch": number, "part": part, "data": data[at:cut], "single": single}
            at, part = cut, part + 1


def text_encoder(tokenizer: pretokens.Runs):
    """A function that gives the token ids of a text in UTF-8."""
    vocabulary = tokenizer.open()
    return lambda data: encode_block(TextBlock(0, 1, np.frombuffer(data, np.uint8), np.array([0, len(data)])), vocabulary)[0].tolist()


@functools.lru_cache(maxsize=2)
def token_bytes(spec: str) -> list[bytes]:
    """The bytes of each token, by id."""
    tokens = pretokens.token_bytes(json.loads(spec))
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


@functools.lru_cache(maxsize=2)
def bytes_encoder(spec: str):
    """A function that merges bytes into tokens without splitting them first."""
    from tokenizers import Tokenizer

    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    char_of = [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]
    merger = Tokenizer.from_str(json.dumps(json.loads(spec) | {"pre_tokenizer": None, "added_tokens": []}))
    return lambda data: merger.encode("".join(map(char_of.__getitem__, data)), add_special_tokens=False).ids


def join_tree(parts: list[list[int]], encode_window, token: list[bytes], join_two=None) -> list[int]:
    """The encoding of consecutive byte strings, from the encodings of each."""
    join_two = join_two or join
    while len(parts) > 1:
        pairs = zip(parts[::2], parts[1::2], strict=False)
        parts = [join_two(a, b, encode_window, token) for a, b in pairs] + parts[len(parts) & ~1 :]
    return parts[0] if parts else []


def join_texts(left: list[int], right: list[int], encode_text, token: list[bytes]) -> list[int]:
    """The encoding of two texts together, from the encodings of each."""
    reach = 8
    while True:
        a, b = left[-reach:], right[:reach]
        # Where tokens begin in the window; the two texts meet at the first one of the right side.
        edges = np.concatenate(([0], np.cumsum([len(token[i]) for i in a + b]))).astype(int)
        window = b"".join(token[i] for i in a + b)
        begins = [i for i, e in enumerate(edges[:-1]) if e and window[e] in b" \n" and 32 < window[e - 1] < 127]
        first = next((i for i in begins if i < len(a)), 0 if reach >= len(left) else None)
        last = next((i for i in begins if i > len(a)), len(a + b) if reach >= len(right) else None)
        if first is not None and last is not None:
            middle = encode_text(window[edges[first] : edges[last]])
            return left[: len(left) - len(a)] + (a + b)[:first] + middle + (a + b)[last:] + right[len(b) :]
        reach *= 2


def join(left: list[int], right: list[int], encode_bytes, token: list[bytes]) -> list[int]:
    """The encoding of two byte strings inside one pre-token together, from the encodings of each."""
    if not left or not right:
        return left + right
    reach = 4
    while True:
        a, b = left[-reach:], right[:reach]
        middle = encode_bytes(b"".join(token[i] for i in a + b))
        left_agrees = reach >= len(left) or middle[0] == a[0]
        right_agrees = reach >= len(right) or middle[-1] == b[-1]
        if left_agrees and right_agrees:
            return left[: -len(a)] + middle + right[len(b) :]
        reach *= 2


def decode(encoded: DataFrame, tokenizer_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of the token ids in column ``ids`` as string column ``text``.

    Special tokens appear as their text, and bytes that are no UTF-8 as U+FFFD,
    as the tokenizer's own decoding has it.  Null ids give a null text, an empty
    list an empty one.  An existing column named ``text`` is replaced.
    """
    tokenizer = pretokens.load(tokenizer_path)
    rest = [c for c in encoded.columns if c.lower() != text.lower()]
    own = encoded.select(*(F.col(f"`{c}`") for c in rest))
    place = rest.index(next(c for c in rest if c.lower() == ids.lower()))
    schema = own.select("*", F.lit("").cast("string").alias(text)).schema

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                part = batch.slice(low, 1024)
                shown = decode_lists(part.column(place), tokenizer.spec)
                yield pa.RecordBatch.from_arrays([*part.columns, shown], [*part.schema.names, text])

    return own.mapInArrow(decoded, schema)


def decode_lists(column: pa.ListArray, spec: str) -> pa.StringArray:
    """The text of each list of token ids; null for a null list."""
    token = token_bytes(spec).__getitem__
    flat = column.flatten().to_numpy(zero_copy_only=False)
    texts, at = [], 0
    for length in pc.list_value_length(column).to_pylist():
        end = at + (length or 0)
        runs = (flat[i : min(i + _DECODE_TOKENS, end)].tolist() for i in range(at, end, _DECODE_TOKENS))
        data = b"".join(b"".join(map(token, run)) for run in runs)
        texts.append(None if length is None else data.decode("utf-8", "replace"))
        at = end
    return pa.array(texts, pa.string())
