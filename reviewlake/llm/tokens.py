"""Counting tokens without tokenizing every text.

The count of a text is the sum of the counts of its pre-tokens, and a corpus
repeats those.  So the pieces of each distinct pre-token are counted once for
the whole corpus, and a text only needs its pre-token frequencies:

1. collect the distinct pre-tokens with how often they occur, and count the
   pieces of each;
2. send the most frequent ones, a fixed number, to every task: they resolve
   the bulk of each text on the spot, whatever pre-token is hot;
3. join what is left, (text, pre-token, frequency) rows, with the counted
   pre-tokens, and sum per text.

No list of token ids is built anywhere but for the distinct pre-tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm import pretokens
from reviewlake.sources import scratch
from reviewlake.llm.text import mix, text_blocks

# Pre-tokens sent to every task (16 bytes each).
COMMON_PRETOKENS = 1 << 17


def piece_counts(docs: DataFrame, tokenizer: pretokens.Runs, text: str = "text") -> DataFrame:
    """One row per distinct pre-token of ``docs``: pretoken (its hash), occurrences, pieces."""

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = tokenizer.open()
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                places, hashes, _ = pretokens.split(block, vocabulary)
                keys, inverse, words = pretokens.distinct(block, places, hashes)
                counts = np.bincount(inverse, minlength=len(keys))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(words, pa.string()), pa.array(counts)],
                    ["pretoken", "word", "occurrences"],
                )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = tokenizer.open()
        for batch in batches:
            encoded = vocabulary.encode_pretokens(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([len(e) for e in encoded], pa.int64())],
                ["pretoken", "occurrences", "pieces"],
            )

    return (
        docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
        .mapInArrow(occurrences, "pretoken long, word string, occurrences long")
        .groupBy("pretoken")
        .agg(F.first("word").alias("word"), F.sum("occurrences").alias("occurrences"))
        .mapInArrow(pieces, "pretoken long, occurrences long, pieces long")
    )


def count_tokens(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every whole text, as the byte-level BPE tokenizer file gives them.

    Returns one row per input row: the id column, n_bytes and n_tokens (long).
    No begin, end or other special token is added; the text of a special token
    counts as that token, which is the tokenizer's default.  A null or empty
    text has 0 of both.  Repeated rows and null ids each keep their own row, and
    other columns, whatever their names, are not looked at.
    """
    tokenizer = pretokens.load(tokenizer_path)
    own = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counted = scratch.written(piece_counts(own, tokenizer), "pretokens")
    common = counted.orderBy(F.desc("occurrences"), "pretoken").limit(COMMON_PRETOKENS).toArrow()
    order = np.argsort(common["pretoken"].to_numpy())
    known = docs.sparkSession.sparkContext.broadcast(
        (common["pretoken"].to_numpy()[order], common["pieces"].to_numpy()[order])
    )

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = tokenizer.open()
        keys, pieces = known.value
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                rows = np.arange(block.rows)
                _, hashes, bounds = pretokens.split(block, vocabulary)
                hashes = hashes.view(np.int64)
                doc = np.repeat(rows, np.diff(bounds))
                at = np.searchsorted(keys, hashes)
                at[at == len(keys)] = 0
                hit = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
                resolved = np.bincount(doc[hit], pieces[at[hit]], minlength=block.rows).astype(np.int64)
                in_text = mix(hashes[~hit].view(np.uint64) + doc[~hit].astype(np.uint64))
                _, first, times = np.unique(in_text, return_index=True, return_counts=True)
                rest = hashes[~hit][first]
                # One row for the text itself, with what is resolved, then one per open pre-token.
                source = np.concatenate([rows, doc[~hit][first]])
                part = batch.select([0, 1]).slice(block.first, block.rows).take(pa.array(source))
                none = np.zeros(len(rest), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(1),
                        pa.array(np.concatenate([np.ones(block.rows, np.int64), none])),
                        pa.array(np.concatenate([np.diff(block.offsets), none])),
                        pa.array(np.concatenate([resolved, none])),
                        pa.array(np.concatenate([part.column(1).to_numpy()[: block.rows], rest])),
                        pa.array(np.concatenate([np.zeros(block.rows, np.int64), times])),
                    ],
                    ["id", "row", "copies", "n_bytes", "resolved", "pretoken", "times"],
                )

    id_type = own.schema["id"].dataType.simpleString()
    # "row" tells texts under one id apart; it also spreads the texts' own rows over the join.
    keyed = own.select("id", F.xxhash64("id", "text").alias("row"), "text")
    rows = keyed.mapInArrow(
        frequencies,
        f"id {id_type}, row long, copies long, n_bytes long, resolved long, pretoken long, times long",
    )
    return (
        rows.join(counted.select("pretoken", "pieces"), "pretoken", "left")
        .groupBy("id", "row")
        .agg(
            F.sum("copies").alias("copies"),
            F.sum("n_bytes").alias("n_bytes"),
            F.sum(F.col("resolved") + F.col("times") * F.coalesce("pieces", F.lit(0))).alias("n_tokens"),
        )
        .select("id", "copies", *((F.col(c) / F.col("copies")).cast("long").alias(c) for c in ("n_bytes", "n_tokens")))
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select(F.col("id").alias(doc_id), "n_bytes", "n_tokens")
    )
