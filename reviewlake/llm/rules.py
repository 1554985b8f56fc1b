"""Rule-based quality filter: base rules, then likeness to trusted text.

The base rules reject texts that are too short or repeat themselves.  The
others are scored by how much likelier their words are in trusted documents
than in the corpus at large: both are described by a multinomial over hashed
n-grams, and a text's score is the mean log-likelihood ratio of its n-grams,
so long and short texts compare.  The same threshold holds for every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake.llm import labelled
from reviewlake.llm.text import SEPARATORS, TextBlock, mix, ngram_hashes, per_text_sum, text_blocks, word_hashes

# The smoothing grows with the number of buckets: with more of them, small amounts of
# trusted text could not tell any text apart.
BUCKETS = 1 << 13
# Texts whose mean ratio (in nats) is below this are unlike the trusted ones.
LEAST_RATIO = -0.15
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_IS_SYMBOL = np.zeros(256, np.int64)
_IS_SYMBOL[list(SYMBOLS.encode())] = 1
# The first byte of each character that belongs to a word.
_IN_WORD = np.array([b not in SEPARATORS and b & 0xC0 != 0x80 for b in range(256)], np.int64)


def _buckets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the single words and of the word pairs of each text, and their bounds.

    Runs of signs are words of their own here: they tell much and come in few forms.
    """
    words, bounds = word_hashes(block, split_signs=True)
    pairs, pair_bounds = ngram_hashes(words, bounds, 2)
    doc = np.arange(block.rows)
    order = np.argsort(
        np.concatenate([np.repeat(doc, np.diff(bounds)), np.repeat(doc, np.diff(pair_bounds))]), kind="stable"
    )
    grams = np.concatenate([words, pairs])[order]
    return (grams % np.uint64(BUCKETS)).astype(np.int64), bounds + pair_bounds


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each bucket occurs in the texts of ``docs``."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                total += np.bincount(_buckets(block)[0], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    rows = docs.select(text).mapInArrow(counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each bucket, both counts smoothed towards the corpus."""
    share = (corpus + 1) / (corpus.sum() + len(corpus))
    weight = 5.0 * len(corpus) * share  # pseudo-counts: 5 per bucket on average
    likely = (trusted + weight) / (trusted.sum() + weight.sum())
    return np.log(likely / share)


def repeated_words(words: np.ndarray, bounds: np.ndarray, window: int = REPEAT_WINDOW) -> np.ndarray:
    """Words of each text that lie in a run of ``window`` words found twice or more in it."""
    grams, edges = ngram_hashes(words, bounds, window)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(edges))
    _, inverse, times = np.unique(mix(grams + mix(doc.astype(np.uint64))), return_inverse=True, return_counts=True)
    starts = (np.arange(len(grams)) + np.repeat(bounds[:-1] - edges[:-1], np.diff(edges)))[times[inverse] > 1]
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, starts, 1)
    np.subtract.at(cover, starts + window, 1)
    return per_text_sum(np.cumsum(cover[:-1]) > 0, bounds)


JUDGEMENT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


def apply_rules(docs: DataFrame, trusted: DataFrame, text: str = "text", least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Judge every whole text of ``docs``; ``trusted`` holds texts known to be good.

    Returns all rows and columns of ``docs`` and

    - n_words, word_chars (characters in words), n_symbols (characters of
      ``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier line),
      n_repeat_words (words in five-word runs that the text has twice or more);
    - log_ratio: mean log-likelihood ratio of the text's n-grams, trusted over corpus;
    - base_failed: fewer than 10 words, or more than a fifth of them repeated;
    - kept: not base_failed, and log_ratio is at least ``least_ratio``.

    Columns of ``docs`` with these names are replaced.  A null or empty text has
    no words and fails.  Without trusted texts the ratio is near 0 for all, and with
    fewer than about 7,000 words and word pairs in them none is below -0.15.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(
        log_ratios(bucket_counts(trusted, text), bucket_counts(docs, text)).astype(np.float32)
    )
    made = [f.split(" ")[0] for f in JUDGEMENT.split(", ")]
    own = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in [*made, "base_failed", "kept"]))
    place = [c.lower() for c in own.columns].index(text.lower())

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratio = ratios.value
        for batch in batches:
            for block in text_blocks(batch.column(place)):
                words, bounds = word_hashes(block)
                grams, edges = _buckets(block)
                texts = [block.text(i) for i in range(block.rows)]
                columns = [
                    np.diff(bounds),
                    per_text_sum(_IN_WORD[block.data], block.offsets),
                    per_text_sum(_IS_SYMBOL[block.data], block.offsets),
                    np.array([_repeated_lines(t) for t in texts], np.int64),
                    repeated_words(words, bounds),
                    per_text_sum(ratio[grams].astype(np.float64), edges) / np.maximum(np.diff(edges), 1),
                ]
                part = batch.slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, columns)], [*part.schema.names, *made])

    schema = StructType(own.schema.fields.copy())
    for field in JUDGEMENT.split(", "):
        schema = schema.add(*field.split(" "))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return own.mapInArrow(judged, schema).select(
        "*", failed.alias("base_failed"), (~failed & (F.col("log_ratio") >= least_ratio)).alias("kept")
    )


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text) of all documents that ``labels`` marks as of good quality."""
    return labelled.members(docs, labels.where("quality = 1"))
