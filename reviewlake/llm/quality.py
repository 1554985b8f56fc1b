"""A quality classifier on word vectors learned from the corpus itself.

Random indexing gives each word a vector: every word has a fixed random index
vector with a few entries, and a word's own vector is the sum of the index
vectors of its neighbours over the whole corpus.  Words are hashed into a fixed
number of buckets, so the table of vectors has the same size for any corpus.
A document is the mean of its words' vectors and of the products of adjacent
ones (which tell repetition from prose).  A two-layer network scores it, and a
temperature fitted on labels it was not trained on makes its scores
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm import labelled
from reviewlake.llm.text import TextBlock, seeded, text_blocks, word_hashes

BUCKETS = 1 << 14
WIDTH = 32
REACH = 2  # neighbours on each side
ENTRIES = 2  # entries of an index vector: one +1, one -1
HIDDEN = 32
# Rows of the vector table that travel together when partial sums are added up.
STRIP = 512
_BLOCK_BYTES = 1 << 20


def _word_buckets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    words, bounds = word_hashes(block, split_signs=True)
    return (words % np.uint64(BUCKETS)).astype(np.int64), bounds


def context_sums(block: TextBlock) -> np.ndarray:
    """Sum of the neighbours' index vectors per bucket, over the texts of one block."""
    words, bounds = _word_buckets(block)
    doc = np.repeat(np.arange(block.rows), np.diff(bounds))
    places = (seeded(21, BUCKETS * ENTRIES) % np.uint64(WIDTH)).astype(np.int64).reshape(ENTRIES, BUCKETS)
    total = np.zeros(BUCKETS * WIDTH)
    for apart in range(1, REACH + 1):
        near = doc[apart:] == doc[:-apart]
        left, right = words[:-apart][near], words[apart:][near]
        for word, neighbour in ((left, right), (right, left)):
            for entry in range(ENTRIES):
                hits = np.bincount(word * WIDTH + places[entry][neighbour], minlength=BUCKETS * WIDTH)
                total += hits if entry % 2 == 0 else -hits
    return total.reshape(BUCKETS, WIDTH).astype(np.float32)


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit vectors of all word buckets, from all texts of ``docs``."""
    strips = BUCKETS // STRIP

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, WIDTH), np.float32)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                total += context_sums(block)
        if total.any():
            data = [total[i * STRIP : (i + 1) * STRIP].tobytes() for i in range(strips)]
            yield pa.RecordBatch.from_arrays([pa.array(range(strips), pa.int64()), pa.array(data)], ["strip", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for strip, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[strip] = total.get(strip, 0.0) + np.frombuffer(data.as_buffer(), np.float32).astype(np.float64)
        if total:
            data = [v.astype(np.float32).tobytes() for v in total.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(data)], ["strip", "sums"])

    shape = "strip long, sums binary"
    rows = docs.select(text).mapInArrow(partial, shape).repartition(strips, "strip").mapInArrow(added, shape).collect()
    vectors = np.zeros((strips, STRIP * WIDTH), np.float32)
    for row in rows:
        vectors[row.strip] = np.frombuffer(row.sums, np.float32)
    vectors = vectors.reshape(BUCKETS, WIDTH)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(block: TextBlock, vectors: np.ndarray) -> np.ndarray:
    """One feature row per text: mean vector, mean product of adjacent vectors, log of the length."""
    words, bounds = _word_buckets(block)
    out = np.zeros((block.rows, 2 * WIDTH + 1), np.float32)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        counts = np.diff(bounds)[filled, None]
        own = vectors[words]
        out[filled, :WIDTH] = np.add.reduceat(own, bounds[:-1][filled]) / counts
        own[:-1] *= own[1:]
        own[bounds[1:][filled] - 1] = 0  # the last word of a text has no next one
        out[filled, WIDTH : 2 * WIDTH] = np.add.reduceat(own, bounds[:-1][filled]) / counts
        out[filled, -1] = np.log(counts[:, 0])
    return out


class Network(NamedTuple):
    """Two layers and a temperature."""

    centre: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    bias: np.ndarray
    second: np.ndarray
    offset: float
    temperature: float

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return np.tanh((rows - self.centre) / self.scale @ self.first + self.bias) @ self.second + self.offset

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(rows) / self.temperature, -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray, steps: int = 1500, batch: int = 512, seed: int = 5) -> Network:
    """Train on four fifths of the rows with Adam; fit the temperature on the rest."""
    if len(np.unique(labels)) < 2:  # nothing to tell apart: the one label, or even odds
        sure = 0.0 if not len(labels) else (4.0 if labels[0] else -4.0)
        none = np.zeros(rows.shape[1])
        return Network(none, none + 1, np.zeros((len(none), 1)), np.zeros(1), np.zeros(1), sure, 1.0)
    random = np.random.default_rng(seed)
    order = random.permutation(len(rows))
    rows, labels = rows[order].astype(np.float64), labels[order].astype(np.float64)
    cut = max(1, len(rows) // 5)
    centre, scale = rows[cut:].mean(axis=0), rows[cut:].std(axis=0) + 1e-3
    x, y = (rows[cut:] - centre) / scale, labels[cut:]
    weights = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        pick = random.integers(0, len(x), min(batch, len(x)))
        hidden = np.tanh(x[pick] @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-(hidden @ weights[2] + weights[3]))) - y[pick]) / len(pick)
        back = np.outer(error, weights[2]) * (1 - hidden**2)
        gradients = [x[pick].T @ back, back.sum(axis=0), hidden.T @ error, np.array([error.sum()])]
        for w, g, (mean, square) in zip(weights, gradients, moments, strict=True):
            g = g + 1e-4 * w
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            w -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    network = Network(centre, scale, weights[0], weights[1], weights[2], float(weights[3][0]), 1.0)
    logits, truth = network.logits(rows[:cut]), labels[:cut]
    candidates = np.geomspace(0.25, 8, 60)
    loss = [np.mean(np.logaddexp(0, np.where(truth > 0, -1, 1) * logits / t)) for t in candidates]
    return network._replace(temperature=float(candidates[int(np.argmin(loss))]))


def classify(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, doc_id: str = "doc_id", text: str = "text", limit: int = labelled.SAMPLE
) -> DataFrame:
    """Score the quality of every whole text of ``docs``.

    ``labels`` (doc_id, label: 1 good, 0 poor) teaches the network, from at most
    ``limit`` of its rows; the word vectors come from all texts.  Returns one row
    per input row: the id column, score (0 to 1, higher: likelier good) and
    predicted (1 if score >= ``threshold``).  A null or empty text is scored as a
    text without words.  Without labels every score is 0.5.  Other columns are
    not looked at.
    """
    own = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    vectors = docs.sparkSession.sparkContext.broadcast(word_vectors(own))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), _BLOCK_BYTES):
                rows = pooled(block, vectors.value).astype(np.float64)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1])
                label = batch.column(0).slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays([label, lists.cast(pa.list_(pa.float64()))], ["label", "features"])

    known = labelled.sample(own.withColumnRenamed("id", "doc_id"), labels.select("doc_id", "label"), limit)
    taught = known.select(F.col("label").cast("long"), "text").mapInArrow(featured, "label long, features array<double>").toArrow()
    features = np.array(taught["features"].to_pylist(), np.float64).reshape(-1, 2 * WIDTH + 1)
    order = np.lexsort(features.T)  # the order of arrival must not matter
    network = fit(features[order], taught["label"].to_numpy()[order])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), _BLOCK_BYTES):
                ids = batch.column(0).slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays([ids, pa.array(network.scores(pooled(block, vectors.value)))], ["id", "score"])

    id_type = own.schema["id"].dataType.simpleString()
    rows = own.mapInArrow(scored, f"id {id_type}, score double")
    return rows.select(F.col("id").alias(doc_id), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
