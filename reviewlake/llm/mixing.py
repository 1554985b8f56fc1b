"""Mixing documents so that domains get target shares of the tokens.

A document need not belong to one domain: a classifier, learned from a table of
labelled documents, gives each document a probability per domain, and its
tokens count towards every domain in that proportion.  Each document then gets
a rate, how often it is to appear, such that the expected tokens of the domains
meet their targets.

The rates solve a least-squares problem with bounds by projected gradient
steps.  A step lowers a document's rate by the mean, over its domains, of how
far these exceed their targets, so a rate follows from the document's own
probabilities and the short list of steps so far.  Every step is one
aggregation over the documents that returns one number per domain; no rates
are stored or moved in between.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm import labelled
from reviewlake.llm.text import per_text_sum, text_blocks, word_hashes
from reviewlake.sources import scratch

BUCKETS = 1 << 16
# A text's evidence counts as that of so many words at most, so probabilities stay soft.
EVIDENCE_WORDS = 50.0


def domain_weights(known: DataFrame, domains: list[str]) -> np.ndarray:
    """Log-probability of each word bucket given each domain, from labelled texts (label, text)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(domains), BUCKETS), np.int64)
        for batch in batches:
            place = np.array([domains.index(d) for d in batch.column(0).to_pylist()], np.int64)
            for block in text_blocks(batch.column(1)):
                words, bounds = word_hashes(block)
                domain = np.repeat(place[block.first : block.first + block.rows], np.diff(bounds))
                at = domain * BUCKETS + (words % np.uint64(BUCKETS)).astype(np.int64)
                total += np.bincount(at, minlength=total.size).reshape(total.shape)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total.ravel()[seen])], ["at", "n"])

    rows = known.mapInArrow(counted, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(len(domains) * BUCKETS, 0.1)
    counts[rows["at"].to_numpy()] += rows["n"].to_numpy()
    counts = counts.reshape(len(domains), BUCKETS)
    return np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)


def posteriors(docs: DataFrame, weights: np.ndarray, prior: np.ndarray) -> DataFrame:
    """(id, n_tokens, posterior) of every text; tokens are words."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words, bounds = word_hashes(block)
                bucket = (words % np.uint64(BUCKETS)).astype(np.int64)
                sums = [per_text_sum(w[bucket].astype(np.float64), bounds) for w in shared.value.T]
                length = np.diff(bounds)
                logit = np.stack(sums, 1) * (np.minimum(length, EVIDENCE_WORDS) / np.maximum(length, 1))[:, None] + np.log(prior)
                odds = np.exp(logit - logit.max(axis=1, keepdims=True))
                lists = pa.FixedSizeListArray.from_arrays(pa.array((odds / odds.sum(axis=1, keepdims=True)).ravel()), len(prior))
                ids = batch.column(0).slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(length), lists.cast(pa.list_(pa.float64()))], ["id", "n_tokens", "posterior"]
                )

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(scored, f"id {id_type}, n_tokens long, posterior array<double>")


def _rate(steps: list[list[float]], least: float, most: float) -> Column:
    """A document's rate after the given gradient steps (one number per domain each)."""
    if not steps:
        return F.lit(min(max(1.0, least), most))
    taken = F.array(*(F.array(*map(F.lit, s)) for s in steps))

    def stepped(rate: Column, step: Column) -> Column:
        drop = F.aggregate(F.zip_with("posterior", step, lambda p, g: p * g), F.lit(0.0), lambda a, x: a + x)
        return F.greatest(F.lit(least), F.least(F.lit(most), rate - drop))

    return F.aggregate(taken, F.lit(min(max(1.0, least), most)), stepped)


def fit_steps(scored: DataFrame, goal: np.ndarray, least: float, most: float, tolerance: float = 1e-3) -> list[list[float]]:
    """Gradient steps until every domain is within ``tolerance`` of its goal or the error stops falling.

    The error is the sum over domains of (tokens - goal)^2 / goal.  In units of a
    document's tokens its gradient is bounded by the largest ratio of tokens
    present to goal, which gives the step length.
    """
    steps: list[list[float]] = []
    scale, last = 0.0, np.inf
    while True:
        weighted = F.col("n_tokens") * _rate(steps, least, most)
        row = scored.agg(*(F.sum(weighted * F.col("posterior")[d]) for d in range(len(goal)))).first()
        excess = np.array([x or 0.0 for x in row]) / goal - 1
        scale = scale or 1 / max(1.0, float((excess + 1).max()))
        error = float(goal @ excess**2)
        if np.abs(excess).max() <= tolerance or error > last * (1 - 1e-3):
            return steps
        steps.append((scale * excess).tolist())
        last = error


def mix_domains(
    docs: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, float],
    least_rate: float = 0.0,
    most_rate: float = 4.0,
    doc_id: str = "doc_id",
    text: str = "text",
    limit: int = labelled.SAMPLE,
) -> DataFrame:
    """Rate every document so that the domains get ``targets`` (domain: share) of the tokens.

    ``labels`` (doc_id, label) names the domain of some documents; at most
    ``limit`` rows are learned from, and labels outside of ``targets`` are
    ignored.  The total is that of the documents as they are or, when no rate
    may be below one, the least total that reaches the targets by adding.

    Returns one row per input row: the id column, n_tokens (words), posterior
    (a map from domain to probability), rate (between ``least_rate`` and
    ``most_rate``) and copies (int): the rate rounded up or down by a hash of the
    id, so that copies average to the rate and every run takes the same
    ones.  A text without words has the prior's probabilities.  Targets that the
    bounds do not allow are approached as far as possible.  Other columns are
    not looked at.
    """
    domains = sorted(d for d, share in targets.items() if share > 0)
    share = np.array([targets[d] for d in domains]) / sum(targets[d] for d in domains)
    own = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    known = labelled.sample(
        own.withColumnRenamed("id", "doc_id"), labels.where(F.col("label").isin(domains)).select("doc_id", "label"), limit
    ).select("label", "text")
    weights = domain_weights(known, domains)
    scored = scratch.written(posteriors(own, weights, np.full(len(domains), 1 / len(domains))), "posteriors")
    row = scored.agg(*(F.sum(F.col("n_tokens") * F.col("posterior")[d]) for d in range(len(domains)))).first()
    present = np.array([x or 0.0 for x in row])
    total = float((present / share).max()) if least_rate >= 1 else float(present.sum())
    steps = fit_steps(scored, np.maximum(total * share, 1.0), least_rate, most_rate)
    part = F.pmod(F.xxhash64("id", F.lit(17)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rated = scored.withColumn("rate", _rate(steps, least_rate, most_rate))
    return rated.select(
        F.col("id").alias(doc_id),
        "n_tokens",
        F.map_from_arrays(F.array(*map(F.lit, domains)), "posterior").alias("posterior"),
        "rate",
        F.floor(F.col("rate") + part).cast("int").alias("copies"),
    )
