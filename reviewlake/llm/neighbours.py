"""Approximate nearest neighbours through balanced posting lists.

Vectors are grouped around centroids into posting lists.  A vector near a
border stands in several lists, so a query needs few of them.  The centroids fit
in memory, joined to a graph of near neighbours, and walking it from good to
better finds the lists around any vector without comparing it with every
centroid.  A query reads the lists whose centroids are not much farther from it
than the nearest one.

Equal vectors are indexed once with their smallest ids, as no answer needs
more of them, so a vector that a third of all rows hold costs no more than any
other.  Lists that still grow long are cut into parts that are searched apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.sources import scratch

# Vectors that the centroids are fitted on.
SAMPLE = 20_000
LIST_VECTORS = 128
MOST_CENTROIDS = 4096
# A vector stands in the lists at most this much farther from it than its own, up to COPIES of them.
BORDER = 0.1
COPIES = 3
PART_VECTORS = 4096
LINKS = 24
WIDTH = 64


class Centroids(NamedTuple):
    """Unit centroids, each one's nearest others, and where searches begin."""

    points: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each unit vector, and their distances.

        All vectors walk the graph at once: each opens the best centroid it has not
        opened yet and keeps the best ``width`` of what it has seen.
        """
        width = min(width, len(self.points))
        rows = np.arange(len(vectors))[:, None]
        near = np.tile(self.entries[: max(width, 1)], (len(vectors), 1))
        if near.shape[1] < width:
            near = np.pad(near, ((0, 0), (0, width - near.shape[1])), constant_values=-1)
        far = np.where(near >= 0, self._distances(vectors, near), np.inf)
        opened = near < 0
        while not opened.all():
            best = np.argmin(np.where(opened, np.inf, far), axis=1)
            done = opened.all(axis=1)
            opened[rows[:, 0], best] = True
            fresh = self.links[near[rows[:, 0], best]]
            known = (fresh[:, :, None] == near[:, None, :]).any(axis=2) | done[:, None]
            away = np.where(known, np.inf, self._distances(vectors, fresh))
            near, far = np.hstack([near, fresh]), np.hstack([far, away])
            opened = np.hstack([opened, known])
            keep = np.argsort(far, axis=1, kind="stable")[:, :width]
            near, far, opened = near[rows, keep], far[rows, keep], opened[rows, keep] | np.isinf(far[rows, keep])
        return near, far

    def _distances(self, vectors: np.ndarray, which: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * np.einsum("qd,qkd->qk", vectors, self.points[which]), 0))


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 12, seed: int = 3) -> Centroids:
    """k-means on unit vectors; an empty centroid restarts inside the largest cluster."""
    random = np.random.default_rng(seed)
    points = sample[random.permutation(len(sample))[:count]]
    for _ in range(rounds):
        own = np.concatenate([np.argmax(part @ points.T, axis=1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        sizes = np.bincount(own, minlength=len(points))
        sums = np.zeros_like(points)
        np.add.at(sums, own, sample)
        empty = np.flatnonzero(sizes == 0)
        sums[empty] = sample[random.choice(np.flatnonzero(own == sizes.argmax()), len(empty))]
        points = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    near = np.concatenate([np.argsort(-(p @ points.T), axis=1)[:, : LINKS + 1] for p in np.array_split(points, len(points) // 1024 + 1)])
    entries = random.permutation(len(points))[:WIDTH]
    return Centroids(points.astype(np.float32), near, entries)


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    v = F.col(vector)
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(v.isNotNull() & sound & F.exists(v, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(column, pd.Series):
        return np.stack(column.to_list()).astype(np.float64)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def nearest(
    vectors: DataFrame, queries: Column, k: int = 5, reach: float = 0.35, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of largest cosine found for each row that ``queries`` selects, itself excluded.

    Returns query_id, rank (from 1), vec_id and score: the cosine of the original
    vectors in double precision; equal scores go to the smaller id first.
    ``reach`` is how much farther than the nearest list the lists may be that a
    query reads; more finds more and costs more.  A query gets fewer than ``k``
    rows only if there are fewer.

    Vectors that are null, all zero, or hold a null or non-finite component take
    no part, nor do those of another length than most, nor rows without an id.
    Other columns are not looked at.
    """
    spark = vectors.sparkSession
    own = vectors.where(usable(vector) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).alias("id"), F.col(vector).alias("v"), F.coalesce(queries, F.lit(False)).alias("asks")
    )
    length = own.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    own = own.where(F.size("v") == (length.n if length else 0))
    # The k + 1 smallest ids of each distinct vector: one may be the query itself.
    order = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    points = scratch.written(
        own.select("id", "v").withColumn("n", order).where(F.col("n") <= k + 1).groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")),
        "points",
    )
    total = points.count()
    sample = points.select("v").orderBy(F.xxhash64("v"), "v").limit(SAMPLE).toArrow()["v"].combine_chunks()
    count = int(np.clip(total // LIST_VECTORS, 1, min(MOST_CENTROIDS, max(len(sample) // 4, 1))))
    id_type = own.schema["id"].dataType.simpleString()
    if not total:
        return spark.createDataFrame([], f"query_id {id_type}, rank int, vec_id {id_type}, score double")
    shared = spark.sparkContext.broadcast(fit_centroids(_unit(_matrix(sample)), count))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 2048):
                part = batch.slice(low, 2048)
                near, far = shared.value.search(_unit(_matrix(part.column(0))), 16)
                row, place = np.nonzero(far[:, :COPIES] <= far[:, :1] * (1 + BORDER) + 1e-6)
                some = part.take(pa.array(row))
                columns = [pa.array(near[row, place], pa.int32()), pa.array(place == 0), *some.columns]
                yield pa.RecordBatch.from_arrays(columns, ["list", "home", "v", "ids"])

    kind = own.schema["v"].dataType.simpleString()
    postings = scratch.written(
        points.select("v", "ids").mapInArrow(listed, f"list int, home boolean, v {kind}, ids array<{id_type}>"), "postings"
    )
    sizes = np.zeros((2, count), np.int64)
    for row in postings.groupBy("list").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("home").cast("int") * F.size("ids")).alias("home")).collect():
        sizes[:, row.list] = row.n, row.home
    parts = np.maximum(-(-sizes[0] // PART_VECTORS), 1)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 2048):
                part = batch.slice(low, 2048)
                unit = _unit(_matrix(part.column(0)))
                near, far = shared.value.search(unit, WIDTH)
                around = sizes[1][near] * np.isfinite(far)
                enough = np.cumsum(around, axis=1) - around > k
                read = np.isfinite(far) & ((far <= far[:, :1] * (1 + reach) + 1e-6) | ~enough)
                short = around.sum(axis=1) <= k  # too few vectors around: read every list
                row, place = np.nonzero(read & ~short[:, None])
                lists = np.concatenate([near[row, place], np.tile(np.arange(count), short.sum())])
                row = np.concatenate([row, np.repeat(np.flatnonzero(short), count)])
                again = parts[lists]
                row, lists = np.repeat(row, again), np.repeat(lists, again)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(again) - again, again)
                some = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(lists, pa.int32()), pa.array(piece, pa.int32()), *some.columns], ["list", "part", "v", "asker"])

    askers = own.where("asks").groupBy("v").agg(F.min("id").alias("asker"))
    wanted = askers.select("v", "asker").mapInArrow(asked, f"list int, part int, v {kind}, asker {id_type}")
    cut = F.array(*map(F.lit, parts.tolist()))[F.col("list")]
    dealt = postings.withColumn("part", F.pmod(F.xxhash64("v"), cut).cast("int")).select("list", "part", "v", "ids")

    def compared(stored: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(stored) or not len(asking):
            return pd.DataFrame({"asker": [], "vec_id": [], "score": []})
        candidates = _matrix(stored["v"])
        lengths = np.linalg.norm(candidates, axis=1)
        first = np.array([ids[0] for ids in stored["ids"]])
        found = []
        for low in range(0, len(asking), 1024):
            some = asking.iloc[low : low + 1024]
            rows = _matrix(some["v"])
            scores = rows @ candidates.T / np.outer(np.linalg.norm(rows, axis=1), lengths)
            for asker, line in zip(some["asker"], scores, strict=True):
                best = np.lexsort((first, -line))[: k + 1] if len(line) <= 4 * k else _top(line, first, k + 1)
                found += [(asker, i, line[b]) for b in best for i in stored["ids"].iloc[b]]
        return pd.DataFrame(found, columns=["asker", "vec_id", "score"])

    hits = dealt.groupBy("list", "part").cogroup(wanted.groupBy("list", "part")).applyInPandas(
        compared, f"asker {id_type}, vec_id {id_type}, score double"
    )
    best_first = Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id")
    answers = (
        hits.groupBy("asker", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("n", F.row_number().over(best_first))
        .where(F.col("n") <= k + 1)
        .groupBy("asker")
        .agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found"))
    )
    # Every query takes the answer of its vector, less itself.
    asking = own.where("asks").select("id", "v").join(askers, "v").join(answers, "asker")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("id")), 1, k)
    return asking.select(F.col("id").alias("query_id"), F.posexplode(others).alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), F.col("hit.score").alias("score")
    )


def _top(line: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
    """The places of the ``n`` best scores, ties to the smaller id."""
    bar = np.partition(line, len(line) - n)[len(line) - n]
    level = np.flatnonzero(line >= bar)
    return level[np.lexsort((first[level], -line[level]))][:n]
