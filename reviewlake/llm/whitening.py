"""Whitening of embeddings: new coordinates without correlation and of variance 1.

The covariance of all distinct vectors is summed in the tasks that hold them, so
only a table of dimension times dimension numbers reaches the driver.  There its
principal components are found without forming products that would lose digits:

1. pivoted Cholesky writes the scatter as ``L`` times its transpose, with the
   largest remaining variance first, and stops where nothing but rounding is left;
2. one-sided Jacobi rotates pairs of columns of ``L`` until all are orthogonal.
   Their squared norms are the eigenvalues, and the columns over their norms the
   components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake.sources import scratch

# Entries are taken in steps of 1/STEPS.
STEPS = 64
SHIFT = 1_000_000
# Vectors with an entry beyond this are left out: their sums would not be exact.
LARGEST = float(1 << 30)
# Variance below this share of the largest one is rounding.
LEAST_VARIANCE = 1e-10


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == scatter``, lower triangular but for the order of its rows.

    It has as many columns as the scatter has rank.
    """
    size = len(scatter)
    rest = np.diag(scatter).astype(float)
    least = LEAST_VARIANCE * rest.max(initial=0.0)
    factor, waiting = np.zeros((size, size)), np.ones(size, bool)
    for k in range(size):
        pivot = int(np.argmax(np.where(waiting, rest, -1.0)))
        if rest[pivot] <= least:
            return factor[:, :k]
        column = (scatter[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(rest[pivot])
        factor[waiting, k] = column[waiting]
        factor[pivot, k] = np.sqrt(rest[pivot])
        waiting[pivot] = False
        rest -= factor[:, k] ** 2
    return factor


def one_sided_jacobi(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate the columns of ``factor`` until they are orthogonal, and sort them by falling norm.

    A sweep visits every pair of columns once, as a tournament has every two players
    meet: half as many pairs as there are columns are rotated at a time.
    """
    columns = factor.copy()
    count = columns.shape[1]
    players = np.arange(count + count % 2)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(players) - 1):
            half = len(players) // 2
            pairs = np.stack([players[:half], players[half:][::-1]])
            i, j = np.sort(pairs[:, (pairs < count).all(axis=0)], axis=0)
            a, b = columns[:, i], columns[:, j]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            scale = np.sqrt(aa * bb)
            apart = np.abs(ab) > np.finfo(float).eps * scale
            worst = max(worst, float(np.max(np.abs(ab[apart]) / scale[apart], initial=0.0)))
            ratio = (bb - aa) / np.where(apart, 2 * ab, 1)
            tangent = np.where(apart, np.where(ratio >= 0, 1, -1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, i], columns[:, j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            players = np.concatenate([players[:1], players[-1:], players[1:-1]])
        if worst < 1e-15 * max(count, 1):
            break
    return columns[:, np.argsort(-np.linalg.norm(columns, axis=0), kind="stable")]


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positive eigenvalues, falling, and their unit eigenvectors as columns."""
    columns = one_sided_jacobi(pivoted_cholesky(scatter))
    norms = np.linalg.norm(columns, axis=0)
    return norms**2, columns / norms


MADE = {
    "component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double",
}


def whiten(vectors: DataFrame, components: int = 16, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Project every vector on the first ``components`` principal components, each scaled to variance 1.

    An entry c becomes x = floor(64 c) + 1,000,000.  Mean, covariance and components
    are those of the distinct x vectors, so copies do not weigh more.  Returns for each
    row and component, numbered from 1 by falling eigenvalue:

    - n: how many distinct x vectors there are;
    - deviation: sum over the dimensions of (n x - S) squared, S being their sum (exact);
    - whitened: the coordinate;
    - explained: the component's share of the total variance;
    - identity_error: how far the covariance of all coordinates is from the identity,
      at most, measured on the distinct vectors.

    Rows whose vector is null, empty, or holds null or non-finite entries (or one beyond
    ``LARGEST``) are left out, as are those of another length than most distinct ones
    have (the shorter one on ties).  A deviation that no long holds is null.
    Repeated rows and ids are kept.  Vectors that vary in fewer dimensions than
    ``components`` give fewer rows; if none varies, there are none.  Other columns are
    not looked at.
    """
    entry_type = vectors.schema[vector].dataType.elementType.simpleString()
    sound = F.forall(F.col(vector), lambda c: c.isNotNull() & (F.abs(c) <= F.lit(LARGEST).cast(entry_type)))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT)
    usable = vectors.where(F.coalesce(sound & (F.size(vector) > 0), F.lit(False)))
    rows = usable.select(F.col(vec_id).alias("id"), steps.alias("x"))
    distinct = scratch.written(rows.select("x").distinct(), "distinct-vectors")
    common = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, n = common or (1, 1)
    fitted = distinct.where(F.size("x") == size)
    sums = _total(fitted, lambda x: x.sum(axis=0)[None], (1, size), "long")[0]

    def centred(x: np.ndarray) -> np.ndarray:
        """The distance from the mean, rounded once."""
        return (n * x - sums) / n

    scatter = _total(fitted, lambda x: centred(x).T @ centred(x), (size, size)) / n
    values, axes = principal_components(scatter)
    scaled = axes[:, :components] / np.sqrt(values[:components])
    kept = scaled.shape[1]
    explained = values[:kept] / np.trace(scatter) if kept else values

    def products(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ scaled
        return white.T @ white

    error = float(np.abs(_total(fitted, products, (kept, kept)) / n - np.eye(kept)).max(initial=0.0)) if kept else 0.0

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _dense(batch.column(1), size)
            apart = n * x - sums
            too_large = (apart.astype(float) ** 2).sum(axis=1) >= 2.0**63
            deviation = pa.array((apart * apart).sum(axis=1), mask=too_large)
            row = pa.array(np.repeat(np.arange(len(x)), kept))
            columns = [
                batch.column(0).take(row),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(row), n)),
                deviation.take(row),
                pa.array((centred(x) @ scaled).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(row), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", *MADE])

    schema = StructType([rows.schema["id"], *StructType.fromDDL(", ".join(f"{k} {v}" for k, v in MADE.items()))])
    return rows.where(F.size("x") == size).mapInArrow(projected, schema).select(F.col("id").alias(vec_id), *MADE)


def _dense(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _total(vectors: DataFrame, matrix, shape: tuple[int, int], entry: str = "double") -> np.ndarray:
    """The sum of ``matrix(part)`` over all parts of ``vectors``, added up in each task first."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = matrix(_dense(batch.column(0), len(batch.column(0)[0])))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "part"])

    added = vectors.mapInArrow(partial, f"i long, j long, part {entry}").groupBy("i", "j").agg(F.sum("part").alias("total")).toArrow()
    out = np.zeros(shape, np.int64 if entry == "long" else np.float64)
    out[added["i"].to_numpy(), added["j"].to_numpy()] = added["total"].to_numpy()
    return out
