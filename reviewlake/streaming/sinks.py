"""Batch-addressed tables written from ``foreachBatch``.

``{root}/batch=<id>`` holds what micro-batch ``id`` wrote; a replay of the
same batch overwrites its own folder.  A *log* table is the union of all its
batch folders; a *snapshot* table is its newest completed batch folder,
each batch writing the whole (small) table anew from the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.sources import storage

_PREFIX = "batch="


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{batch_id:020d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def _completed(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    out = []
    for name in storage.list_children(spark, root):
        if name.startswith(_PREFIX):
            path = f"{root.rstrip('/')}/{name}"
            if storage.exists(spark, f"{path}/_SUCCESS"):
                out.append((int(name[len(_PREFIX):]), path))
    return sorted(out)


def snapshot_before(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The newest completed snapshot written by a batch before ``batch_id``."""
    earlier = [p for b, p in _completed(spark, root) if b < batch_id]
    return earlier[-1] if earlier else None


def read_snapshot_table(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest completed snapshot, or an empty table of ``schema``."""
    done = _completed(spark, root)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(done[-1][1])


def read_log_table(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Every completed batch of a log table, or only those ``before`` a batch id."""
    paths = [p for b, p in _completed(spark, root) if before is None or b < before]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*paths)
