"""Intermediate tables in the shared folder that the cluster names.

An operation that reads an intermediate result more than once writes it as a
table and reads it back, so a lost executor costs a reread and not the work,
and every reader sees the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewlake.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back."""
    path = f"{run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
