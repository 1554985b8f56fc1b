"""Streaming scans of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.schemas import TABLE_SCHEMAS
from reviewlake.sources import storage


def table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``folder`` as they arrive.

    The table is ``{name}.parquet`` in ``folder``, either one file or, as Spark
    writes tables, a folder of part files; it must exist.  ``file_glob`` selects
    files directly in ``folder`` instead.  New files are picked up in arrival order.
    """
    if file_glob is None:
        path = f"{folder.rstrip('/')}/{name}.parquet"
        if not storage.exists(spark, path):
            raise FileNotFoundError(f"no table to stream at {path}")
        if storage.is_folder(spark, path):
            folder, file_glob = path, "*.parquet"
        else:
            file_glob = f"{name}.parquet"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
