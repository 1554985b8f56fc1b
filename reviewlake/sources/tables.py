"""Scans of the review collection and its companion tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewlake.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.parquet`` with its declared schema.

    Declaring the schema skips footer inference and fails early when the
    stored types drift from what the jobs expect.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_reviews(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Scan a review collection.

    ``fmt`` selects the connector: ``parquet`` or ``json`` for an export, or a
    document-store connector such as ``mongodb`` (its connection settings go
    in ``options``; the connector jar must be on the classpath).  Filters and
    projections applied to the result are pushed to the source by Catalyst
    when the connector supports it.
    """
    reader = spark.read.format(fmt).options(**dict(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()
