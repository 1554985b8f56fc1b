"""Publishing a table that each run replaces in full, all or nothing.

Every publish writes a new version folder under the table root; the Parquet
committer writes ``_SUCCESS`` only after every file is in place.  Readers take
the newest version that carries that marker, so a run that fails midway never
becomes visible and the previous version stays readable.  Older versions are
left for the caller's retention policy.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reviewlake.sources import storage

_PREFIX = "version="


class NoPublishedTable(RuntimeError):
    """Raised when a table root holds no completed version."""


def _versions(spark: SparkSession, root: str) -> list[str]:
    names = [n for n in storage.list_children(spark, root) if n.startswith(_PREFIX)]
    return sorted(names)


def completed_versions(spark: SparkSession, root: str) -> list[str]:
    """Paths of all completed versions under ``root``, oldest first."""
    paths = [f"{root.rstrip('/')}/{name}" for name in _versions(spark, root)]
    return [path for path in paths if storage.exists(spark, f"{path}/_SUCCESS")]


def published_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest completed version under ``root``, or None."""
    for name in reversed(_versions(spark, root)):
        path = f"{root.rstrip('/')}/{name}"
        if storage.exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def replace_table(
    df: DataFrame,
    root: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> str:
    """Replace the table at ``root`` with ``df``'s rows and schema; create it if absent.

    For ``fmt="parquet"`` the rows go to a fresh version folder, which becomes
    current only once fully written.  Any other ``fmt`` is handed to that
    connector's overwrite mode (for example a warehouse connector, whose
    ``options`` name the target table).
    """
    spark = df.sparkSession
    if fmt != "parquet":
        df.write.format(fmt).options(**dict(options or {})).mode("overwrite").save(root)
        return root
    existing = _versions(spark, root)
    stamp = int(time.time() * 1000)
    if existing:
        stamp = max(stamp, int(existing[-1][len(_PREFIX):]) + 1)
    path = f"{root.rstrip('/')}/{_PREFIX}{stamp:020d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The current version of the table at ``root``."""
    path = published_version(spark, root)
    if path is None:
        raise NoPublishedTable(f"no completed version under {root}")
    return spark.read.parquet(path)
