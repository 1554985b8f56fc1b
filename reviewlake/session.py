"""Session settings and the shared working folder of the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around.  Adaptive execution re-plans joins
# from materialized sizes (broadcasting a per-game table only when it is
# small) and splits skewed shuffle partitions, which hot games produce.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.exchange.reuse": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # An exported object may repeat a key; its last value counts, as in most JSON parsers.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(
    master: str | None = None, app: str = "reviewlake", conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Job outputs (snapshots, published versions, stream checkpoints) and
    lineage checkpoints go there, so every executor can read them.  Only a
    local-mode session without that setting gets a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="reviewlake-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one invocation of ``job`` under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/reviewlake/{job}-{uuid.uuid4().hex[:12]}"
