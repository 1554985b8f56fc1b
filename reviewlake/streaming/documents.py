"""Current-state tracking of review documents from the streamed change feed.

Every effective event is appended to a log as a version of its document
(source, clusterTime, change_id), and the newest version over the export and
the log wins.  Redelivered copies and late events cannot win over a newer
version, so the log may hold them.

Per-game statistics change by what a document's newest version says now and
what it said before the micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import has_valid_rating
from reviewlake.schemas import DOCUMENT_FIELDS

_FIELDS_DDL = (
    "asin string, overall double, unixReviewTime bigint, reviewerID string, "
    "verified boolean, vote string, summary string, reviewText string"
)
LOG_DDL = "_id string, src int, ct bigint, cid bigint, deleted boolean, " + _FIELDS_DDL
RATING_LOG_DDL = "_id string, src int, ct bigint, cid bigint, deleted boolean, asin string, overall double"
RATING_FIELDS = ("asin", "overall")
_VERSION = ("src", "ct", "cid")


def exported_versions(reviews: DataFrame, fields: tuple[str, ...] = DOCUMENT_FIELDS) -> DataFrame:
    """Exported documents as the oldest version of each document."""
    return reviews.select(
        "_id",
        F.lit(0).alias("src"),
        F.lit(None).cast("long").alias("ct"),
        F.lit(None).cast("long").alias("cid"),
        F.lit(False).alias("deleted"),
        *fields,
    )


def event_versions(changes: DataFrame, fields: tuple[str, ...] = DOCUMENT_FIELDS) -> DataFrame:
    """Effective change events as versions (an update without a document is dropped)."""
    effective = changes.where(
        (F.col("operationType") == "delete") | F.col("fullDocument").isNotNull()
    )
    return effective.select(
        F.col("documentKey").alias("_id"),
        F.lit(1).alias("src"),
        F.unix_micros("clusterTime").alias("ct"),
        F.col("change_id").alias("cid"),
        (F.col("operationType") == "delete").alias("deleted"),
        *[F.col(f"fullDocument.{f}").alias(f) for f in fields],
    )


def current_documents(reviews: DataFrame, log: DataFrame) -> DataFrame:
    """The live documents: the newest version of each over the export and the log."""
    version = F.struct(*_VERSION)
    payload = F.struct(F.col("deleted"), *[F.col(f) for f in DOCUMENT_FIELDS])
    return (
        exported_versions(reviews)
        .unionByName(log)
        .groupBy("_id")
        .agg(F.max_by(payload, version).alias("v"))
        .where(~F.col("v.deleted"))
        .select("_id", *[f"v.{f}" for f in DOCUMENT_FIELDS])
    )


def initial_game_stats(reviews: DataFrame) -> DataFrame:
    """Per game (valid document count, rating sum) over the exported documents."""
    docs = reviews.select("_id", "asin", "overall").dropDuplicates(["_id"])
    return (
        docs.where(F.col("asin").isNotNull() & has_valid_rating("overall"))
        .groupBy("asin")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("s"))
    )


def rating_deltas(fresh: DataFrame, earlier: DataFrame) -> DataFrame:
    """Per game, the change in (valid document count, rating sum) that ``fresh`` versions bring.

    ``earlier`` holds all versions known before; only those of the documents in
    ``fresh`` are looked at.
    """
    touched = fresh.select("_id").distinct()
    versions = fresh.withColumn("fresh", F.lit(True)).unionByName(
        earlier.join(touched, "_id", "left_semi").withColumn("fresh", F.lit(False))
    )
    version, said = F.struct(*_VERSION), F.struct("deleted", *RATING_FIELDS)
    newest = versions.groupBy("_id").agg(
        F.max_by(said, F.when(~F.col("fresh"), version)).alias("before"), F.max_by(said, version).alias("now")
    )
    signed = F.array(*(F.struct(F.lit(sign).alias("sign"), F.col(c).alias("said")) for c, sign in (("before", -1), ("now", 1))))
    moves = newest.where(~F.col("before").eqNullSafe(F.col("now"))).select(F.explode(signed).alias("m")).select("m.sign", "m.said.*")
    counts = moves.where(~F.col("deleted") & F.col("asin").isNotNull() & has_valid_rating("overall"))
    return counts.groupBy("asin").agg(F.sum("sign").alias("n"), F.sum(F.col("sign") * F.col("overall")).alias("s"))
