"""Starting the streaming queries and reading what they maintain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlake.operators.exports import split_export
from reviewlake.sources import scratch
from reviewlake.streaming import documents, sessions, sinks

GAME_STATS_DDL = "asin string, n bigint, s double"


def _start(df: DataFrame, sink, checkpoint: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def start_document_log(changes_stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every effective change event, as a document version, to
    ``{root}/documents_log``; progress lives in ``{root}/checkpoint``."""
    versions = documents.event_versions(changes_stream)

    def sink(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, f"{root}/documents_log", batch_id)

    return _start(versions, sink, f"{root}/checkpoint", trigger)


def current_documents(spark: SparkSession, reviews: DataFrame, root: str) -> DataFrame:
    """The live documents: the export overlaid with the logged versions."""
    log = sinks.read_log_table(spark, f"{root}/documents_log", documents.LOG_DDL)
    return documents.current_documents(reviews, log)


def start_game_stats(
    changes_stream: DataFrame, reviews: DataFrame, root: str, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain per-game (valid document count, rating sum) in ``{root}/game_stats``.

    The first batch starts from the exported documents; every batch adds to the
    previous batch's table what its events change.  ``{root}/ratings`` logs the
    versions seen, so that a document's rating before a batch can be looked up.
    """
    fields = documents.RATING_FIELDS

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = sinks.snapshot_before(spark, f"{root}/game_stats", batch_id)
        base = spark.read.parquet(previous) if previous else documents.initial_game_stats(reviews)
        logged = sinks.read_log_table(spark, f"{root}/ratings", documents.RATING_LOG_DDL, before=batch_id)
        sinks.write_batch(batch, f"{root}/ratings", batch_id)
        fresh = spark.read.parquet(sinks.batch_path(f"{root}/ratings", batch_id))
        deltas = documents.rating_deltas(fresh, documents.exported_versions(reviews, fields).unionByName(logged))
        merged = (
            base.unionByName(deltas)
            .groupBy("asin")
            .agg(F.sum("n").cast("long").alias("n"), F.sum("s").alias("s"))
            .where(F.col("n") > 0)
        )
        sinks.write_batch(merged, f"{root}/game_stats", batch_id)

    return _start(documents.event_versions(changes_stream, fields), sink, f"{root}/checkpoint", trigger)


def game_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-game review count and mean rating as the stats stream last wrote them."""
    table = sinks.read_snapshot_table(spark, f"{root}/game_stats", GAME_STATS_DDL)
    return table.select("asin", F.col("n").alias("reviews"), (F.col("s") / F.col("n")).alias("avg_rating"))


def start_event_log(changes_stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the change events to a log under ``{root}/events`` as they arrive.

    No event is ever too late: counts are taken from the whole log when they are
    read (:func:`logged_events`), so an event counts in its own window whenever it
    arrives, and a redelivered one counts once.
    """
    columns = ["change_id", "clusterTime", "operationType", "fullDocument"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        document = F.col("fullDocument")
        slim = F.when(document.isNotNull(), F.struct(document["asin"].alias("asin"), document["overall"].alias("overall")))
        sinks.write_batch(batch.select(*columns[:3], slim.alias("fullDocument")), f"{root}/events", batch_id)

    return _start(changes_stream, sink, f"{root}/checkpoint", trigger)


EVENTS_DDL = (
    "change_id bigint, clusterTime timestamp, operationType string, fullDocument struct<asin: string, overall: double>"
)


def logged_events(spark: SparkSession, root: str) -> DataFrame:
    """All events that the log holds so far, redelivered ones included."""
    return sinks.read_log_table(spark, f"{root}/events", EVENTS_DDL)


def start_reviewer_sessions(posts_stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain the reviewers' sessions in ``{root}/sessions`` as posts arrive, late ones included.

    What a micro-batch reads of the tables, it reads as earlier batches left them, so
    a batch that is run again writes the same rows.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sinks.write_batch(sessions.timed_posts(batch), f"{root}/posts", batch_id)
        fresh = spark.read.parquet(sinks.batch_path(f"{root}/posts", batch_id))
        first, last = fresh.agg(F.min("at"), F.max("at")).first()
        if first is None:
            return
        versions = sinks.read_log_table(spark, f"{root}/sessions", sessions.VERSIONS_DDL, before=batch_id)
        near = (F.col("end") >= first - sessions.PAUSE) & (F.col("start") <= last + sessions.PAUSE)
        stored = sessions.newest(versions.where(near))
        spans = scratch.written(sessions.grown_spans(fresh, stored), "session-spans")
        begin, end = spans.agg(F.min("start"), F.max("end")).first()
        logged = sinks.read_log_table(spark, f"{root}/posts", sessions.POSTS_DDL, before=batch_id)
        posts = fresh.unionByName(logged.where(F.col("at").between(begin, end)))
        standing = sessions.counted(posts, spans).withColumn("live", F.lit(True))
        gone = sessions.swallowed(stored, spans).withColumn("live", F.lit(False))
        changed = standing.unionByName(gone).withColumn("version", F.lit(batch_id).cast("long"))
        sinks.write_batch(changed, f"{root}/sessions", batch_id)

    return _start(posts_stream, sink, f"{root}/checkpoint", trigger)


def reviewer_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The reviewers' sessions as the stream last left them."""
    standing = sessions.newest(sinks.read_log_table(spark, f"{root}/sessions", sessions.VERSIONS_DDL))
    return standing.select(
        "reviewerID",
        F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"),
        "posts",
        "games",
        "avg_rating",
    )


def start_export_ingest(lines_stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse exported lines as they arrive: reviews to ``{root}/reviews``, bad
    lines to ``{root}/quarantine``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good, bad = split_export(batch)
            sinks.write_batch(good, f"{root}/reviews", batch_id)
            sinks.write_batch(bad, f"{root}/quarantine", batch_id)
        finally:
            batch.unpersist()

    return _start(lines_stream, sink, f"{root}/checkpoint", trigger)


def ingested(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    return sinks.read_log_table(spark, f"{root}/{table}", schema)


__all__ = [
    "current_documents",
    "game_stats",
    "ingested",
    "logged_events",
    "reviewer_sessions",
    "start_document_log",
    "start_event_log",
    "start_game_stats",
    "start_export_ingest",
    "start_reviewer_sessions",
]
