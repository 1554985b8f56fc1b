"""Streaming jobs, run until the available input is consumed.

``folder`` holds a job's progress and what it maintains; run again on the same
folder, a job takes up only what arrived since.  Without it a job starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.jobs.changes import APPLY_REVIEW_CHANGES_SQL
from reviewlake.jobs.common import reviews
from reviewlake.operators import changes as change_ops
from reviewlake.schemas import PARSED_EXPORT
from reviewlake.session import run_dir
from reviewlake.sources import read_published, replace_table
from reviewlake.streaming import runs
from reviewlake.streaming.sources import table_stream


def stream_apply_changes(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Current-state review table kept up to date from the streamed change feed,
    compacted into a table keyed by ``_id``."""
    root = folder or run_dir(spark, "stream_apply_changes")
    runs.start_document_log(table_stream(spark, tables_dir, "review_changes"), root).awaitTermination()
    state = runs.current_documents(spark, reviews(spark, tables_dir), root)
    replace_table(state.repartition("_id").sortWithinPartitions("_id"), f"{root}/state")
    return read_published(spark, f"{root}/state")


def stream_game_stats(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Per-game review count and mean rating maintained as the change feed streams in."""
    root = folder or run_dir(spark, "stream_game_stats")
    runs.start_game_stats(
        table_stream(spark, tables_dir, "review_changes"), reviews(spark, tables_dir), root
    ).awaitTermination()
    return runs.game_stats(spark, root)


STREAM_GAME_STATS_SQL = f"""
WITH cur AS ({APPLY_REVIEW_CHANGES_SQL})
SELECT asin, count(*) AS reviews, avg(overall) AS avg_rating FROM cur
WHERE asin IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall) GROUP BY asin
"""


def _streamed_events(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    runs.start_event_log(table_stream(spark, tables_dir, "review_changes"), root).awaitTermination()
    return runs.logged_events(spark, root)


def hourly_change_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Distinct change events per UTC hour of event time and operation type."""
    return change_ops.change_counts(_streamed_events(spark, tables_dir, folder or run_dir(spark, "hourly_change_counts")), "1 hour")


def weekly_game_inserts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """New reviews per game per epoch-aligned week of event time."""
    return change_ops.game_inserts(_streamed_events(spark, tables_dir, folder or run_dir(spark, "weekly_game_inserts")), "7 days")


def stream_export_ingest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Typed reviews ingested from exported lines as they arrive."""
    root = folder or run_dir(spark, "stream_export_ingest")
    runs.start_export_ingest(table_stream(spark, tables_dir, "review_export_lines"), root).awaitTermination()
    return runs.ingested(spark, root, "reviews", PARSED_EXPORT.simpleString()[7:-1].replace(":", " "))


def stream_reviewer_sessions(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Each reviewer's sittings: posts with at most 30 minutes between neighbours, in event time."""
    root = folder or run_dir(spark, "stream_reviewer_sessions")
    runs.start_reviewer_sessions(table_stream(spark, tables_dir, "review_posts"), root).awaitTermination()
    return runs.reviewer_sessions(spark, root)


REVIEWER_SESSIONS_SQL = """
WITH posts AS (SELECT DISTINCT ON (post_id) * FROM review_posts WHERE reviewerID IS NOT NULL),
gaps AS (SELECT *, coalesce(postTime - lag(postTime) OVER w > INTERVAL 30 MINUTE, true) AS opens
         FROM posts WINDOW w AS (PARTITION BY reviewerID ORDER BY postTime, post_id)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY reviewerID ORDER BY postTime, post_id) AS session FROM gaps)
SELECT reviewerID, min(postTime) AS session_start, max(postTime) AS session_end, count(*) AS posts,
       count(DISTINCT asin) AS games, avg(overall) FILTER (WHERE NOT isnan(overall)) AS avg_rating
FROM numbered GROUP BY reviewerID, session
"""
