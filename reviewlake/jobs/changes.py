"""Jobs over the change feed, replayed in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.jobs.common import changes, reviews
from reviewlake.operators import changes as ops
from reviewlake.operators import facts, filters
from reviewlake.session import run_dir
from reviewlake.sources import read_published, read_table, replace_table


def apply_review_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection's current state after the change feed, written as a table keyed by ``_id``."""
    state = ops.apply_changes(reviews(spark, tables_dir), changes(spark, tables_dir))
    root = run_dir(spark, "apply_review_changes")
    replace_table(state.repartition("_id").sortWithinPartitions("_id"), root)
    return read_published(spark, root)


_DOC = "asin, overall, unixReviewTime, reviewerID, verified, vote, summary, reviewText"

# DuckDB: every version of every document, exported ones first.
_VERSIONS_SQL = f"""
WITH base AS (SELECT DISTINCT _id, {_DOC} FROM game_reviews),
ev AS (SELECT DISTINCT change_id, clusterTime, operationType, documentKey, fullDocument
       FROM review_changes WHERE operationType = 'delete' OR fullDocument IS NOT NULL),
v AS (SELECT _id, 0 AS src, CAST(NULL AS TIMESTAMPTZ) AS ct, CAST(NULL AS BIGINT) AS cid,
             CAST(NULL AS VARCHAR) AS op, false AS deleted, {_DOC} FROM base
      UNION ALL
      SELECT documentKey, 1, clusterTime, change_id, operationType, operationType = 'delete',
             fullDocument.asin, fullDocument.overall, fullDocument.unixReviewTime, fullDocument.reviewerID,
             fullDocument.verified, fullDocument.vote, fullDocument.summary, fullDocument.reviewText FROM ev)
"""

APPLY_REVIEW_CHANGES_SQL = f"""
{_VERSIONS_SQL},
ranked AS (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY src DESC, ct DESC, cid DESC) AS rn FROM v)
SELECT _id, {_DOC} FROM ranked WHERE rn = 1 AND NOT deleted
"""


def review_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every review with the time it was valid, written as a table."""
    history = ops.review_history(reviews(spark, tables_dir), changes(spark, tables_dir))
    root = run_dir(spark, "review_history")
    replace_table(history, root)
    return read_published(spark, root)


REVIEW_HISTORY_SQL = f"""
{_VERSIONS_SQL},
spans AS (SELECT *, count(*) FILTER (WHERE NOT deleted) OVER (PARTITION BY _id ORDER BY src, ct, cid ROWS UNBOUNDED PRECEDING) AS version,
                 lead(ct) OVER (PARTITION BY _id ORDER BY src, ct, cid) AS valid_to FROM v)
SELECT _id, version, ct AS valid_from, valid_to, {_DOC} FROM spans WHERE NOT deleted
"""


def collection_state_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and game, the count and mean of the ratings that the collection held at the run's instant."""
    runs = read_table(spark, tables_dir, "later_runs")
    return ops.collection_state_per_run(review_history(spark, tables_dir), runs)


COLLECTION_STATE_PER_RUN_SQL = f"""
WITH h AS ({REVIEW_HISTORY_SQL})
SELECT run_id, asin, count(*) AS reviews, avg(overall) AS avg_rating
FROM later_runs JOIN h ON (valid_from IS NULL OR valid_from <= logical_date) AND (valid_to IS NULL OR valid_to > logical_date)
WHERE asin IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)
GROUP BY run_id, asin
"""

# 2019-02-01T00:00:00Z, after the whole change feed.
CURRENT_CUTOFF = 1548979200


def current_review_facts(
    spark: SparkSession, tables_dir: str, cutoff: int = CURRENT_CUTOFF
) -> DataFrame:
    """Publish per-review facts over the current state rather than the stale export."""
    state = ops.apply_changes(reviews(spark, tables_dir), changes(spark, tables_dir))
    kept = filters.valid_reviews(filters.reviews_before(state, cutoff))
    root = run_dir(spark, "current_review_facts")
    replace_table(facts.review_facts(kept), root)
    return read_published(spark, root)


CURRENT_REVIEW_FACTS_SQL = f"""
WITH cur AS ({APPLY_REVIEW_CHANGES_SQL})
SELECT CAST(dense_rank() OVER (ORDER BY asin) AS BIGINT) AS game_id,
       avg(overall) OVER (PARTITION BY asin) AS avg_note,
       CAST(trunc(overall) AS BIGINT) AS user_note,
       max(unixReviewTime) OVER (PARTITION BY asin) AS latest_note,
       min(unixReviewTime) OVER (PARTITION BY asin) AS oldest_note
FROM cur
WHERE unixReviewTime < {CURRENT_CUTOFF} AND asin IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)
"""


def rating_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change events that altered an existing review's rating, with old and new rating."""
    return ops.rating_change_events(reviews(spark, tables_dir), changes(spark, tables_dir))


# DuckDB: each event with the document's version just before it.
_PREVIOUS_SQL = f"""
{_VERSIONS_SQL},
p AS (SELECT *, lag(deleted) OVER w AS prev_deleted, lag(asin) OVER w AS prev_asin,
             lag(overall) OVER w AS prev_overall, lag(src) OVER w AS prev_src
      FROM v WINDOW w AS (PARTITION BY _id ORDER BY src, ct, cid))
"""

RATING_CHANGE_EVENTS_SQL = f"""
{_PREVIOUS_SQL}
SELECT cid AS change_id, ct AS clusterTime, _id AS documentKey, asin,
       prev_overall AS old_overall, overall AS new_overall
FROM p
WHERE src = 1 AND op IN ('update', 'replace') AND prev_src IS NOT NULL AND NOT prev_deleted
  AND NOT (prev_overall IS NOT DISTINCT FROM overall
           OR (isnan(prev_overall) AND isnan(overall)))
"""


def deleted_reviews_per_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stored reviews each game lost to deletions."""
    return ops.deleted_reviews_per_game(reviews(spark, tables_dir), changes(spark, tables_dir))


DELETED_REVIEWS_PER_GAME_SQL = f"""
{_PREVIOUS_SQL}
SELECT prev_asin AS asin, count(*) AS deleted FROM p
WHERE src = 1 AND deleted AND prev_src IS NOT NULL AND NOT prev_deleted
GROUP BY prev_asin
"""


def late_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that arrived more than a day behind the newest event already seen."""
    return ops.late_change_events(changes(spark, tables_dir))


LATE_CHANGE_EVENTS_SQL = """
WITH d AS (SELECT DISTINCT change_id, clusterTime FROM review_changes),
p AS (SELECT *, max(clusterTime) OVER (ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM d)
SELECT change_id, clusterTime, epoch_us(prior) - epoch_us(clusterTime) AS lateness_us
FROM p WHERE epoch_us(prior) - epoch_us(clusterTime) > 86400000000
"""

HOURLY_CHANGE_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, clusterTime) AS window_start, operationType,
       count(DISTINCT change_id) AS events
FROM review_changes GROUP BY 1, 2
"""

WEEKLY_GAME_INSERTS_SQL = """
WITH e AS (SELECT DISTINCT change_id, clusterTime, fullDocument FROM review_changes
           WHERE operationType = 'insert' AND fullDocument IS NOT NULL AND fullDocument.asin IS NOT NULL)
SELECT to_timestamp(floor(epoch(clusterTime) / 604800) * 604800) AS window_start,
       fullDocument.asin AS asin, count(*) AS inserts,
       avg(fullDocument.overall) FILTER (WHERE fullDocument.overall IS NOT NULL AND NOT isnan(fullDocument.overall))
         AS avg_rating
FROM e GROUP BY 1, 2
"""
