"""Jobs that select from the collection and relate runs to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.jobs.common import CUTOFF, LATER_CUTOFF, VALID_SQL, reviews, run_dates, valid
from reviewlake.operators import filters, lookup, runs
from reviewlake.session import run_dir
from reviewlake.sources import clustered


def reviews_before(spark: SparkSession, tables_dir: str, cutoff: int = CUTOFF) -> DataFrame:
    """All fields of every review strictly before ``cutoff``."""
    return filters.reviews_before(reviews(spark, tables_dir), cutoff)


REVIEWS_BEFORE_SQL = f"SELECT * FROM game_reviews WHERE unixReviewTime < {CUTOFF}"

# The game with the most reviews in the collection.
HOT_GAME = "B0G3I4PU5F"


def reviews_for_game(spark: SparkSession, tables_dir: str, asin: str = HOT_GAME) -> DataFrame:
    """All reviews of one game by exact key, at all times."""
    return filters.reviews_for_game(reviews(spark, tables_dir), asin)


REVIEWS_FOR_GAME_SQL = f"SELECT * FROM game_reviews WHERE asin = '{HOT_GAME}'"


def drop_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review without the five fields the snapshots exclude."""
    return filters.drop_fields(reviews(spark, tables_dir))


DROP_FIELDS_SQL = (
    "SELECT asin, overall, unixReviewTime, reviewerID, reviewerName, vote, style, image FROM game_reviews"
)

# A key with a leading zero: it must never be read as a number.
LOOKUP_GAME = "0900007919"


def game_lookup(spark: SparkSession, tables_dir: str, asin: str = LOOKUP_GAME) -> DataFrame:
    """One game's review count with two sample review ids."""
    return lookup.game_lookup(reviews(spark, tables_dir), asin)


LOOKUP_REVIEWER = "A0GBCZEVTJ10J5"


def clustered_game_lookup(
    spark: SparkSession, tables_dir: str, asin: str = LOOKUP_GAME, reviewer: str = LOOKUP_REVIEWER
) -> DataFrame:
    """All reviews of one game and all of one reviewer, from a copy that finds both without reading everything."""
    root = run_dir(spark, "clustered_game_lookup")
    clustered.write_clustered(reviews(spark, tables_dir), root)
    of_game = clustered.look_up(spark, root, "asin", asin)
    of_reviewer = clustered.look_up(spark, root, "reviewerID", reviewer)
    return of_game.select(F.lit("game").alias("lookup"), "*").union(of_reviewer.select(F.lit("reviewer"), "*"))


CLUSTERED_GAME_LOOKUP_SQL = f"""
SELECT 'game' AS lookup, * FROM game_reviews WHERE asin = '{LOOKUP_GAME}'
UNION ALL SELECT 'reviewer', * FROM game_reviews WHERE reviewerID = '{LOOKUP_REVIEWER}'
"""


def count_reviews(spark: SparkSession, tables_dir: str, asin: str = LOOKUP_GAME) -> DataFrame:
    """How many stored rows one game has (0 if none)."""
    return filters.count_reviews(filters.reviews_for_game(reviews(spark, tables_dir), asin))


COUNT_REVIEWS_SQL = f"SELECT count(*) AS review_count FROM game_reviews WHERE asin = '{LOOKUP_GAME}'"


def preview(spark: SparkSession, tables_dir: str, asin: str = LOOKUP_GAME, n: int = 2) -> DataFrame:
    """The first ``n`` reviews of one game in ``_id`` order."""
    return filters.preview(filters.reviews_for_game(reviews(spark, tables_dir), asin), n, ["_id"])


PREVIEW_SQL = f"SELECT * FROM game_reviews WHERE asin = '{LOOKUP_GAME}' ORDER BY _id LIMIT 2"


def run_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's instant, six-month lookback cutoff and the cutoff it uses."""
    return runs.run_cutoffs(run_dates(spark, tables_dir))


_MIDNIGHT_6M_SQL = "CAST(epoch(CAST(CAST(logical_date AS DATE) - INTERVAL 6 MONTH AS DATE)) AS BIGINT)"

RUN_CUTOFFS_SQL = f"""
SELECT run_id, CAST(floor(epoch(logical_date)) AS BIGINT) AS as_of_epoch,
       {_MIDNIGHT_6M_SQL} AS lookback_cutoff,
       CASE WHEN lookback_months = 6 THEN {_MIDNIGHT_6M_SQL}
            ELSE CAST(floor(epoch(logical_date)) AS BIGINT) END AS cutoff
FROM run_dates
"""


def game_stats_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-game count, mean and newest review as of every recorded run instant."""
    return runs.game_stats_per_run(valid(spark, tables_dir), run_dates(spark, tables_dir))


GAME_STATS_PER_RUN_SQL = f"""
SELECT r.run_id, g.asin, count(*) AS review_count, avg(g.overall) AS avg_rating,
       max(g.unixReviewTime) AS latest_review
FROM run_dates r JOIN game_reviews g
  ON g.unixReviewTime < CAST(floor(epoch(r.logical_date)) AS BIGINT)
WHERE {VALID_SQL.replace('asin', 'g.asin').replace('overall', 'g.overall')}
GROUP BY r.run_id, g.asin
"""


def cutoff_delta(
    spark: SparkSession, tables_dir: str, c1: int = CUTOFF, c2: int = LATER_CUTOFF
) -> DataFrame:
    """What the run at ``c2`` adds per game over the run at ``c1``."""
    return runs.cutoff_delta(valid(spark, tables_dir), c1, c2)


CUTOFF_DELTA_SQL = f"""
SELECT asin, count(*) FILTER (WHERE unixReviewTime >= {CUTOFF}) AS new_reviews,
       count(*) FILTER (WHERE unixReviewTime < {CUTOFF}) = 0 AS new_game,
       avg(overall) FILTER (WHERE unixReviewTime < {CUTOFF}) AS avg_before,
       avg(overall) AS avg_after
FROM game_reviews WHERE unixReviewTime < {LATER_CUTOFF} AND {VALID_SQL}
GROUP BY asin HAVING count(*) FILTER (WHERE unixReviewTime >= {CUTOFF}) > 0
"""


def published_run_diff(
    spark: SparkSession, tables_dir: str, c1: int = CUTOFF, c2: int = LATER_CUTOFF
) -> DataFrame:
    """Game-by-game comparison of two runs' published results, with id shifts."""
    return runs.published_run_diff(valid(spark, tables_dir), c1, c2)


PUBLISHED_RUN_DIFF_SQL = f"""
WITH a AS (SELECT asin, count(*) AS n, avg(overall) AS m FROM game_reviews
           WHERE unixReviewTime < {CUTOFF} AND {VALID_SQL} GROUP BY asin),
     b AS (SELECT asin, count(*) AS n, avg(overall) AS m FROM game_reviews
           WHERE unixReviewTime < {LATER_CUTOFF} AND {VALID_SQL} GROUP BY asin),
     ia AS (SELECT asin, CAST(dense_rank() OVER (ORDER BY asin) AS BIGINT) AS id FROM a),
     ib AS (SELECT asin, CAST(dense_rank() OVER (ORDER BY asin) AS BIGINT) AS id FROM b)
SELECT b.asin, ia.id AS id_before, ib.id AS id_after, coalesce(a.n, 0) AS reviews_before,
       b.n AS reviews_after, a.m AS avg_before, b.m AS avg_after, ib.id - ia.id AS id_shift
FROM b JOIN ib USING (asin) LEFT JOIN a USING (asin) LEFT JOIN ia USING (asin)
"""


def scan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review collection through the generic connector scan (Parquet export here)."""
    from reviewlake.schemas import REVIEW
    from reviewlake.sources import scan_reviews as scan

    return scan(spark, f"{tables_dir.rstrip('/')}/game_reviews.parquet", "parquet", schema=REVIEW)


SCAN_REVIEWS_SQL = "SELECT * FROM game_reviews"


def epoch_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run instant in whole Unix seconds."""
    from reviewlake.functions import epoch_seconds as seconds

    return run_dates(spark, tables_dir).select("run_id", seconds("logical_date").alias("as_of_epoch"))


EPOCH_SECONDS_SQL = "SELECT run_id, CAST(floor(epoch(logical_date)) AS BIGINT) AS as_of_epoch FROM run_dates"
