"""Graph and sketch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.jobs.common import reviews
from reviewlake.operators import graph, sketches
from reviewlake.sources import read_table


def co_reviewed_games(spark: SparkSession, tables_dir: str, min_shared: int = 2) -> DataFrame:
    """Pairs of games reviewed by at least ``min_shared`` of the same people."""
    return graph.co_reviewed_games(reviews(spark, tables_dir), min_shared)


CO_REVIEWED_GAMES_SQL = """
WITH e AS (SELECT DISTINCT reviewerID, asin FROM game_reviews WHERE asin IS NOT NULL AND reviewerID IS NOT NULL)
SELECT a.asin AS asin_a, b.asin AS asin_b, count(*) AS shared_reviewers
FROM e a JOIN e b ON a.reviewerID = b.reviewerID AND a.asin < b.asin
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def reviewer_game_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of games linked through shared reviewers."""
    return graph.reviewer_game_components(reviews(spark, tables_dir))


def game_coreview_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centrality of games in the co-review graph."""
    return graph.game_coreview_rank(reviews(spark, tables_dir))


def adjusted_game_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game ratings that allow for generous and harsh reviewers."""
    return graph.adjusted_game_ratings(reviews(spark, tables_dir))


def frequent_game_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of three or more games that largely the same people rated."""
    return graph.frequent_game_sets(read_table(spark, tables_dir, "star_ratings"))


def dense_review_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reviews of well connected reviewers and games, as a base for recommendations."""
    return graph.dense_review_core(reviews(spark, tables_dir))


def approx_distinct_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct games and reviewers."""
    return sketches.approx_distinct_games(reviews(spark, tables_dir))


def approx_reviewers_per_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewers per game."""
    return sketches.approx_reviewers_per_game(reviews(spark, tables_dir))


def approx_review_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile review time per game."""
    return sketches.approx_review_time_quantiles(reviews(spark, tables_dir))


def approx_heavy_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewers with an outsized share of all documents."""
    return sketches.heavy_reviewers(reviews(spark, tables_dir))
