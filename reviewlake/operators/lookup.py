"""Single-game lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.filters import reviews_for_game


def game_lookup(reviews: DataFrame, asin: str) -> DataFrame:
    """One row: the key, how many stored rows it has, and up to two sample ids.

    The samples are the least and greatest ``_id`` of the matches, two
    bounded aggregates, so a game holding a third of all rows never has its
    ids gathered into one task.  Zero matches give a count of 0 and no ids.
    """
    stats = reviews_for_game(reviews, asin).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.min("_id").alias("a"),
        F.max("_id").alias("b"),
    )
    samples = (
        F.when(F.col("review_count") == 0, F.array().cast("array<string>"))
        .when(F.col("review_count") == 1, F.array("a"))
        .otherwise(F.array("a", "b"))
    )
    return stats.select(F.lit(asin).alias("asin"), "review_count", samples.alias("sample_ids"))
