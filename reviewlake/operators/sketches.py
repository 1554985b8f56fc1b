"""Cheap estimates: distinct counts, quantiles and heavy hitters.

Distinct counts use Apache DataSketches HyperLogLog (``hll_sketch_agg``),
whose state is one compact binary sketch per group (exact while a group is
small), and quantiles use Spark's
Greenwald-Khanna ``percentile_approx``; both combine on the mappers, so a hot
game costs one sketch, not one task holding its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.sources import scratch


def _distinct_estimate(col: str, lg_k: int):
    """HLL estimate of distinct non-null values; relative error about 1.04 / 2^(lg_k/2)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_distinct_games(reviews: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct game keys and reviewer keys (about 0.4% error at ``lg_k`` 16)."""
    return reviews.agg(
        _distinct_estimate("asin", lg_k).alias("games_estimate"),
        _distinct_estimate("reviewerID", lg_k).alias("reviewers_estimate"),
    )


def approx_reviewers_per_game(reviews: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct reviewers per game (about 0.8% error at ``lg_k`` 14)."""
    return (
        reviews.where(F.col("asin").isNotNull() & F.col("reviewerID").isNotNull())
        .groupBy("asin")
        .agg(_distinct_estimate("reviewerID", lg_k).alias("reviewers_estimate"))
    )


def approx_review_time_quantiles(reviews: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per game: exact review count and approximate median and 90th percentile time.

    ``accuracy`` bounds the rank error to about ``count / accuracy``; each
    returned value is one of the game's own times.
    """
    q = F.percentile_approx("unixReviewTime", [0.5, 0.9], accuracy)
    return (
        reviews.where(F.col("asin").isNotNull() & F.col("unixReviewTime").isNotNull())
        .groupBy("asin")
        .agg(F.count(F.lit(1)).alias("reviews"), q.alias("q"))
        .select("asin", "reviews", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def heavy_reviewers(reviews: DataFrame, share: float = 0.0003) -> DataFrame:
    """Reviewers who wrote at least ``share`` of all distinct documents, with counts.

    Counts are exact: documents are deduplicated by ``_id`` and counted per
    reviewer, and exact counts sit inside any estimate bound.  The reviews are
    read once; the total comes from the stored counts.
    """
    docs = reviews.where(F.col("reviewerID").isNotNull()).select("_id", "reviewerID").distinct()
    counts = scratch.written(docs.groupBy("reviewerID").agg(F.count(F.lit(1)).alias("count_estimate")), "reviewer-counts")
    total = counts.agg(F.sum("count_estimate")).first()[0] or 0
    return counts.where(F.col("count_estimate") >= F.lit(share * total))
