"""Daily rebuild that reads only what reached the collection since the last run.

A document's arrival time is the insertion time in the first eight hex
digits of its id, so ``_id >= object_id_floor(t)`` selects arrivals since
``t`` and, as a string range, is pushed into the Parquet scan.  The state that
a run keeps covers every valid review that arrived before its instant, whatever
the review time, but as counts: one row per game and rating for the reviews
before the run's cutoff, which all later runs count too, and one per game, rating
and time for those that only a later run may count.  The next run adds the
arrivals since the previous instant, so reviews written long ago but inserted
late are counted, and publishes exactly what a full rebuild would.  State and
arrivals split on the same id boundary, so no row is read twice or missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.values import object_id_floor
from reviewlake.operators import facts
from reviewlake.operators.filters import valid_reviews
from reviewlake.sources import read_published, replace_table, scratch

TIME = "unixReviewTime"


def _state_root(root: str) -> str:
    return f"{root.rstrip('/')}/state"


def _table_root(root: str) -> str:
    return f"{root.rstrip('/')}/published"


def _single(reviews: DataFrame, as_of: int) -> DataFrame:
    """Every valid review as a group of one; ``arrived``: whether it was there at ``as_of``."""
    return valid_reviews(reviews).where(F.col(TIME).isNotNull()).select(
        "asin",
        "overall",
        F.lit(1).cast("long").alias("n"),
        F.col(TIME).alias("latest"),
        F.col(TIME).alias("oldest"),
        (F.col("_id") < F.lit(object_id_floor(as_of))).alias("arrived"),
    )


def _merged(groups: DataFrame, *keys) -> DataFrame:
    return groups.groupBy("asin", "overall", *keys).agg(
        F.sum("n").alias("n"), F.max("latest").alias("latest"), F.min("oldest").alias("oldest")
    )


def _publish(groups: DataFrame, as_of: int, root: str) -> str:
    """Write the state after ``as_of`` and the table at that instant."""
    later = F.when(F.col("latest") >= as_of, F.col("latest")).alias("later")
    counted = scratch.written(_merged(groups, "arrived", later), "rating-groups")
    replace_table(counted.where("arrived").drop("arrived", "later"), f"{_state_root(root)}/as_of={as_of}")
    return replace_table(facts.facts_of_groups(_merged(counted.where("later IS NULL"))), _table_root(root))


def full_run(reviews: DataFrame, as_of: int, root: str) -> str:
    """First run: publish from all history and keep the state for later runs."""
    return _publish(_single(reviews, as_of), as_of, root)


def incremental_run(reviews: DataFrame, previous_as_of: int, as_of: int, root: str) -> str:
    """Later run: previous state plus arrivals since ``previous_as_of``."""
    if as_of < previous_as_of:
        raise ValueError("an incremental run cannot go back in time; use full_run")
    state = read_published(reviews.sparkSession, f"{_state_root(root)}/as_of={previous_as_of}")
    new = reviews.where(F.col("_id") >= F.lit(object_id_floor(previous_as_of)))
    return _publish(state.withColumn("arrived", F.lit(True)).unionByName(_single(new, as_of)), as_of, root)


def published(spark: SparkSession, root: str) -> DataFrame:
    return read_published(spark, _table_root(root))
