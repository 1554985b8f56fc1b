"""Lasting game ids: a stored dictionary that every run extends and none rewrites.

The ids of the published table number the games of one run, so they shift when a new
game appears.  Here a game keeps the id it got from the first run that saw it.
Each batch of runs adds one version folder with the new games only; the
dictionary is all completed versions together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions import epoch_seconds
from reviewlake.operators.filters import valid_reviews
from reviewlake.operators.ranking import dense_ids, instants_passed
from reviewlake.sources import scratch
from reviewlake.sources.publish import completed_versions, replace_table

TIME = "unixReviewTime"
IDS = "asin string, game_id long, first_run long"
RUNS = "cutoff long"


def _stored(spark: SparkSession, root: str, schema: str) -> DataFrame:
    parts = [spark.read.schema(schema).parquet(path) for path in completed_versions(spark, root)]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def game_ids(spark: SparkSession, root: str) -> DataFrame:
    """The dictionary at ``root``: asin, game_id and first_run (the cutoff of the first run that saw the game)."""
    return _stored(spark, f"{root.rstrip('/')}/ids", IDS)


def extend_game_ids(reviews: DataFrame, runs: DataFrame, root: str) -> DataFrame:
    """Give ids to the games that ``runs`` (logical_date) see for the first time; returns the whole dictionary.

    A run sees the valid reviews before its instant in whole seconds.  Runs count in
    order of their instants, equal ones as one, and those that ``root`` has already
    recorded do not run again.  New games get the next free ids, in order of the run
    that sees them, then of their keys.  The runs are recorded after the ids are in
    place: a restart in between finds no new game and only records them.
    """
    spark, root = reviews.sparkSession, root.rstrip("/")
    done = _stored(spark, f"{root}/runs", RUNS)
    latest = done.agg(F.max("cutoff")).first()[0]
    cutoffs = runs.select(epoch_seconds("logical_date").alias("time")).where("time IS NOT NULL").distinct()
    if latest is not None:
        cutoffs = cutoffs.where(F.col("time") > latest)
    numbered = scratch.written(dense_ids(cutoffs, "time", "k"), "new-runs")
    if numbered.isEmpty():
        return game_ids(spark, root)
    known = game_ids(spark, root)
    seen = valid_reviews(reviews).where(F.col(TIME).isNotNull()).groupBy("asin").agg(F.min(TIME).alias("time"))
    new = scratch.written(seen.join(known.select("asin"), "asin", "left_anti"), "new-games")
    run = instants_passed(new, numbered, inclusive=True).select("time", (F.col("passed") + 1).alias("k"))
    first = new.join(run, "time").join(numbered.withColumnRenamed("time", "first_run"), "k")
    ordered = dense_ids(first.select(F.struct("first_run", "asin").alias("game")), "game", "place")
    taken = known.agg(F.coalesce(F.max("game_id"), F.lit(0))).first()[0]
    replace_table(ordered.select("game.asin", (F.col("place") + taken).alias("game_id"), "game.first_run"), f"{root}/ids")
    replace_table(numbered.select(F.col("time").alias("cutoff")), f"{root}/runs")
    return game_ids(spark, root)
