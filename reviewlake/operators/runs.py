"""Operators over run instants: cutoffs, per-run statistics and run-to-run deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import epoch_seconds, epoch_to_utc_date, months_before
from reviewlake.operators.ranking import dense_ids, instants_passed
from reviewlake.session import shared_dir
from reviewlake.sources import scratch

TIME = "unixReviewTime"


def run_cutoffs(runs: DataFrame, default_months: int = 6) -> DataFrame:
    """Per run: its instant in epoch seconds, its lookback cutoff and the cutoff it uses.

    The lookback cutoff is midnight UTC of the date ``default_months``
    calendar months before the run's UTC date (day clamped to the month's
    length).  A run that asked for just that lookback uses it; any other cuts
    at its own instant.
    """
    as_of = epoch_seconds("logical_date")
    day = epoch_to_utc_date(as_of)

    def midnight(d):
        return F.unix_date(d).cast("long") * 86400

    lookback = midnight(months_before(day, default_months))
    return runs.select(
        "run_id",
        as_of.alias("as_of_epoch"),
        lookback.alias("lookback_cutoff"),
        F.when(F.col("lookback_months") == default_months, lookback).otherwise(as_of).alias("cutoff"),
    )


def game_stats_per_run(valid: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and game: count, mean rating and newest time of the game's reviews
    strictly before the run instant.

    A cross join of reviews with runs would copy every review once per run.
    Instead the distinct run instants cut the time axis into intervals; the
    game's rows are summed per interval, running totals are taken per game over
    its intervals, and each running total is fanned out to exactly the runs for
    which it is the latest one.  There may be any number of runs.
    """
    instants = runs.select("run_id", epoch_seconds("logical_date").alias("time"))
    numbered = scratch.written(dense_ids(instants.where("time IS NOT NULL").select("time").distinct(), "time", "k"), "run-instants")
    last = numbered.count()
    per_time = valid.where(F.col(TIME).isNotNull()).groupBy("asin", F.col(TIME).alias("time")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("overall").alias("s")
    )
    per_time = scratch.written(per_time, "ratings-per-time")
    passed = instants_passed(per_time, numbered, inclusive=True)
    # Interval j lies after j instants; the runs from number j + 1 on see it.
    per_interval = per_time.join(passed.withColumnRenamed("passed", "j"), "time").where(F.col("j") < last)
    per_interval = per_interval.groupBy("asin", "j").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.max("time").alias("latest_review"))
    by_game = Window.partitionBy("asin").orderBy("j")
    running = by_game.rowsBetween(Window.unboundedPreceding, 0)
    totals = per_interval.select(
        "asin",
        F.sum("n").over(running).alias("review_count"),
        F.sum("s").over(running).alias("s"),
        "latest_review",
        F.sequence(F.col("j") + 1, F.coalesce(F.lead("j").over(by_game), F.lit(last))).alias("seen_by"),
    )
    totals = totals.withColumn("k", F.explode("seen_by"))
    return totals.join(instants.join(numbered, "time").select("run_id", "k"), "k").select(
        "run_id", "asin", "review_count", (F.col("s") / F.col("review_count")).alias("avg_rating"), "latest_review"
    )


def cutoff_delta(valid: DataFrame, c1: int, c2: int) -> DataFrame:
    """What the run at ``c2`` adds per game over the run at ``c1``."""
    before = F.col(TIME) < F.lit(c1)
    return (
        valid.where(F.col(TIME) < F.lit(c2))
        .groupBy("asin")
        .agg(
            F.count_if(~before).alias("new_reviews"),
            (F.count_if(before) == 0).alias("new_game"),
            F.avg(F.when(before, F.col("overall"))).alias("avg_before"),
            F.avg("overall").alias("avg_after"),
        )
        .where(F.col("new_reviews") > 0)
    )


def published_run_diff(valid: DataFrame, c1: int, c2: int) -> DataFrame:
    """Game-by-game comparison of the tables published at ``c1`` and ``c2``."""
    before = F.col(TIME) < F.lit(c1)
    per_game = (
        valid.where(F.col(TIME) < F.lit(c2))
        .groupBy("asin")
        .agg(
            F.count_if(before).alias("reviews_before"),
            F.count(F.lit(1)).alias("reviews_after"),
            F.avg(F.when(before, F.col("overall"))).alias("avg_before"),
            F.avg("overall").alias("avg_after"),
        )
    )
    shared_dir(valid.sparkSession)
    per_game = per_game.checkpoint(eager=True)
    ids_after = dense_ids(per_game, "asin", "id_after")
    ids_before = dense_ids(per_game.where(F.col("reviews_before") > 0).select("asin"), "asin", "id_before")
    return ids_after.join(ids_before, "asin", "left").select(
        "asin",
        "id_before",
        "id_after",
        "reviews_before",
        "reviews_after",
        "avg_before",
        "avg_after",
        (F.col("id_after") - F.col("id_before")).alias("id_shift"),
    )
