"""Games for reviewers, from what the reviewers of their games reviewed besides."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import has_valid_rating
from reviewlake.operators.graph import co_reviewed_games
from reviewlake.operators.ranking import dense_ids
from reviewlake.sources import scratch

# So many average reviewers are added to a game's own, so that a few shared ones prove little.
DOUBT = 10


# A task scores about so many games, counted once for each reviewer.
SCORES_PER_TASK = 2_000_000


def _excess(shared: Column, n: Column, p: Column) -> Column:
    """How much likelier one of a game's ``n`` reviewers is to review another one than that one's share ``p`` says."""
    return (shared - n * p) / (n + DOUBT)


def companions(ratings: DataFrame, games: DataFrame, people: int, keep: int) -> DataFrame:
    """(place, n, others, sizes, shared): up to ``keep`` games per game that its reviewers review more than others do.

    ``ratings`` names games by their place; ``games`` has each place's number of reviewers
    n.  The three lists run in step: the others' places, their numbers of reviewers, and
    how many reviewers they share with the game.
    """
    pairs = co_reviewed_games(ratings.select("reviewerID", F.col("place").alias("asin")))
    both = F.array(
        F.struct(F.col("asin_a").alias("place"), F.col("asin_b").alias("other")),
        F.struct(F.col("asin_b").alias("place"), F.col("asin_a").alias("other")),
    )
    directed = pairs.select(F.col("shared_reviewers").cast("int").alias("shared"), F.explode(both).alias("pair")).select("pair.*", "shared")
    sizes = games.select(F.col("place").alias("other"), F.col("n").alias("size"))
    sized = directed.join(games.select("place", "n"), "place").join(sizes, "other")
    excess = _excess(F.col("shared"), F.col("n"), F.col("size") / people)
    best = Window.partitionBy("place").orderBy(F.desc("excess"), "other")
    ranked = sized.withColumn("excess", excess).where("excess > 0").withColumn("order", F.row_number().over(best))
    chosen = ranked.where(F.col("order") <= keep).groupBy("place", "n").agg(F.collect_list(F.struct("other", "size", "shared")).alias("c"))
    return chosen.select("place", "n", F.col("c.other").alias("others"), F.col("c.size").alias("sizes"), F.col("c.shared").alias("shared"))


def game_recommendations(reviews: DataFrame, k: int = 10, keep: int = 50) -> DataFrame:
    """For each reviewer, the ``k`` games they have not reviewed that they are likeliest to review, best first.

    Each game that a reviewer has reviewed speaks for every other game with that one's
    share of all reviewers, and for its ``keep`` closest companions with more, the more
    so the better it was rated.  Apart from companions only the most popular games can
    be among the best, so a reviewer with m games is scored against ``k`` + m of those
    and not against all.  Reviewers get fewer than ``k`` games only if no more are left.

    Ratings that are null or NaN and rows without reviewer or game are left out; of a
    reviewer's several ratings of a game the mean counts.  Returns reviewerID, asin,
    score (expected number of one's games' reviewers that would lead there) and rank;
    of equal scores the more popular game comes first.

    Games go by their place in order of popularity, and a rating takes its game's
    companions along as lists of numbers, which are taken apart and scored only where
    all ratings of the reviewer are.
    """
    usable = reviews.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull() & has_valid_rating())
    means = usable.select("reviewerID", "asin", "overall").repartition("reviewerID").groupBy("reviewerID", "asin").agg(F.avg("overall").alias("rating"))
    own = Window.partitionBy("reviewerID")
    counted = means.withColumn("m", F.count(F.lit(1)).over(own).cast("int")).withColumn("i", F.row_number().over(own.orderBy("asin")))
    named = scratch.written(counted, "ratings")
    total = named.agg(F.count(F.lit(1)).alias("ratings"), F.count_if(F.col("i") == 1).alias("people"), F.max("m").alias("most")).first()
    sizes = named.groupBy("asin").agg(F.count(F.lit(1)).cast("int").alias("n"))
    order = F.struct((-F.col("n")).alias("fewer"), "asin").alias("order")
    placed = dense_ids(sizes.select(order, "asin", "n"), "order", "place")
    games = scratch.written(placed.select("asin", "n", F.col("place").cast("int").alias("place")), "popular-games")
    ratings = scratch.written(named.join(games.select("asin", "place"), "asin").drop("asin"), "placed-ratings")

    tasks = math.ceil(total["ratings"] * (keep + k) / SCORES_PER_TASK) or 1
    lists = companions(ratings, games, total["people"], keep)
    led = ratings.repartition(tasks, "place").join(lists.repartition(tasks, "place").hint("merge"), "place", "left")
    together = led.repartition(tasks, "reviewerID")

    def candidate(place: Column, size: Column, more: Column, reviewed: bool = False) -> Column:
        return F.struct(place.alias("place"), size.cast("int").alias("size"), more.alias("more"), F.lit(reviewed).alias("own"))

    def companion(c: Column) -> Column:
        more = _excess(c["shared"], F.col("n"), c["sizes"] / total["people"]) * F.col("rating") / 5
        return candidate(c["others"], c["sizes"], more)

    # The first rating brings the k + 1 most popular games, each further one the next.
    popular = F.sequence(F.when(F.col("i") == 1, 1).otherwise(F.col("i") + k), F.col("i") + k)
    none = F.lit(0.0)
    candidates = F.concat(
        F.array(candidate(F.col("place"), F.lit(None), none, True)),
        F.coalesce(F.transform(F.arrays_zip("others", "sizes", "shared"), companion), F.array()),
        F.transform(popular, lambda place: candidate(place, F.lit(None), none)),
    )
    each = together.select("reviewerID", "m", F.explode(candidates).alias("c")).select("reviewerID", "m", "c.*")
    open_games = each.groupBy("reviewerID", "place").agg(
        F.max("m").alias("m"), F.max("size").alias("size"), F.sum("more").alias("more"), F.max("own").alias("own")
    ).where("NOT own")
    # No more of the popular games than the busiest reviewer needs.
    top = games.where(F.col("place") <= (total["most"] or 0) + k).select("place", F.col("n").alias("top_size"))
    known = open_games.join(F.broadcast(top), "place", "left").withColumn("size", F.coalesce("size", "top_size")).where("size IS NOT NULL")
    scored = known.select("reviewerID", "place", (F.col("m") * (F.col("size") / total["people"]) + F.col("more")).alias("score"))
    best = Window.partitionBy("reviewerID").orderBy(F.desc("score"), "place")
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= k)
    return ranked.join(games.select("place", "asin"), "place").select("reviewerID", "asin", "score", "rank")
