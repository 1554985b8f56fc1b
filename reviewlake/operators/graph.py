"""Graph analytics over the reviewer-game bipartite graph.

The graph is kept as its edge list, one row per distinct (reviewer, game)
link.  Iterative algorithms write the node table of every round to the session's
shared folder and read it back for the next one, so neither the plan nor recovery
after a lost executor ever replays the iteration history.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.components import connected_components
from reviewlake.operators.filters import valid_reviews
from reviewlake.operators.solver import Links, conjugate_gradient
from reviewlake.sources import scratch


def review_edges(reviews: DataFrame) -> DataFrame:
    """Distinct (reviewerID, asin) links; repeats and null ends add nothing."""
    return (
        reviews.where(F.col("asin").isNotNull() & F.col("reviewerID").isNotNull())
        .select("reviewerID", "asin")
        .distinct()
    )


# A task makes or counts about so many pairs, however many there are in all.
PAIRS_PER_TASK = 500_000


def pairs_per_key(
    links: DataFrame, key: str, item: str, extra: tuple[str, ...] = (), block: int = 1024, per_task: int = PAIRS_PER_TASK
) -> tuple[DataFrame, int]:
    """(key, item_a, item_b) with item_a < item_b for all items that share a key, with the ``extra`` columns of both.

    ``links`` has each (key, item) once.  A key with ``d`` items yields about d^2/2
    pairs, so a key with more than ``block`` items has them hashed into ceil(d / block)
    blocks, and each pair of blocks is an independent task of at most about
    ``block``^2 pairs.  Every pair is produced exactly once.

    The second result is the number of tasks that leaves each about ``per_task`` pairs.
    The pairs are made in so many at least, since a few links can make many pairs.
    """
    degree = links.groupBy(key).agg(F.count(F.lit(1)).alias("d")).where("d > 1")
    expected = degree.agg(F.sum(F.col("d") * (F.col("d") - 1) / 2)).first()[0] or 0
    tasks = math.ceil(expected / per_task) or 1
    blocks = F.greatest(F.lit(1), F.ceil(F.col("d") / F.lit(block))).cast("long")
    tagged = links.join(degree.select(key, blocks.alias("blocks")), key).withColumn("own", F.pmod(F.xxhash64(item), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))

    def side(name: str, own: str, other: str) -> DataFrame:
        columns = [F.col(c).alias(f"{c}_{name}") for c in (item, *extra)]
        return tagged.select(key, *columns, F.col("own").alias(own), every.alias(other)).repartition(tasks, key, "i", "j")

    pairs = side("a", "i", "j").join(side("b", "j", "i").hint("merge"), [key, "i", "j"])
    return pairs.where(F.col(f"{item}_a") < F.col(f"{item}_b")).drop("i", "j"), tasks


def co_reviewed_games(reviews: DataFrame, min_shared: int = 2, block: int = 1024) -> DataFrame:
    """Pairs of games (asin_a < asin_b) sharing at least ``min_shared`` reviewers.

    Games with fewer reviewers than that, and reviewers with one game left, are
    dropped before any pair is made.  Few pairs occur twice in a task that makes them,
    so they are counted only where all of a pair have come together.
    """
    edges = scratch.written(review_edges(reviews), "review-links")
    enough = edges.groupBy("asin").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_shared).select("asin")
    pairs, tasks = pairs_per_key(edges.join(enough, "asin"), "reviewerID", "asin", block=block)
    return (
        pairs.select("asin_a", "asin_b")
        .repartition(tasks, "asin_a", "asin_b")
        .groupBy("asin_a", "asin_b")
        .agg(F.count(F.lit(1)).alias("shared_reviewers"))
        .where(F.col("shared_reviewers") >= min_shared)
    )


def frequent_game_sets(ratings: DataFrame, least_people: int = 10, least_share: float = 0.1) -> DataFrame:
    """Sets of three or more games that largely the same people rated.

    At least ``least_people`` rated all games of a set, and they are at least
    ``least_share`` of those who rated any one of them.  Returns (games, game_count,
    raters), games in ascending order.  Rows without a person or game are left out,
    repeated ones add nothing.

    Both conditions fail for every larger set once they fail for a smaller one.  So sets
    grow by one game a round, from two that differ in their last game and were both
    kept, and only the people of kept sets are looked at again.
    """
    links = scratch.written(review_edges(ratings), "rating-links")
    sizes = links.groupBy("asin").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_people)
    rated = links.join(sizes, "asin").select(F.col("reviewerID").alias("person"), "asin", "n")
    largest = F.greatest("n_a", "n_b")

    def kept(grown: DataFrame) -> DataFrame:
        """(games, raters) of the sets that qualify, given a row per set and person."""
        counted = grown.groupBy("games").agg(F.count(F.lit(1)).alias("raters"), F.first("n").alias("n"))
        return counted.where((F.col("raters") >= least_people) & (F.col("raters") >= F.col("n") * least_share)).select("games", "raters")

    # Two games of very different size cannot share enough people.
    pairs, _ = pairs_per_key(rated, "person", "asin", ("n",))
    grown = pairs.where(F.least("n_a", "n_b") >= largest * least_share).select("person", F.array("asin_a", "asin_b").alias("games"), largest.alias("n"))
    found = []
    while True:
        chosen = scratch.written(kept(grown), "frequent-sets")
        if found and chosen.isEmpty():
            break
        found.append(chosen)
        people = scratch.written(grown.join(chosen.select("games"), "games"), "people-of-sets")
        split = people.select("person", F.expr("slice(games, 1, size(games) - 1)").alias("first"), F.element_at("games", -1).alias("last"), "n")
        other = split.withColumnsRenamed({"last": "next", "n": "n_next"})
        grown = split.join(other, ["person", "first"]).where("last < next").select(
            "person", F.concat("first", F.array("last", "next")).alias("games"), F.greatest("n", "n_next").alias("n")
        )
    sets = found[0].limit(0)
    for level in found[1:]:
        sets = sets.union(level)
    return sets.select("games", F.size("games").cast("long").alias("game_count"), "raters")


def dense_review_core(reviews: DataFrame, least_games: int = 5, least_reviewers: int = 5) -> DataFrame:
    """The reviews left when every reviewer has ``least_games`` games and every game ``least_reviewers`` reviewers.

    Reviewers and games below that are removed in turn until nothing more is, on
    the distinct links alone; the order does not matter.  Returns the remaining
    reviews, each _id once, with reviewer_games and game_reviewers as counted among them.
    The result may be empty.  Reviews without a reviewer or game are left out.
    """
    links = scratch.written(review_edges(reviews), "core-links")
    left, unchanged, turn = links.count(), 0, 0
    ends = (("reviewerID", least_games), ("asin", least_reviewers))
    while unchanged < len(ends):
        end, least = ends[turn % 2]
        enough = links.groupBy(end).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select(end)
        links = scratch.written(links.join(enough, end), "core-links")
        before, left = left, links.count()
        # Both ends have to pass in a row without a loss.
        unchanged = unchanged + 1 if left == before else 0
        turn += 1
    games = links.groupBy("reviewerID").agg(F.count(F.lit(1)).alias("reviewer_games"))
    people = links.groupBy("asin").agg(F.count(F.lit(1)).alias("game_reviewers"))
    once = reviews.select("_id", "asin", "reviewerID", "overall").dropDuplicates(["_id"])
    remaining = once.join(links, ["reviewerID", "asin"]).join(games, "reviewerID").join(people, "asin")
    return remaining.select("_id", "asin", "reviewerID", "overall", "reviewer_games", "game_reviewers")


def reviewer_game_components(reviews: DataFrame) -> DataFrame:
    """Connected components of the reviewer-game graph, labelled by their
    smallest game key."""
    # Games and reviewers are told apart by a first letter; games sort first.
    edges = review_edges(reviews).select(
        F.concat(F.lit("g"), "asin").alias("a"), F.concat(F.lit("r"), "reviewerID").alias("b")
    )
    labels = connected_components(edges).where(F.col("node").startswith("g"))
    games = labels.select(F.expr("substring(node, 2)").alias("asin"), F.expr("substring(component, 2)").alias("component"))
    sizes = games.groupBy("component").agg(F.count(F.lit(1)).alias("component_games"))
    return games.join(sizes, "component").select("asin", "component", "component_games")


def game_coreview_rank(reviews: DataFrame, damping: float = 0.85, relative_error: float = 1e-7) -> DataFrame:
    """Random-surfer rank of games on the co-review graph weighted by shared reviewers.

    With w(a, b) the number of reviewers of both a and b, the link from b to
    a has weight w(b, a) / W(b), W(b) = sum over c of w(b, c); games with
    W = 0 spread their rank evenly.

    Every game gets the same share from random jumps and from games without links,
    so the ranks are found up to that share and then scaled to sum to 1.  Divided by
    W they solve a symmetric system, W x - damping * (w x) = 1, in a few rounds of
    conjugate gradients.  No rank is off by more than a share of ``relative_error``.
    """
    edges = scratch.written(review_edges(reviews), "review-edges")
    degree = edges.groupBy("reviewerID").agg(F.count(F.lit(1)).alias("k"))
    weights = edges.join(degree, "reviewerID").groupBy("asin").agg(F.sum(F.col("k") - 1).alias("W"), F.count(F.lit(1)).alias("readers"))
    games = scratch.written(weights, "co-review-weights")
    # Going to a game's reviewers and back also returns to the game itself, once per reviewer.
    linked = games.where("W > 0").select(
        F.col("asin").alias("a"), (F.col("W") + damping * F.col("readers")).alias("diagonal"), F.lit(1.0).alias("right")
    )
    links = Links(edges.select(F.col("asin").alias("a"), F.col("reviewerID").alias("b"), F.lit(damping**0.5).alias("weight")))
    solved = conjugate_gradient(links, linked, relative_error)
    links.release()
    shares = games.join(solved.withColumnRenamed("a", "asin"), "asin", "left").select(
        "asin", F.when(F.col("W") > 0, F.col("W") * F.col("x")).otherwise(1.0).alias("share")
    )
    total = shares.agg(F.sum("share")).first()[0] or 1.0
    return shares.select("asin", (F.col("share") / total).alias("rank"))


def adjusted_game_ratings(reviews: DataFrame, pull: float = 5.0, largest_error: float = 1e-7) -> DataFrame:
    """Each game's mean rating, and one that allows for how generous its reviewers are elsewhere.

    A rating is modelled as the mean of all plus a value of the game plus a value of
    the reviewer.  The values make the sum of squared errors least, with ``pull``
    times the sum of their own squares added, which keeps games and reviewers with
    few reviews near the mean.  A reviewer's value is a plain average once the
    games' are known, so only these are solved for, to within ``largest_error``.

    ``reviews`` needs _id, asin, reviewerID and overall.  Rows with the same _id count
    once; those without a game, reviewer or rating are left out.
    """
    known = valid_reviews(reviews).where(F.col("reviewerID").isNotNull())
    once = known.select("_id", F.col("asin").alias("a"), F.col("reviewerID").alias("b"), "overall").dropDuplicates(["_id"])
    number = [F.sum("n").alias("n"), F.sum("s").alias("s")]
    pairs = scratch.written(once.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("s")), "rated-pairs")
    games = scratch.written(pairs.groupBy("a").agg(*number), "rated-games")
    people = scratch.written(pairs.groupBy("b").agg(*number), "raters")
    every = games.agg(*number).first()
    mean = every["s"] / every["n"] if every["n"] else 0.0

    above = F.col("s") - mean * F.col("n")
    spread = F.sqrt(F.col("n") + pull)
    scales = people.select("b", spread.alias("spread"), (above / spread).alias("value"))
    links = Links(pairs.join(scales, "b").select("a", "b", (F.col("n") / F.col("spread")).alias("weight")))
    explained = links.sums(scales.select("b", "value"), "b")
    system = games.join(explained, "a", "left").select(
        "a", (F.col("n") + pull).alias("diagonal"), (above - F.coalesce("total", F.lit(0.0))).alias("right")
    )
    values = conjugate_gradient(links, system, largest_error * pull)
    links.release()
    return games.join(values, "a").select(
        F.col("a").alias("asin"), F.col("n").alias("reviews"), (F.col("s") / F.col("n")).alias("avg_rating"),
        (F.col("x") + mean).alias("adjusted_rating"),
    )
