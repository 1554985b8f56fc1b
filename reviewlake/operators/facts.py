"""The per-review statistics table the load jobs publish, and its variants.

Each review row gets its game's mean rating, newest and oldest review time and
a gapless game id that numbers the distinct game keys in code-point order.

An output row depends only on the review's game and rating, so the input is
read once and partially aggregated to one row per (game, rating) with a row
count (map-side combining absorbs popular games: a game holding a third of
all rows costs no more than any other).  That small table is checkpointed;
per-game statistics and ids (:func:`dense_ids`) are derived from it and
joined to it, and each (game, rating) row is then expanded back into exactly
as many identical rows as it stood for.  The expansion is cut into chunks
that are spread over tasks, so a hot group is generated in parallel.  Review
rows are never shuffled or joined, and repeated rows are all kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import truncate_to_long
from reviewlake.operators.ranking import dense_ids
from reviewlake.session import shared_dir

TIME = "unixReviewTime"

# Most rows one task generates from a single (game, rating) group.
EXPANSION_CHUNK = 4096


def replicate(df: DataFrame, count: str, chunk: int | None = None, partitions: int | None = None) -> DataFrame:
    """Expand each row into ``count`` identical rows (dropping ``count``).

    Counts are cut into chunks of at most ``chunk`` rows; the chunk rows are
    hash-partitioned over ``partitions`` tasks before each is expanded, so
    one large count is expanded by many tasks at once.
    """
    chunk = chunk or EXPANSION_CHUNK
    c = F.col(count)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    last_piece = F.floor((c - 1) / F.lit(chunk)).cast("long")
    pieces = df.withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), last_piece)))
    pieces = pieces.withColumn("_size", F.least(F.lit(chunk).cast("long"), c - F.col("_piece") * F.lit(chunk)))
    spread = pieces.repartition(n, *[F.col(x) for x in df.columns], F.col("_piece"))
    copies = spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))))
    return copies.drop("_piece", "_size", "_copy", count)


def rating_groups(valid: DataFrame) -> DataFrame:
    """One row per (game, rating): row count and the group's time range.

    Checkpointed, because the statistics, the ids and the expansion all read
    it; the reviews themselves are then read exactly once.
    """
    groups = valid.groupBy("asin", "overall").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(TIME).alias("latest"),
        F.min(TIME).alias("oldest"),
    )
    shared_dir(valid.sparkSession)
    return groups.checkpoint(eager=True)


def _games_from_groups(groups: DataFrame) -> DataFrame:
    return groups.groupBy("asin").agg(
        (F.sum(F.col("overall") * F.col("n")) / F.sum("n")).alias("avg_note"),
        F.max("latest").alias("latest_note"),
        F.min("oldest").alias("oldest_note"),
        F.sum("n").alias("review_count"),
    )


def game_dictionary(valid: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per-game statistics plus ``game_id``, the 1-based code-point rank of the key."""
    return dense_ids(_games_from_groups(rating_groups(valid)), "asin", "game_id", partitions)


def review_facts(valid: DataFrame, partitions: int | None = None) -> DataFrame:
    """The published table: one row per input review, in five columns.

    ``valid`` holds the kept reviews with non-null ``asin`` and a usable
    ``overall``; repeated rows are all kept.
    """
    return facts_of_groups(rating_groups(valid), partitions)


def facts_of_groups(groups: DataFrame, partitions: int | None = None) -> DataFrame:
    """:func:`review_facts` from the reviews' :func:`rating_groups`."""
    games = dense_ids(_games_from_groups(groups), "asin", "game_id", partitions)
    shaped = groups.select("asin", "overall", "n").join(games, "asin").select(
        "game_id",
        "avg_note",
        truncate_to_long("overall").alias("user_note"),
        "latest_note",
        "oldest_note",
        "n",
    )
    return replicate(shaped, "n", partitions=partitions)


def best_reviews(valid: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` best review rows, with ids numbering only the surviving games.

    Statistics come from all input rows.  Rows are ordered by the game's mean
    rating (descending), the key (ascending) and the rating (descending);
    rows tied on all three yield identical output, so the ordering works on
    (game, rating) groups: at most ``k`` groups can contribute, found by a
    per-partition top-k merged on one task, and the last one is cut to fill
    exactly ``k`` rows.
    """
    return best_of_groups(rating_groups(valid), k)


def best_of_groups(groups: DataFrame, k: int = 15) -> DataFrame:
    """:func:`best_reviews` from the reviews' :func:`rating_groups`."""
    games = _games_from_groups(groups).drop("review_count")
    order = [F.desc("avg_note"), F.asc("asin"), F.desc("overall")]
    top = groups.select("asin", "overall", "n").join(games, "asin").orderBy(*order).limit(k)
    # At most k groups remain, so ordering them in one partition is cheap.
    ranked = Window.orderBy(*order)
    before = F.coalesce(F.sum("n").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    taken = top.withColumn("take", F.least(F.col("n"), F.lit(k) - before)).where(F.col("take") > 0)
    shaped = taken.select(
        F.dense_rank().over(Window.orderBy("asin")).cast("long").alias("game_id"),
        "avg_note",
        truncate_to_long("overall").alias("user_note"),
        "latest_note",
        "oldest_note",
        "take",
    )
    return replicate(shaped, "take", partitions=1)


def game_window_stats(kept: DataFrame) -> DataFrame:
    """Attach the game's mean rating and time range to every review, keeping all fields.

    The mean skips null ratings and is NaN if any rating is NaN; rows with a
    null key get nulls.  Same aggregate-and-join plan as :func:`review_facts`.
    """
    games = kept.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.avg("overall").alias("game_avg_rating"),
        F.max(TIME).alias("game_latest_review"),
        F.min(TIME).alias("game_oldest_review"),
    )
    return kept.join(games, "asin", "left").select(*kept.columns, *games.columns[1:])
