"""Words that set a game's reviews apart."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.sources import scratch

# A word is a run of letters, combining marks and digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def distinct_words(text: str) -> Column:
    """The different words of a text, in lower case."""
    words = F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0))
    return F.array_distinct(F.transform(words, F.lower))


def _cell(number: Column, row: Column, column: Column, total: Column) -> Column:
    """A cell's part of the log-likelihood ratio: number * ln(number / expected)."""
    return F.when(number > 0, number * F.ln(number * total / (row * column))).otherwise(0.0)


def key_terms(reviews: DataFrame, k: int = 10, per_task: int = 25_000) -> DataFrame:
    """Per game, the ``k`` words that its reviews use most beyond what all reviews would suggest.

    Words are ranked by the log-likelihood ratio of the table "of the game or not" by
    "uses the word or not", counted in reviews.  Rows with the same ``_id`` are copies and
    count once; those without game or text are left out.  A game has fewer than ``k``
    rows if fewer of its words stand out.

    Texts move once, to where the others of their game are, so that what moves on are a
    game's words and not each review's.  A task gets about ``per_task`` reviews; games
    with more are dealt over several.
    """
    docs = reviews.select("_id", "asin", "reviewText").where("asin IS NOT NULL AND reviewText IS NOT NULL")
    counted = docs.select("_id", "asin").distinct().groupBy("asin").agg(F.count(F.lit(1)).alias("of_game"))
    games = scratch.written(counted, "reviews-of-games")
    everything = games.agg(F.sum("of_game").alias("n"))
    tasks = math.ceil((everything.first()["n"] or 0) / per_task) or 1
    large = games.where(F.col("of_game") > per_task).select("asin", F.ceil(F.col("of_game") / per_task).alias("parts"))
    part = F.pmod(F.xxhash64("_id"), F.coalesce("parts", F.lit(1))).alias("part")
    dealt = docs.join(F.broadcast(large), "asin", "left").select("_id", "asin", "reviewText", part)
    once = dealt.repartition(tasks, "asin", "part").dropDuplicates(["asin", "part", "_id"])
    marked = once.select("asin", "part", F.explode(distinct_words("reviewText")).alias("word"))
    parts = marked.groupBy("asin", "part", "word").agg(F.count(F.lit(1)).alias("reviews"))
    uses = parts.select("asin", "word", "reviews").repartition(tasks, "word").groupBy("asin", "word").agg(F.sum("reviews").alias("reviews"))
    using = F.sum("reviews").over(Window.partitionBy("word")).alias("using")
    table = uses.select("asin", "word", "reviews", using).join(games, "asin").crossJoin(F.broadcast(everything))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("reviews", "n", "using", "of_game")}
    both, n, using, of_game = (F.col(c).cast("double") for c in ("reviews", "n", "using", "of_game"))
    cells = F.array(
        _cell(both, of_game, using, n),
        _cell(of_game - both, of_game, n - using, n),
        _cell(using - both, n - of_game, using, n),
        _cell(n - of_game - using + both, n - of_game, n - using, n),
    )
    # Added in order of size, the same four cells give the same score wherever they stand, so ties are ties.
    score = 2 * F.aggregate(F.sort_array(cells), F.lit(0.0), lambda total, cell: total + cell)
    above = table.where(exact["reviews"] * exact["n"] > exact["using"] * exact["of_game"])
    best = Window.partitionBy("asin").orderBy(F.desc("score"), "word")
    ranked = above.select("asin", "word", score.alias("score"), "reviews").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("asin", F.col("rank").cast("long").alias("rank"), "word", "score", "reviews")
