"""Per-game, per-reviewer and per-period reports over review documents.

All reports are grouped aggregations with partial (map-side) aggregation, so
a game or reviewer holding a large share of the rows is combined on every
mapper before the shuffle.  Reports that count documents rather than stored
rows first collapse copies that share an ``_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import (
    has_valid_rating,
    inserted_at,
    truncate_to_long,
    utc_month_text,
    utc_year,
    vote_count,
)
from reviewlake.operators.facts import game_dictionary
from reviewlake.operators.filters import valid_reviews
from reviewlake.operators.ranking import previous_row, running_sums

TIME = "unixReviewTime"


def documents(reviews: DataFrame) -> DataFrame:
    """One row per distinct ``_id``; stored copies of a document are identical."""
    return reviews.dropDuplicates(["_id"])


def game_stats(valid: DataFrame) -> DataFrame:
    """One row per game: id, review count, mean rating and review time range."""
    return game_dictionary(valid).select(
        "asin",
        "game_id",
        "review_count",
        F.col("avg_note").alias("avg_rating"),
        F.col("oldest_note").alias("first_review"),
        F.col("latest_note").alias("last_review"),
    )


def top_games(valid: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` best-rated games: mean rating, then review count, descending; key ascending."""
    order = [F.desc("avg_rating"), F.desc("review_count"), F.asc("asin")]
    top = (
        valid.groupBy("asin")
        .agg(F.avg("overall").alias("avg_rating"), F.count(F.lit(1)).alias("review_count"))
        .orderBy(*order)
        .limit(k)
    )
    # k rows remain, so numbering them in one partition is cheap.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        "asin",
        "avg_rating",
        "review_count",
    )


def verified_game_stats(valid: DataFrame) -> DataFrame:
    """Mean rating of verified purchases against that of all reviews, per game."""
    verified = F.coalesce(F.col("verified"), F.lit(False))
    return valid.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(verified).alias("verified_reviews"),
        F.avg("overall").alias("avg_rating"),
        F.avg(F.when(verified, F.col("overall"))).alias("verified_avg_rating"),
    )


def platform_stats(valid: DataFrame) -> DataFrame:
    """Review count, mean rating and number of games per product platform (nulls grouped)."""
    return (
        valid.select(F.col("style.Platform").alias("platform"), "asin", "overall")
        .groupBy("platform")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("overall").alias("avg_rating"),
            F.countDistinct("asin").alias("games"),
        )
    )


def game_rating_histogram(valid: DataFrame) -> DataFrame:
    """Reviews per game and whole-star rating (rating truncated toward zero)."""
    return (
        valid.groupBy("asin", truncate_to_long("overall").alias("stars"))
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def monthly_game_reviews(valid: DataFrame) -> DataFrame:
    """Review count and mean rating per game and UTC calendar month ('YYYY-MM')."""
    return (
        valid.where(F.col(TIME).isNotNull())
        .groupBy("asin", utc_month_text(TIME).alias("month"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("overall").alias("avg_rating"))
    )


def recent_game_stats(valid_before: DataFrame, lower: int) -> DataFrame:
    """Per game, mean rating since ``lower`` against the mean over all earlier time.

    ``valid_before`` holds the valid reviews before the run instant; games
    without a review since ``lower`` are left out.
    """
    recent = F.col(TIME) >= F.lit(int(lower))
    return (
        valid_before.groupBy("asin")
        .agg(
            F.count_if(recent).alias("recent_reviews"),
            F.avg(F.when(recent, F.col("overall"))).alias("recent_avg"),
            F.avg("overall").alias("all_time_avg"),
        )
        .where(F.col("recent_reviews") > 0)
        .withColumn("delta", F.col("recent_avg") - F.col("all_time_avg"))
    )


def reviewer_stats(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, distinct games, mean rating, first and last review time."""
    return (
        reviews.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull() & has_valid_rating())
        .groupBy("reviewerID")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.countDistinct("asin").alias("games"),
            F.avg("overall").alias("avg_rating"),
            F.min(TIME).alias("first_review"),
            F.max(TIME).alias("last_review"),
        )
    )


def top_reviewers(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` reviewers with the most distinct documents."""
    order = [F.desc("reviews"), F.asc("reviewerID")]
    top = (
        reviews.where(F.col("reviewerID").isNotNull())
        .select("reviewerID", "_id")
        .distinct()
        .groupBy("reviewerID")
        .agg(F.count(F.lit(1)).alias("reviews"))
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        "reviewerID",
        "reviews",
    )


def game_helpful_votes(reviews: DataFrame) -> DataFrame:
    """Helpful votes per game, read from the vote text of each distinct document."""
    docs = reviews.where(F.col("asin").isNotNull()).select("_id", "asin", "vote").distinct()
    votes = vote_count("vote")
    return docs.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("vote").alias("voted_reviews"),
        F.sum(votes).cast("long").alias("total_votes"),
        F.max(votes).cast("long").alias("max_votes"),
    )


# Validation checks in the order they are reported.
INVALID_REASONS = ("null_asin", "null_overall", "nan_overall", "null_time")


def invalid_reviews(reviews: DataFrame) -> DataFrame:
    """Every stored row the load jobs would reject or lose, with its first failing check."""
    reason = (
        F.when(F.col("asin").isNull(), "null_asin")
        .when(F.col("overall").isNull(), "null_overall")
        .when(F.isnan("overall"), "nan_overall")
        .when(F.col(TIME).isNull(), "null_time")
    )
    return reviews.select("_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def review_length_by_rating(reviews: DataFrame) -> DataFrame:
    """Review text length in code points at each whole-star rating."""
    chars = F.char_length("reviewText")
    return (
        reviews.where(has_valid_rating())
        .groupBy(truncate_to_long("overall").alias("stars"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("reviewText").alias("with_text"),
            F.avg(chars).alias("avg_chars"),
            F.max(chars).cast("long").alias("max_chars"),
        )
    )


def yearly_rating_trend(valid: DataFrame) -> DataFrame:
    """Review count, mean rating and active games per UTC calendar year."""
    return (
        valid.where(F.col(TIME).isNotNull())
        .groupBy(utc_year(TIME).alias("year"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("overall").alias("avg_rating"),
            F.countDistinct("asin").alias("games"),
        )
    )


def game_cohorts_by_first_year(valid: DataFrame) -> DataFrame:
    """Games grouped by the UTC year of their first review, with lifetime volume and mean."""
    per_game = (
        valid.where(F.col(TIME).isNotNull())
        .groupBy("asin")
        .agg(
            F.min(TIME).alias("first"),
            F.count(F.lit(1)).alias("n"),
            F.sum("overall").alias("total"),
        )
    )
    return (
        per_game.groupBy(utc_year("first").alias("first_year"))
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.sum("n").alias("reviews"),
            (F.sum("total") / F.sum("n")).alias("avg_rating"),
        )
    )


def duplicate_review_groups(reviews: DataFrame) -> DataFrame:
    """Reviews posted more than once under different ids: same reviewer, game, day and texts.

    Digests of 256 bits stand for the texts, so no text is moved.
    """
    keys = ["reviewerID", "asin", TIME, "summary", "reviewText"]
    complete = reviews.where(" AND ".join(f"{k} IS NOT NULL" for k in keys))
    digests = [F.unhex(F.sha2(F.col(k), 256)).alias(k) for k in keys[3:]]
    docs = complete.select("_id", *keys[:3], *digests).distinct()
    return (
        docs.groupBy(*keys)
        .agg(F.min("_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_id", "reviewerID", "asin", TIME, "copies")
    )


def late_arrivals(reviews: DataFrame, min_lag_seconds: int = 30 * 86400) -> DataFrame:
    """Documents inserted at least ``min_lag_seconds`` after they were written."""
    docs = reviews.where(F.col(TIME).isNotNull()).select("_id", "asin", TIME).distinct()
    lag = F.col("inserted_at") - F.col(TIME)
    return (
        docs.withColumn("inserted_at", inserted_at("_id"))
        .where(lag >= F.lit(min_lag_seconds))
        .withColumn("lag_days", F.floor(lag / 86400).cast("long"))
    )


def reviewer_repeat_games(reviews: DataFrame) -> DataFrame:
    """Reviewer and game pairs with at least two distinct documents."""
    docs = (
        reviews.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull())
        .select("_id", "reviewerID", "asin", TIME)
        .distinct()
    )
    return (
        docs.groupBy("reviewerID", "asin")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.min(TIME).alias("first_review"),
            F.max(TIME).alias("last_review"),
        )
        .where(F.col("reviews") >= 2)
    )


def game_review_gaps(reviews: DataFrame) -> DataFrame:
    """Per game, the longest gap between consecutive review times and when it began.

    Times are first collapsed to (game, time, count).  Each distinct time is
    paired with the game's previous distinct time by :func:`previous_row`,
    which spreads a game with a huge history over many tasks.  A time stored
    more than once also closes a gap of 0 starting at itself.  Ties go to the
    earliest gap; a game with one review has no gap.
    """
    rows = reviews.where(F.col("asin").isNotNull() & F.col(TIME).isNotNull())
    counts = rows.groupBy("asin", TIME).agg(F.count(F.lit(1)).alias("n"))
    paired = previous_row(counts, "asin", TIME, F.col(TIME), "prev")

    def gap(length, start):
        return F.struct(length.alias("gap"), (-start).alias("neg_start"))

    candidates = F.array(
        F.when(F.col("prev").isNotNull(), gap(F.col(TIME) - F.col("prev"), F.col("prev"))),
        F.when(F.col("n") > 1, gap(F.lit(0).cast("long"), F.col(TIME))),
    )
    best = F.max(F.array_max(F.filter(candidates, lambda c: c.isNotNull())))
    return paired.groupBy("asin").agg(F.sum("n").cast("long").alias("reviews"), best.alias("b")).select(
        "asin",
        "reviews",
        F.col("b.gap").alias("longest_gap"),
        (-F.col("b.neg_start")).alias("gap_start"),
    )


def game_review_surges(reviews: DataFrame, seconds: int = 7 * 86_400) -> DataFrame:
    """Per game, the span of ``seconds`` that drew the most reviews, and how those rated it against all others.

    Spans begin at the time of a review; the earliest of the fullest ones is taken.
    Rows with the same ``_id`` count once; those without game, time or usable rating
    are left out.  ``other_avg`` is null if all reviews are in the span.

    Reviews are first summed per game and time.  Each time then stands in its game's
    order twice, where its span begins and where it ends, and the running sums at
    both places differ by what the span holds.  A game with a third of all reviews is
    spread over many tasks, as no window has to hold a game's rows.
    """
    once = valid_reviews(reviews).where(F.col(TIME).isNotNull()).select("_id", "asin", "overall", TIME).dropDuplicates(["_id"])
    days = once.groupBy("asin", TIME).agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("s"))
    # A span ends before the reviews at its end, so ends come first.
    begins = F.struct(F.col(TIME).alias("at"), F.lit(1).alias("kind"))
    ends = F.struct((F.col(TIME) + seconds).alias("at"), F.lit(0).alias("kind"))
    marks = days.select("asin", F.col(TIME).alias("start"), "n", "s", F.explode(F.array(begins, ends)).alias("place"))
    marks = marks.select(
        "asin", "start", "place", *(F.when(F.col("place.kind") == 1, F.col(c)).otherwise(0).alias(c) for c in ("n", "s"))
    )
    summed = running_sums(marks, "asin", "place", {"n_before": "n", "s_before": "s"})
    sign = F.when(F.col("place.kind") == 1, -1).otherwise(1)
    spans = summed.groupBy("asin", "start").agg(
        F.sum(sign * F.col("n_before")).alias("held"), F.sum(sign * F.col("s_before")).alias("stars"), F.sum("n").alias("n"), F.sum("s").alias("s")
    )
    fullest = F.max_by(F.struct("start", "held", "stars"), F.struct("held", -F.col("start")))
    per_game = spans.groupBy("asin").agg(F.sum("n").alias("reviews"), F.sum("s").alias("s"), fullest.alias("surge"))
    others = F.col("reviews") - F.col("surge.held")
    return per_game.select(
        "asin",
        "reviews",
        F.col("surge.start").alias("surge_start"),
        F.col("surge.held").alias("surge_reviews"),
        (F.col("surge.stars") / F.col("surge.held")).alias("surge_avg"),
        F.when(others > 0, (F.col("s") - F.col("surge.stars")) / F.when(others > 0, others)).alias("other_avg"),
    )


def rating_cube(reviews: DataFrame) -> DataFrame:
    """Count and mean rating by platform, year and verified flag, with every subtotal.

    Where a row totals over an attribute, its ``all_`` column is true and its own column
    null; a group of reviews without that attribute has false and null.  Reviews
    without game, time or usable rating are left out, repeated rows count each time.

    Reviews are summed once to the finest groups; the subtotals are made of those.
    """
    usable = valid_reviews(reviews).where(F.col(TIME).isNotNull())
    fine = usable.groupBy(F.col("style.Platform").alias("platform"), utc_year(TIME).cast("int").alias("year"), "verified").agg(
        F.count(F.lit(1)).alias("n"), F.sum("overall").alias("s")
    )
    keys = {"platform": "all_platforms", "year": "all_years", "verified": "all_verified"}
    summed = fine.cube(*keys).agg(
        *((F.grouping(key) == 1).alias(name) for key, name in keys.items()), F.sum("n").alias("reviews"), (F.sum("s") / F.sum("n")).alias("avg_rating")
    )
    # Without any review there is no grand total either.
    return summed.where("reviews > 0").select(*(c for key, name in keys.items() for c in (name, key)), "reviews", "avg_rating")


def combined_game_ratings(reviews: DataFrame, stars: DataFrame) -> DataFrame:
    """Rate games from written reviews and star-only ratings, counting each person's latest word on a game once.

    Of a person's opinions on a game those with the latest time count, as their mean if
    there are several.  Returns people (who gave an opinion), avg_rating (the mean
    over people) and reviewers (people whose latest word includes a written review).
    Opinions without person, game, time or usable rating are left out.
    """
    columns = ["reviewerID", "asin", TIME, "overall"]
    written = reviews.select("_id", *columns).dropDuplicates(["_id"]).select(*columns, F.lit(1).alias("written"))
    opinions = valid_reviews(written.union(stars.select(*columns, F.lit(0)))).where(F.col("reviewerID").isNotNull() & F.col(TIME).isNotNull())
    at_once = opinions.groupBy("asin", "reviewerID", TIME).agg(F.avg("overall").alias("stars"), F.max("written").alias("written"))
    latest = at_once.groupBy("asin", "reviewerID").agg(F.max_by(F.struct("stars", "written"), TIME).alias("last"))
    return latest.groupBy("asin").agg(
        F.count(F.lit(1)).alias("people"), F.avg("last.stars").alias("avg_rating"), F.sum("last.written").cast("long").alias("reviewers")
    )


def rating_before_review(reviews: DataFrame) -> DataFrame:
    """For each review, the number and mean of the earlier ratings of its game and by its reviewer.

    Reviews of the same time do not see each other.  Each _id counts once; reviews
    without game, time or usable rating are left out.  Where there is nothing
    earlier, or no reviewer, the number is 0 and the mean null.

    Ratings are summed per time first, and running sums over those give what came
    before, with a game or reviewer of very many reviews spread over many tasks.
    """
    usable = valid_reviews(reviews).where(F.col(TIME).isNotNull())
    known = usable.select("_id", "asin", "reviewerID", "overall", TIME).dropDuplicates(["_id"])
    for key, name in (("asin", "game"), ("reviewerID", "reviewer")):
        per_time = known.where(F.col(key).isNotNull()).groupBy(key, TIME).agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("s"))
        number, total = f"{name}_reviews_before", f"{name}_stars_before"
        earlier = running_sums(per_time, key, TIME, {number: "n", total: "s"}).drop("n", "s")
        known = known.join(earlier, [key, TIME], "left").withColumn(number, F.coalesce(number, F.lit(0).cast("long")))
        known = known.withColumn(f"{name}_avg_before", F.when(F.col(number) > 0, F.try_divide(total, F.col(number)))).drop(total)
    return known.select(
        "_id", "overall", "game_reviews_before", "game_avg_before", "reviewer_reviews_before", "reviewer_avg_before"
    )
