"""Sittings of reviewers, kept right however late a post arrives.

Two tables grow with the stream: the posts as they came, and versions of
sessions.  A micro-batch looks up the stored sessions around its posts, finds
the spans that they form together, and counts those spans anew from the
logged posts.  A span replaces every session that it has swallowed: the
session of the same start gets a newer version, the others one marked as gone.

A session only ever grows, and so does the end in its versions.  Reading may
therefore skip versions that end before the batch's posts without bringing an
older one back, and Parquet's statistics skip most files.

Times are whole microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import has_valid_rating
from reviewlake.operators.ranking import previous_row, running_sums

POSTS_DDL = "post_id bigint, reviewerID string, at bigint, asin string, overall double"
VERSIONS_DDL = (
    "reviewerID string, start bigint, end bigint, posts bigint, games bigint, avg_rating double, "
    "live boolean, version bigint"
)
PAUSE = 30 * 60 * 1_000_000
_HOUR = 3_600_000_000


def timed_posts(posts: DataFrame) -> DataFrame:
    """Posts with a reviewer and a time."""
    kept = posts.where(F.col("reviewerID").isNotNull() & F.col("postTime").isNotNull())
    return kept.select("post_id", "reviewerID", F.unix_micros("postTime").alias("at"), "asin", "overall")


def newest(versions: DataFrame) -> DataFrame:
    """The sessions that stand: the last version of each, unless that says it is gone."""
    rest = F.struct("end", "posts", "games", "avg_rating", "live")
    last = versions.groupBy("reviewerID", "start").agg(F.max_by(rest, "version").alias("last"))
    return last.select("reviewerID", "start", "last.*").where("live").drop("live")


def grown_spans(posts: DataFrame, sessions: DataFrame, pause: int = PAUSE) -> DataFrame:
    """(reviewerID, start, end) of each span that ``posts`` form with each other and with ``sessions``.

    Spans without any of ``posts`` are left out.  Posts and sessions each open at
    their start and close ``pause`` after their end; a span lasts for as long as
    anything is open.  The running sum of what is open needs no task that holds all
    rows of a reviewer.
    """
    fresh = posts.select("reviewerID", F.col("at").alias("start"), F.col("at").alias("end")).distinct()
    spans = fresh.withColumn("fresh", F.lit(1)).unionByName(
        sessions.select("reviewerID", "start", "end", F.lit(0).alias("fresh"))
    )

    def mark(at, closes: int, step: int, fresh):
        # At equal times opening comes first, so a pause of exactly ``pause`` joins.
        place = F.struct(at.alias("at"), F.lit(closes).alias("closes"))
        return F.struct(place.alias("place"), F.lit(step).alias("step"), fresh.alias("fresh"))

    both = F.array(mark(F.col("start"), 0, 1, F.col("fresh")), mark(F.col("end") + pause, 1, -1, F.lit(0)))
    marks = spans.select("reviewerID", F.explode(both).alias("m")).groupBy("reviewerID", "m.place")
    marks = marks.agg(F.sum("m.step").alias("step"), F.sum("m.fresh").alias("fresh"))
    summed = running_sums(marks, "reviewerID", "place", {"open": "step", "seen": "fresh"})
    bounds = summed.where("open = 0 OR open + step = 0").select("reviewerID", "place", "seen")
    closed = previous_row(bounds, "reviewerID", "place", F.struct("place.at", "seen"), "closing", after=True)
    grown = closed.where("place.closes = 0 AND closing.seen > seen")
    return grown.select("reviewerID", F.col("place.at").alias("start"), (F.col("closing.at") - pause).alias("end"))


def placed(rows: DataFrame, time: str, spans: DataFrame) -> DataFrame:
    """The ``rows`` whose ``time`` lies in one of their reviewer's ``spans``, with its ``span_start`` and ``span_end``.

    Rows meet spans by the hour.  Spans lie more than half an hour apart, so at most
    two touch any hour, and a busy reviewer's rows are spread over many keys.
    """
    hours = F.explode(F.sequence(F.floor(F.col("start") / _HOUR), F.floor(F.col("end") / _HOUR)))
    hourly = spans.select(
        F.col("reviewerID").alias("who"), F.col("start").alias("span_start"), F.col("end").alias("span_end"), hours.alias("hour")
    )
    same = (F.col("reviewerID") == F.col("who")) & (F.floor(F.col(time) / _HOUR) == F.col("hour"))
    return rows.join(hourly, same & F.col(time).between(F.col("span_start"), F.col("span_end"))).drop("who", "hour")


def counted(posts: DataFrame, spans: DataFrame) -> DataFrame:
    """The sessions that ``spans`` cover, counted from their ``posts``; a ``post_id`` counts once."""
    once = placed(posts, "at", spans).dropDuplicates(["post_id"])
    rated = has_valid_rating("overall")
    per_game = once.groupBy("reviewerID", "span_start", "span_end", "asin").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(rated).alias("rated"), F.sum(F.when(rated, F.col("overall"))).alias("stars")
    )
    totals = per_game.groupBy("reviewerID", F.col("span_start").alias("start"), F.col("span_end").alias("end")).agg(
        F.sum("posts").alias("posts"), F.count("asin").alias("games"), F.sum("stars").alias("stars"), F.sum("rated").alias("rated")
    )
    return totals.select("reviewerID", "start", "end", "posts", "games", F.try_divide("stars", "rated").alias("avg_rating"))


def swallowed(sessions: DataFrame, spans: DataFrame) -> DataFrame:
    """The ``sessions`` that became part of a span with an earlier start."""
    return placed(sessions, "start", spans).where("start > span_start").select(sessions.columns)
