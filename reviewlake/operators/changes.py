"""Replaying the collection's change feed.

The current state of a document is decided by its latest effective event in
(clusterTime, change_id) order, or by the exported document if it has none:
insert, update and replace events that carry the full document set it, a
delete removes it, and an update whose document was already gone when the
event was read changes nothing.  Because only the order of events matters,
arrival order, redelivered copies and late events need no special handling:
the result is a per-document ``max_by`` over versions, a grouped aggregation
with map-side combining and no window over whole documents.

Reports that need the state *just before* an event (rating changes, which
deletes removed something) pair each version with the document's previous
one (:func:`previous_row`, which also spreads a document with a very long
history over many tasks); only documents that have events take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import is_valid_review
from reviewlake.operators.ranking import dense_ids, instants_passed, previous_row, running_sums
from reviewlake.schemas import DOCUMENT_FIELDS
from reviewlake.sources import scratch


def base_documents(reviews: DataFrame) -> DataFrame:
    """One row per distinct ``_id`` with the fields the change feed maintains."""
    return reviews.select("_id", *DOCUMENT_FIELDS).dropDuplicates(["_id"])


def effective_events(changes: DataFrame) -> DataFrame:
    """Distinct events that change a document: deletes, and the others when
    they carry the full document."""
    return changes.dropDuplicates(["change_id"]).where(
        (F.col("operationType") == "delete") | F.col("fullDocument").isNotNull()
    )


def _version(rank: int | None, time, change_id):
    return F.struct(F.lit(rank).alias("source"), time.alias("clusterTime"), change_id.alias("change_id"))


def versions(
    base: DataFrame, events: DataFrame, fields: tuple[str, ...] = DOCUMENT_FIELDS
) -> DataFrame:
    """Every version of every document: the exported one first, then each event's.

    Columns: ``_id``, ``version`` (orders versions), ``operationType`` (null
    for the exported version), ``deleted`` and the document fields (null for
    deletes).
    """
    exported = base.select(
        "_id",
        _version(0, F.lit(None).cast("timestamp"), F.lit(None).cast("long")).alias("version"),
        F.lit(None).cast("string").alias("operationType"),
        F.lit(False).alias("deleted"),
        *fields,
    )
    changed = events.select(
        F.col("documentKey").alias("_id"),
        _version(1, F.col("clusterTime"), F.col("change_id")).alias("version"),
        "operationType",
        (F.col("operationType") == "delete").alias("deleted"),
        *[F.col(f"fullDocument.{f}").alias(f) for f in fields],
    )
    return exported.unionByName(changed)


def latest_versions(all_versions: DataFrame) -> DataFrame:
    """The newest version of each document, tombstones included (``deleted``)."""
    payload = F.struct(F.col("version"), F.col("deleted"), *[F.col(f) for f in DOCUMENT_FIELDS])
    return (
        all_versions.groupBy("_id")
        .agg(F.max_by(payload, F.col("version")).alias("v"))
        .select("_id", "v.version", "v.deleted", *[f"v.{f}" for f in DOCUMENT_FIELDS])
    )


def apply_changes(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """The collection's current state after the change feed: one row per live document.

    Stored copies of a document, and redelivered copies of an event, are
    identical, so they need no separate de-duplication: the per-document
    ``max_by`` picks one of them.  The whole replay is one shuffle on ``_id``.
    """
    exported = reviews.select("_id", *DOCUMENT_FIELDS)
    events = changes.where((F.col("operationType") == "delete") | F.col("fullDocument").isNotNull())
    latest = latest_versions(versions(exported, events))
    return latest.where(~F.col("deleted")).select("_id", *DOCUMENT_FIELDS)


def _with_previous(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """Each effective event's version with the document's version just before it
    (``prev``: deleted flag, key and rating; null if the document never existed)."""
    fields = ("asin", "overall")
    slim = changes.select(
        "change_id",
        "clusterTime",
        "operationType",
        "documentKey",
        F.when(
            F.col("fullDocument").isNotNull(),
            F.struct(*[F.col(f"fullDocument.{f}").alias(f) for f in fields]),
        ).alias("fullDocument"),
    )
    events = effective_events(slim)
    touched = events.select(F.col("documentKey").alias("_id")).distinct()
    base = reviews.select("_id", *fields).dropDuplicates(["_id"]).join(touched, "_id", "left_semi")
    all_versions = versions(base, events, fields)
    state = F.struct("deleted", "asin", "overall")
    return previous_row(all_versions, "_id", "version", state, "prev").where(F.col("version.source") == 1)


def rating_change_events(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """Update and replace events that changed an existing review's rating.

    Two nulls are equal and two NaNs are equal; a null and a number differ.
    """
    replayed = _with_previous(reviews, changes)
    existed = F.col("prev").isNotNull() & ~F.col("prev.deleted")
    changed = ~F.col("prev.overall").eqNullSafe(F.col("overall"))
    return replayed.where(
        F.col("operationType").isin("update", "replace") & existed & changed
    ).select(
        F.col("version.change_id").alias("change_id"),
        F.col("version.clusterTime").alias("clusterTime"),
        F.col("_id").alias("documentKey"),
        "asin",
        F.col("prev.overall").alias("old_overall"),
        F.col("overall").alias("new_overall"),
    )


def deleted_reviews_per_game(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """How many live documents each game lost to deletes (null keys form one group)."""
    replayed = _with_previous(reviews, changes)
    counted = replayed.where(
        F.col("deleted") & F.col("prev").isNotNull() & ~F.col("prev.deleted")
    )
    return counted.groupBy(F.col("prev.asin").alias("asin")).agg(
        F.count(F.lit(1)).alias("deleted")
    )


def review_history(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every document with the time it was valid.

    Columns: ``_id``, ``version`` (from 1, going on after a delete), ``valid_from``
    (null for the exported version), ``valid_to`` (null while it is valid) and the
    document's fields.  The order of events decides, not that of their arrival, and
    redelivered events and repeated rows count once.

    Only the events' keys and times are put in order, with a document of very many
    events spread over many tasks; the documents themselves move once.
    """
    events = effective_events(changes)
    at = F.struct("clusterTime", "change_id").alias("at")
    slim = events.select(F.col("documentKey").alias("_id"), at, (F.col("operationType") != "delete").cast("long").alias("opens"))
    numbered = running_sums(slim, "_id", "at", {"opened": "opens"})
    ended = previous_row(numbered, "_id", "at", F.col("at.clusterTime"), "valid_to", after=True)
    touched = slim.groupBy("_id").agg(F.min("at").getField("clusterTime").alias("first_event"))

    exported = base_documents(reviews).join(touched, "_id", "left").select(
        "_id", F.lit(1).cast("long").alias("version"), F.lit(None).cast("timestamp").alias("valid_from"),
        F.col("first_event").alias("valid_to"), *DOCUMENT_FIELDS,
    )
    stored = reviews.select("_id").join(touched.select("_id"), "_id", "left_semi").distinct().withColumn("stored", F.lit(1))
    spans = ended.where("opens = 1").join(stored, "_id", "left").select(
        F.col("at.change_id").alias("change_id"), (F.col("opened") + 1 + F.coalesce("stored", F.lit(0))).alias("version"), "valid_to"
    )
    changed = events.join(spans, "change_id").select(
        F.col("documentKey").alias("_id"), "version", F.col("clusterTime").alias("valid_from"), "valid_to",
        *(F.col(f"fullDocument.{f}").alias(f) for f in DOCUMENT_FIELDS),
    )
    return exported.union(changed)


def collection_state_per_run(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and game: how many usable ratings the collection held at the run's instant, and their mean.

    ``history`` is that of :func:`review_history`, ``runs`` has run_id and
    logical_date.  A version counts from ``valid_from`` on and no longer at ``valid_to``.

    No review is copied once per run.  Each version adds to its game at one instant
    and takes away at another; summed per game and instant, running totals give the
    state at each instant where the game changed, and only these totals are repeated
    for the runs up to the next change.
    """
    rated = history.where(is_valid_review())
    entered = rated.select("asin", "overall", F.col("valid_from").alias("time"), F.lit(1).alias("sign"))
    left = rated.where("valid_to IS NOT NULL").select("asin", "overall", F.col("valid_to").alias("time"), F.lit(-1).alias("sign"))
    moved = entered.union(left).groupBy("asin", "time").agg(
        F.sum("sign").cast("long").alias("n"), F.sum(F.col("sign") * F.col("overall")).alias("s")
    )
    moved = scratch.written(moved, "rating-moves")
    instants = runs.select(F.col("logical_date").alias("time")).distinct()
    numbered = scratch.written(dense_ids(instants, "time", "k"), "run-instants")
    # The first instant that sees a change; what was always there is seen by the first of all.
    seen = instants_passed(moved, numbered, inclusive=False)
    steps = moved.join(seen, "time", "left").groupBy("asin", (F.coalesce("passed", F.lit(0)) + 1).alias("k")).agg(
        F.sum("n").alias("n"), F.sum("s").alias("s")
    )
    totals = running_sums(steps, "asin", "k", {"n_before": "n", "s_before": "s"})
    ranges = previous_row(totals, "asin", "k", F.col("k"), "next", after=True)
    last = numbered.count()
    held = ranges.select("asin", "k", "next", (F.col("n") + F.col("n_before")).alias("reviews"), (F.col("s") + F.col("s_before")).alias("s"))
    held = held.where((F.col("reviews") > 0) & (F.col("k") <= last))
    named = runs.select("run_id", F.col("logical_date").alias("time")).join(numbered, "time").select("run_id", "k")
    return held.withColumn("last", F.least(F.coalesce(F.col("next") - 1, F.lit(last)), F.lit(last))).select(
        "asin", "reviews", (F.col("s") / F.col("reviews")).alias("avg_rating"), F.explode(F.sequence("k", "last")).alias("k")
    ).join(named, "k").select("run_id", "asin", "reviews", "avg_rating")


def late_change_events(changes: DataFrame, min_lateness_us: int = 86_400_000_000) -> DataFrame:
    """Events whose time is more than ``min_lateness_us`` behind the newest event
    that arrived before them (arrival order is ``change_id``).

    The running maximum over arrival order is computed without sending all
    events through one task (see :func:`running_max_before`).
    """
    from reviewlake.operators.ranking import running_max_before

    distinct = changes.select("change_id", "clusterTime").dropDuplicates(["change_id"])
    withprior = running_max_before(distinct, "change_id", "clusterTime", "prior_max")
    lateness = F.unix_micros("prior_max") - F.unix_micros("clusterTime")
    return withprior.where(lateness > F.lit(min_lateness_us)).select(
        "change_id", "clusterTime", lateness.alias("lateness_us")
    )


def change_counts(changes: DataFrame, window: str = "1 hour") -> DataFrame:
    """Distinct events per event-time window (aligned to the epoch, so UTC) and
    operation type."""
    events = changes.dropDuplicates(["change_id"])
    return (
        events
        .groupBy(F.window("clusterTime", window).alias("w"), "operationType")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("window_start"), "operationType", "events")
    )


def game_inserts(changes: DataFrame, window: str = "7 days") -> DataFrame:
    """New reviews per game per event-time window, with their mean usable rating."""
    rating = F.col("fullDocument.overall")
    usable = F.when(rating.isNotNull() & ~F.isnan(rating), rating)
    events = changes.dropDuplicates(["change_id"])
    return (
        events
        .where(
            (F.col("operationType") == "insert")
            & F.col("fullDocument").isNotNull()
            & F.col("fullDocument.asin").isNotNull()
        )
        .groupBy(F.window("clusterTime", window).alias("w"), F.col("fullDocument.asin").alias("asin"))
        .agg(F.count(F.lit(1)).alias("inserts"), F.avg(usable).alias("avg_rating"))
        .select(F.col("w.start").alias("window_start"), "asin", "inserts", "avg_rating")
    )
