"""Value coercions and validity predicates for review fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_to_long(c: Column | str) -> Column:
    """Cast to a 64-bit integer, truncating toward zero (3.5 gives 3, -0.5 gives 0)."""
    return _col(c).cast("long")


def has_valid_rating(overall: Column | str = "overall") -> Column:
    """True when the rating is neither null nor NaN."""
    r = _col(overall)
    return r.isNotNull() & ~F.isnan(r)


def is_valid_review(asin: Column | str = "asin", overall: Column | str = "overall") -> Column:
    """A review the load jobs can publish: it has a game key and a usable rating."""
    return _col(asin).isNotNull() & has_valid_rating(overall)


def vote_count(vote: Column | str = "vote") -> Column:
    """Helpful votes read from text with thousands commas ('1,204' gives 1204); null gives 0."""
    digits = F.regexp_replace(_col(vote), ",", "")
    return F.coalesce(digits.try_cast("long"), F.lit(0).cast("long"))


def inserted_at(object_id: Column | str = "_id") -> Column:
    """Insertion time in epoch seconds: the first eight hex digits of a document id."""
    return F.conv(F.substring(_col(object_id), 1, 8), 16, 10).cast("long")


def object_id_floor(epoch: int) -> str:
    """The smallest document id inserted at or after ``epoch``.

    Ids start with the insertion time as eight lower-case hex digits, so
    ``_id >= object_id_floor(t)`` selects documents that arrived at ``t`` or
    later, and as a plain string comparison it is pushed into the Parquet scan.
    """
    return format(epoch, "08x")
