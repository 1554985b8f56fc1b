"""Time expressions that give the same answer whatever the session time zone.

Review times are epoch seconds and run instants are timestamps.  Calendar
fields are always taken in UTC by going through whole days since the epoch
(``date_from_unix_date``), because DATE arithmetic does not depend on the
session zone while TIMESTAMP-to-DATE conversion does.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole Unix seconds of an instant, dropping fractions of a second."""
    return F.unix_seconds(_col(ts))


def epoch_to_utc_date(seconds: Column | str) -> Column:
    """The UTC calendar date holding an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(_col(seconds) / SECONDS_PER_DAY).cast("int"))


def months_before(day: Column | str, months: int = 6) -> Column:
    """The date ``months`` calendar months before ``day``.

    The day of month is kept when the target month has it and is otherwise
    clamped to the target month's last day; there is no snapping to month end
    (30 April gives 30 October).
    """
    return F.add_months(_col(day), -months)


def months_before_epoch(ts: Column | str, months: int = 6) -> Column:
    """Midnight UTC, in epoch seconds, of the date ``months`` months before the
    UTC date of instant ``ts``.  Time of day is discarded."""
    day = epoch_to_utc_date(epoch_seconds(ts))
    return F.unix_date(months_before(day, months)).cast("long") * SECONDS_PER_DAY


def utc_year(seconds: Column | str) -> Column:
    """UTC calendar year of an epoch-seconds value."""
    return F.year(epoch_to_utc_date(seconds))


def utc_month_text(seconds: Column | str) -> Column:
    """UTC calendar month of an epoch-seconds value as ``YYYY-MM``."""
    return F.date_format(epoch_to_utc_date(seconds), "yyyy-MM")


def lookback_cutoff(as_of: int, months: int = 6) -> int:
    """Driver-side twin of :func:`months_before_epoch` for a scalar run instant.

    Used to turn a job parameter into a literal so that the cutoff folds into
    the filter that is pushed into the Parquet scan.
    """
    day = _dt.datetime.fromtimestamp(as_of, tz=_dt.timezone.utc).date()
    month_index = day.year * 12 + (day.month - 1) - months
    year, month = divmod(month_index, 12)
    month += 1
    next_first = _dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - _dt.timedelta(days=1)).day
    target = _dt.date(year, month, min(day.day, last_day))
    return (target - _dt.date(1970, 1, 1)).days * SECONDS_PER_DAY
