"""Event-time expressions over the raw ``ts`` text of a rating.

``ts`` is kept as delivered text because it may be empty, ``n/a``, padded,
written with ``.0``, in milliseconds or absurdly large.  A value is readable
when, with surrounding white space removed, it is an optionally signed run of
decimal digits whose value lies in the range of calendar years 1 to 9999.
Everything here is computed in UTC with integer arithmetic on days, so no
result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unix seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the readable range.
MIN_EVENT_SECOND = -62135596800
MAX_EVENT_SECOND = 253402300799

SECONDS_PER_DAY = 86400
WHITE_SPACE = " \t\n\v\f\r"
UNKNOWN = "unknown"
_SECONDS = rf"\A[{WHITE_SPACE}]*+[+-]?[0-9]++[{WHITE_SPACE}]*+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_second(ts: Column | str) -> Column:
    """Unix seconds of a readable ``ts``, else null.

    Spark's cast from text to a 64-bit integer ignores white space around the
    digits and rejects values beyond 64 bits.  It would also ignore other control
    characters, so the pattern names what may stand there.  It is only tried on
    what the cast accepts, and never trims: trimming costs more than all the rest.
    The range check bounds the value to years 1-9999.
    """
    text = _col(ts)
    secs = text.try_cast("bigint")
    return F.when(secs.between(MIN_EVENT_SECOND, MAX_EVENT_SECOND) & text.rlike(_SECONDS), secs)


def event_time(ts: Column | str) -> Column:
    """Readable ``ts`` as a timestamp (an instant), else null."""
    return F.timestamp_seconds(event_second(ts))


def seconds_to_date(secs: Column) -> Column:
    """UTC calendar date of Unix seconds, by whole-day arithmetic."""
    days = F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def event_date(ts: Column | str) -> Column:
    """UTC calendar day of a readable ``ts``, else null."""
    return seconds_to_date(event_second(ts))


def rating_year(ts: Column | str) -> Column:
    """UTC calendar year of ``ts`` as text such as ``'2021'``; ``'unknown'`` if unreadable."""
    year = F.year(event_date(ts)).cast("string")
    return F.coalesce(year, F.lit(UNKNOWN))


def rating_month(ts: Column | str) -> Column:
    """UTC year and month of ``ts`` as ``'YYYY-MM'``; ``'unknown'`` if unreadable."""
    return F.coalesce(month_text(event_date(ts)), F.lit(UNKNOWN))


def month_text(day: Column) -> Column:
    """``'YYYY-MM'`` of a date column (null stays null)."""
    return F.concat(
        F.lpad(F.year(day).cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(F.month(day).cast("string"), 2, "0"),
    )
