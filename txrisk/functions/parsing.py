"""Typing of the producers' raw text fields.

Producers write event times and PIN counts as text, and a few write them
badly. These expressions type such text strictly and never fail a query:
anything that is not in the accepted form becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: yyyy-MM-dd HH:mm, optionally :ss, with a space or
# a 'T' between date and time. Read as UTC wall-clock time.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?\z"

# A whole number after trimming white space.
WHOLE_NUMBER_PATTERN = r"^[+-]?\d+\z"

# An ISO calendar date written exactly yyyy-MM-dd.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text: str | Column) -> Column:
    """Event time as TIMESTAMP_NTZ, or NULL for other text and impossible dates."""
    t = _col(text)

    def part(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).try_cast("int")

    seconds = F.when(F.length(t) == 19, part(18, 2)).otherwise(F.lit(0))
    return F.when(
        t.rlike(EVENT_TIME_PATTERN),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2),
                                 part(12, 2), part(15, 2), seconds),
    )


def trimmed(text: str | Column) -> Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def pin_count(text: str | Column) -> Column:
    """PIN mistakes as BIGINT: trimmed text read as a whole number, else NULL."""
    t = trimmed(text)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("bigint"))


def normalized_country(text: str | Column) -> Column:
    """Country code trimmed and upper-cased, for comparisons across producers."""
    return F.upper(trimmed(text))


def iso_date(text: str | Column) -> Column:
    """DATE of text written exactly yyyy-MM-dd that names a real day, else NULL."""
    t = _col(text)
    return F.when(
        t.rlike(ISO_DATE_PATTERN),
        F.try_make_timestamp_ntz(F.substring(t, 1, 4).try_cast("int"),
                                 F.substring(t, 6, 2).try_cast("int"),
                                 F.substring(t, 9, 2).try_cast("int"),
                                 F.lit(0), F.lit(0), F.lit(0)).cast("date"),
    )


def is_finite(x: str | Column) -> Column:
    """True for a non-NULL double that is neither NaN nor infinite."""
    c = _col(x)
    return (c.isNotNull() & ~F.isnan(c)
            & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf"))))


def micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ (no time zone involved)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down (may be negative)."""
    us = micros(end) - micros(start)
    return F.floor(us / F.lit(60_000_000)).cast("long")
