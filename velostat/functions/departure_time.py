"""Departure-time parsing.

The operator writes departure times as local clock time with a UTC offset,
e.g. ``2017-05-01T00:00:00.000+0200``. Weekday, month, date and hour are
taken from the clock time as written: converting to UTC would move a
Monday-midnight trip to Sunday, so the offset is never applied to them. It is
only used to compute the event instant for event-time windows.

Accepted shape: a 4-digit year, then ``-month-dayThh:mm:ss`` with one or two
digits per part, a dot and 1-6 fraction digits, then ``Z``, ``+HHMM``,
``-HHMM``, ``+HH:MM`` or ``-HH:MM``. The parts must form a real calendar time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEPARTURE_TIME_SHAPE = (
    r"^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}(Z|[+-]\d{2}:?\d{2})\z")
_OFFSET = r"(Z|[+-]\d{2}:?\d{2})\z"


def clock_time(text: Column) -> Column:
    """TIMESTAMP_NTZ of the clock time as written, or null when the text does
    not have the accepted shape or names an impossible time (30 February,
    hour 24, second 60, year 0).

    After the shape check, the text up to the fraction is cast: Spark's
    timestamp cast takes one- or two-digit parts and rejects impossible
    dates and times.
    """
    real_year = ~text.startswith("0000")
    return F.when(text.rlike(DEPARTURE_TIME_SHAPE) & real_year,
                  F.substring_index(text, ".", 1).try_cast("timestamp_ntz"))


def offset_minutes(text: Column) -> Column:
    """UTC offset in minutes (``Z`` is 0); null without an offset."""
    off = F.regexp_extract(text, _OFFSET, 1)
    digits = F.regexp_replace(off, "[+:-]", "")
    magnitude = (F.substring(digits, 1, 2).try_cast("int") * 60
                 + F.substring(digits, 3, 2).try_cast("int"))
    return (F.when(off == "Z", F.lit(0))
            .when(off.startswith("-"), -magnitude)
            .when(off.startswith("+"), magnitude))


def event_instant(clock: Column, offset_min: Column) -> Column:
    """The UTC instant of a clock time: clock time minus its offset, as a
    TIMESTAMP. Seconds are counted from 1970 as the clock shows them, so no
    session time zone, nor its clock changes, takes part."""
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), clock)
    return F.timestamp_seconds(seconds - offset_min * 60)


def calendar_fields(ts: Column) -> dict[str, Column]:
    """Year, month, weekday (Monday 0 to Sunday 6), hour and date of a
    TIMESTAMP_NTZ clock time."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "weekday": F.weekday(ts),
        "hour": F.hour(ts),
        "trip_date": F.to_date(ts),
    }
