"""Typed trip records (``movements``) and the canonical trip table.

``movements`` holds the operator's records with their original names and
nesting. :func:`canonical_trips` validates them and derives the trip row
every study reads. A record is valid when its six trip fields are non-null
and its departure time is a real calendar time of the accepted shape
(:mod:`velostat.functions.departure_time`). Repeated and re-delivered records
are kept: studies count deliveries exactly as the operator's files hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat.functions.departure_time import (calendar_fields, clock_time, event_instant,
                                               offset_minutes)
from velostat.period import StudyPeriod

CANONICAL_COLUMNS = ["trip_id", "origin", "destination", "year", "month", "weekday", "hour",
                     "trip_date", "age_range", "travel_time", "user_day_code", "source_file"]

_REQUIRED = ["idunplug_station", "idplug_station", "travel_time", "ageRange", "user_day_code"]


def departure_text() -> Column:
    """The ``$date`` text of ``unplug_hourTime`` (null if either is null)."""
    return F.col("unplug_hourTime").getField("$date")


def missing_field() -> Column:
    """True when any trip field, the time struct or its text is null."""
    cond = departure_text().isNull()
    for c in _REQUIRED:
        cond = cond | F.col(c).isNull()
    return cond


def with_clock(movements: DataFrame, *keep: str) -> DataFrame:
    """Keep ``keep`` columns and add ``clock`` (TIMESTAMP_NTZ or null). The
    parse sits in a generator, so later filters on ``clock`` do not copy
    it."""
    parsed = F.struct(clock_time(departure_text()).alias("clock"))
    return movements.select(*keep, F.inline(F.array(parsed)))


def with_event_time(movements: DataFrame, *keep: str) -> DataFrame:
    """Like :func:`with_clock`, plus ``event_time``: the departure instant
    (clock time minus its UTC offset) as a TIMESTAMP."""
    parsed = F.struct(clock_time(departure_text()).alias("clock"),
                      offset_minutes(departure_text()).alias("_offset"))
    return (movements.select(*keep, F.inline(F.array(parsed)))
            .withColumn("event_time", event_instant(F.col("clock"), F.col("_offset")))
            .drop("_offset"))


def canonical_trips(movements: DataFrame, *carried: str) -> DataFrame:
    """Valid records as canonical trip rows; invalid records are dropped.

    Columns: trip_id, origin, destination, year, month, weekday (Monday 0),
    hour, trip_date, age_range, travel_time, user_day_code, source_file.
    Calendar fields come from the clock time as written. ``carried`` columns
    of ``movements`` are kept behind them.
    """
    present = movements.where(~missing_field())
    parsed = with_clock(present, "trip_id", "idunplug_station", "idplug_station",
                        "ageRange", "travel_time", "user_day_code", "source_file", *carried)
    cal = calendar_fields(F.col("clock"))
    return (parsed.where(F.col("clock").isNotNull())
            .select(F.col("trip_id"), F.col("idunplug_station").alias("origin"),
                    F.col("idplug_station").alias("destination"),
                    cal["year"].alias("year"), cal["month"].alias("month"),
                    cal["weekday"].alias("weekday"), cal["hour"].alias("hour"),
                    cal["trip_date"].alias("trip_date"), F.col("ageRange").alias("age_range"),
                    F.col("travel_time"), F.col("user_day_code"), F.col("source_file"), *carried))


def select_files(df: DataFrame, period: StudyPeriod) -> DataFrame:
    """Rows whose ``source_file`` is a loaded file of the period.

    The filter is pushed to the Parquet scan. A file requested twice is
    read twice, as a union of monthly inputs would.
    """
    mult = period.file_multiplicity()
    if not mult:
        return df.where(F.lit(False))
    out = df.where(F.col("source_file").isin(list(mult)))
    for k in range(2, max(mult.values()) + 1):
        again = [f for f, n in mult.items() if n >= k]
        out = out.unionByName(df.where(F.col("source_file").isin(again)))
    return out


def period_trips(movements: DataFrame, period: StudyPeriod) -> DataFrame:
    """Canonical trips of the monthly files of ``period``."""
    return canonical_trips(select_files(movements, period))
