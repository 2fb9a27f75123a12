"""Keyed aggregates used by the studies.

All of them aggregate partially on the map side before the shuffle, so a
hot key (one station holding a large share of trips) costs one partial row
per task, not a skewed reduce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of a pre-aggregated trip table ("trip cube"): each row stands for
# WEIGHT trips whose durations sum to DURATION_SUM. Counting and mean helpers
# accept raw trips or such a table and give identical results.
WEIGHT = "_trips"
DURATION_SUM = "_travel_time_sum"


def is_weighted(df: DataFrame) -> bool:
    return WEIGHT in df.columns


def trip_count(df: DataFrame) -> Column:
    """Number of trips behind the rows being aggregated."""
    return F.sum(WEIGHT) if is_weighted(df) else F.count(F.lit(1))


def duration_sum(df: DataFrame) -> Column:
    return F.sum(DURATION_SUM) if is_weighted(df) else F.sum("travel_time")


def trip_cube(trips: DataFrame, keys: list[str]) -> DataFrame:
    """Trips aggregated to ``keys`` with their count and duration sum."""
    return trips.groupBy(*keys).agg(F.count(F.lit(1)).alias(WEIGHT),
                                     F.sum("travel_time").alias(DURATION_SUM))


def count_by_key(df: DataFrame, keys: list, name: str = "trips") -> DataFrame:
    """Trip count per key (rows of raw trips, or summed weights)."""
    return df.groupBy(*keys).agg(trip_count(df).alias(name))


def distinct_count_by_key(df: DataFrame, keys: list, value: str, name: str) -> DataFrame:
    """Exact number of distinct non-null ``value`` per key.

    Spark deduplicates on (key, value) first, shuffling on both, so a key
    with few values and many rows does not land in one task.
    """
    return df.groupBy(*keys).agg(F.count_distinct(value).alias(name))


def mean_of(value: str) -> Column:
    """Exact mean: a long sum over a count, divided once, as a double."""
    return F.sum(value) / F.count(F.lit(1))


def mean_duration(df: DataFrame) -> Column:
    """Exact mean trip duration of raw trips or of a trip cube."""
    return duration_sum(df) / trip_count(df)


def mean_by_key(df: DataFrame, keys: list, value: str, name: str) -> DataFrame:
    return df.groupBy(*keys).agg(mean_of(value).alias(name))


def per_period(count: Column, divisor: int) -> Column:
    """A count spread over ``divisor`` weeks or years, as a double."""
    return count.cast("double") / F.lit(float(divisor))
