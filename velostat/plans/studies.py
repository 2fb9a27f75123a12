"""The nine trip studies.

Each study is a lazy DataFrame -> DataFrame function over canonical trips
(:func:`velostat.sources.movements.canonical_trips` or
:func:`velostat.sources.lines.trips_from_lines`). The station and duration
studies also accept a trip cube (:func:`study_cube`), so a full run can scan
the trips once for all of them. Rates divide by the period's
week or year count (:class:`velostat.period.StudyPeriod`). Results are
returned in report order. Every study aggregates first, so ranking, joining
and nesting touch at most one row per station, route or weekday.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.operators.aggregates import (count_by_key, distinct_count_by_key, mean_duration,
                                           per_period, trip_cube)
from velostat.operators.endpoints import endpoint_counts
from velostat.operators.nesting import nest_by_key
from velostat.operators.ranking import rank_within_group


def unique_riders_by_weekday(trips: DataFrame, n_weeks: int) -> DataFrame:
    """Distinct rider codes per weekday over the period's weeks.

    Codes change every day, so this is rider-days per weekday. Codes compare
    exactly as stored. Columns: weekday, avg_riders.
    """
    counts = distinct_count_by_key(trips, ["weekday"], "user_day_code", "riders")
    return (counts.select("weekday", per_period(F.col("riders"), n_weeks).alias("avg_riders"))
            .orderBy("weekday"))


def unique_riders_by_month(trips: DataFrame, n_years: int) -> DataFrame:
    """Distinct rider codes per month of year, pooled over the period's
    years and divided by their number. Columns: month, avg_riders."""
    counts = distinct_count_by_key(trips, ["month"], "user_day_code", "riders")
    return (counts.select("month", per_period(F.col("riders"), n_years).alias("avg_riders"))
            .orderBy("month"))


def _ranking(trips: DataFrame, side: str, n_weeks: int, measure: str) -> DataFrame:
    counts = count_by_key(trips, ["weekday", F.col(side).alias("station")], "n")
    ranked = rank_within_group(counts, ["weekday"], [F.desc("n"), F.asc("station")],
                               "station_rank")
    return (ranked.select("weekday", "station", per_period(F.col("n"), n_weeks).alias(measure),
                          "station_rank")
            .orderBy("weekday", "station_rank"))


def departure_ranking(trips: DataFrame, n_weeks: int) -> DataFrame:
    """Per weekday, every departure station with its average departures per
    week, busiest first (ties by ascending station).
    Columns: weekday, station, avg_departures, station_rank."""
    return _ranking(trips, "origin", n_weeks, "avg_departures")


def arrival_ranking(trips: DataFrame, n_weeks: int) -> DataFrame:
    """As :func:`departure_ranking` by arrival station. The weekday is that of
    the departure. Columns: weekday, station, avg_arrivals, station_rank."""
    return _ranking(trips, "destination", n_weeks, "avg_arrivals")


def station_flow(trips: DataFrame, n_weeks: int, keep_one_sided: bool = False) -> DataFrame:
    """Average weekly departures and arrivals per station and weekday.

    By default only station-weekdays with traffic in both directions are
    kept (the inner join of the two counts); ``keep_one_sided``
    keeps the others with a zero side. Both sides come from one scan and one
    shuffle. Columns: station, weekday, avg_departures, avg_arrivals.
    """
    flows = endpoint_counts(trips, "weekday")
    if not keep_one_sided:
        flows = flows.where((F.col("departures") > 0) & (F.col("arrivals") > 0))
    return (flows.select("station", "weekday",
                         per_period(F.col("departures"), n_weeks).alias("avg_departures"),
                         per_period(F.col("arrivals"), n_weeks).alias("avg_arrivals"))
            .orderBy("station", "weekday"))


def departures_arrivals_joined(trips: DataFrame) -> DataFrame:
    """Departure and arrival counts per station and weekday, joined inner:
    the two-count form of :func:`station_flow`. Both sides are aggregated
    (bounded by stations x 7) before the join."""
    dep = count_by_key(trips, [F.col("origin").alias("station"), "weekday"], "departures")
    arr = count_by_key(trips, [F.col("destination").alias("station"), "weekday"], "arrivals")
    return dep.join(arr, ["station", "weekday"], "inner").orderBy("station", "weekday")


def known_age(trips: DataFrame) -> DataFrame:
    """Trips of a known age group (code above 0)."""
    return trips.where(F.col("age_range") > 0)


def mean_duration_by_route_age(trips: DataFrame) -> DataFrame:
    """Mean duration per directed route and known age group, round trips
    included. Columns: origin, destination, age_range, avg_travel_time."""
    known = known_age(trips)
    return (known.groupBy("origin", "destination", "age_range")
            .agg(mean_duration(known).alias("avg_travel_time"))
            .orderBy("origin", "destination", "age_range"))


def mean_duration_by_weekday(trips: DataFrame) -> DataFrame:
    """Mean duration per weekday of departure, unknown ages included.
    Columns: weekday, avg_travel_time."""
    return (trips.groupBy("weekday").agg(mean_duration(trips).alias("avg_travel_time"))
            .orderBy("weekday"))


def mean_duration_by_age(trips: DataFrame) -> DataFrame:
    """Mean duration per known age group. Columns: age_range, avg_travel_time."""
    known = known_age(trips)
    return (known.groupBy("age_range").agg(mean_duration(known).alias("avg_travel_time"))
            .orderBy("age_range"))


def round_trips_by_station(trips: DataFrame) -> DataFrame:
    """Trips ending where they began, per station, as a total over the
    period, highest first (ties by ascending station).
    Columns: station, round_trips."""
    rt = trips.where(F.col("origin") == F.col("destination"))
    return (count_by_key(rt, [F.col("origin").alias("station")], "round_trips")
            .orderBy(F.desc("round_trips"), F.asc("station")))


# Nested forms: the grouped layouts of the published reports.

def departure_ranking_nested(trips: DataFrame, n_weeks: int) -> DataFrame:
    """One row per weekday: ``stations``, (station, avg_departures) by rank."""
    return nest_by_key(departure_ranking(trips, n_weeks), ["weekday"], ["station_rank"],
                       ["station", "avg_departures"], "stations").orderBy("weekday")


def arrival_ranking_nested(trips: DataFrame, n_weeks: int) -> DataFrame:
    """One row per weekday: ``stations``, (station, avg_arrivals) by rank."""
    return nest_by_key(arrival_ranking(trips, n_weeks), ["weekday"], ["station_rank"],
                       ["station", "avg_arrivals"], "stations").orderBy("weekday")


def station_flow_nested(trips: DataFrame, n_weeks: int) -> DataFrame:
    """One row per station: ``days``, its flow rows by ascending weekday."""
    return nest_by_key(station_flow(trips, n_weeks), ["station"], ["weekday"],
                       ["weekday", "avg_departures", "avg_arrivals"], "days").orderBy("station")


def mean_duration_by_route_nested(trips: DataFrame) -> DataFrame:
    """One row per directed route: ``by_age``, (age_range, avg_travel_time)
    by ascending age group."""
    return nest_by_key(mean_duration_by_route_age(trips), ["origin", "destination"],
                       ["age_range"], ["age_range", "avg_travel_time"], "by_age"
                       ).orderBy("origin", "destination")


# Keys of the trip cube: enough for every station and duration study.
CUBE_KEYS = ["origin", "destination", "weekday", "age_range"]
# Studies that need rider codes and so read the rider table.
RIDER_STUDIES = ["unique_riders_by_weekday", "unique_riders_by_month"]


def study_cube(trips: DataFrame) -> DataFrame:
    """Trips aggregated by route, weekday and age group with their count
    and duration sum: the input of every station and duration study."""
    return trip_cube(trips, CUBE_KEYS)


def rider_days(trips: DataFrame) -> DataFrame:
    """Distinct (weekday, month, rider code) rows: the input of the rider
    studies, far smaller than the trips."""
    return trips.select("weekday", "month", "user_day_code").distinct()


# The nine studies a full run publishes, in publishing order.
STUDIES = ["unique_riders_by_weekday", "unique_riders_by_month", "departure_ranking",
           "arrival_ranking", "station_flow", "mean_duration_by_route_age",
           "mean_duration_by_weekday", "mean_duration_by_age", "round_trips_by_station"]


def run_study(name: str, trips: DataFrame, n_weeks: int, n_years: int) -> DataFrame:
    """Compute one of :data:`STUDIES` by name."""
    if name == "unique_riders_by_weekday":
        return unique_riders_by_weekday(trips, n_weeks)
    if name == "unique_riders_by_month":
        return unique_riders_by_month(trips, n_years)
    if name == "departure_ranking":
        return departure_ranking(trips, n_weeks)
    if name == "arrival_ranking":
        return arrival_ranking(trips, n_weeks)
    if name == "station_flow":
        return station_flow(trips, n_weeks)
    if name == "mean_duration_by_route_age":
        return mean_duration_by_route_age(trips)
    if name == "mean_duration_by_weekday":
        return mean_duration_by_weekday(trips)
    if name == "mean_duration_by_age":
        return mean_duration_by_age(trips)
    if name == "round_trips_by_station":
        return round_trips_by_station(trips)
    raise KeyError(name)
