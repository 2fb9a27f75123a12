"""The nine studies and their nested and report forms as named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostat.plans import studies as S
from velostat.queries.common import (CANONICAL_TRIPS_SQL, N_WEEKS, N_YEARS, movements, study_trips,
                                     with_trips)
from velostat.sources.movements import canonical_trips


def canonical_trips_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid movements record as a canonical trip row, all files."""
    return canonical_trips(movements(spark, data_dir))


def unique_riders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.unique_riders_by_weekday(study_trips(spark, data_dir), N_WEEKS)


def unique_riders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.unique_riders_by_month(study_trips(spark, data_dir), N_YEARS)


def departure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.departure_ranking(study_trips(spark, data_dir), N_WEEKS)


def arrival_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.arrival_ranking(study_trips(spark, data_dir), N_WEEKS)


def station_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.station_flow(study_trips(spark, data_dir), N_WEEKS)


def station_flow_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.station_flow(study_trips(spark, data_dir), N_WEEKS, keep_one_sided=True)


def mean_duration_by_route_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.mean_duration_by_route_age(study_trips(spark, data_dir))


def mean_duration_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.mean_duration_by_weekday(study_trips(spark, data_dir))


def mean_duration_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.mean_duration_by_age(study_trips(spark, data_dir))


def round_trips_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.round_trips_by_station(study_trips(spark, data_dir))


def departure_ranking_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.departure_ranking_nested(study_trips(spark, data_dir), N_WEEKS)


def arrival_ranking_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.arrival_ranking_nested(study_trips(spark, data_dir), N_WEEKS)


def station_flow_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.station_flow_nested(study_trips(spark, data_dir), N_WEEKS)


def mean_duration_by_route_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.mean_duration_by_route_nested(study_trips(spark, data_dir))



UNIQUE_RIDERS_BY_WEEKDAY_SQL = with_trips(f"""
SELECT weekday, CAST(count(DISTINCT user_day_code) AS DOUBLE) / {N_WEEKS} AS avg_riders
FROM trips GROUP BY weekday ORDER BY weekday""")

UNIQUE_RIDERS_BY_MONTH_SQL = with_trips(f"""
SELECT month, CAST(count(DISTINCT user_day_code) AS DOUBLE) / {N_YEARS} AS avg_riders
FROM trips GROUP BY month ORDER BY month""")

DEPARTURE_RANKING_SQL = with_trips(f"""
SELECT weekday, origin AS station, CAST(count(*) AS DOUBLE) / {N_WEEKS} AS avg_departures,
       CAST(row_number() OVER (PARTITION BY weekday ORDER BY count(*) DESC, origin) AS INT) AS station_rank
FROM trips GROUP BY weekday, origin ORDER BY weekday, station_rank""")

ARRIVAL_RANKING_SQL = with_trips(f"""
SELECT weekday, destination AS station, CAST(count(*) AS DOUBLE) / {N_WEEKS} AS avg_arrivals,
       CAST(row_number() OVER (PARTITION BY weekday ORDER BY count(*) DESC, destination) AS INT) AS station_rank
FROM trips GROUP BY weekday, destination ORDER BY weekday, station_rank""")

STATION_FLOW_SQL = with_trips(f"""
SELECT station, weekday, CAST(d.n AS DOUBLE) / {N_WEEKS} AS avg_departures,
       CAST(a.n AS DOUBLE) / {N_WEEKS} AS avg_arrivals
FROM (SELECT origin AS station, weekday, count(*) AS n FROM trips GROUP BY origin, weekday) d
JOIN (SELECT destination AS station, weekday, count(*) AS n FROM trips GROUP BY destination, weekday) a
USING (station, weekday) ORDER BY station, weekday""")

STATION_FLOW_FULL_SQL = with_trips(f"""
SELECT station, weekday, CAST(coalesce(d.n, 0) AS DOUBLE) / {N_WEEKS} AS avg_departures,
       CAST(coalesce(a.n, 0) AS DOUBLE) / {N_WEEKS} AS avg_arrivals
FROM (SELECT origin AS station, weekday, count(*) AS n FROM trips GROUP BY origin, weekday) d
FULL JOIN (SELECT destination AS station, weekday, count(*) AS n FROM trips GROUP BY destination, weekday) a
USING (station, weekday) ORDER BY station, weekday""")

MEAN_DURATION_BY_ROUTE_AGE_SQL = with_trips("""
SELECT origin, destination, age_range, CAST(sum(travel_time) AS DOUBLE) / count(*) AS avg_travel_time
FROM trips WHERE age_range > 0 GROUP BY origin, destination, age_range
ORDER BY origin, destination, age_range""")

MEAN_DURATION_BY_WEEKDAY_SQL = with_trips("""
SELECT weekday, CAST(sum(travel_time) AS DOUBLE) / count(*) AS avg_travel_time
FROM trips GROUP BY weekday ORDER BY weekday""")

MEAN_DURATION_BY_AGE_SQL = with_trips("""
SELECT age_range, CAST(sum(travel_time) AS DOUBLE) / count(*) AS avg_travel_time
FROM trips WHERE age_range > 0 GROUP BY age_range ORDER BY age_range""")

ROUND_TRIPS_BY_STATION_SQL = with_trips("""
SELECT origin AS station, count(*) AS round_trips
FROM trips WHERE origin = destination GROUP BY origin ORDER BY round_trips DESC, station""")

# Every valid record of every file.
CANONICAL_TRIPS_ALL_SQL = CANONICAL_TRIPS_SQL
