"""Station, rider, calendar, quality and catalog analyses as named queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from velostat.plans import age_effect
from velostat.plans import analytics as A
from velostat.plans import catalog as C
from velostat.plans import quality as Qy
from velostat.queries.common import (CANONICAL_TRIPS_SQL, N_WEEKS, movements, study_trips,
                                     with_trips)
from velostat.sources.movements import canonical_trips
from velostat.sources.tables import read_table

# Calendar range of the period the published full study covered.
STUDY_START = dt.date(2017, 4, 1)
STUDY_END = dt.date(2018, 6, 30)


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def station_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.station_daily_counts(study_trips(spark, data_dir))


def hourly_departures_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.hourly_departures_by_station(study_trips(spark, data_dir), N_WEEKS)


def trips_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.trips_by_year_month(study_trips(spark, data_dir))


def daily_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_riders(study_trips(spark, data_dir))


def trips_per_rider_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.trips_per_rider_day(study_trips(spark, data_dir))


def round_trip_share_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.round_trip_share_by_station(study_trips(spark, data_dir))


def age_mix_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.age_mix_by_station(study_trips(spark, data_dir))


def weekday_month_age_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.weekday_month_age_cube(study_trips(spark, data_dir))


def age_effect_on_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much longer each age group rides on the same route."""
    return age_effect.age_effect_on_duration(study_trips(spark, data_dir))


def duration_median_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.duration_median_by_age(study_trips(spark, data_dir))


def route_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.route_trip_counts(study_trips(spark, data_dir))


def top_routes_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_routes_by_weekday(study_trips(spark, data_dir), k=10)


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.station_net_flow(study_trips(spark, data_dir))


def station_rolling_28d_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.station_rolling_28d_departures(study_trips(spark, data_dir))


def station_monthly_rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.station_monthly_rank_change(study_trips(spark, data_dir))


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.year_over_year_growth(study_trips(spark, data_dir))


def busiest_hour_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.busiest_hour_by_station(study_trips(spark, data_dir))


def station_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.station_day_anomalies(study_trips(spark, data_dir))


def unique_riders_calendar_divisor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct riders per weekday of trips dated April 2017 to June 2018,
    over the true number of each weekday in that range."""
    return A.unique_riders_calendar_divisor(spark, canonical_trips(movements(spark, data_dir)),
                                            STUDY_START, STUDY_END)


def repeated_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qy.repeated_trip_ids(movements(spark, data_dir))


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qy.duration_outliers(study_trips(spark, data_dir))


def late_arrivals_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qy.late_arrivals_by_file(study_trips(spark, data_dir))


def rider_code_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qy.rider_code_case_collisions(study_trips(spark, data_dir))


def station_departures_named(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.station_departures_named(study_trips(spark, data_dir), stations(spark, data_dir))


def orphan_station_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.orphan_station_refs(study_trips(spark, data_dir), stations(spark, data_dir))


def unused_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.unused_stations(study_trips(spark, data_dir), stations(spark, data_dir))


def route_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.route_speed(study_trips(spark, data_dir), stations(spark, data_dir))


_ENDPOINTS = """(SELECT origin AS station, {k} 1 AS dep, 0 AS arr FROM trips
  UNION ALL SELECT destination AS station, {k} 0 AS dep, 1 AS arr FROM trips)"""

STATION_DAILY_COUNTS_SQL = with_trips(f"""
SELECT station, trip_date, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals
FROM {_ENDPOINTS.format(k='trip_date,')} GROUP BY station, trip_date""")

HOURLY_DEPARTURES_BY_STATION_SQL = with_trips(f"""
SELECT origin AS station, weekday, hour, count(*) AS trips, count(*) / {N_WEEKS}.0 AS avg_per_week
FROM trips GROUP BY origin, weekday, hour""")

TRIPS_BY_YEAR_MONTH_SQL = with_trips("""
SELECT year, month, count(*) AS trips, count(DISTINCT user_day_code) AS riders,
       CAST(sum(travel_time) AS DOUBLE) / count(*) AS avg_travel_time
FROM trips GROUP BY year, month""")

DAILY_RIDERS_SQL = with_trips("""
SELECT trip_date, count(*) AS trips, count(DISTINCT user_day_code) AS riders
FROM trips GROUP BY trip_date""")

TRIPS_PER_RIDER_DAY_SQL = with_trips("""
SELECT n AS trips_per_day, count(*) AS rider_days
FROM (SELECT count(*) AS n FROM trips GROUP BY user_day_code, trip_date) GROUP BY n""")

ROUND_TRIP_SHARE_BY_STATION_SQL = with_trips("""
SELECT origin AS station, count(*) AS departures,
       count(*) FILTER (WHERE origin = destination) AS round_trips,
       CAST(count(*) FILTER (WHERE origin = destination) AS DOUBLE) / count(*) AS share
FROM trips GROUP BY origin""")

AGE_MIX_BY_STATION_SQL = with_trips("""
SELECT station, age_range, trips, CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY station) AS share
FROM (SELECT origin AS station, age_range, count(*) AS trips FROM trips GROUP BY origin, age_range)""")

WEEKDAY_MONTH_AGE_CUBE_SQL = with_trips("""
SELECT weekday, month, age_range, count(*) AS trips,
       CAST(sum(travel_time) AS DOUBLE) / count(*) AS avg_travel_time
FROM trips GROUP BY CUBE (weekday, month, age_range)""")

DURATION_MEDIAN_BY_AGE_SQL = with_trips("""
SELECT age_range, count(*) AS trips, CAST(quantile_cont(travel_time, 0.5) AS DOUBLE) AS median_travel_time
FROM trips GROUP BY age_range""")

ROUTE_TRIP_COUNTS_SQL = with_trips("""
SELECT origin, destination, count(*) AS trips, count(DISTINCT user_day_code) AS riders,
       CAST(sum(travel_time) AS DOUBLE) / count(*) AS avg_travel_time
FROM trips GROUP BY origin, destination""")

TOP_ROUTES_BY_WEEKDAY_SQL = with_trips("""
SELECT * FROM (
  SELECT weekday, origin, destination, count(*) AS trips,
         CAST(row_number() OVER (PARTITION BY weekday ORDER BY count(*) DESC, origin, destination) AS INT) AS route_rank
  FROM trips GROUP BY weekday, origin, destination) WHERE route_rank <= 10""")

STATION_NET_FLOW_SQL = with_trips(f"""
SELECT station, weekday, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals,
       (sum(dep) - sum(arr))::BIGINT AS net
FROM {_ENDPOINTS.format(k='weekday,')} GROUP BY station, weekday""")

STATION_ROLLING_28D_DEPARTURES_SQL = with_trips("""
SELECT station, trip_date, departures,
       sum(departures) OVER (PARTITION BY station ORDER BY trip_date
                             RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)::BIGINT AS departures_28d
FROM (SELECT origin AS station, trip_date, count(*) AS departures FROM trips GROUP BY origin, trip_date)""")

STATION_MONTHLY_RANK_CHANGE_SQL = with_trips("""
WITH r AS (
  SELECT origin AS station, year, month, count(*) AS departures,
         CAST(row_number() OVER (PARTITION BY year, month ORDER BY count(*) DESC, origin) AS INT) AS station_rank
  FROM trips GROUP BY origin, year, month)
SELECT a.station, a.year, a.month, a.departures, a.station_rank, b.station_rank AS prev_rank
FROM r a LEFT JOIN r b ON a.station = b.station
  AND b.year * 12 + b.month = a.year * 12 + a.month - 1""")

YEAR_OVER_YEAR_GROWTH_SQL = with_trips("""
SELECT month, trips_2017, trips_2018, CAST(trips_2018 AS DOUBLE) / trips_2017 - 1 AS growth
FROM (SELECT month, count(*) FILTER (WHERE year = 2017) AS trips_2017,
             count(*) FILTER (WHERE year = 2018) AS trips_2018 FROM trips GROUP BY month)
WHERE trips_2017 > 0 AND trips_2018 > 0""")

BUSIEST_HOUR_BY_STATION_SQL = with_trips("""
SELECT station, hour, trips, share FROM (
  SELECT origin AS station, hour, count(*) AS trips,
         CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY origin) AS share,
         row_number() OVER (PARTITION BY origin ORDER BY count(*) DESC, hour) AS r
  FROM trips GROUP BY origin, hour) WHERE r = 1""")

STATION_DAY_ANOMALIES_SQL = with_trips("""
SELECT station, trip_date, departures, mean, sd, (departures - mean) / sd AS z FROM (
  SELECT *, avg(departures) OVER w AS mean, stddev_pop(departures) OVER w AS sd,
         count(*) OVER w AS n, CAST(sum(departures) OVER w AS HUGEINT) AS s,
         CAST(sum(departures * departures) OVER w AS HUGEINT) AS q FROM (
    SELECT origin AS station, trip_date, count(*) AS departures, isodow(trip_date) AS wd
    FROM trips GROUP BY origin, trip_date)
  WINDOW w AS (PARTITION BY station, wd))
WHERE n * q > s * s AND (n * departures - s) * (n * departures - s) > 9 * (n * q - s * s)""")

UNIQUE_RIDERS_CALENDAR_DIVISOR_SQL = f"""
WITH trips AS ({CANONICAL_TRIPS_SQL}),
days AS (SELECT CAST(isodow(d) - 1 AS INT) AS weekday, CAST(count(*) AS INT) AS days
         FROM range(DATE '2017-04-01', DATE '2018-07-01', INTERVAL 1 DAY) t(d) GROUP BY 1)
SELECT weekday, days, CAST(count(DISTINCT user_day_code) AS DOUBLE) / days AS avg_riders
FROM trips JOIN days USING (weekday)
WHERE trip_date BETWEEN DATE '2017-04-01' AND DATE '2018-06-30'
GROUP BY weekday, days"""

REPEATED_TRIP_IDS_SQL = """
SELECT trip_id, sum(n) AS rows, count(*) AS versions FROM (
  SELECT trip_id, count(*) AS n FROM movements
  GROUP BY trip_id, idunplug_station, idplug_station, unplug_hourTime, travel_time, ageRange,
           user_day_code, idunplug_base, idplug_base, user_type, zip_code, source_file, ingested_at)
GROUP BY trip_id HAVING sum(n) >= 2"""

DURATION_OUTLIERS_SQL = with_trips("""
SELECT trip_id, origin, destination, trip_date, travel_time,
       CASE WHEN travel_time < 0 THEN 'negative' ELSE 'over_a_day' END AS reason
FROM trips WHERE travel_time < 0 OR travel_time > 86400""")

LATE_ARRIVALS_BY_FILE_SQL = with_trips("""
SELECT source_file, count(*) AS trips,
       count(*) FILTER (WHERE year * 100 + month < CAST(substr(source_file, 1, 6) AS INT)) AS late_trips,
       CAST(count(*) FILTER (WHERE year * 100 + month < CAST(substr(source_file, 1, 6) AS INT)) AS DOUBLE)
         / count(*) AS share_late
FROM trips GROUP BY source_file""")

RIDER_CODE_CASE_COLLISIONS_SQL = with_trips("""
SELECT lower(user_day_code) AS code_lower, count(DISTINCT user_day_code) AS variants, count(*) AS trips
FROM trips GROUP BY lower(user_day_code) HAVING count(DISTINCT user_day_code) >= 2""")

_CATALOG = "(SELECT DISTINCT ON (station_id) * FROM stations)"

STATION_DEPARTURES_NAMED_SQL = with_trips(f"""
SELECT d.station, regexp_replace(s.name, '^\\s+|\\s+$', '', 'g') AS name, s.district, d.departures
FROM (SELECT origin AS station, count(*) AS departures FROM trips GROUP BY origin) d
LEFT JOIN {_CATALOG} s ON s.station_id = d.station""")

ORPHAN_STATION_REFS_SQL = with_trips(f"""
SELECT station, sum(dep)::BIGINT AS as_origin, sum(arr)::BIGINT AS as_destination
FROM {_ENDPOINTS.format(k='')}
WHERE station NOT IN (SELECT station_id FROM stations) GROUP BY station""")

UNUSED_STATIONS_SQL = with_trips(f"""
SELECT station_id, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name, active FROM {_CATALOG}
WHERE station_id NOT IN (SELECT origin FROM trips) AND station_id NOT IN (SELECT destination FROM trips)""")

ROUTE_SPEED_SQL = with_trips(f"""
WITH pos AS (SELECT station_id, latitude, longitude FROM {_CATALOG}
             WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
r AS (SELECT origin, destination, count(*) AS trips, sum(travel_time) AS seconds FROM trips
      WHERE origin <> destination AND travel_time > 0 GROUP BY origin, destination)
SELECT origin, destination, dist AS distance_km, trips, dist / (seconds / trips / 3600.0) AS avg_speed_kmh
FROM (SELECT r.*, 2 * 6371.0 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS dist
      FROM r JOIN pos a ON a.station_id = r.origin JOIN pos b ON b.station_id = r.destination)""")
