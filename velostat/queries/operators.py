"""The building blocks of the studies, each run on its own over the tables.

These queries expose one step at a time (a projection, a filter, a keyed
aggregate, a sort, a scalar function, a sink) over the default period, so
that each can be checked and timed in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.functions.departure_time import clock_time
from velostat.operators.aggregates import (count_by_key, distinct_count_by_key, mean_by_key,
                                           per_period)
from velostat.operators.nesting import nest_by_key as nest
from velostat.operators.ranking import rank_within_group as rank
from velostat.plans import studies as S
from velostat.plans.jobs import publish_text_report
from velostat.queries.common import DEFAULT_PERIOD, N_WEEKS, movements, study_trips, with_trips
from velostat.queries.ingest import movement_lines
from velostat.session import work_dir
from velostat.sources.lines import line_fields, select_period_lines, trips_from_lines
from velostat.sources.movements import departure_text, missing_field, with_clock
from velostat.sources.reports import checked_numbers, tokens
from velostat.sources.tables import read_table


def project_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical trip row of every valid record of the period."""
    return study_trips(spark, data_dir)


def filter_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements records that pass validation, all their columns kept."""
    m = movements(spark, data_dir)
    return with_clock(m.where(~missing_field()), *m.columns).where(
        F.col("clock").isNotNull()).drop("clock")


def filter_known_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.known_age(study_trips(spark, data_dir))


def filter_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    t = study_trips(spark, data_dir)
    return t.where(F.col("origin") == F.col("destination"))


def filter_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines holding at least one token."""
    r = read_table(spark, data_dir, "report_lines")
    return r.where(F.size(tokens(F.col("value"))) > 0)


def join_departures_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.departures_arrivals_joined(study_trips(spark, data_dir))


def count_by_weekday_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per weekday and departure station."""
    return count_by_key(study_trips(spark, data_dir), ["weekday", "origin"], "trips")


def distinct_rider_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per weekday and rider code."""
    return study_trips(spark, data_dir).select("weekday", "user_day_code").distinct()


def count_distinct_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_count_by_key(study_trips(spark, data_dir), ["weekday"], "user_day_code",
                                 "riders")


def mean_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_by_key(study_trips(spark, data_dir), ["origin", "destination"], "travel_time",
                       "avg_travel_time")


def nest_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekday, its departure stations with trip counts, by station."""
    counts = count_by_key(study_trips(spark, data_dir), ["weekday", "origin"], "trips")
    return nest(counts, ["weekday"], ["origin"], ["origin", "trips"], "stations")


def rank_within_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = count_by_key(study_trips(spark, data_dir), ["weekday", "origin"], "trips")
    return rank(counts, ["weekday"], [F.desc("trips"), F.asc("origin")], "station_rank")


def sort_within_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.mean_duration_by_route_nested(study_trips(spark, data_dir))


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.mean_duration_by_weekday(study_trips(spark, data_dir))


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.round_trips_by_station(study_trips(spark, data_dir))


def union_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every requested month, as one table."""
    return select_period_lines(movement_lines(spark, data_dir), DEFAULT_PERIOD)


def read_trips_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips of the period's lines, undecodable lines dropped."""
    return trips_from_lines(select_period_lines(movement_lines(spark, data_dir), DEFAULT_PERIOD))


def extract_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six trip fields of every line of the period as decoded from JSON
    (null where absent or mistyped), before validation."""
    fields = line_fields(select_period_lines(movement_lines(spark, data_dir), DEFAULT_PERIOD),
                     "source_file", "line_no")
    return fields.select("source_file", "line_no", "origin", "destination", "date_text",
                         "travel_time", "age_range", "user_day_code")


def parse_local_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's departure text and its clock time (null if invalid)."""
    m = movements(spark, data_dir)
    return m.select("trip_id", "source_file", departure_text().alias("departure_text"),
                    clock_time(departure_text()).alias("clock"))


def extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return study_trips(spark, data_dir).select("trip_id", "source_file", "month")


def extract_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return study_trips(spark, data_dir).select("trip_id", "source_file", "weekday")


def normalize_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per weekday as a weekly average over the period's weeks."""
    counts = count_by_key(study_trips(spark, data_dir), ["weekday"], "trips")
    return counts.select("weekday", per_period(F.col("trips"), N_WEEKS).alias("avg_trips"))


def format_report_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean-duration-by-weekday study as report lines."""
    r = S.mean_duration_by_weekday(study_trips(spark, data_dir))
    return r.select("weekday", F.concat(F.lit("Weekday "), F.col("weekday").cast("string"),
                                        F.lit(" ----> mean duration: "),
                                        F.col("avg_travel_time").cast("string")).alias("value"))


def tokenize_report_line(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "report_lines")
    return r.select("report", "line_no", tokens(F.col("value")).alias("tokens"))


def cast_report_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last token of every non-blank report line as a number."""
    t = tokenize_report_line(spark, data_dir).where(F.size("tokens") > 0)
    return checked_numbers(t, "report", "line_no", y=F.element_at("tokens", -1))


def write_flat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mean-duration-by-weekday study as a flat text report in
    place of the previous one; its lines as written."""
    return publish_text_report(S.mean_duration_by_weekday(study_trips(spark, data_dir)),
                               "mean_duration_by_weekday", work_dir(spark, "flat_report", fresh=False))


def write_grouped_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the departure ranking as a grouped text report (one record per
    weekday block) in place of the previous one; its records as written."""
    return publish_text_report(S.departure_ranking(study_trips(spark, data_dir), N_WEEKS),
                               "departure_ranking", work_dir(spark, "grouped_report", fresh=False))


COUNT_BY_WEEKDAY_ORIGIN_SQL = with_trips(
    "SELECT weekday, origin, count(*) AS trips FROM trips GROUP BY weekday, origin")
DISTINCT_RIDER_DAYS_SQL = with_trips("SELECT DISTINCT weekday, user_day_code FROM trips")
COUNT_DISTINCT_BY_WEEKDAY_SQL = with_trips(
    "SELECT weekday, count(DISTINCT user_day_code) AS riders FROM trips GROUP BY weekday")
MEAN_BY_ROUTE_SQL = with_trips("""
SELECT origin, destination, CAST(sum(travel_time) AS DOUBLE) / count(*) AS avg_travel_time
FROM trips GROUP BY origin, destination""")
RANK_WITHIN_WEEKDAY_SQL = with_trips("""
SELECT weekday, origin, count(*) AS trips,
       CAST(row_number() OVER (PARTITION BY weekday ORDER BY count(*) DESC, origin) AS INT) AS station_rank
FROM trips GROUP BY weekday, origin""")
JOIN_DEPARTURES_ARRIVALS_SQL = with_trips("""
SELECT station, weekday, d.n AS departures, a.n AS arrivals
FROM (SELECT origin AS station, weekday, count(*) AS n FROM trips GROUP BY 1, 2) d
JOIN (SELECT destination AS station, weekday, count(*) AS n FROM trips GROUP BY 1, 2) a
USING (station, weekday)""")
FILTER_KNOWN_AGE_SQL = with_trips("SELECT * FROM trips WHERE age_range > 0")
FILTER_ROUND_TRIPS_SQL = with_trips("SELECT * FROM trips WHERE origin = destination")
PROJECT_TRIPS_SQL = with_trips("SELECT * FROM trips")
EXTRACT_MONTH_SQL = with_trips("SELECT trip_id, source_file, month FROM trips")
EXTRACT_WEEKDAY_SQL = with_trips("SELECT trip_id, source_file, weekday FROM trips")
NORMALIZE_BY_PERIOD_SQL = with_trips(
    f"SELECT weekday, count(*) / {N_WEEKS}.0 AS avg_trips FROM trips GROUP BY weekday")
