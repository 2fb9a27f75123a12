"""Approximate, sampling and text-report queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.operators.sampling import stratified_sample
from velostat.plans import approx as Ap
from velostat.plans import studies as S
from velostat.queries.common import DEFAULT_PERIOD, N_WEEKS, movements, study_trips, with_trips
from velostat.session import work_dir
from velostat.sources.movements import canonical_trips, select_files
from velostat.sinks.reports import flat_report, grouped_report, number_blocks, publish_lines, text

SAMPLE_RATE = 0.01
SAMPLE_SEED = 20170401


def approx_unique_riders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ap.approx_unique_riders_by_weekday(study_trips(spark, data_dir), N_WEEKS)


def approx_unique_riders_by_station_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ap.approx_unique_riders_by_station_month(study_trips(spark, data_dir))


def approx_duration_quantiles_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ap.approx_duration_quantiles_by_route(study_trips(spark, data_dir))


def heavy_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ap.heavy_routes(study_trips(spark, data_dir), 0.001)


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 1% sample of trips within every departure station."""
    # A row's place in its file is the same however the scan is split.
    records = select_files(movements(spark, data_dir).withColumn(
        "_row", F.xxhash64("_metadata.file_name", "_metadata.row_index")), DEFAULT_PERIOD)
    return stratified_sample(canonical_trips(records, "_row"), "origin", SAMPLE_RATE, SAMPLE_SEED,
                             row_id="_row").drop("_row")


def round_trips_report_lines(result: DataFrame) -> DataFrame:
    """The round-trip study as report lines ``line_no, value``."""
    value = F.concat(F.lit("Station "), text("station"), F.lit(" ----> round trips "),
                     text("round_trips"))
    return flat_report(result, value, [F.desc("round_trips"), F.asc("station")])


def round_trips_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the round-trip study as a flat text report and return its
    lines."""
    return publish_lines(round_trips_report_lines(S.round_trips_by_station(study_trips(spark, data_dir))),
                         work_dir(spark, "round_trips_report", fresh=False))


def departure_ranking_report_lines(result: DataFrame) -> DataFrame:
    """The departure ranking as a grouped report: per weekday a header, one
    line per station by rank, two blank lines."""
    blocks = grouped_report(
        result, ["weekday"], F.concat(F.lit("Weekday: "), text("weekday")), ["station_rank"],
        F.concat(F.lit("Departure station: "), text("station"),
                 F.lit(" ---> average departures: "), text("avg_departures")))
    return number_blocks(blocks, ["weekday"])


def departure_ranking_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the departure ranking as a grouped text report and return its
    lines."""
    return publish_lines(
        departure_ranking_report_lines(S.departure_ranking(study_trips(spark, data_dir), N_WEEKS)),
        work_dir(spark, "departure_ranking_report", fresh=False))


# The round-trip study as numbered report lines.
ROUND_TRIPS_REPORT_TEXT_SQL = with_trips("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, origin) AS INT) AS line_no,
       'Station ' || origin || ' ----> round trips ' || count(*) AS value
FROM trips WHERE origin = destination GROUP BY origin""")

# Routes carrying at least 0.1% of all trips, counted exactly.
HEAVY_ROUTES_APPROX_SQL = with_trips("""
SELECT origin, destination, CAST(count(*) AS DOUBLE) AS est_trips
FROM trips GROUP BY origin, destination
HAVING count(*) >= 0.001 * (SELECT count(*) FROM trips)""")
