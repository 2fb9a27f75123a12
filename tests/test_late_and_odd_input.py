"""Input that arrives late, in pieces, out of order or slightly malformed."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from velostat.functions.departure_time import clock_time, event_instant, offset_minutes
from velostat.operators.components import connected_components
from velostat.plans.analytics import station_day_anomalies
from velostat.plans.ingest import publish_trips
from velostat.plans.maintenance import merge_trip_corrections
from velostat.plans.network import connected_components as station_components
from velostat.queries import extra
from velostat.sources.lines import trips_from_lines
from velostat.sources.reports import report_series


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def movements(spark, folder):
    return spark.read.parquet(os.path.join(folder, "movements.parquet"))


def test_merge_takes_in_records_added_to_a_merged_file(spark, sf0001, scratch):
    whole = movements(spark, sf0001)
    early = whole.where(F.col("ingested_at") < F.lit("2018-03-15").cast("timestamp"))
    merge_trip_corrections(spark, early, scratch + "/pieces")
    pieces = merge_trip_corrections(spark, whole, scratch + "/pieces")
    once = merge_trip_corrections(spark, whole, scratch + "/once")
    key = ["trip_id", "ingested_at", "versions"]
    assert rows(pieces.select(key)) == rows(once.select(key))
    assert pieces.agg(F.sum("versions")).first()[0] == whole.count()
    log = spark.read.parquet(scratch + "/pieces/merged_files")
    before = log.count()
    merge_trip_corrections(spark, whole, scratch + "/pieces")
    assert spark.read.parquet(scratch + "/pieces/merged_files").count() == before


def test_components_of_a_long_chain_and_a_lone_station(spark):
    chain = [(n, n + 1) for n in range(40)] + [(90, 90)]
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {**{n: 0 for n in range(41)}, 90: 90}
    edges = spark.createDataFrame([(2, 1, 5), (7, 7, 1)], "src long, dst long, weight long")
    assert rows(station_components(edges)) == [(1, 1), (2, 1), (7, 7)]


def test_a_day_exactly_three_deviations_away_is_no_anomaly(spark):
    # Nine Mondays with one departure, one with eleven: 11 - 2 = 3 * sd.
    monday = dt.date(2018, 1, 1)
    trips = [(1, monday + dt.timedelta(weeks=week)) for week in range(10)]
    trips += [(1, monday)] * 10
    df = spark.createDataFrame(trips, "origin long, trip_date date")
    assert station_day_anomalies(df).count() == 0
    more = df.union(spark.createDataFrame([(1, monday)], df.schema))
    assert station_day_anomalies(more.union(spark.createDataFrame(
        [(1, monday + dt.timedelta(weeks=10))], df.schema))).count() == 1


# Made-up record for the test.
GOOD_LINE = ('{"idunplug_station": 1, "idplug_station": 2, "travel_time": 60, "ageRange": 3, '
             '"user_day_code": "made-up", "unplug_hourTime": {"$date": "2017-05-01T08:00:00.000+0200"}}')


def test_text_after_the_object_makes_a_line_invalid(spark):
    lines = [GOOD_LINE, GOOD_LINE + "]] junk }", GOOD_LINE + ',{"__end":true}]] }',
             GOOD_LINE + ',{"__end":true}', GOOD_LINE + GOOD_LINE]
    df = spark.createDataFrame([("201705_movements.json", n, line) for n, line in enumerate(lines)],
                               "source_file string, line_no long, value string")
    assert [row.line_no for row in trips_from_lines(df).collect()] == [0]


def test_a_time_followed_by_a_line_break_is_invalid(spark):
    df = spark.createDataFrame([("2017-05-01T08:00:00.000+0200",), ("2017-05-01T08:00:00.000+0200\n",)],
                               "t string")
    assert [row[0] is None for row in df.select(clock_time(F.col("t"))).collect()] == [False, True]


def test_event_times_stay_apart_when_clocks_go_back(spark):
    df = spark.createDataFrame([("2017-10-29T02:00:00.000+0200",), ("2017-10-29T02:00:00.000+0100",)],
                               "t string")
    instant = F.unix_seconds(event_instant(clock_time(F.col("t")), offset_minutes(F.col("t"))))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        first, second = (row[0] for row in df.select(instant).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (first, second) == (1509235200, 1509238800)


def test_a_report_token_that_is_no_number_fails_even_a_count(spark):
    lines = spark.createDataFrame([("r", "day 1 2.5"), ("r", "day 2 many")], "report string, value string")
    with pytest.raises(Exception, match="not a number"):
        report_series(lines).count()


def test_publishing_no_valid_trip_gives_an_empty_table(spark, sf0001, scratch):
    from velostat.period import full_years
    none = movements(spark, sf0001).where("trip_id IS NULL")
    assert publish_trips(none, full_years((2017,)), scratch + "/trips").count() == 0


def test_the_sample_does_not_depend_on_how_files_are_split(spark, sf001):
    first = extra.stratified_trip_sample(spark, sf001)
    taken = rows(first)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        assert rows(extra.stratified_trip_sample(spark, sf001)) == taken
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
