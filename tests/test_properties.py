"""Properties the studies must satisfy, on the tables and on generated trips."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from velostat.plans import studies as S
from velostat.queries.common import DEFAULT_PERIOD, study_trips
from velostat.queries.extra import round_trips_report_lines
from velostat.sources.reports import report_series

TRIP_SCHEMA = ("origin long, destination long, weekday int, month int, age_range long, "
               "travel_time long, user_day_code string, trip_date date, hour int")


def test_rankings_sum_to_trip_count(spark, sf001):
    trips = study_trips(spark, sf001)
    n = trips.count()
    for f in (S.departure_ranking, S.arrival_ranking):
        col = "avg_departures" if f is S.departure_ranking else "avg_arrivals"
        total = f(trips, DEFAULT_PERIOD.n_weeks).agg(F.sum(col)).first()[0]
        assert abs(total * DEFAULT_PERIOD.n_weeks - n) < 1e-6


def test_flow_is_inner_join_of_rankings(spark, sf001):
    trips = study_trips(spark, sf001)
    w = DEFAULT_PERIOD.n_weeks
    dep = {(r.station, r.weekday): r.avg_departures
           for r in S.departure_ranking(trips, w).collect()}
    arr = {(r.station, r.weekday): r.avg_arrivals for r in S.arrival_ranking(trips, w).collect()}
    flow = {(r.station, r.weekday): (r.avg_departures, r.avg_arrivals)
            for r in S.station_flow(trips, w).collect()}
    assert flow == {k: (dep[k], arr[k]) for k in dep.keys() & arr.keys()}


def test_rider_days_reconcile_when_codes_are_daily(spark, sf001):
    # keep codes seen on one date only, so a code has one weekday and month
    trips = study_trips(spark, sf001)
    daily = (trips.groupBy("user_day_code").agg(F.count_distinct("trip_date").alias("d"))
             .where("d = 1").select("user_day_code"))
    one_day = trips.join(daily, "user_day_code")
    by_day = S.unique_riders_by_weekday(one_day, 96).agg(F.sum("avg_riders")).first()[0]
    by_month = S.unique_riders_by_month(one_day, 2).agg(F.sum("avg_riders")).first()[0]
    assert abs(by_day * 96 - by_month * 2) < 1e-6


trip = st.tuples(st.integers(1, 6), st.integers(1, 6), st.integers(0, 6), st.integers(1, 12),
                 st.integers(0, 3), st.integers(-10, 5000), st.sampled_from(["a", "b", "c", "A"]),
                 st.dates(dt.date(2017, 1, 1), dt.date(2018, 12, 31)), st.integers(0, 23))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(trip, min_size=1, max_size=40), st.integers(1, 7))
def test_repartitioning_changes_nothing(spark, rows, parts):
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    for name in S.STUDIES:
        a = sorted(map(tuple, S.run_study(name, df, 16, 2).collect()))
        b = sorted(map(tuple, S.run_study(name, df.repartition(parts), 16, 2).collect()))
        assert a == b, name


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(trip, min_size=1, max_size=40))
def test_report_reads_back_to_the_study(spark, rows):
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    study = S.round_trips_by_station(df)
    lines = round_trips_report_lines(study).select(F.lit("r").alias("report"), "value")
    back = sorted((r.x, r.y) for r in report_series(lines, 1).collect())
    assert back == sorted((float(r.station), float(r.round_trips)) for r in study.collect())
