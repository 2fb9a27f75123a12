"""The nine studies on ten hand-checked trips, read from monthly files."""

import pytest

from tests.fixtures import GOLDEN_EXPECTED, write_golden_files
from velostat.period import StudyPeriod
from velostat.plans import studies as S
from velostat.sources.lines import read_monthly_files, trips_from_lines

PERIOD = StudyPeriod((2017, 2018), (4, 5))


@pytest.fixture(scope="module")
def golden_trips(spark, tmp_path_factory):
    folder = write_golden_files(str(tmp_path_factory.mktemp("golden")))
    return trips_from_lines(read_monthly_files(spark, folder, PERIOD, on_missing="error"))


@pytest.mark.parametrize("study", S.STUDIES)
def test_golden_study(spark, golden_trips, study):
    got = [tuple(r) for r in S.run_study(study, golden_trips, PERIOD.n_weeks,
                                         PERIOD.n_years).collect()]
    assert got == GOLDEN_EXPECTED[study]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_session_time_zone_does_not_move_trips(spark, golden_trips, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = [tuple(r) for r in S.unique_riders_by_weekday(golden_trips, 16).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == GOLDEN_EXPECTED["unique_riders_by_weekday"]


def test_nested_forms_keep_order(golden_trips):
    dep = S.departure_ranking_nested(golden_trips, 16).collect()
    assert [(r.weekday, [tuple(x) for x in r.stations]) for r in dep] == [
        (0, [(1, 0.25), (2, 0.1875)]), (1, [(3, 0.0625)]), (6, [(1, 0.0625), (2008, 0.0625)])]
    route = S.mean_duration_by_route_nested(golden_trips).where("origin = 1 AND destination = 2")
    assert [tuple(x) for x in route.first().by_age] == [(3, 450.0), (5, 900.0)]
    flow = S.station_flow_nested(golden_trips, 16).collect()
    assert [r.station for r in flow] == [1, 2, 2008]


def test_full_flow_keeps_one_sided_pairs(golden_trips):
    full = {(r.station, r.weekday): (r.avg_departures, r.avg_arrivals)
            for r in S.station_flow(golden_trips, 16, keep_one_sided=True).collect()}
    assert full[(3, 1)] == (0.0625, 0.0)
    assert full[(2008, 1)] == (0.0, 0.0625)
    inner = {(r.station, r.weekday) for r in S.station_flow(golden_trips, 16).collect()}
    assert inner == {k for k, v in full.items() if v[0] > 0 and v[1] > 0}


def test_repartitioning_changes_nothing(golden_trips):
    a = [tuple(r) for r in S.departure_ranking(golden_trips, 16).collect()]
    b = [tuple(r) for r in S.departure_ranking(golden_trips.repartition(5), 16).collect()]
    assert a == b
