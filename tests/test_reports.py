"""Text reports and reading them back as series."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tests.brute import clock
from tests.fixtures import write_golden_files
from velostat.period import StudyPeriod
from velostat.plans import studies as S
from velostat.queries import operators
from velostat.queries.extra import departure_ranking_report_lines, round_trips_report_lines
from velostat.sources.lines import read_monthly_files, trips_from_lines
from velostat.sources.reports import read_report_files, report_series


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = write_golden_files(str(tmp_path_factory.mktemp("rep")))
    return trips_from_lines(read_monthly_files(spark, folder, StudyPeriod((2017, 2018), (4, 5))))


def test_round_trip_report_reads_back_to_the_study(spark, golden, tmp_path):
    study = S.round_trips_by_station(golden)
    lines = round_trips_report_lines(study)
    assert [r.value for r in lines.orderBy("line_no").collect()] == [
        "Station 1 ----> round trips 2", "Station 2 ----> round trips 2",
        "Station 2008 ----> round trips 1"]
    path = str(tmp_path / "rt")
    lines.orderBy("line_no").select("value").coalesce(1).write.text(path)
    back = read_report_files(spark, [path], pos=1).collect()
    assert sorted((r.x, r.y) for r in back) == sorted(
        (float(r.station), float(r.round_trips)) for r in study.collect())


def test_grouped_report_layout(golden):
    lines = [r.value for r in departure_ranking_report_lines(
        S.departure_ranking(golden, 16)).orderBy("line_no").collect()]
    assert lines[:5] == ["Weekday: 0", "Departure station: 1 ---> average departures: 0.25",
                         "Departure station: 2 ---> average departures: 0.1875", "", ""]
    assert len(lines) == 3 * 3 + 5


def test_series_rules(spark):
    # made-up report lines with doubled spaces, blanks, CR and exponent form
    rows = [("r", "Weekday  3 ----> mean 1.2E+03\r"), ("r", "   "), ("r", ""),
            ("r", "Weekday 1 ----> mean -5"), ("r", "Weekday\t2 ----> mean .5")]
    df = spark.createDataFrame(rows, "report string, value string")
    assert [(r.x, r.y) for r in report_series(df, 1).collect()] == [(1.0, -5.0), (2.0, 0.5),
                                                                      (3.0, 1200.0)]


def test_series_fails_on_non_numeric_token(spark):
    df = spark.createDataFrame([("r", "Weekday x ----> 3")], "report string, value string")
    with pytest.raises(PySparkException, match="not a number"):
        report_series(df, 1).collect()


def test_report_building_blocks(spark, sf001):
    """Valid records, tokens and report lines against plain Python."""
    records = spark.read.parquet(f"{sf001}/movements.parquet").collect()
    fields = ["idunplug_station", "idplug_station", "travel_time", "ageRange", "user_day_code"]
    valid = [r for r in records if all(r[f] is not None for f in fields)
             and r.unplug_hourTime and clock(r.unplug_hourTime["$date"])]
    found = operators.filter_valid_records(spark, sf001)
    assert found.columns == records[0].__fields__
    assert Counter(map(str, found.collect())) == Counter(map(str, valid))
    lines = spark.read.parquet(f"{sf001}/report_lines.parquet").collect()
    assert sorted(operators.filter_blank_lines(spark, sf001).collect()) == sorted(
        line for line in lines if line.value.strip(" \t\r\n"))
    days = {}
    for r in valid:
        days.setdefault(clock(r.unplug_hourTime["$date"]).weekday(), []).append(r.travel_time)
    printed = {row.weekday: row.value for row in operators.format_report_line(spark, sf001).collect()}
    assert printed == {day: f"Weekday {day} ----> mean duration: {sum(times) / len(times)}"
                       for day, times in days.items()}
