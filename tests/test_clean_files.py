"""Monthly files rewritten and read strictly, against the plain-Python rules."""

import os

import pytest

from tests.brute import decode
from tests.fixtures import record
from velostat.period import StudyPeriod, full_years
from velostat.plans.clean_files import clean_folder, clean_lines, write_clean_files, write_monthly_files
from velostat.queries.ingest import movement_lines
from velostat.sources.lines import MissingMonthlyFile, read_trips_strict

PERIOD = full_years((2017, 2018))
SCHEMA = "source_file string, line_no long, value string"


def expected(rows):
    months = {}
    for name, _, value in rows:
        trip = decode(value)
        if trip and name in PERIOD.distinct_loaded_files():
            text = value.strip(" \t\r")
            months.setdefault(f"{trip[3]:04d}{trip[4]:02d}_movements.json", {})[text] = (
                trip[2], trip[6], text.encode())
    return {(name, n, text) for name, texts in months.items()
            for n, text in enumerate(sorted(texts, key=texts.get), 1)}


def test_clean_then_strict(spark, sf001, scratch):
    lines = movement_lines(spark, sf001)
    clean = write_clean_files(spark, lines, PERIOD, scratch)
    rows = {tuple(row) for row in clean.collect()}
    assert rows == expected([tuple(row) for row in lines.select("source_file", "line_no", "value").collect()])
    inside = {row for row in rows if row[0] in PERIOD.distinct_loaded_files()}
    again = clean_lines(clean, PERIOD)
    assert {tuple(row) for row in again.collect()} == inside
    trips = read_trips_strict(spark, clean_folder(spark, scratch), PERIOD).collect()
    assert {tuple(trip) for trip in trips} == {(name, n, *decode(text)) for name, n, text in inside}
    assert len(trips) == len(inside)


def test_lines_keep_their_number_in_split_files(spark, scratch):
    good = [record(1, 2, "2017-05-01T00:00:00.000+0200", n, 3, "a") for n in range(900)]
    for part in range(3):
        os.makedirs(f"{scratch}/201705_movements.json", exist_ok=True)
        with open(f"{scratch}/201705_movements.json/part-{part}", "w") as file:
            file.write("\n".join(good[part * 300:part * 300 + 300]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        trips = read_trips_strict(spark, scratch, StudyPeriod((2017,), (5,))).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((trip.line_no, trip.travel_time) for trip in trips) == [(n + 1, n) for n in range(900)]


@pytest.mark.parametrize("bad", ["", " ", "{}", '{"travel_time": 5}'])
def test_one_bad_line_aborts(spark, scratch, bad):
    good = record(1, 2, "2017-05-01T00:00:00.000+0200", 5, 3, "a")
    lines = spark.createDataFrame([("201705_movements.json", 1, good), ("201705_movements.json", 2, bad)], SCHEMA)
    write_monthly_files(lines, scratch, ["201706_movements.json"])
    assert read_trips_strict(spark, scratch, StudyPeriod((2017,), (6,))).count() == 0  # an empty file
    with pytest.raises(Exception, match="201705_movements.json"):
        read_trips_strict(spark, scratch, StudyPeriod((2017,), (5, 6))).select("travel_time").count()
    with pytest.raises(MissingMonthlyFile, match="201707_movements.json"):
        read_trips_strict(spark, scratch, StudyPeriod((2017,), (6, 7)))


def test_later_run_replaces_the_files(spark, scratch):
    trip = lambda n: record(1, 2, "2017-05-01T00:00:00.000+0200", n, 3, "a")
    for times in ([1, 2], [3]):
        lines = spark.createDataFrame([("201705_movements.json", n, trip(n)) for n in times], SCHEMA)
        write_clean_files(spark, lines, PERIOD, scratch)
    assert [row.travel_time for row in read_trips_strict(spark, clean_folder(spark, scratch), PERIOD).collect()] == [3]
