"""Decoding of raw lines: each dirty case, in tolerant and strict mode."""

import json

import pytest
from pyspark.errors import PySparkException

from tests.brute import decode
from tests.fixtures import record
from velostat.sources.lines import bad_lines, decode_lines, trips_from_lines, \
    trips_from_lines_strict

GOOD = record(1, 2, "2017-05-01T00:00:00.000+0200", 300, 3, "b")

# (case, line, valid?) -- made-up lines covering each dirty form.
CASES = [
    ("good", GOOD, True),
    ("extra keys and non-ASCII", record(1, 2, "2017-05-01T00:00:00.000+0200", 300, 3, "b",
                                        note="señal débil", track={"p": [1, 2]}), True),
    ("duplicate key, last wins", GOOD[:-1] + ', "travel_time": 7}', True),
    ("offset Z", record(1, 2, "2017-05-01T00:00:00.000Z", 300, 3, "b"), True),
    ("offset with colon", record(1, 2, "2017-05-01T00:00:00.000+02:00", 300, 3, "b"), True),
    ("unpadded date", record(1, 2, "2017-5-1T8:00:00.000+0200", 300, 3, "b"), True),
    ("numeric code", record(1, 2, "2017-05-01T00:00:00.000+0200", 300, 3, 12345), True),
    ("surrounding spaces and CR", "  " + GOOD + " \r", True),
    ("blank", "", False),
    ("whitespace only", " \t\r", False),
    ("truncated", GOOD[:-5], False),
    ("single quotes", GOOD.replace('"', "'"), False),
    ("top-level array", "[" + GOOD + "]", False),
    ("trailing text", GOOD + " xx", False),
    ("two objects", GOOD + " " + GOOD, False),
    ("two objects with comma", GOOD + "," + GOOD, False),
    ("stray bracket", GOOD + "]", False),
    ("bracket then object", GOOD + "] [" + GOOD, False),
    ("repeated key, bad last value", GOOD[:-1] + ', "travel_time": 7.5}', False),
    ("missing key", json.dumps({k: v for k, v in json.loads(GOOD).items() if k != "ageRange"}), False),
    ("time as plain string", GOOD.replace('{"$date": "2017-05-01T00:00:00.000+0200"}',
                                          '"2017-05-01T00:00:00.000+0200"'), False),
    ("no fraction", record(1, 2, "2017-05-01T00:00:00+0200", 300, 3, "b"), False),
    ("no offset", record(1, 2, "2017-05-01T00:00:00.000", 300, 3, "b"), False),
    ("30 February", record(1, 2, "2017-02-30T00:00:00.000+0100", 300, 3, "b"), False),
    ("second 60", record(1, 2, "2017-02-28T00:00:60.000+0100", 300, 3, "b"), False),
    ("year 0", record(1, 2, "0000-02-28T00:00:00.000+0100", 300, 3, "b"), False),
    ("upper-case key", GOOD.replace("idunplug_station", "IDUNPLUG_STATION"), False),
    ("byte order mark", "\ufeff" + GOOD, False),
    ("null travel_time", record(1, 2, "2017-05-01T00:00:00.000+0200", None, 3, "b"), False),
    ("quoted number", record(1, 2, "2017-05-01T00:00:00.000+0200", "300", 3, "b"), False),
    ("fractional number", record(1, 2, "2017-05-01T00:00:00.000+0200", 300.5, 3, "b"), False),
    ("null station", record(None, 2, "2017-05-01T00:00:00.000+0200", 300, 3, "b"), False),
    ("null code", record(1, 2, "2017-05-01T00:00:00.000+0200", 300, 3, None), False),
    ("fractional code", record(1, 2, "2017-05-01T00:00:00.000+0200", 300, 3, 1.5), False),
    ("boolean code", record(1, 2, "2017-05-01T00:00:00.000+0200", 300, 3, True), False),
    ("NaN", GOOD.replace("300", "NaN"), False),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("201705_movements.json", i, line) for i, (_, line, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, value string")


def test_each_case(lines):
    reasons = {r.line_no: r.reason for r in decode_lines(lines).collect()}
    for i, (case, line, valid) in enumerate(CASES):
        assert (reasons[i] is None) == valid, case
        assert (decode(line) is not None) == valid, case


def test_valid_and_bad_partition_the_lines(lines):
    good = {r.line_no for r in trips_from_lines(lines).collect()}
    bad = {r.line_no: r for r in bad_lines(lines).collect()}
    assert good | set(bad) == set(range(len(CASES)))
    assert not good & set(bad)
    for i, r in bad.items():
        assert r.value == CASES[i][1] and r.reason


def test_decoded_values(lines):
    rows = {r.line_no: r for r in trips_from_lines(lines).collect()}
    assert rows[2].travel_time == 7
    assert rows[6].user_day_code == "12345"
    assert (rows[5].month, rows[5].hour, rows[5].weekday) == (5, 8, 0)
    assert (rows[0].weekday, rows[0].month, str(rows[0].trip_date)) == (0, 5, "2017-05-01")


def test_strict_reader_passes_clean_lines(spark, lines):
    clean = lines.where("line_no < 8")
    assert trips_from_lines_strict(clean).count() == 8


@pytest.mark.parametrize("follow", ["count", "age_filter", "round_trip_filter"])
def test_strict_reader_fails_on_any_bad_line(lines, follow):
    strict = trips_from_lines_strict(lines)
    if follow == "age_filter":
        strict = strict.where("age_range > 0")
    elif follow == "round_trip_filter":
        strict = strict.where("origin = destination")
    with pytest.raises(PySparkException, match="invalid trip line in 201705_movements.json"):
        strict.count()
