"""Physical-plan properties that matter at scale."""

import re

import pytest

from velostat.plans import studies as S
from velostat.queries import studies as Q
from velostat.queries.common import study_trips
from velostat.sources.lines import trips_from_lines
from velostat.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", S.STUDIES)
def test_studies_stay_in_the_jvm_and_push_the_period_down(spark, sf0001, name):
    p = plan(getattr(Q, name)(spark, sf0001))
    assert "EvalPython" not in p and "PythonUDF" not in p
    assert "PushedFilters: [In(source_file" in p


def test_lines_are_parsed_once(spark, sf0001):
    lines = read_table(spark, sf0001, "movement_lines")
    p = plan(trips_from_lines(lines).where("age_range > 0 AND origin = destination"))
    assert p.count("from_json(ArrayType") == 1
    # Only lines without a readable departure time are looked at again.
    assert p.count("from_json") == 2 and re.search(r"CASE WHEN isnull\([^)]*unplug_hourTime\) THEN from_json", p)


def test_station_flow_scans_once(spark, sf0001):
    p = plan(S.station_flow(study_trips(spark, sf0001), 96))
    assert p.count("FileScan parquet") == 1


def test_scan_reads_only_needed_columns(spark, sf0001):
    p = plan(Q.round_trips_by_station(spark, sf0001))
    read_schema = p.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("zip_code", "idunplug_base", "ingested_at", "trip_id"):
        assert unused not in read_schema


@pytest.mark.parametrize("name", ["departure_ranking", "station_flow", "mean_duration_by_route_age",
                                  "round_trips_by_station", "unique_riders_by_weekday"])
def test_trips_are_aggregated_before_the_first_shuffle(spark, sf0001, name):
    p = plan(getattr(Q, name)(spark, sf0001))
    initial = p.split("Initial Plan")[-1] if "Initial Plan" in p else p
    lines = initial.splitlines()
    scan = max(i for i, l in enumerate(lines) if "FileScan parquet" in l)
    first_exchange = max(i for i, l in enumerate(lines[:scan]) if "Exchange" in l)
    between = "\n".join(lines[first_exchange:scan])
    assert "HashAggregate" in between
