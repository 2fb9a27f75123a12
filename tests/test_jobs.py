"""Full runs over the monthly lines table: tolerant, strict, exclusions."""

import os

import pytest
from pyspark.sql import functions as F

from tests.brute import decode
from tests.fixtures import write_golden_files
from velostat.period import StudyPeriod, full_years
from velostat.plans import studies as S
from velostat.plans.ingest import file_inventory, load_trips, quarantine_lines
from velostat.plans.jobs import InvalidLineError, latest_studies, run_studies
from velostat.sources.lines import MissingMonthlyFile, read_monthly_files
from velostat.sources.tables import read_table


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return read_table(spark, sf001, "movement_lines")


def test_tolerant_run_publishes_nine_reports(spark, lines, scratch):
    root = os.path.join(scratch, "run")
    got = {r.study: r.row_count for r in run_studies(spark, lines, full_years(), root).collect()}
    assert sorted(got) == sorted(S.STUDIES)
    out = latest_studies(spark, root)
    for name in S.STUDIES:
        assert spark.read.parquet(os.path.join(out, name)).count() == got[name]
        assert os.path.isdir(os.path.join(out, f"{name}.txt"))
    flat = spark.read.text(os.path.join(out, "mean_duration_by_weekday.txt")).collect()
    assert len(flat) == got["mean_duration_by_weekday"]


def test_strict_run_fails_on_missing_file_without_reports(spark, lines, scratch):
    out = os.path.join(scratch, "strict")
    with pytest.raises(MissingMonthlyFile, match="201701_movements.json"):
        run_studies(spark, lines, full_years(), out, strict=True)
    assert latest_studies(spark, out) is None
    runs = os.listdir(out)
    assert not any(os.path.exists(os.path.join(out, r, n)) for r in runs for n in S.STUDIES)


def test_strict_run_fails_on_bad_line(spark, lines, scratch):
    with pytest.raises(InvalidLineError, match="201704_movements.json"):
        run_studies(spark, lines, StudyPeriod((2017,), (4,)), os.path.join(scratch, "s"),
                    strict=True)


def test_strict_equals_tolerant_on_clean_input(spark, scratch):
    folder = os.path.join(scratch, "golden")
    os.makedirs(folder)
    write_golden_files(folder)
    period = StudyPeriod((2017, 2018), (4, 5))
    lines = read_monthly_files(spark, folder, period, "error").withColumn(
        "line_no", F.monotonically_increasing_id())
    a = run_studies(spark, lines, period, os.path.join(scratch, "a")).collect()
    b = run_studies(spark, lines, period, os.path.join(scratch, "b"), strict=True).collect()
    assert sorted(a) == sorted(b)


def test_load_and_quarantine_split_every_line(spark, lines, scratch, sf001):
    period = full_years()
    trips = load_trips(lines, period, os.path.join(scratch, "trips"))
    bad = quarantine_lines(lines, period, os.path.join(scratch, "bad"))
    files = set(period.requested_files())
    raw = [r for r in lines.collect() if r.source_file in files]
    want = sorted((r.source_file, r.line_no) + decode(r.value) for r in raw
                  if decode(r.value) is not None)
    assert sorted(tuple(r) for r in trips.collect()) == want
    assert bad.count() == sum(1 for r in raw if decode(r.value) is None)


def test_inventory(spark, lines):
    inv = {r.source_file: r for r in file_inventory(spark, lines, full_years()).collect()}
    assert len(inv) == 24
    assert not inv["201711_movements.json"].present
    assert inv["201711_movements.json"].lines == 0
    assert inv["201704_movements.json"].present


def test_full_run_equals_studies_on_raw_trips(spark, lines, scratch):
    from tests.oracle import rows_of_spark
    from velostat.sources.lines import select_period_lines, trips_from_lines
    period = full_years()
    root = os.path.join(scratch, "cube_run")
    run_studies(spark, lines, period, root)
    out = latest_studies(spark, root)
    trips = trips_from_lines(select_period_lines(lines, period))
    for name in S.STUDIES:
        written = rows_of_spark(spark.read.parquet(os.path.join(out, name)))
        direct = rows_of_spark(S.run_study(name, trips, period.n_weeks, period.n_years))
        assert sorted(written) == sorted(direct), name


def test_published_trips_give_the_same_studies(spark, sf001, scratch):
    from tests.oracle import rows_of_spark
    from velostat.plans.ingest import publish_trips, read_trips_table
    from velostat.sources.movements import period_trips
    movements = read_table(spark, sf001, "movements")
    period = StudyPeriod((2017,), tuple(range(4, 13)))
    path = os.path.join(scratch, "published")
    publish_trips(movements, full_years(), path)
    table = read_trips_table(spark, path, period)
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [source_file" in plan
    direct = period_trips(movements, period)
    for name in S.STUDIES:
        a = rows_of_spark(S.run_study(name, table, period.n_weeks, period.n_years))
        b = rows_of_spark(S.run_study(name, direct, period.n_weeks, period.n_years))
        assert sorted(a) == sorted(b), name


def test_a_second_run_supersedes_the_first(spark, lines, scratch):
    root = os.path.join(scratch, "twice")
    run_studies(spark, lines, StudyPeriod((2017,), (4,)), root)
    first = latest_studies(spark, root)
    run_studies(spark, lines, full_years(), root)
    second = latest_studies(spark, root)
    assert second != first and os.path.isdir(first)
    assert spark.read.parquet(os.path.join(second, "station_flow")).count() > \
        spark.read.parquet(os.path.join(first, "station_flow")).count()
