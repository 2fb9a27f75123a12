"""Monthly file layouts: missing months, repeats, exclusions, empty periods."""

import os

import pytest

from tests.fixtures import write_golden_files
from velostat.period import StudyPeriod
from velostat.plans import studies as S
from velostat.sources.lines import MissingMonthlyFile, read_monthly_files, trips_from_lines


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_golden_files(str(tmp_path_factory.mktemp("layouts")))


def trips(spark, folder, period, on_missing="skip"):
    return trips_from_lines(read_monthly_files(spark, folder, period, on_missing))


def test_one_month(spark, folder):
    p = StudyPeriod((2017,), (5,))
    assert trips(spark, folder, p).count() == 5 and p.n_weeks == 4


def test_missing_month_is_an_error_when_asked(spark, folder):
    with pytest.raises(MissingMonthlyFile, match="201706_movements.json"):
        read_monthly_files(spark, folder, StudyPeriod((2017,), (5, 6)), on_missing="error")


def test_missing_month_is_skipped_but_counted(spark, folder):
    p = StudyPeriod((2017,), (5, 6))
    assert trips(spark, folder, p).count() == 5 and p.n_weeks == 8


def test_month_listed_twice_is_read_twice(spark, folder):
    p = StudyPeriod((2017,), (5, 5))
    t = trips(spark, folder, p)
    assert t.count() == 10 and p.n_weeks == 8
    riders = S.unique_riders_by_month(t, 1).first().avg_riders
    assert riders == 4.0


def test_legacy_exclusion(spark, folder):
    p = StudyPeriod((2017, 2018), (4, 5), exclude_years=(2017,), exclude_months=(5,))
    assert trips(spark, folder, p).count() == 2 and p.n_weeks == 16


def test_empty_period_gives_empty_studies(spark, folder):
    t = trips(spark, folder, StudyPeriod((2019,), (1,)))
    for name in S.STUDIES:
        assert S.run_study(name, t, 4, 1).count() == 0


def test_absent_folder_is_empty(spark, tmp_path):
    t = trips(spark, os.path.join(str(tmp_path), "nowhere"), StudyPeriod((2017,), (5,)))
    assert t.count() == 0
