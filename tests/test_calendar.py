"""Calendar helpers."""

import datetime as dt

from velostat.period import StudyPeriod, full_years, monthly_file_name
from velostat.plans.analytics import weekday_day_counts


def test_weekday_counts_of_the_study_span():
    counts = weekday_day_counts(dt.date(2017, 4, 1), dt.date(2018, 6, 30))
    assert counts == {0: 65, 1: 65, 2: 65, 3: 65, 4: 65, 5: 66, 6: 65}


def test_weekday_counts_match_enumeration():
    start, end = dt.date(2016, 2, 27), dt.date(2016, 3, 9)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    assert weekday_day_counts(start, end) == {d: sum(x.weekday() == d for x in days)
                                              for d in range(7)}


def test_period_divisors_and_files():
    p = full_years((2017, 2018))
    assert (p.n_weeks, p.n_years) == (96, 2)
    assert p.requested_files()[0] == monthly_file_name(2017, 1) == "201701_movements.json"
    legacy = StudyPeriod((2017, 2018), (4, 5), exclude_years=(2017,), exclude_months=(5,))
    assert legacy.loaded_files() == ["201804_movements.json"] and legacy.n_weeks == 16
