"""Effect of age on duration, against least squares over single trips."""

import numpy as np
import pytest

from velostat.plans.age_effect import age_effect_on_duration
from velostat.queries.common import study_trips

SCHEMA = "origin long, destination long, age_range long, travel_time long"


def expected(rows):
    rows = [row for row in rows if row[2] > 0 and 0 <= row[3] <= 86400]
    ages, routes = sorted({row[2] for row in rows}), sorted({row[:2] for row in rows})
    table = np.zeros((len(rows), len(ages) + len(routes)))
    for at, row in enumerate(rows):
        table[at, [ages.index(row[2]), len(ages) + routes.index(row[:2])]] = 1
    durations = np.array([row[3] for row in rows], float)
    effects = np.linalg.lstsq(table, durations, rcond=None)[0][:len(ages)]
    counts = table[:, :len(ages)].sum(axis=0)
    effects -= np.average(effects, weights=counts)
    return [(age, n, durations[table[:, at] == 1].mean(), effects[at])
            for at, (age, n) in enumerate(zip(ages, counts))]


def result(spark, rows):
    return sorted(map(tuple, age_effect_on_duration(spark.createDataFrame(rows, SCHEMA)).collect()))


def test_equals_least_squares(spark):
    draw = np.random.default_rng(4)
    rows = [(int(o), int(d), int(a), int(600 * o + 200 * d + 90 * a + draw.integers(0, 500)))
            for o, d, a in draw.integers(0, [4, 4, 6], (500, 3))]
    rows += [(1, 1, 2, -5), (1, 1, 2, 86401), (9, 9, 5, 86400), (8, 9, 5, 0)]
    found = result(spark, rows)
    np.testing.assert_allclose(np.array(found, float), np.array(expected(rows)), atol=1e-6)
    # A longer way changes nothing for the ages that ride it.
    longer = [(*row[:3], row[3] + 1000 * (row[:2] == (2, 3))) for row in rows]
    np.testing.assert_allclose([row[3] for row in result(spark, longer)], [row[3] for row in found], atol=1e-6)


def test_equals_least_squares_on_shipped_trips(spark, sf0001):
    trips = study_trips(spark, sf0001).select("origin", "destination", "age_range", "travel_time")
    found = sorted(map(tuple, age_effect_on_duration(trips).collect()))
    np.testing.assert_allclose(np.array(found, float), np.array(expected(list(map(tuple, trips.collect())))), atol=1e-3)


@pytest.mark.parametrize("rows,effects", [
    ([(1, 2, 3, 100), (1, 2, 4, 200), (2, 1, 5, 100)], [None, None, None]),   # group 5 rides alone
    ([(1, 2, 3, 100), (1, 2, 4, 200), (2, 1, 5, 100), (2, 1, 4, 300)], [-25.0, 75.0, -125.0]),
    ([(1, 2, 3, 100), (2, 2, 3, 500)], [0.0]),
    ([(1, 2, 0, 100)], []),
    ([], []),
])
def test_groups_without_a_common_route(spark, rows, effects):
    assert [row[3] for row in result(spark, rows)] == pytest.approx(effects)
