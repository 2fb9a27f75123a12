"""Every query with a stated answer against its DuckDB statement, sf0.01."""

import pytest

from tests.oracle import assert_same_rows
from velostat.queries import (
                              studies)
SHARED = {"CANONICAL_TRIPS_SQL", "TRIPS_SQL", "VALID_MOVEMENTS_SQL"}


ORDERED = ["departure_ranking", "arrival_ranking", "mean_duration_by_weekday",
           "mean_duration_by_age", "round_trips_by_station", "station_flow"]


@pytest.mark.parametrize("name", ORDERED)
def test_report_order(spark, sf001, name):
    df = getattr(studies, name)(spark, sf001)
    assert_same_rows(df, getattr(studies, name.upper() + "_SQL"), sf001, ordered=True)
