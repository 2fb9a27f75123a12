"""Planning studies on the shipped tables, against SQL and against all
possible transfers."""

from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from tests.conftest import sf_dir
from tests.oracle import assert_same_rows
from velostat.plans.stock import cheapest_moves
from velostat.queries import planning
from velostat.queries.common import study_trips


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", ["daily_stock_need", "dock_idle_spells", "station_opening_impact"])
def test_matches_duckdb(spark, name, sf):
    df = getattr(planning, name)(spark, sf_dir(sf))
    assert_same_rows(df, getattr(planning, name.upper() + "_SQL"), sf_dir(sf))


def test_cheapest_of_all_transfers():
    draw = np.random.default_rng(2)
    for _ in range(300):
        bikes = draw.integers(1, 7)
        giving, taking = (np.bincount(draw.integers(0, n, bikes), minlength=n)
                          for n in draw.integers(1, 5, 2))
        cost = draw.integers(0, 20, (len(giving), len(taking)))
        moves = cheapest_moves(giving, taking, cost)
        assert (moves >= 0).all()
        assert (moves.sum(axis=1) == giving).all() and (moves.sum(axis=0) == taking).all()
        sources, sinks = np.repeat(np.arange(len(giving)), giving), np.repeat(np.arange(len(taking)), taking)
        assert (moves * cost).sum() == min(cost[sources, list(order)].sum() for order in permutations(sinks))


def test_every_station_is_back_at_its_morning_stock(spark, sf001):
    located = {row.station_id for row in spark.read.parquet(f"{sf001}/stations.parquet").collect()
               if row.latitude is not None and row.longitude is not None}
    net = defaultdict(int)
    for trip in study_trips(spark, sf001).select("trip_date", "origin", "destination").collect():
        if trip.origin in located and trip.destination in located:
            net[trip.trip_date, trip.destination] += 1
            net[trip.trip_date, trip.origin] -= 1
    moves = planning.nightly_transfer_plan(spark, sf001).collect()
    giving, taking = ({place for place, n in net.items() if sign * n > 0} for sign in (1, -1))
    assert moves and len({row[:3] for row in moves}) == len(moves)
    for row in moves:
        assert row.bikes > 0 and row.distance_km > 0
        assert (row.trip_date, row.from_station) in giving and (row.trip_date, row.to_station) in taking
        net[row.trip_date, row.from_station] -= row.bikes
        net[row.trip_date, row.to_station] += row.bikes
    assert not any(net.values())
