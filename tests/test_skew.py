"""Results stay exact when one station and one rider-day dominate."""

import datetime as dt
import random
from collections import Counter

import pytest

from velostat.operators.sampling import stratified_sample
from velostat.plans import analytics as A
from velostat.plans import studies as S

SCHEMA = ("trip_id long, origin long, destination long, weekday int, month int, age_range long, "
          "travel_time long, user_day_code string, trip_date date, hour int")


@pytest.fixture(scope="module")
def skewed(spark):
    # made-up trips: station 57 is the origin of a third of them and one
    # rider code rides all day long
    rnd = random.Random(3)
    rows = []
    for i in range(9000):
        day = dt.date(2017, 5, 1) + dt.timedelta(days=rnd.randrange(60))
        hot = i % 3 == 0
        code = "busy" if i % 5 == 0 else f"r{rnd.randrange(2000)}"
        if code == "busy":
            day = dt.date(2017, 5, 2)
        rows.append((i, 57 if hot else rnd.randrange(1, 40), rnd.randrange(1, 40), day.weekday(),
                     day.month, rnd.randrange(0, 7), rnd.randrange(60, 3000), code, day,
                     rnd.randrange(24)))
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(16)


def test_departure_counts_exact(skewed):
    rows, df = skewed
    want = Counter((r[3], r[1]) for r in rows)
    got = {(r.weekday, r.station): r.avg_departures * 16 for r in S.departure_ranking(df, 16).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_flow_and_riders_exact(skewed):
    rows, df = skewed
    dep = Counter((r[1], r[3]) for r in rows)
    arr = Counter((r[2], r[3]) for r in rows)
    got = {(r.station, r.weekday): (r.departures, r.arrivals)
           for r in A.station_net_flow(df).collect()}
    assert got == {k: (dep[k], arr[k]) for k in dep.keys() | arr.keys()}
    riders = {}
    for r in rows:
        riders.setdefault(r[3], set()).add(r[7])
    assert {r.weekday: round(r.avg_riders * 16) for r in S.unique_riders_by_weekday(df, 16).collect()} \
        == {k: len(v) for k, v in riders.items()}


def test_sample_of_hot_station(skewed):
    rows, df = skewed
    n57 = sum(1 for r in rows if r[1] == 57)
    got = stratified_sample(df, "origin", 0.01, seed=1).where("origin = 57").count()
    assert got in (n57 // 100, n57 // 100 + 1)
