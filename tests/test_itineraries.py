"""Chains of a bike's trips, against plain Python that follows each dock."""

import datetime as dt
import random

from velostat.plans.itineraries import bike_itineraries

SCHEMA = ("trip_id long, origin long, destination long, trip_date date, hour int, travel_time long, "
          "idunplug_base int, idplug_base int, ingested_at timestamp")
DAY, NOON = dt.date(2017, 5, 1), dt.datetime(2017, 5, 2, 12)


def expected(rows):
    newest = {}
    for trip, origin, destination, day, hour, seconds, base, end_base, at in rows:
        if seconds is None or not 0 <= seconds <= 86400 or base is None or end_base is None:
            continue
        content = (day, hour, seconds, origin, base, destination, end_base)
        if trip not in newest or (-at.timestamp(), content) < newest[trip]:
            newest[trip] = (-at.timestamp(), content)
    trips = {}
    for trip, (_, (day, hour, seconds, origin, base, destination, end_base)) in newest.items():
        start = (day - DAY).days * 24 + hour
        trips[trip] = (start, start + seconds // 3600, (origin, base), (destination, end_base), seconds)
    following = {}
    for a, (_, end, _, dock, _) in trips.items():
        after = [(t[0], b) for b, t in trips.items() if t[2] == dock and t[0] > end]
        if after:
            start, b = min(after)
            if max((t[1], c) for c, t in trips.items() if t[3] == dock and t[1] < start)[1] == a:
                following[a] = b
    chains = []
    for first in trips.keys() - set(following.values()):
        chain = [first]
        while chain[-1] in following:
            chain.append(following[chain[-1]])
        chains.append((first, chain[-1], len(chain), trips[first][2][0], trips[chain[-1]][3][0],
                       sum(trips[trip][4] for trip in chain)))
    return sorted(chains)


def test_equals_following_each_dock(spark):
    draw = random.Random(3)
    rows = [(draw.randrange(250), draw.randrange(3), draw.randrange(3), DAY + dt.timedelta(draw.randrange(6)),
             draw.randrange(24), draw.choice([0, 300, 3599, 3600, 9000, 86400, 86401, -1]), draw.choice([1, 2, None, 1]),
             draw.choice([1, 2, 2]), NOON + dt.timedelta(minutes=draw.randrange(3))) for _ in range(400)]
    found = bike_itineraries(spark.createDataFrame(rows + rows[:50], SCHEMA).repartition(5))
    want = expected(rows)
    assert sorted(map(tuple, found.collect())) == want
    assert max(row[2] for row in want) > 3


def test_one_bike_all_the_time(spark):
    # Each trip ends where the next one starts two hours later.
    rows = [(1000 - n, n, n + 1, DAY + dt.timedelta(n // 12), n % 12 * 2, 60, 1, 1, NOON) for n in range(300)]
    found = bike_itineraries(spark.createDataFrame(rows, SCHEMA)).collect()
    assert list(map(tuple, found)) == [(1000, 701, 300, 0, 300, 18000)]


def test_no_trips(spark):
    assert bike_itineraries(spark.createDataFrame([], SCHEMA)).count() == 0
