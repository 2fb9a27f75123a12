"""Sampling and approximate queries against exact brute-force answers."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from velostat.operators.sampling import stratified_sample
from velostat.plans import approx as Ap
from velostat.plans import studies as S
from velostat.queries.common import study_trips


def test_stratified_sample_sizes(spark):
    # one hot stratum holding most rows, several small ones
    df = spark.range(60_000).select(
        F.when(F.col("id") < 40_000, F.lit(0)).otherwise(F.col("id") % 7 + 1).alias("s"), "id")
    sample = stratified_sample(df, "s", 0.01, seed=7)
    sizes = {r.s: r["count"] for r in sample.groupBy("s").count().collect()}
    assert sizes[0] in (400,)
    assert sample.select("id").distinct().count() == sample.count()
    again = stratified_sample(df, "s", 0.01, seed=7)
    assert sorted(r.id for r in sample.collect()) == sorted(r.id for r in again.collect())


def test_approx_distinct_within_five_percent(spark, sf001):
    trips = study_trips(spark, sf001)
    exact = {r.weekday: r.avg_riders for r in S.unique_riders_by_weekday(trips, 96).collect()}
    approx = {r.weekday: r.avg_riders
              for r in Ap.approx_unique_riders_by_weekday(trips, 96).collect()}
    assert exact.keys() == approx.keys()
    for k in exact:
        assert abs(approx[k] - exact[k]) <= 0.05 * exact[k]


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_approx_riders_of_every_station_and_month(spark, sf):
    trips = study_trips(spark, sf_dir(sf))
    exact = {tuple(r[:3]): r.n for r in trips.groupBy("origin", "year", "month").agg(
        F.count_distinct("user_day_code").alias("n")).collect()}
    approx = {tuple(r[:3]): r.riders_estimate
              for r in Ap.approx_unique_riders_by_station_month(trips).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[group] - n) <= 0.05 * n for group, n in exact.items())


def test_approx_quantiles_within_rank_bounds(spark, sf001):
    trips = study_trips(spark, sf001)
    values = {}
    for r in trips.select("origin", "destination", "travel_time").collect():
        values.setdefault((r.origin, r.destination), []).append(r.travel_time)
    for r in Ap.approx_duration_quantiles_by_route(trips).collect():
        vs = sorted(values[(r.origin, r.destination)])
        n = len(vs)
        assert r.trips == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ok = [i + 1 for i, v in enumerate(vs) if v == got]
            assert any(abs(i - target) <= 0.01 * n + 1 for i in ok)


def test_heavy_routes(spark, sf001):
    trips = study_trips(spark, sf001)
    n = trips.count()
    counts = {(r.origin, r.destination): r["count"]
              for r in trips.groupBy("origin", "destination").count().collect()}
    got = {(r.origin, r.destination): r.est_trips for r in Ap.heavy_routes(trips).collect()}
    assert {k for k, c in counts.items() if c >= 0.001 * n} <= set(got)
    assert all(counts[k] >= 0.0009 * n and abs(v - counts[k]) <= 0.1 * counts[k]
               for k, v in got.items())
