"""Approximate analyses for dashboards over very large periods.

Distinct counts use HyperLogLog sketches and quantiles Greenwald-Khanna
summaries; both are fixed-size per group and merge across tasks, so memory
does not grow with the number of trips.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.operators.aggregates import count_by_key, per_period
from velostat.session import materialize

# Relative standard deviation of the distinct-count sketches: well inside a
# 5% error bound.
DISTINCT_RSD = 0.01
# Size of the sketches that are exact for few values, as a power of two.
SKETCH_BITS = 14
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def approx_unique_riders_by_weekday(trips: DataFrame, n_weeks: int) -> DataFrame:
    return (trips.groupBy("weekday")
            .agg(per_period(F.approx_count_distinct("user_day_code", DISTINCT_RSD), n_weeks)
                 .alias("avg_riders"))
            .orderBy("weekday"))


def approx_unique_riders_by_station_month(trips: DataFrame) -> DataFrame:
    """Most groups are small, where these sketches count exactly, as they keep
    the codes themselves until there are too many."""
    return (trips.groupBy(F.col("origin").alias("station"), "year", "month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_day_code", SKETCH_BITS)).cast("double")
                 .alias("riders_estimate"))
            .orderBy("station", "year", "month"))


def approx_duration_quantiles_by_route(trips: DataFrame) -> DataFrame:
    q = F.percentile_approx("travel_time", [0.5, 0.9], QUANTILE_ACCURACY)
    return (trips.groupBy("origin", "destination")
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
            .select("origin", "destination", "trips", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"))
            .orderBy("origin", "destination"))


def heavy_routes(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Directed routes carrying at least ``min_share`` of all trips.

    Route counts are exact: the number of routes is bounded by the square of
    the station count and the counts aggregate partially on the map side,
    so exact counting is as cheap as a sketch and never misses a route.
    """
    routes = materialize(count_by_key(trips, ["origin", "destination"], "trips"))
    total = routes.agg(F.sum("trips")).first()[0] or 0
    # Exact comparison trips / total >= min_share in integers, so a route at
    # exactly the threshold is never lost to floating-point rounding.
    share = Fraction(str(min_share))
    return (routes.where(F.col("trips") * share.denominator >= F.lit(share.numerator * total))
            .select("origin", "destination", F.col("trips").cast("double").alias("est_trips"))
            .orderBy(F.desc("est_trips"), "origin", "destination"))
