"""Planning of bikes and docks: stock a station needs, nightly transfers, and
docks that may be broken.

Every study first aggregates the trips to stations, docks and days or hours;
what follows works on those small tables.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat.operators.endpoints import endpoint_counts
from velostat.operators.joins import join_small
from velostat.plans.catalog import EARTH_RADIUS_KM
from velostat.plans.quality import DAY_SECONDS
from velostat.sources.stations import station_catalog


def daily_stock_need(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Bikes and free docks every station needs at midnight to get through the
    day, and whether its docks are enough for both.

    A trip takes a bike in the clock hour it leaves and brings it in the one it
    ends, perhaps the next day; what moves within an hour cancels out. The
    level starts at 0 each midnight. Trips of a negative duration or of more
    than a day are left out.
    """
    kept = trips.where(F.col("travel_time").between(0, DAY_SECONDS))
    # The hour of arrival, counted from the midnight before departure.
    arrival = F.col("hour") + F.floor(F.col("travel_time") / 3600).cast("int")
    moves = kept.select(F.inline(F.array(
        F.struct(F.col("origin").alias("station"), F.col("trip_date").alias("day"), "hour",
                 F.lit(-1).alias("bikes")),
        F.struct(F.col("destination").alias("station"),
                 F.date_add("trip_date", F.floor(arrival / 24).cast("int")).alias("day"),
                 (arrival % 24).alias("hour"), F.lit(1).alias("bikes")))))
    hourly = moves.groupBy("station", "day", "hour").agg(F.sum("bikes").alias("change"))
    so_far = Window.partitionBy("station", "day").orderBy("hour")
    levels = hourly.withColumn("level", F.sum("change").over(so_far))
    need = levels.groupBy("station", "day").agg(
        F.greatest(-F.min("level"), F.lit(0)).alias("bikes_needed"),
        F.greatest(F.max("level"), F.lit(0)).alias("docks_needed"))
    docks = station_catalog(stations).select(F.col("station_id").alias("station"), "total_bases")
    return join_small(need, docks, "station", "left").withColumn(
        "fits", F.col("bikes_needed") + F.col("docks_needed") <= F.col("total_bases"))


def dock_idle_spells(trips: DataFrame) -> DataFrame:
    """For each dock, the spell without use in which its station had the most
    traffic: the docks with the greatest ``missed`` are probably broken.

    ``trips`` carry ``idunplug_base`` and ``idplug_base``. A spell lasts from a
    day of use to the next one or to the end of the data. The station's traffic
    in a spell is a difference of its running totals.
    """
    uses = trips.select(F.col("trip_date").alias("day"), F.inline(F.array(
        F.struct(F.col("origin").alias("station"), F.col("idunplug_base").alias("dock")),
        F.struct(F.col("destination").alias("station"), F.col("idplug_base").alias("dock")))))
    daily = uses.groupBy("station", "dock", "day").agg(F.count(F.lit(1)).alias("uses"))
    by_day = Window.partitionBy("station").orderBy(F.unix_date("day"))
    counted = daily.select(
        "*", F.sum("uses").over(by_day.rangeBetween(Window.unboundedPreceding, 0)).alias("through"),
        F.coalesce(F.sum("uses").over(by_day.rangeBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("before"),
        F.sum("uses").over(Window.partitionBy("station")).alias("total"))
    of_dock = Window.partitionBy("station", "dock").orderBy("day")
    spells = counted.where(F.col("dock").isNotNull()).select(
        "station", "dock", "uses", F.col("day").alias("last_used"),
        F.lead("day").over(of_dock).alias("used_again"),
        (F.coalesce(F.lead("before").over(of_dock), "total") - F.col("through")).alias("missed"))
    longest = F.max_by(F.struct("last_used", "used_again", "missed"),
                       F.struct("missed", -F.unix_date("last_used")))
    return (spells.groupBy("station", "dock").agg(F.sum("uses").alias("uses"), longest.alias("spell"))
            .select("station", "dock", "uses", "spell.*"))


def distances_km(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Great-circle distance from every station of ``a`` to every one of ``b``."""
    lat1, lon1 = (np.radians(a[c].to_numpy())[:, None] for c in ("latitude", "longitude"))
    lat2, lon2 = (np.radians(b[c].to_numpy())[None, :] for c in ("latitude", "longitude"))
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(h))


def shortest(ways: np.ndarray, known: np.ndarray, axis: int) -> tuple[np.ndarray, tuple]:
    """Where the least of ``ways`` along ``axis`` is below ``known``; those
    least values and their places."""
    least = ways.min(axis=axis)
    return least < known, (least, ways.argmin(axis=axis))


def cheapest_moves(surplus: np.ndarray, missing: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """How many bikes to move from each surplus station to each one that misses
    some, at the least total cost. Both add up to the same; ``cost`` is in
    whole numbers, so that sums are exact.

    One bundle at a time goes the cheapest way there is. A way may take back
    earlier moves: station to missing one, back along a planned move, on to
    another. With every bundle so placed the plan stays the cheapest for the
    bikes moved so far.
    """
    surplus, missing = surplus.copy(), missing.copy()
    moves = np.zeros(cost.shape, np.int64)
    far = np.iinfo(np.int64).max // 4
    while surplus.any():
        to_source, came_back = np.where(surplus > 0, 0, far), np.full(len(surplus), -1)
        to_sink, came_from = np.full(len(missing), far), np.full(len(missing), -1)
        while True:
            shorter, by = shortest(to_source[:, None] + cost, to_sink, 0)
            if not shorter.any():
                break
            to_sink, came_from = np.where(shorter, by[0], to_sink), np.where(shorter, by[1], came_from)
            shorter, by = shortest(np.where(moves > 0, to_sink - cost, far), to_source, 1)
            to_source, came_back = np.where(shorter, by[0], to_source), np.where(shorter, by[1], came_back)
        sink = int(np.where(missing > 0, to_sink, far).argmin())
        path, at = [], sink
        while True:
            source = int(came_from[at])
            path.append((source, at, 1))
            if came_back[source] < 0:
                break
            at = int(came_back[source])
            path.append((source, at, -1))
        bikes = min([surplus[source], missing[sink],
                     *(moves[i, j] for i, j, sign in path if sign < 0)])
        for i, j, sign in path:
            moves[i, j] += sign * bikes
        surplus[source] -= bikes
        missing[sink] -= bikes
    return moves


TRANSFER_SCHEMA = ("trip_date date, from_station long, to_station long, bikes long, "
                   "distance_km double")


def plan_day(net: pd.DataFrame) -> pd.DataFrame:
    """The transfers of one day from its stations' ``net`` arrivals."""
    net = net.sort_values("station")
    giving, taking = net[net["net"] > 0], net[net["net"] < 0]
    km = distances_km(giving, taking)
    moves = cheapest_moves(giving["net"].to_numpy(), -taking["net"].to_numpy(),
                           np.rint(km * 1e6).astype(np.int64))
    i, j = moves.nonzero()
    return pd.DataFrame({"trip_date": net["trip_date"].iloc[0], "from_station": giving["station"].to_numpy()[i],
                         "to_station": taking["station"].to_numpy()[j], "bikes": moves[i, j],
                         "distance_km": km[i, j]})


def nightly_transfer_plan(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Bikes to truck between stations each night, so that every station is
    back at its morning stock with the least bike-kilometres.

    Trips between two located stations count, an arrival on its trip's day.
    Days are planned side by side; one day is at most a row per station.
    """
    located = (station_catalog(stations).where("latitude IS NOT NULL AND longitude IS NOT NULL")
               .select(F.col("station_id").alias("station"), "latitude", "longitude"))
    routes = trips.where("origin != destination").groupBy("trip_date", "origin", "destination").agg(
        F.count(F.lit(1)).alias("_trips"))
    known = located.select("station")
    for end in ("origin", "destination"):
        routes = join_small(routes, known.withColumnRenamed("station", end), end, "left_semi")
    net = endpoint_counts(routes, "trip_date").select(
        "trip_date", "station", (F.col("arrivals") - F.col("departures")).alias("net")).where("net != 0")
    # Little data but much work a day: as many tasks as a shuffle has, which
    # adaptive execution would merge into one.
    tasks = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (join_small(net, located, "station").repartition(tasks, "trip_date").groupBy("trip_date")
            .applyInPandas(plan_day, TRANSFER_SCHEMA))
