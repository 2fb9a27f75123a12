"""How bikes travel from dock to dock.

The records do not name the bike, but a dock holds one at a time: the bike that
a trip takes from a dock is the one that last arrived there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostat.operators.components import connected_components
from velostat.plans.quality import DAY_SECONDS
from velostat.session import materialize

DOCK_COLUMNS = ["idunplug_base", "idplug_base"]


def newest_first(moment: str) -> Column:
    """Orders deliveries from the newest to the oldest; those without a time
    come last."""
    return F.coalesce(-F.unix_micros(moment), F.lit((1 << 63) - 1))


def dock_trips(trips: DataFrame) -> DataFrame:
    """One row a trip id, from its newest delivery: trip_id, the docks and
    clock hours (counted from 1970) where it starts and ends, and its seconds.

    Trips that do not name both docks, or last less than nothing or more than a
    day, are left out first. Of deliveries at one instant the smallest counts.
    """
    content = ["trip_date", "hour", "travel_time", "origin", "idunplug_base", "destination", "idplug_base"]
    kept = trips.where(F.col("travel_time").between(0, DAY_SECONDS)
                       & F.col("idunplug_base").isNotNull() & F.col("idplug_base").isNotNull())
    newest = kept.groupBy("trip_id").agg(
        F.min(F.struct(newest_first("ingested_at").alias("age"), *content)).alias("trip"))
    start = F.unix_date("trip.trip_date") * 24 + F.col("trip.hour")
    return newest.select(
        "trip_id", start.alias("start_hour"), (start + F.floor(F.col("trip.travel_time") / 3600)).alias("end_hour"),
        *(F.col("trip")[c].alias(c) for c in content[2:]))


def continued_trips(trips: DataFrame) -> DataFrame:
    """Pairs (a, b) where trip ``b`` rides on with the bike of trip ``a``.

    Within an hour a dock's departures come before its arrivals, as a bike that
    arrives can leave in a later hour only. So just an hour's first departure
    and last arrival can have a partner, and a dock is a row an hour, however
    many trips use it.
    """
    hours = trips.select("trip_id", F.inline(F.array(
        F.struct(F.col("origin").alias("station"), F.col("idunplug_base").alias("dock"),
                 F.col("start_hour").cast("long").alias("hour"), F.lit(True).alias("leaves")),
        F.struct(F.col("destination").alias("station"), F.col("idplug_base").alias("dock"),
                 F.col("end_hour").cast("long").alias("hour"), F.lit(False).alias("leaves")))))
    uses = hours.groupBy("station", "dock", "hour").agg(
        F.min(F.when(F.col("leaves"), F.col("trip_id"))).alias("b"),
        F.max(F.when(~F.col("leaves"), F.col("trip_id"))).alias("arrived"))
    of_dock = Window.partitionBy("station", "dock").orderBy("hour")
    return (uses.withColumn("a", F.lag("arrived").over(of_dock))
            .where("a IS NOT NULL AND b IS NOT NULL").select("a", "b"))


def bike_itineraries(trips: DataFrame) -> DataFrame:
    """One row for each unbroken chain of trips of a bike, single trips
    included: how many docks a bike gets to before a truck or a workshop takes
    it. ``trips`` carry ``ingested_at`` and the two docks.

    A trip always starts after the one before it has ended, so a chain's first
    and last trips are those with the least and greatest starting hour.
    """
    rides = materialize(dock_trips(trips))
    chains = connected_components(continued_trips(rides))
    ends = F.struct("start_hour", "trip_id", "origin", "destination")
    return (rides.join(chains, F.col("trip_id") == F.col("node"), "left")
            .groupBy(F.coalesce("component", "trip_id").alias("chain"))
            .agg(F.min(ends).alias("first"), F.max(ends).alias("last"), F.count(F.lit(1)).alias("trips"),
                 F.sum("travel_time").alias("ridden_seconds"))
            .select(F.col("first.trip_id").alias("first_trip"), F.col("last.trip_id").alias("last_trip"), "trips",
                    F.col("first.origin").alias("from_station"), F.col("last.destination").alias("to_station"),
                    "ridden_seconds"))
