"""Analyses that combine trips with the station catalog.

The catalog is small and fixed (one row per station), and aggregated trips
are bounded by the number of stations or routes; catalog joins go through
:func:`velostat.operators.joins.join_small`, which broadcasts only after
checking the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat.operators.aggregates import count_by_key
from velostat.operators.endpoints import endpoint_counts
from velostat.operators.joins import join_small
from velostat.sources.stations import station_catalog

EARTH_RADIUS_KM = 6371.0


def stripped(c: str) -> Column:
    """Text with leading and trailing white space removed."""
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def station_departures_named(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures per origin station with its catalog name and district;
    unknown stations keep null name and district."""
    deps = count_by_key(trips, [F.col("origin").alias("station")], "departures")
    cat = station_catalog(stations).select(F.col("station_id").alias("station"),
                                           stripped("name").alias("name"), "district")
    return (join_small(deps, cat, "station", "left")
            .select("station", "name", "district", "departures").orderBy("station"))


def used_stations(trips: DataFrame) -> DataFrame:
    """Station ids used by trips: trips leaving and ending at each."""
    return endpoint_counts(trips).select("station", F.col("departures").alias("as_origin"),
                                         F.col("arrivals").alias("as_destination"))


def orphan_station_refs(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids used by trips but missing from the catalog."""
    ids = station_catalog(stations).select(F.col("station_id").alias("station"))
    return join_small(used_stations(trips), ids, "station", "left_anti").orderBy("station")


def unused_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Catalog stations no trip left from or arrived at."""
    used = used_stations(trips).select(F.col("station").alias("station_id"))
    cat = station_catalog(stations).select("station_id", stripped("name").alias("name"), "active")
    return cat.join(used, "station_id", "left_anti").orderBy("station_id")


def great_circle_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance on a sphere of radius :data:`EARTH_RADIUS_KM`."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(h))


def route_speed(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Great-circle distance and mean speed per directed route between two
    located stations, over trips with a positive duration."""
    routes = (trips.where((F.col("origin") != F.col("destination")) & (F.col("travel_time") > 0))
              .groupBy("origin", "destination")
              .agg(F.count(F.lit(1)).alias("trips"), F.sum("travel_time").alias("_seconds")))
    pos = (station_catalog(stations)
           .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
           .select("station_id", "latitude", "longitude"))
    o = pos.select(F.col("station_id").alias("origin"), F.col("latitude").alias("_lat1"),
                   F.col("longitude").alias("_lon1"))
    d = pos.select(F.col("station_id").alias("destination"), F.col("latitude").alias("_lat2"),
                   F.col("longitude").alias("_lon2"))
    joined = join_small(join_small(routes, o, "origin"), d, "destination")
    dist = great_circle_km(F.col("_lat1"), F.col("_lon1"), F.col("_lat2"), F.col("_lon2"))
    hours = F.col("_seconds") / F.col("trips") / 3600.0
    return (joined.withColumn("distance_km", dist)
            .select("origin", "destination", "distance_km", "trips",
                    (F.col("distance_km") / hours).alias("avg_speed_kmh"))
            .orderBy("origin", "destination"))
