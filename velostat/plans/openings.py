"""How new stations change the traffic of those around them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.operators.aggregates import count_by_key
from velostat.operators.joins import join_small
from velostat.plans.catalog import EARTH_RADIUS_KM, great_circle_km
from velostat.sources.stations import station_catalog

WINDOW_DAYS = 28
NEIGHBOUR_KM = 0.5


def neighbours(stations: DataFrame, km: float) -> DataFrame:
    """Pairs of located stations at most ``km`` apart: new_station, opened_on,
    neighbour, neighbour_opened_on, distance_km. Stations are matched by bands
    of latitude ``km`` wide, so only nearby bands are compared."""
    band = F.floor(F.radians("latitude") * EARTH_RADIUS_KM / km)
    located = station_catalog(stations).where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        "station_id", "opened_on", "latitude", "longitude", band.alias("band"))
    new = located.select(
        F.col("station_id").alias("new_station"), "opened_on", F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band"))
    other = located.withColumnsRenamed({"station_id": "neighbour", "opened_on": "neighbour_opened_on"})
    distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"))
    return (join_small(new, other, "band").where("new_station != neighbour")
            .withColumn("distance_km", distance).where(F.col("distance_km") <= km)
            .select("new_station", "opened_on", "neighbour", "neighbour_opened_on", "distance_km"))


def station_opening_impact(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures at the neighbours of every new station in the 28 days before
    and after it opened, against those of the whole system. A station is new if
    both windows lie within the trips' days; its neighbours opened before."""
    daily = count_by_key(trips, ["trip_date", "origin"], "n")
    system = daily.groupBy("trip_date").agg(F.sum("n").alias("n"))
    days = system.agg(F.min("trip_date"), F.max("trip_date")).first()
    start, end = F.date_sub("opened_on", WINDOW_DAYS), F.date_add("opened_on", WINDOW_DAYS - 1)
    pairs = neighbours(stations, NEIGHBOUR_KM).where(
        (start >= F.lit(days[0])) & (end <= F.lit(days[1])) & (F.col("neighbour_opened_on") < start))
    # A row for every day of both windows; days without trips match nothing.
    dated = pairs.withColumn("trip_date", F.explode(F.sequence(start, end)))
    matched = join_small(daily.withColumnRenamed("origin", "neighbour"), dated,
                         ["neighbour", "trip_date"], "right").withColumnRenamed("n", "departures")
    matched = join_small(matched, system, "trip_date", "left")
    before = F.col("trip_date") < F.col("opened_on")
    total = lambda count, when: F.coalesce(F.sum(F.when(when, F.col(count))), F.lit(0))
    result = matched.groupBy("new_station", "neighbour", "distance_km").agg(
        total("departures", before).alias("departures_before"),
        total("departures", ~before).alias("departures_after"),
        total("n", before).alias("system_before"), total("n", ~before).alias("system_after"))
    change = (F.col("departures_after") / F.col("departures_before")
              / (F.col("system_after") / F.col("system_before")) - 1)
    return result.withColumn("relative_change", F.when(
        (F.col("departures_before") > 0) & (F.col("system_before") > 0) & (F.col("system_after") > 0),
        change))
