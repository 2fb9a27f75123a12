"""Studies of GPS tracks: the ``track`` object that some raw trip lines carry.

An element of the track's ``features`` array is a point if its
``geometry.coordinates`` begin with a longitude and a latitude in degrees;
other elements are skipped. The track is read in the same JSON parse as the
trip and folded inside its row, so a line never needs a shuffle of its points.
A track in which an object repeats a key can't be read and counts as none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat.functions.trip_json import TRACK, invalid_reason
from velostat.plans.catalog import great_circle_km
from velostat.sources.lines import line_fields

JSON_NUMBER = r"^(BIGINT|DECIMAL|DOUBLE|FLOAT)"
CELLS_PER_DEGREE = 1000
# Coordinates with all their digits: three before the decimal point.
DEGREES = "decimal(37,34)"


def json_number(v: Column) -> Column:
    """A VARIANT as it is if it holds a JSON number, null otherwise."""
    return F.when(F.schema_of_variant(v).rlike(JSON_NUMBER), v)


def with_points(lines: DataFrame) -> DataFrame:
    """Valid trip lines that carry a track: source_file, line_no, origin,
    destination and ``points``, an array of (at, lon, lat, seconds). ``at`` is
    the place in the track; ``seconds`` since the start may be null."""
    fields = line_fields(lines, "source_file", "line_no", more=(TRACK,))
    valid = fields.where(invalid_reason().isNull() & F.col("track").isNotNull())
    read = lambda feature, path: json_number(F.variant_get(feature, path, "variant"))
    features = F.try_variant_get("track", "$.features", "array<variant>")
    points = F.transform(features, lambda feature, at: F.struct(
        at.alias("at"), read(feature, "$.geometry.coordinates[0]").alias("lon"),
        read(feature, "$.geometry.coordinates[1]").alias("lat"),
        read(feature, "$.properties.secondsfromstart").alias("seconds")))
    degrees = lambda v: F.variant_get(v, "$", "double")
    on_earth = F.filter(points, lambda p: degrees(p["lon"]).between(-180, 180)
                        & degrees(p["lat"]).between(-90, 90))
    return valid.select("source_file", "line_no", "origin", "destination",
                        F.inline(F.array(F.struct(on_earth.alias("points")))))


def gps_trip_distances(lines: DataFrame) -> DataFrame:
    """Distance along the track and mean speed of every valid line with two or
    more timed points, taken in order of time (ties as in the track)."""
    timed = F.sort_array(F.transform(
        F.filter("points", lambda p: p["seconds"].isNotNull()),
        lambda p: F.struct(F.variant_get(p["seconds"], "$", "double").alias("seconds"),
                           p["at"].alias("at"),
                           *(F.variant_get(p[name], "$", "double").alias(name) for name in ("lon", "lat")))))
    ordered = with_points(lines).select("source_file", "line_no", "origin", "destination",
                                        F.inline(F.array(F.struct(timed.alias("p"))))).where(F.size("p") > 1)
    leg = lambda a, b: great_circle_km(a["lat"], a["lon"], b["lat"], b["lon"])
    ridden = F.aggregate(F.sequence(F.lit(1), F.size("p") - 1), F.lit(0.0),
                         lambda km, at: km + leg(F.get("p", at - 1), F.get("p", at)))
    seconds = F.element_at("p", -1)["seconds"] - F.get("p", F.lit(0))["seconds"]
    measured = ordered.select("source_file", "line_no", "origin", "destination",
                              F.size("p").cast("long").alias("points"), ridden.alias("ridden_km"),
                              seconds.alias("seconds"))
    return measured.withColumn("avg_speed_kmh", F.when(
        F.col("seconds") != 0, F.col("ridden_km") / (F.col("seconds") / 3600)))


def cell(degrees: Column) -> Column:
    """The thousandth of a degree that holds a coordinate, rounded down. The
    number counts as written, so it never passes through a binary fraction."""
    exact = F.variant_get(degrees, "$", "string").cast(DEGREES)
    return (F.floor(exact, F.lit(3)) * CELLS_PER_DEGREE).cast("long")


def gps_heatmap(lines: DataFrame) -> DataFrame:
    """Points and trips (lines with a point there) per cell of a thousandth of
    a degree."""
    cells = F.array_sort(F.transform("points", lambda p: F.struct(
        cell(p["lon"]).alias("cell_lon"), cell(p["lat"]).alias("cell_lat"))))
    visits = with_points(lines).select(F.inline(F.array(F.struct(cells.alias("c"))))).select(
        F.inline(F.transform("c", lambda here, at: F.struct(
            here["cell_lon"].alias("cell_lon"), here["cell_lat"].alias("cell_lat"),
            # In order of cells, the first point of each counts the trip.
            F.when((at > 0) & (F.get("c", at - 1) == here), 0).otherwise(1).alias("first")))))
    return visits.groupBy("cell_lon", "cell_lat").agg(
        F.sum("first").alias("trips"), F.count(F.lit(1)).alias("points"))
