"""Monthly figures as they stood after each monthly file had come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat.plans.itineraries import newest_first
from velostat.session import materialize

MONTH = ["year", "month"]


def file_changes(trips: DataFrame) -> DataFrame:
    """What every file changed: source_file, year, month, user_day_code,
    travel_time and ``trips``, 1 for a trip that counts from then on and -1 for
    the delivery that it replaces.

    A trip id counts by its newest delivery so far; of those at one instant the
    smallest counts.
    """
    content = F.struct(newest_first("ingested_at").alias("age"), "trip_date", "user_day_code", "travel_time")
    by_file = trips.groupBy("trip_id", "source_file").agg(F.min(content).alias("trip"))
    files = Window.partitionBy("trip_id").orderBy("source_file")
    known = by_file.select("trip_id", "source_file", F.min("trip").over(files).alias("now"))
    known = known.withColumn("before", F.lag("now").over(files))
    return (known.select("source_file", F.inline(F.array(
                F.struct(F.lit(1).alias("trips"), F.col("now").alias("trip")),
                F.struct(F.lit(-1).alias("trips"), F.col("before").alias("trip")))))
            .where("trip IS NOT NULL")
            .select("source_file", F.year("trip.trip_date").alias("year"), F.month("trip.trip_date").alias("month"),
                    "trip.user_day_code", "trip.travel_time", "trips"))


def monthly_figures_as_known(trips: DataFrame) -> DataFrame:
    """Trips, riders and mean duration of each month of departure as known
    after each file, and the share of the trips that are known in the end.

    ``trips`` carry ``ingested_at``; their files are named so that they sort by
    month. Only changes are counted and then added up over the files, so the
    work does not grow with the number of files that a trip outlives.
    """
    by_rider = file_changes(trips).groupBy(*MONTH, "user_day_code", "source_file").agg(
        F.sum("trips").alias("trips"), F.sum(F.col("trips") * F.col("travel_time")).alias("seconds"))
    of_rider = Window.partitionBy(*MONTH, "user_day_code").orderBy("source_file")
    known = by_rider.withColumn("known", F.sum("trips").over(of_rider))
    # A rider is new with the first trip and gone with the last.
    riders = (F.col("known") > 0).cast("int") - (F.col("known") > F.col("trips")).cast("int")
    changes = materialize(known.withColumn("riders", riders).groupBy(*MONTH, "source_file").agg(
        *(F.sum(c).alias(c) for c in ("trips", "riders", "seconds"))))
    # From here on a row per month and file. A month's figures hold until the
    # next file that changes them.
    files = F.array(*(F.lit(row[0]) for row in changes.select("source_file").distinct().orderBy("source_file").collect()))
    of_month = Window.partitionBy(*MONTH).orderBy("source_file")
    totals = changes.select(
        *MONTH, "source_file", F.lead("source_file").over(of_month).alias("until"),
        *(F.sum(c).over(of_month).alias(c) for c in ("trips", "riders", "seconds")),
        F.sum("trips").over(Window.partitionBy(*MONTH)).alias("final"))
    holds = F.filter(files, lambda f: (f >= F.col("source_file")) & (F.col("until").isNull() | (f < F.col("until"))))
    return totals.where("trips > 0").select(
        F.explode(holds).alias("known_after"), *MONTH, "trips", "riders",
        (F.col("seconds") / F.col("trips")).alias("avg_travel_time"),
        F.when(F.col("final") > 0, F.col("trips") / F.col("final")).alias("share_of_final"))
