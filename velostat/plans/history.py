"""Every version of each trip record, with the time it was valid.

The history is a table of complete snapshots (:mod:`velostat.sinks.versioned`).
Each snapshot's manifest holds the number of records and a checksum of every
monthly file it was made from, so a run that finds the same deliveries changes
nothing, however their rows are ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostat.sinks.versioned import latest_version, read_version, write_version
from velostat.sources.movements import departure_text

CONTENT = ["idunplug_station", "idplug_station", "departure_text", "travel_time", "ageRange",
           "user_day_code"]


def nulls_last(columns: list[str]) -> Column:
    """A struct that orders rows by ``columns``, nulls last."""
    return F.struct(*(part for c in columns for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))


def trip_versions(movements: DataFrame) -> DataFrame:
    """One row per version of a trip: trip_id, version (from 1), its content,
    valid_from and valid_to (null for the last).

    A version begins where the content differs from the delivery before it;
    going back to earlier content is a new version. Of deliveries at the same
    instant the one whose content comes first counts, so repeats are merged
    before the shuffle.
    """
    rows = movements.withColumn("departure_text", departure_text())
    deliveries = rows.groupBy("trip_id", "ingested_at").agg(F.min(nulls_last(CONTENT)).alias("content"))
    in_order = Window.partitionBy("trip_id").orderBy("ingested_at")
    changes = (deliveries.withColumn("before", F.lag("content").over(in_order))
               .where(~F.col("content").eqNullSafe(F.col("before"))))
    return changes.select(
        "trip_id", F.row_number().over(in_order).cast("long").alias("version"),
        *(F.col("content")[c].alias(c) for c in CONTENT), F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(in_order).alias("valid_to"))


def deliveries_by_file(movements: DataFrame) -> DataFrame:
    """Records and checksum of each monthly file, the same in any row order."""
    row = F.xxhash64("trip_id", "ingested_at", departure_text(),
                     *(c for c in CONTENT if c != "departure_text"))
    return movements.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"), F.sum(row.cast("decimal(20,0)")).alias("checksum"))


def update_trip_history(spark: SparkSession, movements: DataFrame, table_dir: str) -> DataFrame:
    """Bring the history at ``table_dir`` up to date with all deliveries and
    return it. Without new deliveries the table stays as it is."""
    current = latest_version(spark, table_dir)
    files = deliveries_by_file(movements)
    if current is not None:
        data, manifest = read_version(spark, current[1])
        # A row per monthly file on both sides.
        if set(manifest.collect()) == set(files.collect()):
            return data
    folder = write_version(trip_versions(movements), files, table_dir, current[0] + 1 if current else 1)
    return read_version(spark, folder)[0]


def as_known_at(history: DataFrame, moment: Column) -> DataFrame:
    """The trip records as they stood at ``moment``, one row per trip."""
    return history.where((F.col("valid_from") <= moment)
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
