"""Data-quality reports over the operator's records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat.operators.aggregates import count_by_key
from velostat.sources.movements import departure_text

DAY_SECONDS = 86_400


def repeated_trip_ids(movements: DataFrame) -> DataFrame:
    """Trip ids delivered more than once: rows with the id and distinct
    versions among them (every column compared, nulls equal).

    Identical rows are collapsed first (partial aggregation on all columns),
    so the per-id step sees one row per version.
    """
    cols = movements.columns
    versions = movements.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("trip_id")
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") >= 2)
            .orderBy("trip_id"))


def duration_outliers(trips: DataFrame, max_seconds: int = DAY_SECONDS) -> DataFrame:
    """Trips with a negative duration or one longer than ``max_seconds``;
    repeated rows kept. The studies keep these trips; this only lists them."""
    t = F.col("travel_time")
    return (trips.where((t < 0) | (t > max_seconds))
            .select("trip_id", "origin", "destination", "trip_date", "travel_time",
                    F.when(t < 0, F.lit("negative")).otherwise(F.lit("over_a_day")).alias("reason")))


def file_year_month() -> Column:
    """year * 100 + month of a ``YYYYMM_movements.json`` file name."""
    return F.substring(F.col("source_file"), 1, 6).try_cast("int")


def late_arrivals_by_file(trips: DataFrame) -> DataFrame:
    """Per monthly file: trips, those that departed in an earlier month than
    the file's, and their share."""
    late = (F.col("year") * 100 + F.col("month")) < file_year_month()
    return (trips.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(late).alias("late_trips"))
            .withColumn("share_late", F.col("late_trips") / F.col("trips"))
            .orderBy("source_file"))


def rider_code_case_collisions(trips: DataFrame) -> DataFrame:
    """Rider codes equal up to letter case but written differently: per
    lower-case form, the number of written forms and their trips."""
    per_code = count_by_key(trips, ["user_day_code"], "n")
    return (per_code.groupBy(F.lower("user_day_code").alias("code_lower"))
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("trips"))
            .where(F.col("variants") >= 2)
            .orderBy("code_lower"))


def current_trip_columns() -> list:
    """Columns of the current-trips table, from a movements row."""
    return ["trip_id", "idunplug_station", "idplug_station",
            departure_text().alias("departure_text"), "travel_time", "ageRange",
            "user_day_code", "source_file", "ingested_at"]
