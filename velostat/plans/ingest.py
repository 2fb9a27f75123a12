"""Ingestion: decoding raw monthly lines into typed trips, quarantining the
rest, and per-file inventories and quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.functions.trip_json import TRIP_LINE_COLUMNS
from velostat.period import StudyPeriod
from velostat.sinks.tables import write_table
from velostat.sources.lines import bad_lines, decode_lines, line_quality, select_period_lines, \
    trips_from_lines
from velostat.sources.movements import missing_field, period_trips, select_files, with_clock

TRIPS_TABLE_COLUMNS = ["source_file", "line_no", *TRIP_LINE_COLUMNS]
TRIPS_TABLE_TYPES = [("source_file", "string"), ("line_no", "bigint"), ("origin", "bigint"),
                     ("destination", "bigint"), ("trip_date", "date"), ("year", "int"),
                     ("month", "int"), ("weekday", "int"), ("hour", "int"),
                     ("age_range", "bigint"), ("travel_time", "bigint"),
                     ("user_day_code", "string")]


def load_trips(lines: DataFrame, period: StudyPeriod, path: str) -> DataFrame:
    """Decode the period's lines and write the valid ones as a trips table
    at ``path``, partitioned by monthly file. Absent months are skipped and
    bad lines dropped. Returns the written table."""
    trips = trips_from_lines(select_period_lines(lines, period))
    return write_table(trips, path, partition_by=["source_file"]).select(*TRIPS_TABLE_COLUMNS)


def publish_trips(movements: DataFrame, period: StudyPeriod, path: str) -> DataFrame:
    """Validate the period's typed records once and write the canonical trips
    as a table partitioned by monthly file. Analyses then read the table,
    pruning by ``source_file``, instead of re-validating the raw records."""
    return write_table(period_trips(movements, period), path, partition_by=["source_file"])


def read_trips_table(spark: SparkSession, path: str, period: StudyPeriod) -> DataFrame:
    """Trips of ``period`` from a table written by :func:`publish_trips` or
    :func:`load_trips`; only the period's file partitions are read."""
    return select_files(spark.read.parquet(path), period)


def quarantine_lines(lines: DataFrame, period: StudyPeriod, path: str) -> DataFrame:
    """Write every invalid line of the period, unchanged, with a reason, to a
    quarantine table at ``path``; returns it. Together with
    :func:`load_trips` every line lands in exactly one of the two."""
    bad = bad_lines(select_period_lines(lines, period))
    return write_table(bad, path).select("source_file", "line_no", "value", "reason")


def file_inventory(spark: SparkSession, lines: DataFrame, period: StudyPeriod) -> DataFrame:
    """One row per requested monthly file (repeats once): whether it
    arrived, its line count and its valid line count."""
    names = list(dict.fromkeys(period.requested_files()))
    requested = spark.createDataFrame([(n,) for n in names], "source_file string")
    counts = (decode_lines(lines.where(F.col("source_file").isin(names)))
              .groupBy("source_file")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.count_if(F.col("reason").isNull()).alias("valid_lines")))
    return (requested.join(counts, "source_file", "left")
            .select("source_file", F.col("lines").isNotNull().alias("present"),
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce("valid_lines", F.lit(0)).cast("long").alias("valid_lines"))
            .orderBy("source_file"))


def line_quality_by_file(lines: DataFrame) -> DataFrame:
    """Per file: lines, valid, blank and otherwise broken lines."""
    return line_quality(lines).orderBy("source_file")


def movements_quality_by_file(movements: DataFrame) -> DataFrame:
    """Per file: all records, valid ones, ones with a missing field, and ones
    whose departure time is unreadable."""
    flagged = with_clock(movements.select(
        "source_file", "unplug_hourTime", missing_field().alias("missing")),
        "source_file", "missing")
    return (flagged.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(~F.col("missing") & F.col("clock").isNotNull()).alias("valid_rows"),
                 F.count_if(F.col("missing")).alias("missing_field_rows"),
                 F.count_if(~F.col("missing") & F.col("clock").isNull()).alias("bad_time_rows"))
            .orderBy("source_file"))
