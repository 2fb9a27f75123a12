"""Keeping persistent trip tables current as monthly deliveries arrive.

* :func:`incremental_month_load` loads each newly arrived monthly file of
  raw lines once into a trips table partitioned by file and load. A log of
  loads is appended only after the data is written and readers see the
  latest logged load of each file, so a run that stops half way is simply
  redone by the next run, and no line is ever counted twice.
* :func:`merge_trip_corrections` merges typed records into a current-trips
  table keyed by ``trip_id`` where the latest delivery (``ingested_at``)
  wins and ``versions`` counts every delivered row. Each file contributes
  by itself, so merging the same files again changes nothing, and a file that
  has grown since replaces what it contributed.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.period import StudyPeriod
from velostat.operators.joins import join_small
from velostat.plans.ingest import TRIPS_TABLE_COLUMNS, TRIPS_TABLE_TYPES
from velostat.plans.quality import current_trip_columns
from velostat.sources.lines import select_period_lines, trips_from_lines

CURRENT_TRIP_FIELDS = ["idunplug_station", "idplug_station", "departure_text", "travel_time",
                       "ageRange", "user_day_code", "source_file", "ingested_at"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def incremental_month_load(spark: SparkSession, lines: DataFrame, period: StudyPeriod,
                           table_dir: str, reload: tuple[str, ...] = ()) -> DataFrame:
    """Load the period's monthly files that arrived since the last run (and
    any named in ``reload``) into ``table_dir``; return the current trips.

    Each run writes its files under a new ``load_id`` partition (append
    only, never touching earlier loads) and then logs ``(source_file,
    load_id)``. The table is the latest logged load of each file, so a
    reload becomes visible all at once when its log entry lands, a run that
    stops before logging leaves the previous load current, and a reloaded
    file with no valid line correctly contributes no rows.
    """
    trips_path = os.path.join(table_dir, "trips")
    log_path = os.path.join(table_dir, "loaded_files")
    wanted = period.distinct_loaded_files()
    # One small row per arrived file: bounded by the number of requested files.
    arrived = {r.source_file for r in select_period_lines(lines, period)
               .select("source_file").distinct().collect()}
    loaded = ({r.source_file for r in spark.read.parquet(log_path).select("source_file").collect()}
              if _exists(spark, log_path) else set())
    todo = sorted(f for f in wanted if f in arrived and (f not in loaded or f in reload))
    if todo:
        load_id = time.time_ns()
        fresh = trips_from_lines(lines.where(F.col("source_file").isin(todo)))
        (fresh.withColumn("load_id", F.lit(load_id)).write.mode("append")
         .partitionBy("source_file", "load_id").parquet(trips_path))
        log = spark.createDataFrame([(f, load_id) for f in todo],
                                    "source_file string, load_id long")
        log.withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(log_path)
    return current_trips_table(spark, table_dir)


def current_trips_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest logged load of every file of an incrementally loaded
    trips table (empty before the first load). The log is one row per load,
    so it is broadcast and prunes the table's partitions."""
    trips_path = os.path.join(table_dir, "trips")
    log_path = os.path.join(table_dir, "loaded_files")
    schema = ", ".join(f"{c} {t}" for c, t in TRIPS_TABLE_TYPES)
    if not (_exists(spark, log_path) and _exists(spark, trips_path)):
        return spark.createDataFrame([], schema)
    latest = (spark.read.parquet(log_path).groupBy("source_file")
              .agg(F.max("load_id").alias("load_id")))
    return (join_small(spark.read.schema(f"{schema}, load_id long").parquet(trips_path), latest, ["source_file", "load_id"])
            .select(*TRIPS_TABLE_COLUMNS))


def latest_deliveries(rows: DataFrame, *within: str) -> DataFrame:
    """One row per ``trip_id`` (and ``within`` columns): the fields of its latest delivery and the
    summed ``versions``. Rows carry the current-trip columns and
    ``versions``."""
    latest = F.max_by(F.struct(*CURRENT_TRIP_FIELDS), F.col("ingested_at"))
    return (rows.groupBy("trip_id", *(F.col(name).alias(f"_{name}") for name in within))
            .agg(latest.alias("_latest"), F.sum("versions").alias("versions"))
            .select("trip_id", *[F.col("_latest")[c].alias(c) for c in CURRENT_TRIP_FIELDS],
                    "versions"))


def as_current_rows(movements: DataFrame) -> DataFrame:
    """Movements records as current-trip rows, each one delivery."""
    return movements.select(*current_trip_columns(), F.lit(1).cast("long").alias("versions"))


def merge_trip_corrections(spark: SparkSession, movements: DataFrame, table_dir: str) -> DataFrame:
    """Bring the current-trips table at ``table_dir`` up to date with the
    monthly files of ``movements`` and return it.

    Each file's contribution, its latest delivery and number of deliveries per
    trip, is kept apart and combined when reading. A file whose number of
    records or latest ``ingested_at`` has changed since it was merged is
    merged anew, whole, and replaces its earlier contribution; other files are
    not written again.
    """
    log_path = os.path.join(table_dir, "merged_files")
    # Delivered files: bounded by the number of monthly files.
    delivered = {row["source_file"]: (row["records"], row["latest"]) for row in
                 movements.groupBy("source_file").agg(
                     F.count(F.lit(1)).alias("records"),
                     F.unix_micros(F.max("ingested_at")).alias("latest")).collect()}
    merged = {}
    if _exists(spark, log_path):
        for row in spark.read.parquet(log_path).orderBy("load_id").collect():
            merged[row["source_file"]] = row["records"], row["latest"]
    todo = sorted(name for name, state in delivered.items() if merged.get(name) != state)
    if todo:
        load_id = time.time_ns()
        rows = as_current_rows(movements.where(F.col("source_file").isin(todo)))
        (latest_deliveries(rows, "source_file").withColumn("load_id", F.lit(load_id))
         .write.mode("append").partitionBy("source_file", "load_id")
         .parquet(os.path.join(table_dir, "contributions")))
        (spark.createDataFrame([(name, load_id, *delivered[name]) for name in todo],
                               "source_file string, load_id long, records long, latest long")
         .write.mode("append").parquet(log_path))
    if not todo and not merged:
        return latest_deliveries(as_current_rows(movements.limit(0)))
    current = (spark.read.parquet(log_path).groupBy("source_file")
               .agg(F.max("load_id").alias("load_id")))
    contributions = spark.read.parquet(os.path.join(table_dir, "contributions"))
    return latest_deliveries(join_small(contributions, current, ["source_file", "load_id"]))
