"""Monthly files rewritten without bad lines, repeats and misfiled trips."""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostat.functions.trip_json import LINE_PADDING
from velostat.operators.joins import join_small
from velostat.period import StudyPeriod
from velostat.sinks.runs import latest_run, new_run
from velostat.sinks.tables import write_table
from velostat.sources.lines import decode_lines, select_period_lines

FILES = "files"


def clean_lines(lines: DataFrame, period: StudyPeriod) -> DataFrame:
    """Every distinct text of a valid line once, in the file of the month it
    departed in: source_file, line_no, value.

    Lines are in order of departure, then text. They are numbered within each
    hour first; the hours' offsets come from their counts.
    """
    valid = decode_lines(select_period_lines(lines, period)).where(F.col("reason").isNull())
    texts = valid.select(F.btrim("value", F.lit(LINE_PADDING)).alias("value"), "year", "month",
                         "trip_date", "hour").distinct()
    named = texts.select(F.format_string("%04d%02d_movements.json", "year", "month").alias("source_file"),
                         "trip_date", "hour", "value")
    hours = named.groupBy("source_file", "trip_date", "hour").agg(F.count(F.lit(1)).alias("n"))
    earlier = (Window.partitionBy("source_file").orderBy("trip_date", "hour")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = hours.select("source_file", "trip_date", "hour",
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("source_file", "trip_date", "hour").orderBy("value"))
    return join_small(named.withColumn("place", place), offsets, ["source_file", "trip_date", "hour"]).select(
        "source_file", (F.col("before") + F.col("place")).alias("line_no"), "value")


def write_clean_files(spark: SparkSession, lines: DataFrame, period: StudyPeriod, out_dir: str) -> DataFrame:
    """Write the clean lines as one text file (a folder of parts) per month in
    place of those of earlier runs, and return them. A requested month without
    trips gets an empty file."""
    run = new_run(out_dir)
    clean = write_table(clean_lines(lines, period), os.path.join(run, "lines"))
    folder = os.path.join(run, FILES)
    write_monthly_files(clean, folder, period.distinct_loaded_files())
    return clean


def write_monthly_files(lines: DataFrame, folder: str, names: Collection[str] = ()) -> None:
    """Write ``lines`` to ``folder`` as text, by month and in order, with an
    empty file for each of ``names``. One job writes all months."""
    spark = lines.sparkSession
    jvm = spark.sparkContext._jvm
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(os.path.join(folder, f"source_file={name}", "part-empty"))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path).close()
    (lines.repartitionByRange("source_file", "line_no").sortWithinPartitions("source_file", "line_no")
     .select("source_file", "value").write.mode("append").partitionBy("source_file").text(folder))


def clean_folder(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the current clean files, None before the first run."""
    run = latest_run(spark, out_dir, FILES)
    return run and os.path.join(run, FILES)
