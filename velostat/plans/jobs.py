"""Full study runs: decode a period's monthly lines once and publish the
nine study reports.

The decoded lines are first written to a staging table in the run's output
folder, so the raw JSON is parsed once per run and a lost executor never
re-parses it. Two passes over the staged trips then build a trip cube (count
and duration sum per route, weekday and age group) and the distinct
rider-days; the nine studies run from those small tables. Each study is written
as a Parquet table in report order and as a text report.

* tolerant: absent months and undecodable lines are skipped;
* strict: an absent month or any undecodable line of a requested file
  aborts the run, naming the file, before any report is written.
"""

from __future__ import annotations

import os
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.period import StudyPeriod
from velostat.plans import studies as S
from velostat.sinks.reports import TEXT, grouped_report, text, write_blocks
from velostat.sinks.runs import latest_run, new_run
from velostat.sinks.tables import write_table
from velostat.sources.lines import MissingMonthlyFile, decode_lines, select_period_lines
from velostat.functions.trip_json import TRIP_LINE_COLUMNS


class InvalidLineError(ValueError):
    """A requested monthly file holds a line that does not decode."""


def _c(*pieces) -> Column:
    """Concatenate literal text (str) and column values (Column)."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else text(p) for p in pieces])


# Text report layouts: (group columns or None, header, member order, line).
def _report_layout(name: str):
    c = F.col
    if name == "unique_riders_by_weekday":
        return None, None, ["weekday"], _c("Weekday ", c("weekday"),
                                           " ----> average unique riders ", c("avg_riders"))
    if name == "unique_riders_by_month":
        return None, None, ["month"], _c("Month ", c("month"),
                                         " ----> average unique riders ", c("avg_riders"))
    if name == "departure_ranking":
        return (["weekday"], _c("Weekday: ", c("weekday")), ["station_rank"],
                _c("Departure station: ", c("station"), " ---> average departures: ",
                   c("avg_departures")))
    if name == "arrival_ranking":
        return (["weekday"], _c("Weekday: ", c("weekday")), ["station_rank"],
                _c("Arrival station: ", c("station"), " ---> average arrivals: ",
                   c("avg_arrivals")))
    if name == "station_flow":
        return (["station"], _c("Station ", c("station"), ":"), ["weekday"],
                _c("Weekday ", c("weekday"), " ----> average departures: ", c("avg_departures"),
                   ", average arrivals: ", c("avg_arrivals")))
    if name == "mean_duration_by_route_age":
        return (["origin", "destination"],
                _c("Origin ", c("origin"), " - Destination ", c("destination")), ["age_range"],
                _c("Age group ", c("age_range"), " ----> mean duration: ", c("avg_travel_time")))
    if name == "mean_duration_by_weekday":
        return None, None, ["weekday"], _c("Weekday ", c("weekday"), " ----> mean duration: ",
                                           c("avg_travel_time"))
    if name == "mean_duration_by_age":
        return None, None, ["age_range"], _c("Age group ", c("age_range"),
                                             " ----> mean duration: ", c("avg_travel_time"))
    if name == "round_trips_by_station":
        return (None, None, [F.desc("round_trips"), F.asc("station")],
                _c("Station ", c("station"), " ----> round trips ", c("round_trips")))
    raise KeyError(name)


def write_text_report(result: DataFrame, name: str, path: str) -> None:
    """Render a study's rows with its layout and write them as text."""
    group, header, order, detail = _report_layout(name)
    if group is None:
        result.orderBy(*order).select(detail.alias("value")).write.mode("errorifexists").text(path)
    else:
        blocks = grouped_report(result, group, header, order, detail)
        write_blocks(blocks, group, path)


def publish_text_report(result: DataFrame, name: str, report_dir: str) -> DataFrame:
    """Publish a study as the current text report of ``report_dir`` and return
    its lines as written. The study is computed once."""
    run = new_run(report_dir)
    write_text_report(write_table(result, os.path.join(run, name)), name, os.path.join(run, TEXT))
    return read_text_report(result.sparkSession, report_dir)


def read_text_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The current report of ``report_dir``: the one published last."""
    run = latest_run(spark, report_dir, TEXT)
    if run is None:
        raise FileNotFoundError(f"no complete report in {report_dir}")
    return spark.read.text(os.path.join(run, TEXT))


def stage_lines(lines: DataFrame, period: StudyPeriod, path: str) -> DataFrame:
    """Decode the period's lines once into a staging table: every line with
    its ``reason`` (null when valid) and trip columns."""
    decoded = decode_lines(select_period_lines(lines, period)).select(
        "source_file", "line_no", "reason", *TRIP_LINE_COLUMNS)
    return write_table(decoded, path)


def check_strict(staged: DataFrame, period: StudyPeriod, arrived: Collection[str] = ()) -> None:
    """Raise for the first absent requested file or file with a bad line.

    Reads one small per-file summary of the staging table. A file without
    lines is in no table; it counts as arrived if ``arrived`` names it.
    """
    summary = {r["source_file"]: r["bad"] for r in
               staged.groupBy("source_file")
               .agg(F.count_if(F.col("reason").isNotNull()).alias("bad")).collect()}
    for name in period.distinct_loaded_files():
        if name not in summary and name not in arrived:
            raise MissingMonthlyFile(f"monthly file not found: {name}")
    for name in period.distinct_loaded_files():
        if summary.get(name):
            first = (staged.where((F.col("source_file") == name) & F.col("reason").isNotNull())
                     .select("line_no", "reason").first())
            raise InvalidLineError(
                f"{name}: line {first['line_no']} does not decode ({first['reason']})")


SUMMARY = "summary"


def latest_studies(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the current report set under ``out_dir``, or None."""
    return latest_run(spark, out_dir, SUMMARY)


def run_studies(spark: SparkSession, lines: DataFrame, period: StudyPeriod, out_dir: str,
                strict: bool = False, arrived: Collection[str] = ()) -> DataFrame:
    """Run the nine studies over ``lines`` for ``period`` and publish them.
    A strict run takes the files of ``lines`` and those in ``arrived``, which
    may be empty, as delivered.

    Each run writes into a new folder ``out_dir/run-<time>-<id>``
    (``<study>`` Parquet, ``<study>.txt`` text, then ``summary``); the newest
    run with a summary is the current report set (:func:`latest_studies`), so a
    run replaces the earlier reports without deleting them, and a run that
    fails publishes nothing. Returns ``study, row_count``.
    """
    out_dir = new_run(out_dir)
    staged = stage_lines(lines, period, os.path.join(out_dir, "_staged_lines"))
    if strict:
        check_strict(staged, period, arrived)
    trips = staged.where(F.col("reason").isNull()).select(*TRIP_LINE_COLUMNS)
    # Two passes over the decoded trips feed all nine studies: a trip cube
    # for the station and duration studies and the distinct rider-days for
    # the rider studies, both written so that each is computed once and the
    # studies start from them.
    with ThreadPoolExecutor(max_workers=2) as pool:
        cube_f = pool.submit(write_table, S.study_cube(trips), os.path.join(out_dir, "_cube"))
        riders_f = pool.submit(write_table, S.rider_days(trips), os.path.join(out_dir, "_riders"))
        cube, riders = cube_f.result(), riders_f.result()

    def publish(name: str) -> tuple[str, int]:
        source = riders if name in S.RIDER_STUDIES else cube
        result = S.run_study(name, source, period.n_weeks, period.n_years)
        table = write_table(result, os.path.join(out_dir, name))
        write_text_report(table, name, os.path.join(out_dir, f"{name}.txt"))
        return name, table.count()

    # The studies are independent jobs over the cube and rider tables;
    # submitting them together lets the scheduler run their tasks side by side.
    with ThreadPoolExecutor(max_workers=len(S.STUDIES)) as pool:
        rows = list(pool.map(publish, S.STUDIES))
    summary = spark.createDataFrame(rows, "study string, row_count bigint")
    return write_table(summary.coalesce(1), os.path.join(out_dir, SUMMARY))
