"""Ingestion and full-run queries over the raw monthly lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostat.period import StudyPeriod
from velostat.plans import field_profile
from velostat.plans import ingest as I
from velostat.plans.clean_files import clean_folder, write_clean_files
from velostat.plans.jobs import run_studies
from velostat.plans.reconcile import computed_series, reconcile_reports
from velostat.queries.common import (CANONICAL_TRIPS_SQL, DEFAULT_PERIOD, N_WEEKS, N_YEARS, movements,
                                     study_trips, with_trips)
from velostat.session import work_dir
from velostat.sources.lines import read_trips_strict
from velostat.sources.reports import report_series
from velostat.sources.tables import read_table


def movement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movement_lines")


def load_trips_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips of the valid lines of 2017-2018, written as a table."""
    return I.load_trips(movement_lines(spark, data_dir), DEFAULT_PERIOD,
                        work_dir(spark, "trips_from_lines"))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every undecodable line of 2017-2018 with a reason, written as a table."""
    return I.quarantine_lines(movement_lines(spark, data_dir), DEFAULT_PERIOD,
                              work_dir(spark, "quarantine"))


def clean_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly files of 2017-2018 without bad lines, repeats and misfiled
    trips."""
    return write_clean_files(spark, movement_lines(spark, data_dir), DEFAULT_PERIOD,
                             work_dir(spark, "clean_files", fresh=False))


def read_clean_trips_strictly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the monthly files, then read their trips under the strict rule."""
    folder = work_dir(spark, "clean_files")
    write_clean_files(spark, movement_lines(spark, data_dir), DEFAULT_PERIOD, folder)
    return read_trips_strict(spark, clean_folder(spark, folder), DEFAULT_PERIOD)


def monthly_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.file_inventory(spark, movement_lines(spark, data_dir), DEFAULT_PERIOD)


def line_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.line_quality_by_file(movement_lines(spark, data_dir))


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON types of every raw monthly file, whatever its month."""
    return field_profile.raw_field_profile(movement_lines(spark, data_dir))


def movements_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.movements_quality_by_file(movements(spark, data_dir))


def read_report_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published report lines as (report, x, y), x the second token."""
    return report_series(read_table(spark, data_dir, "report_lines"), pos=1)


def reconcile_published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published figures beside those of the trips of 2017-2018."""
    computed = computed_series(study_trips(spark, data_dir), N_WEEKS, N_YEARS)
    return reconcile_reports(read_table(spark, data_dir, "report_lines"), computed)


def run_studies_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_studies(spark, movement_lines(spark, data_dir), DEFAULT_PERIOD,
                       work_dir(spark, "studies_tolerant"))


def run_studies_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fails on the 2017-2018 lines: a month is absent and bad lines exist."""
    return run_studies(spark, movement_lines(spark, data_dir), DEFAULT_PERIOD,
                       work_dir(spark, "studies_strict"), strict=True)


def run_studies_legacy_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolerant run skipping every 2017 file and every May file, divisors
    unchanged (the legacy exclusion)."""
    period = StudyPeriod(DEFAULT_PERIOD.years, DEFAULT_PERIOD.months,
                         exclude_years=(2017,), exclude_months=(5,))
    return run_studies(spark, movement_lines(spark, data_dir), period,
                       work_dir(spark, "studies_legacy"))


# Report lines split on runs of space, tab, CR or LF; x the second token,
# y the last, both as numbers; blank lines skipped; ascending x per report.
READ_REPORT_SERIES_SQL = r"""
SELECT report, CAST(t[2] AS DOUBLE) AS x, CAST(t[-1] AS DOUBLE) AS y
FROM (SELECT report, regexp_extract_all(value, '[^ \t\r\n]+') AS t FROM report_lines)
WHERE len(t) > 0
ORDER BY report, x"""

# Published figures and the five studies, matched by report and number.
RECONCILE_PUBLISHED_REPORTS_SQL = with_trips(f"""
WITH p AS ({READ_REPORT_SERIES_SQL}),
c AS (SELECT 'riders_by_weekday.txt' AS report, weekday AS x, count(DISTINCT user_day_code) / {N_WEEKS}.0 AS v
      FROM trips GROUP BY weekday
      UNION ALL SELECT 'riders_by_month.txt', month, count(DISTINCT user_day_code) / {N_YEARS}.0
      FROM trips GROUP BY month
      UNION ALL SELECT 'duration_by_weekday.txt', weekday, sum(travel_time) / count(*) FROM trips GROUP BY weekday
      UNION ALL SELECT 'duration_by_age.txt', age_range, sum(travel_time) / count(*)
      FROM trips WHERE age_range > 0 GROUP BY age_range
      UNION ALL SELECT 'round_trips_by_station.txt', origin, count(*)
      FROM trips WHERE origin = destination GROUP BY origin)
SELECT coalesce(p.report, c.report), CAST(coalesce(p.x, c.x) AS DOUBLE), p.y, CAST(c.v AS DOUBLE),
       CASE WHEN p.y != 0 THEN c.v / p.y END
FROM p FULL JOIN c ON p.report = c.report AND p.x = c.x""")

# Per file: all records, valid ones, ones missing a field, ones with an
# unreadable departure time.
MOVEMENTS_QUALITY_BY_FILE_SQL = f"""
WITH m AS (
  SELECT source_file,
         (unplug_hourTime IS NULL OR unplug_hourTime['$date'] IS NULL OR idunplug_station IS NULL
          OR idplug_station IS NULL OR travel_time IS NULL OR ageRange IS NULL
          OR user_day_code IS NULL) AS missing
  FROM movements),
v AS (SELECT source_file, count(*) AS n FROM ({CANONICAL_TRIPS_SQL}) GROUP BY source_file)
SELECT source_file, count(*) AS rows, coalesce(any_value(v.n), 0) AS valid_rows,
       count(*) FILTER (WHERE missing) AS missing_field_rows,
       count(*) FILTER (WHERE NOT missing) - coalesce(any_value(v.n), 0) AS bad_time_rows
FROM m LEFT JOIN v USING (source_file) GROUP BY source_file"""
