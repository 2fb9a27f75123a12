"""Inputs shared by the named queries, and the matching DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostat.period import StudyPeriod, full_years
from velostat.sources.movements import period_trips
from velostat.sources.tables import read_table

# The default study period: every month of 2017 and 2018.
DEFAULT_PERIOD: StudyPeriod = full_years((2017, 2018))
N_WEEKS = DEFAULT_PERIOD.n_weeks
N_YEARS = DEFAULT_PERIOD.n_years


def movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movements")


def study_trips(spark: SparkSession, data_dir: str,
                period: StudyPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Canonical trips of the period's monthly files."""
    return period_trips(movements(spark, data_dir), period)


def _files_sql(period: StudyPeriod) -> str:
    return ", ".join(f"'{f}'" for f in period.distinct_loaded_files())


# DuckDB statement of the ``movements`` rows whose six trip fields are
# non-null and whose departure time has the accepted shape and names a real
# calendar time: all columns, plus ``d`` (the time text) and ``ts`` (the
# clock time as written, no offset applied).
VALID_MOVEMENTS_SQL = r"""
SELECT * FROM (
  SELECT *, CASE WHEN regexp_full_match(d, '\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}(Z|[+-]\d{2}:?\d{2})')
                  AND TRY_CAST(p.y AS INT) >= 1
                  AND CAST(p.h AS INT) < 24 AND CAST(p.mi AS INT) < 60 AND CAST(p.s AS INT) < 60
            THEN try_cast(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST(p.y AS INT), CAST(p.mo AS INT),
                          CAST(p.dd AS INT), CAST(p.h AS INT), CAST(p.mi AS INT), CAST(p.s AS INT)) AS TIMESTAMP)
            END AS ts
  FROM (
    SELECT *, regexp_extract(d, '^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})',
                             ['y', 'mo', 'dd', 'h', 'mi', 's']) AS p
    FROM (SELECT *, unplug_hourTime['$date'] AS d FROM movements)
    WHERE d IS NOT NULL AND idunplug_station IS NOT NULL AND idplug_station IS NOT NULL
      AND travel_time IS NOT NULL AND ageRange IS NOT NULL AND user_day_code IS NOT NULL
  )
)
WHERE ts IS NOT NULL
"""

# DuckDB statement of the canonical trip row: valid movements with calendar
# fields read from the clock time as written.
CANONICAL_TRIPS_SQL = f"""
SELECT trip_id, idunplug_station AS origin, idplug_station AS destination,
       CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month,
       CAST(isodow(ts) - 1 AS INT) AS weekday, CAST(hour(ts) AS INT) AS hour,
       CAST(ts AS DATE) AS trip_date, ageRange AS age_range, travel_time,
       user_day_code, source_file
FROM ({VALID_MOVEMENTS_SQL})
"""


def period_trips_sql(period: StudyPeriod = DEFAULT_PERIOD) -> str:
    """DuckDB statement of the canonical trips of a period's files."""
    return (f"SELECT * FROM ({CANONICAL_TRIPS_SQL}) "
            f"WHERE source_file IN ({_files_sql(period)})")


# DuckDB statement of the trips of the default period.
TRIPS_SQL = period_trips_sql()


def with_trips(select_sql: str) -> str:
    """Prefix a statement over ``trips`` with the default-period trips CTE
    (merged into the statement's own WITH clause if it has one; a statement
    starting with a comma continues a recursive WITH clause)."""
    body = select_sql.lstrip()
    if body.upper().startswith("WITH "):
        return f"WITH trips AS ({TRIPS_SQL}),\n{body[5:]}"
    if body.startswith(","):
        return f"WITH RECURSIVE trips AS ({TRIPS_SQL})\n{body}"
    return f"WITH trips AS ({TRIPS_SQL})\n{body}"
