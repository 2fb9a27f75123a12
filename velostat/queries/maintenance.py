"""Table-maintenance queries: incremental loads, correction merges and what
late records changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostat.plans import as_known
from velostat.plans.history import update_trip_history
from velostat.plans.maintenance import incremental_month_load as load_months
from velostat.plans.maintenance import merge_trip_corrections
from velostat.queries.common import DEFAULT_PERIOD, VALID_MOVEMENTS_SQL, movements, with_trips
from velostat.queries.ingest import movement_lines
from velostat.session import work_dir
from velostat.sources.movements import canonical_trips, select_files


def incremental_month_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every arrived 2017-2018 monthly file into a fresh trips table,
    then run again: the second run finds nothing new and adds nothing."""
    table_dir = work_dir(spark, "incremental_trips")
    lines = movement_lines(spark, data_dir)
    load_months(spark, lines, DEFAULT_PERIOD, table_dir)
    return load_months(spark, lines, DEFAULT_PERIOD, table_dir)


def upsert_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries into a fresh current-trips table, then merge
    them again: the rerun leaves the table unchanged."""
    table_dir = work_dir(spark, "current_trips")
    merge_trip_corrections(spark, movements(spark, data_dir), table_dir)
    return merge_trip_corrections(spark, movements(spark, data_dir), table_dir)


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of all trip records, then run again: the second run
    finds the same deliveries and leaves the table as it is."""
    table_dir = work_dir(spark, "trip_history")
    update_trip_history(spark, movements(spark, data_dir), table_dir)
    return update_trip_history(spark, movements(spark, data_dir), table_dir)


def monthly_figures_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's figures as they stood after every monthly file."""
    records = select_files(movements(spark, data_dir), DEFAULT_PERIOD)
    return as_known.monthly_figures_as_known(canonical_trips(records, "ingested_at"))


# A version starts wherever the content differs from the delivery before.
TRIP_VERSION_HISTORY_SQL = """
WITH m AS (SELECT trip_id, ingested_at AT TIME ZONE 'UTC' AS ingested_at, idunplug_station AS a, idplug_station AS b, unplug_hourTime['$date'] AS c,
                  travel_time AS d, ageRange AS e, user_day_code AS f FROM movements),
one AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY trip_id, ingested_at
          ORDER BY a NULLS LAST, b NULLS LAST, c NULLS LAST, d NULLS LAST, e NULLS LAST, f NULLS LAST) = 1),
changed AS (SELECT * FROM one WINDOW w AS (PARTITION BY trip_id ORDER BY ingested_at)
            QUALIFY row_number() OVER w = 1 OR (a, b, c, d, e, f) IS DISTINCT FROM
              (lag(a) OVER w, lag(b) OVER w, lag(c) OVER w, lag(d) OVER w, lag(e) OVER w, lag(f) OVER w))
SELECT trip_id, row_number() OVER w AS version, a, b, c, d, e, f, ingested_at AS valid_from,
       lead(ingested_at) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY trip_id ORDER BY ingested_at)"""

# For every file all trips up to it, each by its newest delivery.
MONTHLY_FIGURES_AS_KNOWN_SQL = with_trips(f"""
WITH t AS (SELECT *, CAST(ts AS DATE) AS day FROM ({VALID_MOVEMENTS_SQL}) WHERE source_file IN (SELECT source_file FROM trips)),
known AS (SELECT f.source_file AS known_after, t.* EXCLUDE source_file
          FROM (SELECT DISTINCT source_file FROM t) f JOIN t ON t.source_file <= f.source_file
          QUALIFY row_number() OVER (PARTITION BY f.source_file, trip_id
                                     ORDER BY ingested_at DESC, day, user_day_code, travel_time) = 1),
figures AS (SELECT known_after, CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month, count(*) AS trips,
                   count(DISTINCT user_day_code) AS riders, sum(travel_time) / count(*) AS avg_travel_time
            FROM known GROUP BY ALL)
SELECT f.*, f.trips / l.trips AS share_of_final
FROM figures f LEFT JOIN figures l ON l.year = f.year AND l.month = f.month
  AND l.known_after = (SELECT max(source_file) FROM t)""")
