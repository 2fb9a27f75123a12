"""Published reports beside the figures recomputed from the trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.plans import studies as S
from velostat.sources.reports import report_series


def computed_series(trips: DataFrame, n_weeks: int, n_years: int) -> DataFrame:
    """The five published studies, recomputed, as (report, x, computed)."""
    studies = {
        "riders_by_weekday.txt": S.unique_riders_by_weekday(trips, n_weeks),
        "riders_by_month.txt": S.unique_riders_by_month(trips, n_years),
        "duration_by_weekday.txt": S.mean_duration_by_weekday(trips),
        "duration_by_age.txt": S.mean_duration_by_age(trips),
        "round_trips_by_station.txt": S.round_trips_by_station(trips),
    }
    series = [study.select(F.lit(report).alias("report"), F.col(study.columns[0]).cast("double").alias("x"),
                           F.col(study.columns[1]).cast("double").alias("computed"))
              for report, study in studies.items()]
    return reduce(DataFrame.unionByName, series)


def reconcile_reports(report_lines: DataFrame, computed: DataFrame) -> DataFrame:
    """Every published figure with its recomputed value, and every recomputed
    figure that was never published: report, x, published, computed, ratio.

    A figure published twice stays twice. A published token that is no number
    fails the job.
    """
    published = report_series(report_lines).withColumnRenamed("y", "published")
    both = published.join(computed, ["report", "x"], "full_outer")
    return both.select("report", "x", "published", "computed", F.when(
        F.col("published") != 0, F.col("computed") / F.col("published")).alias("ratio"))
