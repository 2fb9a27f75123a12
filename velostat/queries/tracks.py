"""Queries over the GPS tracks of raw trip lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostat.plans import tracks
from velostat.queries.common import DEFAULT_PERIOD
from velostat.queries.ingest import movement_lines
from velostat.sources.lines import select_period_lines


def gps_trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance really ridden and average speed of every trip with a track."""
    return tracks.gps_trip_distances(select_period_lines(movement_lines(spark, data_dir), DEFAULT_PERIOD))


def gps_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where bikes are ridden: trips and points per thousandth of a degree."""
    return tracks.gps_heatmap(select_period_lines(movement_lines(spark, data_dir), DEFAULT_PERIOD))
