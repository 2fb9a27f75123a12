"""The station catalog.

The catalog may list a station twice as identical rows, so every use goes
through :func:`station_catalog`, which keeps one row per ``station_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def station_catalog(stations: DataFrame) -> DataFrame:
    return stations.dropDuplicates(["station_id"])
