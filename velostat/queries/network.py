"""Network queries over the station graph of the default period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostat.plans.network import connected_components, pagerank, route_edges
from velostat.queries.common import study_trips, with_trips


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of stations in the trip-weighted route graph (damping 0.85)."""
    return pagerank(route_edges(study_trips(spark, data_dir)))


def station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected parts of the network, labelled by their smallest station."""
    return connected_components(route_edges(study_trips(spark, data_dir)))


# Components by reachability: every station reaches itself and, through
# trips in either direction between different stations, its whole part;
# the component is the smallest station reached.
STATION_COMPONENTS_SQL = with_trips("""
, links AS (SELECT origin AS a, destination AS b FROM trips WHERE origin <> destination
            UNION SELECT destination, origin FROM trips WHERE origin <> destination),
nodes AS (SELECT origin AS s FROM trips UNION SELECT destination FROM trips),
reach AS (SELECT s, s AS r FROM nodes
          UNION SELECT reach.s, links.b FROM reach JOIN links ON links.a = reach.r)
SELECT s AS station, min(r) AS component FROM reach GROUP BY s""")
