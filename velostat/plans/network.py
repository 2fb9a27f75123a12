"""The station network: stations are nodes, trips are weighted directed
edges.

The trips are first aggregated into one edge per directed route (map-side
partial counts), so the iterative algorithms below run over a graph bounded
by the square of the station count, not over trips. Each iteration is a
DataFrame join and aggregation whose result is written to the session's
checkpoint folder, so a lost executor never replays earlier iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.operators import components
from velostat.operators.aggregates import count_by_key
from velostat.operators.joins import join_small
from velostat.session import materialize


def route_edges(trips: DataFrame) -> DataFrame:
    """One edge per directed route: ``src, dst, weight`` (trips)."""
    return count_by_key(trips, [F.col("origin").alias("src"), F.col("destination").alias("dst")],
                        "weight")


def network_nodes(edges: DataFrame) -> DataFrame:
    """Stations that are the origin or destination of any trip."""
    return (edges.select(F.col("src").alias("station"))
            .union(edges.select(F.col("dst").alias("station"))).distinct())


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """PageRank of a weighted directed graph: ``station, rank`` summing to 1.

    rank(b) = (1 - d) / N + d * (sum over a with out(a) > 0 of
    rank(a) * w(a, b) / out(a) + sum over a with out(a) = 0 of rank(a) / N).

    Power iteration: each round moves every station's rank along its routes.
    The change shrinks at least by the damping factor a round, which bounds
    all later changes together; iteration ends when that is below ``tolerance``.
    """
    nodes = materialize(network_nodes(edges))
    n = nodes.count()
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    routes = materialize(edges.join(out, "src").select(
        "src", F.col("dst").alias("station"), (F.col("weight") / F.col("_out")).alias("_share")))
    ranks = nodes.withColumn("rank", F.lit(1.0) / n)
    change = 1.0 if n else 0.0
    while change * damping / (1 - damping) > tolerance:
        moved = (join_small(routes, ranks.withColumnRenamed("station", "src"), "src")
                 .groupBy("station").agg(F.sum(F.col("rank") * F.col("_share")).alias("_moved")))
        arrived = materialize(ranks.join(moved, "station", "left")
                              .withColumn("_moved", F.coalesce("_moved", F.lit(0.0))))
        # Ranks of stations without outgoing trips spread over all.
        spread = (1 - damping * arrived.agg(F.sum("_moved")).first()[0]) / n
        new_rank = F.col("_moved") * damping + spread
        change = arrived.agg(F.sum(F.abs(new_rank - F.col("rank")))).first()[0]
        ranks = arrived.select("station", new_rank.alias("rank"))
    return ranks.orderBy(F.desc("rank"), "station")


def connected_components(edges: DataFrame) -> DataFrame:
    """``station, component``: the smallest station id of the station's
    connected part, linking two different stations joined by any trip in
    either direction. A station with only round trips is its own part."""
    links = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    return (components.connected_components(links)
            .withColumnRenamed("node", "station").orderBy("station"))
