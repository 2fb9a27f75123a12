"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from velostat.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), where
    ``component`` is the smallest node reachable from it.

    Links are rewired towards ever smaller neighbours until each node hangs
    on its component's smallest one; long chains shorten geometrically, so the
    number of rounds grows with the logarithm of the graph's size. The loop
    ends when a round changes nothing. Only minima are aggregated per node, so
    a node with very many links needs no more memory than others.
    """
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    current = materialize(_ordered(links))
    state = _fingerprint(current)
    while True:
        current = materialize(_to_smaller(_to_larger(current)))
        state, before = _fingerprint(current), state
        if state == before:
            break
    return (nodes.join(current.select(F.col("b").alias("node"), F.col("a").alias("smallest")),
                       "node", "left")
            .select("node", F.coalesce("smallest", "node").alias("component")))


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, smaller node first, without loops."""
    return (links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .filter("a < b").distinct())


def _to_larger(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest of its neighbourhood."""
    ends = links.select(F.explode(F.array("a", "b")).alias("a"), F.col("a").alias("smaller"))
    smallest = ends.groupBy("a").agg(F.min("smaller").alias("to"))
    return _ordered(links.join(smallest, "a").select(F.col("to").alias("a"), "b"))


def _to_smaller(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of these."""
    smallest = links.groupBy("b").agg(F.min("a").alias("to"))
    return _ordered(links.join(smallest, "b")
                    .select(F.explode(F.array("a", "b")).alias("a"), F.col("to").alias("b")))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("a", "b").bitwiseAND(0xFFFFFFFF))).first())
