"""Connected components of a distributed graph, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwarden.llm.tables import look_up, saved


def star_step(edges: DataFrame) -> DataFrame:
    """Point every node at a smaller one of its component: the edges (node, smaller node) after one round.

    ``edges`` has long columns ``a`` and ``b``. A hub's edges are spread over
    tasks; no step gathers the neighbours of a node.
    """
    both = edges.union(edges.select("b", "a")).where("a <> b").distinct()
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"), F.count("*").alias("links"))
    both, least = saved(both, "graph-edges"), saved(least, "graph-lows")
    large = (look_up(both, least, "a", "low", "links", both.count()).where("b > a AND b <> low")
             .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
    large = saved(large, "graph-large")
    lows = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(lows, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return small.union(lows).distinct()


def connected_components(edges: DataFrame, rounds: int | None = None) -> DataFrame:
    """``node`` and ``component`` (the component's smallest node) for every node that isn't smallest itself.

    With ``rounds`` the search may end early: nodes then may point at a node of
    their component that isn't the smallest.
    """
    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, before, done = saved(edges.select("a", "b"), "graph"), None, 0
    while (now := state(edges)) != before and now[0] and (rounds is None or done < rounds):
        edges, before, done = saved(star_step(edges), "graph"), now, done + 1
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
