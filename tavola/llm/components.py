"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    """Edges (node, other) with the least of the node and all its neighbours."""
    least = edges.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))
    return edges.join(least, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (_with_least_neighbour(both).where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    rows = _with_least_neighbour(down)
    return (rows.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .union(rows.select("node", F.col("least").alias("other")))
            .where("node != other").distinct())


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node has one edge, to a node that has none."""
    ends = (edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down"))
            .union(edges.select("other", F.lit(0), F.lit(1))))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .where("up > 1 OR (up = 1 AND down = 1)").isEmpty())


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (a, b) but the components' least.

    The component is the least node that links lead to. Alternating star operations halve
    the distance to it each time, so long chains need few passes, and a node with very many
    links is combined before it is shuffled. Each pass is checkpointed. Links with a null end
    or from a node to itself are ignored.
    """
    edges = (links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
             .distinct().checkpoint())
    while not _is_settled(edges):
        edges = _small_star(_large_star(edges)).checkpoint()
    return edges.select("node", F.col("other").alias("component"))
