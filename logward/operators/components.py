"""Connected components of a graph given as pairs of nodes.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) converge in O(log^2 n) rounds
whatever the order of the nodes; at the end every component is a star
around its smallest node. Each step is a grouped ``min`` (map-side
partial) and a join back on the node, so a node with very many neighbours
still sends one row per map task into the aggregation. Each step's edges
are checkpointed into the shared checkpoint folder, which cuts lineage and
lets a lost executor recompute one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logward.session import shared_dir


def both_ways(pairs: DataFrame) -> DataFrame:
    """Undirected edge set from pairs ``(a, b)`` with ``a != b``."""
    return pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    low = edges.groupBy("a").agg(F.min("b").alias("m"))
    low = low.select("a", F.least("a", "m").alias("m"))
    out = (edges.join(low, "a").where(F.col("b") > F.col("a"))
           .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return both_ways(out)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lower = edges.where(F.col("b") < F.col("a"))
    low = lower.groupBy("a").agg(F.min("b").alias("m"))
    out = (lower.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
           .where(F.col("a") != F.col("b"))
           .union(low.select("a", F.col("m").alias("b"))))
    return both_ways(out)


def connected_components(pairs: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``pairs(a, b)`` to ``(node, component)``: the smallest node reachable.

    Exact. Only nodes that occur in a pair with ``a != b`` are returned.
    Stops when a round changes no edge (the driver sees only counts).
    """
    shared_dir(pairs.sparkSession)
    graph = both_ways(pairs.select("a", "b").where(F.col("a") != F.col("b"))).checkpoint()
    size = graph.count()
    for _ in range(max_rounds):
        new = _small_star(_large_star(graph).checkpoint()).checkpoint()
        new_size = new.count()
        same = new_size == size and new.join(graph, ["a", "b"], "left_anti").limit(1).count() == 0
        graph, size = new, new_size
        if same:
            return (graph.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                    .select("node", F.least("node", "m").alias("component")))
    raise RuntimeError(f"components still changing after {max_rounds} rounds")
