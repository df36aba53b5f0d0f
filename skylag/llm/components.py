"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.operators.joins import lookup_join
from skylag.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the minimum node ID connected to it. The minimum nodes are omitted.

    ``edges`` has two columns of node IDs. In each iteration, every node with a smaller neighbour links itself and all
    its neighbours to the smallest one (hash-to-min; Rastogi et al., 2013), until every component is a star graph. This
    takes a logarithmic number of iterations if node IDs are independent of the graph structure. Adjacency lists are
    never collected.
    """
    edges = materialize(edges.toDF("node", "other").filter("node != other").distinct())
    while True:
        symmetric_edges = edges.union(edges.select("other", "node"))
        node_stats = symmetric_edges.groupBy("node").agg(
            F.min("other").alias("lowest"), F.count("*").alias("degree")
        )
        non_roots = materialize(node_stats.filter("lowest < node"))
        if non_roots.filter("degree > 1").isEmpty():
            return non_roots.select("node", F.col("lowest").alias("component"))
        relinked_edges = (
            lookup_join(symmetric_edges, non_roots, ["node"], "inner")
            .filter("other != lowest")
            .select("other", "lowest")
        )
        edges = materialize(
            non_roots.select("node", "lowest")
            .union(relinked_edges)
            .toDF("node", "other")
            .distinct()
        )
