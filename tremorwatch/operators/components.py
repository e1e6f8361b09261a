"""Connected components in a logarithmic number of passes.

Implements the alternating large-star and small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Each step is an aggregation and a join, so no node's
adjacency list is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorwatch.operators.crowds import join_lookup
from tremorwatch.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return join_lookup(
        edges, min_neighbours, ["root"], edges.count(), "left", has_copies=False
    ).select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(source_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check that every node has at most one root, and no root has a root of its own."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("is_root").alias("only_root"), F.count("*").alias("uses")
    )
    return degrees.filter("only_root = 0 AND uses > 1").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the minimum node of its component.

    ``input_edges`` must have two columns of the same orderable type. Roots get no row of
    their own.
    """
    src, dst = (F.col(name) for name in input_edges.columns)
    edges = materialize(
        input_edges.filter(src != dst)
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root"))
        .distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges
