"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with the
logarithm of a component's size, not with its diameter. Each step is an aggregation and a salted join, so the edges of
a high-degree node stay distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from barloom.operators.joins import skew_safe_join
from barloom.sources.scratch import ScratchDirectory, keep


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the minimum id in its component (``root``).

    Root nodes themselves have no output row.
    """
    edges = keep(_normalize_edges(edge_list))
    while not _is_star_forest(edges):
        with ScratchDirectory(edge_list.sparkSession) as scratch:
            edges = keep(_small_star(scratch.keep(_large_star(edges))))
    return edges


def _normalize_edges(edge_list: DataFrame) -> DataFrame:
    return (
        edge_list.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "inline(array((node AS id, 1 AS outgoing), (root AS id, 0 AS outgoing)))"
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("outgoing").alias("outgoing"), count("*").alias("edges")
    )
    return degrees.where("outgoing > 0 AND edges > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum id in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return (
        skew_safe_join(edges, min_neighbours, ["root"], "left")
        .selectExpr("node", "coalesce(lowest, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum id among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    return _normalize_edges(
        skew_safe_join(edges, min_neighbours, ["node"]).selectExpr(
            "explode(array(node, root))", "lowest"
        )
    )
