"""Connected components. Edges are reduced to spanning forests locally, so a clique's cost is linear in its nodes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, explode, lit, pmod, xxhash64

from barloom.operators.components import find_connected_components
from barloom.sources.scratch import keep

EDGES_PER_TASK = 2**20


class UnionFind:
    """Union-find over the nodes of one task. ``roots`` always maps each node to the lowest node in its component."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self, node_ids: np.ndarray) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, mapping indices to ``node_ids``."""
        is_non_root = self.roots != np.arange(len(node_ids))
        return pa.record_batch(
            {"node": node_ids[is_non_root], "root": node_ids[self.roots[is_non_root]]}
        )


def with_component_ids(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``root`` and ``component_id``: the minimum ``node`` and minimum ``lowest_id`` of each connected component.

    ``nodes`` has one row per ``node``, and ``edges`` has the columns ``node`` and ``root``. Both should be
    materialized. Blocks of about ``links_per_task`` edges are contracted locally, and components that span blocks are
    resolved by distributed star contraction.
    """

    def contract_block(block: pa.Table) -> pa.Table:
        node_ids, node_indices = np.unique(
            [block["node"].to_numpy(), block["root"].to_numpy()], return_inverse=True
        )
        forest = UnionFind(len(node_ids))
        forest.link(*node_indices.reshape(2, -1))
        return pa.table(forest.links(node_ids))

    # Each forest emits at most one edge per node, so unlike a root, a node cannot be a hot key.
    block_id = pmod(xxhash64("node"), lit(edges.count() // links_per_task + 1))
    contracted = (
        edges.withColumn("block", block_id)
        .groupBy("block")
        .applyInArrow(contract_block, "node long, root long")
    )
    with_roots = nodes.join(
        find_connected_components(contracted), "node", "left"
    ).withColumn("root", coalesce("root", "node"))

    # Salt the join back to the nodes to avoid skew from giant components; small ones use only one or a few salts.
    salted = keep(with_roots.withColumn("salt", pmod(xxhash64("node"), lit(1024))))
    components = salted.groupBy("root").agg(
        F.min("lowest_id").alias("component_id"), collect_set("salt").alias("salts")
    )
    component_ids = components.select(
        "root", "component_id", explode("salts").alias("salt")
    )
    return salted.join(component_ids, ["root", "salt"]).drop("salt")
