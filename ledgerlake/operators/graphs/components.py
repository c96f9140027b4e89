"""Connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, first, row_number

from ledgerlake.operators.arrays import rebatch, splitmix64_hash
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.skew import BLOCK_ROWS
from ledgerlake.sources.scratch import keeping_result, materialize


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and their roots. A component's root is its node with the lowest seeded hash."""
    endpoints = np.concatenate([src, dst])
    _, first_indices, node_indices = np.unique(
        splitmix64_hash(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    parent = np.arange(len(first_indices))
    left = node_indices[: len(src)]
    right = node_indices[len(src) :]
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return nodes, nodes[parent]


def _contract_edges(edges: DataFrame, seed: int, block_rows: int) -> DataFrame:
    """Return each ``node`` with its ``root`` in every block containing it, and its lowest-hash root as ``component``."""

    def find_block_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, block_rows):
            nodes, roots = find_component_roots(
                block["src"].to_numpy(), block["dst"].to_numpy(), seed
            )
            sort_keys = (splitmix64_hash(roots, seed) >> np.uint64(1)).astype(np.int64)
            yield pa.record_batch({"node": nodes, "root": roots, "place": sort_keys})

    # Rebalance to split a hub's edges across partitions. Sort so that a retried task produces the same blocks.
    blocks = edges.hint("rebalance", "dst").sortWithinPartitions("dst", "src")
    node_window = Window.partitionBy("node").orderBy("place", "root")
    return blocks.mapInArrow(
        find_block_roots, "node bigint, root bigint, place bigint"
    ).select(
        "node",
        "root",
        first("root").over(node_window).alias("component"),
        (row_number().over(node_window) == 1).alias("is_first"),
    )


def connected_components(edges: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Label each ``node`` that has an edge with a ``component``, identified by one of its member nodes.

    In each iteration, every task contracts its edges, ``block_rows`` at a time, to one root per local
    component. Local components that share a node form the next iteration's edges, until none remain.
    Roots are chosen pseudo-randomly, so even a path of n nodes spread across blocks takes O(log n) iterations.
    """
    with keeping_result(edges.sparkSession) as keep_result:
        label_mappings = []
        edges = edges.select(col("src").cast("bigint"), col("dst").cast("bigint"))
        while not label_mappings or not edges.isEmpty():
            contracted = materialize(
                _contract_edges(edges, len(label_mappings), block_rows)
            )
            label_mappings.append(
                contracted.filter("is_first").select("node", "component")
            )
            edges = contracted.filter("root != component").selectExpr(
                "root AS src", "component AS dst"
            )

        # Compose the mappings in reverse, smallest first, so the full set of nodes is joined only once.
        labels = label_mappings.pop()
        for mapping in reversed(label_mappings):
            next_mapping = labels.selectExpr(
                "node AS component", "component AS renamed"
            )
            labels = lookup_join(mapping, next_mapping, "component", "left").selectExpr(
                "node", "coalesce(renamed, component) AS component"
            )
        return keep_result(labels)
