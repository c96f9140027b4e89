"""Helpers for edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.operators.joins import lookup_join


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    attribute_cols = [
        column for column in edges.columns if column not in ("src", "dst")
    ]
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *attribute_cols
    )


def with_endpoint_attribute(
    edges: DataFrame, nodes: DataFrame, column: str
) -> DataFrame:
    """Join a node attribute onto each edge as ``src_<column>`` and ``dst_<column>``."""
    joined = edges
    for end in ("src", "dst"):
        joined = lookup_join(
            joined,
            nodes.selectExpr(f"node AS {end}", f"{column} AS {end}_{column}"),
            end,
            skew_from=edges,
        )
    return joined
