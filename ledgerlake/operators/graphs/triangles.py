"""Directed triangle (3-cycle) enumeration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, struct

from ledgerlake.operators.aggregates import count, summarise
from ledgerlake.operators.graphs.edges import symmetrise_edges, with_endpoint_attribute
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.scratch import materialize


def directed_triangles(edges: DataFrame) -> DataFrame:
    """Return each directed 3-cycle once as ``ring``, an array of its edges in order from an arbitrary starting node.

    Each cycle is enumerated only from its lowest-degree node. A hub is almost never that node, so
    its neighbours are not paired up, and m edges produce at most O(m^1.5) candidates.
    """
    edges = materialize(edges)
    degrees = materialize(
        summarise(
            symmetrise_edges(edges), [col("src").alias("node")], {"degree": count()}
        )
    )
    ranked = with_endpoint_attribute(edges, degrees, "degree").select(
        struct(*edges.columns).alias("edge"),
        expr(
            "src_degree < dst_degree OR (src_degree = dst_degree AND src < dst)"
        ).alias("climbs"),
    )
    outgoing = ranked.filter("climbs").selectExpr("edge.src AS start", "edge AS first")
    incoming = ranked.filter("NOT climbs").selectExpr(
        "edge.dst AS start", "edge AS last"
    )
    candidates = outgoing.join(incoming, "start").selectExpr(
        "first", "last", "first.dst AS src", "last.src AS dst"
    )
    triangles = lookup_join(candidates.filter("src != dst"), edges, ["src", "dst"])
    return triangles.select(
        array("first", struct(*edges.columns), "last").alias("ring")
    )
