"""Partitioning of hash buckets into bounded-size tiles for pairwise comparison.

A bucket has members (the indexed rows) and visitors (the rows that probe it). A skewed bucket is split
into a grid of tiles so that each visitor-member pair occurs in exactly one tile. No task has to hold a
whole bucket, buckets are never truncated, and pairs are only materialized within tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ledgerlake.operators.graphs.components import connected_components
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.scratch import materialize


class Tiles(NamedTuple):
    """A batch of complete tiles and their boundary offsets. Each tile is sorted by ``id``, members first on ties."""

    rows: pa.Table
    bounds: np.ndarray

    def each(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the visitor and member row indices of each tile that contains both."""
        is_visitor = self.rows["is_visitor"].to_numpy()
        for start, stop in pairwise(self.bounds):
            visitors = is_visitor[start:stop].nonzero()[0]
            members = (~is_visitor[start:stop]).nonzero()[0]
            if len(visitors) and len(members):
                yield start + visitors, start + members


def assign_tiles(
    entries: DataFrame, tile_rows: int, *, upwards: bool = False
) -> DataFrame:
    """Replicate entries across tiles, each holding up to roughly ``tile_rows`` members and as many visitors.

    Each entry has an ``id``, a ``bucket``, and ``is_member``, ``is_visitor`` or both set. Each output row has
    a ``tile`` and a single role. With ``upwards``, a visitor only needs pairing with members of greater id.
    Entries with no candidate pair are dropped. The input is scanned up to three times.
    """
    min_visitor_id = F.min(when(col("is_visitor"), col("id"))).alias("first_visitor")
    max_member_id = F.max(when(col("is_member"), col("id"))).alias("last_member")

    def can_pair(visitor_col: str, member_col: str) -> Column:
        return (
            col(visitor_col) < col(member_col)
            if upwards
            else isnotnull(visitor_col) & isnotnull(member_col)
        )

    height, width = (
        ceil(count_if(role) / tile_rows) for role in ("is_member", "is_visitor")
    )
    grids = entries.groupBy("bucket").agg(
        height.alias("height"), width.alias("width"), min_visitor_id, max_member_id
    )
    grids = grids.filter(can_pair("first_visitor", "last_member"))
    member_role = when(col("is_member") & can_pair("first_visitor", "id"), False)
    roles = array_compact(
        array(
            member_role, when(col("is_visitor") & can_pair("id", "last_member"), True)
        )
    )
    grid_row, grid_column = (
        pmod(xxhash64("id"), dimension) for dimension in ("height", "width")
    )
    member_tiles = sequence(grid_row * col("width"), (grid_row + 1) * col("width") - 1)
    visitor_tiles = sequence(grid_column, col("height") * col("width") - 1, "width")
    return (
        lookup_join(entries, materialize(grids), "bucket")
        .withColumn("is_visitor", explode(roles))
        .withColumn(
            "tile",
            explode(when(col("is_visitor"), visitor_tiles).otherwise(member_tiles)),
        )
        .drop("is_member", *grids.columns[1:])
    )


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tiles]:
    pending_batches = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending_batches, batch])
        bucket = rows["bucket"].to_numpy()
        tile = rows["tile"].to_numpy()
        starts = np.flatnonzero(
            np.append(True, (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1]))
        )
        if len(starts) > 1:
            yield Tiles(rows[: starts[-1]], starts)
        pending_batches = rows[starts[-1] :].to_batches()
    if pending_batches:
        rows = pa.Table.from_batches(pending_batches)
        yield Tiles(rows, np.array([0, len(rows)]))


def map_tiles(
    df: DataFrame, compare: Callable[[Tiles], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``compare`` to the output of ``assign_tiles`` in batches of complete tiles."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in _iter_complete_tiles(batches):
            yield from compare(tiles)

    partitioned = df.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "id", "is_visitor"
    )
    return partitioned.mapInArrow(process_partition, schema)


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's connected component, including its own."""
    components = connected_components(edges.filter("src != dst").select("src", "dst"))
    min_ids = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    labels = lookup_join(components, min_ids, "component").drop("component")
    return nodes.join(labels, "node", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )
