"""Near-duplicate embedding detection using multi-probe cross-polytope LSH (Andoni et al., 2015).

Each hash function applies a pseudo-random rotation (three rounds of random sign flips and Hadamard
transforms) and returns the nearest signed axis. A vector is indexed in the bucket of its nearest axes
and also probes the next-nearest buckets. The first shuffle carries only bucket keys. Vectors are joined
in only where keys collide, and every candidate pair is verified with its exact cosine similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    first,
    posexplode,
    sha2,
    size,
    unhex,
)

from ledgerlake.llm.batches import to_padded_matrix, matrix_to_list_array
from ledgerlake.llm.tiles import Tiles, map_tiles, assign_tiles, with_component_ids
from ledgerlake.llm.vectors import clean_vectors, multi_probe_keys
from ledgerlake.operators.graphs.components import find_component_roots
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.scratch import keeping_result, materialize

_BUCKETS_PER_VECTOR = 64
_MIN_DIMENSIONS = 32
_TRIAL_PAIRS = 2_000
_VALUES_PER_BATCH = 2**17


def hadamard_transform(columns: np.ndarray) -> None:
    """Apply the unnormalized Walsh-Hadamard transform to each column in place. Its length must be a power of two."""
    for stage in range(len(columns).bit_length() - 1):
        upper, lower = columns.reshape(2**stage, 2, -1).transpose(1, 0, 2)
        upper[:], lower[:] = upper + lower, upper - lower


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which prevents overflow when squaring and adds no rounding error."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH family for ``axes``-dimensional vectors, with ``2 ** bits`` buckets and ``probes`` probes per table."""

    axes: int
    bits: int
    probes: int

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's primary bucket in the table, followed by those most likely to hold its neighbours."""
        rng = np.random.default_rng(table)
        codes = []
        costs = []
        for remaining_bits in range(self.bits, 0, -self.axes.bit_length()):
            rotated = np.array(vectors.T, np.float32, order="C")
            for signs in rng.choice(np.float32([-1, 1]), (3, self.axes, 1)):
                rotated *= signs
                hadamard_transform(rotated)
            # The last hash function may need only a subset of the dimensions.
            projections = rotated[: 2 ** (remaining_bits - 1)].T
            projections = np.hstack([projections, -projections])
            gaps = projections.max(axis=1, keepdims=True) - projections
            codes.append(
                np.argpartition(gaps, min(self.probes, len(gaps.T)) - 1, axis=1)[
                    :, : self.probes
                ]
            )
            codes[-1].sort(axis=1)
            costs.append(np.take_along_axis(gaps, codes[-1], 1) ** 2)
        return multi_probe_keys(codes, costs, self.probes, table)

    def tables_needed(self, cosine: float, recall: float) -> int:
        """Estimate the number of hash tables needed to reach ``recall`` at the given cosine similarity.

        The collision probability depends only on the angle, so it is measured on random pairs.
        """
        left, orthogonal = np.random.default_rng(0).normal(
            size=(2, _TRIAL_PAIRS, self.axes)
        )
        left /= np.linalg.norm(left, axis=1, keepdims=True)
        orthogonal -= left * (left * orthogonal).sum(axis=1, keepdims=True)
        right = cosine * left + math.sqrt(
            1 - cosine**2
        ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
        collisions = (self.buckets(left, 0) == self.buckets(right, 0)[:, :1]).sum()
        return math.ceil(
            math.log(1 - recall) / math.log(1 - (collisions + 1) / (_TRIAL_PAIRS + 2))
        )


def _verify_candidate_pairs(
    tiles: Tiles, family: CrossPolytopeHash, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each vector ``src`` with matches in a tile, its match count ``links`` and its local component root ``dst``.

    To deduplicate across tables, a pair counts only in the first one where the smaller id probes the larger id's bucket.
    """
    vectors = _rescale_vectors(to_padded_matrix(tiles.rows["vector"], family.axes))
    norms = np.linalg.norm(vectors, axis=1)
    ids, copies, tables = (
        tiles.rows[name].to_numpy() for name in ("id", "copies", "table")
    )
    earlier_buckets = to_padded_matrix(
        tiles.rows["earlier_buckets"], tables.max() * family.probes, np.int64
    )
    earlier_buckets = earlier_buckets.reshape(len(ids), tables.max(), family.probes)

    edges = []
    for queries, members in tiles.each():
        chunk_size = max(1, _VALUES_PER_BATCH // len(members))
        first_row = min(queries[0], members[0])
        num_rows = len(queries) + len(members)
        counts = np.zeros(num_rows)
        nodes = queries[:0]
        roots = queries[:0]
        for start in range(0, len(queries), chunk_size):
            chunk = queries[start : start + chunk_size]
            similarities = (
                vectors[chunk]
                @ vectors[members].T
                / (norms[chunk, None] * norms[members])
            )
            left, right = (
                (similarities >= threshold) & (chunk[:, None] < members)
            ).nonzero()
            left, right = chunk[left], members[right]
            for table in range(tables[first_row] if len(left) else 0):
                is_new = (
                    earlier_buckets[left, table] != earlier_buckets[right, table, :1]
                ).all(axis=1)
                left, right = left[is_new], right[is_new]
            if len(left):
                counts += np.bincount(
                    np.append(left, right) - first_row,
                    copies[np.append(right, left)],
                    num_rows,
                )
                nodes, roots = find_component_roots(
                    np.append(left, nodes), np.append(right, roots)
                )
        edges.append(
            (ids[nodes], ids[roots], counts[nodes - first_row].astype(np.int64))
        )
    if edges:
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*edges)],
            names=["src", "dst", "links"],
        )


def _find_similarity_edges(
    distinct_df: DataFrame, threshold: float, recall: float, probes: int, tile_rows: int
) -> DataFrame:
    num_vectors, max_dim = distinct_df.select(count("*"), F.max(size("vector"))).first()
    padded_dim = max(_MIN_DIMENSIONS, 2 ** (max(max_dim or 1, probes) - 1).bit_length())
    family = CrossPolytopeHash(
        padded_dim, ((num_vectors + 1) * _BUCKETS_PER_VECTOR).bit_length(), probes
    )
    tables = range(family.tables_needed(threshold, recall))

    @arrow_udf("array<bigint>")
    def hash_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_size = max(1, _VALUES_PER_BATCH // padded_dim)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                vectors = _rescale_vectors(
                    to_padded_matrix(batch[start : start + chunk_size], padded_dim)
                )
                yield matrix_to_list_array(
                    np.hstack([family.buckets(vectors, table) for table in tables])
                )

    hashed_df = materialize(
        distinct_df.select(
            "id", "copies", "vector", hash_vectors("vector").alias("buckets")
        )
    )
    probes_df = hashed_df.select(
        "id", posexplode("buckets").alias("place", "bucket")
    ).selectExpr(
        "id",
        "bucket",
        f"int(place div {probes}) AS table",
        f"place % {probes} = 0 AS is_member",
        "true AS is_visitor",
    )
    tiled_df = assign_tiles(probes_df, tile_rows, upwards=True).join(hashed_df, "id")
    tiled_df = tiled_df.withColumn(
        "earlier_buckets", F.slice("buckets", 1, col("table") * probes)
    ).drop("buckets")
    verify = partial(_verify_candidate_pairs, family=family, threshold=threshold)
    return materialize(
        map_tiles(tiled_df, verify, "src bigint, dst bigint, links bigint")
    )


def cluster_embeddings(
    embeddings: DataFrame,
    *,
    threshold: float = 0.9,
    recall: float = 0.999,
    probes: int = 8,
    tile_rows: int = 8_192,
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns each ``vec_id`` with its match count ``n_links`` and ``component_id``, the smallest id in its component.

    Two vectors match only if their cosine similarity is at least ``threshold``. Pairs exactly at the threshold
    are found with probability ``recall``, more similar pairs with higher probability, and exact duplicates always.
    Null, zero and non-finite vectors match nothing, and shorter vectors are zero-padded. Rows are
    deduplicated by id, rows with a null id are dropped, and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            f"threshold and recall must lie between 0 and 1, not {threshold} and {recall}"
        )
    with keeping_result(embeddings.sparkSession) as persist_result:
        content_hash = unhex(sha2(col("vector").cast("string"), 256))
        vectors_df = materialize(
            clean_vectors(embeddings).withColumn("content", content_hash)
        )
        valid_df = vectors_df.filter("content IS NOT NULL")
        distinct_df = materialize(
            valid_df.groupBy("content").agg(
                F.min("id").alias("id"),
                count("*").alias("copies"),
                first("vector").alias("vector"),
            )
        )
        edges_df = _find_similarity_edges(
            distinct_df, threshold, recall, probes, tile_rows
        )
        degrees_df = edges_df.groupBy(col("src").alias("node")).agg(
            F.sum("links").alias("links")
        )
        nodes_df = with_component_ids(
            distinct_df.selectExpr("id AS node", "id AS first_id", "content", "copies"),
            edges_df,
        )
        clustered_df = lookup_join(
            valid_df.select("id", "content"),
            nodes_df.join(degrees_df, "node", "left"),
            "content",
        )
        return persist_result(
            clustered_df.selectExpr(
                "id AS vec_id",
                "coalesce(links, 0) + copies - 1 AS n_links",
                "component_id",
            ).union(vectors_df.filter("content IS NULL").selectExpr("id", "0L", "id"))
        )
