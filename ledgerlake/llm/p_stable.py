"""Approximate maximum inner product search with multi-probe p-stable LSH (Lv et al., 2007).

An extra dimension maps all vectors onto a sphere, where maximising the inner product is equivalent to
minimising distance (Neyshabur and Srebro, 2015). Each hash function quantises a random projection into
slots. A query probes its own bucket, then buckets one slot away on some projections, ordered by distance
to the slot boundaries. Candidates from all tables are merged and ranked by exact inner product. The first
table is searched before the others so they can prune candidates that cannot reach the top k.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count_if,
    dense_rank,
    desc,
    hypot,
    lit,
    size,
    when,
    xxhash64,
)

from ledgerlake.llm.batches import to_list_array, to_padded_matrix, expand_ranges
from ledgerlake.llm.tiles import Tiles, map_tiles, assign_tiles
from ledgerlake.llm.vectors import clean_vectors, multi_probe_keys
from ledgerlake.operators.arrays import rebatch
from ledgerlake.sources.scratch import keeping_result, materialize

_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"
_BUCKET_WIDTHS = tuple(2 ** (step / 16) for step in range(-256, 256))
_VECTORS_PER_BATCH = 1_024


@dataclass(frozen=True)
class PStableHash:
    """An LSH family with ``lines`` projections per table, for vectors of size ``dimensions`` and norm up to ``radius``."""

    dimensions: int
    radius: float
    tables: int
    lines: int
    slot_width: float = 1.0

    def lifted(self, vectors: pa.ChunkedArray, are_queries: bool) -> np.ndarray:
        """Map vectors onto the unit sphere. The extra component is 0 for queries and larger for low-norm corpus vectors."""
        points = to_padded_matrix(vectors, self.dimensions + 1)
        norms = np.hypot.reduce(points, axis=1)
        if are_queries:
            return points / norms[:, None]
        points /= self.radius
        points[:, -1] = np.sqrt(np.maximum(0, 1 - (norms / self.radius) ** 2))
        return points

    def buckets(self, points: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Return each point's bucket, then its perturbed buckets by total squared distance to the boundaries crossed."""
        rng = np.random.default_rng(table)
        projections = (
            points @ rng.normal(size=(points.shape[1], self.lines)) / self.slot_width
        )
        slots, offsets = np.divmod((projections + rng.random(self.lines)).T, 1)
        codes = slots.astype(np.int64)[:, :, None] + np.array([0, -1, 1])
        return multi_probe_keys(
            codes,
            np.stack([0 * offsets, offsets**2, (1 - offsets) ** 2], axis=2),
            probes,
            table,
        )


def _find_top_k(
    query_id: int,
    query: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    min_score: float = -np.inf,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top k matches scoring at least ``min_score``, excluding the query's own id.

    Candidates are rescored with a fixed summation order, so duplicates tie and scores are identical across tasks.
    """
    if len(ids) > k + 1:
        approx_scores = vectors @ query
        mask = (
            approx_scores
            >= max(min_score, np.partition(approx_scores, -k - 1)[-k - 1])
            - 1e-9 * np.abs(approx_scores).max()
        )
        ids, vectors = ids[mask], vectors[mask]
    scores = np.cumsum(vectors * query, axis=1)[:, -1]
    order = np.lexsort((ids, -scores))
    order = order[(ids[order] != query_id) & (scores[order] >= min_score)][:k]
    return np.full(len(order), query_id), ids[order], scores[order]


def _to_neighbour_batches(
    results: list[tuple[np.ndarray, ...]],
) -> Iterator[pa.RecordBatch]:
    if results:
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*results)],
            names=["query_id", "vec_id", "score"],
        )


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top k distinct candidates per query. Each task prunes to its local top k before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _find_exact_neighbours(
    corpus_df: DataFrame, sample: pa.Table, dimensions: int, k: int, batch_size: int
) -> pa.Table:
    """Find the k nearest neighbours of a bounded query sample by brute force, as ``query_id`` and ``vector``."""
    queries = list(
        zip(sample["id"].to_numpy(), to_padded_matrix(sample["vector"], dimensions))
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, batch_size):
            ids, vectors = batch["id"].to_numpy(), to_padded_matrix(
                batch["vector"], dimensions
            )
            yield from _to_neighbour_batches(
                [_find_top_k(*query, ids, vectors, k) for query in queries]
            )

    nearest = _rank_neighbours(corpus_df.mapInArrow(scan, _NEIGHBOUR_SCHEMA), k)
    return (
        corpus_df.join(broadcast(nearest), col("id") == col("vec_id"))
        .select("query_id", "vector")
        .toArrow()
    )


def _tune_bucket_width(
    family: PStableHash,
    sample: pa.Table,
    neighbours: pa.Table,
    probes: int,
    recall: float,
) -> PStableHash:
    """Return the hash family with the smallest slot width that achieves ``recall`` on the sampled queries."""
    if not len(neighbours):
        return family
    queries = family.lifted(sample["vector"], True)
    targets = family.lifted(neighbours["vector"], False)
    query_indices = pc.index_in(neighbours["query_id"], sample["id"]).to_numpy()

    def meets_recall(slot_width: float) -> bool:
        trial = replace(family, slot_width=slot_width)
        hits = np.zeros(len(targets), bool)
        for table in range(family.tables):
            hits |= (
                trial.buckets(queries, table, probes)[query_indices]
                == trial.buckets(targets, table, 1)
            ).any(axis=1)
        return bool(hits.mean() >= recall)

    return replace(
        family,
        slot_width=_BUCKET_WIDTHS[
            bisect_left(_BUCKET_WIDTHS[:-1], True, key=meets_recall)
        ],
    )


def _build_bucket_entries(
    vectors: DataFrame, family: PStableHash, shards: int, probes: int, are_queries: bool
) -> DataFrame:
    """Return one row per vector and hash table shard (``bucket``), with the vector's ``keys`` in that shard."""

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _VECTORS_PER_BATCH):
            ids = batch["id"].to_numpy()
            points = family.lifted(batch["vector"], are_queries)
            for table in range(family.tables):
                keys = family.buckets(points, table, probes)
                routes = (np.arange(len(ids))[:, None] * shards + keys % shards).ravel()
                unique_routes, counts = np.unique(routes, return_counts=True)
                key_lists = to_list_array(
                    keys.ravel()[np.argsort(routes, kind="stable")], counts
                )
                bucket = table * shards + unique_routes % shards
                yield pa.record_batch(
                    {
                        "id": ids[unique_routes // shards],
                        "bucket": bucket,
                        "keys": key_lists,
                    }
                )

    return vectors.mapInArrow(
        route_to_shards, "id bigint, bucket bigint, keys array<bigint>"
    )


def _search_tiles(tiles: Tiles, dimensions: int, k: int) -> Iterator[pa.RecordBatch]:
    """Yield each query's top k among the tile members matching its probe keys, or among all if its keys are null."""
    ids = tiles.rows["id"].to_numpy()
    vectors = to_padded_matrix(tiles.rows["vector"], dimensions)
    keys = tiles.rows["keys"].combine_chunks()
    min_scores = tiles.rows["floor"].fill_null(-np.inf).to_numpy()
    for queries, members in tiles.each():
        member_keys = keys.take(members).flatten().to_numpy()
        members = members[np.argsort(member_keys)]
        member_keys = np.sort(member_keys)
        results = []
        for query, probe_keys in zip(
            queries, keys.take(queries).to_numpy(zero_copy_only=False)
        ):
            candidates = members
            if probe_keys is not None:
                starts = np.searchsorted(member_keys, probe_keys)
                candidates = members[
                    expand_ranges(
                        starts,
                        np.searchsorted(member_keys, probe_keys, "right") - starts,
                    )
                ]
            results.append(
                _find_top_k(
                    ids[query],
                    vectors[query],
                    ids[candidates],
                    vectors[candidates],
                    k,
                    min_scores[query],
                )
            )
        yield from _to_neighbour_batches(results)


def _union_with_roles(members: DataFrame, queries: DataFrame) -> DataFrame:
    return members.withColumn("is_visitor", lit(False)).union(
        queries.withColumn("is_visitor", lit(True))
    )


def _norm(vector: str) -> Column:
    return aggregate(vector, lit(0.0), hypot)


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    *,
    k: int = 20,
    recall: float = 0.96,
    tables: int = 8,
    probes: int = 128,
    tuning_queries: int = 200,
    tile_rows: int = 32_768,
) -> DataFrame:
    """Return each query's approximate top k vectors by inner product: query_id, rank, vec_id and exact score.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Every vector is indexed. The
    slot width is tuned on up to ``tuning_queries`` queries to reach ``recall`` against brute force. A query
    with fewer than k results falls back to scanning every bucket, so it gets k rows or all that are available.

    Self-matches are excluded, and ties go to the smaller id. Null, zero and non-finite vectors are
    dropped, as are rows with a null id. Rows are deduplicated by id, and shorter vectors are
    zero-padded.
    """
    spark = embeddings.sparkSession
    with keeping_result(spark) as keep_result:
        corpus_df, query_df = (
            materialize(clean_vectors(df).dropna()) for df in (embeddings, queries)
        )
        vectors = _union_with_roles(corpus_df, query_df)
        is_corpus = ~col("is_visitor")
        count, radius, dimensions = vectors.select(
            count_if(is_corpus),
            F.max(when(is_corpus, _norm("vector"))),
            F.max(size("vector")),
        ).first()
        empty_df = (
            spark.range(0)
            .selectExpr("id AS query_id", "0 AS rank", "id AS vec_id", "0D AS score")
            .limit(0)
        )
        if not count:
            return empty_df

        sample = query_df.orderBy(xxhash64("id"), "id").limit(tuning_queries).toArrow()
        neighbours = _find_exact_neighbours(corpus_df, sample, dimensions, k, tile_rows)
        family = _tune_bucket_width(
            PStableHash(dimensions, radius, tables, count.bit_length()),
            sample,
            neighbours,
            probes,
            recall,
        )
        shards = -(-2 * count // tile_rows)
        index = materialize(
            _build_bucket_entries(corpus_df, family, shards, 1, are_queries=False)
        )
        probe_entries = materialize(
            _build_bucket_entries(query_df, family, shards, probes, are_queries=True)
        )

        def search(
            members: DataFrame, query_entries: DataFrame, top_k: DataFrame
        ) -> DataFrame:
            min_scores = top_k.filter(f"rank = {k}").selectExpr(
                "query_id AS id", "true AS is_visitor", "score AS floor"
            )
            rows = assign_tiles(
                _union_with_roles(members, query_entries).withColumn(
                    "is_member", is_corpus
                ),
                tile_rows,
            )
            rows = rows.join(
                vectors.join(min_scores, ["id", "is_visitor"], "left"),
                ["id", "is_visitor"],
            )
            candidates = map_tiles(
                rows,
                partial(_search_tiles, dimensions=dimensions, k=k),
                _NEIGHBOUR_SCHEMA,
            )
            return _rank_neighbours(candidates.union(top_k.drop("rank")), k)

        in_first_table = col("bucket") < shards
        top_k = materialize(
            search(
                index.filter(in_first_table),
                probe_entries.filter(in_first_table),
                empty_df,
            )
        )
        top_k = keep_result(
            search(
                index.filter(~in_first_table),
                probe_entries.filter(~in_first_table),
                top_k,
            )
        )
        complete_queries = top_k.filter(col("rank") == k).selectExpr("query_id AS id")
        incomplete_queries = materialize(
            query_df.select("id").join(complete_queries, "id", "left_anti")
        )
        if incomplete_queries.isEmpty():
            return top_k
        full_scan = incomplete_queries.selectExpr(
            "id", f"explode(sequence(0L, {shards - 1}L))", "CAST(NULL AS array<bigint>)"
        )
        return keep_result(search(index.filter(in_first_table), full_scan, top_k))
