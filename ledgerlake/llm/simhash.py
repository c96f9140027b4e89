"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and bit-sliced Hamming distance.

Fingerprints within a small Hamming distance match exactly on some of their parts, so those parts serve
as blocking keys (Manku et al., 2007) with no false negatives. Fingerprints are stored as bit planes, one
machine word per bit position for 64 fingerprints, so each bitwise operation updates 64 distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, xxhash64
from xxhash import xxh64_intdigest

from ledgerlake.llm.batches import expand_ranges, map_texts, chunk_slices
from ledgerlake.llm.tables import deduplicate_by_doc_id
from ledgerlake.llm.tiles import Tiles, map_tiles, assign_tiles, with_component_ids
from ledgerlake.operators.graphs.components import find_component_roots
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.scratch import keeping_result, materialize

_SEED = 42
_LANES = 64
_SHINGLES_PER_BATCH = 2**15
_BLOCKS_PER_BATCH = 2**15
_PLANES_BETWEEN_CHECKS = 8


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        shingles = zip(
            *(
                words[start + shift : start + shift + _SHINGLES_PER_BATCH]
                for shift in range(width)
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash: the bitwise strict majority of the shingles' XXH64 hashes, including duplicates.

    Text is split on ASCII whitespace and only A-Z is lowercased. Text with fewer than ``shingle_words``
    words forms a single shingle. Null text or text with no words returns 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(data, shingle_words)
                for data in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(text, fingerprint_batch, "bigint")


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, where ``[b, k]`` holds bit b of the 64 fingerprints in block k."""
    blocks = _unpack_bits(
        np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    ).reshape(-1, _LANES, 64)
    return (
        np.packbits(blocks.transpose(2, 0, 1).ravel(), bitorder="little")
        .view("<u8")
        .reshape(64, -1)
    )


def _find_lanes_within_radius(
    planes: np.ndarray,
    blocks: np.ndarray,
    probes: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's active lanes and return the (probe, lane) indices within ``radius``.

    Each comparison tracks 64 Hamming distances in a bit-sliced counter, one word per binary digit. The counter
    is offset to overflow exactly when a distance exceeds the radius, which clears that lane in ``lane_masks``.
    """
    num_digits = max(1, radius.bit_length())
    offset = 2**num_digits - 1 - radius
    counter = [
        np.full(len(blocks), -(offset >> digit & 1)).view(np.uint64)
        for digit in range(num_digits)
    ]
    active_rows = np.arange(len(blocks))
    for bit in range(0, 64, 2):
        first_diff, second_diff = (
            planes[b][blocks] ^ (-(probes >> b & 1)).view(np.uint64)
            for b in (bit, bit + 1)
        )
        partial_sum = counter[0] ^ first_diff
        counter[0], carry = partial_sum ^ second_diff, (counter[0] & first_diff) | (
            partial_sum & second_diff
        )
        for digit in range(1, num_digits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = lane_masks.nonzero()[0]
            active_rows, blocks, probes, lane_masks = (
                active_rows[active],
                blocks[active],
                probes[active],
                lane_masks[active],
            )
            counter = [digit[active] for digit in counter]
    rows, lanes = _unpack_bits(lane_masks).nonzero()
    return active_rows[rows], lanes


def find_near_pairs(
    candidates: np.ndarray,
    probes: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of pairs within ``radius``, comparing each probe with its ``candidates[start:stop]``."""
    planes = _to_bit_planes(candidates)
    prefix_masks = np.array([2**lane - 1 for lane in range(_LANES + 1)], np.uint64)
    block_counts = np.where(
        starts < stops, (stops - 1) // _LANES - starts // _LANES + 1, 0
    )
    for chunk in chunk_slices(block_counts, _BLOCKS_PER_BATCH):
        probe_idx = np.repeat(np.arange(chunk.start, chunk.stop), block_counts[chunk])
        blocks = expand_ranges(starts[chunk] // _LANES, block_counts[chunk])
        start_mask, stop_mask = (
            prefix_masks[np.clip(bound[probe_idx] - blocks * _LANES, 0, _LANES)]
            for bound in (starts, stops)
        )
        rows, lanes = _find_lanes_within_radius(
            planes, blocks, probes[probe_idx], stop_mask & ~start_mask, radius
        )
        yield probes[probe_idx[rows]], candidates[blocks[rows] * _LANES + lanes]


def _find_similarity_edges(tiles: Tiles, radius: int) -> Iterator[pa.RecordBatch]:
    """Compare each visitor with the later members of its tile, emitting one edge per fingerprint rather than per pair."""
    fingerprints = tiles.rows["id"].to_numpy()
    is_visitor = tiles.rows["is_visitor"].to_numpy()
    member_offsets = np.cumsum(~is_visitor)
    tile_end_offsets = np.repeat(
        member_offsets[tiles.bounds[1:] - 1], np.diff(tiles.bounds)
    )
    starts = member_offsets[is_visitor]
    stops = tile_end_offsets[is_visitor]
    for pairs in find_near_pairs(
        fingerprints[~is_visitor], fingerprints[is_visitor], starts, stops, radius
    ):
        yield pa.record_batch(list(find_component_roots(*pairs)), names=["src", "dst"])


def _key_masks(radius: int, key_parts: int) -> list[int]:
    """Return signed bitmasks such that any two fingerprints within ``radius`` are equal under at least one mask."""
    num_parts = radius + key_parts
    part_masks = [
        sum(1 << bit for bit in range(part, 64, num_parts)) for part in range(num_parts)
    ]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(part_masks, key_parts)
    ]


def cluster_by_simhash(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 3,
    key_parts: int = 2,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. Null and empty texts
    all share a cluster. Duplicate rows are preserved, and a null id is never chosen to represent a
    cluster. Other columns are ignored. ``key_parts`` and ``tile_rows`` only affect performance: more parts
    produce more blocking keys per fingerprint and smaller buckets.
    """
    with keeping_result(documents.sparkSession) as keep_result:
        fingerprints = materialize(
            documents.select("doc_id", fingerprint("text", shingle_words).alias("node"))
        )
        nodes = materialize(
            fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
        )
        blocking_keys = [
            xxhash64(lit(mask), col("node").bitwiseAND(mask))
            for mask in _key_masks(radius, key_parts)
        ]
        entries = nodes.select(
            col("node").alias("id"), explode(array(*blocking_keys)).alias("bucket")
        )
        entries = entries.withColumns({"is_member": lit(True), "is_visitor": lit(True)})
        tiled_entries = assign_tiles(entries, tile_rows, upwards=True)
        edges = map_tiles(
            tiled_entries,
            partial(_find_similarity_edges, radius=radius),
            "src bigint, dst bigint",
        )
        clustered = lookup_join(fingerprints, with_component_ids(nodes, edges), "node")
        return keep_result(
            clustered.select("doc_id", col("node").alias("fingerprint"), "component_id")
        )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate cluster, preserving all columns.

    Each id appears at most once in the result. Rows with a null id are dropped.
    """
    clusters = cluster_by_simhash(documents, shingle_words=shingle_words, radius=radius)
    canonical_ids = clusters.filter("doc_id = component_id").select("doc_id")
    return (
        deduplicate_by_doc_id(documents)
        .join(canonical_ids, "doc_id", "left_semi")
        .select("row.*")
    )
