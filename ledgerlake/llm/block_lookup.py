"""Sharded aggregation and key lookup for token blocks, for tables too large to broadcast.

Shuffling one row per token would move many times the corpus size. Instead, each block deduplicates
its keys and sends one compressed payload per shard, in the ``parcel`` column. Shards are hash-partitioned
on the full key, so very frequent words do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.operators.arrays import rebatch, splitmix64_hash
from ledgerlake.operators.frames import union_by_name
from ledgerlake.sources.scratch import materialize

# One row of a blocks table, keyed by column name. Its ``block`` value is a unique id.
Block = dict

PARCEL_SCHEMA = "shard bigint, block bigint, parcel binary"


def serialize_table(table: pa.Table) -> bytes:
    """Serialize and compress a table. Numeric tables are byte-shuffled so that high-order zero bytes compress well."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    num_planes = 8 if all(map(pa.types.is_primitive, table.schema.types)) else 1
    data = np.frombuffer(sink.getvalue(), np.uint8).reshape(-1, num_planes)
    return bytes([num_planes]) + zstandard.compress(np.ascontiguousarray(data.T), 1)


def deserialize_table(payload: bytes) -> pa.Table:
    byte_planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], -1
    )
    return pa.ipc.open_stream(
        pa.py_buffer(np.stack(byte_planes, axis=1).ravel())
    ).read_all()


def _deserialize_tables(payloads: pa.Table) -> list[pa.Table]:
    return [deserialize_table(payload) for payload in payloads["parcel"].to_pylist()]


def factorize_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Group identical rows of small integer codes, returning one row index per group and each row's group id."""
    num_rows = len(columns[0])
    group_ids = columns[0].astype(np.int64)
    index_bits = num_rows.bit_length()
    for codes in columns[1:]:
        pair_codes = group_ids * (int(codes.max(initial=0)) + 1) + codes
        # Sorting values with the row index packed into the low bits is several times faster than argsort.
        fits_int64 = int(pair_codes.max(initial=0)).bit_length() + index_bits < 64
        order = (
            np.sort(pair_codes << index_bits | np.arange(num_rows))
            & (2**index_bits - 1)
            if fits_int64
            else np.argsort(pair_codes)
        )
        group_ids[order] = np.cumsum(np.diff(pair_codes[order], prepend=-1) != 0) - 1
    distinct_indices = np.empty(group_ids.max(initial=-1) + 1, np.int64)
    distinct_indices[group_ids] = np.arange(num_rows)
    return distinct_indices, group_ids


class DictionaryEncodedKeys(NamedTuple):
    """A dictionary-encoded key sequence: ``distinct`` holds the unique keys and ``places`` each item's index into them."""

    distinct: pa.Table
    places: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> DictionaryEncodedKeys:
        table = table.combine_chunks()
        codes = [
            column.combine_chunks().dictionary_encode().indices.to_numpy()
            for column in table.columns
        ]
        distinct_indices, group_ids = factorize_rows(codes)
        return cls(table.take(distinct_indices), group_ids)

    def summed(self, count: np.ndarray | None = None, **values: np.ndarray) -> pa.Table:
        """Sum ``count`` (1 per item by default) and each of ``values`` by key, dropping keys with a zero count."""
        table = self.distinct
        num_keys = len(self.distinct)
        table = table.append_column(
            "count",
            pa.array(
                counts := np.bincount(self.places, count, num_keys).astype(np.int64)
            ),
        )
        for name, weights in values.items():
            table = table.append_column(
                name, pa.array(np.bincount(self.places, weights, num_keys))
            )
        return table if counts.all() else table.filter(counts > 0)


def _to_numeric_keys(column: pa.ChunkedArray) -> np.ndarray:
    """Convert keys to uint64. Integers are cast; strings become the sum of their (byte, position mod 16) hashes."""
    if pa.types.is_integer(column.type) or not len(column):
        return column.to_numpy().astype(np.uint64)
    texts = pa.concat_arrays(column.cast(pa.large_binary()).chunks)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)
    data = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1])
    positions = np.arange(len(data), dtype=np.uint16) - np.repeat(
        offsets[:-1].astype(np.uint16), np.diff(offsets)
    )
    hashes = splitmix64_hash(np.arange(2**12)).astype(np.uint32)[
        (positions & 15) << 8 | data
    ]
    return np.add.reduceat(hashes, offsets[:-1], dtype=np.uint32).astype(np.uint64)


def _assign_shards(keys: pa.Table, num_shards: int) -> np.ndarray:
    hashes = np.zeros(len(keys), np.uint64)
    for column in keys.columns:
        hashes = (hashes + _to_numeric_keys(column)) * np.uint64(0x9E3779B97F4A7C15)
    return ((hashes >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).astype(
        np.min_scalar_type(num_shards)
    )


def serialize_by_shard(
    table: pa.Table, keys: Sequence[str], num_shards: int, block: Block
) -> pa.Table:
    """Serialize a block's rows, in order, into one payload per shard. Keys must be integers or non-empty strings."""
    shard_ids = _assign_shards(table.select(keys), num_shards)
    table, sizes = table.take(np.argsort(shard_ids, kind="stable")), np.bincount(
        shard_ids
    )
    nonempty_shards = np.flatnonzero(sizes)
    ends = np.cumsum(sizes)
    payloads = pa.array(
        [
            serialize_table(table[ends[shard] - sizes[shard] : ends[shard]])
            for shard in nonempty_shards
        ],
        pa.binary(),
    )
    return pa.table(
        {
            "shard": nonempty_shards,
            "block": np.full(len(nonempty_shards), block["block"]),
            "parcel": payloads,
        }
    )


def map_blocks(
    blocks: DataFrame, function: Callable[[Block], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply ``function`` to each block and return the resulting rows as a DataFrame."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rebatch(batches, 1):
            yield from function(row.to_pylist()[0]).to_batches()

    return blocks.mapInArrow(apply, schema)


def aggregate_shards(
    payloads: DataFrame,
    keys: Sequence[str],
    finalize: Callable[[int, pa.Table], pa.Table],
) -> DataFrame:
    """Sum values by key and return one block per shard, with ``finalize(shard, sums)`` serialized in ``parcel``."""

    def merge_shard(shard_payloads: pa.Table) -> pa.Table:
        table = pa.concat_tables(_deserialize_tables(shard_payloads.sort_by("block")))
        shard = shard_payloads["shard"][0].as_py()
        values = {
            name: table[name].to_numpy()
            for name in table.column_names
            if name not in keys
        }
        sums = DictionaryEncodedKeys.of(table.select(keys)).summed(**values)
        return pa.table(
            {"block": [shard], "parcel": [serialize_table(finalize(shard, sums))]}
        )

    return payloads.groupBy("shard").applyInArrow(
        merge_shard, "block bigint, parcel binary"
    )


class ShardedTable(NamedTuple):
    """A materialized table with one row per key, stored as the ``aggregate_shards`` output for the given shard count."""

    blocks: DataFrame
    shards: int
    keys: pa.Schema
    values: pa.Schema

    def rows(self) -> DataFrame:
        """Deserialize the shards into a DataFrame with one row per key."""
        schema = from_arrow_schema(pa.unify_schemas([self.keys, self.values]))
        return map_blocks(
            self.blocks, lambda block: deserialize_table(block["parcel"]), schema
        )


class LookupRequest(NamedTuple):
    """A lookup table, a function that extracts a block's lookup keys, and the task count needed for all those keys."""

    table: ShardedTable
    keys_of: Callable[[Block], DictionaryEncodedKeys]
    tasks: int


def _to_binary_keys(keys: pa.Table) -> pa.Array:
    if keys.num_columns == 1:
        return keys.column(0).combine_chunks()
    key_matrix = np.column_stack([column.to_numpy() for column in keys.columns])
    return pa.Array.from_buffers(
        pa.binary(8 * keys.num_columns),
        len(key_matrix),
        [None, pa.py_buffer(key_matrix)],
    )


def _fetch_lookup_results(blocks: DataFrame, lookup: LookupRequest) -> DataFrame:
    """Return the lookup table's values for the distinct requested keys, per block and shard, in request order.

    If the table has too few shards for the key volume, the shards are replicated and each block queries one replica.
    """
    (table, num_shards, key_schema, value_schema), extract_keys, num_tasks = lookup

    def build_requests(block: Block) -> pa.Table:
        distinct_keys = extract_keys(block).distinct
        return serialize_by_shard(
            distinct_keys, distinct_keys.column_names, num_shards, block
        )

    def probe_shard(requests: pa.Table, shard_payloads: pa.Table) -> pa.Table:
        payloads = []
        if key_batches := _deserialize_tables(requests):
            (shard_table,) = _deserialize_tables(shard_payloads) or [
                pa.unify_schemas([key_schema, value_schema]).empty_table()
            ]
            indices = pc.index_in(
                _to_binary_keys(pa.concat_tables(key_batches)),
                _to_binary_keys(shard_table.select(key_schema.names)),
            )
            values = shard_table.select(value_schema.names).take(indices)
            ends = np.cumsum([len(batch) for batch in key_batches])
            payloads = [
                serialize_table(values[end - len(batch) : end])
                for batch, end in zip(key_batches, ends)
            ]
        return requests.select(["shard", "block"]).append_column(
            "parcel", pa.array(payloads, pa.binary())
        )

    num_replicas = lit(max(1, num_tasks // num_shards)).cast("bigint")
    requests_df = map_blocks(blocks, build_requests, PARCEL_SCHEMA).withColumn(
        "copy", pmod(xxhash64("block"), num_replicas)
    )
    replicas_df = table.select(
        col("block").alias("shard"),
        "parcel",
        explode(sequence(lit(0), num_replicas - 1)),
    )
    return (
        requests_df.groupBy("shard", "copy")
        .cogroup(replicas_df.groupBy("shard", "col"))
        .applyInArrow(probe_shard, PARCEL_SCHEMA)
    )


def map_blocks_with_lookups(
    blocks: DataFrame,
    lookups: Sequence[LookupRequest],
    finalize: Callable[[Block, list[pa.Table]], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``finalize`` to each block and its results: one table per lookup, with a row per key, null if unmatched.

    ``blocks`` is scanned several times, so it must be materialized. Lookups run sequentially so that
    only one of them has shuffle files at a time.
    """
    lookup_specs = [
        (extract_keys, table.shards, table.values) for table, extract_keys, _ in lookups
    ]
    results_df = union_by_name(
        materialize(_fetch_lookup_results(blocks, lookup)).withColumn(
            "question", lit(lookup_index)
        )
        for lookup_index, lookup in enumerate(lookups)
    )

    def finalize_block(row: pa.Table, payloads: pa.Table) -> pa.Table:
        block, aligned_results = row.to_pylist()[0], []
        for lookup_index, (extract_keys, num_shards, value_schema) in enumerate(
            lookup_specs
        ):
            distinct_keys, key_indices = extract_keys(block)
            result_indices = np.empty(len(distinct_keys), np.int32)
            result_indices[
                np.argsort(_assign_shards(distinct_keys, num_shards), kind="stable")
            ] = np.arange(len(distinct_keys), dtype=np.int32)
            shard_results = _deserialize_tables(
                payloads.filter(pc.equal(payloads["question"], lookup_index)).sort_by(
                    "shard"
                )
            )
            aligned_results.append(
                pa.concat_tables(shard_results or [value_schema.empty_table()]).take(
                    result_indices[key_indices]
                )
            )
        return finalize(block, aligned_results)

    return (
        blocks.groupBy("block")
        .cogroup(results_df.groupBy("block"))
        .applyInArrow(finalize_block, schema)
    )
