"""Shared utilities for the vector indexes: embedding cleanup and multi-probe bucket ordering."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, when

from ledgerlake.operators.arrays import splitmix64_hash


def clean_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` as ``id`` and ``vector``, replacing non-finite or zero vectors with null.

    Rows are deduplicated by id, keeping the maximum vector. Rows with a null id are dropped.
    """
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    vector = when(
        is_finite & exists("embedding", lambda value: value != 0), col("embedding")
    )
    vectors = embeddings.select(
        col("vec_id").cast("bigint").alias("id"), vector.alias("vector")
    )
    return (
        vectors.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def multi_probe_keys(
    codes: Sequence[np.ndarray],
    costs: Sequence[np.ndarray],
    num_probes: int,
    table: int,
) -> np.ndarray:
    """Return the keys of each row's ``num_probes`` lowest-cost buckets, in ascending order of cost.

    A bucket combines one code from each hash function, and its cost is the sum of their costs. ``codes`` and
    ``costs`` are indexed by hash function, row and candidate. Costs are additive, so pruning to the best
    ``num_probes`` candidates after each function still gives the exact result.
    """
    num_rows = len(codes[0])
    keys = np.zeros((num_rows, 1), np.uint64)
    total_costs = np.zeros((num_rows, 1), costs[0].dtype)
    for hash_idx, (hash_codes, hash_costs) in enumerate(zip(codes, costs)):
        key_parts = splitmix64_hash(splitmix64_hash(hash_codes, hash_idx), table)
        keys = (key_parts[:, :, None] + keys[:, None, :]).reshape(num_rows, -1)
        total_costs = (hash_costs[:, :, None] + total_costs[:, None, :]).reshape(
            num_rows, -1
        )
        top_indices = np.argsort(total_costs, axis=1, kind="stable")[:, :num_probes]
        keys = np.take_along_axis(keys, top_indices, 1)
        total_costs = np.take_along_axis(total_costs, top_indices, 1)
    return keys.view(np.int64)
