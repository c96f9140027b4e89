"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def splitmix64_hash(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers to unsigned values with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``batch_size`` rows; the last may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while batch.num_rows:
            buffer.append(batch.slice(0, batch_size - buffered_rows))
            batch = batch.slice(buffer[-1].num_rows)
            buffered_rows = buffered_rows + buffer[-1].num_rows
            if buffered_rows == batch_size:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
