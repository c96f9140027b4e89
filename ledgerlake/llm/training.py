"""Shared training utilities for the text classifiers: bounded sampling and a gradient optimizer."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64


def sample_ids(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct non-null ``doc_id`` values, ordering by hash so the result is deterministic."""
    return (
        df.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )


def with_texts(sample: DataFrame, documents: DataFrame) -> DataFrame:
    """Join one ``text`` to each row of a bounded sample, broadcasting the sample to avoid shuffling the corpus."""
    joined = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return joined.groupBy(*sample.columns).agg(F.max("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Adam:
    """Updates an array in place with bias-corrected moment estimates (Kingma and Ba, 2015)."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)
        self._steps = 0

    def step(
        self,
        gradient: np.ndarray,
        rate: float | np.ndarray,
        l1: float | np.ndarray = 0.0,
    ) -> None:
        """Apply one Adam update with learning rate ``rate``, then soft-threshold for an L1 penalty of ``l1``."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient**2 - self._square)
        step_size = rate / (np.sqrt(self._square / (1 - 0.999**self._steps)) + 1e-8)
        self.values -= step_size * self._mean / (1 - 0.9**self._steps)
        self.values -= np.clip(self.values, -step_size * l1, step_size * l1)
