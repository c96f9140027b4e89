"""Detect skewed keys that have too many rows for a single task.

Sampling only affects how rows are partitioned across tasks, never a job's results.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, min_by, rand, xxhash64

# Hot keys are split into slices of about a quarter of a shuffle partition, with SAMPLES_PER_SLICE sampled rows each.
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 10
_MAX_SLICES = 20_000

# Maximum number of rows that a single task processes sequentially.
BLOCK_ROWS = 1_000_000

# Target row count for a task that runs several sorts and aggregations, each holding its own copy of the data.
SORTED_ROWS = 250_000


def estimate_sort_partitions(rows: DataFrame) -> int:
    """Estimate the partition count for at most about ``SORTED_ROWS`` rows each. ``rows`` should be cheap to count.

    Spark sizes partitions by compressed bytes, which is a poor predictor of memory use across chained sorts.
    """
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        -(-rows.count() // SORTED_ROWS),
    )


def max_sample_size(spark: SparkSession) -> int:
    """Return the maximum number of sampled rows, derived from the number of shuffle partitions."""
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return SAMPLES_PER_SLICE * min(SLICES_PER_PARTITION * num_partitions, _MAX_SLICES)


def bounded_sample(rows: DataFrame) -> DataFrame:
    """Return a uniform sample bounded by cluster parallelism rather than input size, in one pass without a count.

    Rows are randomly assigned to a fixed number of buckets, and one row is kept per bucket.
    """
    randomised_df = rows.withColumn(
        "_draw", rand(seed=0) * max_sample_size(rows.sparkSession)
    )
    agg_exprs = [min_by(column, "_draw").alias(column) for column in rows.columns]
    return randomised_df.groupBy(floor("_draw")).agg(*agg_exprs).select(rows.columns)


def key_hash(keys: Sequence[Column | str]) -> Column:
    return xxhash64(*keys) if keys else lit(0).cast("long")


def hash_is_in(keys: Sequence[Column | str], hashes: Iterable[int]) -> Column:
    """Return a predicate that is true when the row's key hash is in ``hashes``."""
    return key_hash(keys).isin(list(hashes))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping of key hash to estimated slice count for keys that span more than one slice."""
    sample = bounded_sample(rows.select(key_hash(keys).alias("hash"))).collect()
    counts = Counter(row.hash for row in sample)
    return {
        value: -(-count // SAMPLES_PER_SLICE)
        for value, count in counts.items()
        if count > SAMPLES_PER_SLICE
    }


def find_hot_keys_from_counts(
    key_counts: DataFrame, keys: Sequence[str]
) -> dict[int, int]:
    """Like ``find_hot_keys``, but use the exact per-key counts in the ``rows`` column instead of scanning the data."""
    num_slices = max_sample_size(key_counts.sparkSession) // SAMPLES_PER_SLICE
    rows_per_slice = (key_counts.agg(F.sum("rows")).first()[0] or 0) // num_slices + 1
    hot_keys_df = key_counts.filter(col("rows") > rows_per_slice)
    return dict(
        hot_keys_df.select(key_hash(keys), ceil(col("rows") / rows_per_slice)).collect()
    )
