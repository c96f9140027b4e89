"""Partition rows that require sequential processing into independent groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlake.operators.aggregates import count
from ledgerlake.operators.graphs.components import connected_components
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.ordered import accumulate
from ledgerlake.sources.scratch import materialize

_OUTPUT_BATCH_ROWS = 10_000


def independent_blocks(
    df: DataFrame,
    read_key: Column,
    write_keys: Sequence[Column],
    order: Sequence[str],
    block_rows: int,
) -> DataFrame:
    """Assign each row a ``group`` and a ``block`` index within that group, and materialize the result.

    Each row reads one key and writes to others. Rows share a group if they read the same key or one
    writes a key that the other reads, so a write-only key, such as a common payee, creates no
    dependency. Groups larger than ``block_rows`` are split into consecutive blocks in the given order.
    """
    keyed = df.withColumn("node", read_key)
    distinct_read_keys = materialize(keyed.selectExpr("node AS dst").distinct())
    edges = keyed.select(
        col("node").alias("src"), explode(array(*write_keys)).alias("dst")
    ).where("src != dst")
    components = connected_components(
        lookup_join(edges, distinct_read_keys, "dst", "left_semi")
    )
    grouped = lookup_join(keyed, components, "node", "left", reread=True).select(
        *df.columns, coalesce("component", "node").alias("group")
    )
    numbered = accumulate(
        grouped, ["group"], order, {"before": count()}, inclusive=False
    )
    return materialize(
        numbered.selectExpr(*df.columns, "group", f"before div {block_rows} AS block"),
        "block",
    )


def iter_block_rounds(blocks: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame per block index, in order, containing that block from every group that has it."""
    for block_index in range((blocks.agg(F.max("block")).first()[0] or 0) + 1):
        yield blocks.where(col("block") == block_index)


def map_blocks(
    blocks: DataFrame,
    order: Sequence[Column | str],
    func: Callable[[Iterator[dict]], Iterator[dict]],
) -> DataFrame:
    """Apply ``func`` to the sorted rows of each block. Blocks are processed in parallel."""
    schema = to_arrow_schema(blocks.schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        results = chain.from_iterable(
            func(block) for _, block in groupby(rows, itemgetter("group", "block"))
        )
        while output_rows := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(output_rows, schema)

    partitioned = blocks.repartition("group", "block").sortWithinPartitions(
        "group", "block", *order
    )
    return partitioned.mapInArrow(process_partition, blocks.schema)
