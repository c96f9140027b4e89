"""Running aggregates, row numbers and ranks that avoid sorting a hot key in a single task.

A window function sends all rows of a key to the same task. Here, hot keys are first range-partitioned
into slices at sampled boundaries, so a key splits evenly even if all its rows share one timestamp.
Windows run per slice, and each slice is offset by the merged aggregates of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    from_json,
    get,
    lit,
    posexplode,
    shiftleft,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from ledgerlake.operators.aggregates import Measures, count, summarise, total
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.skew import (
    SAMPLES_PER_SLICE,
    bounded_sample,
    hash_is_in,
    key_hash,
    max_sample_size,
)
from ledgerlake.sources.scratch import materialize

_EXACT_TIMES = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}


def _compute_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> dict[int, list[str]]:
    """Map each hot key's hash to its sorted slice boundaries, serialised as JSON."""
    columns = [*keys, *order]
    # The limit drops no rows; it lets Spark sort the sample without another shuffle.
    sample = (
        bounded_sample(rows.select(columns))
        .orderBy(columns)
        .limit(max_sample_size(rows.sparkSession))
    )
    points = sample.select(
        key_hash(keys).alias("hash"),
        to_json(struct(*columns), _EXACT_TIMES).alias("json"),
    )
    boundaries = {
        hash_value: [point.json for point in group][
            SAMPLES_PER_SLICE::SAMPLES_PER_SLICE
        ]
        for hash_value, group in groupby(points.collect(), lambda point: point.hash)
    }
    return {hash_value: points for hash_value, points in boundaries.items() if points}


def _with_slice(
    rows: DataFrame, sort_key: Column, boundaries: Sequence[str]
) -> DataFrame:
    """Add ``_slice``, the number of sorted boundaries at or before the row's sort key, or 0 if the key is null.

    Uses a binary search with one projection per bit of the result, so it stays in generated code.
    """
    key_type = rows.select(sort_key).schema[0].dataType.toNullable()
    sliced = rows.withColumns({"_position": sort_key.cast(key_type), "_slice": lit(0)})
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints_json = ",".join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        midpoints = from_json(
            lit(f"[{midpoints_json}]"), ArrayType(key_type), _EXACT_TIMES
        )
        in_upper_half = col("_position") >= get(midpoints, "_slice")
        sliced = sliced.withColumn(
            "_slice",
            shiftleft("_slice", 1).bitwiseOR(when(in_upper_half, 1).otherwise(0)),
        )
    return sliced.drop("_position")


def windowed(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Measures,
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Compute the same running aggregates as ``accumulate`` with a plain window, for data known to have no hot keys."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return rows.withColumns(
        {
            name: m.of_pieces(m.combine(m.value).over(window))
            for name, m in measures.items()
        }
    )


def accumulate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Measures,
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Add a running aggregate per key for each measure, including the current row if ``inclusive``.

    The ``order`` columns sort ascending and must uniquely identify rows within a key. Without keys, the
    whole table is one sequence. The input is read up to three times and shuffled once, so materialize
    it first if it is expensive to compute.
    """
    frame = (Window.unboundedPreceding, 0 if inclusive else -1)
    boundaries = _compute_slice_boundaries(rows, keys, order)
    if not boundaries:
        return windowed(rows, keys, order, measures, inclusive=inclusive)

    is_hot = hash_is_in(keys, boundaries)
    sort_key = when(is_hot, struct(*keys, *order))
    sliced = _with_slice(
        rows, sort_key, [point for points in boundaries.values() for point in points]
    )

    # One row per slice of a hot key: at most twice the number of boundaries, regardless of data size.
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = summarise(sliced.filter(is_hot), [*keys, "_slice"], measures).select(
        struct(*keys, "_slice").alias("_opening_of"),
        *(
            m.combine(name).over(preceding_slices).alias(f"_opening_{name}")
            for name, m in measures.items()
        ),
    )

    window = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(*frame)
    partials = sliced.withColumns(
        {
            f"_within_{name}": m.combine(m.value).over(window)
            for name, m in measures.items()
        }
    )
    return partials.join(
        broadcast(offsets), struct(*keys, "_slice") == col("_opening_of"), "left"
    ).select(
        *rows.columns,
        *(
            m.of_pieces(col(f"_opening_{name}"), col(f"_within_{name}")).alias(name)
            for name, m in measures.items()
        ),
    )


def with_row_numbers(
    rows: DataFrame, order: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Add deterministic, consecutive row numbers in the given order, starting at ``after`` + 1."""
    return accumulate(rows, [], order, {name: count()}).withColumn(
        name, col(name) + after
    )


def with_ranks(rows: DataFrame, **rank_cols: str) -> DataFrame:
    """Add a descending rank for each ``name=column`` pair: 1 plus the number of rows with a greater value.

    Ranks are computed over distinct values and joined back, so a very common value causes no skew.
    The ranked columns must contain non-null amounts or counts.
    """
    values = array(
        *(-col(column).cast("decimal(38,2)") for column in rank_cols.values())
    )
    histogram = materialize(
        rows.select(posexplode(values).alias("column", "value"))
        .groupBy("column", "value")
        .count()
    )
    ranks = materialize(
        accumulate(
            histogram, ["column"], ["value"], {"ahead": total("count")}, inclusive=False
        )
    )
    result = rows
    for index, (name, column) in enumerate(rank_cols.items()):
        rank_lookup = ranks.filter(col("column") == index).select(
            (-col("value")).cast(rows.schema[column].dataType).alias(column),
            (col("ahead") + 1).alias(name),
        )
        result = lookup_join(result, rank_lookup, column, skew_from=rows)
    return result
