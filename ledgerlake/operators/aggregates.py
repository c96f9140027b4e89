"""Mergeable aggregates whose partial results can be computed per account, slice or batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, greatest, least, lit, when

from ledgerlake.operators.joins import fits_broadcast


class Measure(NamedTuple):
    """A per-row expression and an aggregate function that applies to both raw values and partial aggregates."""

    combine: Callable[[Column | str], Column]
    value: Column | str

    def of_pieces(self, *partials: Column) -> Column:
        """Merge partial aggregates held in separate columns, any of which may be null."""
        if self.combine is F.sum:
            return reduce(add, (coalesce(partial, lit(0)) for partial in partials))
        return reduce(greatest if self.combine is F.max else least, partials)


Measures = Mapping[str, Measure]


def total(value: Column | str, where: Column | None = None) -> Measure:
    """Return a measure that sums ``value``, optionally filtered by ``where``."""
    return Measure(
        F.sum,
        (
            value
            if where is None
            else when(where, col(value) if isinstance(value, str) else value)
        ),
    )


def count(where: Column | None = None) -> Measure:
    """Return a measure that counts rows, optionally filtered by ``where``."""
    return total(lit(1), where)


def minimum(value: Column | str) -> Measure:
    return Measure(F.min, value)


def maximum(value: Column | str) -> Measure:
    return Measure(F.max, value)


def summarise(
    df: DataFrame, keys: Sequence[Column | str], measures: Measures
) -> DataFrame:
    """Group by ``keys`` and aggregate each measure. Empty sums are 0 rather than null."""
    return df.groupBy(*keys).agg(
        *(
            measure.of_pieces(measure.combine(measure.value)).alias(name)
            for name, measure in measures.items()
        )
    )


def with_row_measures(df: DataFrame, measures: Measures) -> DataFrame:
    """Add each measure's per-row value as a column, so that rows can be merged as partial aggregates."""
    values = {
        name: col(m.value) if isinstance(m.value, str) else m.value
        for name, m in measures.items()
    }
    return df.withColumns(values)


def merge_summaries(
    summaries: DataFrame, keys: Sequence[Column | str], measures: Measures
) -> DataFrame:
    """Merge partial aggregates into one row per key."""
    return summarise(
        summaries,
        keys,
        {name: Measure(measure.combine, name) for name, measure in measures.items()},
    )


def summarise_with_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str,
    keys: Sequence[str],
    measures: Measures,
) -> DataFrame:
    """Inner join the facts to a dimension and aggregate by columns from either side.

    A small dimension is broadcast, so only one shuffle is needed. For a large one, the facts are
    pre-aggregated by join key, which reduces a hot key to a few rows before the shuffle.
    """
    if fits_broadcast(dimension):
        return summarise(facts.join(broadcast(dimension), on), keys, measures)
    fact_keys = [key for key in keys if key not in dimension.columns]
    return merge_summaries(
        summarise(facts, [on, *fact_keys], measures).join(dimension, on), keys, measures
    )
