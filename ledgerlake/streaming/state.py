"""Helpers for reading only the stored state rows affected by a micro-batch."""

from __future__ import annotations

from collections.abc import Collection
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, sequence, unix_date

from ledgerlake.functions.dates import format_month
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.store import TableStore


def read_state_for_keys(
    store: TableStore,
    table: str,
    keys_df: DataFrame,
    partitions: Collection[str] | None = None,
    condition: Column | str = "true",
) -> DataFrame:
    """Return the table's increments for the given distinct keys. Avoids a shuffle if they fit the broadcast limit."""
    return lookup_join(
        store.increments(table, partitions).filter(condition),
        keys_df,
        keys_df.columns,
        "left_semi",
    )


class AffectedDays:
    """The calendar days and ``months`` covered by the ``first`` to ``last`` range of any row in a batch.

    State that grows over time is partitioned by month and sorted by a date column, so scans can skip
    unaffected days. Parquet statistics don't provide this data skipping for TIMESTAMP_NTZ columns.
    """

    def __init__(self, rows: DataFrame, first: Column, last: Column):
        days_df = rows.select(
            explode(sequence(first.cast("date"), last.cast("date"))).alias("day")
        ).distinct()
        month_by_day = dict(
            days_df.select(unix_date("day"), format_month("day")).collect()
        )
        self.months = set(month_by_day.values())
        consecutive_runs = groupby(
            enumerate(sorted(month_by_day)), lambda item: item[1] - item[0]
        )
        self._runs = [
            [epoch_day for _, epoch_day in run] for _, run in consecutive_runs
        ]

    def meet(self, first: str = "day", last: str = "day") -> Column:
        """Return a predicate that is true when any affected day is between the two date columns, inclusive."""
        overlap_conditions = (
            f"{last} >= date_from_unix_date({run[0]}) AND {first} <= date_from_unix_date({run[-1]})"
            for run in self._runs
        )
        return expr(" OR ".join(overlap_conditions) or "false")
