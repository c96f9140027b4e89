"""Summary tables that are updated incrementally, without rescanning processed rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerlake.functions.dates import format_month_index
from ledgerlake.model import MONEY, TOTAL
from ledgerlake.operators.aggregates import (
    Measures,
    merge_summaries,
    summarise_with_dimension,
)
from ledgerlake.operators.frames import select_and_cast
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import Output, materialize
from ledgerlake.sources.store import Change, TableStore
from ledgerlake.sources.views import select_account_owners, volume_and_range, with_month

MONTHLY_SUMMARY = "monthly_summary"

Views = Mapping[str, Callable[[DataFrame], DataFrame]]


def collect_partition_values(df: DataFrame, partition_expr: Column) -> set[str]:
    """Collect the distinct partition values to the driver. Partitions are calendar periods, so the set is small."""
    return {value for (value,) in df.select(partition_expr).distinct().collect()}


@dataclass(frozen=True)
class StoredSummary:
    """A table of measures aggregated by key. ``part`` maps each key to its partition, a calendar period.

    Only the partitions affected by an increment are read and rewritten, so a late-arriving row costs
    one partition rewrite regardless of its age, and no rows need to be dropped to limit state size.
    """

    table: str
    keys: Sequence[str]
    measures: Measures
    part: Column | None = None

    def merge(
        self, change: Change, increment: DataFrame, views: Views | None = None
    ) -> None:
        """Merge an increment aggregated by the same keys into the summary, and refresh its derived tables.

        ``views`` maps each derived table's name to a transform of the summary rows. Transforms are applied
        to whole partitions, and ``part`` must map each output row to its source partition.
        """
        merged, affected_partitions = increment, None
        if self.table in change.store:
            increment = materialize(increment)
            if increment.isEmpty():
                return
            affected_partitions = (
                None
                if self.part is None
                else collect_partition_values(increment, self.part)
            )
            merged = merge_summaries(
                change.store.read(self.table, affected_partitions).unionByName(
                    increment
                ),
                self.keys,
                self.measures,
            )
        summary_write = change.rewrite(
            self.table, merged, self.part, affected_partitions
        )
        for table, transform in (views or {}).items():
            change.rewrite(
                table, transform(summary_write.result()), self.part, affected_partitions
            )


def merge_monthly_increment(store: TableStore, ledger: Ledger, up_to_id: int) -> None:
    """Merge transactions above the high-water mark, up to and including ``up_to_id``. Replays are no-ops."""
    high_water_mark = store.progress(MONTHLY_SUMMARY)
    if high_water_mark is not None and up_to_id <= high_water_mark:
        return
    transactions = ledger.transactions.filter(col("id") <= up_to_id)
    with store.change() as change:
        _merge_monthly(
            change,
            ledger,
            (
                transactions
                if high_water_mark is None
                else transactions.filter(col("id") > high_water_mark)
            ),
        )
        change.record(MONTHLY_SUMMARY, up_to_id)


def _merge_monthly(change: Change, ledger: Ledger, transactions: DataFrame) -> None:
    summary = StoredSummary(
        MONTHLY_SUMMARY,
        ["user_id", "month", "type_id"],
        volume_and_range(),
        col("month"),
    )
    increment = summarise_with_dimension(
        with_month(transactions),
        select_account_owners(ledger),
        "account_id",
        summary.keys,
        summary.measures,
    )
    schema = (
        f"user_id bigint, month string, type_id bigint, txn_count bigint, total_amount {TOTAL}, "
        f"min_amount {MONEY}, max_amount {MONEY}"
    )
    summary.merge(
        change,
        select_and_cast(
            increment.withColumn("month", format_month_index("month")), schema
        ),
    )


def refresh_monthly_summary(
    spark: SparkSession, source: Source, output: Output = None, *, increments: int = 3
) -> DataFrame:
    """Incrementally refresh the monthly summary per customer and type with new transactions.

    Ids increase in arrival order, so the highest merged id is the high-water mark. The ids are split into
    equal ranges, each committed with its high-water mark, so an interrupted run loses at most one range of work.
    """
    store = TableStore(spark, output)
    ledger = store.ledger(source)
    min_id, max_id = ledger.transactions.agg(F.min("id"), F.max("id")).first()
    if max_id is None:
        with store.change() as change:
            _merge_monthly(change, ledger, ledger.transactions)
    else:
        for batch_number in range(1, increments + 1):
            merge_monthly_increment(
                store, ledger, min_id + (max_id - min_id) * batch_number // increments
            )
    return store.read(MONTHLY_SUMMARY)
