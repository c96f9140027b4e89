"""Transaction aggregates by account and type, shared across reports to avoid repeated ledger scans."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ledgerlake.functions.transaction_types import has_type
from ledgerlake.model import (
    ACCOUNTS,
    LARGE_AMOUNT_THRESHOLD,
    TRANSACTIONS,
    USERS,
    WITHDRAWAL,
)
from ledgerlake.operators.aggregates import (
    Measures,
    with_row_measures,
    count,
    maximum,
    summarise,
    total,
)
from ledgerlake.sources.ledger import Ledger
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.views import amount_moments, volume

_GROUP_KEYS = ["account_id", "type_id"]


def _activity_measures(large_threshold: Decimal) -> Measures:
    moments = {
        name: total(measure.value, has_type(WITHDRAWAL))
        for name, measure in amount_moments().items()
    }
    return {
        **volume(),
        "max_amount": maximum("amount"),
        "large_txn_count": count(col("amount") > large_threshold),
        **moments,
    }


class SummedLedger(Ledger):
    """A ledger's users, accounts and transactions, with ``activity`` aggregates materialized in a scratch table."""

    def __init__(self, ledger: Ledger):
        tables = {
            table.name: ledger.table(table.name)
            for table in (USERS, ACCOUNTS, TRANSACTIONS)
        }
        super().__init__(ledger.spark, tables=tables)
        self.activity = materialize(
            summarise(
                ledger.transactions,
                _GROUP_KEYS,
                _activity_measures(LARGE_AMOUNT_THRESHOLD),
            )
        )


def account_activity(
    ledger: Ledger, large_threshold: Decimal = LARGE_AMOUNT_THRESHOLD
) -> DataFrame:
    """Return partial aggregates of account activity to combine with ``merge_summaries``.

    The measures are volume, ``max_amount``, ``large_txn_count`` and the statistical moments of withdrawal amounts.
    Returns one row per ``account_id`` and ``type_id`` if the ledger is pre-aggregated with the same threshold,
    otherwise one row per transaction.
    """
    if isinstance(ledger, SummedLedger) and large_threshold == LARGE_AMOUNT_THRESHOLD:
        return ledger.activity
    measures = _activity_measures(large_threshold)
    return with_row_measures(ledger.transactions, measures).select(
        *_GROUP_KEYS, *measures
    )


def transaction_counts(ledger: Ledger, type_filter: Column) -> DataFrame | None:
    """Return each account's count of matching transactions as ``rows``, for use by ``lookup_join``.

    Returns None if the ledger is not pre-aggregated, since counting would require a scan.
    """
    if not isinstance(ledger, SummedLedger):
        return None
    return summarise(
        ledger.activity.filter(type_filter),
        ["account_id"],
        {"rows": total("txn_count")},
    )
