"""Apply incoming withdrawals, deposits and transfers to account balances and the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.money import signed_amount
from ledgerlake.functions.transaction_types import type_name
from ledgerlake.model import ACCOUNTS, AUDIT_LOGS, MONEY, TOTAL, TRANSACTION_LINES
from ledgerlake.operators.aggregates import count, summarise, total
from ledgerlake.operators.frames import select_and_cast
from ledgerlake.operators.joins import lookup_join
from ledgerlake.posting.balances import rewrite_balances, with_flows
from ledgerlake.sources.feeds import (
    IS_LOADED,
    validate_lines,
    get_unprocessed_lines,
    get_rejected_lines,
    with_new_ids,
)
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import Output
from ledgerlake.sources.store import Change, TableStore
from ledgerlake.sources.views import select_account_owners

APPLIED_LINES = "applied_lines"
AUDITED_LINES = "audited_lines"


def ingest_transaction_lines(
    change: Change, ledger: Ledger, load_rows: DataFrame, processed_table: str
) -> DataFrame:
    """Return the valid transaction lines not yet in ``processed_table``, typed and deduplicated.

    Invalid lines are appended to ``<processed_table>_quarantine``. The caller must append the valid lines
    to ``processed_table`` in the same change set.
    """
    quarantine_table = f"{processed_table}_quarantine"
    new_lines = get_unprocessed_lines(
        change.store, load_rows, TRANSACTION_LINES, processed_table, quarantine_table
    )
    validated_lines = validate_lines(ledger, new_lines, TRANSACTION_LINES)
    change.append(quarantine_table, get_rejected_lines(validated_lines))
    return validated_lines.filter(IS_LOADED).select(
        "line_id", *TRANSACTION_LINES.columns
    )


def _aggregate_net_postings(lines: DataFrame) -> DataFrame:
    return summarise(
        lines,
        ["account_id"],
        {"posting_count": count(), "delta": total(signed_amount())},
    )


def apply_balance_deltas(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Credit incoming deposits and debit withdrawals and transfers, without checking for sufficient funds.

    Returns every account with its balance before and after all lines applied so far. Invalid lines are
    quarantined and do not affect balances.
    """
    store = TableStore(spark, output)
    ledger = store.ledger(source)
    with store.change() as change:
        valid_lines = ingest_transaction_lines(
            change, ledger, ledger.load_rows, APPLIED_LINES
        )
        change.append(APPLIED_LINES, valid_lines)
        rewrite_balances(change, ledger, _aggregate_net_postings(valid_lines))
    return select_and_cast(
        with_flows(
            store.read(ACCOUNTS.name),
            _aggregate_net_postings(store.read(APPLIED_LINES)),
        ),
        f"account_id bigint, balance_before {MONEY}, posting_count bigint, delta {TOTAL}, balance_after {TOTAL}",
    )


def append_audit(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Append an audit log row with a new id for every incoming withdrawal, deposit and transfer.

    Transaction lines have no initiator, so the account owner is logged instead.
    """
    store = TableStore(spark, output)
    ledger = store.ledger(source)
    with store.change() as change:
        change.seed(ledger, AUDIT_LOGS)
        valid_lines = ingest_transaction_lines(
            change, ledger, ledger.load_rows, AUDITED_LINES
        )
        lines_with_ids = with_new_ids(change, ledger, AUDIT_LOGS.name, valid_lines)
        entries = lookup_join(
            lines_with_ids,
            select_account_owners(ledger),
            "account_id",
            skew_from=valid_lines,
        )
        entries = entries.withColumn("type", type_name(str.upper)).select(
            "line_id", *AUDIT_LOGS.columns
        )
        change.append(AUDIT_LOGS.name, change.append(AUDITED_LINES, entries).result())
    return store.read(AUDITED_LINES)
