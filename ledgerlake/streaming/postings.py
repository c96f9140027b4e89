"""Streaming jobs that write to the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.model import ACCOUNTS, LOAD_ROWS, TRANSACTION_LINES, TRANSFER_REQUESTS
from ledgerlake.posting.balances import (
    aggregate_account_flows,
    increment_balances,
    with_flows,
)
from ledgerlake.posting.movements import ingest_transaction_lines
from ledgerlake.posting.transfers import JOURNAL, post_requests
from ledgerlake.sources.feeds import filter_lines_for_table
from ledgerlake.sources.ledger import Source
from ledgerlake.sources.scratch import Output
from ledgerlake.sources.store import Change, TableStore
from ledgerlake.streaming.runner import CATCH_UP, Pace, run_stream

STREAMED_TRANSACTIONS = "streamed_transactions"


def stream_load_transactions(
    spark: SparkSession, source: Source, output: Output = None, *, pace: Pace = CATCH_UP
) -> DataFrame:
    """Validate incoming transaction lines, appending valid lines exactly once and quarantining invalid ones.

    Lines are deduplicated by id, with no time limit on redelivery. Returns the typed lines
    appended so far.
    """
    store = TableStore(spark, output)
    ledger = store.ledger(source)

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        change.append(
            STREAMED_TRANSACTIONS,
            ingest_transaction_lines(change, ledger, batch_df, STREAMED_TRANSACTIONS),
        )

    lines_df = filter_lines_for_table(
        ledger.stream(LOAD_ROWS.name, pace.files_per_batch), TRANSACTION_LINES
    )
    run_stream(store, STREAMED_TRANSACTIONS, lines_df, process_batch, pace)
    return store.read(STREAMED_TRANSACTIONS)


def stream_post_transfers(
    spark: SparkSession, source: Source, output: Output = None, *, pace: Pace = CATCH_UP
) -> DataFrame:
    """Update account balances as transfer requests arrive, posting each request exactly once.

    Each batch is posted as in ``post_transfers``, including its transactions and audit rows. Returns every
    account with its balance and its counts of sent and received transfers.
    """
    store = TableStore(spark, output)
    ledger = store.ledger(source)

    def process_batch(change: Change, requests_df: DataFrame) -> None:
        post_requests(change, ledger, requests_df, increment_balances)

    run_stream(
        store,
        JOURNAL,
        ledger.stream(TRANSFER_REQUESTS.name, pace.files_per_batch),
        process_batch,
        pace,
    )
    accounts_df = with_flows(
        store.read(ACCOUNTS.name), aggregate_account_flows(store.read(JOURNAL))
    )
    return accounts_df.selectExpr(
        "account_id", "sent_count", "received_count", "balance_after AS balance"
    )
