"""Post transfers with sequential semantics, checking available funds before each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlake.model import TRANSFER_REQUESTS
from ledgerlake.operators.frames import union_by_name
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.skew import BLOCK_ROWS
from ledgerlake.posting.funding import FUNDS, authorise_in_order, with_balances_after
from ledgerlake.posting.transfers import (
    JOURNAL,
    ORDERED_OUTCOMES,
    record_transfers,
    validate_new_requests,
)
from ledgerlake.sources.feeds import IS_VALID
from ledgerlake.sources.ledger import Source
from ledgerlake.sources.scratch import Output
from ledgerlake.sources.store import TableStore

QUEUE_ORDER = ("requested_at", "request_id")


def post_transfers_in_order(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Post transfers in request order, rolling back any that would exceed the source account's overdraft limit.

    Received funds are available to later requests, and rolled-back requests are not retried. Each committed
    request adds a transaction and an audit row, with ids assigned in request order, written atomically with
    the balances. Returns each request's outcome, resulting source balance, transaction id and audit id.
    """
    store = TableStore(spark, output)
    ledger = store.ledger(source)
    source_accounts_df = ledger.accounts.selectExpr(
        "id AS source_account_id", "balance", FUNDS
    )
    with store.change() as change:
        validated_df = validate_new_requests(store, ledger, ledger.transfer_requests)
        valid_df = lookup_join(
            validated_df.filter(IS_VALID).drop("reason"),
            source_accounts_df,
            "source_account_id",
            reread=True,
        )
        resolved_df = authorise_in_order(
            valid_df.withColumn("committed", lit(None).cast("boolean")),
            QUEUE_ORDER,
            block_rows,
        )
        outcomes_df = with_balances_after(resolved_df, QUEUE_ORDER).selectExpr(
            *TRANSFER_REQUESTS.columns,
            "IF(committed, 'committed', 'rolled_back') AS outcome",
            "balance_after AS source_balance",
        )
        invalid_df = validated_df.filter(f"NOT {IS_VALID}").withColumn(
            "outcome", lit("invalid")
        )
        change.append(ORDERED_OUTCOMES, union_by_name([outcomes_df, invalid_df]))
        record_transfers(
            change,
            ledger,
            resolved_df.filter("committed").select(TRANSFER_REQUESTS.columns),
            QUEUE_ORDER,
        )
    result_df = store.read(ORDERED_OUTCOMES).join(
        store.read(JOURNAL), "request_id", "left"
    )
    return result_df.select(
        "request_id", "outcome", "source_balance", "transaction_id", "audit_id"
    )
