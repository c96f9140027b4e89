"""Compute and apply account balance updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ledgerlake.functions.money import coalesce_zero
from ledgerlake.model import ACCOUNTS, TOTAL
from ledgerlake.operators.aggregates import count, summarise, total
from ledgerlake.sources.ledger import Ledger
from ledgerlake.sources.store import Change, Merge

# Increment rows contain only an id and a balance delta, so every other column has a single value per account.
_ACCOUNT_MERGE = Merge(
    ["id"],
    {
        name: f"{'sum' if name == 'balance' else 'max'}({name})"
        for name in ACCOUNTS.columns[1:]
    },
)


def rewrite_balances(change: Change, ledger: Ledger, deltas: DataFrame) -> None:
    """Overwrite the accounts table, adding each ``delta`` (at most one per ``account_id``) to the balance.

    The balance is cast to a wider type so that repeated postings cannot overflow the column.
    """
    joined_df = ledger.accounts.join(
        deltas.selectExpr("account_id AS id", "delta"), "id", "left"
    )
    new_balance = (col("balance") + coalesce_zero("delta")).cast(TOTAL)
    change.replace(
        ACCOUNTS.name,
        joined_df.withColumn("balance", new_balance).select(ACCOUNTS.columns),
    )


def increment_balances(change: Change, ledger: Ledger, deltas: DataFrame) -> None:
    """Like ``rewrite_balances``, but write only the deltas if the stored balance column is already widened."""
    store = change.store
    if (
        ACCOUNTS.name in store
        and store.schema(ACCOUNTS.name)["balance"].dataType.simpleString() == TOTAL
    ):
        change.increment(
            ACCOUNTS.name,
            deltas.selectExpr("account_id AS id", "delta AS balance"),
            _ACCOUNT_MERGE,
        )
    else:
        rewrite_balances(change, ledger, deltas)


def explode_transfer_legs(transfers_df: DataFrame) -> DataFrame:
    """Explode each transfer into a debit row for its source and a credit row for its destination."""
    return transfers_df.selectExpr(
        "*",
        "stack(2, source_account_id, true, dest_account_id, false) AS (account_id, is_debit)",
    )


def aggregate_account_flows(
    transfers_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate debit and credit counts, amounts and the net ``delta`` per account."""
    measures = {
        "sent_count": count(col("is_debit")),
        "received_count": count(~col("is_debit")),
        "debited": total("amount", col("is_debit")),
        "credited": total("amount", ~col("is_debit")),
    }
    flows_df = summarise(
        explode_transfer_legs(transfers_df), [*within, "account_id"], measures
    )
    return flows_df.withColumn("delta", expr("credited - debited").cast(TOTAL))


def with_flows(accounts_df: DataFrame, flows_df: DataFrame) -> DataFrame:
    """Left-join accounts to their posted flows, defaulting to 0, and add the balances before and after posting."""
    metric_columns = [column for column in flows_df.columns if column != "account_id"]
    return (
        accounts_df.withColumnsRenamed({"id": "account_id", "balance": "balance_after"})
        .join(flows_df, "account_id", "left")
        .withColumns({column: coalesce_zero(column) for column in metric_columns})
        .withColumn("balance_before", expr("balance_after - delta"))
    )
