"""Account-level reports on balances and transaction history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    datediff,
    desc,
    explode,
    expr,
    lead,
    lit,
    rank,
    sequence,
    when,
)

from ledgerlake.functions.dates import format_month_index
from ledgerlake.functions.money import (
    exceeds_overdraft_limit,
    coalesce_zero,
    signed_amount,
    wealth,
)
from ledgerlake.functions.transaction_types import has_known_type, has_type
from ledgerlake.model import MONEY, TIME, TOTAL, WITHDRAWAL
from ledgerlake.operators.aggregates import (
    count,
    maximum,
    merge_summaries,
    summarise,
    total,
)
from ledgerlake.operators.frames import select_and_cast
from ledgerlake.operators.joins import fits_broadcast, lookup_join
from ledgerlake.operators.ordered import accumulate
from ledgerlake.sources.activity import account_activity, transaction_counts
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.views import (
    select_accounts,
    is_active,
    latest_transaction_time,
    join_accounts_to_owners,
    totals_by_type,
    with_month,
)


def transactions_with_owner(
    spark: SparkSession, source: Source, *, type_id: int = WITHDRAWAL
) -> DataFrame:
    """Return transactions of the given type (withdrawals by default) with the account owner's name.

    Transactions with no matching account or owner are excluded.
    """
    ledger = Ledger.of(spark, source)
    enriched_transactions = lookup_join(
        ledger.transactions.filter(has_type(type_id)),
        join_accounts_to_owners(ledger, owner=["name"]),
        "account_id",
        key_counts=transaction_counts(ledger, has_type(type_id)),
    )
    return enriched_transactions.select(
        "id", "account_id", "type_id", "amount", "transaction_date", "name"
    )


def account_ranking(spark: SparkSession, source: Source, *, n: int = 10) -> DataFrame:
    """Return the top ``n`` accounts by wealth, with wealth and activity ranks among all accounts with an owner.

    Wealth is the stored balance plus the stored stock value, and activity is the transaction count.
    Ties share a rank; ties at the top-``n`` cutoff are broken by lowest account id.
    """
    ledger = Ledger.of(spark, source)
    accounts = (
        join_accounts_to_owners(
            ledger,
            ["iban", "balance", "stock_value"],
            [col("name").alias("owner_name")],
        )
        .join(
            merge_summaries(
                account_activity(ledger), ["account_id"], {"txn_count": count()}
            ),
            "account_id",
            "left",
        )
        .withColumns({"wealth": wealth(), "txn_count": coalesce_zero("txn_count")})
    )
    if not fits_broadcast(ledger.accounts):
        accounts = materialize(accounts)
    # N transactions yield at most sqrt(2N) distinct counts, so this unpartitioned window stays small at any scale.
    higher_activity_window = Window.orderBy(desc("txn_count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    activity_ranks = summarise(accounts, ["txn_count"], {"accounts": count()}).select(
        "txn_count",
        (coalesce(F.sum("accounts").over(higher_activity_window), lit(0)) + 1).alias(
            "activity_rank"
        ),
    )
    wealth_order = (desc("wealth"), asc("account_id"))
    top_accounts = accounts.orderBy(*wealth_order).limit(n)
    ranked = top_accounts.withColumn(
        "wealth_rank", rank().over(Window.orderBy(desc("wealth")))
    )
    return select_and_cast(
        ranked.join(activity_ranks, "txn_count").orderBy(*wealth_order),
        f"account_id bigint, owner_name string, iban string, balance {MONEY}, stock_value {MONEY}, "
        "wealth decimal(16,2), txn_count bigint, wealth_rank bigint, activity_rank bigint",
    )


def account_balances(
    spark: SparkSession, source: Source, *, ids: Sequence[int] | None = None
) -> DataFrame:
    """Return stored balances for ``ids``, defaulting to all accounts referenced by a pending transfer."""
    ledger = Ledger.of(spark, source)
    balances = ledger.accounts.select("id", "iban", "balance")
    if ids is not None:
        return balances.filter(col("id").isin(list(ids)))
    referenced_ids = ledger.transfer_requests.select(
        explode(array("source_account_id", "dest_account_id")).alias("id")
    )
    return balances.join(referenced_ids.distinct(), "id")


def overdraft_breaches(spark: SparkSession, source: Source) -> DataFrame:
    """Return accounts that exceed their overdraft limit, with the excess amount."""
    accounts = select_accounts(
        Ledger.of(spark, source), "owner", "iban", "balance", "overdrawn_limit"
    )
    return accounts.filter(exceeds_overdraft_limit(col("balance"))).withColumn(
        "excess", expr("-overdrawn_limit - balance")
    )


def dormant_accounts(
    spark: SparkSession, source: Source, *, idle_days: int = 180
) -> DataFrame:
    """Return accounts marked active that have been idle for more than ``idle_days``, with their wealth.

    Idle time runs from the account's last transaction (or opening date, if none) to the ledger's latest transaction.
    """
    ledger = Ledger.of(spark, source)
    last_activity = summarise(
        ledger.transactions,
        ["account_id"],
        {"last_txn_at": maximum("transaction_date")},
    )
    as_of_date = latest_transaction_time(ledger).cast("date")
    accounts = (
        select_accounts(
            ledger, "owner", "iban", "status", "start_date", wealth().alias("wealth")
        )
        .filter(is_active())
        .join(last_activity, "account_id", "left")
        .withColumn(
            "idle_days",
            datediff(
                as_of_date, coalesce(col("last_txn_at").cast("date"), "start_date")
            ),
        )
    )
    dormant = accounts.filter(col("idle_days") > idle_days)
    return dormant.select(
        "account_id", "owner", "iban", "wealth", "last_txn_at", "idle_days"
    )


def account_running_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's transactions with a signed amount and a chronological running net total.

    Deposits are positive; withdrawals and transfers are negative. The total starts from 0, not from the stored
    balance, and late-arriving rows are ordered by their transaction date.
    """
    transactions = (
        Ledger.of(spark, source)
        .transactions.filter(has_known_type())
        .withColumnRenamed("id", "transaction_id")
    )
    entries = accumulate(
        transactions.select(
            "transaction_id",
            "account_id",
            "transaction_date",
            signed_amount().alias("signed_amount"),
        ),
        ["account_id"],
        ["transaction_date", "transaction_id"],
        {"entry_number": count(), "running_total": total("signed_amount")},
    )
    return select_and_cast(
        entries,
        f"transaction_id bigint, account_id bigint, transaction_date {TIME}, signed_amount {MONEY}, "
        f"entry_number bigint, running_total {TOTAL}",
    )


def monthly_account_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Build monthly statements per account, forward-filling the cumulative net flow through inactive months.

    An account has a statement for every month from its first transaction to its last. Transfers count
    towards the source account only, and the stored balance is not used.
    """
    ledger = Ledger.of(spark, source)
    measures = {"txn_count": count(), **totals_by_type()}
    monthly_totals = summarise(
        with_month(ledger.transactions.filter(has_known_type())),
        ["account_id", "month"],
        measures,
    )
    account_window = Window.partitionBy("account_id").orderBy("month")
    active_months = (
        monthly_totals.withColumn(
            "net_flow", expr("deposit_total - withdrawal_total - transfer_total")
        )
        .withColumn("cumulative_flow", F.sum("net_flow").over(account_window))
        .withColumn(
            "quiet_until", coalesce(lead("month").over(account_window) - 1, "month")
        )
        .join(select_accounts(ledger, "iban"), "account_id")
    )
    # Fill the gap after each active month with rows that have zero measures and the same cumulative flow.
    is_active_month = col("statement_month") == col("month")
    statements = (
        active_months.withColumn(
            "statement_month", explode(sequence("month", "quiet_until"))
        )
        .withColumns(
            {
                name: when(is_active_month, col(name)).otherwise(0)
                for name in (*measures, "net_flow")
            }
        )
        .withColumn("month", format_month_index("statement_month"))
    )
    return select_and_cast(
        statements,
        f"account_id bigint, iban string, month string, txn_count bigint, withdrawal_total {TOTAL}, "
        f"deposit_total {TOTAL}, transfer_total {TOTAL}, net_flow {TOTAL}, cumulative_flow {TOTAL}",
    )
