"""Detection of suspicious transaction patterns within short time windows."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, struct, when

from ledgerlake.functions.dates import interval
from ledgerlake.functions.transaction_types import has_known_type, has_type
from ledgerlake.model import DEPOSIT, LARGE_AMOUNT_THRESHOLD, MONEY, TIME, TOTAL
from ledgerlake.operators.aggregates import maximum, total
from ledgerlake.operators.frames import select_and_cast
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.ordered import accumulate
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.views import select_account_owners

_TRANSACTION_COLUMNS = ("account_id", "type_id", "amount", "transaction_date")


def _select_transactions(ledger: Ledger) -> DataFrame:
    return ledger.transactions.selectExpr("id AS transaction_id", *_TRANSACTION_COLUMNS)


def duplicate_postings(
    spark: SparkSession, source: Source, *, within: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Find likely duplicate transactions: same account, type and amount, at most ``within`` apart.

    Each duplicate references the previous matching transaction, so a sequence of n matches yields n - 1 rows
    and excludes the original.
    """
    order_columns = ["transaction_date", "transaction_id"]
    with_previous = accumulate(
        _select_transactions(Ledger.of(spark, source)),
        ["account_id", "type_id", "amount"],
        order_columns,
        {"previous": maximum(struct(*order_columns))},
        inclusive=False,
    )
    duplicates = with_previous.filter(
        col("transaction_date") <= col("previous.transaction_date") + interval(within)
    )
    return duplicates.selectExpr(
        "transaction_id",
        "previous.transaction_id AS previous_id",
        *_TRANSACTION_COLUMNS,
    )


def pass_through_alerts(
    spark: SparkSession,
    source: Source,
    *,
    within: timedelta = timedelta(hours=24),
    share: Decimal = Decimal("0.8"),
) -> DataFrame:
    """Find withdrawals and transfers that move out most of the account's latest deposit shortly after it is posted.

    The latest deposit is forward-filled within each account to avoid a self-join.
    """
    transactions = _select_transactions(Ledger.of(spark, source)).filter(
        has_known_type() & (col("amount") > 0)
    )
    with_latest_deposit = accumulate(
        transactions.withColumn("is_outflow", ~has_type(DEPOSIT)),
        ["account_id"],
        ["transaction_date", "is_outflow", "transaction_id"],
        {
            "deposit": maximum(
                when(
                    has_type(DEPOSIT),
                    struct("transaction_date", "transaction_id", "amount"),
                )
            )
        },
    )
    amount = col("amount")
    deposit_amount = col("deposit.amount")
    is_in_window = col("transaction_date") <= col(
        "deposit.transaction_date"
    ) + interval(within)
    alerts = with_latest_deposit.filter(
        col("is_outflow")
        & is_in_window
        & (amount <= deposit_amount)
        & (amount > deposit_amount * share)
    )
    return alerts.selectExpr(
        "transaction_id",
        *_TRANSACTION_COLUMNS,
        "deposit.transaction_id AS deposit_id",
        "deposit.amount AS deposit_amount",
        "deposit.transaction_date AS deposit_date",
    )


def split_deposit_alerts(
    spark: SparkSession,
    source: Source,
    *,
    large: Decimal = LARGE_AMOUNT_THRESHOLD,
    within: timedelta = timedelta(hours=24),
    min_count: int = 3,
) -> DataFrame:
    """Detect structuring: several smaller deposits by one customer that together exceed ``large`` in a time window.

    A sliding window would re-aggregate the whole frame for every deposit, which is slow for high-volume
    customers. Instead, each deposit emits events that add it to a running total, read the total, and remove
    it after ``within``, so the cost per deposit is independent of the number of rows in the window.
    """
    ledger = Ledger.of(spark, source)
    small_deposits = _select_transactions(ledger).filter(
        has_type(DEPOSIT) & (col("amount") > 0) & (col("amount") <= large)
    )
    deposits = lookup_join(
        small_deposits.drop("type_id"),
        select_account_owners(ledger),
        "account_id",
        reread=True,
    ).drop("account_id")

    # Events with the same timestamp sort by step: all additions, then all reads, then all removals.
    add_step, read_step, remove_step = -1, 0, 1
    step = col("step")
    timestamp = col("transaction_date")
    events = deposits.withColumn(
        "step", explode(lit([add_step, read_step, remove_step]))
    ).withColumn(
        "transaction_date",
        when(step == remove_step, timestamp + interval(within)).otherwise(timestamp),
    )
    window_totals = accumulate(
        events,
        ["user_id"],
        ["transaction_date", "step", "transaction_id"],
        {
            "window_count": total(-step),
            "window_total": total((-step * col("amount")).cast(MONEY)),
        },
    )
    return select_and_cast(
        window_totals.filter(
            (step == read_step)
            & (col("window_count") >= min_count)
            & (col("window_total") > large)
        ),
        f"transaction_id bigint, user_id bigint, amount {MONEY}, transaction_date {TIME}, window_count bigint, "
        f"window_total {TOTAL}",
    )
