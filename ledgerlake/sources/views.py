"""Ledger projections and measures shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, trim

from ledgerlake.functions.dates import month_index
from ledgerlake.functions.moments import to_cents
from ledgerlake.functions.text import equals_ignore_case
from ledgerlake.functions.transaction_types import has_type
from ledgerlake.model import TIME, TYPE_NAMES
from ledgerlake.operators.aggregates import Measures, count, maximum, minimum, total
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.ledger import Ledger


def select_accounts(ledger: Ledger, *columns: Column | str) -> DataFrame:
    """Select ``account_id`` and the given columns from the accounts table."""
    return ledger.accounts.select(col("id").alias("account_id"), *columns)


def select_account_owners(ledger: Ledger, *columns: Column | str) -> DataFrame:
    """Select all accounts with ``owner`` aliased to ``user_id``, including those with no matching customer."""
    return select_accounts(ledger, col("owner").alias("user_id"), *columns)


def is_active() -> Column:
    """Check whether an account's ``status`` is 'active', ignoring case and surrounding spaces."""
    return equals_ignore_case(trim("status"), "active")


def customers(ledger: Ledger, *columns: Column | str) -> DataFrame:
    """Select ``user_id`` and the given columns from the users table."""
    return ledger.users.select(col("id").alias("user_id"), *columns)


def join_accounts_to_owners(
    ledger: Ledger,
    account: Sequence[Column | str] = (),
    owner: Sequence[Column | str] = (),
) -> DataFrame:
    """Inner join accounts to their owners, selecting the given ``account`` and ``owner`` columns."""
    return lookup_join(
        select_account_owners(ledger, *account), customers(ledger, *owner), "user_id"
    )


def get_first_details(details: DataFrame, column: str) -> DataFrame:
    """For each transaction ``id``, return ``column`` from the detail record with the lowest id."""
    first_details = details.groupBy("transaction_id").agg(
        min_by(column, "id").alias(column)
    )
    return first_details.withColumnRenamed("transaction_id", "id")


def latest_transaction_time(ledger: Ledger) -> Column:
    """Return the latest transaction timestamp as a literal, or null if there are no transactions."""
    latest = ledger.transactions.selectExpr(
        "CAST(max(transaction_date) AS STRING)"
    ).first()[0]
    return lit(latest).cast(TIME)


def with_month(transactions: DataFrame) -> DataFrame:
    """Add a ``month`` column with the month index of ``transaction_date``."""
    return transactions.withColumn("month", month_index())


def volume() -> Measures:
    """Return measures for the transaction count and total amount."""
    return {"txn_count": count(), "total_amount": total("amount")}


def volume_and_range() -> Measures:
    """Return the volume measures plus the minimum and maximum amount."""
    return {
        **volume(),
        "min_amount": minimum("amount"),
        "max_amount": maximum("amount"),
    }


def totals_by_type() -> Measures:
    """Return ``withdrawal_total``, ``deposit_total`` and ``transfer_total``, each 0 if a group lacks that type."""
    return {
        f"{name.lower()}_total": total("amount", has_type(type_id))
        for type_id, name in TYPE_NAMES.items()
    }


def amount_moments() -> Measures:
    """Return the exact sums that ``ledgerlake.functions.moments`` uses for the mean and standard deviation."""
    return {
        "n": count(),
        "cents": total(to_cents()),
        "squares": total(to_cents() * to_cents()),
    }
