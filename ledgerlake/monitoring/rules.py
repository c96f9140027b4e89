"""Rule-based checks on amounts and limits."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, when

from ledgerlake.functions.money import rounded_ratio
from ledgerlake.functions.transaction_types import has_known_type, has_type, type_name
from ledgerlake.model import (
    LARGE_AMOUNT_THRESHOLD,
    MONEY,
    NEAR_LIMIT_RATIO,
    TOTAL,
    TRANSFER,
    WITHDRAWAL,
)
from ledgerlake.operators.aggregates import count, summarise
from ledgerlake.operators.frames import select_and_cast
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.activity import transaction_counts
from ledgerlake.sources.feeds import get_valid_requests
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.views import (
    select_accounts,
    is_active,
    join_accounts_to_owners,
    volume,
)


def alert_reason(
    large: Decimal = LARGE_AMOUNT_THRESHOLD, near_limit: Decimal = NEAR_LIMIT_RATIO
) -> Column:
    """Return the first rule a transaction triggers given its account's limits, or null if none match."""
    amount = col("amount")
    return (
        when(amount > large, "large_amount")
        .when(
            has_type(WITHDRAWAL) & (amount > col("withdrawal_limit") * near_limit),
            "near_withdrawal_limit",
        )
        .when(
            has_type(TRANSFER) & (amount > col("transfer_limit") * near_limit),
            "near_transfer_limit",
        )
    )


def build_rule_alerts(
    ledger: Ledger,
    transactions: DataFrame,
    reason: Column,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Return transactions with a non-null ``reason``, enriched with the account's IBAN and owner's contact details."""
    known_type_transactions = transactions.filter(has_known_type()).selectExpr(
        "id AS transaction_id", "account_id", "type_id", "amount", "transaction_date"
    )
    accounts = join_accounts_to_owners(
        ledger, ["iban", "withdrawal_limit", "transfer_limit"], ["name", "email"]
    )
    enriched = lookup_join(
        known_type_transactions, accounts, "account_id", key_counts=key_counts
    )
    return enriched.withColumn("reason", reason).filter("reason IS NOT NULL")


def suspicious_transactions(
    spark: SparkSession,
    source: Source,
    *,
    large: Decimal = LARGE_AMOUNT_THRESHOLD,
    near_limit: Decimal = NEAR_LIMIT_RATIO,
) -> DataFrame:
    """Screen all transactions for large amounts and amounts near an account limit, largest first.

    Limits apply per transaction, so a limit of 0 flags every positive amount.
    """
    ledger = Ledger.of(spark, source)
    key_counts = transaction_counts(ledger, has_known_type())
    alerts = build_rule_alerts(
        ledger, ledger.transactions, alert_reason(large, near_limit), key_counts
    )
    # A global sort scans its input twice, first for sampling. Shuffling the small alert set avoids recomputing the join.
    return (
        alerts.withColumns({"user_name": col("name"), "txn_type": type_name()})
        .select(
            "transaction_id",
            "user_name",
            "email",
            "iban",
            "txn_type",
            "amount",
            "transaction_date",
            "reason",
        )
        .repartition("transaction_id")
        .orderBy(desc("amount"), "transaction_id")
    )


def fraud_rule_backtest(
    spark: SparkSession,
    source: Source,
    *,
    large: Decimal = LARGE_AMOUNT_THRESHOLD,
    near_limit: Decimal = NEAR_LIMIT_RATIO,
) -> DataFrame:
    """Backtest the screening rules against the fraud labels to evaluate threshold changes.

    Returns one row per transaction type and reason, with 'none' for unflagged transactions. ``hit_pct`` is
    the percentage of the group's labelled transactions that are fraudulent (precision). ``fraud_share_pct`` is
    the group's share of all fraud of that type: the rule's recall or, for 'none', the false negative rate.
    """
    ledger = Ledger.of(spark, source)
    transactions = ledger.transactions.filter(has_known_type()).drop("transaction_date")
    label = col("fraud_label")
    rule_counts = summarise(
        lookup_join(
            transactions,
            join_accounts_to_owners(ledger, ["withdrawal_limit", "transfer_limit"]),
            "account_id",
        ),
        [
            type_name().alias("txn_type"),
            alert_reason(large, near_limit).otherwise("none").alias("reason"),
        ],
        {
            "txn_count": count(),
            "labelled_count": count(label.isin(0, 1)),
            "fraud_count": count(label == 1),
        },
    )
    fraud_count = col("fraud_count")
    return rule_counts.withColumns(
        {
            "hit_pct": rounded_ratio(fraud_count * 100, col("labelled_count")),
            "fraud_share_pct": rounded_ratio(
                fraud_count * 100,
                F.sum(fraud_count).over(Window.partitionBy("txn_type")),
            ),
        }
    )


def _get_account_limits(ledger: Ledger) -> DataFrame:
    """Return every account with its status, limits and ``bank_limit``, which is null for an unknown bank."""
    accounts = select_accounts(
        ledger, "bank_id", "status", "withdrawal_limit", "transfer_limit"
    )
    banks = ledger.banks.selectExpr("id AS bank_id", "withdrawal_limit AS bank_limit")
    return lookup_join(accounts, banks, "bank_id", "left")


def daily_limit_breaches(spark: SparkSession, source: Source) -> DataFrame:
    """Find days on which an account's total withdrawals or transfers exceed the account or bank limit.

    This detects limit evasion through several small transactions, which per-transaction screening
    misses. Returns one row per account, day and violated rule. A limit of 0 is enforced, not treated as unlimited.
    """
    ledger = Ledger.of(spark, source)
    outflows = ledger.transactions.filter(has_type(WITHDRAWAL, TRANSFER))
    daily_totals = summarise(
        outflows,
        ["account_id", "type_id", expr("CAST(transaction_date AS DATE) AS txn_day")],
        volume(),
    )
    limit_checks = daily_totals.join(
        _get_account_limits(ledger), "account_id"
    ).selectExpr(
        "*",
        f"""stack(3,
            'account_withdrawal', {WITHDRAWAL}, withdrawal_limit,
            'bank_withdrawal', {WITHDRAWAL}, bank_limit,
            'account_transfer', {TRANSFER}, transfer_limit
        ) AS (rule, limited_type_id, limit_amount)""",
    )
    breaches = limit_checks.filter(
        "type_id = limited_type_id AND total_amount > limit_amount"
    )
    return select_and_cast(
        breaches.withColumn("excess", expr("total_amount - limit_amount")),
        f"account_id bigint, txn_day date, rule string, txn_count bigint, total_amount {TOTAL}, "
        f"limit_amount {MONEY}, excess {TOTAL}",
    )


def _explode_warnings(df: DataFrame, **conditions: Column) -> DataFrame:
    """Explode each row into one row per matching condition, with the condition's name as ``warning``."""
    warning_names = array(
        *(when(condition, name) for name, condition in conditions.items())
    )
    return df.withColumn("warning", explode(warning_names)).filter(
        "warning IS NOT NULL"
    )


def card_limit_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find cards whose withdrawal limit exceeds the account or bank limit, or whose account is not active.

    Returns one row per card and warning. Cards with an unknown account are reported by ``check_foreign_keys`` instead.
    """
    ledger = Ledger.of(spark, source)
    cards = ledger.cards.selectExpr(
        "id AS card_id", "account_id", "withdrawal_limit AS card_limit"
    )
    conflicts = _explode_warnings(
        lookup_join(
            cards,
            _get_account_limits(ledger).withColumnRenamed(
                "withdrawal_limit", "account_limit"
            ),
            "account_id",
        ),
        above_account_limit=expr("card_limit > account_limit"),
        above_bank_limit=expr("card_limit > bank_limit"),
        account_not_active=~is_active(),
    )
    return conflicts.select(
        "card_id",
        "warning",
        "account_id",
        "status",
        "card_limit",
        "account_limit",
        "bank_limit",
    )


def pending_transfer_warnings(spark: SparkSession, source: Source) -> DataFrame:
    """Flag valid pending transfers for review, since posting does not check limits, account status or ownership.

    Returns one row per request and warning.
    """
    ledger = Ledger.of(spark, source)
    transfers = get_valid_requests(ledger)
    for side, columns in (("source", ["owner", "transfer_limit"]), ("dest", [])):
        join_key = f"{side}_account_id"
        accounts = ledger.accounts.select(
            col("id").alias(join_key), is_active().alias(f"{side}_is_active"), *columns
        )
        transfers = lookup_join(
            transfers, accounts, join_key, skew_from=ledger.transfer_requests
        )
    warnings = _explode_warnings(
        transfers,
        above_transfer_limit=expr("amount > transfer_limit"),
        source_not_active=~col("source_is_active"),
        destination_not_active=~col("dest_is_active"),
        not_started_by_owner=expr("initiator_user_id != owner"),
    )
    return warnings.select(
        "request_id", "warning", "source_account_id", "dest_account_id", "amount"
    )
