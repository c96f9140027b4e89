"""Reconciliation jobs for tables that store overlapping data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, min_by, struct, when

from ledgerlake.functions.money import exceeds_overdraft_limit, coalesce_zero
from ledgerlake.functions.transaction_types import (
    audit_type_id,
    has_known_type,
    type_name,
)
from ledgerlake.model import TIME, TOTAL
from ledgerlake.operators.aggregates import (
    count,
    maximum,
    merge_summaries,
    minimum,
    summarise,
    summarise_with_dimension,
    total,
)
from ledgerlake.operators.frames import select_and_cast, union_by_name
from ledgerlake.operators.joins import lookup_join, orphan_flag_name, with_orphan_flags
from ledgerlake.operators.ordered import accumulate, windowed
from ledgerlake.operators.skew import (
    hash_is_in,
    find_hot_keys,
    estimate_sort_partitions,
)
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.views import select_accounts, volume

# Audit rows have no transaction id, so operations are matched on these columns.
OPERATION_COLUMNS = ("type_id", "amount", "transaction_date")

# The same columns ordered as a sort or join key. Spark sorts fastest with a high-cardinality leading column.
OPERATION_KEY = ("transaction_date", "amount", "type_id")

_MATCH_ID_COLUMNS = ("transaction_id", "owner_id", "audit_id", "initiator_id")


def get_audited_operations(audit_logs: DataFrame) -> DataFrame:
    """Return the audit rows for withdrawals, deposits and transfers, with ``type_id`` added."""
    return audit_logs.withColumn("type_id", audit_type_id().cast("long")).filter(
        "type_id IS NOT NULL"
    )


def reconcile_transaction_details(spark: SparkSession, source: Source) -> DataFrame:
    """Join each transaction to its detail row and flag missing, multiple or mismatched details.

    Returns one row per transaction. ``status`` is the first failed check, or 'ok'. The rate, reference and
    recipient come from the detail row with the lowest id.
    """
    ledger = Ledger.of(spark, source)
    compare_cols = ("kind", "amount", "transaction_date")
    output_cols = ("rate", "reference", "user_destination_id")
    details = ledger.details.groupBy("transaction_id").agg(
        F.count("*").alias("detail_count"),
        min_by(struct(*compare_cols, *output_cols), "id").alias("detail"),
    )
    status = (
        when(isnull("detail_count"), "missing")
        .when(col("detail_count") > 1, "multiple")
        .when(~col("detail.kind").eqNullSafe(type_name(str.lower)), "wrong_type")
        .when(col("detail.amount") != col("amount"), "amount_differs")
        .when(col("detail.transaction_date") != col("transaction_date"), "date_differs")
        .otherwise("ok")
    )
    transactions = ledger.transactions.withColumnRenamed("id", "transaction_id")
    return transactions.join(details, "transaction_id", "left").select(
        "transaction_id",
        *OPERATION_COLUMNS,
        coalesce_zero("detail_count"),
        status.alias("status"),
        *(f"detail.{name}" for name in output_cols),
    )


def card_current_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the rate at each card's last use with its country's current withdrawal rate.

    All cards are returned. The current rate and rate change are null if the country is unknown.
    """
    ledger = Ledger.of(spark, source)
    cards = ledger.cards.selectExpr(
        "id AS card_id",
        "account_id",
        "country_id",
        "transaction_date",
        "transaction_country_rate AS historical_rate",
    )
    rates = ledger.countries.selectExpr(
        "id AS country_id", "name AS country_name", "withdrawal_rate AS current_rate"
    )
    return lookup_join(cards, rates, "country_id", "left").selectExpr(
        *cards.columns,
        "country_name",
        "current_rate",
        "current_rate - historical_rate AS rate_change",
    )


def _pair_unmatched_in_id_order(
    df: DataFrame, keys: Sequence[str], running_agg: Callable[..., DataFrame]
) -> DataFrame:
    """Pair the nth unmatched transaction with the nth unmatched audit row per key. Other rows are unchanged."""
    unmatched_counts = {
        "transactions": count(isnull("audit_id")),
        "audits": count(isnull("transaction_id")),
    }
    ranked = running_agg(df, keys, ["transaction_id", "audit_id"], unmatched_counts)
    rank = expr(
        "CASE WHEN audit_id IS NULL THEN transactions WHEN transaction_id IS NULL THEN audits END"
    )
    matched_txn_id = expr("IF(audit_id IS NULL, NULL, transaction_id)")
    pairs = summarise(
        ranked,
        [*keys, rank, matched_txn_id],
        {name: maximum(name) for name in _MATCH_ID_COLUMNS},
    )
    return pairs.select(*_MATCH_ID_COLUMNS, *OPERATION_COLUMNS)


def reconcile_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Match transactions to audit rows one-to-one and identify the initiator of each operation.

    The first pass matches rows logged by the account owner ('by_owner'), and the second matches the rest
    regardless of user ('by_other'). Unmatched rows are marked 'unaudited' or 'no_transaction'.

    Both passes share one shuffle on the operation key, with a partition count that scales with the input.
    Only hot keys too large for a single task are split out and ranked across multiple partitions.
    """
    ledger = Ledger.of(spark, source)
    posted = ledger.transactions.filter(has_known_type()).selectExpr(
        "id AS transaction_id", "account_id", *OPERATION_COLUMNS
    )
    transactions = lookup_join(
        posted,
        select_accounts(ledger, col("owner").alias("owner_id")),
        "account_id",
        "left",
    )
    audits = get_audited_operations(ledger.audit_logs).selectExpr(
        "id AS audit_id", "user_id AS initiator_id", *OPERATION_COLUMNS
    )
    combined = union_by_name([transactions.drop("account_id"), audits])
    combined = combined.withColumn("user_id", coalesce("owner_id", "initiator_id"))
    owner_match_key = [*OPERATION_KEY, "user_id"]

    hot_keys = find_hot_keys(union_by_name([posted, audits]), OPERATION_KEY)
    num_partitions = estimate_sort_partitions(
        union_by_name([ledger.transactions, ledger.audit_logs])
    )
    non_skewed = combined.filter(~hash_is_in(OPERATION_KEY, hot_keys)).repartition(
        num_partitions, *OPERATION_KEY
    )
    matched = [
        _pair_unmatched_in_id_order(
            _pair_unmatched_in_id_order(non_skewed, owner_match_key, windowed),
            OPERATION_KEY,
            windowed,
        )
    ]
    if hot_keys:
        skewed = materialize(combined.filter(hash_is_in(OPERATION_KEY, hot_keys)))
        owner_matched = materialize(
            _pair_unmatched_in_id_order(skewed, owner_match_key, accumulate)
        )
        matched.append(
            _pair_unmatched_in_id_order(owner_matched, OPERATION_KEY, accumulate)
        )
    status = (
        when(isnull("audit_id"), "unaudited")
        .when(isnull("transaction_id"), "no_transaction")
        .when(col("owner_id") == col("initiator_id"), "by_owner")
        .otherwise("by_other")
    )
    return union_by_name(matched).withColumn("status", status)


def bank_integrity_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Count the accounts and transactions per bank that violate an ownership, balance, detail or audit rule.

    Use it to prioritize data cleanup. Unlike in ``reconcile_audit``, a single audit row from any user
    covers all transactions with the same type, amount and timestamp.
    """
    ledger = Ledger.of(spark, source)
    accounts = select_accounts(
        ledger, "bank_id", "owner", "balance", "overdrawn_limit", "stock_value"
    )
    book_values = summarise(
        ledger.holdings, ["account_id"], {"book_value": total("total_stock_value")}
    )
    account_violations = summarise(
        with_orphan_flags(accounts, {"owner": ledger.users}).join(
            book_values, "account_id", "left"
        ),
        ["bank_id"],
        {
            "account_count": count(),
            "ownerless_accounts": count(col(orphan_flag_name("owner"))),
            "overdrawn_accounts": count(exceeds_overdraft_limit(col("balance"))),
            "misvalued_accounts": count(
                col("stock_value") != coalesce_zero("book_value")
            ),
        },
    )

    transactions = ledger.transactions.select("id", "account_id", *OPERATION_COLUMNS)
    audit_keys = (
        get_audited_operations(ledger.audit_logs)
        .select(*OPERATION_COLUMNS)
        .distinct()
        .withColumn("audited", lit(True))
    )
    detail_keys = (
        ledger.details.selectExpr("transaction_id AS id")
        .distinct()
        .withColumn("detailed", lit(True))
    )
    measures = {
        "txn_count": count(),
        "undetailed_txns": count(isnull("detailed")),
        "unaudited_txns": count(isnull("audited")),
    }
    flagged = lookup_join(transactions, audit_keys, OPERATION_KEY, "left").join(
        detail_keys, "id", "left"
    )
    txn_violations = summarise_with_dimension(
        flagged, select_accounts(ledger, "bank_id"), "account_id", ["bank_id"], measures
    )
    return account_violations.join(txn_violations, "bank_id", "left").withColumns(
        {name: coalesce_zero(name) for name in measures}
    )


def third_party_initiators(spark: SparkSession, source: Source) -> DataFrame:
    """Report transaction volume and distinct account owners per third-party initiator, such as an adviser.

    Includes the operations that ``reconcile_audit`` matches to an audit row logged by someone other than
    the account owner.
    """
    third_party_ops = reconcile_audit(spark, source).filter(
        "status = 'by_other' AND owner_id IS NOT NULL"
    )
    measures = {
        **volume(),
        "first_at": minimum("transaction_date"),
        "last_at": maximum("transaction_date"),
    }
    per_owner = summarise(
        third_party_ops, ["initiator_id", "owner_id"], measures
    ).withColumn("owner_count", lit(1))
    return select_and_cast(
        merge_summaries(
            per_owner, ["initiator_id"], {**measures, "owner_count": count()}
        ),
        f"initiator_id bigint, owner_count bigint, txn_count bigint, total_amount {TOTAL}, first_at {TIME}, "
        f"last_at {TIME}",
    )
