"""Fraud scoring with a model trained on analyst-labelled transactions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from ledgerlake.functions.dates import interval
from ledgerlake.model import (
    DEPOSIT,
    LARGE_AMOUNT_THRESHOLD,
    NEAR_LIMIT_RATIO,
    TRANSFER,
    WITHDRAWAL,
)
from ledgerlake.models.logistic import LogisticModel
from ledgerlake.operators.aggregates import count, summarise, total
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import Output, materialize
from ledgerlake.sources.store import TableStore
from ledgerlake.sources.views import select_accounts, latest_transaction_time

FRAUD_MODEL = "fraud_model"
RECENT_WINDOW = timedelta(days=180)

FEATURES = {
    "size": "size",
    "size_for_account": "size - usual_size",
    "is_withdrawal": f"type_id = {WITHDRAWAL}",
    "is_deposit": f"type_id = {DEPOSIT}",
    "withdrawal_size": f"IF(type_id = {WITHDRAWAL}, size, 0)",
    "deposit_size": f"IF(type_id = {DEPOSIT}, size, 0)",
    "share_of_limit": "IF(amount > 0 AND type_limit > 0, least(CAST(amount AS DOUBLE) / type_limit, 1), 0)",
    "just_below_large": f"amount BETWEEN {LARGE_AMOUNT_THRESHOLD * NEAR_LIMIT_RATIO} AND {LARGE_AMOUNT_THRESHOLD}",
    "in_tens": "amount % 10 = 0",
    "at_night": "hour(transaction_date) < 5",
    "late_evening": "hour(transaction_date) >= 21",
    "account_activity": "ln(account_count)",
    "busy_day": "ln(day_count / usual_day_count)",
}
_OUTPUT_COLUMNS = ("transaction_id", "account_id", "amount", "fraud_label")


def _with_features(ledger: Ledger, condition: Column) -> DataFrame:
    """Build transaction- and account-level features for rows matching ``condition``. No feature uses the label."""
    transactions = ledger.transactions.withColumnRenamed(
        "id", "transaction_id"
    ).selectExpr(
        "*", "CAST(transaction_date AS DATE) AS day", "log1p(abs(amount)) AS size"
    )
    daily_activity = summarise(
        transactions,
        ["account_id", "day"],
        {"day_count": count(), "day_size": total("size")},
    )
    account_window = Window.partitionBy("account_id")
    account_txn_count = F.sum("day_count").over(account_window)
    account_stats = daily_activity.withColumns(
        {
            "account_count": account_txn_count,
            "usual_size": F.round(
                F.sum("day_size").over(account_window) / account_txn_count, 6
            ),
            "usual_day_count": avg("day_count").over(account_window),
        }
    ).join(
        select_accounts(ledger, "withdrawal_limit", "transfer_limit"),
        "account_id",
        "left",
    )
    type_limit = f"CASE type_id WHEN {WITHDRAWAL} THEN withdrawal_limit WHEN {TRANSFER} THEN transfer_limit END"
    return (
        lookup_join(
            transactions.filter(condition), account_stats, ["account_id", "day"]
        )
        .withColumn("type_limit", expr(type_limit))
        .selectExpr(
            *_OUTPUT_COLUMNS,
            "transaction_date",
            *(f"CAST({sql} AS DOUBLE) AS {name}" for name, sql in FEATURES.items()),
        )
    )


def _is_recent(ledger: Ledger, lookback: timedelta) -> Column:
    return col("transaction_date") >= latest_transaction_time(ledger) - interval(
        lookback
    )


def fraud_risk_scores(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    recent: timedelta = RECENT_WINDOW,
) -> DataFrame:
    """Train on older labelled transactions, save the model, and return a fraud probability for each recent one.

    Unlabelled transactions are excluded from training. Labels in the recent period are returned but
    never used for training or scoring.
    """
    store = TableStore(spark, output)
    ledger = store.ledger(source)
    is_recent = _is_recent(ledger, recent)
    is_labelled = col("fraud_label").isin(0, 1)
    features_df = materialize(_with_features(ledger, is_recent | is_labelled))
    model = LogisticModel.fit(
        features_df.filter(~is_recent), list(FEATURES), "fraud_label"
    )
    with store.change() as change:
        change.replace(FRAUD_MODEL, model.to_table(spark))
    return features_df.filter(is_recent).select(
        *_OUTPUT_COLUMNS, model.probability().alias("risk_score")
    )


def score_with_saved_model(
    spark: SparkSession,
    source: Source,
    output: Output,
    *,
    recent: timedelta = RECENT_WINDOW,
) -> DataFrame:
    """Score recent transactions with the model that ``fraud_risk_scores`` saved at ``output``."""
    store = TableStore(spark, output)
    ledger = store.ledger(source)
    model = LogisticModel.from_table(store.read(FRAUD_MODEL))
    return _with_features(ledger, _is_recent(ledger, recent)).select(
        *_OUTPUT_COLUMNS, model.probability().alias("risk_score")
    )
