"""Ledger-wide trend and KPI reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lag, lit, when

from ledgerlake.functions.dates import format_month_index
from ledgerlake.functions.money import mean_amount, percent_change
from ledgerlake.functions.transaction_types import has_type
from ledgerlake.model import DEPOSIT, LARGE_AMOUNT_THRESHOLD, MONEY, TOTAL
from ledgerlake.operators.aggregates import (
    Measures,
    with_row_measures,
    count,
    merge_summaries,
    summarise,
    summarise_with_dimension,
)
from ledgerlake.operators.frames import select_and_cast, union_by_name
from ledgerlake.sources.activity import account_activity
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.views import (
    select_account_owners,
    totals_by_type,
    volume,
    volume_and_range,
    with_month,
)

_MONEY_INDICATORS = (
    "total_amount",
    "avg_amount",
    "deposit_total",
    "withdrawal_total",
    "transfer_total",
)


def aggregate_across_customers(
    customer_stats: DataFrame, *group_keys: str
) -> DataFrame:
    """Merge per-customer volume and min/max aggregates, adding an exact ``active_customers`` count."""
    measures = {**volume_and_range(), "active_customers": count()}
    return merge_summaries(
        customer_stats.withColumn("active_customers", lit(1)), group_keys, measures
    )


def monthly_deposit_trend(
    spark: SparkSession, source: Source, *, type_id: int = DEPOSIT
) -> DataFrame:
    """Return monthly deposit statistics, active customers and percentage change in volume, newest first.

    Each month is compared with the most recent earlier month that has deposits; empty months are not filled in.
    """
    ledger = Ledger.of(spark, source)
    deposits = with_month(ledger.transactions.filter(has_type(type_id)))
    customer_stats = summarise_with_dimension(
        deposits,
        select_account_owners(ledger),
        "account_id",
        ["month", "user_id"],
        volume_and_range(),
    )
    trend = (
        aggregate_across_customers(customer_stats, "month")
        .withColumn("prev_total", lag("total_amount").over(Window.orderBy("month")))
        .orderBy(desc("month"))
        .withColumns(
            {
                "month": format_month_index("month"),
                "avg_amount": mean_amount("total_amount", "txn_count"),
                "change_pct": percent_change(col("total_amount"), col("prev_total")),
            }
        )
    )
    return select_and_cast(
        trend,
        f"month string, txn_count bigint, total_amount {TOTAL}, avg_amount {MONEY}, min_amount {MONEY}, "
        f"max_amount {MONEY}, active_customers bigint, prev_total {TOTAL}, change_pct {TOTAL}",
    )


def kpi_measures(large: Decimal) -> Measures:
    """Return the sum and count measures for the dashboard's transaction KPIs."""
    return {
        **volume(),
        **totals_by_type(),
        "large_txn_count": count(col("amount") > large),
    }


def kpi_dashboard(
    spark: SparkSession, source: Source, *, large: Decimal = LARGE_AMOUNT_THRESHOLD
) -> DataFrame:
    """Return nine global KPIs as (indicator, value) string pairs. Amounts are null if there are no transactions."""
    ledger = Ledger.of(spark, source)
    partial_aggregates = account_activity(ledger, large).withColumn(
        "amount", col("total_amount")
    )
    transaction_kpis = (
        merge_summaries(
            with_row_measures(partial_aggregates, totals_by_type()),
            [],
            kpi_measures(large),
        )
        .withColumn("avg_amount", mean_amount("total_amount", "txn_count"))
        .withColumns(
            {name: when(col("txn_count") > 0, col(name)) for name in _MONEY_INDICATORS}
        )
    )
    kpi_dfs = (
        ledger.users.selectExpr("count(*) AS user_count"),
        ledger.accounts.selectExpr("count(*) AS account_count"),
        transaction_kpis.select("txn_count", *_MONEY_INDICATORS, "large_txn_count"),
    )
    return union_by_name(
        df.select(*(col(name).cast("string") for name in df.columns)).unpivot(
            [], None, "indicator", "value"
        )
        for df in kpi_dfs
    )
