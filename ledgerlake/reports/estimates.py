"""Approximate reports using mergeable sketches, which shuffle one small summary per group and task instead of rows."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
)

from ledgerlake.functions.dates import format_month_index
from ledgerlake.functions.transaction_types import has_known_type
from ledgerlake.model import LARGE_AMOUNT_THRESHOLD
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.views import select_account_owners, with_month

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


def approx_active_customers(
    spark: SparkSession, source: Source, *, precision: int = 14
) -> DataFrame:
    """Estimate distinct active customers per bank, monthly and over a trailing 12-month window.

    Each month has a HyperLogLog sketch of 2^precision registers (standard error 0.8% by default).
    The 12-month estimate merges the monthly sketches, so transactions are scanned only once.
    """
    ledger = Ledger.of(spark, source)
    activity = with_month(ledger.transactions).select("id", "account_id", "month")
    monthly_sketches = (
        lookup_join(activity, select_account_owners(ledger, "bank_id"), "account_id")
        .groupBy("bank_id", "month")
        .agg(
            count("*").alias("txn_count"),
            hll_sketch_agg("user_id", precision).alias("customers"),
        )
    )
    trailing_year_window = (
        Window.partitionBy("bank_id").orderBy("month").rangeBetween(-11, 0)
    )
    return monthly_sketches.withColumn(
        "yearly_customers", hll_union_agg("customers").over(trailing_year_window)
    ).select(
        "bank_id",
        format_month_index("month").alias("month"),
        "txn_count",
        hll_sketch_estimate("customers").alias("active_customers"),
        hll_sketch_estimate("yearly_customers").alias("active_12_months"),
    )


def approx_amount_percentiles(
    spark: SparkSession,
    source: Source,
    *,
    large: Decimal = LARGE_AMOUNT_THRESHOLD,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate amount percentiles per transaction type and month, to calibrate the fraud thresholds.

    Each estimate is an observed amount with a relative rank error of at most ``1 / accuracy``.
    """
    transactions = with_month(
        Ledger.of(spark, source).transactions.filter(has_known_type())
    )
    monthly_stats = transactions.groupBy("type_id", "month").agg(
        count("*").alias("txn_count"),
        count_if(col("amount") > large).alias("large_txn_count"),
        percentile_approx("amount", list(QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    return monthly_stats.select(
        "type_id",
        format_month_index("month").alias("month"),
        "txn_count",
        "large_txn_count",
        *(get("quantiles", index).alias(name) for index, name in enumerate(QUANTILES)),
    )


def approx_frequent_payees(
    spark: SparkSession, source: Source, *, share: float = 0.002
) -> DataFrame:
    """Return the most frequent transfer recipients per month, with estimated transfer counts.

    Recipients with at least ``share`` of a month's transfers are always included, and those with less than
    ``share / 2`` are always excluded.
    """
    transfers = Ledger.of(spark, source).details.filter(
        "kind = 'transfer' AND user_destination_id IS NOT NULL"
    )
    # With m counters, a frequent-items sketch's error is at most 3.5 / m of the row count: below share / 5 here.
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(20 / share)
    monthly_payees = (
        with_month(transfers)
        .groupBy("month")
        .agg(
            count("*").alias("month_count"),
            expr(
                f"approx_top_k(user_destination_id, {top_k}, {max_items_tracked})"
            ).alias("payees"),
        )
    )
    return (
        monthly_payees.select(
            format_month_index("month").alias("month"), "month_count", inline("payees")
        )
        .filter(col("count") >= col("month_count") * (0.75 * share))
        .selectExpr(
            "month", "item AS recipient_id", "month_count", "count AS transfer_count"
        )
    )
