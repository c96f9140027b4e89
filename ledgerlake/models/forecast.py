"""Deposit forecasts based on a linear trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from ledgerlake.functions.dates import format_month_index
from ledgerlake.functions.transaction_types import has_type
from ledgerlake.model import DEPOSIT, TOTAL
from ledgerlake.operators.aggregates import summarise, summarise_with_dimension, total
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.views import select_accounts, with_month


def deposit_forecast(
    spark: SparkSession, source: Source, *, months_ahead: int = 3
) -> DataFrame:
    """Fit a least-squares trend to each bank's monthly deposit totals and forecast ``months_ahead`` months.

    A bank's series runs from its first month with a deposit to the latest such month across all banks.
    Missing months count as 0 and don't affect the sums, so no gap filling is needed.
    """
    ledger = Ledger.of(spark, source)
    deposits = with_month(ledger.transactions.filter(has_type(DEPOSIT)))
    monthly = materialize(
        summarise_with_dimension(
            deposits,
            select_accounts(ledger, "bank_id"),
            "account_id",
            ["bank_id", "month"],
            {"amount": total("amount")},
        )
    )
    series = monthly.withColumns(
        {
            "first": F.min("month").over(Window.partitionBy("bank_id")),
            "last": monthly.agg(F.max("month")).scalar(),
        }
    )
    # Centre the month index, in half-month units, to keep the sums exact and avoid catastrophic cancellation.
    offset = expr("2 * month - first - last")
    sums = summarise(
        series,
        ["bank_id", "last", expr("last - first + 1 AS history_months")],
        {
            "amount": total("amount"),
            "moment": total(offset * col("amount").cast(TOTAL)),
        },
    )
    n = col("history_months").cast("double")
    step = col("ahead")
    slope = when(n > 1, col("moment").cast("double") * 6 / (n * (n * n - 1))).otherwise(
        0.0
    )
    return sums.withColumn(
        "ahead", explode(sequence(lit(1), lit(months_ahead)))
    ).select(
        "bank_id",
        format_month_index(col("last") + step).alias("month"),
        "history_months",
        (col("amount").cast("double") / n + slope * ((n - 1) / 2 + step)).alias(
            "forecast_amount"
        ),
    )
