"""Detection of large changes in a customer's monthly transaction activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, when

from ledgerlake.functions.money import percent_change, percent_change_exceeds
from ledgerlake.functions.transaction_types import has_known_type, type_name
from ledgerlake.model import TOTAL
from ledgerlake.operators.aggregates import summarise_with_dimension
from ledgerlake.operators.frames import select_and_cast
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.views import (
    select_account_owners,
    customers,
    volume,
    with_month,
)

# Percent change thresholds, as (warning, critical) pairs.
COUNT_CHANGE_THRESHOLDS_PCT = (100, 200)
VOLUME_CHANGE_THRESHOLDS_PCT = (150, 300)


def with_shift_alerts(
    monthly_volumes: DataFrame,
    count_pct: tuple[int, int] = COUNT_CHANGE_THRESHOLDS_PCT,
    volume_pct: tuple[int, int] = VOLUME_CHANGE_THRESHOLDS_PCT,
) -> DataFrame:
    """Add ``prev_count``, ``prev_total`` and ``alert`` to volumes aggregated by user, type and month.

    The previous month is the most recent earlier month with data. ``prev_total`` is null for a non-positive
    total, which is not a valid baseline for a percent change. Each window partition has one row per month.
    """
    window = Window.partitionBy("user_id", "type_id").orderBy("month")
    prev_total = lag("total_amount").over(window)
    with_previous = monthly_volumes.repartition("user_id").withColumns(
        {
            "prev_count": lag("txn_count").over(window),
            "prev_total": when(prev_total > 0, prev_total),
        }
    )
    count_warning, count_critical = (
        percent_change_exceeds("txn_count", "prev_count", pct) for pct in count_pct
    )
    volume_warning, volume_critical = (
        percent_change_exceeds("total_amount", "prev_total", pct) for pct in volume_pct
    )
    return with_previous.withColumn(
        "alert",
        when(count_critical, "critical_count")
        .when(volume_critical, "critical_volume")
        .when(count_warning, "warning_count")
        .when(volume_warning, "warning_volume"),
    )


def monthly_behaviour_shifts(
    spark: SparkSession,
    source: Source,
    *,
    count_pct: tuple[int, int] = COUNT_CHANGE_THRESHOLDS_PCT,
    volume_pct: tuple[int, int] = VOLUME_CHANGE_THRESHOLDS_PCT,
) -> DataFrame:
    """Flag large changes in a customer's monthly count or volume per transaction type, largest volume change first.

    Each month is compared with the customer's most recent earlier month with transactions of that type.
    Changes are rounded to 2 decimal places before comparison with the thresholds, which are
    (warning, critical) percentage pairs.
    """
    ledger = Ledger.of(spark, source)
    transactions = with_month(ledger.transactions.filter(has_known_type()))
    monthly_volumes = summarise_with_dimension(
        transactions,
        select_account_owners(ledger),
        "account_id",
        ["user_id", "type_id", "month"],
        volume(),
    )
    alerts = (
        with_shift_alerts(monthly_volumes, count_pct, volume_pct)
        .filter("alert IS NOT NULL")
        .join(customers(ledger, "name"), "user_id")
        .withColumns(
            {
                "year": expr("month div 12"),
                "month": expr("month % 12 + 1"),
                "txn_type": type_name(),
                "count_change_pct": percent_change(col("txn_count"), col("prev_count")),
                "volume_change_pct": percent_change(
                    col("total_amount"), col("prev_total")
                ),
            }
        )
    )
    report = select_and_cast(
        alerts,
        f"user_id bigint, name string, year int, month int, txn_type string, txn_count bigint, total_amount {TOTAL}, "
        f"count_change_pct {TOTAL}, volume_change_pct {TOTAL}, alert string",
    )
    # A global sort scans its input twice, first for sampling. Materialize the alerts to avoid recomputing them.
    abs_change_desc = F.abs("volume_change_pct").desc_nulls_last()
    return materialize(report).orderBy(
        abs_change_desc, "user_id", "year", "month", "txn_type"
    )
