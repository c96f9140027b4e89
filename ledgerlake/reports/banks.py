"""Monthly metrics per bank. Amounts are in the bank's currency and are never converted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lag, lit

from ledgerlake.functions.dates import format_month_index
from ledgerlake.functions.transaction_types import has_known_type, has_type
from ledgerlake.model import TOTAL, VALUATION, WITHDRAWAL
from ledgerlake.operators.aggregates import (
    count,
    merge_summaries,
    summarise_with_dimension,
    total,
)
from ledgerlake.operators.frames import select_and_cast
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.views import (
    select_accounts,
    select_account_owners,
    get_first_details,
    totals_by_type,
    volume,
    with_month,
)


def _select_banks(ledger: Ledger) -> DataFrame:
    return ledger.banks.selectExpr("id AS bank_id", "currency", "country_id")


def volume_by_currency_country_bank(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly activity per bank, with subtotals per country and per currency.

    ``level`` identifies each row's rollup level. There is no grand total, since it would sum different
    currencies.
    """
    ledger = Ledger.of(spark, source)
    measures = {"txn_count": count(), **totals_by_type()}
    group_keys = ["month", "currency", "country_id", "bank_id"]
    per_user = summarise_with_dimension(
        with_month(ledger.transactions.filter(has_known_type())),
        lookup_join(
            select_account_owners(ledger, "bank_id"), _select_banks(ledger), "bank_id"
        ),
        "account_id",
        [*group_keys, "user_id"],
        measures,
    )
    # Count each customer only at their first bank within a subtotal, so that the distinct counts are additive.
    customer_window = Window.partitionBy("user_id", "month", "currency").orderBy(
        "country_id", "bank_id"
    )
    previous_country = lag("country_id").over(customer_window)
    first_row_flags = {
        "bank": lit(True),
        "country": ~previous_country.eqNullSafe(col("country_id")),
        "currency": previous_country.isNull(),
    }
    per_bank = merge_summaries(
        per_user.withColumns(
            {
                f"{level}_customers": is_first.cast("int")
                for level, is_first in first_row_flags.items()
            }
        ),
        group_keys,
        {**measures, **{f"{level}_customers": count() for level in first_row_flags}},
    )
    rollup_rows = per_bank.selectExpr(
        "month",
        "currency",
        *measures,
        """stack(3,
            'bank', country_id, bank_id, bank_customers,
            'country', country_id, NULL, country_customers,
            'currency', NULL, NULL, currency_customers
        ) AS (level, country_id, bank_id, active_customers)""",
    )
    report = merge_summaries(
        rollup_rows, ["level", *group_keys], {**measures, "active_customers": count()}
    )
    return select_and_cast(
        report.withColumn("month", format_month_index("month")),
        "level string, month string, currency string, country_id bigint, bank_id bigint, txn_count bigint, "
        f"withdrawal_total {TOTAL}, deposit_total {TOTAL}, transfer_total {TOTAL}, active_customers bigint",
    )


def withdrawal_rate_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum withdrawals per bank and month at their recorded rates and at the country's current rate.

    Withdrawals without a recorded rate are counted in ``unrated_count`` and excluded from both rate-based totals.
    """
    ledger = Ledger.of(spark, source)
    withdrawals = with_month(ledger.transactions.filter(has_type(WITHDRAWAL)))
    monthly_totals = summarise_with_dimension(
        withdrawals.join(
            get_first_details(ledger.details.filter("kind = 'withdrawal'"), "rate"),
            "id",
            "left",
        ),
        select_accounts(ledger, "bank_id"),
        "account_id",
        ["bank_id", "month"],
        {
            **volume(),
            "unrated_count": count(isnull("rate")),
            "rated_amount": total("amount", isnotnull("rate")),
            "at_recorded_rate": total(expr("amount * rate")),
        },
    )
    report = (
        monthly_totals.join(_select_banks(ledger), "bank_id")
        .join(
            ledger.countries.selectExpr("id AS country_id", "withdrawal_rate"),
            "country_id",
            "left",
        )
        .withColumns(
            {
                "month": format_month_index("month"),
                "at_recorded_rate": F.round("at_recorded_rate", 2),
                "at_current_rate": F.round(
                    col("rated_amount").cast(TOTAL) * col("withdrawal_rate"), 2
                ),
            }
        )
    )
    return select_and_cast(
        report,
        f"bank_id bigint, month string, currency string, txn_count bigint, total_amount {TOTAL}, "
        f"unrated_count bigint, at_recorded_rate {VALUATION}, at_current_rate {VALUATION}",
    )
