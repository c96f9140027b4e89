"""Exact decimal arithmetic. Results are rounded once, half away from zero."""

from __future__ import annotations

from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_mod, when

from ledgerlake.model import DEPOSIT, MONEY, TOTAL


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts or counts, rounding to 2 decimal places. Return null if the denominator is 0.

    Spark's decimal division and ``avg`` round to 6 places first, which turns 0.0049996 into 0.005
    and then into 0.01. Truncating the quotient to 3 places avoids this double rounding.
    """
    divisor = denominator.cast(TOTAL)
    scaled = numerator.cast("decimal(29,2)") * 1000
    thousandths = ((scaled - try_mod(scaled, divisor)) / divisor).cast("decimal(27,0)")
    return F.round(thousandths / 1000, 2).cast(TOTAL)


def mean_amount(sum_col: str, count_col: str) -> Column:
    """Compute the mean amount from pre-aggregated sum and count columns."""
    return rounded_ratio(col(sum_col), col(count_col)).cast(MONEY)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change from ``previous`` to ``current``, or null if ``previous`` is null or 0."""
    return rounded_ratio((current.cast(TOTAL) - previous.cast(TOTAL)) * 100, previous)


def percent_change_exceeds(
    current_col: str, previous_col: str, percent: Decimal | int
) -> Column:
    """Check whether the absolute rounded percent change exceeds ``percent``. The previous value must be positive.

    A change rounds above the threshold once it exceeds it by at least 0.005, so no division is needed.
    """
    threshold = Decimal(str(percent)).quantize(Decimal("0.01"), ROUND_FLOOR)
    previous = col(previous_col).cast(TOTAL)
    return F.abs(col(current_col).cast(TOTAL) - previous) >= previous * (
        (threshold + Decimal("0.005")) / 100
    )


def coalesce_zero(column: str) -> Column:
    """Replace nulls with 0, preserving the column name."""
    return coalesce(column, lit(0)).alias(column)


def wealth() -> Column:
    """Return the sum of an account's stored cash balance and stored stock value."""
    return col("balance") + col("stock_value")


def exceeds_overdraft_limit(balance: Column) -> Column:
    """Check whether a balance is overdrawn by strictly more than the account's overdraft limit."""
    return balance < -col("overdrawn_limit")


def signed_amount() -> Column:
    """Return the transaction's balance change: ``amount`` for deposits, negated for withdrawals and transfers."""
    return when(col("type_id") == DEPOSIT, col("amount")).otherwise(-col("amount"))
