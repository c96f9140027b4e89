"""Mean, population standard deviation and z-score computed from exact sums.

The moments of a group of amounts are three integer columns: ``n`` (count), ``cents`` (sum) and
``squares`` (sum of squares). They merge across partitions and batches without rounding error, so equal
amounts have a standard deviation of exactly 0 and a z-score equal to a threshold never exceeds it.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    sqrt,
    try_divide,
    try_multiply,
    when,
)

# Z-scores within this tolerance of a threshold are compared using integer arithmetic instead of doubles.
_Z_SCORE_TOLERANCE = 1e-6


def to_cents(amount_col: str = "amount") -> Column:
    return (col(amount_col) * 100).cast("decimal(15,0)")


def with_mean_and_stddev(moments: DataFrame) -> DataFrame:
    """Add ``mean`` and ``stddev`` in currency units, plus the exact intermediate terms for the z-score.

    The mean in cents is ``centre + remainder / n``. ``scatter`` is the sum of squared deviations
    from ``centre``; computing it before casting to double avoids catastrophic cancellation.
    """
    return (
        moments.selectExpr(
            "*",
            "cents div nullif(n, 0) AS centre",
            "CAST(try_mod(cents, n) AS BIGINT) AS remainder",
        )
        .selectExpr("*", "squares - centre * (cents + remainder) AS scatter")
        .selectExpr(
            "*",
            "(centre + try_divide(remainder, n)) / 100 AS mean",
            "sqrt(try_divide(CAST(scatter AS DOUBLE), n) - pow(try_divide(remainder, n), 2)) / 100 AS stddev",
        )
    )


def z_score() -> Column:
    """Return the z-score of ``amount``, or null if the standard deviation is 0."""
    deviation = to_cents().cast("long") - col("centre") - try_divide("remainder", "n")
    return try_divide(deviation, col("stddev") * 100)


def z_score_may_exceed(threshold: float) -> Column:
    """Return a cheap floating-point prefilter on the raw moments, with false positives but no false negatives.

    This avoids exact arithmetic for most amounts, which are far from the threshold.
    """
    mean, mean_square = (
        try_divide(col(name).cast("double"), "n") for name in ("cents", "squares")
    )
    variance_lower_bound = greatest(mean_square * (1 - 1e-12) - mean * mean, lit(0.0))
    return col("amount").cast("double") * 100 + 1 > mean + sqrt(
        variance_lower_bound
    ) * float(threshold)


def z_score_exceeds(threshold: float) -> Column:
    """Check whether the exact z-score of ``amount`` is strictly greater than a positive threshold."""
    numerator, denominator = (Fraction(str(threshold)) ** 2).as_integer_ratio()
    n = col("n").cast("decimal(19,0)")
    remainder = col("remainder").cast("decimal(19,0)")
    deviation = to_cents() - col("centre")
    # Cross-multiplied form of z^2 > threshold^2, grouped so that no term overflows 38 digits of precision.
    leading_term = (
        deviation * (n * deviation - 2 * remainder) * denominator
        - col("scatter") * numerator
    )
    exact = coalesce(
        try_multiply(n, leading_term)
        > -remainder * remainder * (numerator + denominator),
        leading_term > 0,
    )
    margin = z_score() - float(threshold)
    return when(F.abs(margin) < _Z_SCORE_TOLERANCE, exact).otherwise(margin > 0)
