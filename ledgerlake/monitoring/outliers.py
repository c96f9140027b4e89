"""Withdrawal outlier detection using per-customer z-scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, when

from ledgerlake.functions.moments import (
    with_mean_and_stddev,
    z_score_exceeds,
    z_score_may_exceed,
    z_score,
)
from ledgerlake.functions.money import rounded_ratio
from ledgerlake.functions.transaction_types import has_type
from ledgerlake.model import MONEY, TIME, WITHDRAWAL
from ledgerlake.operators.aggregates import merge_summaries
from ledgerlake.operators.frames import select_and_cast
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.ordered import accumulate
from ledgerlake.sources.activity import account_activity
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.views import select_account_owners, amount_moments, customers

# Z-score thresholds for the abnormal and critical severity levels.
ABNORMAL_Z, CRITICAL_Z = 2, 3


def _get_withdrawals(ledger: Ledger) -> DataFrame:
    withdrawals = ledger.transactions.filter(has_type(WITHDRAWAL))
    return withdrawals.selectExpr(
        "id AS transaction_id", "account_id", "amount", "transaction_date"
    )


def _classify_severity(abnormal: float, critical: float) -> Column:
    return when(z_score_exceeds(critical), "critical").when(
        z_score_exceeds(abnormal), "abnormal"
    )


def find_outlier_candidates(ledger: Ledger, threshold: float) -> DataFrame:
    """Return withdrawals whose z-score may exceed the threshold or is undefined, with their owner's statistics.

    The statistics are aggregated and joined back, since a window would put a customer's full history in one task.
    Withdrawals are scanned twice: row counts from the first pass also identify skewed account keys for the second.
    """
    withdrawals = _get_withdrawals(ledger)
    account_moments = merge_summaries(
        account_activity(ledger).filter(has_type(WITHDRAWAL)),
        ["account_id"],
        amount_moments(),
    )
    account_moments = materialize(
        account_moments.join(select_account_owners(ledger), "account_id")
    )
    user_moments = merge_summaries(account_moments, ["user_id"], amount_moments())
    moments_lookup = lookup_join(
        account_moments.select("account_id", "user_id"), user_moments, "user_id"
    )
    enriched = lookup_join(
        withdrawals,
        moments_lookup,
        "account_id",
        key_counts=account_moments.selectExpr("account_id", "n AS rows"),
    )
    return materialize(
        with_mean_and_stddev(enriched.filter(z_score_may_exceed(threshold)))
    )


def withdrawal_outliers(
    spark: SparkSession,
    source: Source,
    *,
    abnormal: float = ABNORMAL_Z,
    critical: float = CRITICAL_Z,
) -> DataFrame:
    """Flag withdrawals far above the mean of all their owner's withdrawals, sorted by descending z-score.

    Uses the population standard deviation. When it is 0, as with a single withdrawal, the z-score
    is undefined and all of that customer's withdrawals are reported as 'undetermined'.
    """
    ledger = Ledger.of(spark, source)
    alerts = (
        lookup_join(
            find_outlier_candidates(ledger, abnormal),
            customers(ledger, "name"),
            "user_id",
        )
        .withColumn(
            "alert",
            when(col("scatter") == 0, "undetermined").otherwise(
                _classify_severity(abnormal, critical)
            ),
        )
        .filter("alert IS NOT NULL")
        .withColumn("user_mean", rounded_ratio(col("cents"), col("n") * 100))
        .withColumns(
            {"user_stddev": F.round("stddev", 2), "z_score": F.round(z_score(), 2)}
        )
    )
    return select_and_cast(
        alerts,
        f"transaction_id bigint, user_id bigint, name string, amount {MONEY}, transaction_date {TIME}, "
        f"user_mean {MONEY}, user_stddev double, z_score double, alert string",
    ).orderBy(desc_nulls_last("z_score"), "transaction_id")


def withdrawal_outliers_to_date(
    spark: SparkSession,
    source: Source,
    *,
    abnormal: float = ABNORMAL_Z,
    critical: float = CRITICAL_Z,
    min_history: int = 5,
) -> DataFrame:
    """Flag point-in-time outliers by scoring each withdrawal against only its owner's earlier withdrawals."""
    ledger = Ledger.of(spark, source)
    withdrawals = lookup_join(
        _get_withdrawals(ledger),
        select_account_owners(ledger),
        "account_id",
        reread=True,
    ).drop("account_id")
    prior_moments = accumulate(
        withdrawals,
        ["user_id"],
        ["transaction_date", "transaction_id"],
        amount_moments(),
        inclusive=False,
    )
    candidates = materialize(
        with_mean_and_stddev(
            prior_moments.filter(
                (col("n") >= min_history) & z_score_may_exceed(abnormal)
            )
        )
    )
    scored = candidates.withColumns(
        {"z_score": z_score(), "alert": _classify_severity(abnormal, critical)}
    )
    return scored.filter("alert IS NOT NULL").selectExpr(
        "transaction_id",
        "user_id",
        "amount",
        "transaction_date",
        "n AS prior_count",
        "mean AS prior_mean",
        "stddev AS prior_stddev",
        "z_score",
        "alert",
    )
