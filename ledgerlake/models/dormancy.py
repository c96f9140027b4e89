"""Account dormancy prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, explode, lit, when

from ledgerlake.models.logistic import LogisticModel
from ledgerlake.operators.aggregates import count, maximum, minimum, summarise, total
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.views import select_accounts, latest_transaction_time

# ``pace`` is the fraction of days on which the account was active.
# Adding 30 days to the denominator avoids overestimating it for new accounts.
FEATURES = {
    "idle_share": "idle_days / horizon",
    "idle_log": "ln(idle_days)",
    "recent_log": "ln(recent_count)",
    "latest_third_log": "log1p(latest_third_count)",
    "pace_log": "ln(pace)",
    "chance_of_lull": "exp(-horizon * pace)",
    "uses_missed": "least(idle_days * used_days / (span_days - idle_days + 30), 10)",
}


def _build_snapshots(ledger: Ledger, horizon_days: int) -> DataFrame:
    """Build features and labels for recently active accounts as of the cutoff (``back`` = 0) and one horizon earlier.

    To avoid leakage, the earlier snapshot and its label use only transactions before the cutoff.
    """
    seconds_to_end = (
        (latest_transaction_time(ledger) - col("transaction_date"))
        .cast("decimal(18,6)")
        .cast("double")
    )
    daily_activity = summarise(
        ledger.transactions,
        [
            "account_id",
            (ceil(seconds_to_end / 86_400) - horizon_days).alias("before_cutoff"),
        ],
        {"n": count(), "last_at": maximum("transaction_date")},
    )
    snapshot_activity = daily_activity.repartition("account_id").withColumn(
        "back", explode(lit([0, horizon_days]))
    )
    age_days = col("before_cutoff") - col("back")
    snapshots = summarise(
        snapshot_activity.filter("back = 0 OR before_cutoff > 0"),
        ["account_id", "back"],
        {
            "recent_count": total("n", age_days.between(1, horizon_days)),
            "latest_third_count": total("n", age_days.between(1, horizon_days // 3)),
            "last_txn_at": maximum(when(age_days > 0, col("last_at"))),
            "idle_days": minimum(when(age_days > 0, age_days)),
            "span_days": maximum(age_days),
            "used_days": count(age_days > 0),
            "went_silent": minimum(age_days > 0),
        },
    )
    return (
        snapshots.filter("recent_count > 0")
        .join(select_accounts(ledger), "account_id")
        .selectExpr(
            "*", f"{horizon_days} AS horizon", "used_days / (span_days + 30) AS pace"
        )
        .selectExpr(
            "*", *(f"CAST({sql} AS DOUBLE) AS {name}" for name, sql in FEATURES.items())
        )
    )


def dormancy_risk(
    spark: SparkSession, source: Source, *, horizon_days: int = 90
) -> DataFrame:
    """Predict which recently active accounts have no transactions in the ledger's last ``horizon_days`` days.

    Returns each risk score with the observed outcome. The model is trained on snapshots from one
    horizon earlier, whose labels were already known at the cutoff.
    """
    snapshots = materialize(_build_snapshots(Ledger.of(spark, source), horizon_days))
    model = LogisticModel.fit(
        snapshots.filter("back > 0"), list(FEATURES), "went_silent"
    )
    return snapshots.filter("back = 0").select(
        "account_id",
        "recent_count",
        "last_txn_at",
        "went_silent",
        model.probability().alias("risk_score"),
    )
