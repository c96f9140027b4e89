"""Per-customer fraud cases that combine the rule, outlier and behaviour shift detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from ledgerlake.functions.moments import z_score_exceeds
from ledgerlake.functions.money import coalesce_zero
from ledgerlake.functions.transaction_types import has_known_type
from ledgerlake.monitoring.outliers import ABNORMAL_Z, find_outlier_candidates
from ledgerlake.monitoring.rules import alert_reason
from ledgerlake.monitoring.shifts import with_shift_alerts
from ledgerlake.operators.aggregates import count, summarise, total
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.views import (
    select_account_owners,
    customers,
    volume,
    with_month,
)

_HIT_COLUMNS = ("rule_hits", "outlier_hits", "shift_hits")


def fraud_case_list(spark: SparkSession, source: Source) -> DataFrame:
    """Count each customer's hits from the rule-based, withdrawal z-score and monthly shift detectors.

    ``detectors`` is the number of detectors that flagged the customer and can be used to prioritise cases.
    """
    ledger = Ledger.of(spark, source)
    transactions = lookup_join(
        with_month(ledger.transactions.filter(has_known_type())).select(
            "id", "account_id", "type_id", "month", "amount"
        ),
        select_account_owners(ledger, "withdrawal_limit", "transfer_limit"),
        "account_id",
    )
    # Rule hits are counted in the same pass that aggregates the monthly volumes.
    monthly_volumes = summarise(
        transactions,
        ["user_id", "type_id", "month"],
        {**volume(), "rule_hits": count(alert_reason().isNotNull())},
    )
    user_hits = summarise(
        with_shift_alerts(monthly_volumes),
        ["user_id"],
        {"rule_hits": total("rule_hits"), "shift_hits": count(isnotnull("alert"))},
    )
    outliers = find_outlier_candidates(ledger, ABNORMAL_Z).filter(
        z_score_exceeds(ABNORMAL_Z)
    )
    return (
        user_hits.join(
            summarise(outliers, ["user_id"], {"outlier_hits": count()}),
            "user_id",
            "left",
        )
        .withColumn("outlier_hits", coalesce_zero("outlier_hits"))
        .withColumn(
            "detectors", sum((col(column) > 0).cast("int") for column in _HIT_COLUMNS)
        )
        .filter("detectors > 0")
        .join(customers(ledger, "name"), "user_id")
        .select("user_id", "name", *_HIT_COLUMNS, "detectors")
    )
