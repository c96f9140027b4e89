"""Multivariate anomaly scoring of monthly customer behaviour."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    weekday,
)

from ledgerlake.functions.dates import format_month_index
from ledgerlake.functions.transaction_types import has_type
from ledgerlake.model import TOTAL, TYPE_NAMES
from ledgerlake.operators.aggregates import (
    count,
    maximum,
    summarise_with_dimension,
    total,
)
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.views import join_accounts_to_owners, volume, with_month

# A customer's baseline is the mean of their other months, shrunk towards the global mean with this prior weight.
_PRIOR_MONTHS = 1

# Added to each feature's variance so that tiny deviations in near-constant features don't inflate the score.
_NOISE_FLOOR = 0.01


def _feature_expressions() -> dict:
    abs_amount = F.abs("amount").cast("double")
    hour = F.hour("transaction_date")
    features = {
        "largest_amount": maximum(abs_amount),
        "night_count": count(hour < 6),
        "evening_count": count(hour >= 20),
        "weekend_count": count(weekday("transaction_date") >= 5),
    }
    for type_id, name in TYPE_NAMES.items():
        features[f"{name.lower()}_count"] = count(has_type(type_id))
        features[f"{name.lower()}_volume"] = total(abs_amount, has_type(type_id))
    return features


def _compute_baseline_deviations(
    monthly: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Replace each feature with its deviation from the customer's leave-one-out baseline."""
    global_means = monthly.agg(
        *(coalesce(avg(feature), lit(0.0)) for feature in features)
    ).first()
    user_window = Window.partitionBy("user_id")
    total_weight = F.count("*").over(user_window) - 1 + _PRIOR_MONTHS
    return monthly.withColumns(
        {
            feature: col(feature)
            - (F.sum(feature).over(user_window) - col(feature) + _PRIOR_MONTHS * mean)
            / total_weight
            for feature, mean in zip(features, global_means)
        }
    )


def _estimate_covariance(deviations: DataFrame, features: Sequence[str]) -> np.ndarray:
    rows, columns = np.tril_indices(len(features))
    moments = deviations.selectExpr(
        *(
            f"coalesce(avg({features[i]} * {features[j]}), 0)"
            for i, j in zip(rows, columns)
        )
    )
    covariance = np.zeros((len(features), len(features)))
    covariance[rows, columns] = covariance[columns, rows] = moments.first()
    return covariance + _NOISE_FLOOR * np.eye(len(features))


def behaviour_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an anomaly score per customer and month from transaction counts, amounts, types and times of day.

    The score is the Mahalanobis distance from the customer's baseline, using the covariance of all
    such deviations. It is high for an outlier in one feature and for an unusual combination, such as
    a large volume without more transactions. A typical month scores about 3. ``top_trait`` is the
    feature with the largest absolute standardised deviation.
    """
    ledger = Ledger.of(spark, source)
    measures = _feature_expressions()
    features = list(measures)
    monthly = summarise_with_dimension(
        with_month(ledger.transactions),
        join_accounts_to_owners(ledger),
        "account_id",
        ["user_id", "month"],
        {**volume(), **measures},
    )
    monthly = materialize(
        monthly.withColumns({feature: log1p(feature) for feature in features})
    )
    deviations = materialize(_compute_baseline_deviations(monthly, features))

    covariance = _estimate_covariance(deviations, features)
    whitening_matrix = np.linalg.inv(np.linalg.cholesky(covariance))
    whitened_exprs = (
        " + ".join(
            f"{weight:.12e} * {feature}"
            for weight, feature in zip(row[: i + 1], features)
        )
        for i, row in enumerate(whitening_matrix)
    )
    max_deviation = greatest(
        *(
            struct(
                (F.abs(feature) / float(stddev)).alias("distance"),
                lit(feature).alias("trait"),
            )
            for feature, stddev in zip(features, np.sqrt(covariance.diagonal()))
        )
    )
    return deviations.select(
        "user_id",
        format_month_index("month").alias("month"),
        "txn_count",
        col("total_amount").cast(TOTAL),
        sqrt(F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))).alias(
            "anomaly_score"
        ),
        max_deviation["trait"].alias("top_trait"),
    )
