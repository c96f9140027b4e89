"""Customer segmentation with k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    log1p,
    stddev_pop,
)

from ledgerlake.functions.transaction_types import has_known_type, has_type
from ledgerlake.model import TOTAL, TYPE_NAMES
from ledgerlake.operators.aggregates import count, summarise_with_dimension, total
from ledgerlake.operators.frames import select_and_cast
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.views import join_accounts_to_owners

# An initialisation occasionally leaves a cluster empty; retrying with another seed fixes it.
_NUM_INITIALISATIONS = 10

_USAGE_SCHEMA = ", ".join(
    f"{name.lower()}_count bigint, {name.lower()}_volume {TOTAL}"
    for name in TYPE_NAMES.values()
)


def _aggregate_usage(ledger: Ledger) -> DataFrame:
    """Return each active customer's transaction count and absolute volume by type."""
    measures = {}
    for type_id, name in TYPE_NAMES.items():
        measures[f"{name.lower()}_count"] = count(has_type(type_id))
        measures[f"{name.lower()}_volume"] = total(F.abs("amount"), has_type(type_id))
    transactions = ledger.transactions.filter(has_known_type())
    per_user = summarise_with_dimension(
        transactions,
        join_accounts_to_owners(ledger),
        "account_id",
        ["user_id"],
        measures,
    )
    return select_and_cast(per_user, f"user_id bigint, {_USAGE_SCHEMA}")


def _standardise_features(usage: DataFrame) -> Column:
    """Return an array of log-transformed usage features, each scaled to zero mean and unit variance."""
    log_features = [log1p(column) for column in usage.columns if column != "user_id"]
    stats = usage.agg(
        *(array(avg(value), stddev_pop(value)) for value in log_features)
    ).first()
    return array(
        *(
            (value - mean) / stddev if stddev else lit(0.0)
            for value, (mean, stddev) in zip(log_features, stats)
        )
    )


def customer_segments(
    spark: SparkSession, source: Source, *, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers by the count and volume of their withdrawals, deposits and transfers.

    Segments are numbered from least to most active. None is empty if there are enough distinct feature vectors.
    """
    usage = materialize(_aggregate_usage(Ledger.of(spark, source)))
    features_df = usage.withColumn("point", _standardise_features(usage))
    # Deduplicate identical feature vectors into one weighted point so they can't supply several initial centroids.
    points = materialize(features_df.groupBy("point").count()).withColumn(
        "features", array_to_vector("point")
    )
    num_clusters = points.limit(segments).count()
    if num_clusters < 2:
        return usage.withColumn("segment", lit(0))

    for init_seed in range(seed, seed + _NUM_INITIALISATIONS):
        model = KMeans(
            k=num_clusters, weightCol="count", tol=0.01, maxIter=100, seed=init_seed
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    activity = [centroid.sum() for centroid in model.clusterCenters()]
    clusters_by_activity = sorted(range(len(activity)), key=activity.__getitem__)
    segment = array_position(lit(clusters_by_activity), col("prediction")) - 1
    predictions = model.transform(
        features_df.withColumn("features", array_to_vector("point"))
    )
    return predictions.select(*usage.columns, segment.cast("int").alias("segment"))
