"""Logistic regression, trained with MLlib and applied as a plain column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, lit

_INTERCEPT = "(intercept)"

# Round weights to keep scores reproducible: task completion order affects their least significant digits.
_DIGITS = 5


@dataclass(frozen=True)
class LogisticModel:
    """An intercept and one weight per feature column, persisted as a human-readable table for auditing."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        reg_param: float = 0.001,
    ) -> LogisticModel:
        """Fit a model to a 0/1 or boolean label. Returns an intercept-only model if either class is missing."""
        training_df = df.select(
            col(label).cast("double").alias("label"), array(*features).alias("features")
        )
        positives, negatives = training_df.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        if not positives or not negatives:
            return cls(math.log((positives + 1) / (negatives + 1)), {})
        model = LogisticRegression(regParam=reg_param, tol=1e-4).fit(
            training_df.withColumn("features", array_to_vector("features"))
        )
        weights = {
            name: round(float(weight), _DIGITS)
            for name, weight in zip(features, model.coefficients.toArray())
        }
        return cls(round(model.intercept, _DIGITS), weights)

    @classmethod
    def from_table(cls, table: DataFrame) -> LogisticModel:
        weights = dict(table.select("feature", "weight").collect())
        return cls(weights.pop(_INTERCEPT), weights)

    def to_table(self, spark: SparkSession) -> DataFrame:
        terms = {_INTERCEPT: self.intercept, **self.weights}
        return spark.createDataFrame(
            pa.table({"feature": list(terms), "weight": list(terms.values())})
        ).coalesce(1)

    def probability(self) -> Column:
        log_odds = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))
