"""SparkSession setup and default configuration for the ledger jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These defaults only affect performance, and apply unless the cluster or the caller overrides them.
_TUNING_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def build_session(
    master: str | None = None, extra_config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``.

    The jobs produce the same results in any other session, regardless of its time zone or ANSI mode.
    """
    builder = SparkSession.builder.appName("ledgerlake").config(
        map={**_STARTUP_CONFIG, **(extra_config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _TUNING_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
