"""Value distribution profiles for the ledger's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when, zeroifnull

from ledgerlake.model import ACCOUNTS, TRANSACTIONS, USERS
from ledgerlake.operators.frames import union_by_name
from ledgerlake.sources.ledger import Ledger, Source


def _profile_column(ledger: Ledger, table_name: str, column_name: str) -> DataFrame:
    value_counts = (
        ledger.table(table_name).groupBy(col(column_name).alias("value")).count()
    )
    non_null_count = when(isnotnull("value"), col("count"))
    return value_counts.select(
        lit(table_name).alias("table_name"),
        lit(column_name).alias("column_name"),
        zeroifnull(F.sum("count")).alias("row_count"),
        zeroifnull(F.sum(when(isnull("value"), col("count")))).alias("null_count"),
        count("value").alias("distinct_count"),
        zeroifnull(F.max(non_null_count)).alias("top_count"),
        (count("value") / F.sum(non_null_count)).alias("selectivity"),
        (F.sum(non_null_count**2) / F.sum(non_null_count)).alias("expected_matches"),
    )


def profile_column_selectivity(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the selectivity and skew of each column in the users, accounts and transactions tables.

    ``selectivity`` is the ratio of distinct values to non-null rows, ``top_count`` is the row count of the most
    frequent value, and ``expected_matches`` is the expected row count when looking up a random row's value.
    Use these metrics to choose sort keys and partition columns. All are exact, and each column is read and
    aggregated in its native data type.
    """
    ledger = Ledger.of(spark, source)
    tables = (USERS, ACCOUNTS, TRANSACTIONS)
    return union_by_name(
        _profile_column(ledger, table.name, column)
        for table in tables
        for column in table.columns
    )
