"""Helpers for DataFrame schema alignment and unions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def select_and_cast(df: DataFrame, ddl: str) -> DataFrame:
    """Select, order and cast columns to match a DDL schema. Values that cannot be cast raise an error."""
    return df.to(StructType.fromDDL(ddl))


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform the DataFrame to ``schema``, filling missing columns with nulls."""
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in df.columns
    }
    return (df.withColumns(missing_cols) if missing_cols else df).to(
        schema.toNullable()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
