"""Build the ledger database from source extracts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from ledgerlake.functions.text import fold
from ledgerlake.model import (
    DETAIL_KINDS,
    DETAILS,
    EXTRACTS,
    TRANSACTION_TYPES,
    Table,
    iter_dependency_levels,
)
from ledgerlake.operators.frames import union_by_name
from ledgerlake.operators.joins import orphan_flag_name, with_orphan_flags
from ledgerlake.operators.threads import side_by_side
from ledgerlake.sources.files import Folder
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import Output, resolve_output_folder
from ledgerlake.sources.store import TableStore

DATABASE_TABLES = (
    *(table for table in EXTRACTS if table is not DETAILS),
    TRANSACTION_TYPES,
    *DETAIL_KINDS,
)


def _create_and_load_table(
    ledger: Ledger, table: Table, name: str, location: str
) -> None:
    """Create the catalog table if it does not exist and insert any missing rows."""
    spark = ledger.spark
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({table.ddl}) USING parquet LOCATION :location",
        {"name": name, "location": location},
    )
    df = (
        ledger.details.filter(col("kind") == table.name)
        if table in DETAIL_KINDS
        else ledger.table(table.name)
    )
    existing_df = spark.table(name)
    if not existing_df.isEmpty():
        # Match transaction types by name so that existing types keep their ids.
        join_key = fold(col("name")) if table is TRANSACTION_TYPES else col("id")
        df = df.withColumn("key", join_key).join(
            existing_df.select(join_key.alias("key")), "key", "left_anti"
        )
    df.select(table.columns).write.insertInto(name)


def create_ledger_database(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Create a database of 13 typed tables in the Spark catalog and load the extracts into it.

    Values are loaded unchanged, without constraint checks. Reruns insert only rows whose id does not
    already exist. If ``database`` is omitted, the name is derived from the location.
    """
    ledger = Ledger.of(spark, source)
    location = Folder(spark, resolve_output_folder(spark, output)).path
    database = (
        database or f"ledger_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
    )
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
        {"name": database, "location": location},
    )
    for tables in iter_dependency_levels(DATABASE_TABLES):
        with side_by_side() as submit:
            for table in tables:
                submit(
                    _create_and_load_table,
                    ledger,
                    table,
                    f"{database}.{table.name}",
                    f"{location}/{table.name}",
                )
    return union_by_name(
        spark.table(f"{database}.{table.name}").selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            "min(id) AS min_id",
            "max(id) AS max_id",
        )
        for table in DATABASE_TABLES
    )


def orphans_table_name(table: Table) -> str:
    """Return the name of the quarantine table for an extract's rejected rows."""
    return f"{table.name}_orphans"


def _load_with_foreign_key_checks(
    store: TableStore, extracts: Ledger, table: Table
) -> None:
    """Load an extract in one pass, quarantining rows whose parent rows were not loaded."""
    flagged_df = with_orphan_flags(
        extracts.table(table.name), store.ledger(extracts).parents(table)
    )
    fk_violations = (
        when(col(orphan_flag_name(column)), column) for column in table.foreign_keys
    )
    validated_df = flagged_df.select(
        *table.columns, concat_ws(",", *fk_violations).alias("failing_columns")
    )
    with store.change() as change:
        change.replace_split(
            validated_df,
            when(col("failing_columns") == "", table.name).otherwise(
                orphans_table_name(table)
            ),
            {
                table.name: table.columns,
                orphans_table_name(table): validated_df.columns,
            },
        )


def load_ledger_with_integrity(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Load the extracts in dependency order, quarantining orphan rows and all their dependents.

    Each table is committed together with its rejected rows, so a restarted run loads only the remaining tables.
    """
    extracts = Ledger.of(spark, source)
    store = TableStore(spark, output)
    for tables in iter_dependency_levels(EXTRACTS):
        with side_by_side() as submit:
            for table in tables:
                if orphans_table_name(table) in store:
                    continue
                if table.name in store:
                    raise ValueError(
                        f"{store.folder.path} already holds a {table.name} table from another job"
                    )
                submit(_load_with_foreign_key_checks, store, extracts, table)

    def get_row_counts(table: Table) -> DataFrame:
        metrics = {
            "rows_read": extracts.table(table.name),
            "rows_loaded": store.read(table.name),
            "rows_rejected": store.read(orphans_table_name(table)),
        }
        flags_df = union_by_name(
            df.selectExpr(f"true AS {name}") for name, df in metrics.items()
        )
        return flags_df.selectExpr(
            f"'{table.name}' AS table_name",
            *(f"count({name}) AS {name}" for name in metrics),
        )

    return union_by_name(map(get_row_counts, EXTRACTS))
