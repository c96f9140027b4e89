"""Upsert load feed lines into a table: update when the key matches, insert otherwise.

The merged table is committed atomically. Its ``action`` column records what the last merge
did to each row: 'updated', 'inserted' or 'kept'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when

from ledgerlake.functions.text import fold
from ledgerlake.model import STOCKS, USERS, Field, Table
from ledgerlake.operators.aggregates import minimum, summarise
from ledgerlake.operators.frames import union_by_name
from ledgerlake.sources.feeds import (
    IS_LOADED,
    validate_lines,
    default_value,
    filter_lines_for_table,
    get_rejected_lines,
    get_unprocessed_rows,
    with_new_ids,
)
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import Output, materialize
from ledgerlake.sources.store import Change, TableStore

# Contact lines require a name and an email; no other constraints apply.
_CONTACT_LINES = Table(
    USERS.name,
    Field("email", "string"),
    Field("name", "string"),
    Field("phone_number", "string", required=False),
    Field("address", "string", required=False),
)


def _get_latest_valid_lines(
    change: Change, ledger: Ledger, table: Table, key: Column
) -> DataFrame:
    """Return the valid line with the highest ``line_id`` for each ``key``, and quarantine invalid lines.

    The latest lines are persisted and included in later runs' deduplication, so a stale line never
    overwrites a newer one.
    """
    store = change.store
    merged_table = f"{table.name}_merged"
    quarantine_table = f"{table.name}_merge_quarantine"
    lines = get_unprocessed_rows(
        filter_lines_for_table(ledger.load_rows, table),
        "line_id",
        store,
        merged_table,
        quarantine_table,
    )
    validated = validate_lines(ledger, lines, table)
    change.append(quarantine_table, get_rejected_lines(validated))
    valid_lines = validated.filter(IS_LOADED).select(
        key.alias("key"), "line_id", *table.columns
    )
    if merged_table in store:
        valid_lines = valid_lines.unionByName(store.read(merged_table))
    latest = valid_lines.groupBy("key").agg(
        max_by(struct("line_id", *table.columns), "line_id").alias("line")
    )
    return change.replace(merged_table, latest.select("key", "line.*")).result()


def _apply_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Update existing rows by ``id``, overwriting every column present in ``updates``, even with nulls."""
    columns = [column for column in updates.columns if column != "id"]
    is_updated = isnotnull("update")
    return (
        existing.join(
            updates.select("id", struct(*columns).alias("update")), "id", "left"
        )
        .withColumns(
            {
                column: when(is_updated, col("update")[column]).otherwise(col(column))
                for column in columns
            }
        )
        .withColumn("action", when(is_updated, "updated").otherwise("kept"))
        .drop("update")
    )


def upsert_users(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Upsert contact lines into the customer table by email, ignoring case and accents.

    A matched customer keeps their id and email, and gets the line's name, phone number and address. If
    several match, only the lowest id is updated. Unmatched emails are inserted as new customers with defaults.
    """
    store = TableStore(spark, output)
    ledger = store.ledger(source)
    email_key = fold(col("email"))
    with store.change() as change:
        existing_ids = summarise(
            ledger.users, [email_key.alias("key")], {"id": minimum("id")}
        )
        lines = materialize(
            _get_latest_valid_lines(change, ledger, _CONTACT_LINES, email_key)
            .join(existing_ids, "key", "left")
            .drop("key")
        )
        existing_users = _apply_updates(
            ledger.users, lines.filter("id IS NOT NULL").drop("line_id", "email")
        )
        new_users = with_new_ids(
            change, ledger, USERS.name, lines.filter("id IS NULL").drop("id")
        ).withColumns(
            {
                "start_date": default_value(USERS["start_date"]),
                "action": lit("inserted"),
            }
        )
        change.replace(
            USERS.name, union_by_name([existing_users, new_users.drop("line_id")])
        )
    return store.read(USERS.name).select("id", *_CONTACT_LINES.columns, "action")


def upsert_stock_quotes(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Upsert the latest quote for each stock into the market table.

    The latest quote is the valid line with the highest line id. It overwrites the stock's name, price
    and daily change. Returns the merged table.
    """
    store = TableStore(spark, output)
    ledger = store.ledger(source)
    with store.change() as change:
        quotes = _get_latest_valid_lines(change, ledger, STOCKS, col("id")).select(
            STOCKS.columns
        )
        new_stocks = quotes.join(ledger.stocks, "id", "left_anti").withColumn(
            "action", lit("inserted")
        )
        change.replace(
            STOCKS.name,
            union_by_name([_apply_updates(ledger.stocks, quotes), new_stocks]),
        )
    return store.read(STOCKS.name)
