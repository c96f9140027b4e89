"""Insert load feed lines, applying the target table's defaults, constraints and generated ids.

Each job writes to the store at ``output``. A table missing from the store is first seeded from the
extracts, and later runs of any job use the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from ledgerlake.functions.text import fold
from ledgerlake.model import (
    ACCOUNT_LINES,
    CARD_LINES,
    TABLES,
    TOTAL,
    TRANSACTION_LINES,
    USER_LINES,
    Table,
)
from ledgerlake.operators.aggregates import count, minimum, summarise, total
from ledgerlake.operators.frames import select_and_cast, union_by_name
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.feeds import (
    IS_LOADED,
    LOADED,
    validate_lines,
    get_unprocessed_lines,
    get_rejected_lines,
    with_new_ids,
)
from ledgerlake.sources.ledger import Source
from ledgerlake.sources.scratch import Output, materialize
from ledgerlake.sources.store import TableStore

STATEMENTS = "statements"
STATEMENT_ROWS = "statement_rows"
STATEMENT_QUARANTINE = "statement_quarantine"


def _reject_where(validated: DataFrame, condition: str, outcome: str) -> DataFrame:
    """Set the rejection ``outcome`` on otherwise valid lines that match ``condition``."""
    return validated.withColumn(
        "outcome", expr(f"IF({IS_LOADED} AND ({condition}), '{outcome}', outcome)")
    )


def _reject_duplicates(
    validated: DataFrame, existing: DataFrame, column: str
) -> DataFrame:
    """Mark valid lines as duplicates if their ``column`` value is in ``existing`` or in an earlier valid line."""
    key = fold(col(column)).alias("key")
    first_lines = summarise(
        validated.filter(IS_LOADED), [key], {"line_id": minimum("line_id")}
    )
    accepted = first_lines.join(
        existing.select(key).distinct(), "key", "left_anti"
    ).selectExpr("line_id", "true AS granted")
    return materialize(
        _reject_where(
            validated.join(accepted, "line_id", "left"), "granted IS NULL", "duplicate"
        ).drop("granted")
    )


def insert_lines(store: TableStore, source: Source, table: Table) -> DataFrame:
    """Insert the table's new lines and return the outcome of every line processed so far.

    The target table, the loaded lines in ``<table>_loaded`` and the rejected lines in
    ``<table>_quarantine`` are committed together. Loaded lines get consecutive ids in ``line_id`` order.
    """
    ledger = store.ledger(source)
    loaded_table = f"{table.name}_loaded"
    quarantine_table = f"{table.name}_quarantine"
    with store.change() as change:
        change.seed(ledger, TABLES[table.name])
        lines = get_unprocessed_lines(
            store, ledger.load_rows, table, loaded_table, quarantine_table
        )
        validated = validate_lines(ledger, lines, table)
        for field in table.fields:
            if field.unique:
                validated = _reject_duplicates(
                    validated, ledger.table(table.name), field.name
                )
        change.append(quarantine_table, get_rejected_lines(validated))
        new_rows = with_new_ids(
            change,
            ledger,
            table.name,
            validated.filter(IS_LOADED).select("line_id", *table.columns),
        )
        change.append(table.name, change.append(loaded_table, new_rows).result())
    outcomes = union_by_name(
        [
            store.read(loaded_table).withColumn("outcome", lit(LOADED)),
            store.read(quarantine_table),
        ]
    )
    return outcomes.select("line_id", "outcome", "id", *table.columns)


def load_users(spark: SparkSession, source: Source, output: Output = None) -> DataFrame:
    """Insert new customers with defaults, constraint checks, unique emails and generated ids.

    Returns every line's outcome, plus the id and typed fields for loaded lines. The email uniqueness
    check is case- and accent-insensitive.
    """
    return insert_lines(TableStore(spark, output), source, USER_LINES)


def load_accounts(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Insert accounts with default status, date and limits, owner and bank foreign key checks, and unique IBANs.

    Returns every line's outcome, plus the id and typed fields for loaded lines. The IBAN uniqueness
    check is case- and accent-insensitive.
    """
    return insert_lines(TableStore(spark, output), source, ACCOUNT_LINES)


def load_cards(spark: SparkSession, source: Source, output: Output = None) -> DataFrame:
    """Insert cards with default limits and rate, an optional country, and unique card numbers.

    Returns every line's outcome, plus the id and typed fields for loaded lines. The referenced account
    must exist, as must the country if one is given.
    """
    return insert_lines(TableStore(spark, output), source, CARD_LINES)


def load_transactions(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Append incoming transactions with typed values, foreign key checks and generated ids.

    Returns every line's outcome, plus the id and typed fields for loaded lines. An omitted timestamp
    defaults to the line's arrival time. Balances and the audit trail are updated separately by
    ``apply_balance_deltas`` and ``append_audit``.
    """
    return insert_lines(TableStore(spark, output), source, TRANSACTION_LINES)


def _summarise_statement_outcomes(validated: DataFrame) -> DataFrame:
    is_rejected = ~expr(IS_LOADED)
    measures = {
        "line_count": count(),
        "bad_lines": count(is_rejected),
        "first_bad_line_id": minimum(when(is_rejected, col("line_id"))),
        "amount": total("amount"),
    }
    statements = summarise(validated, ["statement_id"], measures)
    return select_and_cast(
        statements.selectExpr(
            "*",
            "bad_lines = 0 AS committed",
            "IF(bad_lines = 0, amount, 0) AS stored_amount",
        ),
        "statement_id bigint, line_count bigint, bad_lines bigint, first_bad_line_id bigint, committed boolean, "
        f"stored_amount {TOTAL}",
    )


def load_statements_atomically(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Load multi-row transaction inserts atomically: one invalid line fails its whole statement.

    The valid lines of a failed statement are quarantined as 'statement_failed'. A statement's outcome
    is final; lines that arrive for it in a later run are quarantined as 'statement_closed'.
    """
    store = TableStore(spark, output)
    ledger = store.ledger(source)
    with store.change() as change:
        lines = get_unprocessed_lines(
            store,
            ledger.load_rows,
            TRANSACTION_LINES,
            STATEMENT_ROWS,
            STATEMENT_QUARANTINE,
        )
        validated = validate_lines(ledger, lines, TRANSACTION_LINES)
        statements = _summarise_statement_outcomes(validated)
        if STATEMENTS in store:
            statements = statements.join(
                store.read(STATEMENTS), "statement_id", "left_anti"
            )
        commit_statuses = (
            change.append(STATEMENTS, statements)
            .result()
            .select("statement_id", "committed")
        )

        outcomes = lookup_join(
            validated, commit_statuses, "statement_id", "left", reread=True
        )
        outcomes = _reject_where(outcomes, "committed IS NULL", "statement_closed")
        outcomes = _reject_where(outcomes, "NOT committed", "statement_failed")
        accepted = outcomes.filter(IS_LOADED).select(
            "line_id", "statement_id", *TRANSACTION_LINES.columns
        )
        change.append(STATEMENT_ROWS, accepted)
        change.append(STATEMENT_QUARANTINE, get_rejected_lines(outcomes))
    return store.read(STATEMENTS)
