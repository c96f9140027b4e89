"""Post deposits and withdrawals atomically: balance, transaction, detail and audit row in a single commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from ledgerlake.functions.transaction_types import has_type, type_name
from ledgerlake.model import (
    AUDIT_LOGS,
    DEPOSIT,
    DETAILS,
    LOAD_ROWS,
    MONEY,
    RATE,
    TIME,
    TOTAL,
    TRANSACTION_LINES,
    TRANSACTIONS,
    TRANSFER,
    WITHDRAWAL,
)
from ledgerlake.operators.frames import select_and_cast, union_by_name
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.ordered import with_row_numbers
from ledgerlake.operators.skew import BLOCK_ROWS
from ledgerlake.posting.balances import aggregate_account_flows, rewrite_balances
from ledgerlake.posting.funding import FUNDS, authorise_in_order, with_balances_after
from ledgerlake.posting.movements import APPLIED_LINES, AUDITED_LINES
from ledgerlake.sources.feeds import (
    CASH_JOURNAL,
    CASH_QUARANTINE,
    IS_LOADED,
    validate_lines,
    default_value,
    get_unprocessed_lines,
)
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import Output, materialize
from ledgerlake.sources.store import Change, TableStore

_TABLES_BY_ID_COLUMN = {
    "transaction_id": TRANSACTIONS,
    "detail_id": DETAILS,
    "audit_id": AUDIT_LOGS,
}
_TRANSACTION_COLUMNS = ("account_id", "amount", "transaction_date")


def _authorise_cash_lines(
    ledger: Ledger, lines_df: DataFrame, block_rows: int
) -> DataFrame:
    """Add ``committed`` and ``balance_after``, treating each line as a payment to or from an external party."""
    accounts_df = ledger.accounts.selectExpr(
        "id AS account_id", "owner AS user_id", "balance", FUNDS
    )
    payments_df = lookup_join(
        lines_df.select("line_id", *TRANSACTION_LINES.columns),
        accounts_df,
        "account_id",
        reread=True,
    )
    payments_df = payments_df.withColumns(
        {
            "source_account_id": when(has_type(WITHDRAWAL), col("account_id")),
            "dest_account_id": when(has_type(DEPOSIT), col("account_id")),
            "committed": when(has_type(DEPOSIT), True),
        }
    ).drop("account_id")
    resolved_df = with_balances_after(
        authorise_in_order(payments_df, ["line_id"], block_rows), ["line_id"]
    )
    return materialize(
        resolved_df.withColumn(
            "account_id", coalesce("source_account_id", "dest_account_id")
        )
    )


def _post_committed_lines(
    change: Change, ledger: Ledger, committed_df: DataFrame
) -> None:
    rewrite_balances(
        change, ledger, aggregate_account_flows(committed_df.drop("account_id"))
    )
    row_count = committed_df.count()
    last_ids = {
        name: change.reserve_ids(ledger, table.name, row_count)
        for name, table in _TABLES_BY_ID_COLUMN.items()
    }
    id_columns = {name: col("position") + last_id for name, last_id in last_ids.items()}
    journal_df = with_row_numbers(committed_df, ["line_id"], "position").withColumns(
        id_columns
    )
    journal_df = journal_df.select(
        "line_id", *TRANSACTION_LINES.columns, "user_id", "balance_after", *id_columns
    )
    rate = when(has_type(WITHDRAWAL), default_value(DETAILS["rate"]))
    entries_df = change.append(CASH_JOURNAL, journal_df).result()
    entries_df = entries_df.withColumns(
        {"kind": type_name(str.lower), "type": type_name(str.upper), "rate": rate}
    )
    for name, table in _TABLES_BY_ID_COLUMN.items():
        change.append(table.name, entries_df.withColumnRenamed(name, "id"))


def _read_stored_entries(store: TableStore) -> DataFrame:
    entries_df = store.read(CASH_JOURNAL).select(
        "line_id", "balance_after", *_TABLES_BY_ID_COLUMN
    )
    min_ids = entries_df.agg(*map(F.min, _TABLES_BY_ID_COLUMN)).first()
    projections = (
        _TRANSACTION_COLUMNS,
        ("kind", "rate"),
        ("user_id", "type AS audit_type"),
    )
    for (name, table), min_id, columns in zip(
        _TABLES_BY_ID_COLUMN.items(), min_ids, projections
    ):
        appended_df = store.read(table.name).filter(col("id") >= min_id)
        entries_df = entries_df.join(
            appended_df.selectExpr(f"id AS {name}", *columns), name
        )
    return entries_df


def post_cash_operations(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Post incoming deposits and withdrawals in line order, each with its transaction, detail and audit row.

    Withdrawals that would exceed the overdraft limit are quarantined as 'rolled_back' and never retried. Lines
    that fail load validation or have a non-positive amount are quarantined as 'invalid'. Transfers are 'skipped'
    and left for other jobs. Lines that another job has even partly processed in this store are ignored.
    """
    store = TableStore(spark, output)
    ledger = store.ledger(source)
    processed_line_tables = (
        f"{TRANSACTIONS.name}_loaded",
        APPLIED_LINES,
        AUDITED_LINES,
    )
    lines_df = get_unprocessed_lines(
        store, ledger.load_rows, TRANSACTION_LINES, *processed_line_tables
    )
    rejection_reason = expr(
        f"CASE WHEN NOT {IS_LOADED} THEN outcome WHEN amount <= 0 THEN 'amount_not_positive' END"
    )
    validated_df = validate_lines(ledger, lines_df, TRANSACTION_LINES).withColumn(
        "reason", rejection_reason
    )
    valid_df = validated_df.filter("reason IS NULL")
    with store.change() as change:
        change.seed(ledger, *_TABLES_BY_ID_COLUMN.values())
        resolved_df = _authorise_cash_lines(
            ledger, valid_df.filter(~has_type(TRANSFER)), block_rows
        )
        invalid_df = validated_df.filter("reason IS NOT NULL").selectExpr(
            *LOAD_ROWS.columns, "'invalid' AS outcome", "reason"
        )
        unfunded_df = resolved_df.filter("NOT committed").selectExpr(
            "line_id",
            "'rolled_back' AS outcome",
            "'insufficient_funds' AS reason",
            *_TRANSACTION_COLUMNS,
            "balance_after",
        )
        change.append(
            CASH_QUARANTINE,
            union_by_name(
                [
                    invalid_df,
                    valid_df.select(LOAD_ROWS.columns).join(unfunded_df, "line_id"),
                ]
            ),
        )
        _post_committed_lines(change, ledger, resolved_df.filter("committed"))

    committed_df = _read_stored_entries(store).withColumn("outcome", lit("committed"))
    skipped_df = valid_df.filter(has_type(TRANSFER)).selectExpr(
        "line_id", "'skipped' AS outcome"
    )
    return select_and_cast(
        union_by_name([committed_df, store.read(CASH_QUARANTINE), skipped_df]),
        f"line_id bigint, outcome string, account_id bigint, amount {MONEY}, transaction_date {TIME}, "
        f"balance_after {TOTAL}, transaction_id bigint, detail_id bigint, audit_id bigint, kind string, rate {RATE}, "
        "user_id bigint, audit_type string",
    )
