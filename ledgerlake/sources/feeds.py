"""Validation of the two raw feeds: lines pending insertion and transfer requests.

Feeds have at-least-once delivery. For exactly-once processing, a job commits every accepted or rejected row
together with the resulting changes, and skips those rows on subsequent runs.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, map_contains_key, when

from ledgerlake.functions.parsing import parse_json_object, cast_to_field_type
from ledgerlake.model import ARRIVAL_TIME, LOAD_ROWS, TRANSFER_REQUESTS, Field, Table
from ledgerlake.operators.frames import union_by_name
from ledgerlake.operators.joins import orphan_flag_name, with_orphan_flags
from ledgerlake.operators.ordered import with_row_numbers
from ledgerlake.sources.ledger import Ledger
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.store import Change, TableStore

LOADED = "loaded"
IS_LOADED = f"outcome = '{LOADED}'"
IS_VALID = "reason IS NULL"

# Tables of fully posted and of rejected deposits and withdrawals. No other job may process these lines.
CASH_JOURNAL = "cash_journal"
CASH_QUARANTINE = "cash_quarantine"


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def get_unprocessed_rows(
    feed: DataFrame, key: str, store: TableStore, *processed_tables: str
) -> DataFrame:
    """Return the deduplicated feed rows whose key is not in any of ``processed_tables``."""
    distinct_rows = feed.distinct()
    processed_key_dfs = [
        store.read(table).select(key) for table in processed_tables if table in store
    ]
    if not processed_key_dfs:
        return distinct_rows
    # Keys increase in arrival order, so this lower bound lets the scan skip older files in a long history.
    recent_keys = union_by_name(processed_key_dfs).filter(
        col(key) >= feed.agg(F.min(key)).first()[0]
    )
    return distinct_rows.join(recent_keys, key, "left_anti")


def filter_lines_for_table(load_rows: DataFrame, table: Table) -> DataFrame:
    return load_rows.filter(col("target") == table.name)


def get_unprocessed_lines(
    store: TableStore, load_rows: DataFrame, table: Table, *processed_tables: str
) -> DataFrame:
    """Return the table's deduplicated feed lines, excluding those in ``processed_tables`` or the cash tables."""
    return get_unprocessed_rows(
        filter_lines_for_table(load_rows, table),
        "line_id",
        store,
        *processed_tables,
        CASH_JOURNAL,
        CASH_QUARANTINE,
    )


def default_value(field: Field) -> Column:
    return (
        col("received_at")
        if field.default == ARRIVAL_TIME
        else lit(field.default).cast(field.type)
    )


def validate_lines(ledger: Ledger, lines: DataFrame, table: Table) -> DataFrame:
    """Parse each line into the table's typed fields and set ``outcome`` to the first matching case.

    - 'malformed': the payload is not a JSON object.
    - 'missing': a required field is null, or is omitted and has no default.
    - 'bad_value': a value is invalid for its column's type.
    - 'orphan': a foreign key has no matching parent row.
    - 'loaded': the line passed all checks.

    The result is materialized so that downstream filters don't parse the payloads again.
    """
    raw_fields = col("sent")

    def parse_field(field: Field) -> Column:
        typed_value = cast_to_field_type(raw_fields[field.name], field)
        if field.default is None:
            return typed_value
        return when(map_contains_key(raw_fields, field.name), typed_value).otherwise(
            default_value(field)
        )

    validation_error = (
        when(raw_fields.isNull(), "malformed")
        .when(
            _any_of(
                isnull(f.name) & raw_fields[f.name].isNull()
                for f in table.fields
                if f.required
            ),
            "missing",
        )
        .when(
            _any_of(
                isnull(f.name) & raw_fields[f.name].isNotNull() for f in table.fields
            ),
            "bad_value",
        )
    )
    parsed_lines = (
        lines.withColumn("sent", parse_json_object(col("payload")))
        .withColumns({field.name: parse_field(field) for field in table.fields})
        .withColumn("problem", validation_error)
        .drop("sent")
    )
    is_orphan = _any_of(col(orphan_flag_name(column)) for column in table.foreign_keys)
    outcome = coalesce("problem", when(is_orphan, "orphan").otherwise(LOADED))
    flagged_lines = with_orphan_flags(parsed_lines, ledger.parents(table), costly=True)
    return materialize(
        flagged_lines.select(*lines.columns, *table.columns, outcome.alias("outcome"))
    )


def with_new_ids(
    change_set: Change, ledger: Ledger, table_name: str, lines: DataFrame
) -> DataFrame:
    """Reserve the table's next ``id`` values and assign them consecutively in ``line_id`` order."""
    return with_row_numbers(
        lines,
        ["line_id"],
        "id",
        after=change_set.reserve_ids(ledger, table_name, lines.count()),
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the rejected lines to quarantine, with their original columns and validation outcome."""
    return validated_lines.filter(f"NOT {IS_LOADED}").select(
        *LOAD_ROWS.columns, "outcome"
    )


def validate_requests(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each transfer request, or null if it is valid.

    A valid request has no null fields, a positive amount, existing source and destination accounts and an
    existing initiator. Available funds, limits and account status are not checked.
    """
    rejection_reason = (
        when(_any_of(map(isnull, TRANSFER_REQUESTS.columns)), "missing_field")
        .when(col("amount") <= 0, "amount_not_positive")
        .when(col(orphan_flag_name("source_account_id")), "unknown_source")
        .when(col(orphan_flag_name("dest_account_id")), "unknown_destination")
        .when(col(orphan_flag_name("initiator_user_id")), "unknown_initiator")
    )
    flagged_requests = with_orphan_flags(
        requests, ledger.parents(TRANSFER_REQUESTS), costly=True
    )
    return flagged_requests.select(
        *TRANSFER_REQUESTS.columns, rejection_reason.alias("reason")
    )


def get_valid_requests(ledger: Ledger) -> DataFrame:
    """Return the deduplicated pending transfer requests that pass validation."""
    return (
        validate_requests(ledger, ledger.transfer_requests.distinct())
        .filter(IS_VALID)
        .drop("reason")
    )
