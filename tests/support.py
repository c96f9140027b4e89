"""Helpers for building test ledgers and comparing results. All names, contacts and account numbers are synthetic."""

import itertools
import math
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from importlib import import_module
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ledgerlake.model import EXTRACTS, FEEDS, TABLES
from ledgerlake.sources.files import Folder

NOON = datetime(2024, 1, 15, 12)
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(15,2)": pa.decimal128(15, 2),
    "decimal(15,4)": pa.decimal128(15, 4),
    "decimal(10,4)": pa.decimal128(10, 4),
}


def make_user(id, **columns):
    return {
        "id": id,
        "name": f"Customer {id}",
        "email": f"c{id}@example.com",
        "start_date": date(2024, 1, 1),
        **columns,
    }


def make_account(id, owner=None, **columns):
    amounts = {
        "transfer_limit": 1000,
        "withdrawal_limit": 1000,
        "overdrawn_limit": 0,
        "balance": 0,
        "stock_value": 0,
    }
    identifiers = {
        "id": id,
        "owner": id if owner is None else owner,
        "bank_id": 1,
        "iban": f"ZZ{id}",
    }
    return {
        **identifiers,
        "status": "active",
        "start_date": date(2024, 1, 1),
        **amounts,
        **columns,
    }


def make_transaction(id, account_id, type_id, amount, timestamp=NOON, **columns):
    return {
        "id": id,
        "account_id": account_id,
        "type_id": type_id,
        "amount": amount,
        "transaction_date": timestamp,
        **columns,
    }


def make_transfer_request(
    id, source_account_id, dest_account_id, amount, timestamp=NOON, **columns
):
    parties = {
        "source_account_id": source_account_id,
        "dest_account_id": dest_account_id,
        "initiator_user_id": 1,
    }
    return {
        "request_id": id,
        "batch_id": id,
        **parties,
        "amount": amount,
        "requested_at": timestamp,
        **columns,
    }


def line(id, target, payload, **columns):
    return {
        "line_id": id,
        "statement_id": id,
        "target": target,
        "payload": payload,
        "received_at": NOON,
        **columns,
    }


def make_transfer_tables(customer_ids, transfers):
    """Build tables from (sender, recipient, amount, timestamp, fraud label) tuples, with one account per customer."""
    indexed_transfers = list(enumerate(transfers, start=1))
    return {
        "bank_users": [make_user(id) for id in customer_ids],
        "bank_accounts": [make_account(id) for id in customer_ids],
        "bank_transactions": [
            make_transaction(id, sender, 3, amount, timestamp, fraud_label=label)
            for id, (sender, _, amount, timestamp, label) in indexed_transfers
        ],
        "transaction_details": [
            {
                "id": id,
                "transaction_id": id,
                "kind": "transfer",
                "amount": amount,
                "user_destination_id": recipient,
                "transaction_date": timestamp,
            }
            for id, (_, recipient, amount, timestamp, _) in indexed_transfers
        ],
    }


def write_rows(path, table_name, rows):
    """Write dict rows to one Parquet file using the table's schema. Decimals may be numbers or strings."""
    columns = {}
    for field in TABLES[table_name].fields:
        values = [row.get(field.name) for row in rows]
        if field.type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[field.name] = pa.array(values, _ARROW_TYPES[field.type])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def append_table_file(folder, table_name, rows):
    """Atomically append a file to a ledger table so that a running stream never reads a partial file."""
    table_dir = folder / f"{table_name}.parquet"
    write_rows(table_dir / "_draft", table_name, rows)
    (table_dir / "_draft").rename(
        table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_ledger(folder, **tables):
    """Write all ledger tables, leaving unspecified tables empty."""
    for table in (*EXTRACTS, *FEEDS):
        append_table_file(folder, table.name, tables.get(table.name, []))
    return folder


def run_sql(folder, sql):
    """Run a DuckDB query against the ledger in `folder` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in (*EXTRACTS, *FEEDS):
            path = Path(folder) / f"{table.name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def equivalent_sql(job):
    """Return the reference SQL query for a job, or None if it has none."""
    package = job.__module__.rpartition(".")[0]
    return getattr(
        import_module(f"{package}.equivalent_sql"), job.__name__.upper(), None
    )


def collect_tuples(result, *columns):
    """Collect a DataFrame or Arrow table as a list of tuples, preserving row order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(
        zip(*(table.select(columns) if columns else table).to_pydict().values())
    )


def in_order(rows):
    """Sort rows for comparison, excluding floats from the sort key because rounding errors may differ."""
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, float)
        ],
    )


def _same(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(actual, expected, ordered=False):
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    order_rows = list if ordered else in_order
    for actual_row, expected_row in zip(
        order_rows(collect_tuples(actual)), order_rows(collect_tuples(expected))
    ):
        assert all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


class Stop(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_at(publication, after=False):
    """Simulate a crash just before or just after the nth publish call. All later calls fail without publishing."""
    original_publish = Folder.publish_text
    call_counter = itertools.count(1)

    def publish_or_crash(folder, name, text):
        call_number = next(call_counter)
        if call_number < publication + after:
            original_publish(folder, name, text)
        if call_number >= publication:
            raise Stop

    with patch.object(Folder, "publish_text", publish_or_crash):
        yield
