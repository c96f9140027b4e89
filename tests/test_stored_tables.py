"""Tests for the tables that write jobs persist to the store, in addition to their returned results."""

import json
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerlake import Ledger, TableStore
from ledgerlake.integrity.constraints import check_foreign_keys
from ledgerlake.integrity.repairs import (
    ABSORBED_CUSTOMERS,
    DETAIL_QUARANTINE,
    UNREPAIRABLE_TRANSFERS,
    merge_duplicate_customers,
    repair_transaction_details,
)
from ledgerlake.loading import inserts, layout
from ledgerlake.loading.summaries import (
    MONTHLY_SUMMARY,
    merge_monthly_increment,
    refresh_monthly_summary,
)
from ledgerlake.loading.upserts import upsert_stock_quotes, upsert_users
from ledgerlake.plans.database import load_ledger_with_integrity
from ledgerlake.plans.end_to_end import run_ledger_end_to_end
from ledgerlake.plans.live_reports import serve_reports_from_live_ledger
from ledgerlake.posting import transfers
from ledgerlake.posting.equivalent_sql import (
    APPEND_AUDIT,
    JOURNAL_TRANSFERS,
    SCREEN_TRANSFER_BATCHES,
)
from ledgerlake.posting.in_order import post_transfers_in_order
from ledgerlake.posting.movements import append_audit
from ledgerlake.posting.revaluation import revalue_holdings
from ledgerlake.reports.customers import top_depositors
from ledgerlake.sources.equivalent_sql import REQUESTS, TRANSACTION_LINES
from tests.support import (
    NOON,
    make_account,
    assert_same_rows,
    append_table_file,
    line,
    run_sql,
    make_transaction,
    make_transfer_request,
    collect_tuples,
    make_user,
    write_ledger,
)


def make_json_line(line_id, target, statement_id=0, **fields):
    return line(line_id, target, json.dumps(fields), statement_id=statement_id)


@pytest.fixture
def source(tmp_path):
    return tmp_path / "source"


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def test_post_transfers_appends_transactions_and_audit_logs_and_preserves_other_data(
    spark, awkward, output
):
    transfers.post_transfers(spark, awkward, output)
    store = TableStore(spark, output)
    new_transactions_sql = f"SELECT transaction_id, account_id, type_id, amount, transaction_date, NULL FROM ({JOURNAL_TRANSFERS})"
    new_audit_sql = f"SELECT audit_id, user_id, audit_type, amount, transaction_date FROM ({JOURNAL_TRANSFERS})"
    assert_same_rows(
        store.read("bank_transactions"),
        run_sql(awkward, f"FROM bank_transactions UNION ALL {new_transactions_sql}"),
    )
    assert_same_rows(
        store.read("audit_logs"),
        run_sql(awkward, f"FROM audit_logs UNION ALL {new_audit_sql}"),
    )

    accounts_df = store.read("bank_accounts")
    assert_same_rows(
        accounts_df.drop("balance"),
        run_sql(awkward, "SELECT * EXCLUDE balance FROM bank_accounts"),
    )
    assert collect_tuples(accounts_df.selectExpr("sum(balance)")) == collect_tuples(
        run_sql(awkward, "SELECT sum(balance) FROM bank_accounts")
    )

    quarantine_df = store.read(transfers.QUARANTINE)
    assert_same_rows(
        quarantine_df.drop("reason"),
        run_sql(awkward, f"SELECT * EXCLUDE valid FROM {REQUESTS} WHERE NOT valid"),
    )
    reasons = {
        "missing_field",
        "amount_not_positive",
        "unknown_source",
        "unknown_destination",
        "unknown_initiator",
    }
    assert {reason for (reason,) in collect_tuples(quarantine_df, "reason")} == reasons


def test_request_is_posted_exactly_once_across_jobs(spark, source, output):
    write_ledger(
        source,
        bank_users=[make_user(1)],
        bank_accounts=[make_account(1, balance=1000), make_account(2)],
        transfer_requests=[make_transfer_request(5, 1, 2, 250)],
    )
    transfers.post_transfers(spark, source, output)
    append_table_file(
        source,
        "transfer_requests",
        [make_transfer_request(5, 1, 2, 250), make_transfer_request(4, 2, 1, 100)],
    )
    assert collect_tuples(post_transfers_in_order(spark, source, output)) == [
        (4, "committed", 150, 2, 2)
    ]
    balances = collect_tuples(
        transfers.post_transfers(spark, source, output), "account_id", "balance_after"
    )
    assert sorted(balances) == [(1, 850), (2, 150)]


def test_single_transfer_updates_balances_and_overdraft_preview_does_not(
    spark, source, output
):
    write_ledger(
        source,
        bank_users=[make_user(1)],
        bank_accounts=[make_account(1, balance=1000), make_account(3)],
    )
    request_df = transfers.create_transfer_request(spark, 1, 1, 3, 1, Decimal(250))
    ledger = Ledger(spark, source, tables={"transfer_requests": request_df})
    (entry,) = transfers.journal_transfers(spark, ledger, output).collect()
    (now,) = spark.sql("SELECT localtimestamp()").first()
    assert entry.transaction_date.microsecond == 0 and abs(
        now - entry.transaction_date
    ) < timedelta(hours=2)

    overdraft_request_df = transfers.create_transfer_request(
        spark, 2, 1, 3, 1, Decimal(10_000)
    )
    posted_ledger = (
        TableStore(spark, output)
        .ledger(source)
        .with_tables({"transfer_requests": overdraft_request_df})
    )
    preview = collect_tuples(transfers.preview_postings(spark, posted_ledger))
    assert sorted(preview) == [
        (1, 750, -10_000, -9250, True),
        (3, 250, 10_000, 10_250, False),
    ]
    assert sorted(
        collect_tuples(TableStore(spark, output).read("bank_accounts"), "balance")
    ) == [(250,), (750,)]


def test_screening_accepts_or_rejects_entire_batches(spark, awkward, output):
    transfers.screen_transfer_batches(spark, awkward, output)
    store = TableStore(spark, output)
    decisions_sql = f"SELECT r.* EXCLUDE valid, decision FROM {REQUESTS} r JOIN ({SCREEN_TRANSFER_BATCHES}) USING (batch_id)"
    expected_accepted = run_sql(
        awkward, f"{decisions_sql} WHERE decision = 'accepted'"
    ).drop_columns("decision")
    assert_same_rows(store.read(transfers.ACCEPTED_REQUESTS), expected_accepted)
    expected_rejected = run_sql(
        awkward, f"{decisions_sql} WHERE decision != 'accepted'"
    )
    assert_same_rows(
        store.read(transfers.REFUSED_REQUESTS).drop("reason"), expected_rejected
    )


def test_append_audit_preserves_existing_rows(spark, awkward, output):
    append_audit(spark, awkward, output)
    expected = run_sql(
        awkward,
        f"FROM audit_logs UNION ALL SELECT * EXCLUDE line_id FROM ({APPEND_AUDIT})",
    )
    assert_same_rows(TableStore(spark, output).read("audit_logs"), expected)


def test_rejected_lines_are_quarantined_unmodified(spark, awkward, output):
    inserts.load_transactions(spark, awkward, output)
    lines_sql = f"SELECT line_id, statement_id, target, payload, received_at, outcome FROM {TRANSACTION_LINES}"
    quarantine_df = TableStore(spark, output).read("bank_transactions_quarantine")
    assert_same_rows(
        quarantine_df, run_sql(awkward, f"{lines_sql} WHERE outcome != 'loaded'")
    )


def test_successive_loads_see_previously_stored_rows(spark, source, output):
    lines = [
        make_json_line(1, "bank_users", name="Made Up", email="made.up@example.com"),
        make_json_line(2, "bank_accounts", owner=8, bank_id=1, iban="ZZ8"),
        make_json_line(
            3, "bank_transactions", account_id=1, type_id=2, amount="12.345"
        ),
    ]
    write_ledger(source, bank_users=[make_user(7)], banks=[{"id": 1}], load_rows=lines)
    for job in (inserts.load_users, inserts.load_accounts, inserts.load_transactions):
        job(spark, source, output)
    new_lines = [
        make_json_line(4, "bank_users", name="Clash", email="MADE.UP@example.com"),
        make_json_line(5, "bank_users", name="", email=""),
    ]
    append_table_file(source, "load_rows", new_lines)
    outcomes = collect_tuples(
        inserts.load_users(spark, source, output), "line_id", "outcome", "id"
    )
    assert sorted(outcomes) == [
        (1, "loaded", 8),
        (4, "duplicate", None),
        (5, "loaded", 9),
    ]

    ledger = TableStore(spark, output).ledger()
    assert sorted(collect_tuples(ledger.users, "id")) == [(7,), (8,), (9,)]
    assert collect_tuples(ledger.accounts) == [
        (1, 8, 1, "active", date(2024, 1, 1), "ZZ8", 0, 0, 0, 0, 0)
    ]
    assert collect_tuples(ledger.transactions) == [
        (1, 1, 2, Decimal("12.35"), NOON, None)
    ]


def test_statement_is_loaded_or_quarantined_atomically(spark, source, output):
    def make_txn_line(line_id, statement_id, amount):
        return make_json_line(
            line_id,
            "bank_transactions",
            statement_id,
            account_id=1,
            type_id=1,
            amount=amount,
        )

    lines = [
        make_txn_line(1, 1, "5"),
        make_txn_line(2, 1, "6"),
        make_txn_line(3, 2, "7"),
        make_txn_line(4, 2, "seven"),
    ]
    inserts.load_statements_atomically(
        spark,
        write_ledger(source, bank_accounts=[make_account(1)], load_rows=lines),
        output,
    )
    append_table_file(
        source, "load_rows", [make_txn_line(5, 2, "8"), make_txn_line(6, 3, "9")]
    )
    inserts.load_statements_atomically(spark, source, output)

    store = TableStore(spark, output)
    stored_rows = collect_tuples(
        store.read(inserts.STATEMENT_ROWS), "line_id", "amount", "transaction_date"
    )
    assert sorted(stored_rows) == [(1, 5, NOON), (2, 6, NOON), (6, 9, NOON)]
    rejected_rows = collect_tuples(
        store.read(inserts.STATEMENT_QUARANTINE), "line_id", "outcome"
    )
    assert sorted(rejected_rows) == [
        (3, "statement_failed"),
        (4, "bad_value"),
        (5, "statement_closed"),
    ]


def test_upsert_users_preserves_other_columns_on_update_and_uses_defaults_on_insert(
    spark, source, output
):
    existing_user = make_user(
        1, sex="F", age=40, address="1 Made-up Way", start_date=date(2020, 2, 2)
    )
    lines = [
        make_json_line(1, "bank_users", name="Renamed", email="C1@example.com", age=9),
        make_json_line(2, "bank_users", name="New", email="new@example.com"),
    ]
    upsert_users(
        spark, write_ledger(source, bank_users=[existing_user], load_rows=lines), output
    )
    assert sorted(collect_tuples(TableStore(spark, output).ledger().users)) == [
        (1, "Renamed", "F", 40, "c1@example.com", None, None, date(2020, 2, 2)),
        (2, "New", None, None, "new@example.com", None, None, date(2024, 1, 1)),
    ]


def test_late_arriving_quote_does_not_overwrite_newer_quote(spark, tmp_path, output):
    for line_id, price in [(9, 20), (3, 10)]:
        quote = make_json_line(
            line_id, "stock_market", id=1, stock_name="Stock", unit_value=price
        )
        merged_df = upsert_stock_quotes(
            spark, write_ledger(tmp_path / f"feed-{line_id}", load_rows=[quote]), output
        )
    assert collect_tuples(merged_df, "unit_value") == [(20,)]


def test_revaluation_zeroes_stock_value_for_accounts_without_holdings(
    spark, source, output
):
    revalue_holdings(
        spark,
        write_ledger(
            source, bank_accounts=[make_account(1, stock_value=70, balance=5)]
        ),
        output,
    )
    assert collect_tuples(
        TableStore(spark, output).read("bank_accounts"), "stock_value", "balance"
    ) == [(0, 5)]


def test_integrity_load_quarantines_orphans_and_records_failing_columns(
    spark, awkward, output
):
    load_ledger_with_integrity(spark, awkward, output)
    store = TableStore(spark, output)
    assert check_foreign_keys(spark, store.ledger()).isEmpty()
    failing_columns = {
        columns
        for (columns,) in collect_tuples(
            store.read("bank_transactions_orphans"), "failing_columns"
        )
    }
    assert failing_columns == {"account_id", "type_id", "account_id,type_id"}


def test_query_layout_enables_partition_pruning_and_sorts_within_files(
    spark, awkward, output, capsys
):
    layout.write_query_layout(spark, awkward, output)
    stored_df = TableStore(spark, output).read("bank_transactions")
    original_df = Ledger(spark, awkward).transactions
    assert_same_rows(stored_df.select(original_df.columns), original_df)

    stored_df.filter("month = '2024-03' AND type_id = 2").explain("formatted")
    (filters,) = (
        text
        for text in capsys.readouterr().out.splitlines()
        if text.startswith("PartitionFilters")
    )
    assert "2024-03" in filters and "type_id" in filters
    for table, sort_key in [
        ("bank_transactions", "account_id"),
        ("bank_accounts", "owner"),
    ]:
        values_per_file = [
            pq.ParquetFile(path).read()[sort_key].to_pylist()
            for path in output.glob(f"data/*{table}-*/**/*.parquet")
        ]
        assert values_per_file and all(
            values == sorted(values) for values in values_per_file
        )


def test_monthly_increment_is_idempotent_and_merges_late_rows(spark, source, output):
    write_ledger(
        source,
        bank_accounts=[make_account(1)],
        bank_transactions=[make_transaction(1, 1, 2, 10)],
    )
    refresh_monthly_summary(spark, source, output)
    append_table_file(source, "bank_transactions", [make_transaction(2, 1, 2, 4)])
    store = TableStore(spark, output)
    for up_to_id in (1, 2, 2, 1):
        merge_monthly_increment(store, Ledger(spark, source), up_to_id)
    assert collect_tuples(store.read(MONTHLY_SUMMARY)) == [
        (1, "2024-01", 2, 2, 14, 4, 10)
    ]


def test_loads_and_postings_preserve_partition_pruning_for_reports(
    spark, source, output, capsys
):
    write_ledger(
        source,
        bank_users=[make_user(1)],
        bank_accounts=[make_account(1)],
        bank_transactions=[
            make_transaction(1, 1, 2, 10),
            make_transaction(2, 1, 1, 99),
        ],
        transfer_requests=[make_transfer_request(1, 1, 1, 7)],
    )
    serve_reports_from_live_ledger(spark, source, output)
    files_before = set(TableStore(spark, output).ledger().transactions.inputFiles())
    late_line = make_json_line(
        1,
        "bank_transactions",
        account_id=1,
        type_id=2,
        amount=5,
        transaction_date="2023-11-30 23:59:59",
    )
    append_table_file(source, "load_rows", [late_line])
    volumes_df = serve_reports_from_live_ledger(spark, source, output).filter(
        "report = 'top_customers_by_volume'"
    )
    assert sorted(collect_tuples(volumes_df, "stage", "total_amount")) == [
        ("current", 121),
        ("stored", 109),
    ]

    ledger = TableStore(spark, output).ledger()
    (new_file,) = set(ledger.transactions.inputFiles()) ^ files_before
    assert "/month=2023-11/type_id=2/" in new_file
    report_df = top_depositors(spark, ledger)
    report_df.explain("formatted")
    plan = capsys.readouterr().out.splitlines()
    assert any(
        text.startswith("PartitionFilters") and "type_id" in text for text in plan
    )
    assert collect_tuples(report_df, "txn_count", "total_amount") == [(2, 15)]


def test_screening_rerun_preserves_decisions_for_posted_batches(spark, source, output):
    requests = [
        make_transfer_request(1, 1, 2, 60),
        make_transfer_request(2, 2, 1, 50),
        make_transfer_request(3, 1, 2, 999),
    ]
    accounts = [make_account(1, balance=100), make_account(2)]
    write_ledger(
        source,
        bank_users=[make_user(1)],
        bank_accounts=accounts,
        transfer_requests=requests,
    )

    def run_screening():
        decisions_df = transfers.screen_transfer_batches(spark, source, output)
        return sorted(
            collect_tuples(decisions_df, "batch_id", "request_count", "decision")
        )

    assert run_screening() == [
        (1, 1, "accepted"),
        (2, 1, "overdraft"),
        (3, 1, "overdraft"),
    ]
    accepted_df = TableStore(spark, output).read(transfers.ACCEPTED_REQUESTS)
    transfers.post_transfers(
        spark, Ledger(spark, source, tables={"transfer_requests": accepted_df}), output
    )
    assert run_screening() == [
        (1, 1, "accepted"),
        (2, 1, "accepted"),
        (3, 1, "overdraft"),
    ]
    assert sorted(
        collect_tuples(
            TableStore(spark, output).read(transfers.ACCEPTED_REQUESTS), "request_id"
        )
    ) == [(1,), (2,)]


def test_end_to_end_rerun_posts_new_requests(spark, source, output):
    write_ledger(
        source,
        bank_users=[make_user(1)],
        bank_accounts=[make_account(1), make_account(2)],
    )
    run_ledger_end_to_end(spark, source, output)
    append_table_file(source, "transfer_requests", [make_transfer_request(1, 1, 2, 5)])
    totals = collect_tuples(
        run_ledger_end_to_end(spark, source, output),
        "stage",
        "txn_count",
        "overdrawn_accounts",
    )
    assert totals == [("loaded", 0, 0), ("posted", 1, 1)]


def test_initial_totals_record_max_ids_so_posting_avoids_table_scan(
    spark, source, output, monkeypatch
):
    write_ledger(
        source,
        bank_users=[make_user(1)],
        bank_accounts=[make_account(1), make_account(2)],
        bank_transactions=[make_transaction(id, 1, 2, 5) for id in (7, None, 7, 3)],
        transfer_requests=[make_transfer_request(1, 1, 2, 5)],
    )
    max_ids = []

    def capture_max_ids(store, ledger):
        max_ids.extend(
            store.progress(f"{table}.id")
            for table in ("bank_transactions", "audit_logs")
        )

    monkeypatch.setattr("ledgerlake.plans.end_to_end.publish_reports", capture_max_ids)
    assert collect_tuples(
        run_ledger_end_to_end(spark, source, output), "txn_count", "audit_count"
    ) == [(4, 0), (5, 1)]
    assert collect_tuples(
        TableStore(spark, output).read(transfers.JOURNAL), "transaction_id", "audit_id"
    ) == [(8, 1)]
    assert max_ids == [7, 0]


def test_detail_repair_handles_null_keys_and_duplicate_ids(spark, source, output):
    transactions = [
        (1, 2, 10),
        (2, 2, None),
        (None, 2, 30),
        (4, 1, 40),
        (4, 1, 40),
        (5, 3, 50),
        (6, None, 60),
    ]
    details = [
        (4, 1, 10),
        (4, 1, 10),
        (4, 9, 11),
        (5, 2, None),
        (7, None, 30),
        (None, 1, 10),
        (8, 6, 60),
    ]
    write_ledger(
        source,
        bank_transactions=[
            make_transaction(id, 1, type_id, amount)
            for id, type_id, amount in transactions
        ],
        transaction_details=[
            make_transaction(id, 1, 2, amount, transaction_id=txn_id, kind="deposit")
            for id, txn_id, amount in details
        ],
    )
    result_df = repair_transaction_details(spark, source, output)
    assert Counter(
        collect_tuples(result_df, "transaction_id", "detail_id", "action", "amount")
    ) == Counter(
        [
            (1, 4, "kept", 10),
            (1, 4, "kept", 10),
            (9, 4, "corrected", 10),
            (2, 5, "kept", None),
        ]
        + [
            (None, 7, "removed", 30),
            (1, None, "removed", 10),
            (6, 8, "removed", 60),
            (5, None, "unrepairable", 50),
        ]
        + [(None, 9, "created", 30), (4, 10, "created", 40), (4, 11, "created", 40)]
    )
    store = TableStore(spark, output)
    assert sorted(collect_tuples(store.ledger().details, "id")) == [
        (4,),
        (4,),
        (4,),
        (5,),
        (9,),
        (10,),
        (11,),
    ]
    assert sorted(collect_tuples(store.read(DETAIL_QUARANTINE), "amount", "id")) == [
        (10, None),
        (11, 4),
        (30, 7),
        (60, 8),
    ]
    assert store.read(DETAIL_QUARANTINE).columns == [
        *store.ledger().details.columns,
        "action",
    ]
    assert collect_tuples(store.read(UNREPAIRABLE_TRANSFERS)) == [(5, 50, NOON)]


def test_repairs_archive_removed_rows_and_remap_foreign_keys(spark, source, output):
    def make_detail(id, kind, amount):
        return {
            **make_transaction(id, 1, 3, amount),
            "transaction_id": 1,
            "kind": kind,
            "user_destination_id": 2,
        }

    write_ledger(
        source,
        bank_users=[
            make_user(1),
            make_user(2, email="C1@éxample.com", age=40, start_date=date(2020, 1, 1)),
        ],
        bank_accounts=[
            make_account(1, owner=2, balance=3, stock_value=4),
            make_account(2, owner=9),
        ],
        bank_transactions=[
            make_transaction(1, 1, 3, 10),
            make_transaction(2, 1, 1, 20),
            make_transaction(3, 1, 3, 30),
        ],
        transaction_details=[
            make_detail(5, "Transfer", 10),
            make_detail(6, "transfer", 11),
            make_detail(7, "transfer", 10),
        ],
        audit_logs=[
            {"id": 1, "user_id": 2, "type": "SIGN_IN", "transaction_date": NOON}
        ],
    )
    assert set(
        collect_tuples(
            repair_transaction_details(spark, source, output),
            "detail_id",
            "action",
            "amount",
            "rate",
        )
    ) == {
        (5, "removed", 10, None),
        (6, "corrected", 10, None),
        (7, "removed", 10, None),
        (8, "created", 20, 1),
        (None, "unrepairable", 30, None),
    }
    expected_survivor = (
        1,
        "Customer 1",
        "c1@example.com",
        date(2020, 1, 1),
        None,
        40,
        None,
        None,
        2,
        1,
        7,
        1,
        1,
    )
    assert collect_tuples(merge_duplicate_customers(spark, source, output)) == [
        expected_survivor
    ]

    store = TableStore(spark, output)
    assert sorted(collect_tuples(store.read(DETAIL_QUARANTINE), "id", "amount")) == [
        (5, 10),
        (6, 11),
        (7, 10),
    ]
    assert sorted(
        collect_tuples(store.ledger().details, "id", "amount", "user_destination_id")
    ) == [(6, 10, 1), (8, 20, None)]
    assert sorted(collect_tuples(store.ledger().accounts, "id", "owner")) == [
        (1, 1),
        (2, 9),
    ]
    assert (
        collect_tuples(store.read(ABSORBED_CUSTOMERS), "id", "survivor_id") == [(2, 1)]
        and "audit_logs" not in store
    )

    append_table_file(
        source,
        "load_rows",
        [make_json_line(1, "bank_users", name="New", email="new@example.com")],
    )
    assert collect_tuples(inserts.load_users(spark, source, output), "id") == [(3,)]
