"""Tests that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import json
import random
import shutil
import threading
import time
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerlake import Ledger, TableStore
from ledgerlake.jobs import all_jobs
from ledgerlake.loading.inserts import load_transactions
from ledgerlake.sources.store import Merge
from ledgerlake.streaming.alerts import (
    AUDIT_GAPS,
    stream_activity_bursts,
    stream_audit_gaps,
    stream_suspicious_transactions,
)
from ledgerlake.streaming.figures import DAILY_KPIS, stream_daily_kpis
from ledgerlake.streaming.runner import Pace, run_stream
from tests.awkward import generate_edge_case_tables
from tests.support import (
    NOON,
    make_account,
    assert_same_rows,
    append_table_file,
    equivalent_sql,
    line,
    run_sql,
    stopping_at,
    make_transaction,
    make_transfer_request,
    collect_tuples,
    make_user,
    write_ledger,
)

STREAMED_TABLES = ("bank_transactions", "audit_logs", "load_rows", "transfer_requests")
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.mark.parametrize(
    "job", [job for name, job in all_jobs().items() if name.startswith("stream_")]
)
def test_stream_matches_batch_result_with_out_of_order_input_and_crashes(
    spark, tmp_path, job
):
    source = tmp_path / "source"
    output = tmp_path / "output"
    tables = generate_edge_case_tables(seed=1)
    for name, rows in tables.items():
        random.Random(0).shuffle(rows)
        for chunk in (rows[0::3], rows[1::3]) if name in STREAMED_TABLES else (rows,):
            append_table_file(source, name, chunk)

    # Crash twice: after the first batch is published but before Spark checkpoints it,
    # then after the second batch is written but before it is published.
    for fail_after_publish in (True, False):
        with stopping_at(1, fail_after_publish), pytest.raises(
            StreamingQueryException, match="raise Stop"
        ):
            job(spark, source, output, pace=ONE_FILE_PER_BATCH)
    for name in STREAMED_TABLES:
        append_table_file(source, name, tables[name][2::3])
    assert_same_rows(
        job(spark, source, output, pace=ONE_FILE_PER_BATCH),
        run_sql(source, equivalent_sql(job)),
    )


def test_late_row_merges_bursts_across_month_boundary(spark, tmp_path):
    def make_transactions_at(*minutes):
        return [
            make_transaction(
                minute, 1, 1, 1, datetime(2024, 2, 1) + timedelta(minutes=minute)
            )
            for minute in minutes
        ]

    source = write_ledger(
        tmp_path / "source",
        bank_transactions=make_transactions_at(
            -32, -22, -12, 8, 18, 28, 90_000, 90_001, 90_002
        ),
    )
    assert (
        collect_tuples(
            stream_activity_bursts(spark, source, tmp_path / "output"), "txn_count"
        )
        == [(3,)] * 3
    )
    append_table_file(source, "bank_transactions", make_transactions_at(-2))
    assert sorted(
        collect_tuples(
            stream_activity_bursts(spark, source, tmp_path / "output"), "txn_count"
        )
    ) == [(3,), (7,)]


def test_late_audit_row_resolves_gap_and_rewrites_only_affected_partition(
    spark, tmp_path
):
    output = tmp_path / "output"
    june = datetime(2024, 6, 1)
    source = write_ledger(
        tmp_path / "source",
        bank_transactions=[
            make_transaction(1, 1, 2, 5),
            make_transaction(2, 1, 2, 5, june),
        ],
    )
    assert stream_audit_gaps(spark, source, output).count() == 2
    june_files = TableStore(spark, output).read(AUDIT_GAPS, ["2024-06"]).inputFiles()

    append_table_file(
        source,
        "audit_logs",
        [
            {
                "id": 1,
                "user_id": 1,
                "type": "deposit",
                "amount": 5,
                "transaction_date": NOON,
            }
        ],
    )
    assert collect_tuples(
        stream_audit_gaps(spark, source, output), "transaction_date", "status"
    ) == [(june, "unaudited")]
    assert (
        TableStore(spark, output).read(AUDIT_GAPS, ["2024-06"]).inputFiles()
        == june_files
    )


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "source" / "bank_transactions.parquet").mkdir(parents=True)
    assert stream_daily_kpis(spark, tmp_path / "source", tmp_path / "output").isEmpty()
    append_table_file(
        tmp_path / "source", "bank_transactions", [make_transaction(1, 1, 2, 5)]
    )
    assert collect_tuples(
        stream_daily_kpis(spark, tmp_path / "source", tmp_path / "output"),
        "deposit_total",
    ) == [(5,)]


def test_stream_restart_fails_with_changed_parameters_or_missing_checkpoint(
    spark, tmp_path
):
    source = write_ledger(
        tmp_path / "source", bank_transactions=[make_transaction(1, 1, 2, 5)]
    )
    stream_daily_kpis(spark, source, tmp_path / "output")
    with pytest.raises(ValueError, match="was built with"):
        stream_daily_kpis(spark, source, tmp_path / "output", large=1)

    shutil.copytree(
        tmp_path / "output",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("checkpoints"),
    )
    with pytest.raises(RuntimeError, match="checkpoint"):
        stream_daily_kpis(spark, source, tmp_path / "restored")


def test_polling_stream_processes_new_files_while_running(spark, tmp_path):
    source = write_ledger(tmp_path / "source")
    output = tmp_path / "output"

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while TableStore(spark, output).progress(DAILY_KPIS) != batch_id:
            assert time.monotonic() < deadline
            time.sleep(0.1)

    stream_thread = threading.Thread(
        target=lambda: stream_daily_kpis(
            spark, source, output, pace=Pace(poll_interval="0.2 seconds")
        )
    )
    stream_thread.start()
    try:
        wait_for_batch(0)
        append_table_file(source, "bank_transactions", [make_transaction(1, 1, 2, 5)])
        wait_for_batch(1)
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()
    assert collect_tuples(TableStore(spark, output).read(DAILY_KPIS), "txn_count") == [
        (1,)
    ]


def test_fraud_stream_restart_fails_with_changed_thresholds(spark, tmp_path):
    source = write_ledger(tmp_path / "source")
    stream_suspicious_transactions(spark, source, tmp_path / "output")
    with pytest.raises(ValueError, match="was built with"):
        stream_suspicious_transactions(spark, source, tmp_path / "output", large=1)


def test_stream_rejects_stored_table_or_supplied_dataframe_as_source(
    spark, empty, tmp_path
):
    load_transactions(spark, empty, tmp_path)
    ledger_with_override = Ledger(
        spark, empty, tables={"bank_transactions": Ledger(spark, empty).transactions}
    )
    for args in ((empty, tmp_path), (ledger_with_override,)):
        with pytest.raises(ValueError, match="stored or supplied"):
            stream_suspicious_transactions(spark, *args)


def activity(account_ids, start_id):
    """Build three transactions, a transfer request and a stock quote per account, keyed by table name."""
    txn_specs = [
        (account_id, type_id, NOON + timedelta(minutes=n))
        for account_id in account_ids
        for n, type_id in enumerate([1, 1, 2])
    ]
    quotes = [
        json.dumps({"id": account_id, "unit_value": start_id})
        for account_id in account_ids
    ]
    return {
        "bank_transactions": [
            make_transaction(id, *spec[:2], 600, spec[2])
            for id, spec in enumerate(txn_specs, start_id)
        ],
        "transfer_requests": [
            make_transfer_request(start_id + account_id, account_id, 1, 5)
            for account_id in account_ids
        ],
        "load_rows": [
            line(id, "stock_market", quote) for id, quote in enumerate(quotes, start_id)
        ],
    }


@pytest.mark.parametrize(
    "name",
    [
        "stream_activity_bursts",
        "stream_withdrawal_velocity",
        "stream_monthly_deposits",
        "stream_audit_gaps",
        "stream_post_transfers",
        "stream_withdrawal_profiles",
        "stream_portfolio_values",
    ],
)
def test_rows_written_per_batch_do_not_grow_with_state_size(spark, tmp_path, name):
    job, written_counts = all_jobs()[name], []
    for account_ids in (range(1, 11), range(1, 101)):
        source, output = (
            tmp_path / f"source-{len(account_ids)}",
            tmp_path / f"output-{len(account_ids)}",
        )
        history = activity(account_ids, 1)
        history["bank_transactions"] += [
            make_transaction(900 + id, id, 3, id, NOON + timedelta(days=1))
            for id in account_ids
        ]
        write_ledger(
            source,
            bank_users=[make_user(1)],
            bank_accounts=[make_account(id) for id in account_ids],
            stock_market=[{"id": id, "unit_value": 3} for id in account_ids],
            holdings=[
                {"id": id, "account_id": id, "stock_market_id": id, "nb_shares": 2}
                for id in account_ids
            ],
            **history,
        )
        job(spark, source, output)
        files_before = set(output.glob("data/**/*.parquet"))
        for table, rows in activity([2, 3], 5000).items():
            append_table_file(source, table, rows)
        assert_same_rows(
            job(spark, source, output), run_sql(source, equivalent_sql(job))
        )
        written_counts.append(
            sum(
                pq.read_metadata(path).num_rows
                for path in set(output.glob("data/**/*.parquet")) - files_before
            )
        )
    assert 0 < written_counts[0] == written_counts[1] < 12


def test_increment_file_count_stays_bounded_over_100_batches(spark, tmp_path):
    for id in range(100):
        append_table_file(
            tmp_path / "source",
            "bank_transactions",
            [make_transaction(id, id % 3, 1 + id % 2, 1)],
        )
    store = TableStore(spark, tmp_path / "output")
    file_counts = []
    merge_spec = Merge(["account_id", "type_id"], {"amount": "sum(amount)"})

    def process_batch(txn, batch_df):
        txn.increment(
            "sums",
            batch_df.select(*merge_spec.keys, "amount"),
            merge_spec,
            batch_df.type_id,
        )
        file_counts.append(
            len(store.increments("sums").inputFiles()) if "sums" in store else 0
        )

    run_stream(
        store,
        "sums",
        Ledger(spark, tmp_path / "source").stream("bank_transactions", 1),
        process_batch,
        ONE_FILE_PER_BATCH,
    )
    assert len(file_counts) == 100 and max(file_counts) < 16
    assert sorted(collect_tuples(store.read("sums", ["1"]))) == [
        (0, 1, 17),
        (1, 1, 16),
        (2, 1, 17),
    ]
