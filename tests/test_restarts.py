"""Test that jobs that write tables can be interrupted or rerun without losing or duplicating data."""

import itertools

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ledgerlake import Ledger, TableStore
from ledgerlake.jobs import all_jobs
from ledgerlake.plans import report_suite
from ledgerlake.plans.database import create_ledger_database
from ledgerlake.plans.report_suite import SUITE, run_report_suite
from tests.support import (
    Stop,
    assert_same_rows,
    equivalent_sql,
    run_sql,
    stopping_at,
    make_transaction,
    collect_tuples,
    write_ledger,
    write_rows,
)

JOBS = all_jobs()
SINGLE_COMMIT_JOBS = [
    "load_users",
    "load_accounts",
    "load_cards",
    "load_transactions",
    "load_statements_atomically",
    "write_query_layout",
    "post_transfers",
    "journal_transfers",
    "screen_transfer_batches",
    "apply_balance_deltas",
    "append_audit",
    "merge_duplicate_customers",
]
# These jobs report no changes on a rerun, so the returned result may differ from the first run's.
NATURALLY_IDEMPOTENT_JOBS = [
    "upsert_users",
    "upsert_stock_quotes",
    "revalue_holdings",
    "repair_transaction_details",
]
MULTI_COMMIT_JOBS = {
    "refresh_monthly_summary": 2,
    "load_ledger_with_integrity": 4,
    "run_ledger_end_to_end": 7,
}


def checksum_stored_tables(spark, output):
    """Return each stored table's row count and checksum, excluding columns that only describe the last run."""
    store = TableStore(spark, output)
    tables = {
        name: store.read(name).drop("action", "changed") for name in store.tables()
    }
    return {
        name: df.select(count("*"), F.sum(F.hash("*"))).first()
        for name, df in tables.items()
    }


@pytest.mark.parametrize("name", SINGLE_COMMIT_JOBS + NATURALLY_IDEMPOTENT_JOBS)
def test_job_is_atomic_and_idempotent(spark, awkward, tmp_path, name):
    job = JOBS[name]
    expected = run_sql(awkward, equivalent_sql(JOBS[name]))
    with stopping_at(1), pytest.raises(Stop):
        job(spark, awkward, tmp_path)
    assert TableStore(spark, tmp_path).tables() == []

    assert_same_rows(job(spark, awkward, tmp_path), expected)
    checksums = checksum_stored_tables(spark, tmp_path)
    rerun_result = job(spark, awkward, tmp_path)
    assert checksum_stored_tables(spark, tmp_path) == checksums
    if name in SINGLE_COMMIT_JOBS:
        assert_same_rows(rerun_result, expected)


@pytest.mark.parametrize(("name", "publication"), MULTI_COMMIT_JOBS.items())
def test_multi_commit_job_completes_after_repeated_crashes(
    spark, awkward, tmp_path, name, publication
):
    for attempt in itertools.count():
        assert attempt < 10, "the runs make no progress"
        try:
            with stopping_at(publication):
                result = JOBS[name](spark, awkward, tmp_path)
            break
        except Stop:
            continue
    assert attempt >= 2
    assert_same_rows(result, run_sql(awkward, equivalent_sql(JOBS[name])))
    with stopping_at(1):
        assert_same_rows(JOBS[name](spark, awkward, tmp_path), result)


def test_report_suite_resumes_after_crash_and_recomputes_on_new_input(
    spark, awkward, empty, tmp_path, monkeypatch
):
    def kpi_dashboard(spark, source):
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(
            report_suite, "REPORTS", (*report_suite.REPORTS[:-1], kpi_dashboard)
        )
        run_report_suite(spark, awkward, tmp_path)
    store = TableStore(spark, tmp_path)
    assert len(store.tables()) == 8 and store.progress(SUITE) is None

    run_report_suite(spark, awkward, tmp_path)
    store = TableStore(spark, tmp_path)
    assert store.progress(SUITE) and store.superseded_folders() == []
    for report in report_suite.REPORTS:
        assert_same_rows(
            store.read(report.__name__), run_sql(awkward, equivalent_sql(report))
        )

    assert_same_rows(
        run_report_suite(spark, empty, tmp_path),
        run_sql(empty, equivalent_sql(run_report_suite)),
    )


def test_create_database_rerun_adds_only_missing_data(spark, awkward, tmp_path):
    ledger = Ledger(spark, awkward)
    create_ledger_database(
        spark,
        ledger.with_tables({"bank_users": ledger.users.filter("id < 9")}),
        tmp_path,
        database="bank",
    )
    try:
        for _ in range(2):
            counts = create_ledger_database(spark, ledger, tmp_path, database="bank")
            assert_same_rows(
                counts, run_sql(awkward, equivalent_sql(create_ledger_database))
            )
        assert len(spark.catalog.listTables("bank")) == 13
        assert sorted(collect_tuples(spark.table("bank.transaction_type"))) == [
            (1, "Withdrawal"),
            (2, "Deposit"),
            (3, "Transfer"),
        ]
        assert_same_rows(spark.table("bank.bank_users"), ledger.users)
        columns = "id, transaction_id, amount, rate, transaction_date"
        withdrawals_sql = (
            f"SELECT {columns} FROM transaction_details WHERE kind = 'withdrawal'"
        )
        assert_same_rows(
            spark.table("bank.withdrawal"), run_sql(awkward, withdrawals_sql)
        )
    finally:
        spark.sql("DROP DATABASE bank CASCADE")


def test_report_suite_detects_rewritten_file_and_filtered_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(report_suite, "REPORTS", (report_suite.kpi_dashboard,))
    source = write_ledger(
        tmp_path / "source",
        bank_transactions=[make_transaction(1, 1, 2, 5), make_transaction(2, 1, 2, 6)],
    )

    def compute_total_amount(ledger):
        run_report_suite(spark, ledger, tmp_path / "output")
        return dict(
            collect_tuples(TableStore(spark, tmp_path / "output").read("kpi_dashboard"))
        )["total_amount"]

    assert compute_total_amount(source) == "11.00"
    (file,) = (source / "bank_transactions.parquet").iterdir()
    write_rows(
        file,
        "bank_transactions",
        [make_transaction(1, 1, 2, 5), make_transaction(2, 1, 2, 7)],
    )
    assert compute_total_amount(source) == "12.00"
    filtered_df = Ledger(spark, source).transactions.filter("id = 1")
    assert (
        compute_total_amount(
            Ledger(spark, source, tables={"bank_transactions": filtered_df})
        )
        == "5.00"
    )
