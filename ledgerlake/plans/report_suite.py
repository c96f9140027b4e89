"""Publishing the nine standard reports from one state of the ledger."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.model import ACCOUNTS, TRANSACTIONS, USERS
from ledgerlake.monitoring.outliers import withdrawal_outliers
from ledgerlake.monitoring.rules import suspicious_transactions
from ledgerlake.monitoring.shifts import monthly_behaviour_shifts
from ledgerlake.operators.frames import union_by_name
from ledgerlake.operators.threads import side_by_side
from ledgerlake.reports.accounts import account_ranking, transactions_with_owner
from ledgerlake.reports.customers import top_customers_by_volume, top_depositors
from ledgerlake.reports.trends import kpi_dashboard, monthly_deposit_trend
from ledgerlake.sources.activity import SummedLedger
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import Output, scratch_scope
from ledgerlake.sources.store import TableStore

REPORTS = (
    transactions_with_owner,
    top_customers_by_volume,
    top_depositors,
    monthly_deposit_trend,
    account_ranking,
    suspicious_transactions,
    withdrawal_outliers,
    monthly_behaviour_shifts,
    kpi_dashboard,
)
SUITE = "report_suite"


def _fingerprint(ledger: Ledger) -> str:
    """Identifies the state of the tables that the reports read. A table of unknown version always counts as new."""
    return " ".join(
        ledger.version(table.name) or uuid4().hex
        for table in (USERS, ACCOUNTS, TRANSACTIONS)
    )


def publish_reports(store: TableStore, ledger: Ledger) -> None:
    """Write each report to a table of its name, unless it was already written from this state of the ledger.

    ``store.progress(SUITE)`` is set only while all nine stored reports come from the same state.
    """
    state = _fingerprint(ledger)

    def publish(report, summed: Ledger) -> None:
        with store.change() as change:
            change.replace(report.__name__, report(store.spark, summed))
            change.record(report.__name__, state)
            change.record(SUITE, None)

    if outdated := [
        report for report in REPORTS if store.progress(report.__name__) != state
    ]:
        with scratch_scope(store.spark), side_by_side() as start:
            summed = SummedLedger(ledger)
            for report in outdated:
                start(publish, report, summed)
    if store.progress(SUITE) != state:
        with store.change() as change:
            change.record(SUITE, state)


def run_report_suite(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish the nine standard reports and count the rows of each as read back.

    A restarted run skips the finished reports, provided that the input hasn't changed meanwhile.
    """
    store = TableStore(spark, output)
    publish_reports(store, store.ledger(source))
    return union_by_name(
        store.read(report.__name__).selectExpr(
            f"'{report.__name__}' AS report",
            f"{position} AS position",
            "count(*) AS row_count",
        )
        for position, report in enumerate(REPORTS, start=1)
    )
