"""Serve reports from a ledger whose partition layout is preserved as rows are loaded and posted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.loading.inserts import insert_lines
from ledgerlake.loading.layout import arrange
from ledgerlake.model import AUDIT_LOGS, TRANSACTION_LINES, USERS
from ledgerlake.operators.frames import union_by_name
from ledgerlake.posting.transfers import post_pending
from ledgerlake.reports.customers import top_customers_by_volume, top_depositors
from ledgerlake.reports.trends import monthly_deposit_trend
from ledgerlake.sources.ledger import Source
from ledgerlake.sources.scratch import Output
from ledgerlake.sources.store import TableStore

# Maps each report to the key column that identifies its rows.
_REPORT_KEY_COLUMNS = {
    top_depositors: "user_id",
    top_customers_by_volume: "user_id",
    monthly_deposit_trend: "month",
}


def _publish_reports(store: TableStore, stage: str) -> None:
    ledger = store.ledger()
    with store.change() as change:
        for report in _REPORT_KEY_COLUMNS:
            change.replace(f"{stage}_{report.__name__}", report(store.spark, ledger))


def serve_reports_from_live_ledger(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Store the ledger by month, type and account, load and post both feeds, and publish reports before and after.

    New transactions add files only to their own month and type partitions, and the two deposit reports prune
    all other types. Each report is saved in full as ``stored_<name>`` and ``current_<name>``. Subsequent runs
    ingest new feed rows and refresh the current reports.
    """
    store = TableStore(spark, output)
    if f"stored_{top_depositors.__name__}" not in store:
        with store.change() as change:
            change.seed(ledger := store.ledger(source), USERS, AUDIT_LOGS)
            arrange(change, ledger)
        _publish_reports(store, "stored")
    insert_lines(store, source, TRANSACTION_LINES)
    post_pending(store, source)
    _publish_reports(store, "current")
    return union_by_name(
        store.read(f"{stage}_{report.__name__}").selectExpr(
            f"'{stage}' AS stage",
            f"'{report.__name__}' AS report",
            f"string({key_column}) AS subject",
            "txn_count",
            "total_amount",
        )
        for stage in ("stored", "current")
        for report, key_column in _REPORT_KEY_COLUMNS.items()
    )
