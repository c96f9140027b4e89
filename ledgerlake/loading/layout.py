"""Partitioning and sort orders that replace indexes on date, type, account and owner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from ledgerlake.model import ACCOUNTS, TIME, TOTAL, TRANSACTIONS
from ledgerlake.operators.aggregates import (
    count,
    maximum,
    merge_summaries,
    minimum,
    summarise,
)
from ledgerlake.operators.frames import select_and_cast
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import Output
from ledgerlake.sources.store import Change, TableLayout, TableStore
from ledgerlake.sources.views import volume

_BY_MONTH_AND_TYPE = TableLayout(
    {"month": "left(string(date(transaction_date)), 7)", "type_id": "type_id"},
    ["account_id", "transaction_date", "id"],
)
_BY_OWNER = TableLayout(order=["owner", "id"])


def arrange(change: Change, ledger: Ledger) -> None:
    """Rewrite transactions and accounts in the query layout, which later loads and postings preserve."""
    for table, layout in ((TRANSACTIONS, _BY_MONTH_AND_TYPE), (ACCOUNTS, _BY_OWNER)):
        change.arrange(table.name, layout)
        change.replace(table.name, ledger.table(table.name))


def write_query_layout(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write transactions and accounts in the query layout, then summarise the written data by month and type.

    Transactions are partitioned by month and type, enabling partition pruning on either column. Each
    partition is sorted by account, and accounts are sorted by owner, so lookups can skip most of a
    file using Parquet min/max statistics. Every job that reads this store's ledger benefits from the
    layout, and jobs that write to it preserve it.
    """
    store = TableStore(spark, output)
    with store.change() as change:
        arrange(change, store.ledger(source))

    partition_cols = list(_BY_MONTH_AND_TYPE.folders)
    measures = {
        **volume(),
        "first_at": minimum("transaction_date"),
        "last_at": maximum("transaction_date"),
    }
    per_account = summarise(
        store.read(TRANSACTIONS.name), [*partition_cols, "account_id"], measures
    ).join(
        store.read(ACCOUNTS.name).selectExpr("id AS account_id", "owner"),
        "account_id",
        "left",
    )
    measures["account_count"] = count()
    per_owner = merge_summaries(
        per_account.withColumn("account_count", lit(1)),
        [*partition_cols, "owner"],
        measures,
    )
    measures["owner_count"] = count()
    return select_and_cast(
        merge_summaries(
            per_owner.withColumn("owner_count", isnotnull("owner").cast("int")),
            partition_cols,
            measures,
        ),
        f"month string, type_id bigint, txn_count bigint, total_amount {TOTAL}, account_count bigint, "
        f"owner_count bigint, first_at {TIME}, last_at {TIME}",
    )
