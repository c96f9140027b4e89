"""End-to-end pipeline: load, report, post, and reconcile with control totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerlake.functions.money import exceeds_overdraft_limit
from ledgerlake.model import ACCOUNTS, AUDIT_LOGS, TOTAL, TRANSACTIONS, USERS
from ledgerlake.operators.frames import select_and_cast, union_by_name
from ledgerlake.plans.report_suite import publish_reports
from ledgerlake.posting.transfers import post_pending, get_unprocessed_requests
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import Output
from ledgerlake.sources.store import Change, TableStore

CONTROL_TOTALS = "control_totals"
STAGES_DONE = "end_to_end"

# Tables for which posting generates new row ids.
_GENERATED_ID_TABLES = (TRANSACTIONS.name, AUDIT_LOGS.name)


def control_totals(
    ledger: Ledger, stage: str, max_ids: Observation | None = None
) -> DataFrame:
    """Return one row of counts and sums for reconciling two ledger snapshots.

    If given, ``max_ids`` observes the maximum transaction and audit ids in the same pass, keyed by table name.
    """
    metrics_df = union_by_name(
        [
            ledger.users.selectExpr("1 AS user_count"),
            ledger.accounts.select(
                lit(1).alias("account_count"),
                col("balance").alias("total_balance"),
                exceeds_overdraft_limit(col("balance"))
                .cast("int")
                .alias("overdrawn_accounts"),
            ),
            ledger.transactions.selectExpr(
                "1 AS txn_count", "amount AS total_amount", f"id AS {TRANSACTIONS.name}"
            ),
            ledger.audit_logs.selectExpr(
                "1 AS audit_count", f"id AS {AUDIT_LOGS.name}"
            ),
        ]
    )
    sum_exprs = (
        f"coalesce(sum({metric}), 0) AS {metric}"
        for metric in metrics_df.drop(*_GENERATED_ID_TABLES).columns
    )
    totals_df = metrics_df.selectExpr(
        *sum_exprs, *(f"max({table}) AS {table}" for table in _GENERATED_ID_TABLES)
    )
    if max_ids is not None:
        totals_df = totals_df.observe(
            max_ids, *(F.max(table).alias(table) for table in _GENERATED_ID_TABLES)
        )
    return select_and_cast(
        totals_df.withColumn("stage", lit(stage)),
        "stage string, user_count bigint, account_count bigint, txn_count bigint, audit_count bigint, "
        f"total_amount {TOTAL}, total_balance {TOTAL}, overdrawn_accounts bigint",
    )


def run_ledger_end_to_end(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Load the ledger, write the reports, post pending transfers, and return pre- and post-posting control totals.

    Posting preserves the total balance and adds one audit row per transaction. Each completed stage is
    checkpointed, so a restarted run resumes at the first incomplete stage. Rerunning a completed
    pipeline posts any new requests and refreshes the 'posted' totals.
    """
    store = TableStore(spark, output)
    extracts = Ledger.of(spark, source)

    def write_totals(
        change: Change, stage: str, max_ids: Observation | None = None
    ) -> None:
        totals_df = control_totals(store.ledger(), stage, max_ids)
        change.rewrite(CONTROL_TOTALS, totals_df, col("stage"), [stage]).result()

    def init_totals_and_id_sequences(change: Change) -> None:
        write_totals(change, "loaded", max_ids := Observation())
        for table, max_id in max_ids.get.items():
            change.start_ids_after(table, max_id)

    setup_stages = (
        lambda change: change.seed(extracts, USERS, ACCOUNTS, TRANSACTIONS, AUDIT_LOGS),
        init_totals_and_id_sequences,
        lambda change: publish_reports(store, store.ledger()),
    )
    stages = (
        *setup_stages,
        lambda change: post_pending(store, extracts),
        lambda change: write_totals(change, "posted"),
    )
    is_finished = store.progress(STAGES_DONE) == len(stages)
    if (
        is_finished
        and not get_unprocessed_requests(store, extracts.transfer_requests).isEmpty()
    ):
        with store.change() as change:
            change.record(STAGES_DONE, len(setup_stages))
    for stage_index in range(store.progress(STAGES_DONE) or 0, len(stages)):
        with store.change() as change:
            stages[stage_index](change)
            change.record(STAGES_DONE, stage_index + 1)
    return store.read(CONTROL_TOTALS).orderBy("stage")
