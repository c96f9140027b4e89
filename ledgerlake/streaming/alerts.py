"""Streaming jobs that raise alerts and retract those invalidated by late-arriving data."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit, sequence, when

from ledgerlake.functions.dates import (
    interval,
    format_month,
    time_bucket_index,
    time_bucket_start,
)
from ledgerlake.functions.transaction_types import has_known_type, has_type
from ledgerlake.integrity.reconciliation import (
    OPERATION_COLUMNS,
    OPERATION_KEY,
    get_audited_operations,
)
from ledgerlake.model import (
    AUDIT_LOGS,
    LARGE_AMOUNT_THRESHOLD,
    MONEY,
    NEAR_LIMIT_RATIO,
    TIME,
    TOTAL,
    TRANSACTIONS,
    WITHDRAWAL,
)
from ledgerlake.monitoring.rules import alert_reason, build_rule_alerts
from ledgerlake.operators.aggregates import (
    count,
    maximum,
    merge_summaries,
    minimum,
    summarise,
)
from ledgerlake.operators.frames import select_and_cast, union_by_name
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.ledger import Source
from ledgerlake.sources.scratch import Output, materialize
from ledgerlake.sources.store import Change, TableLayout, Merge, TableStore
from ledgerlake.sources.views import select_accounts, volume
from ledgerlake.streaming.runner import CATCH_UP, Pace, run_stream
from ledgerlake.streaming.state import AffectedDays, read_state_for_keys

FRAUD_ALERTS = "fraud_alerts"
AUDIT_GAPS = "audit_gaps"
OPERATION_COUNTS = "operation_counts"
VELOCITY_ALERTS = "velocity_alerts"
WITHDRAWAL_SLOTS = "withdrawal_slots"
ACTIVITY_BURSTS = "activity_bursts"

_CROSS_MONTH_PARTITION = "across-months"


def stream_suspicious_transactions(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    large: Decimal = LARGE_AMOUNT_THRESHOLD,
    near_limit: Decimal = NEAR_LIMIT_RATIO,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Raise rule-based fraud alerts as transactions arrive, emitting each alert exactly once.

    Uses the same rules as ``suspicious_transactions``. Accounts and customers are read from a snapshot
    taken when the job starts.
    """
    store = TableStore(spark, output)
    ledger = store.ledger(source)

    def process_batch(change: Change, batch: DataFrame) -> None:
        alerts = build_rule_alerts(ledger, batch, alert_reason(large, near_limit))
        columns = (
            "transaction_id",
            "user_id",
            "email",
            "iban",
            "amount",
            "transaction_date",
            "reason",
        )
        change.append(FRAUD_ALERTS, alerts.select(*columns))

    transactions = ledger.stream(TRANSACTIONS.name, pace.files_per_batch)
    run_stream(
        store,
        FRAUD_ALERTS,
        transactions,
        process_batch,
        pace,
        large=large,
        near_limit=near_limit,
    )
    return store.read(FRAUD_ALERTS)


def stream_audit_gaps(
    spark: SparkSession, source: Source, output: Output = None, *, pace: Pace = CATCH_UP
) -> DataFrame:
    """Reconcile the transaction and audit streams and return the operations with mismatched counts.

    Historical counts are looked up only for a batch's operations that had a gap or are mismatched in the batch.
    Counts increase monotonically, so the largest are the latest. A gap closes when the two counts are equal.
    """
    store = TableStore(spark, output)
    ledger = store.ledger(source)
    measures = {
        "txn_count": count(~col("is_audit")),
        "audit_count": count(col("is_audit")),
    }
    month = format_month()
    counts_spec = Merge(
        [*OPERATION_COLUMNS, "day"], {name: f"sum({name})" for name in measures}
    )
    latest_exprs = {
        name: f"max_by({name}, txn_count + audit_count)"
        for name in (*measures, "status")
    }
    gaps_spec = Merge(OPERATION_COLUMNS, latest_exprs, where="txn_count != audit_count")
    status = expr("IF(txn_count > audit_count, 'unaudited', 'no_transaction')")

    def process_batch(change: Change, batch: DataFrame) -> None:
        change.arrange(OPERATION_COUNTS, TableLayout(order=["day"]))
        counts = summarise(batch, OPERATION_COLUMNS, measures).withColumn(
            "day", col("transaction_date").cast("date")
        )
        counts = change.increment(OPERATION_COUNTS, counts, counts_spec, month).result()
        gap_updates = counts.filter(gaps_spec.where)
        if AUDIT_GAPS in store:
            days = AffectedDays(counts, col("day"), col("day"))
            previous_gaps = read_state_for_keys(
                store, AUDIT_GAPS, counts.select(*OPERATION_KEY), days.months
            )
            affected_keys = materialize(
                union_by_name([gap_updates, previous_gaps])
                .select(*OPERATION_KEY)
                .distinct()
            )
            history = union_by_name(
                [
                    counts,
                    store.increments(OPERATION_COUNTS, days.months).filter(days.meet()),
                ]
            )
            gap_updates = counts_spec.combine(
                lookup_join(history, affected_keys, OPERATION_KEY, "left_semi")
            )
        change.increment(
            AUDIT_GAPS,
            gap_updates.drop("day").withColumn("status", status),
            gaps_spec,
            month,
        )

    transactions = ledger.stream(TRANSACTIONS.name, pace.files_per_batch).filter(
        has_known_type()
    )
    audits = get_audited_operations(
        ledger.stream(AUDIT_LOGS.name, pace.files_per_batch)
    ).filter("amount IS NOT NULL")
    operations = transactions.selectExpr(*OPERATION_COLUMNS, "false AS is_audit").union(
        audits.selectExpr(*OPERATION_COLUMNS, "true")
    )
    run_stream(store, AUDIT_GAPS, operations, process_batch, pace)
    return store.read(AUDIT_GAPS)


def stream_withdrawal_velocity(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    step: timedelta = timedelta(minutes=15),
    steps_per_window: int = 4,
    min_count: int = 3,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Alert when at least ``min_count`` withdrawals in a sliding window total more than the withdrawal limit.

    By default, one-hour windows slide every 15 minutes. The state holds totals per account and time bucket, and
    each batch recomputes only the windows it affects. Totals only increase, so alerts are never retracted.
    """
    store = TableStore(spark, output)
    ledger = store.ledger(source)
    bucket_keys = ["account_id", "slot"]
    max_offset = steps_per_window - 1
    buckets_spec = Merge(
        [*bucket_keys, "day"], {name: f"sum({name})" for name in volume()}
    )
    value_columns = ("window_end", *volume(), "withdrawal_limit")
    alerts_spec = Merge(
        ["account_id", "window_start"], {name: f"max({name})" for name in value_columns}
    )

    def build_alerts(totals: DataFrame) -> DataFrame:
        # Only buckets with enough withdrawals nearby can trigger an alert, so only those are exploded into windows.
        nearby_window = (
            Window.partitionBy("account_id")
            .orderBy("slot")
            .rangeBetween(-max_offset, max_offset)
        )
        exploded_buckets = (
            totals.withColumn("nearby_count", F.sum("txn_count").over(nearby_window))
            .filter(col("nearby_count") >= min_count)
            .withColumn(
                "first_slot", explode(sequence(col("slot") - max_offset, "slot"))
            )
            .withColumn("window_start", time_bucket_start(col("first_slot"), step))
        )
        alerts = (
            merge_summaries(
                exploded_buckets,
                alerts_spec.keys,
                {**volume(), "is_new": maximum("is_new")},
            )
            .filter(col("is_new") & (col("txn_count") >= min_count))
            .join(select_accounts(ledger, "withdrawal_limit"), "account_id")
            .filter("total_amount > withdrawal_limit")
            .withColumn(
                "window_end", col("window_start") + interval(step * steps_per_window)
            )
        )
        return select_and_cast(
            alerts,
            f"account_id bigint, window_start {TIME}, window_end {TIME}, txn_count bigint, total_amount {TOTAL}, "
            f"withdrawal_limit {MONEY}",
        )

    def process_batch(change: Change, batch: DataFrame) -> None:
        change.arrange(WITHDRAWAL_SLOTS, TableLayout(order=["day", "account_id"]))
        day = time_bucket_start(col("slot"), step).cast("date")
        batch_totals = summarise(batch, bucket_keys, volume()).withColumn("day", day)
        batch_totals = change.increment(
            WITHDRAWAL_SLOTS, batch_totals, buckets_spec, format_month("day")
        ).result()
        totals = batch_totals.withColumn("is_new", lit(True))
        if WITHDRAWAL_SLOTS in store:
            nearby_buckets = explode(
                sequence(col("slot") - max_offset, col("slot") + max_offset)
            ).alias("slot")
            affected_keys = materialize(
                batch_totals.select("account_id", nearby_buckets).distinct()
            )
            days = AffectedDays(affected_keys, day, day)
            totals = union_by_name(
                [
                    totals,
                    read_state_for_keys(
                        store, WITHDRAWAL_SLOTS, affected_keys, days.months, days.meet()
                    ),
                ]
            )
        change.increment(VELOCITY_ALERTS, build_alerts(totals), alerts_spec)

    withdrawals = (
        ledger.stream(TRANSACTIONS.name, pace.files_per_batch)
        .filter(has_type(WITHDRAWAL) & (col("amount") > 0))
        .select(
            "account_id",
            time_bucket_index("transaction_date", step).alias("slot"),
            "amount",
        )
    )
    fixed_params = {
        "step": step,
        "steps_per_window": steps_per_window,
        "min_count": min_count,
    }
    run_stream(store, VELOCITY_ALERTS, withdrawals, process_batch, pace, **fixed_params)
    return store.read(VELOCITY_ALERTS)


def stream_activity_bursts(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    gap: timedelta = timedelta(minutes=10),
    min_count: int = 3,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Detect activity bursts by sessionizing each account's transactions. A late row may merge two bursts.

    Rows in the same ``gap``-sized time bucket always share a burst, so each batch is pre-aggregated by bucket.
    This bounds the rows per account by time span rather than transaction volume. Each batch appends its new
    bursts and retracts superseded ones with negative counts. Bursts are partitioned by month, except those
    near a month boundary, which go to a separate partition that every batch reads.
    """
    store = TableStore(spark, output)
    measures = {
        "first_at": minimum("transaction_date"),
        "last_at": maximum("transaction_date"),
        **volume(),
    }
    date_columns = {
        "first_day": col("first_at").cast("date"),
        "last_day": col("last_at").cast("date"),
    }
    sum_exprs = {name: f"sum({name})" for name in volume()}
    merge_spec = Merge(
        ["account_id", "first_at", "last_at", *date_columns],
        sum_exprs,
        where="txn_count != 0",
    )
    gap_sql = f"INTERVAL {int(gap.total_seconds())} SECONDS"
    first_month = format_month(f"first_at - {gap_sql}")
    last_month = format_month(f"last_at + {gap_sql}")
    partition = when(first_month == last_month, first_month).otherwise(
        _CROSS_MONTH_PARTITION
    )

    def sessionize(partial_bursts: DataFrame) -> DataFrame:
        account_window = Window.partitionBy("account_id").orderBy("first_at")
        previous_end = F.max("last_at").over(
            account_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        with_burst_ids = partial_bursts.withColumn(
            "starts", col("first_at") > previous_end + interval(gap)
        ).withColumn("burst", count_if("starts").over(account_window))
        return select_and_cast(
            merge_summaries(with_burst_ids, ["account_id", "burst"], measures),
            f"account_id bigint, first_at {TIME}, last_at {TIME}, txn_count bigint, total_amount {TOTAL}",
        ).withColumns(date_columns)

    def process_batch(change: Change, batch: DataFrame) -> None:
        change.arrange(ACTIVITY_BURSTS, TableLayout(order=["first_day", "account_id"]))
        bucket = time_bucket_index("transaction_date", gap).alias("slot")
        partial_bursts = summarise(batch, ["account_id", bucket], measures).drop("slot")
        if ACTIVITY_BURSTS not in store:
            change.append(ACTIVITY_BURSTS, sessionize(partial_bursts), partition)
            return
        partial_bursts = materialize(partial_bursts)
        days = AffectedDays(
            partial_bursts,
            col("first_at") - interval(gap),
            col("last_at") + interval(gap),
        )
        accounts = materialize(partial_bursts.select("account_id").distinct())
        affected_state = read_state_for_keys(
            store,
            ACTIVITY_BURSTS,
            accounts,
            days.months | {_CROSS_MONTH_PARTITION},
            days.meet(*date_columns),
        )
        previous_bursts = materialize(merge_spec.current(affected_state))
        retractions = previous_bursts.withColumns(
            {name: -col(name) for name in volume()}
        )
        change.increment(
            ACTIVITY_BURSTS,
            merge_spec.current(
                union_by_name(
                    [
                        sessionize(union_by_name([partial_bursts, previous_bursts])),
                        retractions,
                    ]
                )
            ),
            merge_spec,
            partition,
        )

    transactions = store.ledger(source).stream(TRANSACTIONS.name, pace.files_per_batch)
    run_stream(
        store,
        ACTIVITY_BURSTS,
        transactions.select("account_id", "amount", "transaction_date"),
        process_batch,
        pace,
        gap=gap,
    )
    return (
        store.read(ACTIVITY_BURSTS)
        .filter(col("txn_count") >= min_count)
        .drop(*date_columns)
    )
