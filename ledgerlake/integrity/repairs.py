"""Repair integrity violations in stored tables. Deleted or overwritten records are retained in side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, min_by, struct, when

from ledgerlake.functions.money import wealth
from ledgerlake.functions.text import fold
from ledgerlake.functions.transaction_types import has_known_type, has_type, type_name
from ledgerlake.model import ACCOUNTS, DETAILS, TOTAL, TRANSFER, USERS, WITHDRAWAL
from ledgerlake.operators.aggregates import (
    count,
    merge_summaries,
    minimum,
    summarise,
    total,
)
from ledgerlake.operators.frames import select_and_cast, union_by_name
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.ordered import with_row_numbers
from ledgerlake.sources.feeds import default_value
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import Output, materialize
from ledgerlake.sources.store import TableStore

DETAIL_QUARANTINE = "transaction_details_quarantine"
UNREPAIRABLE_TRANSFERS = "unrepairable_transfers"
ABSORBED_CUSTOMERS = "absorbed_customers"

_COPIED_COLUMNS = ("amount", "transaction_date")


def _plan_detail_repairs(transactions: DataFrame, details: DataFrame) -> DataFrame:
    """Annotate each stored detail with its repair ``action`` and any new values from its transaction in ``due``.

    Transactions with no matching detail also get a row. Only those rows have a non-null ``type_id``.
    """
    join_keys = ["transaction_id", "kind"]
    matched = transactions.join(
        summarise(details, join_keys, {"id": minimum("id")}), join_keys, "left"
    )
    # Fall back to the transaction id when there is no detail, since null join keys would all skew to one task.
    expected = matched.select(
        coalesce("id", "transaction_id").alias("due_id"),
        when(isnull("id"), col("type_id")).alias("type_id"),
        *(col(name).alias(f"due_{name}") for name in _COPIED_COLUMNS),
    )
    is_missing = isnotnull("type_id")
    expected_values = struct(
        *(col(f"due_{name}").alias(name) for name in _COPIED_COLUMNS)
    )
    action = (
        when(isnull("due_id") & ~is_missing, "removed")
        .when(has_type(TRANSFER), "unrepairable")
        .when(is_missing, "created")
        .when(expected_values == struct(*_COPIED_COLUMNS), "kept")
        .otherwise("corrected")
    )
    repair_plan = details.join(
        expected, (col("id") == col("due_id")) & ~is_missing, "full"
    ).withColumn("action", action)
    return repair_plan.withColumns(
        {
            "transaction_id": when(is_missing, col("due_id")).otherwise(
                col("transaction_id")
            ),
            "kind": coalesce(type_name(str.lower), "kind"),
            "due": when(~col("action").isin("kept", "removed"), expected_values),
        }
    ).select(*details.columns, "action", "type_id", "due")


def _apply_detail_repairs(repair_plan: DataFrame) -> DataFrame:
    return repair_plan.withColumns(
        {name: coalesce(f"due.{name}", name) for name in _COPIED_COLUMNS}
    ).drop("due")


def repair_transaction_details(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Restore one consistent detail per transaction and return the action taken for each detail.

    Among a transaction's details of the matching kind, the lowest id is 'kept', or 'corrected' to the
    transaction's amount and timestamp. All other details are 'removed'. A missing detail is 'created'
    for a withdrawal or deposit. A transfer without one is 'unrepairable', since its recipient is unknown.
    """
    store = TableStore(spark, output)
    ledger = store.ledger(source)
    transactions = ledger.transactions.filter(has_known_type()).select(
        col("id").alias("transaction_id"),
        type_name(str.lower).alias("kind"),
        "type_id",
        *_COPIED_COLUMNS,
    )
    observation = Observation()
    repair_plan = materialize(
        _plan_detail_repairs(transactions, ledger.details).observe(
            observation, F.max("id").alias("largest_id")
        )
    )
    # Most details are valid, so materialize the violations separately to avoid rescanning the full plan.
    violations = materialize(repair_plan.filter("action != 'kept'"))
    to_create = _apply_detail_repairs(violations.filter("action = 'created'")).select(
        *transactions.columns, "action"
    )
    unrepairable = _apply_detail_repairs(violations.filter("action = 'unrepairable'"))
    numbered = materialize(with_row_numbers(to_create, ["transaction_id"], "id"))

    with store.change() as change:
        change.start_ids_after(DETAILS.name, observation.get["largest_id"])
        last_id = change.reserve_ids(ledger, DETAILS.name, numbered.count())
        created = numbered.withColumns(
            {
                "id": col("id") + last_id,
                "rate": when(has_type(WITHDRAWAL), default_value(DETAILS["rate"])),
            }
        )
        retained = _apply_detail_repairs(
            repair_plan.filter("action IN ('kept', 'corrected')")
        )
        change.replace(
            DETAILS.name, union_by_name([retained, created]).select(DETAILS.columns)
        )
        change.append(
            DETAIL_QUARANTINE,
            violations.filter("action IN ('removed', 'corrected')").drop(
                "type_id", "due"
            ),
        )
        change.replace(
            UNREPAIRABLE_TRANSFERS,
            unrepairable.select("transaction_id", *_COPIED_COLUMNS),
        )
    return union_by_name(
        [_apply_detail_repairs(repair_plan.filter("action != 'created'")), created]
    ).selectExpr(
        "transaction_id",
        "id AS detail_id",
        "action",
        "kind",
        "amount",
        "rate",
        "transaction_date",
    )


def _remap_customer_ids(df: DataFrame, column: str, duplicates: DataFrame) -> DataFrame:
    """Replace duplicate customer ids in ``column`` with the surviving customer's id."""
    id_mapping = duplicates.select(
        col("id").alias(column), col("survivor_id").alias("moved_to")
    )
    return (
        lookup_join(df, id_mapping, column, "left")
        .withColumn(column, coalesce("moved_to", column))
        .select(df.columns)
    )


def _aggregate_survivor_metrics(ledger: Ledger, duplicates: DataFrame) -> DataFrame:
    sources = [
        (ledger.users, "id", {"group_size": count()}),
        (duplicates, "id", {"group_size": count()}),
        (
            ledger.accounts,
            "owner",
            {"account_count": count(), "wealth": total(wealth())},
        ),
        (ledger.details, "user_destination_id", {"received_count": count()}),
        (ledger.audit_logs, "user_id", {"audit_count": count()}),
    ]
    partial_aggs = materialize(
        union_by_name(
            summarise(df, [col(key).alias("user_id")], aggs)
            for df, key, aggs in sources
        )
    )
    measures = {name: measure for *_, aggs in sources for name, measure in aggs.items()}
    return merge_summaries(
        _remap_customer_ids(partial_aggs, "user_id", duplicates), ["user_id"], measures
    )


def merge_duplicate_customers(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Deduplicate customers by email, ignoring case and accents, and reassign their accounts and incoming transfers.

    The lowest id survives, with the group's earliest start date and, for each optional field, the first
    non-null value in id order. The audit trail is unchanged. Returns each survivor with its group size,
    account count, wealth, and the counts of details and audit rows that reference any group member.
    """
    store = TableStore(spark, output)
    ledger = store.ledger(source)
    users = ledger.users.withColumn("key", fold(col("email")))
    first_non_null = {
        name: min_by(name, when(isnotnull(name), col("id"))) for name in USERS.columns
    }
    agg_exprs = (
        expr.alias(name)
        for name, expr in {**first_non_null, "start_date": F.min("start_date")}.items()
    )
    with store.change() as change:
        # The audit trail still references the merged duplicates, so their ids must never be reused.
        change.reserve_ids(ledger, USERS.name, 0)
        survivors = materialize(
            users.groupBy("key").agg(*agg_exprs, F.count("*").alias("members"))
        )
        duplicate_keys = materialize(
            survivors.filter("members > 1").selectExpr("key", "id AS survivor_id")
        )
        duplicates = materialize(
            lookup_join(users, duplicate_keys, "key")
            .filter("id != survivor_id")
            .drop("key")
        )
        prior_duplicates = (
            [store.read(ABSORBED_CUSTOMERS)] if ABSORBED_CUSTOMERS in store else []
        )
        change.replace(USERS.name, survivors.select(USERS.columns))
        change.replace(
            ABSORBED_CUSTOMERS,
            _remap_customer_ids(
                union_by_name([duplicates, *prior_duplicates]),
                "survivor_id",
                duplicates,
            ),
        )
        change.replace(
            ACCOUNTS.name, _remap_customer_ids(ledger.accounts, "owner", duplicates)
        )
        change.replace(
            DETAILS.name,
            _remap_customer_ids(ledger.details, "user_destination_id", duplicates),
        )

    ledger = store.ledger(source)
    metrics = _aggregate_survivor_metrics(ledger, store.read(ABSORBED_CUSTOMERS))
    return select_and_cast(
        ledger.users.withColumnRenamed("id", "user_id").join(metrics, "user_id"),
        "user_id bigint, name string, email string, start_date date, sex string, age int, phone_number string, "
        f"address string, group_size bigint, account_count bigint, wealth {TOTAL}, received_count bigint, "
        "audit_count bigint",
    )
