"""Post transfer requests and preview their effects.

Posting debits the source account, credits the destination, and adds one transaction for the source and one
audit row for the initiator. These writes are committed together with the corresponding journal entry.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, localtimestamp, when

from ledgerlake.functions.money import exceeds_overdraft_limit, coalesce_zero
from ledgerlake.model import (
    ACCOUNTS,
    AUDIT_LOGS,
    MONEY,
    TOTAL,
    TRANSACTIONS,
    TRANSFER,
    TRANSFER_REQUESTS,
    TYPE_NAMES,
)
from ledgerlake.operators.aggregates import count, summarise, total
from ledgerlake.operators.frames import select_and_cast, union_by_name
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.ordered import with_row_numbers
from ledgerlake.posting.balances import (
    aggregate_account_flows,
    rewrite_balances,
    with_flows,
)
from ledgerlake.sources.feeds import (
    IS_VALID,
    validate_requests,
    get_unprocessed_rows,
    get_valid_requests,
)
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import Output, materialize
from ledgerlake.sources.store import Change, TableStore
from ledgerlake.sources.views import select_accounts

JOURNAL = "transfer_journal"
QUARANTINE = "transfer_quarantine"
ORDERED_OUTCOMES = "transfer_outcomes"
BATCH_DECISIONS = "batch_decisions"
ACCEPTED_REQUESTS = "accepted_requests"
REFUSED_REQUESTS = "refused_requests"

BalanceUpdater = Callable[[Change, Ledger, DataFrame], None]


def create_transfer_request(
    spark: SparkSession,
    request_id: int,
    source_account_id: int,
    dest_account_id: int,
    initiator_user_id: int,
    amount: Decimal,
) -> DataFrame:
    """Create a single request timestamped now, to post or preview in place of a ledger's ``transfer_requests``."""
    now = localtimestamp() - expr(
        "make_dt_interval(0, 0, 0, extract(SECOND FROM localtimestamp()) % 1)"
    )
    values = (
        request_id,
        request_id,
        source_account_id,
        dest_account_id,
        initiator_user_id,
        amount,
    )
    request_df = (
        spark.range(1).select(*map(lit, values), now).toDF(*TRANSFER_REQUESTS.columns)
    )
    return select_and_cast(request_df, TRANSFER_REQUESTS.ddl)


def get_unprocessed_requests(store: TableStore, requests: DataFrame) -> DataFrame:
    """Return the deduplicated requests that no posting job has processed in this store yet."""
    return get_unprocessed_rows(
        requests, "request_id", store, JOURNAL, QUARANTINE, ORDERED_OUTCOMES
    )


def validate_new_requests(
    store: TableStore, ledger: Ledger, requests: DataFrame
) -> DataFrame:
    """Validate the unprocessed requests and materialize the result."""
    return materialize(
        validate_requests(ledger, get_unprocessed_requests(store, requests))
    )


def post_requests(
    change: Change,
    ledger: Ledger,
    requests: DataFrame,
    update_balances: BalanceUpdater = rewrite_balances,
) -> None:
    """Post new valid requests without checking for sufficient funds, and quarantine the invalid ones."""
    change.seed(ledger, TRANSACTIONS, AUDIT_LOGS)
    validated_requests = validate_new_requests(change.store, ledger, requests)
    change.append(QUARANTINE, validated_requests.filter(f"NOT {IS_VALID}"))
    record_transfers(
        change,
        ledger,
        validated_requests.filter(IS_VALID).drop("reason"),
        ["request_id"],
        update_balances,
    )


def record_transfers(
    change: Change,
    ledger: Ledger,
    transfers: DataFrame,
    order_by: Sequence[str],
    update_balances: BalanceUpdater = rewrite_balances,
) -> None:
    """Update balances and append each transfer's transaction, audit and journal rows, with ids in ``order_by`` order."""
    change.seed(ledger, TRANSACTIONS, AUDIT_LOGS)
    transfer_count = transfers.count()
    if not transfer_count and JOURNAL in change.store:
        return

    update_balances(change, ledger, aggregate_account_flows(transfers))
    id_columns = {
        column: col("position") + change.reserve_ids(ledger, table.name, transfer_count)
        for column, table in (
            ("transaction_id", TRANSACTIONS),
            ("audit_id", AUDIT_LOGS),
        )
    }
    journal = (
        with_row_numbers(transfers, order_by, "position")
        .withColumns(id_columns)
        .drop("position")
    )
    entries = _build_ledger_entries(change.append(JOURNAL, journal).result())
    change.append(TRANSACTIONS.name, entries.withColumnRenamed("transaction_id", "id"))
    change.append(
        AUDIT_LOGS.name,
        entries.withColumnsRenamed({"audit_id": "id", "audit_type": "type"}),
    )


def _build_ledger_entries(journal: DataFrame) -> DataFrame:
    """Return one row per posted request, with both its transaction and audit log columns."""
    return journal.selectExpr(
        "request_id",
        "transaction_id",
        "audit_id",
        "source_account_id AS account_id",
        f"{TRANSFER}L AS type_id",
        "initiator_user_id AS user_id",
        f"'{TYPE_NAMES[TRANSFER].upper()}' AS audit_type",
        "amount",
        "requested_at AS transaction_date",
    )


def post_pending(store: TableStore, source: Source) -> None:
    """Post all pending transfers in a single change set."""
    ledger = store.ledger(source)
    with store.change() as change:
        post_requests(change, ledger, ledger.transfer_requests)


def post_transfers(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Post the pending transfers and return every account. The sum of all balances is unchanged.

    Funds, overdraft limits and account status are not checked; see ``screen_transfer_batches`` and
    ``post_transfers_in_order`` for those checks. ``debited`` and ``credited`` cover the store's entire journal,
    and ``balance_before`` is the balance excluding those amounts.
    """
    store = TableStore(spark, output)
    post_pending(store, source)
    txn_counts = summarise(
        store.read(TRANSACTIONS.name), ["account_id"], {"txn_count": count()}
    )
    accounts = with_flows(
        store.read(ACCOUNTS.name), aggregate_account_flows(store.read(JOURNAL))
    )
    return select_and_cast(
        accounts.join(txn_counts, "account_id", "left").withColumn(
            "txn_count", coalesce_zero("txn_count")
        ),
        f"account_id bigint, iban string, balance_before {MONEY}, debited {TOTAL}, credited {TOTAL}, "
        f"balance_after {TOTAL}, txn_count bigint",
    )


def journal_transfers(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Post the pending transfers and return the resulting transaction and audit entries with their ids.

    Returns one row per posted request. Transaction and audit ids are assigned consecutively in request id
    order, each continuing from its table's maximum existing id.
    """
    store = TableStore(spark, output)
    post_pending(store, source)
    return _build_ledger_entries(store.read(JOURNAL))


def preview_postings(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the pending transfers, returning stored and projected balances without modifying any table.

    Returns one row per account referenced by a valid request. ``would_breach`` flags accounts that would
    exceed their overdraft limit.
    """
    ledger = Ledger.of(spark, source)
    projected = (
        aggregate_account_flows(get_valid_requests(ledger))
        .join(
            select_accounts(
                ledger, col("balance").alias("stored_balance"), "overdrawn_limit"
            ),
            "account_id",
        )
        .withColumn("projected_balance", expr("stored_balance + delta"))
        .withColumn("would_breach", exceeds_overdraft_limit(col("projected_balance")))
    )
    return select_and_cast(
        projected,
        f"account_id bigint, stored_balance {MONEY}, delta {TOTAL}, projected_balance {TOTAL}, would_breach boolean",
    )


def screen_transfer_batches(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Accept or reject each transfer batch as a whole, evaluating it independently against the stored balances.

    The decision is 'invalid' if any request is invalid, and 'overdraft' if the batch leaves an account with
    a net debit beyond its overdraft limit. Accepted requests are stored for posting; the rest are
    quarantined with their batch's decision. Reruns re-evaluate unposted requests and preserve the
    existing decisions for all others.
    """
    store = TableStore(spark, output)
    ledger = store.ledger(source)
    validated_requests = validate_new_requests(store, ledger, ledger.transfer_requests)
    batch_requests = validated_requests
    retained_dfs = []
    if BATCH_DECISIONS in store:
        accepted_requests = store.read(ACCEPTED_REQUESTS).withColumn(
            "decision", lit("accepted")
        )
        retained_dfs = [
            materialize(
                union_by_name([store.read(REFUSED_REQUESTS), accepted_requests]).join(
                    validated_requests, "request_id", "left_anti"
                )
            )
        ]
        pending_batch_ids = materialize(
            validated_requests.select("batch_id").distinct()
        )
        batch_requests = union_by_name(
            [
                validated_requests,
                lookup_join(
                    retained_dfs[0], pending_batch_ids, "batch_id", "left_semi"
                ),
            ]
        )
    batch_totals = summarise(
        batch_requests,
        ["batch_id"],
        {
            "request_count": count(),
            "invalid_count": count(~expr(IS_VALID)),
            "valid_amount": total("amount", expr(IS_VALID)),
        },
    )
    flows = aggregate_account_flows(validated_requests.filter(IS_VALID), ["batch_id"])
    net_payers = lookup_join(
        flows.filter("delta < 0").select("batch_id", "account_id", "delta"),
        select_accounts(ledger, "balance", "overdrawn_limit"),
        "account_id",
        skew_from=validated_requests.selectExpr("source_account_id AS account_id"),
    )
    breach_counts = summarise(
        net_payers.filter(exceeds_overdraft_limit(expr("balance + delta"))),
        ["batch_id"],
        {"breach_count": count()},
    )
    decision = expr(
        "CASE WHEN invalid_count > 0 THEN 'invalid' WHEN breach_count > 0 THEN 'overdraft' ELSE 'accepted' END"
    )
    decisions = select_and_cast(
        batch_totals.join(breach_counts, "batch_id", "left").withColumns(
            {"breach_count": coalesce_zero("breach_count"), "decision": decision}
        ),
        f"batch_id bigint, request_count bigint, invalid_count bigint, valid_amount {TOTAL}, breach_count bigint, "
        "decision string",
    )
    if retained_dfs:
        decisions = decisions.unionByName(
            store.read(BATCH_DECISIONS).join(pending_batch_ids, "batch_id", "left_anti")
        )
    with store.change() as change:
        stored_decisions = (
            change.replace(BATCH_DECISIONS, decisions)
            .result()
            .select("batch_id", "decision")
        )
        change.replace_split(
            union_by_name(
                [
                    lookup_join(validated_requests, stored_decisions, "batch_id"),
                    *retained_dfs,
                ]
            ),
            when(col("decision") == "accepted", ACCEPTED_REQUESTS).otherwise(
                REFUSED_REQUESTS
            ),
            {
                ACCEPTED_REQUESTS: TRANSFER_REQUESTS.columns,
                REFUSED_REQUESTS: [*validated_requests.columns, "decision"],
            },
        )
    return store.read(BATCH_DECISIONS)


def interbank_settlement(spark: SparkSession, source: Source) -> DataFrame:
    """Net the pending transfers into daily obligations between each pair of banks.

    ``bank_a`` is the bank with the lower id, and a positive ``net_amount`` means it owes ``bank_b``.
    Funds are not checked and currencies are not converted.
    """
    ledger = Ledger.of(spark, source)
    transfers = get_valid_requests(ledger).drop("batch_id", "initiator_user_id")
    for side in ("source", "dest"):
        account_banks = ledger.accounts.selectExpr(
            f"id AS {side}_account_id", f"bank_id AS {side}_bank"
        )
        transfers = lookup_join(
            transfers,
            account_banks,
            f"{side}_account_id",
            skew_from=ledger.transfer_requests,
        )
    interbank_transfers = transfers.filter("source_bank != dest_bank").selectExpr(
        "CAST(requested_at AS DATE) AS settlement_date",
        "least(source_bank, dest_bank) AS bank_a",
        "greatest(source_bank, dest_bank) AS bank_b",
        "IF(source_bank < dest_bank, amount, 0) AS a_to_b",
        "IF(source_bank < dest_bank, 0, amount) AS b_to_a",
    )
    bank_pair_totals = summarise(
        interbank_transfers,
        ["settlement_date", "bank_a", "bank_b"],
        {
            "request_count": count(),
            "a_to_b": total("a_to_b"),
            "b_to_a": total("b_to_a"),
        },
    )
    return bank_pair_totals.withColumn(
        "net_amount", expr("a_to_b - b_to_a").cast(TOTAL)
    )
