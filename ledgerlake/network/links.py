"""Transfer graph construction, with counterparty, cycle and centrality reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from ledgerlake.functions.transaction_types import has_type
from ledgerlake.model import LARGE_AMOUNT_THRESHOLD, TIME, TOTAL, TRANSFER
from ledgerlake.operators.aggregates import (
    Measures,
    count,
    maximum,
    minimum,
    summarise,
    total,
)
from ledgerlake.operators.frames import select_and_cast
from ledgerlake.operators.graphs.page_rank import page_rank
from ledgerlake.operators.graphs.triangles import directed_triangles
from ledgerlake.operators.joins import lookup_join, orphan_flag_name, with_orphan_flags
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.views import get_first_details, join_accounts_to_owners


def get_customer_transfers(ledger: Ledger) -> DataFrame:
    """Return transfers from one known customer (``src``) to another (``dst``, from the first transfer detail)."""
    recipient_column = "user_destination_id"
    details = with_orphan_flags(
        ledger.details.filter("kind = 'transfer'"), {recipient_column: ledger.users}
    )
    resolved_details = details.withColumn(
        "dst", when(~col(orphan_flag_name(recipient_column)), col(recipient_column))
    )
    senders = join_accounts_to_owners(ledger).withColumnRenamed("user_id", "src")
    transfers = lookup_join(
        ledger.transactions.filter(has_type(TRANSFER)), senders, "account_id"
    )
    return transfers.join(get_first_details(resolved_details, "dst"), "id").filter(
        "src != dst"
    )


def build_transfer_edges(ledger: Ledger, measures: Measures) -> DataFrame:
    """Aggregate customer transfers into one directed edge per (``src``, ``dst``) pair."""
    return summarise(get_customer_transfers(ledger), ["src", "dst"], measures)


def transfer_counterparties(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise transfers between customers, including the amount sent in the reverse direction.

    Returns one row per sender and recipient. Transfers between a customer's own accounts are excluded.
    """
    edges = build_transfer_edges(
        Ledger.of(spark, source),
        {
            "transfer_count": count(),
            "total_amount": total("amount"),
            "first_at": minimum("transaction_date"),
            "last_at": maximum("transaction_date"),
        },
    )
    pair_window = Window.partitionBy(least("src", "dst"), greatest("src", "dst"))
    sent_amount = col("total_amount").cast(TOTAL)
    pairs = edges.withColumn(
        "returned_amount", F.sum(sent_amount).over(pair_window) - sent_amount
    )
    return select_and_cast(
        pairs.withColumnsRenamed({"src": "sender_id", "dst": "recipient_id"}),
        f"sender_id bigint, recipient_id bigint, transfer_count bigint, total_amount {TOTAL}, first_at {TIME}, "
        f"last_at {TIME}, returned_amount {TOTAL}",
    )


def circular_transfers(
    spark: SparkSession, source: Source, *, large: Decimal = LARGE_AMOUNT_THRESHOLD
) -> DataFrame:
    """Find three-customer transfer cycles in which every edge's total exceeds the large-amount threshold.

    Round-tripping is an indicator of money laundering. Each cycle starts at its lowest user id, and
    ``circulated_amount`` is the minimum edge amount in the cycle.
    """
    edges = build_transfer_edges(
        Ledger.of(spark, source), {"amount": total("amount")}
    ).filter(col("amount") > large)
    cycles = (
        directed_triangles(
            select_and_cast(edges, f"src bigint, dst bigint, amount {TOTAL}")
        )
        .selectExpr(
            "ring",
            "CAST(array_position(ring.src, array_min(ring.src)) AS INT) AS lowest",
        )
        .selectExpr("slice(concat(ring, ring), lowest, 3) AS ring")
    )
    return cycles.selectExpr(
        "ring[0].src AS user_a",
        "ring[1].src AS user_b",
        "ring[2].src AS user_c",
        "ring[0].amount AS a_to_b",
        "ring[1].amount AS b_to_c",
        "ring[2].amount AS c_to_a",
        "array_min(ring.amount) AS circulated_amount",
    )


def transfer_centrality(
    spark: SparkSession,
    source: Source,
    *,
    damping: float = 0.85,
    tolerance: float = 0.005,
) -> DataFrame:
    """Compute each customer's PageRank in the transfer graph, weighted by amount.

    Hubs and customers who accumulate funds score high. All customers are included, scores have a mean
    of 1, and non-positive amounts are ignored.
    """
    ledger = Ledger.of(spark, source)
    amount = col("amount")
    edges = build_transfer_edges(
        ledger, {"weight": total(amount.cast("double"), amount > 0)}
    ).filter("weight > 0")
    scores = page_rank(ledger.users.selectExpr("id AS node"), edges, damping, tolerance)
    return scores.withColumnRenamed("node", "user_id")
