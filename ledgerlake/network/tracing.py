"""Trace the proceeds of confirmed fraud through customer-to-customer transfers."""

from __future__ import annotations

import itertools
from collections import defaultdict, deque
from collections.abc import Iterator
from datetime import timedelta
from functools import partial
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, isnotnull, lit, when, xxhash64

from ledgerlake.functions.dates import interval, time_bucket_index
from ledgerlake.network.links import get_customer_transfers
from ledgerlake.operators.aggregates import maximum, minimum, summarise
from ledgerlake.operators.frames import union_by_name
from ledgerlake.operators.graphs.independent import (
    independent_blocks,
    map_blocks,
    iter_block_rounds,
)
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.skew import BLOCK_ROWS
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import keeping_result, materialize


def _expand_frontier(transfers: DataFrame, hop: int, within: timedelta) -> DataFrame:
    """Return the untraced transfers that may still be reachable, setting ``hop`` on those one hop from the frontier.

    Timestamps are bucketed by the window length. The first receipt in a transfer's own bucket and the
    last in the previous bucket determine whether its sender received funds within the window, so each
    transfer joins to one row regardless of its sender's activity. Transfers with no preceding receipt
    are unreachable and are dropped, so the table shrinks with every hop.
    """
    timestamp = col("transaction_date")
    bucket = time_bucket_index("transaction_date", within)
    receipts = transfers.select(
        col("dst").alias("src"), timestamp, "hop", bucket.alias("own_slot")
    )
    receipts = receipts.withColumn(
        "slot", explode(expr("array(own_slot, own_slot + 1)"))
    )
    is_same_bucket = col("slot") == col("own_slot")
    receipt_bounds = {}
    for kind, condition in (("any", lit(True)), ("traced", isnotnull("hop"))):
        receipt_bounds[f"first_{kind}"] = minimum(
            when(condition & is_same_bucket, timestamp)
        )
        receipt_bounds[f"last_{kind}"] = maximum(
            when(condition & ~is_same_bucket, timestamp)
        )

    def has_recent_receipt(kind: str) -> Column:
        return (col(f"first_{kind}") < timestamp) | (
            col(f"last_{kind}") + interval(within) >= timestamp
        )

    untraced = transfers.filter("hop IS NULL").withColumn("slot", bucket)
    return (
        lookup_join(
            untraced,
            summarise(receipts, ["src", "slot"], receipt_bounds),
            ["src", "slot"],
        )
        .filter(has_recent_receipt("any"))
        .withColumn("hop", when(has_recent_receipt("traced"), hop))
        .select(transfers.columns)
    )


def _trace_sequentially(transfers: Iterator[dict], within: timedelta) -> Iterator[dict]:
    """Yield the traced transfers with their ``hop``. The input must be sorted by time."""
    # Monotonic queue per customer of receipts that may still give the minimum hop; times and hops both ascend.
    receipts = defaultdict(deque)
    for timestamp, simultaneous in itertools.groupby(
        transfers, itemgetter("transaction_date")
    ):
        traced = []
        for transfer in simultaneous:
            sender_receipts = receipts.get(transfer["src"])
            while sender_receipts and timestamp - sender_receipts[0][0] > within:
                sender_receipts.popleft()
            if transfer["hop"] is None and sender_receipts:
                transfer["hop"] = sender_receipts[0][1] + 1
            if transfer["hop"] is not None:
                traced.append(transfer)
        for transfer in traced:
            recipient_receipts = receipts[transfer["dst"]]
            while recipient_receipts and recipient_receipts[-1][1] >= transfer["hop"]:
                recipient_receipts.pop()
            recipient_receipts.append((timestamp, transfer["hop"]))
        yield from traced


def _trace_in_blocks(
    transfers: DataFrame, within: timedelta, block_rows: int
) -> Iterator[DataFrame]:
    """Trace independent groups of transfers in parallel, scanning each group in time order.

    Each later block of an oversized group also receives the traced transfers from the preceding window.
    """
    order = ["transaction_date", "id"]
    bucket = time_bucket_index("transaction_date", within)
    receipt_keys = [xxhash64("dst", bucket), xxhash64("dst", bucket + 1)]
    blocks = independent_blocks(
        transfers, xxhash64("src", bucket), receipt_keys, order, block_rows
    )
    traced = None
    for round_df in iter_block_rounds(blocks.withColumn("is_new", lit(True))):
        if traced is not None:
            starts = materialize(
                summarise(
                    round_df, ["group", "block"], {"start": minimum("transaction_date")}
                )
            )
            previous = lookup_join(traced.drop("block"), starts, "group").withColumn(
                "is_new", lit(False)
            )
            lookback = previous.filter(
                col("transaction_date") + interval(within) >= col("start")
            )
            round_df = union_by_name([round_df, lookback.drop("start")])
        traced = materialize(
            map_blocks(round_df, order, partial(_trace_sequentially, within=within))
        )
        yield traced.filter("is_new").select(transfers.columns)


def trace_fraud_proceeds(
    spark: SparkSession,
    source: Source,
    *,
    within: timedelta = timedelta(hours=72),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Trace transfers labelled as fraud forward in time through the customers who forwarded the funds.

    Labelled transfers are hop 0. Another transfer is traced if its sender received a traced transfer
    strictly earlier and within the window; its hop is the minimum hop of those receipts plus one.
    Iterative joins run while each hop at least halves the candidates; a sequential scan traces the rest.
    """
    with keeping_result(spark) as keep_result:
        transfers = materialize(
            get_customer_transfers(Ledger.of(spark, source))
            .filter("amount > 0")
            .selectExpr(
                "id",
                "src",
                "dst",
                "amount",
                "transaction_date",
                "IF(fraud_label = 1, 0, NULL) AS hop",
            )
        )
        traced_dfs, previous_count = [], transfers.count()
        for hop in itertools.count(1):
            traced_dfs.append(transfers.filter("hop IS NOT NULL"))
            transfers = materialize(_expand_frontier(transfers, hop, within))
            row_count, frontier_count = transfers.selectExpr(
                "count(*)", "count(hop)"
            ).first()
            if not frontier_count:
                break
            if row_count > previous_count / 2:
                traced_dfs += _trace_in_blocks(transfers, within, block_rows)
                break
            previous_count = row_count
        column_mapping = {
            "id": "transaction_id",
            "src": "sender_id",
            "dst": "recipient_id",
        }
        return keep_result(union_by_name(traced_dfs).withColumnsRenamed(column_mapping))
