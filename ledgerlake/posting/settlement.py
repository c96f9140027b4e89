"""Settle queued transfers simultaneously, so that incoming transfers can fund outgoing ones.

Each account's queue settles in order. The ``needs`` column is the inflow that a source account requires
to cover its queue up to and including that transfer. The algorithm first assumes that all transfers settle,
then iteratively rejects underfunded ones until it converges on the largest feasible set.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, expr, isnull, lit

from ledgerlake.functions.money import coalesce_zero
from ledgerlake.model import TOTAL
from ledgerlake.operators.aggregates import summarise, total
from ledgerlake.operators.frames import union_by_name
from ledgerlake.operators.graphs.independent import independent_blocks, map_blocks
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.ordered import accumulate
from ledgerlake.operators.skew import BLOCK_ROWS
from ledgerlake.posting.in_order import QUEUE_ORDER
from ledgerlake.sources.feeds import get_valid_requests
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import keeping_result, materialize

_TRANSFER = ("request_id", "source_account_id", "dest_account_id", "amount")


def _build_settlement_queue(ledger: Ledger) -> DataFrame:
    """Return valid transfers with their required inflow (``needs``), marking fully funded ones as ``settled``."""
    requests = materialize(
        get_valid_requests(ledger).selectExpr(
            *_TRANSFER,
            "requested_at",
            "IF(source_account_id = dest_account_id, 0, amount) AS moved",
        )
    )
    running_totals = accumulate(
        requests, ["source_account_id"], QUEUE_ORDER, {"sent": total("moved")}
    )
    available_funds = ledger.accounts.selectExpr(
        "id AS source_account_id", "balance + overdrawn_limit AS funds"
    )
    return lookup_join(
        running_totals, available_funds, "source_account_id", skew_from=requests
    ).selectExpr(
        *_TRANSFER,
        "moved",
        f"CAST(sent - funds AS {TOTAL}) AS needs",
        "IF(sent <= funds, true, NULL) AS settled",
    )


def _resolve_by_bounds(transfers: DataFrame) -> DataFrame:
    """Subtract settled inflows from each unresolved transfer's ``needs``, and resolve it if the bounds allow.

    ``slack`` is how much unresolved inflow the source account can lose before the transfer fails.
    """
    inflows = summarise(
        transfers,
        [col("dest_account_id").alias("source_account_id")],
        {
            "certain": total("moved", col("settled")),
            "possible": total("moved", isnull("settled")),
        },
    )
    return (
        lookup_join(
            transfers.filter("settled IS NULL"), inflows, "source_account_id", "left"
        )
        .withColumn("needs", (col("needs") - coalesce_zero("certain")).cast(TOTAL))
        .withColumn("slack", (coalesce_zero("possible") - col("needs")).cast(TOTAL))
        .withColumn(
            "settled",
            expr("CASE WHEN needs <= 0 THEN true WHEN slack < 0 THEN false END"),
        )
        .drop("certain", "possible")
    )


def _propagate_failures(block: Iterator[dict]) -> Iterator[dict]:
    """Propagate cascading failures through a block of transfers, which must be sorted by descending ``slack``."""
    queues = defaultdict(list)
    lost_inflows = defaultdict(int)
    for transfer in block:
        queues[transfer["source_account_id"]].append(transfer)
    worklist = list(queues)
    while worklist:
        queue = queues[account_id := worklist.pop()]
        while queue and lost_inflows[account_id] > queue[-1]["slack"]:
            failed_transfer = queue.pop()
            lost_inflows[failed_transfer["dest_account_id"]] += failed_transfer["moved"]
            worklist.append(failed_transfer["dest_account_id"])
            yield {**failed_transfer, "settled": False}
    for queue in queues.values():
        yield from queue


def settle_funded_transfers(
    spark: SparkSession, source: Source, *, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find the largest set of pending transfers that can settle together within overdraft limits.

    Iterative joins and aggregations resolve most transfers, but advance only one hop along a dependency chain
    per iteration. When an iteration resolves fewer than half of the remaining transfers, they are partitioned
    into groups of accounts that fund each other, and failures are fully propagated within each group in
    parallel. Groups larger than ``block_rows`` are processed in blocks.
    """
    payer = col("source_account_id")
    payee = col("dest_account_id")
    with keeping_result(spark) as keep_result:
        transfers, resolved_dfs = (
            materialize(_build_settlement_queue(Ledger.of(spark, source))),
            [],
        )
        while True:
            resolved_dfs.append(transfers.filter("settled IS NOT NULL"))
            with keeping_result(spark) as keep_iteration_result:
                candidates = materialize(_resolve_by_bounds(transfers))
                row_count, resolved_count, failed_count = candidates.selectExpr(
                    "count(*)", "count(settled)", "count_if(NOT settled)"
                ).first()
                if not failed_count:
                    # Converged: no more transfers can fail, so the unresolved ones fund each other.
                    settled = coalesce("settled", lit(True)).alias("settled")
                    return keep_result(
                        union_by_name([*resolved_dfs, candidates]).select(
                            *_TRANSFER, settled
                        )
                    )
                if resolved_count < row_count / 2:
                    queue_keys = ["source_account_id", "request_id"]
                    blocks = independent_blocks(
                        candidates, payer, [payee], queue_keys, block_rows
                    )
                    candidates = map_blocks(
                        blocks, [desc("slack")], _propagate_failures
                    ).select(candidates.columns)
                transfers = keep_iteration_result(candidates)
