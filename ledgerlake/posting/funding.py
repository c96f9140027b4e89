"""Authorise payments in order by checking each against its source account's running balance.

An outcome can depend on every earlier payment, but most can be resolved from balance bounds: a payment is
funded even if all pending debits succeed and all pending credits fail, or unfunded even in the opposite case.
Running sums resolve these, and each result tightens the bounds for the next pass. The rest are split into
independent groups of accounts and replayed in parallel. The result matches sequential execution.

A payment has a ``source_account_id``, a ``dest_account_id`` and an ``amount``. A null account denotes an
external party. ``funds`` is the source's available balance before any payment, and ``committed`` is null
until the payment is resolved.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, zeroifnull

from ledgerlake.model import TOTAL
from ledgerlake.operators.aggregates import summarise, total
from ledgerlake.operators.frames import union_by_name
from ledgerlake.operators.graphs.independent import (
    independent_blocks,
    map_blocks,
    iter_block_rounds,
)
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.ordered import accumulate
from ledgerlake.posting.balances import aggregate_account_flows, explode_transfer_legs
from ledgerlake.sources.scratch import IterationCheckpoint, materialize

FUNDS = f"CAST(balance + overdrawn_limit AS {TOTAL}) AS funds"


def _compute_balance_effects(payments: DataFrame) -> DataFrame:
    """Compute the signed ``effect`` of each payment leg. A self-transfer yields a single debit with zero effect."""
    is_self_transfer = "source_account_id <=> dest_account_id"
    legs_df = explode_transfer_legs(payments).filter(
        f"account_id IS NOT NULL AND (is_debit OR NOT {is_self_transfer})"
    )
    return legs_df.withColumn(
        "effect",
        expr(
            f"CASE WHEN {is_self_transfer} THEN 0 WHEN is_debit THEN -amount ELSE amount END"
        ),
    )


def _resolve_by_bounds(payments: DataFrame, order: Sequence[str]) -> DataFrame:
    """Apply earlier committed payments to each pending payment's ``funds`` and resolve it if the bounds allow."""
    is_pending = isnull("committed")
    is_debit = col("is_debit")
    running_totals_df = accumulate(
        _compute_balance_effects(payments.filter("committed IS NOT FALSE")),
        ["account_id"],
        order,
        {
            "certain": total("effect", col("committed")),
            "at_worst": total("effect", is_pending & is_debit),
            "at_best": total("effect", is_pending & ~is_debit),
        },
        inclusive=False,
    )
    is_funded = expr(
        "CASE WHEN funds + at_worst >= amount THEN true WHEN funds + at_best < amount THEN false END"
    )
    return (
        running_totals_df.filter(is_pending & is_debit)
        .withColumn("funds", expr("funds + certain").cast(TOTAL))
        .withColumn("committed", is_funded)
        .select(payments.columns)
    )


def _authorise_sequentially(payments: Iterator[dict]) -> Iterator[dict]:
    """Authorise a block of payments one at a time. ``funds`` must already reflect payments outside the block."""
    balance_deltas = defaultdict(int)
    for payment in payments:
        source_id = payment["source_account_id"]
        amount = payment["amount"]
        payment["committed"] = payment["funds"] + balance_deltas[source_id] >= amount
        if payment["committed"]:
            balance_deltas[source_id] -= amount
            balance_deltas[payment["dest_account_id"]] += amount
        yield payment


def _replay_in_blocks(
    payments: DataFrame, order: Sequence[str], block_rows: int
) -> list[DataFrame]:
    """Replay independent groups in parallel, carrying balance deltas forward between blocks of an oversized group."""
    blocks = independent_blocks(
        payments, col("source_account_id"), [col("dest_account_id")], order, block_rows
    )
    resolved_dfs = []
    delta_dfs = []
    checkpoint = IterationCheckpoint()
    for round_df in iter_block_rounds(blocks):
        if resolved_dfs:
            flows_df = aggregate_account_flows(
                resolved_dfs[-1].filter("committed")
            ).selectExpr("account_id AS source_account_id", "delta")
            delta_dfs = [
                checkpoint.advance(
                    summarise(
                        union_by_name([flows_df, *delta_dfs]),
                        ["source_account_id"],
                        {"delta": total("delta")},
                    )
                )
            ]
            funds = (col("funds") + zeroifnull("delta").cast(TOTAL)).cast(TOTAL)
            round_df = (
                lookup_join(round_df, delta_dfs[0], "source_account_id", "left")
                .withColumn("funds", funds)
                .drop("delta")
            )
        resolved_dfs.append(
            materialize(
                map_blocks(round_df, order, _authorise_sequentially).select(
                    payments.columns
                )
            )
        )
    return resolved_dfs


def authorise_in_order(
    payments: DataFrame, order: Sequence[str], block_rows: int
) -> DataFrame:
    """Populate ``committed``, running bounds passes while each at least halves the pending rows, then replay the rest."""
    resolved_dfs, current_df = [], payments
    while True:
        resolved_dfs.append(current_df.filter("committed IS NOT NULL"))
        current_df = materialize(_resolve_by_bounds(current_df, order))
        row_count, resolved_count = current_df.selectExpr(
            "count(*)", "count(committed)"
        ).first()
        if resolved_count == row_count:
            return union_by_name([*resolved_dfs, current_df])
        if resolved_count < row_count / 2:
            return union_by_name(
                [*resolved_dfs, *_replay_in_blocks(current_df, order, block_rows)]
            )


def with_balances_after(resolved_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``balance_after`` from the opening ``balance`` of the source account (the destination if there is none)."""
    is_output_leg = "is_debit OR source_account_id IS NULL"
    measures = {"moved": total("effect", col("committed"))}
    running_totals_df = accumulate(
        _compute_balance_effects(resolved_df).filter(f"committed OR {is_output_leg}"),
        ["account_id"],
        order,
        measures,
    )
    return running_totals_df.filter(is_output_leg).selectExpr(
        *resolved_df.columns, f"CAST(balance + moved AS {TOTAL}) AS balance_after"
    )
