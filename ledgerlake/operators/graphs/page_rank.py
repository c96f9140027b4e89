"""Weighted PageRank.

Closed cycles of transfers limit the convergence rate of plain power iteration to the damping factor.
Extrapolating over a block of six iterations cancels that error for cycles of 2, 3 and 6 nodes (power
extrapolation; Haveliwala et al., 2003). Each block is one Spark query.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from ledgerlake.operators.aggregates import summarise, total
from ledgerlake.operators.joins import Lookup, lookup_join, prepare_lookup
from ledgerlake.sources.scratch import IterationCheckpoint, materialize

_STEPS_PER_BLOCK = 6


def _run_iteration_block(
    scores: DataFrame, join_edges: Lookup, damping: float, base_score: float
) -> DataFrame:
    """Add ``next``, the score after a block of iterations that each add ``base_score`` to a node's incoming score.

    The result is in units of ``base_score``, so that every iteration of every block reuses the same generated code.
    """
    score = 1 + damping * coalesce("received", lit(0.0))
    current = scores.select("node", (col("score") / base_score - 1) / damping)
    for _ in range(_STEPS_PER_BLOCK):
        scored_edges = join_edges(current.toDF("src", "received"), "left")
        current = scored_edges.groupBy("dst").agg(F.sum(score * col("share")))
    return scores.join(
        current.toDF("node", "received").hint("merge"), "node", "left"
    ).withColumn("next", score)


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, weighted by edge ``weight`` and normalised to a mean of 1.

    A dangling node (one with no outgoing edges) distributes its score evenly across all nodes. Iteration
    stops once every score's estimated relative error is within ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    edges = materialize(edges)
    out_weights = summarise(
        edges, [col("src").alias("node")], {"sent": total("weight")}
    )
    nodes = materialize(nodes.join(out_weights.hint("merge"), "node", "left"))
    transitions = lookup_join(edges, nodes.toDF("src", "sent"), "src").selectExpr(
        "src", "dst", "weight / sent AS share"
    )
    join_edges = prepare_lookup(materialize(transitions), ["src"])

    scores = nodes.selectExpr("node", "sent IS NULL AS is_idle", "1D AS score")
    node_count, dangling_score = scores.selectExpr(
        "count(*)", "count_if(is_idle)"
    ).first()
    if dangling_score == node_count:
        return scores.drop("is_idle")

    decay = damping**_STEPS_PER_BLOCK
    checkpoint = IterationCheckpoint()
    for block_index in itertools.count():
        base_score = 1 - damping + damping * dangling_score / node_count
        state = checkpoint.advance(
            _run_iteration_block(scores, join_edges, damping, base_score)
        )
        mean, dangling_before, dangling_after, min_ratio, max_ratio = state.selectExpr(
            "avg(next)",
            "sum(IF(is_idle, score, 0))",
            "sum(IF(is_idle, next, 0))",
            "min(next / score)",
            "max(next / score)",
        ).first()
        relative_change = max(max_ratio / mean - 1, 1 - min_ratio / mean)
        if relative_change * decay / (1 - decay) <= tolerance:
            return state.select("node", (col("next") / mean).alias("score"))

        # Extrapolation amplifies error for other cycle lengths. Alternating with plain blocks offsets this if decay < 0.5.
        coefficient = decay if block_index % 2 and decay < 0.5 else 0.0
        extrapolated = (col("next") / mean - coefficient * col("score")) / (
            1 - coefficient
        )
        scores = state.select(
            "node", "is_idle", greatest(extrapolated, lit(1 - damping)).alias("score")
        )
        dangling_score = max(
            dangling_after / mean - coefficient * dangling_before, 0.0
        ) / (1 - coefficient)
