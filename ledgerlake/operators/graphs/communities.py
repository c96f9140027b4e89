"""Modularity-based community detection using the Louvain method."""

from __future__ import annotations

import itertools
from collections import defaultdict, deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from ledgerlake.operators.aggregates import count, maximum, summarise, total
from ledgerlake.operators.graphs.components import connected_components
from ledgerlake.operators.graphs.edges import symmetrise_edges, with_endpoint_attribute
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.ordered import accumulate
from ledgerlake.sources.scratch import IterationCheckpoint, keeping_result, materialize

BLOCK_EDGES = 100_000

# Minimum gain for a move, as a fraction of the node's strength, so that rounding errors can't prevent convergence.
_GAIN_TOLERANCE = 1e-9


def _find_best_neighbours(
    edges: DataFrame, penalty: float, seed: int, hub_threshold: int
) -> DataFrame:
    """Return each ``src`` that can increase modularity by joining a neighbour, with the best neighbour as ``dst``.

    Ties are broken by ``pair``, a symmetric hash of the edge's endpoints. ``load`` is the node's degree, capped at
    ``hub_threshold``: a block holds only edges whose other endpoint is also in it, and that endpoint counts them too.
    """
    gain = col("weight") - expr("double(src_strength) * dst_strength") * penalty
    pair_hash = xxhash64(least("src", "dst"), greatest("src", "dst"), lit(seed))
    candidate = struct(
        gain.alias("gain"), pair_hash.alias("pair"), "dst", "dst_strength", "weight"
    )
    has_gain = gain > 2 * _GAIN_TOLERANCE * least("src_strength", "dst_strength")
    best = summarise(
        edges,
        ["src", "src_strength"],
        {"best": maximum(when(has_gain, candidate)), "ties": count()},
    )
    return best.filter("best IS NOT NULL").selectExpr(
        "src", "src_strength", "best.*", f"least(ties, {hub_threshold}) AS load"
    )


def _assign_to_hubs(
    best_neighbours: DataFrame, hubs: DataFrame, penalty: float
) -> DataFrame:
    """Form a community per hub, adding nodes by descending edge weight to strength ratio while modularity increases."""
    candidates = lookup_join(best_neighbours, hubs.select("dst"), "dst").join(
        hubs.selectExpr("dst AS src"), "src", "left_anti"
    )
    candidates = materialize(
        candidates.withColumn("place", expr("src_strength / weight"))
    )
    ranked = accumulate(
        candidates,
        ["dst"],
        ["place", "src"],
        {"ahead": total("src_strength")},
        inclusive=False,
    )
    accepted = ranked.filter(
        col("weight") > expr("double(src_strength) * (dst_strength + ahead)") * penalty
    )
    members = accepted.select("src", "dst", "src_strength").union(
        hubs.select("dst", "dst", "dst_strength")
    )
    members = materialize(members.toDF("node", "community", "strength"))
    volumes = summarise(members, ["community"], {"volume": total("strength")})
    return lookup_join(members, volumes, "community").select(
        "node", "community", "volume"
    )


def _assign_blocks(
    best_neighbours: DataFrame, cluster_edges: DataFrame, block_ties: int
) -> DataFrame:
    """Partition nodes into blocks of about ``block_ties`` edges, co-locating those connected by ``cluster_edges``.

    A cluster too large for one block is split. Mutual best neighbours stay in the same block.
    """
    clusters = connected_components(cluster_edges).toDF("src", "cluster")
    members = best_neighbours.join(clusters, "src", "left").withColumn(
        "cluster", coalesce("cluster", "src")
    )
    members = materialize(
        members.select("src", "src_strength", "pair", "load", "cluster")
    )
    block_count = (
        members.selectExpr("zeroifnull(sum(load))").first()[0] // block_ties + 1
    )
    block_expr = f"pmod(xxhash64(cluster, pmod(pair, ceil(cluster_load / {block_ties}))), {block_count})"
    with_load = lookup_join(
        members,
        summarise(members, ["cluster"], {"cluster_load": total("load")}),
        "cluster",
    )
    return materialize(
        with_load.selectExpr(
            "src AS node", "src_strength AS strength", f"{block_expr} AS block"
        )
    )


def _optimise_block_modularity(block: pa.Table, penalty: float) -> pa.Table:
    """Greedily move each node to the community in its block with the highest modularity gain, until convergence.

    The gain is the node's edge weight into the community, minus a penalty on the strength of its other members.
    """
    block = block.select(["src", "src_strength", "dst", "weight"])
    block = block.sort_by(
        [(name, "ascending") for name in ("src_strength", "src", "dst")]
    )
    adjacency, strength = defaultdict(list), {}
    for node, node_strength, neighbour, weight in zip(
        *(column.to_numpy().tolist() for column in block.columns)
    ):
        adjacency[node].append((neighbour, weight))
        strength[node] = node_strength

    community = {node: node for node in adjacency}
    volume = dict(strength)
    queue, queued = deque(adjacency), set(adjacency)
    has_moved = False
    while queue:
        queued.remove(node := queue.popleft())
        current = community[node]
        node_penalty = penalty * strength[node]
        gains = {}
        volume[current] -= strength[node]
        for neighbour, weight in adjacency[node]:
            candidate = community[neighbour]
            gains[candidate] = (
                gains.get(candidate, -node_penalty * volume[candidate]) + weight
            )
        best = max(gains, key=gains.get)
        if gains[best] - gains[current] > _GAIN_TOLERANCE * strength[node]:
            community[node], has_moved = best, True
            to_revisit = [
                other
                for other, _ in adjacency[node]
                if other not in queued and community[other] != best
            ]
            queue.extend(to_revisit)
            queued.update(to_revisit)
        volume[community[node]] += strength[node]
        # A move also changes the penalties of non-adjacent nodes, so requeue all nodes.
        if has_moved and not queue:
            queue, queued, has_moved = deque(adjacency), set(adjacency), False
    labels = list(community.values())
    return pa.table(
        {
            "node": list(community),
            "community": labels,
            "volume": [volume[label] for label in labels],
        }
    )


def _move_nodes(
    edges: DataFrame,
    best_neighbours: DataFrame,
    penalty: float,
    block_ties: int,
    hub_threshold: int,
) -> DataFrame:
    """Assign a ``community`` to each ``node`` with a best neighbour; ``volume`` is the community's total strength.

    Each community is confined to one hub or one block, so parallel moves never invalidate each other's gains.
    """
    target_loads = summarise(
        best_neighbours, ["dst", "dst_strength"], {"load": total("load")}
    )
    hubs = target_loads.filter(col("load") > hub_threshold)
    cluster_edges = best_neighbours
    hub_members = None
    if not hubs.isEmpty():
        hub_members = materialize(
            _assign_to_hubs(best_neighbours, materialize(hubs), penalty)
        )
        best_neighbours = materialize(
            best_neighbours.join(
                hub_members.selectExpr("node AS src"), "src", "left_anti"
            )
        )
        cluster_edges = lookup_join(
            best_neighbours, hub_members.selectExpr("node AS dst"), "dst", "left_anti"
        )

    blocks = _assign_blocks(best_neighbours, cluster_edges, block_ties)
    intra_block_edges = with_endpoint_attribute(edges, blocks, "block").filter(
        "src_block = dst_block"
    )
    # A zero-weight self-loop makes a node's current community a candidate, even without a neighbour in the block.
    block_members = (
        intra_block_edges.select("src_block", "src", "src_strength", "dst", "weight")
        .union(blocks.selectExpr("block", "node", "strength", "node", "0"))
        .groupBy("src_block")
        .applyInArrow(
            lambda block: _optimise_block_modularity(block, penalty),
            "node bigint, community bigint, volume bigint",
        )
    )
    return block_members if hub_members is None else block_members.union(hub_members)


def _coarsen_edges(edges: DataFrame, communities: DataFrame) -> DataFrame:
    """Build the edges of the next level by collapsing each community into a single node.

    Nodes without a best neighbour are dropped: if no single neighbour gives a gain, no union of them can.
    """
    relabelled = with_endpoint_attribute(
        edges, communities.selectExpr("node", "(community, volume) AS group"), "group"
    ).selectExpr(
        "src_group.community AS src",
        "src_group.volume AS src_strength",
        "dst_group.community AS dst",
        "dst_group.volume AS dst_strength",
        "weight",
    )
    return summarise(
        relabelled.filter("src != dst"),
        relabelled.columns[:-1],
        {"weight": total("weight")},
    )


def louvain_communities(
    edges: DataFrame, resolution: float, block_ties: int = BLOCK_EDGES
) -> DataFrame:
    """Label each ``node`` that has an edge with a ``community``, treating the weighted edges as undirected.

    Uses the Louvain method (Blondel et al., 2008): nodes are merged into small communities, which become
    the nodes of the next level, until no move increases modularity. Modularity penalises a community's
    total weight, so a hub connected to every node can't absorb the whole graph.

    Within a level, blocks of about ``block_ties`` edges are optimised in parallel, so the number of Spark jobs
    doesn't grow with the number of moves. Each level partitions all remaining edges into new blocks.
    """
    spark = edges.sparkSession
    hub_threshold = block_ties // 4 + 1
    with keeping_result(spark) as keep_labels:
        checkpoint = IterationCheckpoint()
        undirected = checkpoint.advance(
            summarise(
                symmetrise_edges(edges), ["src", "dst"], {"weight": total("weight")}
            )
        )
        nodes = materialize(
            summarise(
                undirected, [col("src").alias("node")], {"strength": total("weight")}
            )
        )
        penalty = resolution / (nodes.agg(F.sum("strength")).first()[0] or 1)
        level_edges = checkpoint.advance(
            with_endpoint_attribute(undirected.filter("src != dst"), nodes, "strength")
        )
        label_mappings = [nodes.selectExpr("node", "node AS community")]
        for seed in itertools.count():
            with keeping_result(spark) as keep_result:
                best_neighbours = materialize(
                    _find_best_neighbours(level_edges, penalty, seed, hub_threshold)
                )
                if best_neighbours.isEmpty():
                    break
                communities = keep_result(
                    _move_nodes(
                        level_edges, best_neighbours, penalty, block_ties, hub_threshold
                    )
                )
            label_mappings.append(communities.drop("volume"))
            level_edges = checkpoint.advance(_coarsen_edges(level_edges, communities))

        labels = label_mappings.pop()
        for mapping in reversed(label_mappings):
            relabelled = lookup_join(
                mapping, labels.toDF("community", "later"), "community", "left"
            )
            labels = relabelled.selectExpr(
                "node", "coalesce(later, community) AS community"
            )
        return keep_labels(labels)
