"""Test the graph jobs against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ledgerlake.functions.equivalent_sql import normalize_text
from ledgerlake.network.equivalent_sql import (
    CIRCULAR_TRANSFERS,
    TRACE_FRAUD_PROCEEDS,
    TRANSFERS,
)
from ledgerlake.network.groups import (
    linked_customers,
    transfer_communities,
    transfer_networks,
)
from ledgerlake.network.links import circular_transfers, transfer_centrality
from ledgerlake.network.tracing import trace_fraud_proceeds
from ledgerlake.operators.graphs.communities import louvain_communities
from ledgerlake.operators.graphs.components import connected_components
from ledgerlake.sources import scratch
from tests.support import (
    NOON,
    make_account,
    assert_same_rows,
    run_sql,
    make_transfer_tables,
    collect_tuples,
    make_user,
    write_ledger,
)


def write_network(folder, customers, pairs):
    return write_ledger(
        folder,
        **make_transfer_tables(
            customers, [(*pair, 6000, NOON, None) for pair in pairs]
        ),
    )


@pytest.fixture(scope="module")
def shapes(tmp_path_factory):
    """A graph with a star leading into a long chain, cycles of several lengths with inbound edges, and isolated nodes."""
    pairs = [(leaf, 500) for leaf in range(300, 500)] + [
        (500, 1),
        *itertools.pairwise(range(1, 200)),
    ]
    for start, length in [(510, 2), (520, 3), (530, 5), (540, 12)]:
        pairs += [
            (start + step, start + (step + 1) % length) for step in range(length)
        ] + [(start - 1, start)]
    return write_network(tmp_path_factory.mktemp("shapes"), range(1, 560), pairs)


def read_user_ids(folder):
    return [
        id
        for (id,) in collect_tuples(
            run_sql(folder, "SELECT id FROM bank_users ORDER BY id")
        )
    ]


def read_transfers(folder):
    return collect_tuples(
        run_sql(folder, f"SELECT sender_id, recipient_id, amount FROM {TRANSFERS}")
    )


def expected_connected_groups(users, pairs, amounts):
    """Return (user, minimum id, size, total amount) for each user's connected component, using BFS."""
    neighbours = defaultdict(set)
    for a, b in pairs:
        neighbours[a].add(b)
        neighbours[b].add(a)
    rows = {}
    for start in users:
        if start not in rows:
            component, frontier = {start}, {start}
            while (
                frontier := {
                    neighbour for member in frontier for neighbour in neighbours[member]
                }
                - component
            ):
                component |= frontier
            summary = (
                min(component),
                len(component),
                sum(amounts[member] for member in component),
            )
            rows.update({member: (member, *summary) for member in component})
    return sorted(rows.values())


@pytest.mark.parametrize(
    "folder", ["sample", "awkward", "shapes", "empty"], indirect=True
)
def test_transfer_networks_match_bfs_components(spark, folder):
    transfers = read_transfers(folder)
    sent_totals = Counter()
    for sender, _, amount in transfers:
        sent_totals[sender] += amount
    expected = expected_connected_groups(
        read_user_ids(folder), [row[:2] for row in transfers], sent_totals
    )
    assert sorted(collect_tuples(transfer_networks(spark, folder))) == expected


@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"], indirect=True)
def test_linked_customers_match_bfs_components(spark, folder, no_broadcast):
    pairs = []
    for column in ("email", "phone_number", "address"):
        value = normalize_text(f"trim({column}, ' ')")
        query = f"SELECT list(id) FROM bank_users WHERE {value} != '' GROUP BY {value} HAVING count(*) <= 20"
        pairs += [
            pair
            for (ids,) in collect_tuples(run_sql(folder, query))
            for pair in itertools.combinations(ids, 2)
        ]
    wealth = Counter(
        dict(
            collect_tuples(
                run_sql(
                    folder,
                    "SELECT owner, sum(balance + stock_value) FROM bank_accounts GROUP BY 1",
                )
            )
        )
    )
    assert sorted(
        collect_tuples(linked_customers(spark, folder))
    ) == expected_connected_groups(read_user_ids(folder), pairs, wealth)


def test_contraction_alone_converges_on_long_chain_and_large_star(spark):
    chain = spark.range(3000).selectExpr("id AS src", "id + 1 AS dst")
    star = spark.range(5000, 8000).selectExpr("id AS src", "9000L AS dst")
    labels = connected_components(chain.union(star), block_rows=20)
    components = (
        labels.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert sorted(collect_tuples(components)) == [(0, 3000, 3001), (5000, 9000, 3001)]


def test_values_shared_by_more_than_twenty_customers_are_ignored(spark, tmp_path):
    users = [
        make_user(id, address="first" if id <= 20 else "second") for id in range(1, 42)
    ]
    folder = write_ledger(tmp_path, bank_users=users, bank_accounts=[make_account(1)])
    assert Counter(collect_tuples(linked_customers(spark, folder), "group_size")) == {
        (20,): 20,
        (1,): 21,
    }


@pytest.mark.parametrize(
    "folder", ["sample", "awkward", "shapes", "empty"], indirect=True
)
def test_centrality_is_within_one_percent_of_exact_solution(spark, folder):
    index = {id: position for position, id in enumerate(read_user_ids(folder))}
    weights = np.zeros((len(index), len(index)))
    for sender, recipient, amount in read_transfers(folder):
        weights[index[recipient], index[sender]] += max(float(amount), 0)
    weights[:, weights.sum(axis=0) == 0] = 1
    exact = np.linalg.solve(
        np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(index), 0.15),
    )
    assert dict(collect_tuples(transfer_centrality(spark, folder))) == pytest.approx(
        dict(zip(index, exact)), rel=0.01
    )


def test_cycles_through_hub_are_reported_once(spark, tmp_path):
    hub_edges = [
        pair for leaf in range(1, 60) if leaf != 30 for pair in ((leaf, 30), (30, leaf))
    ]
    folder = write_network(
        tmp_path, range(1, 60), [*hub_edges, *itertools.permutations((1, 2, 58, 59), 2)]
    )
    expected = run_sql(folder, CIRCULAR_TRANSFERS)
    assert len(expected) == 20
    assert_same_rows(circular_transfers(spark, folder), expected)


@pytest.mark.parametrize(("length", "block_rows"), [(8, 3), (200, 10**6)])
def test_fraud_tracing_reaches_last_hop_of_long_chains(
    spark, tmp_path, length, block_rows
):
    rng = random.Random(2)
    day = timedelta(days=1)
    fraud_chain = [
        (
            100 + hop % 7,
            100 + (hop + 1) % 7,
            5,
            NOON + 3 * hop * day,
            1 if hop == 0 else None,
        )
        for hop in range(length)
    ]
    random_transfers = [
        (
            rng.randint(100, 112),
            rng.randint(107, 112),
            5,
            NOON + rng.randint(0, 3 * length) * day,
            None,
        )
        for _ in range(5 * length)
    ]
    folder = write_ledger(
        tmp_path,
        **make_transfer_tables(range(100, 113), fraud_chain + random_transfers),
    )
    traced = trace_fraud_proceeds(spark, folder, block_rows=block_rows).toArrow()
    assert_same_rows(traced, run_sql(folder, TRACE_FRAUD_PROCEEDS))
    assert (length, length - 1) in collect_tuples(traced, "transaction_id", "hop")


def test_communities_recover_cliques_with_shared_payee(spark, tmp_path):
    cliques = [range(start, start + 6) for start in range(10, 130, 10)]
    pairs = [pair for clique in cliques for pair in itertools.permutations(clique, 2)]
    pairs += [(member, 1) for clique in cliques for member in clique] * 2
    pairs += [(left[0], right[1]) for left, right in itertools.pairwise(cliques)]
    folder = write_network(tmp_path, [1, 2, *itertools.chain(*cliques)], pairs)
    members = defaultdict(set)
    for user_id, community in collect_tuples(
        transfer_communities(spark, folder), "user_id", "community_id"
    ):
        members[community].add(user_id)
    assert sorted(
        sorted(group - {1}) for group in members.values() if group != {1}
    ) == [[2], *map(list, cliques)]


def test_sample_communities_have_high_modularity_and_correct_counts(spark, sample):
    result = transfer_communities(spark, sample).toArrow()
    labels = dict(collect_tuples(result, "user_id", "community_id"))
    assert sorted(labels) == read_user_ids(sample)
    edges = [
        (labels[sender], labels[recipient])
        for sender, recipient, _ in read_transfers(sample)
    ]
    internal_counts = Counter(a for a, b in edges if a == b)
    degrees = Counter(itertools.chain(*edges))
    assert (
        +Counter(dict(collect_tuples(result, "community_id", "internal_count")))
        == internal_counts
    )
    assert (
        internal_counts.total() / len(edges)
        - sum((degree / (2 * len(edges))) ** 2 for degree in degrees.values())
        > 0.5
    )


def test_empty_ledger_has_no_communities(spark, empty):
    assert transfer_communities(spark, empty).isEmpty()


def test_no_community_merge_improves_modularity(spark, tmp_path):
    """A ring of triangles needs several Louvain levels before merging neighbours stops improving modularity."""
    pairs = [
        (start + a, start + b)
        for start in range(0, 450, 3)
        for a, b in ((0, 1), (1, 2), (0, 2))
    ]
    pairs += [(start + 2, (start + 3) % 450) for start in range(0, 450, 3)]
    result = transfer_communities(
        spark, write_network(tmp_path, range(450), pairs), resolution=0.5
    )
    labels = dict(collect_tuples(result, "user_id", "community_id"))
    edges = [sorted((labels[a], labels[b])) for a, b in pairs]
    degrees = Counter(itertools.chain(*edges))
    cut_weights = Counter((a, b) for a, b in edges if a != b)
    penalty = 0.5 / (2 * len(pairs))
    assert cut_weights and all(
        weight <= penalty * degrees[a] * degrees[b]
        for (a, b), weight in cut_weights.items()
    )


def run_community_detection(spark, pairs, resolution, **options):
    """Run Louvain and return each node's community and the number of scratch tables written."""
    edges = spark.createDataFrame(
        [(*pair, 1) for pair in pairs], "src bigint, dst bigint, weight bigint"
    )
    with patch.object(scratch, "_stored", wraps=scratch._stored) as write_spy:
        return (
            dict(collect_tuples(louvain_communities(edges, resolution, **options))),
            write_spy.call_count,
        )


def assert_no_merge_improves_modularity(pairs, labels, resolution):
    edges = [sorted((labels[a], labels[b])) for a, b in pairs]
    degrees = Counter(itertools.chain(*edges))
    cut_weights = Counter((a, b) for a, b in edges if a != b)
    assert all(
        2 * len(pairs) * weight <= resolution * degrees[a] * degrees[b]
        for (a, b), weight in cut_weights.items()
    )


def test_louvain_converges_in_few_iterations_on_random_graph(spark):
    rng = random.Random(3)
    pairs = [tuple(rng.sample(range(1500), 2)) for _ in range(9000)]
    labels, scratch_table_count = run_community_detection(spark, pairs, 2.0)
    assert_no_merge_improves_modularity(pairs, labels, 2.0)
    assert scratch_table_count <= 50


def test_louvain_with_small_blocks_recovers_cliques_and_star_in_few_iterations(spark):
    cliques = [list(range(start, start + 5)) for start in range(10, 210, 10)]
    star = [1, *range(1000, 1600)]
    pairs = [
        pair for clique in cliques for pair in itertools.permutations(clique, 2)
    ] * 2
    pairs += [(clique[0], 1) for clique in cliques] + [(payer, 1) for payer in star[1:]]
    labels, scratch_table_count = run_community_detection(
        spark, pairs, 1.0, block_ties=80
    )
    members = defaultdict(list)
    for node in sorted(labels):
        members[labels[node]].append(node)
    assert sorted(members.values()) == [star, *cliques]
    assert scratch_table_count <= 50


def test_clique_larger_than_block_forms_one_community(spark):
    labels, _ = run_community_detection(
        spark, list(itertools.combinations(range(8), 2)), 0.5, block_ties=12
    )
    assert sorted(labels) == list(range(8)) and len(set(labels.values())) == 1
