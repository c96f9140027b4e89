"""Tests for embedding clustering and nearest-neighbour search against brute-force references."""

from itertools import product
from math import inf, nan

import numpy as np
import pytest

from ledgerlake.llm.cross_polytope import cluster_embeddings, hadamard_transform
from ledgerlake.llm.p_stable import nearest_neighbours
from ledgerlake.llm.queries import embedding_neighbours, near_duplicate_embeddings
from ledgerlake.llm.vectors import multi_probe_keys
from tests.llm.support import (
    create_dataframe,
    read_rows,
    expected_component_labels,
    write_corpus,
)
from tests.support import collect_tuples

INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [-inf, 1.0]] * 2


def generate_clustered_rows():
    """Generate isolated vectors, pairs around cosine similarity 0.9, and clusters of near and exact duplicates."""
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(400, 48))
    perturbed_vectors = (
        base_vectors[:200]
        + rng.normal(size=(200, 48)) * np.linspace(0.3, 0.6, 200)[:, None]
    )
    near_duplicates = base_vectors[300] + rng.normal(0, 0.3, (300, 48))
    vectors = np.vstack(
        [base_vectors, perturbed_vectors, near_duplicates]
    ) * rng.uniform(0.5, 2, (900, 1))
    vectors = np.vstack([vectors, np.tile(vectors[650], (100, 1))]).astype(np.float32)
    return list(zip(rng.permutation(1000).tolist(), vectors.tolist()))


def exact_neighbours(rows, k=20):
    ids, vectors = (np.array(column) for column in zip(*rows))
    for query in np.flatnonzero(ids % 20 == 0):
        scores = np.cumsum(vectors * vectors[query], axis=1)[:, -1]
        nearest = [
            candidate for candidate in np.lexsort((ids, -scores)) if candidate != query
        ][:k]
        yield from (
            (ids[query], rank, ids[neighbour], scores[neighbour])
            for rank, neighbour in enumerate(nearest, 1)
        )


def test_hadamard_transform_matches_matrix_multiplication():
    columns = np.random.default_rng(0).normal(size=(16, 3))
    matrix = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    expected = matrix @ columns
    hadamard_transform(columns)
    assert columns == pytest.approx(expected)


def test_multi_probe_keys_are_ordered_by_total_cost():
    costs = np.random.default_rng(0).random((5, 1, 3))
    codes = np.arange(15).reshape(5, 1, 3)
    choices = sorted(
        product(range(3), repeat=5), key=lambda choice: costs[range(5), 0, choice].sum()
    )[:20]
    probe_codes = np.array([codes[range(5), 0, choice] for choice in choices]).T[
        :, :, None
    ]
    expected = multi_probe_keys(
        probe_codes, np.zeros(probe_codes.shape), 1, table=7
    ).ravel()
    assert multi_probe_keys(codes, costs, 20, table=7)[0].tolist() == expected.tolist()


@pytest.mark.parametrize("tile_rows", [8192, 40])
def test_clustering_counts_each_edge_once(spark, no_broadcast, tile_rows):
    rows = generate_clustered_rows()
    ids, vectors = (np.array(column) for column in zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = expected_component_labels(ids, ids[np.argwhere(adjacency)])
    clusters_df = cluster_embeddings(
        create_dataframe(spark, "embeddings", rows), recall=0.99999, tile_rows=tile_rows
    )
    assert sorted(collect_tuples(clusters_df)) == sorted(
        (id, degree - 1, components[id])
        for id, degree in zip(ids, adjacency.sum(axis=1))
    )


def test_near_duplicate_embeddings_handles_edge_case_vectors(spark, tmp_path):
    rows = [
        (1, [1.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [1e30, 0.0]),
        (3, [1e30, 0.0]),
        (4, [-1.0]),
        (None, [1.0]),
    ]
    result_df = near_duplicate_embeddings(
        spark,
        write_corpus(tmp_path, embeddings=rows + list(enumerate(INVALID_VECTORS, 5))),
    )
    singletons = [(id, 0, id, True) for id in range(4, 5 + len(INVALID_VECTORS))]
    assert sorted(collect_tuples(result_df)) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *singletons,
    ]


def assert_high_recall(actual, rows):
    vectors = dict(rows)
    expected = list(exact_neighbours(rows))
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, neighbour_id, score in actual:
        assert query_id != neighbour_id and score == pytest.approx(
            np.dot(vectors[query_id], vectors[neighbour_id]), rel=1e-12
        )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.93 * len(expected)


@pytest.mark.parametrize("folder", ["sample", "large_sample"], indirect=True)
def test_recall_on_sample_datasets(spark, folder):
    rows = read_rows(folder, "embeddings", "vec_id", "embedding")
    assert_high_recall(collect_tuples(embedding_neighbours(spark, folder)), rows)


def test_recall_with_unequal_norms_duplicates_and_many_tiles(spark, no_broadcast):
    embeddings_df = create_dataframe(
        spark, "embeddings", rows := generate_clustered_rows()
    )
    assert_high_recall(
        collect_tuples(
            nearest_neighbours(
                embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), tile_rows=60
            )
        ),
        rows,
    )


def test_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_id(
    spark, tmp_path
):
    rows = [
        (0, [1.0, 2.0]),
        (7, [1.0]),
        (7, [1.0]),
        (3, [1.0, 0.0]),
        (5, [-9.0, -9.0]),
        (None, [5.0, 5.0]),
    ]
    rows += [(20 * index, vector) for index, vector in enumerate(INVALID_VECTORS, 1)]
    neighbours_df = embedding_neighbours(spark, write_corpus(tmp_path, embeddings=rows))
    assert sorted(collect_tuples(neighbours_df)) == [
        (0, 1, 3, 1.0),
        (0, 2, 7, 1.0),
        (0, 3, 5, -27.0),
    ]
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0])]])
def test_handles_empty_and_single_row_tables(spark, tmp_path, rows):
    folder = write_corpus(tmp_path, embeddings=rows)
    assert embedding_neighbours(spark, folder).isEmpty()
    assert collect_tuples(near_duplicate_embeddings(spark, folder)) == [
        (id, 0, id, True) for id, _ in rows
    ]
