"""Tests for SimHash clustering against brute-force fingerprints and Hamming distances."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerlake.llm.queries import near_duplicate_documents
from ledgerlake.llm.simhash import (
    drop_near_duplicates,
    find_near_pairs,
    cluster_by_simhash,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    read_rows,
    expected_component_labels,
    split_words,
    write_corpus,
)
from tests.support import collect_tuples


def simhash(text):
    words = split_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force(rows, radius=3):
    fingerprints = {id: simhash(text) for id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    components = expected_component_labels(fingerprints, edges)
    return [
        (id, f"{fingerprints[id]:016x}", components[id]) for id in sorted(fingerprints)
    ]


def test_sample_clusters_match_brute_force(spark, sample):
    expected = brute_force(read_rows(sample, "documents", "doc_id", "text"))
    assert sorted(collect_tuples(near_duplicate_documents(spark, sample))) == expected
    assert len({row[2] for row in expected}) < len(expected)


@pytest.mark.parametrize(
    "rows", [[], list(enumerate(EDGE_CASE_TEXTS * 2, -3))], ids=["empty", "odd"]
)
def test_edge_case_clusters_match_brute_force(spark, tmp_path, rows):
    assert sorted(
        collect_tuples(
            near_duplicate_documents(spark, write_corpus(tmp_path, documents=rows))
        )
    ) == brute_force(rows)


def test_tiling_preserves_clusters_of_chained_near_duplicates(spark, no_broadcast):
    rng = random.Random(1)
    words = generate_text(0, 300).split()
    rows = []
    for id in rng.sample(range(10_000), 300):
        words[rng.randrange(len(words))] = f"edit{id}"
        rows.append((id, " ".join(words)))
    expected = [(id, component_id) for id, _, component_id in brute_force(rows)]
    clusters_df = cluster_by_simhash(
        create_dataframe(spark, "documents", rows), tile_rows=4
    )
    assert sorted(collect_tuples(clusters_df, "doc_id", "component_id")) == expected
    assert 1 < len({component_id for _, component_id in expected}) < 150


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_sliced_hamming_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    flip_masks = (
        np.packbits(rng.random((500, 64)) < rng.random((500, 1)) / 10, axis=1)
        .view(np.int64)
        .ravel()
    )
    candidates = flip_masks[:300] ^ -12345
    probes = flip_masks[300:] ^ -12345
    starts, stops = np.sort(rng.integers(0, 301, (2, 200)), axis=0)
    expected = [
        (probe, candidate)
        for probe, start, stop in zip(probes, starts, stops)
        for candidate in candidates[start:stop]
        if (int(probe ^ candidate) % 2**64).bit_count() <= radius
    ]
    actual = [
        pair
        for batch in find_near_pairs(candidates, probes, starts, stops, radius)
        for pair in zip(*batch)
    ]
    assert expected and sorted(actual) == sorted(expected)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (5, generate_text(1)),
        (2, generate_text(1).upper()),
        (2, generate_text(1).upper()),
        (7, generate_text(2)),
        (8, None),
        (9, ""),
        (None, "a"),
    ]
    documents_df = create_dataframe(spark, "documents", rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(collect_tuples(deduplicated_df, "doc_id", "text", "row")) == [
        (*rows[index], "extra") for index in (1, 3, 4)
    ]
    assert cluster_by_simhash(documents_df).count() == len(rows)
