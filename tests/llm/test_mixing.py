"""Tests for source mixing: targets against iterative redistribution, and the distribution of shard assignments."""

from collections import Counter
from itertools import cycle
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ledgerlake.llm.mixing import (
    assign_blocks_to_shards,
    sample_hypergeometric,
    named_weights,
    plan_mix,
)
from ledgerlake.llm.queries import source_mix, plan_standard_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    read_rows,
    split_words,
    write_corpus,
)
from tests.support import collect_tuples


def redistributed_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(capped.values())
        remaining_weight = sum(
            weights[source] for source in source_sizes.keys() - capped
        )
        targets = {
            source: remaining_budget * weights[source] / remaining_weight
            for source in source_sizes.keys() - capped
        }
        if not (
            newly_capped := {
                source: 2 * source_sizes[source]
                for source in targets
                if targets[source] > 2 * source_sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def odd_sources(tmp_path_factory):
    sources = ["hot"] * 5 + [None, "", "Z", "a", "\uffee", "😀"]
    rows = [
        (id, generate_text(id, id % 37), None, sources[id % len(sources)])
        for id in range(900)
    ]
    rows += [
        (id, text, None, "odd") for id, text in enumerate(EDGE_CASE_TEXTS, 1000)
    ] + [(2000, None, None, "silent")]
    return write_corpus(tmp_path_factory.mktemp("sources"), documents=rows)


@pytest.mark.parametrize("folder", ["sample", "odd_sources"], indirect=True)
def test_sampled_words_per_source_are_within_half_a_document_of_target(spark, folder):
    input_rows = read_rows(folder, "documents", "doc_id", "text", "source")
    documents = {
        id: (len(split_words(text)), source) for id, text, source in input_rows
    }
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    for size, source in documents.values():
        source_sizes[source] += size
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = redistributed_targets(source_sizes)
    rows = sorted(collect_tuples(source_mix(spark, folder)))
    assert [row[0] for row in rows] == sorted(documents)
    for id, *metrics, word_count in rows:
        size, source = documents[id]
        assert metrics == [
            size,
            source_sizes[source],
            pytest.approx(targets[source]),
        ] and word_count in (0, size, 2 * size)
        sampled_words[source] += word_count
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1e-6
        for source in source_sizes
    )


@pytest.mark.parametrize(
    ("population", "marked", "draws"),
    [(20, 7, 9), (10, 9, 8), (5, 5, 2), (0, 0, 0), (4000, 900, 2000)],
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, draws):
    arguments = (lit(value).cast("bigint") for value in (population, marked, draws))
    outcomes_df = (
        spark.range(20_000)
        .groupBy(sample_hypergeometric(*arguments, col("id")))
        .count()
    )
    observed = Counter(dict(collect_tuples(outcomes_df)))
    pmf = [
        comb(marked, x) * comb(population - marked, draws - x) / comb(population, draws)
        for x in range(draws + 1)
    ]
    assert all(pmf[x] > 0 for x in observed)
    assert (
        np.abs(
            np.cumsum([observed[x] / 20_000 for x in range(draws + 1)]) - np.cumsum(pmf)
        ).max()
        < 0.015
    )


def test_assigns_each_block_once_to_balanced_random_shards(spark):
    quotas = {0: 10_000, 1: 0, 2: 1, 3: 15_003, 4: 5_000}
    assignments = collect_tuples(
        assign_blocks_to_shards(
            spark.createDataFrame(quotas.items(), "source_number int, blocks bigint"),
            300,
            seed=1,
        )
    )
    assert sorted(row[:2] for row in assignments) == [
        (source, block) for source in quotas for block in range(quotas[source])
    ]
    shard_sizes = Counter(shard for *_, shard in assignments)
    assert sorted(shard_sizes) == list(range(300)) and set(shard_sizes.values()) == {
        100,
        101,
    }
    first_source_counts = np.bincount(
        [shard for source, _, shard in assignments if source == 0]
    )
    assert first_source_counts.var() == pytest.approx(100 * 1 / 3 * 2 / 3, rel=0.25)


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(spark, sample):
    documents_df = spark.read.parquet(f"{sample}/documents.parquet")
    mix = plan_standard_mix(documents_df)
    repartitioned_mix = plan_standard_mix(documents_df.repartition(7))
    assert sorted(collect_tuples(mix.draws)) == sorted(
        collect_tuples(repartitioned_mix.draws)
    )
    plan = mix.rows(documents_df)._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_mix_repeats_rows_by_weight_and_writes_shards_in_position_order(
    spark, tmp_path
):
    rows = [(id, generate_text(id, 10), None, "abc"[id % 3]) for id in range(90)]
    documents_df = create_dataframe(
        spark, "documents", rows + rows[:5] + [(None, "no id", None, "a")]
    )
    mix = plan_mix(
        documents_df,
        named_weights({"a": 2, "b": 1}),
        max_epochs=3,
        shards=3,
        block_words=25,
    )
    mixed_df = mix.rows(documents_df)
    assert mixed_df.columns == documents_df.columns
    assert Counter(collect_tuples(mixed_df, "doc_id", "text")) == {
        row[:2]: 2 - row[0] % 3 for row in rows if row[3] != "c"
    }

    mix.write(documents_df, str(tmp_path / "mix"))
    for shard in range(3):
        shard_rows = collect_tuples(
            spark.read.parquet(str(tmp_path / f"mix/shard={shard}")).select(
                "position", "row.source"
            )
        )
        assert [position for position, _ in shard_rows] == list(range(len(shard_rows)))
        assert 24 <= len(shard_rows) <= 36 and {source for _, source in shard_rows} == {
            "a",
            "b",
        }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, tmp_path, rows):
    assert collect_tuples(
        source_mix(spark, write_corpus(tmp_path, documents=rows))
    ) == [(1, 0, 0, 0.0, 0)] * len(rows)


def test_high_cardinality_sources_reach_targets_without_broadcast(spark, no_broadcast):
    source_sizes = {f"site{index}": 1 + index % 7 for index in range(10_500)} | {
        None: 4
    }
    rows = [
        (id, "word " * size, None, source)
        for id, (source, size) in enumerate(source_sizes.items())
    ]
    mix = plan_standard_mix(create_dataframe(spark, "documents", rows))
    targets = redistributed_targets(source_sizes)
    assert dict(collect_tuples(mix.documents, "source", "target")) == pytest.approx(
        targets
    )
    sampled_words = Counter(
        dict(collect_tuples(mix.draws.groupBy("doc_id").sum("size")))
    )
    assert all(
        abs(sampled_words[id] - targets[source]) <= source_sizes[source] / 2 + 1e-6
        for id, *_, source in rows
    )


def test_shards_are_balanced_and_random_across_source_ranges(spark):
    quotas = {
        source: 0 if 500 < source < 800 else source % 61 for source in range(1300)
    }
    assignments = collect_tuples(
        assign_blocks_to_shards(
            spark.createDataFrame(quotas.items(), "source_number int, blocks bigint"),
            300,
            seed=1,
        )
    )
    assert sorted(row[:2] for row in assignments) == [
        (source, block) for source in quotas for block in range(quotas[source])
    ]
    min_size = len(assignments) // 300
    shard_sizes = Counter(shard for *_, shard in assignments)
    assert sorted(shard_sizes) == list(range(300)) and set(shard_sizes.values()) == {
        min_size,
        min_size + 1,
    }
    subset_counts = np.bincount(
        [shard for source, _, shard in assignments if source < 400]
    )
    fraction = subset_counts.sum() / len(assignments)
    assert subset_counts.var() == pytest.approx(
        min_size * fraction * (1 - fraction), rel=0.25
    )
