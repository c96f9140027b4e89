"""Tests for the Katz backoff model against an in-memory reference implementation."""

import random
from collections import Counter, defaultdict
from functools import cache
from math import log10
from zlib import crc32

import pytest

from ledgerlake.llm.katz import KatzModel, fit_katz, good_turing_discounts
from ledgerlake.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    read_rows,
    split_words,
    write_corpus,
)
from tests.support import collect_tuples

END, START = " end", " start"


def ngrams(text, order):
    tokens = [START] * (order - 1) + split_words(text) + [END]
    return [
        (tuple(tokens[i - order + 1 : i]), tokens[i])
        for i in range(order - 1, len(tokens))
    ]


def fit_reference_katz(texts, order):
    """Fit an in-memory Katz model and return its P(word | context) function and unigram counts."""
    counts_by_context = defaultdict(Counter)
    for size in range(1, order + 1):
        for context, word in (ngram for text in texts for ngram in ngrams(text, size)):
            counts_by_context[context][word] += 1
    counts_of_counts = [Counter() for _ in range(order)]
    for context, word_counts in counts_by_context.items():
        counts_of_counts[len(context)].update(word_counts.values())
    discounts = [
        dict(enumerate(good_turing_discounts(frequencies, 5), 1))
        for frequencies in counts_of_counts
    ]

    @cache
    def distribution(context):
        discounted_counts = {
            word: n * discounts[len(context)].get(n, 1)
            for word, n in counts_by_context[context].items()
        }
        total = counts_by_context[context].total() + (
            discounted_counts == counts_by_context[context]
        )
        observed_probs = {word: n / total for word, n in discounted_counts.items()}
        lower_order_mass = (
            sum(probability(context[1:], word) for word in observed_probs)
            if context
            else 0
        )
        return observed_probs, (1 - sum(observed_probs.values())) / (
            1 - lower_order_mass
        )

    def probability(context, word):
        observed_probs, backoff = distribution(context)
        return observed_probs.get(word) or backoff * (
            probability(context[1:], word) if context else 1
        )

    return probability, counts_by_context[()]


def expected_scores(train_texts, rows, order):
    probability, counts = fit_reference_katz(train_texts, order)
    denominator = counts.total() + len(counts) + 1
    for id, text in rows:
        doc_ngrams = ngrams(text, order)
        base_score = sum(
            log10((counts[word] + 1) / denominator) for _, word in doc_ngrams
        )
        score = sum(log10(probability(*ngram)) for ngram in doc_ngrams)
        yield id, len(doc_ngrams), sum(
            word in counts for _, word in doc_ngrams
        ), pytest.approx(base_score), pytest.approx(score)


def generate_zipf_texts(count, seed):
    rng = random.Random(seed)
    words = [f"w{rank}" for rank in range(1500)]
    weights = [1 / rank**1.2 for rank in range(1, 1501)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(0, 60)))
        for _ in range(count)
    ]


def test_discounts_match_good_turing_formula_and_reserve_singleton_mass():
    frequencies = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 45}
    discounts = good_turing_discounts(frequencies, 5)
    assert discounts[0] == pytest.approx((0.6 - 0.27) / 0.73)
    assert sum(
        n * frequencies[n] * (1 - discount) for n, discount in enumerate(discounts, 1)
    ) == pytest.approx(1000)
    assert (
        good_turing_discounts({}, 5) == good_turing_discounts({1: 1, 2: 9}, 5) == [0.5]
    )


def test_discounts_use_power_law_fit_for_sparse_frequencies():
    # Averaged over gaps of width 2, these frequencies equal 7200 / count ** 2.
    frequencies = {2: 3600, 4: 900, 6: 400, 8: 225, 10: 144}
    expected = [(count / (count + 1) - 1 / 6) / (1 - 1 / 6) for count in range(1, 6)]
    assert good_turing_discounts(frequencies, 5) == pytest.approx(expected)


def test_discounts_all_low_counts_in_heavily_duplicated_corpus(spark):
    train_texts = generate_zipf_texts(200, 4) + generate_zipf_texts(120, 4)
    model = fit_katz(create_dataframe(spark, "documents", enumerate(train_texts)))
    rows = list(enumerate(generate_zipf_texts(20, 5)))
    for discounts in model.discounting.shares:
        assert (
            len(discounts) == 5
            and 0 < discounts[0]
            and discounts == sorted(discounts)
            and discounts[-1] < 1
        )
    assert sorted(
        collect_tuples(model.score(create_dataframe(spark, "documents", rows)))
    ) == list(expected_scores(train_texts, rows, 2))


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_across_many_blocks(
    spark, tmp_path, no_broadcast, order
):
    train_texts = (
        generate_zipf_texts(200, 1) + ["always the same"] * 70 + EDGE_CASE_TEXTS[:-1]
    )
    rows = list(
        enumerate(
            train_texts[150:]
            + generate_zipf_texts(40, 2)
            + EDGE_CASE_TEXTS
            + ["always different"]
        )
    )
    fit_katz(
        create_dataframe(spark, "documents", enumerate(train_texts)),
        str(tmp_path),
        order=order,
        block_tokens=700,
    )
    scores_df = KatzModel(spark, str(tmp_path)).score(
        create_dataframe(spark, "documents", rows + rows[:2]), block_tokens=2000
    )
    assert sorted(collect_tuples(scores_df)) == list(
        expected_scores(train_texts, sorted(rows + rows[:2]), order)
    )


def test_stored_probabilities_sum_to_one_for_every_context(spark):
    texts = generate_zipf_texts(60, 3) + ["always the same"] * 9
    model = fit_katz(create_dataframe(spark, "documents", enumerate(texts)), order=3)
    discounting = model.discounting
    counts = {
        row[:-1]: row[-1]
        for order in (1, 2, 3)
        for row in collect_tuples(model.tables.ngrams(order).rows())
    }
    contexts = {
        row[:-2]: row[-2:]
        for order in (2, 3)
        for row in collect_tuples(model.tables.contexts(order).rows())
    }
    contexts[()] = discounting.unigram_total, discounting.unknown_share

    @cache
    def probability(ngram):
        total, backoff = contexts[ngram[:-1]]
        if count := counts.get(ngram):
            return (
                dict(enumerate(discounting.shares[len(ngram) - 1], 1)).get(count, 1)
                * count
                / total
            )
        return backoff * (probability(ngram[1:]) if ngram[1:] else 1)

    tokens = [ngram for ngram in counts if len(ngram) == 1] + [("unknown",)]
    for context in contexts:
        assert sum(probability(context + token) for token in tokens) == pytest.approx(
            1, abs=1e-12
        )


def test_sample_scores_match_reference_and_beat_add_one_smoothing_on_held_out_text(
    spark, sample
):
    rows = sorted(read_rows(sample, "documents", "doc_id", "text"))
    train_texts = [text for id, text in rows if crc32(str(id).encode()) % 7 != 2]
    result = language_model_scores(spark, sample).toArrow()
    scores = collect_tuples(
        result, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    assert sorted(scores) == list(expected_scores(train_texts, rows, 2))
    assert set(collect_tuples(result, "train_tokens")) == {
        (sum(len(split_words(text)) + 1 for text in train_texts),)
    }
    held_out = result.filter(result["held_out"]).to_pydict()
    assert len(held_out["score"]) == len(rows) - len(train_texts)
    assert sum(held_out["score"]) > sum(held_out["base_score"])


def test_handles_empty_tables(spark, tmp_path):
    assert language_model_scores(spark, write_corpus(tmp_path)).isEmpty()
    model = fit_katz(create_dataframe(spark, "documents", []))
    assert collect_tuples(
        model.score(create_dataframe(spark, "documents", [(None, "a b")]))
    ) == [(None, 3, 0, 0.0, 0.0)]
