"""Held-out accuracy tests for the quality and toxicity classifiers. The toxic and low-quality texts are synthetic."""

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm.quality import estimate_prior, fit_quality_model, minimise_risk
from ledgerlake.llm.queries import quality_scores, toxicity_scores
from ledgerlake.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_model,
    hash_terms,
    build_term_matrix,
)
from ledgerlake.llm.training import sigmoid
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import collect_tuples

JOBS = [(quality_scores, "quality", 3, 1), (toxicity_scores, "toxic", 5, 0)]


@pytest.mark.parametrize(("job", "label", "folds", "fold"), JOBS)
def test_held_out_recall_is_high_for_both_classes(
    spark, large_sample, job, label, folds, fold
):
    rows = collect_tuples(job(spark, large_sample))
    true_labels = dict(read_rows(large_sample, "labels", "doc_id", label))
    assert sorted(row[:1] for row in rows) == sorted(
        read_rows(large_sample, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    for class_label in (0, 1):
        assert (
            np.mean(
                [
                    row[3] == class_label
                    for row in rows
                    if row[1] and true_labels.get(row[0]) == class_label
                ]
            )
            > 0.9
        )


@pytest.mark.parametrize(("job", "label", "folds", "fold"), JOBS)
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, tmp_path_factory, job, label, folds, fold
):
    texts = {
        id: generate_text(id) + " JUNK!! twit" * 5 * (id % 4 == 0) for id in range(120)
    }

    def compute_scores(flip_held_out, source):
        is_bad_by_id = {
            id: (id % 4 == 0)
            ^ (flip_held_out and crc32(str(id).encode()) % folds == fold)
            for id in texts
        }
        labels = [
            (id, int(not is_bad), int(is_bad)) for id, is_bad in is_bad_by_id.items()
        ]
        documents = [(id, text, source, source) for id, text in texts.items()]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp(label), documents=documents, labels=labels
        )
        return sorted(collect_tuples(job(spark, corpus_dir)))

    assert compute_scores(False, "a") == compute_scores(True, None)


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_pu_learning_recovers_class_prior_and_decision_boundary(prior):
    rng = np.random.default_rng(1)
    is_positive = rng.random(6000) < prior
    positives = rng.normal(0, 0.05, (3000, 5))
    unlabelled = rng.normal(0, 0.05, (6000, 5)) + 0.15 * ~is_positive[:, None]
    estimated_prior = estimate_prior(positives, unlabelled)
    weights, bias = minimise_risk(positives, unlabelled, estimated_prior, l2=1e-5)
    assert estimated_prior == pytest.approx(prior, abs=0.03)
    assert ((unlabelled @ weights + bias >= 0) == is_positive).mean() > 0.98


def test_overfitting_does_not_drive_negative_class_risk_below_zero():
    positives, unlabelled = np.random.default_rng(2).normal(0, 0.05, (2, 40, 200))
    weights, bias = minimise_risk(positives, unlabelled, 0.5, l2=0)
    assert (
        sigmoid(unlabelled @ weights + bias).mean()
        - 0.5 * sigmoid(positives @ weights + bias).mean()
        > -0.02
    )


def test_factorisation_machine_sums_all_pairwise_interactions():
    texts = pa.array([generate_text(seed, 12) for seed in range(5)] + [""])
    rng = np.random.default_rng(3)
    terms = np.unique(hash_terms(texts)[1])
    model = ToxicityModel(
        terms,
        np.array([0.1]),
        rng.normal(0, 0.1, len(terms)),
        rng.normal(0, 0.2, (3, len(terms))),
    )
    sparse = build_term_matrix(texts, terms)
    dense = np.zeros((len(texts), len(terms)))
    dense[sparse.owners(), sparse.columns] = sparse.values
    interactions = np.einsum(
        "ri,ij,rj->r", dense, np.triu(model.factors.T @ model.factors, 1), dense
    )
    assert model.predict(sparse)[0] == pytest.approx(
        sigmoid(0.1 + dense @ model.weights + interactions)
    )


def test_learns_interactions_that_linear_model_cannot(spark):
    rng, documents, labels = random.Random(4), [], []
    for id in range(1500):
        is_person = rng.random() < 0.5
        is_pest = rng.random() < 0.5
        subject = rng.choice(
            ["zorgians", "blemmish"] if is_person else ["locusts", "weevils"]
        )
        remark = rng.choice(
            ["vermin", "plague"] if is_pest else ["voters", "neighbours"]
        )
        documents.append(
            (id, f"{generate_text(id, 8)} {subject} {generate_text(-id, 4)} {remark}")
        )
        labels.append((id, None, int(is_person == is_pest)))
    documents, train_labels = create_dataframe(
        spark, "documents", documents
    ), create_dataframe(spark, "labels", labels[:1200])

    def compute_accuracy(rank):
        score_col = fit_toxicity_model(documents, train_labels, rank=rank).score("text")
        held_out = collect_tuples(
            documents.filter("doc_id >= 1200").select("doc_id", score_col)
        )
        return np.mean([(score >= 0.5) == labels[id][2] for id, score in held_out])

    assert compute_accuracy(rank=0) < 0.65
    assert compute_accuracy(rank=4) > 0.95


def test_learns_interaction_of_infrequent_individually_uninformative_terms(spark):
    common_text = generate_text(0, 400)
    documents = []
    labels = []
    for id in range(1000):
        subject = ["zorgians", "locusts"][id % 2]
        remark = ["vermin", "neighbours"][id // 2 % 2]
        documents.append(
            (id, f"{common_text} {subject} {generate_text(id, 4)} {remark}")
        )
        labels.append((id, None, int(id % 2 == id // 2 % 2)))
    documents = create_dataframe(spark, "documents", documents)
    model = fit_toxicity_model(
        documents, create_dataframe(spark, "labels", labels[:800])
    )
    assert not np.isin(
        hash_terms(pa.array(["zorgians locusts vermin neighbours"]))[1], model.terms
    ).any()
    held_out = collect_tuples(
        documents.filter("doc_id >= 800").select("doc_id", model.score("text"))
    )
    assert np.mean([(score >= 0.5) == labels[id][2] for id, score in held_out]) > 0.95


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_scores_edge_case_rows_without_truncating_text(spark, fit):
    texts = [generate_text(id) + " TWIT!!" * 30 * (id % 4 == 0) for id in range(100)]
    labels = [(id, int(id % 4 > 0), int(id % 4 == 0)) for id in range(100)] * 2 + [
        (None, 1, 1),
        (100, None, None),
    ]
    labels += [(101, 1, 0), (999, 1, 0)]
    text_with_toxic_suffix = generate_text(0, 20_000) + " TWIT!!" * 20_000
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (1, texts[1]),
        (None, texts[1]),
        (200, text_with_toxic_suffix),
    ]
    documents = create_dataframe(spark, "documents", rows)
    labels = create_dataframe(spark, "labels", labels)
    model = fit(
        documents, labels.filter("quality = 1") if fit is fit_quality_model else labels
    )
    scored_rows = collect_tuples(documents.select("doc_id", model.score("text")))
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[100] == scores[101] and scores[None] == scores[1]
    assert (scores[200] >= 0.5) == (scores[0] >= 0.5) != (scores[1] >= 0.5)


@pytest.mark.parametrize(
    ("job", "score"), [(quality_scores, 0.5), (toxicity_scores, 1 / 3)]
)
def test_empty_tables(spark, tmp_path, job, score):
    assert job(spark, write_corpus(tmp_path)).isEmpty()
    assert job(
        spark, write_corpus(tmp_path, documents=[(1, "no labels")])
    ).first().score == pytest.approx(score)
