"""A quality classifier trained on trusted documents and unlabelled web text, with no negative examples.

The unlabelled data mixes positives and negatives, so the loss on negatives is estimated by subtracting
the positives' contribution. That estimate is unbiased but overfitting can drive it below zero, so it is
clamped at zero (non-negative positive-unlabelled learning; Kiryo et al., 2017).
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from ledgerlake.llm.batches import (
    concat_text_bytes,
    map_texts,
    matrix_to_list_array,
    split_words,
)
from ledgerlake.llm.training import Adam, sample_ids, sigmoid, with_texts

# Character classes whose frequencies are features. Lowercase and non-ASCII letters fall into a default class.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\t\n\v\f\r",
    *string.punctuation,
)
# Upper bounds, in characters, of the word-length bins whose frequencies are features. Longer words get an extra bin.
_WORD_LENGTHS = (3, 6, 12, 24)
_NUM_FEATURES = len(_CHARACTER_CLASSES) + len(_WORD_LENGTHS) + 5
_TRAINING_STEPS = 500


def extract_style_features(texts: pa.Array) -> np.ndarray:
    """Return one row of features in [0, 1] per text, covering character classes, word lengths and repeated words."""
    num_texts = len(texts)

    def frequencies(
        text_ids: np.ndarray, bin_ids: np.ndarray, num_bins: int, min_total: int
    ) -> np.ndarray:
        counts = np.bincount(
            text_ids * num_bins + bin_ids, minlength=num_texts * num_bins
        ).reshape(num_texts, num_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), min_total)

    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    data, starts = concat_text_bytes(texts)
    byte_text_ids = np.repeat(np.arange(num_texts), np.diff(starts, append=len(data)))
    characters = frequencies(
        byte_text_ids, byte_to_class[data], len(_CHARACTER_CLASSES) + 1, min_total=50
    )

    words, text_ids = split_words(texts)
    lengths = frequencies(
        text_ids,
        np.searchsorted(_WORD_LENGTHS, pc.utf8_length(words)),
        len(_WORD_LENGTHS) + 1,
        min_total=10,
    )
    keys = text_ids << 32 | words.dictionary_encode().indices.to_numpy()
    adjacent_repeats, repeats = (
        frequencies(text_ids, np.diff(seq, prepend=-1) == 0, 2, 10)[:, 1]
        for seq in (keys, np.sort(keys))
    )
    punctuation = characters[:, -len(string.punctuation) :].sum(axis=1)
    return np.column_stack(
        [np.sqrt(characters), np.sqrt(punctuation), lengths, adjacent_repeats, repeats]
    )


def _fisher_discriminant(positives: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Return the ridge-regularised Fisher discriminant direction separating positives from unlabelled rows."""
    covariance = np.cov(
        np.vstack([positives, unlabelled]), rowvar=False
    ) + 1e-3 * np.eye(positives.shape[1])
    return np.linalg.solve(covariance, positives.mean(axis=0) - unlabelled.mean(axis=0))


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled rows by best-bin estimation (Garg et al., 2021).

    Above a threshold that no negative reaches, the prior is the ratio of the unlabelled and positive tail
    fractions. The threshold with the lowest upper confidence bound is used. Each of two folds is scored by
    a model fitted on the other. Returns 0.5 if either input has fewer than two rows.
    """
    if min(len(positives), len(unlabelled)) < 2:
        return 0.5
    estimates = []
    for fold in (0, 1):
        direction = _fisher_discriminant(positives[fold::2], unlabelled[fold::2])
        p_scores, u_scores = (
            np.sort(rows[1 - fold :: 2] @ direction) for rows in (positives, unlabelled)
        )
        p_tail, u_tail = (
            1 - np.searchsorted(scores, p_scores) / len(scores)
            for scores in (p_scores, u_scores)
        )
        error_bound = sum(
            np.sqrt(np.log(40) / (2 * len(scores))) for scores in (p_scores, u_scores)
        )
        best = np.argmin((u_tail + error_bound) / p_tail)
        estimates.append(u_tail[best] / p_tail[best])
    return float(np.clip(np.mean(estimates), 0.01, 0.99))


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, l2: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimise the non-negative risk under the sigmoid loss.

    The risk is ``prior * loss(P as good) + max(0, loss(U as bad) - prior * loss(P as bad))``. When the
    clamped term is negative, the step does gradient ascent on it instead of descent on the full risk.
    """
    centre = unlabelled.mean(axis=0)
    p_features, u_features = (
        np.column_stack([rows - centre, np.ones(len(rows))])
        for rows in (positives, unlabelled)
    )

    # The loss is non-convex. Initialise from the discriminant, with the predicted positive rate matching the prior.
    direction = _fisher_discriminant(positives, unlabelled)
    margins = u_features[:, :-1] @ direction
    initial_weights = np.append(direction, -np.quantile(margins, 1 - prior)) / max(
        margins.std(), 0.01
    )

    def loss_and_grad(
        rows: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        probs = sigmoid(rows @ weights)
        return probs.mean(), (probs * (1 - probs)) @ rows / len(rows)

    optimiser = Adam(initial_weights)
    for step in range(_TRAINING_STEPS):
        weights = optimiser.values
        (p_loss, p_grad), (u_loss, u_grad) = loss_and_grad(
            p_features, weights
        ), loss_and_grad(u_features, weights)
        negative_risk_grad = u_grad - prior * p_grad
        grad = (
            negative_risk_grad - prior * p_grad
            if u_loss >= prior * p_loss
            else -negative_risk_grad
        )
        optimiser.step(
            grad + l2 * np.append(weights[:-1], 0),
            rate=0.2 * (1 - step / _TRAINING_STEPS),
        )
    return optimiser.values[:-1], float(
        optimiser.values[-1] - centre @ optimiser.values[:-1]
    )


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, text: Column | str) -> Column:
        """Score the full text from 0 to 1, where 0.5 or higher means good quality. Null is treated as an empty string."""
        return map_texts(
            text,
            lambda texts: pa.array(
                sigmoid(
                    (extract_style_features(texts) * self.weights).sum(1) + self.bias
                )
            ),
            "double",
        )


def fit_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    *,
    prior: float | None = None,
    max_examples: int = 20_000,
) -> QualityModel:
    """Fit a quality classifier, using documents whose ``doc_id`` is in ``trusted`` as positives and all as unlabelled.

    Training uses at most ``max_examples`` documents from each set. ``prior`` is the fraction of good
    documents, and is estimated if omitted. Only ``doc_id`` and ``text`` are read. Ids are deduplicated
    and null ids are dropped. If there are no trusted documents, every score is 0.5.
    """
    sample = sample_ids(trusted, max_examples).withColumn("is_trusted", lit(True))
    sample = sample.union(
        sample_ids(documents, max_examples).withColumn("is_trusted", lit(False))
    )
    features = map_texts(
        "text",
        lambda texts: matrix_to_list_array(extract_style_features(texts)),
        "array<double>",
    )
    examples = with_texts(sample, documents).select(
        xxhash64("doc_id").alias("draw"), "is_trusted", features.alias("features")
    )
    table = examples.toArrow().sort_by("draw")
    is_trusted = table["is_trusted"].to_numpy()
    if not is_trusted.any():
        return QualityModel(np.zeros(_NUM_FEATURES), 0.0, 0.5)

    feature_matrix = (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, _NUM_FEATURES)
    )
    positives = feature_matrix[is_trusted]
    unlabelled = feature_matrix[~is_trusted]
    prior = estimate_prior(positives, unlabelled) if prior is None else prior
    return QualityModel(*minimise_risk(positives, unlabelled, prior, l2=1e-5), prior)
