"""A toxicity classifier: a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector, and each pair of terms in a text contributes the dot
product of their vectors. This captures interactions, such as an insult and a group name that are only toxic
together. Terms are words and word prefixes, so stems generalize to unseen inflections.
The most frequent and most discriminative terms get dedicated features; the rest share hash buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, try_divide

from ledgerlake.llm.batches import (
    to_list_array,
    expand_ranges,
    concat_text_bytes,
    map_texts,
    find_true_runs,
    text_or_empty,
    text_chunk_slices,
)
from ledgerlake.llm.training import Adam, sample_ids, sigmoid, with_texts
from ledgerlake.operators.arrays import splitmix64_hash
from ledgerlake.sources.scratch import materialize, scratch_scope

_HASH_BITS = 30
_NUM_BUCKETS = 2**16
_STEM_BYTES = (4, 5, 6, 7, 8)
_BATCH_ROWS = 128
_CHUNK_ROWS = 2_000
_TRAINING_STEPS = 1_000
# Chi-square critical value for p = 0.001 with one degree of freedom.
_CHI_SQUARE_THRESHOLD = 10.83


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of each term occurrence, and the word count of each text.

    A word is a lowercased run of letters and digits, hashed on its length and its first and last eight bytes.
    """
    data, text_starts = concat_text_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7f]", " ")
    )
    is_word_byte = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
    starts, ends = find_true_runs(is_word_byte[data])
    sizes = ends - starts
    word_counts = np.diff(np.searchsorted(starts, text_starts), append=len(starts))
    row_indices = np.repeat(np.arange(len(texts)), word_counts)

    byte_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    prefix_masks = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
    prefixes = byte_windows[starts] & prefix_masks[np.minimum(sizes, 8)]
    suffixes = byte_windows[np.maximum(ends - 8, 0)] * (sizes > 8)
    term_rows = [row_indices]
    hashes = [
        splitmix64_hash(prefixes ^ splitmix64_hash(suffixes + sizes.astype(np.uint64)))
    ]
    for size in _STEM_BYTES:
        has_stem = sizes >= size
        row_indices = row_indices[has_stem]
        prefixes = prefixes[has_stem]
        sizes = sizes[has_stem]
        term_rows.append(row_indices)
        hashes.append(splitmix64_hash(prefixes & prefix_masks[size], size))
    return (
        np.concatenate(term_rows),
        (np.concatenate(hashes) >> np.uint64(64 - _HASH_BITS)).astype(np.int64),
        word_counts,
    )


class SparseRows(NamedTuple):
    """A CSR-like sparse matrix, stored as per-row entry counts, column indices and values."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        entries = expand_ranges(
            (np.cumsum(self.sizes) - self.sizes)[row_indices], self.sizes[row_indices]
        )
        return SparseRows(
            self.sizes[row_indices],
            self.columns[entries].astype(np.intp),
            self.values[entries],
        )

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def build_term_matrix(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    """Build a document-term matrix with one column per entry in ``terms``, followed by hash buckets for the rest.

    Values are length-normalized term frequencies that saturate towards 1.
    """
    row_indices, hashes, word_counts = hash_terms(texts)
    column_indices = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    column_indices = np.where(
        column_indices >= 0, column_indices, len(terms) + hashes % _NUM_BUCKETS
    )
    packed_keys, counts = np.unique(
        row_indices << 32 | column_indices, return_counts=True
    )
    row_indices = packed_keys >> 32
    values = counts / (counts + 1 + word_counts[row_indices] / 100)
    return SparseRows(
        np.bincount(row_indices, minlength=len(texts)),
        packed_keys.astype(np.int32),
        values.astype(np.float32),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine whose ``weights`` and ``factors`` cover the hashes in ``terms``, then the hash buckets."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def predict(self, features: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each row's toxicity probability and per-factor sums, computing all interactions in linear time."""
        row_indices = features.owners()
        num_rows = len(features.sizes)
        factor_sums = [
            np.bincount(
                row_indices, factor[features.columns] * features.values, num_rows
            )
            for factor in self.factors
        ]
        self_interactions = (self.factors**2).sum(axis=0)[
            features.columns
        ] * features.values
        unary_scores = np.bincount(
            row_indices,
            (self.weights[features.columns] - self_interactions / 2) * features.values,
            num_rows,
        )
        return (
            sigmoid(
                self.bias + unary_scores + sum(total**2 for total in factor_sums) / 2
            ),
            factor_sums,
        )

    def score(self, text: Column | str) -> Column:
        """Score the full text from 0 to 1, where 0.5 or above is toxic. Null is scored as an empty string."""
        return map_texts(
            text,
            lambda texts: pa.array(
                self.predict(build_term_matrix(texts, self.terms))[0]
            ),
            "double",
        )


def train_factorization_machine(
    features: SparseRows, labels: np.ndarray, terms: np.ndarray, rank: int
) -> ToxicityModel:
    """Minimize logistic loss over mini-batches that oversample the minority class.

    Terms more strongly associated with one class get a higher learning rate and a lower L1 penalty, so that
    with few labels the model prefers discriminative terms to the many spuriously correlated ones.
    """
    rng = np.random.default_rng(0)
    num_features = len(terms) + _NUM_BUCKETS
    num_examples = len(labels)
    toxic_rate = (labels.sum() + 0.5) / (num_examples + 1.5)
    prior = np.log(toxic_rate / (1 - toxic_rate))
    model = ToxicityModel(
        terms,
        np.array([prior]),
        np.zeros(num_features),
        rng.normal(0, 0.02, (rank, num_features)),
    )
    if len(set(labels)) < 2:
        model.factors.fill(0)
        return model

    clean_freq, toxic_freq = doc_freqs = np.zeros((2, num_features))
    for label, columns in zip(
        labels, np.split(features.columns, np.cumsum(features.sizes))
    ):
        doc_freqs[int(label), columns] += 1
    relevance = np.clip(
        np.abs(
            np.log((toxic_freq + 2 * toxic_rate) / (clean_freq + 2 - 2 * toxic_rate))
            - prior
        )
        / 4,
        0.02,
        1,
    )
    sample_weights = 1 / np.sqrt(np.where(labels, toxic_rate, 1 - toxic_rate))
    bias_opt = Adam(model.bias)
    weight_opt = Adam(model.weights)
    factor_opt = Adam(model.factors)
    for step, indices in enumerate(
        rng.choice(
            num_examples,
            (_TRAINING_STEPS, _BATCH_ROWS),
            p=sample_weights / sample_weights.sum(),
        )
    ):
        batch = features.take(indices)
        probabilities, factor_sums = model.predict(batch)
        error, row_indices = (
            probabilities - labels[indices]
        ) / _BATCH_ROWS, batch.owners()
        entry_grad = error[row_indices] * batch.values
        pair_grad = np.reshape(
            [
                np.bincount(
                    batch.columns, entry_grad * total[row_indices], num_features
                )
                for total in factor_sums
            ],
            (rank, num_features),
        )
        self_grad = (
            np.bincount(batch.columns, entry_grad * batch.values, num_features)
            * model.factors
        )

        lr = 0.3 * (1 - step / _TRAINING_STEPS)
        bias_opt.step(error.sum(keepdims=True), lr)
        weight_opt.step(
            np.bincount(batch.columns, entry_grad, num_features),
            lr * relevance,
            l1=0.001 / relevance / np.sqrt(num_examples),
        )
        factor_opt.step(
            pair_grad - self_grad + 0.1 / np.sqrt(num_examples) * model.factors, lr / 10
        )
    return model


def _select_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the top term hashes by chi-square, plus the most frequent ones, which may matter only in interactions."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"]):
                row_indices, hashes, _ = hash_terms(batch["text"][chunk])
                packed_keys = np.sort(hashes << 32 | row_indices)
                packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
                terms, starts, doc_counts = np.unique(
                    packed_keys >> 32, return_index=True, return_counts=True
                )
                labels = batch["toxic"][chunk].to_numpy()[packed_keys.astype(np.int32)]
                toxic_counts = np.add.reduceat(labels, starts, dtype=np.int64)
                yield pa.record_batch(
                    {"term": terms, "texts": doc_counts, "toxic": toxic_counts}
                )

    num_examples, toxic_rate = examples.selectExpr("count(*)", "avg(toxic)").first()
    by_term = examples.mapInArrow(
        count_doc_frequencies, "term bigint, texts bigint, toxic bigint"
    ).groupBy("term")
    counts = materialize(
        by_term.agg(
            F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
        ).filter("texts > 2")
    )
    expected = col("texts") * (toxic_rate or 0)
    variance = (
        expected * (1 - (toxic_rate or 0)) * (1 - col("texts") / (num_examples + 1))
    )
    chi_square = try_divide((col("toxic") - expected) ** 2, variance)
    frequent = counts.orderBy(desc("texts"), "term").limit(max_terms // 8)
    discriminative = (
        counts.filter(chi_square > _CHI_SQUARE_THRESHOLD)
        .orderBy(chi_square.desc(), "term")
        .limit(max_terms * 7 // 8)
    )
    return np.unique(discriminative.union(frequent).toArrow()["term"].to_numpy())


def _collect_training_data(
    examples: DataFrame, terms: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and labels in ``doc_id`` order, in chunks so the driver holds only one copy of the matrix."""

    def featurize(texts: pa.Array) -> pa.Array:
        sizes, *entries = build_term_matrix(texts, terms)
        return pa.StructArray.from_arrays(
            [to_list_array(array, sizes) for array in entries], ["columns", "values"]
        )

    features_col = map_texts(
        "text", featurize, "struct<columns: array<int>, values: array<float>>"
    )
    featurized = materialize(
        examples.select("doc_id", "toxic", features_col.alias("row"))
    )
    metadata = (
        featurized.select("doc_id", "toxic", F.size("row.columns"))
        .toArrow()
        .sort_by("doc_id")
    )
    ids = metadata[0].to_pylist()
    labels = metadata[1].to_numpy()
    sizes = metadata[2].to_numpy()
    features = SparseRows(
        sizes, np.empty(sizes.sum(), np.int32), np.empty(sizes.sum(), np.float32)
    )
    offset = 0
    for start in range(0, len(ids), _CHUNK_ROWS):
        chunk_ids = ids[start : start + _CHUNK_ROWS]
        chunk = (
            featurized.filter(col("doc_id").between(chunk_ids[0], chunk_ids[-1]))
            .toArrow()
            .sort_by("doc_id")
            .flatten()
        )
        columns, values = (
            pc.list_flatten(chunk[name]).to_numpy()
            for name in ("row.columns", "row.values")
        )
        entries = slice(offset, offset + len(columns))
        features.columns[entries], features.values[entries], offset = (
            columns,
            values,
            entries.stop,
        )
    return features, labels


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    rank: int = 4,
    max_examples: int = 10_000,
    max_terms: int = 4_096,
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_examples`` documents are sampled per class. Each feature has a weight and a latent vector of
    length ``rank``. Up to ``max_terms`` terms get dedicated features, and the rest share hash buckets.
    Null ids, null labels and other columns are ignored. Duplicate ids count once, as toxic if any label is toxic.
    If either class is missing, every text scores roughly the toxic base rate, or 1/3 if there are no labels.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    clean_sample, toxic_sample = (
        sample_ids(doc_labels.filter(col("toxic") == label), max_examples).withColumn(
            "toxic", lit(label)
        )
        for label in (0, 1)
    )
    with scratch_scope(documents.sparkSession):
        examples = materialize(
            with_texts(clean_sample.union(toxic_sample), documents).withColumn(
                "text", text_or_empty("text")
            )
        )
        terms = _select_terms(examples, max_terms)
        features, is_toxic = _collect_training_data(examples, terms)
    return train_factorization_machine(features, is_toxic, terms, rank)
