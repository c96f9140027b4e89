"""An n-gram language model with Good-Turing discounting and Katz backoff (Katz, 1987).

The probability of an observed n-gram is its discounted count divided by its context's count. An unseen
n-gram gets the lower-order probability times a backoff weight that normalizes the distribution.
The probability mass left over at the unigram level goes to a single out-of-vocabulary class. No pruning is applied.

Text is tokenized on ASCII whitespace, A-Z is lowercased, and an end token is appended to every document.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlake.llm.batches import (
    expand_ranges,
    split_words,
    text_or_empty,
    text_chunk_slices,
)
from ledgerlake.llm.block_lookup import (
    PARCEL_SCHEMA,
    Block,
    DictionaryEncodedKeys,
    LookupRequest,
    ShardedTable,
    factorize_rows,
    map_blocks_with_lookups,
    map_blocks,
    serialize_table,
    serialize_by_shard,
    aggregate_shards,
    deserialize_table,
)
from ledgerlake.sources.files import Folder
from ledgerlake.sources.scratch import (
    keeping_result,
    materialize,
    new_scratch_path,
    scratch_scope,
)

END, START, FIRST_WORD = 0, 1, 2
BLOCK_TOKENS = 1_000_000
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _smooth_frequencies(
    frequencies: Mapping[int, int], max_count: int
) -> dict[int, float]:
    """Return Simple Good-Turing smoothed frequencies for counts up to ``max_count`` (Gale and Sampson, 1995).

    Each frequency is averaged over the gap between neighbouring counts, and a power law is fitted to the results.
    """
    counts = sorted(count for count, num_ngrams in frequencies.items() if num_ngrams)
    if len(counts) < 2:
        return {}
    padded_counts = np.array([0, *counts, 2 * counts[-1] - counts[-2]])
    density = np.array([frequencies[count] for count in counts]) / (
        (padded_counts[2:] - padded_counts[:-2]) / 2
    )
    slope, intercept = np.polyfit(np.log(counts), np.log(density), 1)
    return {
        count: float(np.exp(intercept + slope * np.log(count)))
        for count in range(1, max_count + 1)
    }


def good_turing_discounts(
    frequencies: Mapping[int, int], discount_cutoff: int
) -> list[float]:
    """Return the discount coefficients for counts 1, 2, ..., given the number of n-grams with each count.

    Counts above ``discount_cutoff`` are not discounted. If any raw estimate is outside (0, 1), as in a corpus with
    many duplicates, smoothed frequencies are used. Smoothing fails only if they decay no faster than 1 / count, as
    in a tiny corpus. In that case the cutoff is lowered; the final fallback is a coefficient of 0.5 for singletons.
    """
    estimates = frequencies, _smooth_frequencies(frequencies, discount_cutoff + 1)
    for cutoff, estimate in product(range(discount_cutoff, 1, -1), estimates):
        mass = [count * estimate.get(count, 0) for count in range(cutoff + 2)]
        if all(mass[1 : cutoff + 1]) and (correction := mass[cutoff + 1] / mass[1]) < 1:
            discounts = [
                (mass[count + 1] / mass[count] - correction) / (1 - correction)
                for count in range(1, cutoff + 1)
            ]
            if all(0 < discount < 1 for discount in discounts):
                return discounts
    return [0.5]


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files when it ends. Every step materializes its result, so they are never reread."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


class CorpusSize(NamedTuple):
    """Token count of a corpus, and the number of shards needed for its unigrams and higher-order n-grams."""

    tokens: int
    word_shards: int
    ngram_shards: int

    def shards(self, key_length: int) -> int:
        return self.word_shards if key_length == 1 else self.ngram_shards


def _build_word_blocks(
    documents: DataFrame, block_tokens: int
) -> tuple[DataFrame, CorpusSize]:
    """Tokenize documents into materialized, dictionary-encoded blocks, without splitting a document across blocks.

    Each block holds its distinct ``words`` and, in ``places``, each token's index into ``[END, START, *words]``.
    """

    def encode_block(
        chunks: list[tuple[pa.Array, pa.Array, np.ndarray]],
    ) -> pa.RecordBatch:
        ids, words, length_arrays = zip(*chunks)
        encoded = pa.concat_arrays(words).dictionary_encode()
        doc_lengths = np.concatenate(length_arrays)
        indices = np.insert(
            encoded.indices.to_numpy() + FIRST_WORD, np.cumsum(doc_lengths - 1), END
        )
        row = {
            "doc_ids": pa.array(
                [pa.concat_arrays(ids).to_pylist()], pa.list_(pa.int64())
            ),
            "sizes": [doc_lengths],
            "words": [serialize_table(pa.table({"word": encoded.dictionary}))],
            "places": [serialize_table(pa.table({"place": indices}))],
            "n_words": [len(encoded.dictionary)],
            "n_tokens": [len(indices)],
        }
        return pa.record_batch(row)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks, buffered_size = [], 0
        for batch in batches:
            for row_slice in text_chunk_slices(batch["text"], block_tokens):
                words, doc_indices = split_words(batch["text"][row_slice])
                doc_lengths = (
                    np.bincount(doc_indices, minlength=row_slice.stop - row_slice.start)
                    + 1
                )
                chunks.append((batch["doc_id"][row_slice], words, doc_lengths))
                if (
                    buffered_size := buffered_size
                    + max(doc_lengths.sum(), words.nbytes // 16)
                ) >= block_tokens:
                    yield encode_block(chunks)
                    chunks, buffered_size = [], 0
        if chunks:
            yield encode_block(chunks)

    texts_df = documents.select(
        col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    schema = "doc_ids array<bigint>, sizes array<bigint>, words binary, places binary, n_words bigint, n_tokens bigint"
    blocks_df = materialize(
        texts_df.mapInArrow(tokenize_partition, schema).withColumn(
            "block", monotonically_increasing_id()
        )
    )
    num_tokens, num_words = blocks_df.selectExpr(
        "zeroifnull(sum(n_tokens))", "zeroifnull(sum(n_words))"
    ).first()
    return blocks_df, CorpusSize(
        num_tokens, 2 * num_words // block_tokens + 1, num_tokens // block_tokens + 1
    )


def _build_vocabulary(word_blocks_df: DataFrame, num_shards: int) -> DataFrame:
    """Build a sharded ``word`` to ``id`` mapping. Frequent words get small ids, which compress well."""

    def count_words(block: Block) -> pa.Table:
        indices = deserialize_table(block["places"])["place"].to_numpy()
        words = DictionaryEncodedKeys(
            deserialize_table(block["words"]), indices[indices != END] - FIRST_WORD
        )
        return serialize_by_shard(words.summed(), ["word"], num_shards, block)

    def assign_ids(shard: int, counts: pa.Table) -> pa.Table:
        words = counts["word"].take(
            np.argsort(-counts["count"].to_numpy(), kind="stable")
        )
        return pa.table(
            {
                "word": words,
                "id": FIRST_WORD + np.arange(len(words)) * num_shards + shard,
            }
        )

    return aggregate_shards(
        map_blocks(word_blocks_df, count_words, PARCEL_SCHEMA), ["word"], assign_ids
    )


def _build_token_blocks(
    word_blocks_df: DataFrame, size: CorpusSize, vocabulary: ShardedTable
) -> DataFrame:
    """Replace each block's ``words`` with the ``ids`` of the special tokens and those words.

    Each out-of-vocabulary word gets a distinct negative id to avoid skewing lookups towards one shard.
    """
    schema = word_blocks_df.withColumnRenamed("words", "ids").schema
    arrow_schema = to_arrow_schema(schema)

    def get_word_keys(block: Block) -> DictionaryEncodedKeys:
        return DictionaryEncodedKeys(
            words := deserialize_table(block["words"]), np.arange(len(words))
        )

    def with_ids(block: Block, answers: list[pa.Table]) -> pa.Table:
        ids = pc.coalesce(answers[0]["id"], -1 - np.arange(len(answers[0]))).to_numpy()
        return pa.Table.from_pylist(
            [
                {
                    **block,
                    "ids": serialize_table(
                        pa.table({"id": np.append([END, START], ids)})
                    ),
                }
            ],
            arrow_schema,
        )

    return map_blocks_with_lookups(
        word_blocks_df,
        [LookupRequest(vocabulary, get_word_keys, size.word_shards)],
        with_ids,
        schema,
    )


def _ngram_columns(order: int) -> list[str]:
    """Return the n-gram column names: ``w0`` is the predicted token, ``w1`` the one before it, and so on."""
    return [f"w{lag}" for lag in reversed(range(order))]


def _extract_ngrams(block: Block, columns: Sequence[str]) -> DictionaryEncodedKeys:
    """Extract the given columns of the n-gram ending at each token, left-padding documents with the start token."""
    ids = deserialize_table(block["ids"])["id"].to_numpy()
    indices = deserialize_table(block["places"])["place"].to_numpy()
    doc_lengths = np.array(block["sizes"])
    shifted = []
    for lag in (int(name[1:]) for name in columns):
        shifted.append(np.roll(indices, lag))
        shifted[-1][
            expand_ranges(
                np.cumsum(doc_lengths) - doc_lengths, np.minimum(doc_lengths, lag)
            )
        ] = START
    if len(columns) == 1:
        return DictionaryEncodedKeys(pa.table([ids], columns), shifted[0])
    unique_indices, codes = factorize_rows(shifted)
    return DictionaryEncodedKeys(
        pa.table([ids[column[unique_indices]] for column in shifted], columns), codes
    )


def _count_ngrams(blocks_df: DataFrame, order: int, num_shards: int) -> DataFrame:
    keys = _ngram_columns(order)
    partial_counts_df = map_blocks(
        blocks_df,
        lambda block: serialize_by_shard(
            _extract_ngrams(block, keys).summed(), keys, num_shards, block
        ),
        PARCEL_SCHEMA,
    )
    return aggregate_shards(partial_counts_df, keys, lambda _, counts: counts)


def _count_frequencies(ngrams: ShardedTable) -> dict[int, int]:
    """Collect the number of n-grams with each count. A corpus of N tokens has at most sqrt(2N) distinct counts."""

    def build_histogram(block: Block) -> pa.Table:
        counts, frequencies = np.unique(
            deserialize_table(block["parcel"])["count"].to_numpy(), return_counts=True
        )
        return pa.table({"count": counts.astype(np.int64), "ngrams": frequencies})

    return dict(
        map_blocks(ngrams.blocks, build_histogram, "count long, ngrams long")
        .groupBy("count")
        .sum("ngrams")
        .collect()
    )


class Discounting(NamedTuple):
    """Discount coefficients (``shares``) for low counts at each order from 1, and the resulting unigram statistics."""

    shares: list[list[float]]
    distinct_tokens: int
    unigram_total: int
    unknown_share: float

    def kept(self, order: int, counts: np.ndarray) -> np.ndarray:
        discounts = np.array([0, *self.shares[order - 1], 1])
        return discounts[np.minimum(counts, len(discounts) - 1)] * counts

    def probabilities(
        self, ngrams: list[pa.Table], contexts: list[pa.Table], indices: np.ndarray
    ) -> np.ndarray:
        """Return the Katz probabilities of the tokens at ``indices``, given per-order lookup results for all tokens."""
        if not ngrams:
            return np.ones(len(indices))
        if contexts:
            totals, backoff = (
                column.fill_null(1).to_numpy()
                for column in contexts[-1].take(indices).columns
            )
        else:
            totals = self.unigram_total
            backoff = np.full(len(indices), self.unknown_share)
        counts = ngrams[-1]["count"].take(indices).fill_null(0).to_numpy()
        probs = self.kept(len(ngrams), counts) / totals
        unseen = np.flatnonzero(counts == 0)
        probs[unseen] = backoff[unseen] * self.probabilities(
            ngrams[:-1], contexts[:-1], indices[unseen]
        )
        return probs


class KatzTables(NamedTuple):
    """The stored tables of a model, partitioned by order and by the hash of their keys."""

    spark: SparkSession
    location: str
    size: CorpusSize

    def _table(
        self, name: str, keys: Mapping[str, pa.DataType], **values: pa.DataType
    ) -> ShardedTable:
        blocks_df = self.spark.read.schema("block bigint, parcel binary").parquet(
            f"{self.location}/{name}"
        )
        return ShardedTable(
            blocks_df, self.size.shards(len(keys)), pa.schema(keys), pa.schema(values)
        )

    def vocabulary(self) -> ShardedTable:
        """Load the ``word`` to ``id`` lookup table."""
        return self._table("vocabulary", {"word": pa.string()}, id=pa.int64())

    def ngrams(self, order: int) -> ShardedTable:
        """Load the ``count`` of every n-gram of the given order."""
        return self._table(
            f"ngrams/order={order}",
            dict.fromkeys(_ngram_columns(order), pa.int64()),
            count=pa.int64(),
        )

    def contexts(self, order: int) -> ShardedTable:
        """Load the ``total`` count and ``backoff`` weight of every context for the given order (2 or higher)."""
        keys = dict.fromkeys(_ngram_columns(order)[:-1], pa.int64())
        return self._table(
            f"contexts/order={order}", keys, total=pa.int64(), backoff=pa.float64()
        )


def _compute_backoff_weights(
    tables: KatzTables, discounting: Discounting, order: int
) -> DataFrame:
    """Compute each context's backoff weight: its leftover mass divided by the lower-order mass of its unseen words.

    If discounting leaves no probability mass, a pseudocount of 1 is added to the context to avoid zero probabilities.
    """
    ngrams = tables.ngrams(order)
    context_cols = _ngram_columns(order)[:-1]
    num_shards = tables.size.shards(order - 1)

    def get_lookup_keys(block: Block, columns: Sequence[str]) -> DictionaryEncodedKeys:
        return DictionaryEncodedKeys.of(
            deserialize_table(block["parcel"]).select(columns)
        )

    def sum_by_context(block: Block, lower_order: list[pa.Table]) -> pa.Table:
        counts = (rows := deserialize_table(block["parcel"]))["count"].to_numpy()
        totals = (
            lower_order[1]["total"].to_numpy()
            if order > 2
            else discounting.unigram_total
        )
        lower_probs = (
            discounting.kept(order - 1, lower_order[0]["count"].to_numpy()) / totals
        )
        sums = DictionaryEncodedKeys.of(rows.select(context_cols)).summed(
            counts, freed=counts - discounting.kept(order, counts), lower=lower_probs
        )
        return serialize_by_shard(sums, context_cols, num_shards, block)

    def compute_weights(_: int, sums: pa.Table) -> pa.Table:
        counts, leftover, lower_mass = (
            sums[name].to_numpy() for name in ("count", "freed", "lower")
        )
        totals = counts + (leftover == 0)
        leftover = leftover + (leftover == 0)
        backoff = leftover / totals / (1 - lower_mass)
        return pa.table(
            [*sums.select(context_cols).columns, totals, backoff],
            [*context_cols, "total", "backoff"],
        )

    lower_tables = [tables.ngrams(order - 1)] + (
        [tables.contexts(order - 1)] if order > 2 else []
    )
    lookups = [
        LookupRequest(
            table,
            partial(get_lookup_keys, columns=table.keys.names),
            ngrams.shards // 2,
        )
        for table in lower_tables
    ]
    return aggregate_shards(
        map_blocks_with_lookups(ngrams.blocks, lookups, sum_by_context, PARCEL_SCHEMA),
        context_cols,
        compute_weights,
    )


def _score_block(
    block: Block, answers: list[pa.Table], discounting: Discounting, train_tokens: int
) -> pa.Table:
    order = len(discounting.shares)
    doc_lengths = np.array(block["sizes"])
    doc_offsets = np.cumsum(doc_lengths) - doc_lengths
    counts = answers[0]["count"].fill_null(0).to_numpy()
    add_one_probs = (counts + 1) / (train_tokens + discounting.distinct_tokens + 1)
    katz_probs = discounting.probabilities(
        answers[:order], answers[order:], np.arange(len(counts))
    )
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "n_tokens": doc_lengths,
            "n_known": np.add.reduceat(counts > 0, doc_offsets, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(add_one_probs), doc_offsets),
            "score": np.add.reduceat(np.log10(katz_probs), doc_offsets),
        }
    )


class KatzModel:
    """A Katz backoff model loaded from a location written by ``fit_katz``."""

    def __init__(self, spark: SparkSession, location: str):
        summary = json.loads(Folder(spark, location).read_text("summary.json"))
        self.tables = KatzTables(spark, location, CorpusSize(**summary["size"]))
        self.discounting = Discounting(**summary["discounting"])
        self.train_tokens = self.tables.size.tokens

    def score(
        self, documents: DataFrame, block_tokens: int = BLOCK_TOKENS
    ) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the log10 probability of its full ``text``.

        ``n_tokens`` is the token count and ``n_known`` the number seen in training. ``base_score`` is a unigram
        baseline with add-one smoothing. Null or empty text is scored as just the end token. Null and
        duplicate ids are passed through unchanged, and other columns are ignored.
        """
        spark = documents.sparkSession
        orders = range(1, len(self.discounting.shares) + 1)
        with _shuffle_cleanup_enabled(spark), keeping_result(spark) as persist_scores:
            with keeping_result(spark) as persist_blocks:
                word_blocks_df, size = _build_word_blocks(documents, block_tokens)
                blocks_df = persist_blocks(
                    _build_token_blocks(word_blocks_df, size, self.tables.vocabulary())
                )
            lookups = [
                LookupRequest(
                    table,
                    partial(_extract_ngrams, columns=table.keys.names),
                    size.shards(len(table.keys)),
                )
                for table in (
                    *map(self.tables.ngrams, orders),
                    *map(self.tables.contexts, orders[1:]),
                )
            ]
            score_block = partial(
                _score_block,
                discounting=self.discounting,
                train_tokens=self.train_tokens,
            )
            return persist_scores(
                map_blocks_with_lookups(blocks_df, lookups, score_block, _SCORE_SCHEMA)
            )


def fit_katz(
    documents: DataFrame,
    location: str | None = None,
    *,
    order: int = 2,
    discount_cutoff: int = 5,
    block_tokens: int = BLOCK_TOKENS,
) -> KatzModel:
    """Fit a model on all n-grams up to ``order`` in each row's full ``text``, and write it to a new location.

    Without a location, the model is kept in scratch storage until the application exits. Counts above
    ``discount_cutoff`` are not discounted. Rows are not deduplicated, and null text is treated as empty.
    A model fitted on an empty corpus treats every token as out-of-vocabulary and scores every text 0.
    """
    spark = documents.sparkSession
    orders = range(1, order + 1)
    location = location or new_scratch_path(spark)

    def write_table(shards_df: DataFrame, name: str) -> None:
        shards_df.write.parquet(f"{location}/{name}", compression="none")

    with _shuffle_cleanup_enabled(spark):
        with scratch_scope(spark):
            with keeping_result(spark) as persist_blocks:
                word_blocks_df, size = _build_word_blocks(documents, block_tokens)
                tables = KatzTables(spark, location, size)
                write_table(
                    _build_vocabulary(word_blocks_df, size.word_shards), "vocabulary"
                )
                blocks_df = persist_blocks(
                    _build_token_blocks(word_blocks_df, size, tables.vocabulary())
                )
            for n in orders:
                write_table(
                    _count_ngrams(blocks_df, n, size.shards(n)), f"ngrams/order={n}"
                )

        frequencies = [_count_frequencies(tables.ngrams(n)) for n in orders]
        discounts = [
            good_turing_discounts(histogram, discount_cutoff)
            for histogram in frequencies
        ]
        leftover = sum(
            count * frequencies[0].get(count, 0) * (1 - discount)
            for count, discount in enumerate(discounts[0], 1)
        )
        total = size.tokens + (not leftover)
        discounting = Discounting(
            discounts, sum(frequencies[0].values()), total, (leftover or 1) / total
        )
        for n in orders[1:]:
            with scratch_scope(spark):
                write_table(
                    _compute_backoff_weights(tables, discounting, n),
                    f"contexts/order={n}",
                )
    summary = {"size": size._asdict(), "discounting": discounting._asdict()}
    Folder(spark, location).publish_text("summary.json", json.dumps(summary))
    return KatzModel(spark, location)
