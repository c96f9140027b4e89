"""Corpus preprocessing pipeline: toxicity filtering, near deduplication, secret redaction, mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Its output is checkpointed before the next stage starts, so executor loss recomputes at most part of one stage.
All stages except the last preserve their input columns, and all return empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, zeroifnull

from ledgerlake.llm.batches import configure_arrow_batch_size
from ledgerlake.llm.bpe import BytePairCodec
from ledgerlake.llm.queries import round_trip_digests, plan_standard_mix
from ledgerlake.llm.secret_scan import SecretScanner, read_vocabulary_words
from ledgerlake.llm.simhash import drop_near_duplicates
from ledgerlake.llm.tables import read_table, resolve_tokenizer_path
from ledgerlake.llm.toxicity import fit_toxicity_model
from ledgerlake.sources.scratch import IterationCheckpoint


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels and keep rows scoring below 0.5. Null text is scored as an empty string."""
    model = fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") < 0.5)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping one row with the lowest id per group.

    Uses SimHash over 3-word shingles with a maximum Hamming distance of 3. Texts without words form one group.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    configure_arrow_batch_size(spark)
    scanner = SecretScanner(read_vocabulary_words(resolve_tokenizer_path()))
    redacted = when(col("text").isNotNull(), scanner.redact("text"))
    length_delta = zeroifnull(length(redacted) - length("text"))
    return docs.withColumns(
        {"text": redacted, "n_chars": col("n_chars") + length_delta}
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the standard source mix, one row per sample. Documents without words are dropped."""
    return plan_standard_mix(docs).rows(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``token_ids``, with digests for round-trip verification. Null text yields no tokens."""
    configure_arrow_batch_size(spark)
    return round_trip_digests(
        docs, BytePairCodec(resolve_tokenizer_path()), with_ids=True
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs
