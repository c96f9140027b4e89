"""Corpus processing jobs. Each takes a Spark session and the table directory, and returns row-level results."""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    sha2,
    size,
    transform,
    when,
    zeroifnull,
)

from ledgerlake.llm.batches import BATCH_BYTES, map_texts
from ledgerlake.llm.bpe import BytePairCodec
from ledgerlake.llm.cross_polytope import cluster_embeddings
from ledgerlake.llm.katz import fit_katz
from ledgerlake.llm.mixing import MixPlan, plan_mix, cyclic_weights
from ledgerlake.llm.p_stable import nearest_neighbours
from ledgerlake.llm.quality import fit_quality_model
from ledgerlake.llm.secret_scan import FIXED_KINDS, SecretScanner, read_vocabulary_words
from ledgerlake.llm.simhash import cluster_by_simhash
from ledgerlake.llm.tables import in_fold, read_table, resolve_tokenizer_path
from ledgerlake.llm.toxicity import fit_toxicity_model
from ledgerlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    match_listed_site,
    mine_url_rules,
    match_strongest_rule,
    url_host,
    url_path,
)

# Manually curated allowlist and blocklist, keyed by host and path prefix.
LISTED_SITES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def _classify_documents(
    documents: DataFrame, held_out: Column, score: Column
) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, using those labelled good as positives. One third is held out for evaluation."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    trusted = read_table(spark, folder, "labels").filter(
        ~held_out & (col("quality") == 1)
    )
    return _classify_documents(
        documents,
        held_out,
        fit_quality_model(documents.filter(~held_out), trusted).score("text"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity. One fifth of the labels is held out for evaluation."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    return _classify_documents(
        documents, held_out, fit_toxicity_model(documents, labels).score("text")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash of 3-word shingles and its cluster, linked at Hamming distance up to 3."""
    clusters = cluster_by_simhash(
        read_table(spark, folder, "documents"), shingle_words=3, radius=3
    )
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a Katz back-off model trained on the corpus, with one seventh held out."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(2, 7)
    model = fit_katz(documents.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using ``LISTED_SITES``, falling back to rules mined from the pages it matches.

    Pages that match no rule are allowed by default. ``mined_rule`` holds the tokens of the mined rule applied.
    """
    pages = read_table(spark, folder, "pages").select(
        "page_id", "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    pages = pages.withColumn(
        "listed", match_listed_site(col("host"), col("path"), LISTED_SITES)
    )
    rules = mine_url_rules(pages.select("url", "listed.verdict"))
    unlisted_url = when(col("listed").isNull(), col("url"))
    return pages.withColumn("mined", match_strongest_rule(unlisted_url, rules)).select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        coalesce("listed.verdict", "mined.verdict", lit(ALLOW)).alias("verdict"),
        array_join("mined.tokens", " ").alias("mined_rule"),
    )


def plan_standard_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs."""
    return plan_mix(documents, cyclic_weights(5, 2, 1), budget_share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the word count sampled from each document by the standard mix, with its source's size and target."""
    mix = plan_standard_mix(read_table(spark, folder, "documents"))
    sampled_words = mix.draws.groupBy("doc_id").agg(F.sum("size").alias("taken"))
    return mix.documents.join(sampled_words, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", zeroifnull("taken").alias("taken")
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings connected by cosine similarity of at least 0.9, and flag one per cluster to keep."""
    clusters = cluster_embeddings(
        read_table(spark, folder, "embeddings"), threshold=0.9
    )
    return clusters.withColumn("kept", col("vec_id") == col("component_id"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def round_trip_digests(
    documents: DataFrame, codec: BytePairCodec, *, with_ids: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and optionally ``token_ids``.

    Token ids are hashed as little-endian 32-bit integers, and the decoded text as UTF-8. All steps run in one
    Python worker; a second would double memory usage and send every id through the JVM and back.
    """

    def compute_digests(payloads: Iterable[bytes]) -> pa.Array:
        return pa.array(
            [sha256(payload).hexdigest() for payload in payloads], pa.string()
        )

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.encode_batch(texts)
        columns = {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": compute_digests(
                row.astype("<u4").tobytes()
                for row in ids.to_numpy(zero_copy_only=False)
            ),
            "decoded_sha256": compute_digests(
                codec.decode_batch(ids).cast(pa.binary()).to_pylist()
            ),
        }
        return pa.record_batch(
            {**columns, "token_ids": ids} if with_ids else columns
        ).to_struct_array()

    fields = "n_tokens: bigint, ids_sha256: string, decoded_sha256: string"
    result_type = (
        f"struct<{fields}, token_ids: array<int>>" if with_ids else f"struct<{fields}>"
    )
    results = documents.select(
        "doc_id",
        map_texts("text", round_trip, result_type, BATCH_BYTES).alias("result"),
    )
    return results.select("doc_id", "result.*")


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, returning digests of the token ids and decoded text."""
    return round_trip_digests(
        read_table(spark, folder, "documents"),
        BytePairCodec(resolve_tokenizer_path(tokenizer_dir)),
    )


def secret_findings(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """List every document's secrets as ``kind:start:end``, with counts and a digest of the fixed-pattern findings."""
    scanner = SecretScanner(
        read_vocabulary_words(resolve_tokenizer_path(tokenizer_dir))
    )
    findings = read_table(spark, folder, "documents").select(
        "doc_id", scanner.find("text").alias("found")
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in FIXED_KINDS
        ),
        sha2(format_spans(filter_by_kind(*FIXED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
        array_max("found.guess_bits").alias("max_guess_bits"),
    )
