"""Helpers for reading corpus tables and splitting documents into folds."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct, xxhash64

from ledgerlake.llm.batches import configure_arrow_batch_size


def read_table(
    spark: SparkSession, directory: str | os.PathLike, name: str
) -> DataFrame:
    """Read a Parquet table, such as ``documents``, ``labels``, ``pages`` or ``embeddings``, from ``directory``."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{os.fspath(directory)}/{name}.parquet")


def resolve_tokenizer_path(directory: str | None = None) -> str:
    """Return the path of the byte-level BPE vocabulary in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Keep the row with the smallest text hash per ``doc_id``, returning the id and a ``row`` struct of all columns."""
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("row.text"))
    )
    rows = documents.select("doc_id", struct("*").alias("row"))
    return rows.withColumn("place", row_number).filter("place = 1").drop("place")
