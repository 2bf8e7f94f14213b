"""Prepare raw documents for training: filter, deduplicate, redact, mix and tokenize.

Each stage takes a session, the previous stage's output, and the input table directory. All stages
except the last preserve the input columns. Each result is materialized as Parquet before the next
stage reads it, so executor loss never causes an earlier stage to be recomputed.

All stages process texts of any length without truncation and return an empty table for empty
input. Nulls in other columns and extra columns of any name are passed through up to the last
stage. Only deduplication distinguishes between duplicate rows; other stages treat them identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftlake.llm import bpe
from shiftlake.llm.corpus import read_table
from shiftlake.llm.mixing import training_mixture, vocabulary_topic, word_count
from shiftlake.llm.quality_rules import apply_quality_rules
from shiftlake.llm.secret_scan import SecretLedger
from shiftlake.llm.simhash import drop_near_duplicates
from shiftlake.sources.scratch import materialize, scratch_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short (including null or empty), repetitive or incompressible."""
    return apply_quality_rules(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping rows, updating ``n_chars`` where the text changed."""
    ledger = SecretLedger(spark, scratch_folder(spark, "secret-ledger"))
    return ledger.redact(docs, length="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture.

    A null source or language is a separate category. Texts with no words have weight 0.
    """
    return training_mixture(vocabulary_topic()).sample(docs, word_count())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs (none for null text) and checksums for a loader to verify."""
    encoded_df = bpe.encode_texts(docs, bpe.default_vocabulary(), decode=True)
    return encoded_df.select(
        "doc_id", *bpe.checksum_columns(), "lang", "source", "token_ids"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return token IDs for documents that pass all stages. Empty input yields an empty table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
