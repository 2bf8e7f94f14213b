"""Queries that run each operator with its production settings on a directory of corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.llm import (
    bpe,
    code_search,
    language,
    quality_model,
    simhash,
    toxicity,
    warc,
)
from shiftlake.llm.corpus import in_fold, read_table
from shiftlake.llm.mixing import training_mixture, vocabulary_topic, word_count
from shiftlake.llm.quality_rules import assess_quality
from shiftlake.llm.secret_scan import BASE_RULES, SecretLedger
from shiftlake.sources.scratch import materialize, scratch_folder

SEARCH_QUERY_EVERY = 50


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = bpe.encode_texts(
        docs, vocabulary_file or bpe.default_vocabulary(), decode=True
    )
    return encoded.select("doc_id", *bpe.checksum_columns())


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Return each document's findings as ``kind:start:end``, with base-rule counts and checksum.

    Reusing a ``ledger`` directory scans incrementally, covering only new content and changed rules.
    """
    ledger = SecretLedger(spark, ledger or scratch_folder(spark, "secret-ledger"))
    scanned = ledger.scan(read_table(spark, data_dir, "documents"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and ``sampled`` flag for the training mixture."""
    derived_cols = vocabulary_topic().alias("topic"), word_count().alias("n_tokens")
    profiles = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", *derived_cols
    )
    return training_mixture("topic").calibrate(
        materialize(profiles, "profiles"), "n_tokens"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest examples, training on 4/5 of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        *_prediction_columns(held_out), "evidence"
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count metrics, compression ratio and quality filter result."""
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
        "compression_ratio",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id among its near-duplicates."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 2/3 of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = quality_model.score_quality(
        docs, quality_model.train_quality_model(docs, labels)
    )
    return scored.select(*_prediction_columns(held_out))


def warc_round_trip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``target``, read them back and return per-page metadata.

    Raises ``OSError`` if any page record is corrupt.
    """
    target = target or scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), target)
    pages = warc.page_records(warc.read_archives(spark, target, keep_payloads=False))
    if corrupt_page := pages.filter(F.col("error").isNotNull()).first():
        raise OSError(
            f"page {corrupt_page.page_id} cannot be read back: {corrupt_page.error}"
        )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest embeddings for every 50th id by Hamming distance between sign bits."""
    codes = read_table(spark, data_dir, "embeddings").select(
        "vec_id", code_search.sign_code(F.col("embedding")).alias("code")
    )
    queries = codes.filter(F.col("vec_id") % SEARCH_QUERY_EVERY == 0)
    return code_search.find_nearest_codes(queries, codes, k=10, key="vec_id")


def _prediction_columns(held_out: Column) -> list[Column | str]:
    predicted = (F.col("score") >= 0.5).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]
