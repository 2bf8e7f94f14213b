"""Corpus table reader and column helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.sources.scratch import materialize, materialize_with_metrics
from shiftlake.sources.storage import join_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    Evaluates to false for a null id.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_column: str, max_ids: int
) -> DataFrame:
    """Return ``(doc_id, label, text)`` for a uniform sample of up to ``max_ids`` labelled ids.

    Null ids and labels other than 0 and 1 are ignored. Conflicting labels resolve to 1. The limit
    keeps the labels small enough to broadcast, which avoids shuffling the text.
    """
    label = F.col(label_column).try_cast("double")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label")
    )
    doc_labels, metrics = materialize_with_metrics(
        doc_labels, "labels", ids=F.count("*")
    )
    if metrics["ids"] > max_ids:
        # Downsample first so the input to the final sort does not grow with the number of tasks.
        sample_key = deterministic_uniform(0, "doc_id")
        downsampled = doc_labels.filter(
            sample_key < (2 * max_ids + 100) / metrics["ids"]
        )
        doc_labels = materialize(
            downsampled.orderBy(sample_key, "doc_id").limit(max_ids), "label-sample"
        )
    joined = docs.select("doc_id", "text").join(F.broadcast(doc_labels), "doc_id")
    return joined.select("doc_id", "label", sanitize_text().alias("text"))


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Select the given columns, nesting each input row in a ``row`` struct to avoid name clashes."""
    aliased = [column.alias(name) for name, column in columns.items()]
    return rows.select(F.struct("*").alias("row"), *aliased)


def unpack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct from ``pack_rows``, replacing or appending the given columns."""
    field_names = rows.schema["row"].dataType.names
    projection = {name.lower(): F.col("row")[name].alias(name) for name in field_names}
    projection |= {name.lower(): column.alias(name) for name, column in columns.items()}
    return rows.select(*projection.values())
