"""Filter out texts that are too short, repetitive, or have an abnormal compression ratio.

Zstandard compresses boilerplate and spam very well, and encoded or random data poorly. Prose falls
in between, and its ratio decreases with length, so the thresholds depend on the text length.
Fixed-size chunks are also checked, because a mix of spam and noise can have a normal overall ratio.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.llm.arrays import sizes_to_offsets, reduce_lists
from shiftlake.llm.corpus import pack_rows, unpack_rows, sanitize_text
from shiftlake.llm.tasks import add_columns
from shiftlake.llm.text_statistics import compute_base_counts
from shiftlake.llm.words import Characters

# (length in UTF-8 bytes, min ratio, max ratio) for prose at compression level 3, where the ratio is
# compressed size / original size. Base64 stays above 0.75 at every length.
PROSE_BANDS = (
    (64, 0.40, 1.30),
    (128, 0.40, 1.02),
    (256, 0.36, 0.88),
    (512, 0.30, 0.79),
    (1024, 0.24, 0.73),
    (4096, 0.18, 0.66),
    (16384, 0.15, 0.62),
    (65536, 0.12, 0.60),
    (262144, 0.10, 0.60),
)
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "compression_ratio double, min_ratio double, max_ratio double, "
    "n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    Ratio bounds are interpolated between the lengths in ``bands`` and clamped outside that range.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1024
    max_bad_chunk_percent: int = 40

    def band(self, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        lengths, min_ratios, max_ratios = np.array(self.bands).T
        log_sizes = np.log(np.maximum(sizes, 1))
        log_lengths = np.log(lengths)
        return np.interp(log_sizes, log_lengths, min_ratios), np.interp(
            log_sizes, log_lengths, max_ratios
        )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add count and compression metrics, plus ``base_failed``, ``reason`` and ``kept`` columns.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts words in trigrams that occur more than once. ``base_failed`` flags
    texts with too few words or too many repeated words. ``reason`` is the first failed rule, or
    null if the text is kept. Values exactly at a threshold pass. Null and empty texts have zero
    counts and a ratio of 1, and are rejected as too short.

    Long texts are not truncated. Returns one row per input row, including duplicates and rows
    without an id, so empty input gives empty output. Existing columns with the same names are
    overwritten.
    """
    with_metrics = add_columns(
        docs, sanitize_text(), partial(_compute_metrics, rules=rules), _METRICS_SCHEMA
    )
    word_count = F.col("n_words")
    ratio = F.col("compression_ratio")
    too_short = word_count < rules.min_words
    too_many_repeats = (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    bad_chunk_count = F.col("n_repetitive_chunks") + F.col("n_incompressible_chunks")
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(ratio < F.col("min_ratio"), "repetitive")
        .when(ratio > F.col("max_ratio"), "incompressible")
        .when(
            100 * bad_chunk_count > rules.max_bad_chunk_percent * F.col("n_chunks"),
            "bad_chunks",
        )
    )
    return with_metrics.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "reason": reason,
            "kept": reason.isNull(),
        }
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass the quality rules, with their original columns and values."""
    return unpack_rows(
        assess_quality(pack_rows(docs, text=F.col("text")), rules).filter("kept")
    )


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> dict[str, np.ndarray]:
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    chunk_bytes = rules.chunk_bytes
    sizes = []
    ratios = []
    chunk_counts = []
    compressed_sizes = []
    for data in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False):
        sizes.append(len(data))
        ratios.append(len(compress(data)) / len(data) if data else 1.0)
        # Align the last chunk to the end of the text so chunks are equal-sized and cover all bytes.
        starts = (
            [*range(0, len(data) - chunk_bytes, chunk_bytes), len(data) - chunk_bytes]
            if len(data) > chunk_bytes
            else []
        )
        chunk_counts.append(len(starts))
        compressed_sizes += [
            len(compress(data[start : start + chunk_bytes])) for start in starts
        ]

    chunk_offsets = sizes_to_offsets(chunk_counts)
    chunk_ratios = np.array(compressed_sizes) / chunk_bytes
    min_ratios, max_ratios = rules.band(np.array(sizes))
    min_chunk_ratio, max_chunk_ratio = rules.band(chunk_bytes)
    characters = Characters(texts)
    return {
        **compute_base_counts(characters, characters.words()),
        "compression_ratio": ratios,
        "min_ratio": min_ratios,
        "max_ratio": max_ratios,
        "n_chunks": chunk_counts,
        "n_repetitive_chunks": reduce_lists(
            chunk_ratios < min_chunk_ratio, chunk_offsets
        ),
        "n_incompressible_chunks": reduce_lists(
            chunk_ratios > max_chunk_ratio, chunk_offsets
        ),
    }
