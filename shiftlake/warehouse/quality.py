"""Current quality measure scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.sources.schemas import RAW_QUALITY

SCORES = ("adjusted_score", "observed_score", "expected_score")


def extract_scores(raw: DataFrame) -> DataFrame:
    """Project raw rows to the ``current_scores`` schema, dropping null CCNs and measure codes."""
    return raw.select(
        F.col(RAW_QUALITY.key_column).alias("ccn"),
        "measure_code",
        *SCORES,
        "load_date",
        F.col("load_date").alias("first_load_date"),
    ).dropna(subset=["ccn", "measure_code"])


def current_scores(scores: DataFrame) -> DataFrame:
    """Return the latest row per facility and measure, breaking ties by highest (worst) scores.

    To upsert new rows into earlier results, call this function on their union.
    """
    return (
        scores.groupBy("ccn", "measure_code")
        .agg(
            F.max(F.struct("load_date", *SCORES)).alias("latest"),
            F.min("first_load_date").alias("first_load_date"),
        )
        .select(
            "ccn",
            "measure_code",
            *(F.col("latest")[name].alias(name) for name in (*SCORES, "load_date")),
            "first_load_date",
        )
    )
