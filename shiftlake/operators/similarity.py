"""Find all pairs of texts within a small edit distance, without comparing all pairs.

Two lossless filters generate candidates. The segment filter is cheap: split a text into
``max_edits + 1`` segments, and any similar text must contain one of them unchanged at about the
same position (Li et al., "Pass-Join", 2011). It is not selective for high-frequency segments such
as "care center". Similar texts that share such a segment remain similar once it is removed, so the
filter is reapplied to the remainders. Texts still in high-frequency buckets fall back to the
deletion-neighbourhood filter, which costs more per text but stays selective: similar texts become
equal once a few characters are deleted from each (Bocek et al., "Fast Similarity Search in Large
Dictionaries", 2007).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.operators.joins import join_lookup
from shiftlake.sources.scratch import materialize, materialize_with_metrics

# A segment shared by more texts than this does not generate candidate pairs directly.
CROWDED_SEGMENT = 32
# For up to this many remaining texts, the deletion filter is cheaper than another segment pass.
FEW_CROWDED = 2000
_SEGMENT_PASSES = 3


def find_similar_pairs(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return ``(block, text_a, text_b, edits)`` for similar texts in the same block.

    Pairs are ordered so that ``text_a < text_b``. ``texts`` must have non-null ``block`` and
    ``text`` columns, and is read more than once.
    """
    initial_cols = [F.xxhash64("block").alias("signature"), F.col("text").alias("rest")]
    remaining = texts.select("block", "text", *initial_cols)
    signatures = []
    for _ in range(_SEGMENT_PASSES):
        segments, metrics = materialize_with_metrics(
            _find_shared_segments(remaining, max_edits),
            "segments",
            crowded=F.count_if("is_crowded"),
        )
        signatures.append(
            segments.filter(~F.col("is_crowded")).select("block", "text", "signature")
        )
        remaining = segments.filter("is_crowded").drop("is_crowded")
        if metrics["crowded"] <= FEW_CROWDED:
            break
    if metrics["crowded"]:
        signatures.append(_find_shared_deletion_signatures(remaining, max_edits))
    return _verify_candidate_pairs(reduce(DataFrame.unionByName, signatures), max_edits)


def _deduplicate_and_repartition(texts: DataFrame) -> DataFrame:
    """Deduplicate using a fixed partition count, not a size-based one, as rows will be exploded."""
    num_tasks = max(
        texts.sparkSession.sparkContext.defaultParallelism, len(texts.inputFiles())
    )
    return texts.repartition(num_tasks, "block", "text").distinct()


def _find_shared_segments(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return segments shared between texts, flagging high-frequency ones as ``is_crowded``."""
    segments = _generate_segments(_deduplicate_and_repartition(texts), max_edits)
    counts = materialize(
        segments.groupBy("signature")
        .agg(F.count("*").alias("row_count"), F.bool_or("is_own").alias("is_owned"))
        .filter(F.col("row_count") > 1),
        "segment-counts",
    )
    is_frequent = (F.col("row_count") > CROWDED_SEGMENT).alias("is_crowded")
    shared = counts.filter("is_owned").select("signature", is_frequent)
    flagged = join_lookup(segments.drop("is_own"), shared, ["signature"], counts=counts)
    return flagged.filter(F.col("is_crowded").isNotNull())


def _generate_segments(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate the segments of each ``rest``, plus substrings that may match another's segments.

    Substrings probe texts of equal or shorter length. Each output row has a ``signature`` chained
    from the input row's, and a new ``rest`` with the segment removed.
    """
    n_segments = max_edits + 1
    # At least one unchanged segment has at most `index` edits before it and the others after it.
    probes = [
        F.struct(*map(F.lit, (length_diff, index, shift)))
        for length_diff in range(n_segments)
        for index in range(n_segments)
        for shift in range(-index, index + 1)
        if abs(length_diff - shift) <= max_edits - index
    ]
    length_diff = F.col("longer_by")
    index = F.col("index")
    shift = F.col("shift")
    length = F.length("rest") - length_diff
    start, end = (
        F.floor(length * bound / n_segments).cast("int") for bound in (index, index + 1)
    )
    span = (start + shift + 1, end - start)
    exploded = texts.select(
        "*", F.inline(F.array(*probes)).alias("longer_by", "index", "shift")
    )
    return exploded.select(
        "block",
        "text",
        F.xxhash64("signature", length, index, F.substr("rest", *span)).alias(
            "signature"
        ),
        F.overlay("rest", F.lit(""), *span).alias("rest"),
        ((length_diff == 0) & (shift == 0)).alias("is_own"),
    )


def _find_shared_deletion_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return signatures shared by two or more texts after up to ``max_edits`` deletions."""
    variants = _deduplicate_and_repartition(texts.select("block", "text")).withColumns(
        {"rest": F.col("text"), "cut": F.lit(1)}
    )
    for _ in range(max_edits):
        # Delete from left to right; a position past the end of the string is a no-op.
        variants = variants.withColumn(
            "cut", F.explode(F.sequence("cut", F.length("rest") + 1))
        ).withColumn("rest", F.overlay("rest", F.lit(""), "cut", 1))
    # Only texts within an edit distance of 2 * max_edits can share a signature.
    window = Window.partitionBy("signature")
    shared = (
        variants.select("block", "text", F.xxhash64("block", "rest").alias("signature"))
        .withColumn(
            "is_shared", F.min("text").over(window) < F.max("text").over(window)
        )
        .filter("is_shared")
        .drop("is_shared")
    )
    return materialize(shared.distinct(), "deletions")


def _verify_candidate_pairs(signatures: DataFrame, max_edits: int) -> DataFrame:
    left, right = (
        signatures.withColumnRenamed("text", name) for name in ("text_a", "text_b")
    )
    return (
        left.join(right, ["signature", "block"])
        .filter(F.col("text_a") < F.col("text_b"))
        .select("block", "text_a", "text_b")
        .distinct()
        .withColumn("edits", F.levenshtein("text_a", "text_b", max_edits))
        .filter(F.col("edits") >= 0)
    )
