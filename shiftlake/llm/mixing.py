"""Sample a corpus to match target token distributions across several dimensions at once.

Documents with the same value in every dimension (e.g. source, language and topic) form a cell and
share a sampling probability. Iterative proportional fitting (Deming and Stephan, 1940) scales the
probabilities to each dimension's targets in turn until they converge. Cells stay in Spark because
there may be millions of sources. This module uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.llm.corpus import (
    pack_rows,
    deterministic_uniform,
    unpack_rows,
    sanitize_text,
)
from shiftlake.operators.joins import fits_broadcast, join_lookup
from shiftlake.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class Marginal:
    """Target distribution of sampled tokens over the values of one dimension.

    If ``weights`` is set, shares are proportional to the weights and unlisted values get zero.
    Otherwise they are proportional to each value's token count raised to ``exponent``: 1 preserves
    the corpus distribution and 0 makes it uniform. Null is treated as a regular value.
    """

    column: Column | str
    weights: Mapping[object, float] | None = None
    exponent: float = 1.0

    def __post_init__(self):
        if self.weights is not None and min(self.weights.values(), default=-1) < 0:
            raise ValueError("there must be at least one weight, and no negative one")

    def weight(self, value: Column, token_count: Column) -> Column:
        if self.weights is None:
            return F.pow(token_count, self.exponent)
        cases = (
            F.when(value.eqNullSafe(key), float(w)) for key, w in self.weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))


def word_count(column: str = "text") -> Column:
    """Count the words in a text, as a proxy for its token count before tokenization."""
    return F.regexp_count(sanitize_text(column), F.lit(r"\S+")).cast("long")


def vocabulary_topic(num_topics: int = 8, column: str = "text") -> Column:
    """Derive a topic id from 0 to ``num_topics`` - 1 for a corpus without topic labels.

    Uses a MinHash of words with at least six letters, so texts that share more of these words are
    more likely to get the same topic. Texts with no such words get topic 0.
    """
    words = F.regexp_extract_all(F.lower(sanitize_text(column)), F.lit(r"\p{L}{6,}"), 0)
    min_hash = F.array_min(F.transform(words, lambda word: F.xxhash64(word)))
    return F.coalesce(F.pmod(min_hash, F.lit(num_topics)), F.lit(0)).cast("int")


@dataclass(frozen=True)
class Mixture:
    """Sample a ``keep_share`` fraction of all tokens without replacement to match ``marginals``.

    Probabilities are capped at 1, so a value with too few tokens is included in full and the sample
    is smaller by the shortfall. If targets conflict, the last marginal takes precedence. Fitting
    converges when a sweep over all marginals reallocates at most a ``tolerance`` fraction of the
    token budget, and raises ``ArithmeticError`` if it does not converge within ``max_sweeps``.
    """

    marginals: tuple[Marginal, ...]
    keep_share: float
    seed: int = 0
    tolerance: float = 1e-3
    max_sweeps: int = 200

    def __post_init__(self):
        if not self.marginals or not 0 < self.keep_share <= 1:
            raise ValueError(
                "there must be a marginal, and keep_share must be in (0, 1]"
            )

    def calibrate(self, docs: DataFrame, token_count: Column | str) -> DataFrame:
        """Add a sampling ``probability`` and a ``sampled`` flag based on a hash of ``doc_id``.

        Sampling is deterministic across runs, and rows with the same id (including null) get the
        same random value. A null or negative ``token_count`` is treated as 0, and cells with no
        tokens get probability 0. Texts are sampled whole, regardless of length. Empty input gives
        empty output. Existing columns with the same names are overwritten.
        """
        flagged = self._draw(docs, token_count)
        return unpack_rows(
            flagged, probability=F.col("probability"), sampled=F.col("sampled")
        )

    def sample(self, docs: DataFrame, token_count: Column | str) -> DataFrame:
        """Return the rows sampled by ``calibrate``, with their original columns and values."""
        return unpack_rows(self._draw(docs, token_count).filter("sampled"))

    def _draw(self, docs: DataFrame, token_count: Column | str) -> DataFrame:
        dimensions = {
            f"value_{i}": _to_column(m.column) for i, m in enumerate(self.marginals)
        }
        packed = pack_rows(
            docs,
            **dimensions,
            tokens=F.greatest(_to_column(token_count).cast("long"), F.lit(0)),
            draw=deterministic_uniform(self.seed, "doc_id"),
        )
        cells = self._rake(packed, list(dimensions))
        probabilities = cells.select(*dimensions, "probability")
        joined = join_lookup(
            packed, probabilities, list(dimensions), match_nulls=True, counts=cells
        )
        return joined.withColumn("sampled", F.col("draw") < F.col("probability"))

    def _rake(self, df: DataFrame, dimensions: list[str]) -> DataFrame:
        """Return one row per cell with its ``tokens``, ``row_count`` and fitted ``probability``."""
        cells = df.groupBy(dimensions).agg(
            F.sum("tokens").alias("tokens"), F.count("*").alias("row_count")
        )
        initial_probability = F.when(
            F.col("tokens") > 0, float(self.keep_share)
        ).otherwise(0.0)
        cells, corpus_metrics = materialize_with_metrics(
            cells.withColumn("probability", initial_probability),
            "cells",
            tokens=F.sum("tokens"),
        )
        token_budget = self.keep_share * (corpus_metrics["tokens"] or 0)
        targets = {
            dimension: _target_tokens(cells, dimension, marginal, token_budget)
            for dimension, marginal in zip(dimensions, self.marginals)
        }

        for _ in range(self.max_sweeps):
            scaled = cells.withColumn("before", F.col("probability"))
            for dimension, target in targets.items():
                scaled = _scale_to_target(
                    scaled, dimension, target, few_cells=fits_broadcast(cells)
                )
            token_delta = F.sum(
                F.col("tokens") * F.abs(F.col("probability") - F.col("before"))
            )
            cells, sweep_metrics = materialize_with_metrics(
                scaled, "cells", moved=token_delta
            )
            if (sweep_metrics["moved"] or 0.0) <= self.tolerance * token_budget:
                return cells
        raise ArithmeticError(
            f"the probabilities have not settled in {self.max_sweeps} sweeps"
        )


def training_mixture(topic: Column | str) -> Mixture:
    """Build a mixture that targets half of all tokens.

    Dominant topics, languages and especially sources are downweighted.
    """
    marginals = (
        Marginal(topic, exponent=0.8),
        Marginal("lang", exponent=0.7),
        Marginal("source", exponent=0.5),
    )
    return Mixture(marginals, keep_share=0.5)


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _target_tokens(
    cells: DataFrame, dimension: str, marginal: Marginal, token_budget: float
) -> Column:
    """Return a dimension value's target token count as an aggregate expression over its cells."""
    token_count = F.sum("tokens")
    weight = F.when(
        token_count > 0, marginal.weight(F.col(dimension), token_count)
    ).otherwise(0.0)
    total_weight = (
        cells.groupBy(dimension)
        .agg(weight.alias("weight"))
        .agg(F.sum("weight"))
        .first()[0]
    )
    return weight * (token_budget / total_weight if total_weight else 0.0)


def _scale_to_target(
    cells: DataFrame, dimension: str, target: Column, few_cells: bool
) -> DataFrame:
    """Scale cell probabilities to match each dimension value's target.

    If the cells are small enough to broadcast, so are the per-value scaling factors.
    """
    expected_tokens = F.sum(F.col("tokens") * F.col("probability"))
    factor = F.coalesce(F.try_divide(target, expected_tokens), F.lit(0.0))
    factors = cells.groupBy(dimension).agg(factor.alias("factor"))
    if few_cells:
        factors = F.broadcast(factors.withColumnRenamed(dimension, "value"))
        joined = cells.join(
            factors, F.col(dimension).eqNullSafe(F.col("value")), "left"
        )
    else:
        joined = join_lookup(
            cells, materialize(factors, "factors"), [dimension], match_nulls=True
        )
    scaled_probability = F.least(F.col("probability") * F.col("factor"), F.lit(1.0))
    return joined.withColumn("probability", scaled_probability).select(cells.columns)
