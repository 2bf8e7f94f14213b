"""Estimate a monthly staffing trend adjusted for facilities that open, close or skip a month.

A two-way fixed effects model fits each facility-month's ratio as a month level plus a facility
effect. Given the levels, a facility's effect is its mean residual. Substituting this into the
normal equations leaves one equation per month, solved by the conjugate gradient method with one
Spark aggregation per iteration. Mistyped years can add thousands of months, so the solver is
matrix-free.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.sources.scratch import materialize
from shiftlake.warehouse.staffing import filter_occupied_records

# Convergence tolerance for each month's mean residual, relative to the largest unadjusted ratio.
_TOLERANCE = 1e-12
# Exact arithmetic needs at most one iteration per month. The solver has stalled after this many
# additional iterations without progress.
_EXTRA_ITERATIONS = 10


def fit_mix_adjusted_trend(staffing: DataFrame) -> DataFrame:
    """Return the facility count, unadjusted mean ratio and fitted level for each month."""
    facilities = materialize(
        filter_occupied_records(staffing)
        .groupBy("ccn", "year_month")
        .agg(F.avg("nurse_to_patient_ratio").alias("value"))
        .groupBy("ccn")
        .agg(
            F.array_sort(F.collect_list(F.struct("year_month", "value"))).alias(
                "cells"
            ),
            F.avg("value").alias("facility_mean"),
        ),
        "facility-months",
    )
    sums = _aggregate_monthly_sums(facilities).toArrow().sort_by("year_month")
    levels = pa.array(
        _fit_levels(facilities, sums) if sums.num_rows else [], pa.float64()
    )
    trend = sums.select(["year_month", "facilities", "plain_ratio"])
    return staffing.sparkSession.createDataFrame(
        trend.append_column("adjusted_ratio", levels)
    )


def _aggregate_monthly_sums(facilities: DataFrame) -> DataFrame:
    """Aggregate by month. The ``shared_*`` sums weight each facility by 1 / its month count."""
    weight = 1 / F.size("cells")
    return (
        facilities.select("facility_mean", weight.alias("share"), F.inline("cells"))
        .groupBy("year_month")
        .agg(
            F.count("*").alias("facilities"),
            F.avg("value").alias("plain_ratio"),
            F.sum(F.col("value") - F.col("facility_mean")).alias("residual"),
            F.sum("share").alias("shared_facilities"),
            F.sum(F.col("share") * F.col("value")).alias("shared_values"),
        )
    )


def _array_literal(values: np.ndarray) -> Column:
    """Build an array literal from a single string to avoid one JVM call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",")


@dataclass(frozen=True)
class _Coverage:
    """Facility reporting coverage by month. Methods take and return one value per month.

    ``patterns`` has one row per distinct set of ``months``, with its facility ``count``.
    Month indices are zero-based.
    """

    patterns: DataFrame
    month_count: int

    @classmethod
    def of(cls, facilities: DataFrame, months: np.ndarray) -> _Coverage:
        names = _array_literal(months)
        indices = F.transform(
            "months", lambda name: F.array_position(names, name).cast("int") - 1
        )
        patterns = facilities.groupBy(F.col("cells.year_month").alias("months")).count()
        return cls(
            materialize(patterns.withColumn("months", indices), "patterns"), len(months)
        )

    def sum_of_facility_means(self, values: np.ndarray) -> np.ndarray:
        def sum_means(arr: Column) -> Column:
            return (
                F.col("count")
                * F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
                / F.size(arr)
            )

        return self._through_facilities(values, sum_means, F.sum)

    def linked_sets(self) -> np.ndarray:
        """Label the connected components of months linked by shared facilities."""
        labels = np.arange(self.month_count)
        previous = None
        while labels.any() and not np.array_equal(labels, previous):
            labels, previous = (
                self._through_facilities(labels, F.array_min, F.min),
                labels,
            )
        return labels.astype(int)

    def _through_facilities(
        self,
        values: np.ndarray,
        pattern_agg: Callable[[Column], Column],
        month_agg: Callable[[str], Column],
    ) -> np.ndarray:
        month_values = _array_literal(values).cast("array<double>")
        pattern_values = F.transform("months", lambda month: month_values[month])
        totals = (
            self.patterns.withColumn("value", pattern_agg(pattern_values))
            .select(F.explode("months").alias("month"), "value")
            .groupBy("month")
            .agg(month_agg("value").alias("value"))
        )
        return totals.toArrow().sort_by("month")["value"].to_numpy()


def _fit_levels(facilities: DataFrame, sums: pa.Table) -> np.ndarray:
    columns = {name: sums[name].to_numpy() for name in sums.column_names}
    coverage = _Coverage.of(facilities, columns["year_month"])
    counts = columns["facilities"]
    labels = coverage.linked_sets()

    def component_mean(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(labels, totals)[labels] / np.bincount(labels, weights)[labels]
        )

    def center(residual: np.ndarray) -> np.ndarray:
        """Make each component's residuals sum to 0; no solver step can remove rounding drift."""
        return residual - counts * component_mean(residual, counts)

    levels, residual = np.zeros(len(counts)), center(columns["residual"])
    direction = residual / counts
    tolerance = _TOLERANCE * np.abs(columns["plain_ratio"]).max(initial=1)
    best_error, stalls = np.inf, 0
    while not (error := np.abs(residual / counts).max()) <= tolerance:
        best_error, stalls = (
            (error, 0) if error < best_error / 2 else (best_error, stalls + 1)
        )
        if stalls > len(counts) + _EXTRA_ITERATIONS or not np.isfinite(error):
            raise ArithmeticError(
                f"the month levels do not settle; a residual of {error} remains"
            )
        matvec = counts * direction - coverage.sum_of_facility_means(direction)
        squared_norm = residual @ (residual / counts)
        step = squared_norm / (direction @ matvec)
        levels, residual = levels + step * direction, center(residual - step * matvec)
        direction = (
            residual / counts
            + direction * (residual @ (residual / counts)) / squared_norm
        )

    # Within a component, levels and effects are identified only up to a constant. Absorb the mean
    # facility effect into the levels.
    month_weights = columns["shared_facilities"]
    return levels + component_mean(
        columns["shared_values"] - month_weights * levels, month_weights
    )
