"""Estimate expected nurse hours from census with a per-state ordinary least squares model.

The model is ``hours = base + slope * census``, with one slope for weekdays and one for weekends.
Only one slope applies to each record, so the normal equations can be solved in closed form from
a few sums, for all states at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.arithmetic import or_zero, safe_divide
from shiftlake.functions.dates import is_weekend
from shiftlake.operators.joins import join_lookup
from shiftlake.sources.scratch import materialize
from shiftlake.warehouse.register import current_states
from shiftlake.warehouse.staffing import filter_occupied_records

_DAY_TYPES = ("weekday", "weekend")


def _aggregate_facility_sums(staffing: DataFrame) -> DataFrame:
    """Aggregate sufficient statistics by facility and day type (``x`` is census, ``y`` hours)."""
    weekend = is_weekend(F.col("work_date"))
    y = F.col("total_nurse_hours")
    aggregates = [F.count("*").alias("row_count"), F.sum(y).alias("actual_hours")]
    for day_type, condition in zip(_DAY_TYPES, (~weekend, weekend)):
        x = F.when(condition, F.col("mdscensus").cast("double"))
        aggregates += [
            or_zero(F.sum(x)).alias(f"{day_type}_x"),
            or_zero(F.sum(x * x)).alias(f"{day_type}_xx"),
            or_zero(F.sum(x * y)).alias(f"{day_type}_xy"),
            F.min(x).alias(f"{day_type}_min"),
            F.max(x).alias(f"{day_type}_max"),
        ]
    return filter_occupied_records(staffing).groupBy("ccn").agg(*aggregates)


def _fit_state_models(facilities: DataFrame) -> DataFrame:
    def divide_by_xx(day_type: str, numerator: Column) -> Column:
        return or_zero(safe_divide(numerator, F.sum(f"{day_type}_xx")))

    def explained_sum(suffix: str) -> Column:
        """Return the part of the row count (``x``) or total hours (``xy``) the slopes explain."""
        return sum(
            divide_by_xx(d, F.sum(f"{d}_x") * F.sum(f"{d}_{suffix}"))
            for d in _DAY_TYPES
        )

    # If the census is constant within each day type, the intercept is unidentifiable and the
    # slopes alone fit the data.
    weekday_varies, weekend_varies = (
        F.min(f"{d}_min") < F.max(f"{d}_max") for d in _DAY_TYPES
    )
    estimate = safe_divide(
        F.sum("actual_hours") - explained_sum("xy"),
        F.sum("row_count") - explained_sum("x"),
    )
    intercept = or_zero(F.when(weekday_varies | weekend_varies, estimate))
    slopes = [
        divide_by_xx(d, F.sum(f"{d}_xy") - intercept * F.sum(f"{d}_x")).alias(
            f"{d}_slope"
        )
        for d in _DAY_TYPES
    ]
    return facilities.groupBy("facility_state").agg(intercept.alias("base"), *slopes)


def expected_hours(staffing: DataFrame, register: DataFrame) -> DataFrame:
    """Return each facility's actual hours and the hours its state's model predicts from census."""
    facilities = materialize(
        _aggregate_facility_sums(staffing).join(
            current_states(register), "ccn", "left"
        ),
        "facility-sums",
    )
    models = materialize(_fit_state_models(facilities), "state-models")
    expected = F.col("base") * F.col("row_count") + sum(
        F.col(f"{day_type}_slope") * F.col(f"{day_type}_x") for day_type in _DAY_TYPES
    )
    return join_lookup(facilities, models, ["facility_state"], match_nulls=True).select(
        "ccn",
        "facility_state",
        "row_count",
        "actual_hours",
        expected.alias("expected_hours"),
    )
