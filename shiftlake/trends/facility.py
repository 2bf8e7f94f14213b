"""Per-facility time series. Records are aggregated by day or month before windows are applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shiftlake.functions.arithmetic import safe_divide
from shiftlake.functions.dates import is_weekend, trailing_days_window
from shiftlake.operators.partitions import reduce_groups
from shiftlake.warehouse.staffing import (
    filter_dated_records,
    facility_days,
    hours_per_resident,
    is_low_staffed,
    filter_occupied_records,
)

# Relative tolerance for treating split scores as tied, to absorb floating-point error.
_TIE_TOLERANCE = 1e-11


def _facility_date_window() -> WindowSpec:
    return Window.partitionBy("ccn").orderBy("work_date")


def monthly_trend(staffing: DataFrame) -> DataFrame:
    """Return monthly KPIs per facility, with the previous calendar month's average ratio."""
    month = F.col("year_month").cast("date")
    month_window = Window.partitionBy("ccn").orderBy("year_month")
    is_consecutive = F.lag(month).over(month_window) == F.add_months(month, -1)
    return (
        filter_dated_records(staffing)
        .groupBy("ccn", "year_month")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("total_nurse_hours").alias("total_nurse_hours"),
            F.avg("mds_census").alias("avg_mds_census"),
            F.avg("nurse_to_patient_ratio").alias("avg_ratio"),
        )
        .withColumn(
            "previous_avg_ratio",
            F.when(is_consecutive, F.lag("avg_ratio").over(month_window)),
        )
    )


def rolling_staffing(staffing: DataFrame) -> DataFrame:
    """Return hours per resident by day and over the trailing 7 and 28 calendar days."""
    window_7d, window_28d = (
        trailing_days_window("ccn", "work_date", days) for days in (7, 28)
    )

    def rolling_ratio(window: WindowSpec) -> Column:
        return F.sum("hours").over(window) / F.sum("census").over(window)

    return facility_days(staffing).select(
        "ccn",
        "work_date",
        hours_per_resident().alias("hours_per_resident"),
        rolling_ratio(window_7d).alias("hours_per_resident_7d"),
        rolling_ratio(window_28d).alias("hours_per_resident_28d"),
        F.count("*").over(window_28d).alias("days_28d"),
    )


def find_low_staffing_streaks(staffing: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of consecutive low-staffed days. An unreported day ends a streak."""
    # Gaps and islands: date minus row number is constant within a streak.
    streak_id = F.unix_date("work_date") - F.row_number().over(_facility_date_window())
    return (
        facility_days(staffing)
        .filter(is_low_staffed())
        .withColumn("run", streak_id)
        .groupBy("ccn", "run")
        .agg(
            F.min("work_date").alias("spell_start"),
            F.max("work_date").alias("spell_end"),
            F.count("*").cast("int").alias("spell_days"),
            (F.sum("hours") / F.sum("census")).alias("hours_per_resident"),
        )
        .filter(F.col("spell_days") >= min_days)
        .drop("run")
    )


def weekend_gap(staffing: DataFrame) -> DataFrame:
    """Compare weekend and weekday staffing, and count days with no registered nurse hours."""
    daily_totals = (
        filter_occupied_records(staffing)
        .groupBy("ccn", "work_date")
        .agg(
            F.sum("nurse_to_patient_ratio").alias("ratio_sum"),
            F.count("*").alias("records"),
            (F.count_if(F.col("hrs_rn") > 0) == 0).alias("without_rn"),
        )
    )
    weekend = is_weekend(F.col("work_date"))

    def mean_ratio(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("ratio_sum"))) / F.sum(
            F.when(condition, F.col("records"))
        )

    return daily_totals.groupBy("ccn").agg(
        mean_ratio(~weekend).alias("weekday_ratio"),
        mean_ratio(weekend).alias("weekend_ratio"),
        safe_divide(mean_ratio(weekend), mean_ratio(~weekend)).alias("weekend_factor"),
        F.count_if(~weekend & F.col("without_rn")).alias("weekdays_without_rn"),
        F.count_if(weekend & F.col("without_rn")).alias("weekend_days_without_rn"),
    )


def forward_fill_census(staffing: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Return the daily census, forward-filling gaps of up to ``max_gap_days`` days."""
    daily_census = reduce_groups(
        filter_dated_records(staffing.filter(F.col("mdscensus") >= 0)),
        ["ccn", "work_date"],
        residents=(F.sum, F.col("mdscensus").cast("double")),
        records=(F.sum, F.lit(1)),
    ).withColumn("census", F.col("residents") / F.col("records"))
    gap_days = (
        F.datediff(F.lead("work_date").over(_facility_date_window()), "work_date") - 1
    )
    return (
        daily_census.withColumn(
            "bridged", F.when(gap_days <= max_gap_days, gap_days).otherwise(0)
        )
        .withColumn("later", F.explode(F.sequence(F.lit(0), "bridged")))
        .select(
            "ccn",
            F.date_add("work_date", "later").alias("work_date"),
            "census",
            (F.col("later") > 0).alias("filled"),
        )
    )


def detect_level_shifts(staffing: DataFrame, min_days: int = 28) -> DataFrame:
    """Find the change point in each facility's daily series that minimizes squared error.

    With ``k`` days before a split and ``m`` days on or after it, this is equivalent to maximizing
    ``k * m * (mean_before - mean_after)**2``, which is computed for every split from running sums.
    """
    facility_window = Window.partitionBy("ccn")
    preceding_window = _facility_date_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = _facility_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Subtract the first value so that a constant series is exactly 0 and all its splits tie.
    series = (
        facility_days(staffing)
        .withColumn("origin", F.first(hours_per_resident()).over(full_window))
        .withColumn("value", hours_per_resident() - F.col("origin"))
    )
    splits = series.select(
        "ccn",
        "work_date",
        "origin",
        F.count("*").over(preceding_window).alias("k"),
        (F.count("*").over(full_window) - F.count("*").over(preceding_window)).alias(
            "m"
        ),
        F.sum("value").over(preceding_window).alias("sum_before"),
        F.sum("value").over(full_window).alias("sum_all"),
    ).filter((F.col("k") >= min_days) & (F.col("m") >= min_days))

    mean_before = F.col("sum_before") / F.col("k")
    mean_after = (F.col("sum_all") - F.col("sum_before")) / F.col("m")
    candidate = F.struct(
        F.col("work_date").alias("shift_date"),
        (F.col("origin") + mean_before).alias("mean_before"),
        (F.col("origin") + mean_after).alias("mean_after"),
    )
    return (
        splits.withColumn(
            "fit", F.col("k") * F.col("m") * (mean_before - mean_after) ** 2
        )
        .withColumn("best_fit", F.max("fit").over(facility_window))
        .filter(F.col("fit") >= F.col("best_fit") * (1 - _TIE_TOLERANCE))
        .groupBy("ccn")
        .agg(F.min(candidate).alias("earliest"))
        .select("ccn", "earliest.*")
    )
