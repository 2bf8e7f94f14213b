"""Record-level staffing checks: validation, restatements, gaps, outliers and audit sampling."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.functions.parsing import FACILITY_NUMBER_LENGTH, facility_number, us_date
from shiftlake.operators.joins import join_lookup
from shiftlake.sources.tables import write_table
from shiftlake.warehouse.register import drop_null_ccn
from shiftlake.warehouse.staffing import (
    NURSE_HOURS,
    filter_dated_records,
    aggregate_daily_totals_by_load,
    facility_days,
    hours_per_resident,
)

_VALID_KEY = rf"\A[0-9A-Z]{{1,{FACILITY_NUMBER_LENGTH}}}\z"
# Differences in hours up to this tolerance are treated as summation or rounding error.
_HOURS_TOLERANCE = 0.001
_DAYS_PER_MASK = 64


def with_validation_errors(raw_df: DataFrame, register_df: DataFrame) -> DataFrame:
    """Add a ``reasons`` array with each raw staffing row's validation errors, empty if valid."""
    known_df = (
        drop_null_ccn(register_df)
        .select("ccn")
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    is_valid_key = F.coalesce(F.col("provnum").rlike(_VALID_KEY), F.lit(False))
    error_conditions = {
        "bad_key": ~is_valid_key,
        "unknown_facility": is_valid_key & F.col("is_known").isNull(),
        "bad_date": us_date(F.col("workdate")).isNull(),
        "negative_value": reduce(
            or_, (F.col(name) < 0 for name in ("mdscensus", *NURSE_HOURS))
        ),
    }
    errors = F.array(
        *(F.when(condition, name) for name, condition in error_conditions.items())
    )
    return (
        join_lookup(
            raw_df.withColumn("ccn", facility_number(F.col("provnum"))),
            known_df,
            ["ccn"],
        )
        .withColumn(
            "reasons", F.array_except(errors, F.array(F.lit(None).cast("string")))
        )
        .drop("ccn", "is_known")
    )


def quarantine_invalid_records(
    raw_df: DataFrame, register_df: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write accepted and quarantined rows to separate partitions in one pass and return both."""
    status = F.when(F.size("reasons") == 0, "accepted").otherwise("quarantined")
    validated_df = with_validation_errors(raw_df, register_df).withColumn(
        "verdict", status
    )
    stored_df = write_table(validated_df, path, ["verdict"])
    accepted_df = stored_df.filter(F.col("verdict") == "accepted").drop(
        "verdict", "reasons"
    )
    return accepted_df, stored_df.filter(F.col("verdict") == "quarantined").drop(
        "verdict"
    )


def find_restatements(staffing_df: DataFrame) -> DataFrame:
    """Return each load of a facility-day whose hours or census differ from its previous load."""
    load_window = Window.partitionBy("ccn", "work_date").orderBy("load_date")
    comparison_df = aggregate_daily_totals_by_load(staffing_df).select(
        "ccn",
        "work_date",
        "load_date",
        F.lag("load_date").over(load_window).alias("previous_load_date"),
        F.lag("hours").over(load_window).alias("previous_hours"),
        F.col("hours").alias("new_hours"),
        F.lag("census").over(load_window).alias("previous_census"),
        F.col("census").alias("new_census"),
    )
    hours_differ = (
        F.abs(F.col("new_hours") - F.col("previous_hours")) > _HOURS_TOLERANCE
    )
    return comparison_df.filter(
        hours_differ | (F.col("new_census") != F.col("previous_census"))
    )


def _find_run_boundaries(staffing_df: DataFrame) -> DataFrame:
    """Return the first and last date of each run of reported days; ``starts_run`` flags the first.

    Dates are shuffled as 64-day bitmasks instead of individual rows. Runs are also split at
    bitmask boundaries.
    """
    epoch_day = F.unix_date("work_date")
    mask = F.col("mask")
    bit = F.col("bit")
    offset = F.pmod(epoch_day, F.lit(_DAYS_PER_MASK))
    prev_day_mask = F.shiftleft(mask, 1)
    next_day_mask = F.shiftrightunsigned(mask, 1)
    is_inside_run = F.bit_get(prev_day_mask.bitwiseAND(next_day_mask), bit) == 1
    return (
        filter_dated_records(staffing_df)
        .groupBy("ccn", (epoch_day - offset).alias("first_day"))
        .agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), offset)).alias(
                "mask"
            )
        )
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_MASK - 1))))
        .filter((F.bit_get(mask, bit) == 1) & ~is_inside_run)
        .select(
            "ccn",
            F.date_from_unix_date(F.col("first_day") + bit).alias("work_date"),
            (F.bit_get(prev_day_mask, bit) == 0).alias("starts_run"),
        )
    )


def find_reporting_gaps(staffing_df: DataFrame) -> DataFrame:
    """Return date ranges with no records between two of a facility's reported days."""
    prev_date = F.lag("work_date").over(Window.partitionBy("ccn").orderBy("work_date"))
    return (
        _find_run_boundaries(staffing_df)
        .select(
            "ccn",
            F.when(F.col("starts_run"), F.date_add(prev_date, 1)).alias("gap_start"),
            F.date_sub("work_date", 1).alias("gap_end"),
        )
        .withColumn("missing_days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("missing_days") > 0)
    )


def find_outlier_days(
    staffing_df: DataFrame, mad_threshold: float = 5, min_days: int = 14
) -> DataFrame:
    """Find days with outlying hours per resident using the median absolute deviation (MAD).

    An outlier is more than ``mad_threshold`` MADs from its facility's median. Unlike the mean,
    the median is robust to the errors being detected.
    """
    facility_window = Window.partitionBy("ccn")
    abs_deviation = F.abs(F.col("hours_per_resident") - F.col("median_value"))
    return (
        facility_days(staffing_df)
        .select("ccn", "work_date", hours_per_resident().alias("hours_per_resident"))
        .withColumns(
            {
                "median_value": F.median("hours_per_resident").over(facility_window),
                "days": F.count("*").over(facility_window),
            }
        )
        .withColumn("median_deviation", F.median(abs_deviation).over(facility_window))
        .filter((F.col("days") >= min_days) & (F.col("median_deviation") > 0))
        .filter(abs_deviation > mad_threshold * F.col("median_deviation"))
        .drop("days")
    )


def sample_days(staffing_df: DataFrame, sample_size: int = 5) -> DataFrame:
    """Sample reported days per facility, weighting each by the number of days it represents.

    Sampling uses a hash of facility and date, so an auditor can reproduce it with any tool.
    """
    facility_window = Window.partitionBy("ccn")
    sample_hash = F.sha2(
        F.concat_ws("|", "ccn", F.col("work_date").cast("string")), 256
    )
    return (
        filter_dated_records(staffing_df)
        .select("ccn", "work_date")
        .distinct()
        .select(
            "ccn",
            F.row_number().over(facility_window.orderBy(sample_hash)).alias("draw_no"),
            "work_date",
            F.count("*").over(facility_window).alias("reported_days"),
        )
        .filter(F.col("draw_no") <= sample_size)
        .withColumn(
            "sample_weight",
            F.col("reported_days") / F.least("reported_days", F.lit(sample_size)),
        )
    )
