"""Standardize staffing records and aggregate them to the grains used by downstream analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.functions.arithmetic import or_zero, safe_divide
from shiftlake.functions.dates import week_start_of
from shiftlake.functions.parsing import (
    prevent_filter_pushdown,
    facility_number,
    us_date,
    us_month,
)
from shiftlake.operators.partitions import Reduction, reduce_groups
from shiftlake.sources.inputs import read_input
from shiftlake.sources.schemas import (
    RAW_STAFFING,
    conform_to_schema,
    literal_column,
    require_columns,
)

# Roles that count toward nurse hours: registered nurses, practical nurses and nurse aides.
NURSE_ROLES = ("rn", "lpn", "cna")
NURSE_HOURS = tuple(f"hrs_{role}" for role in NURSE_ROLES)
REQUIRED_COLUMNS = (RAW_STAFFING.key_column, *RAW_STAFFING.required_values)
# These are cheaper to recompute than to shuffle along with the raw columns.
DERIVED_MEASURES = (
    "total_nurse_hours",
    "mds_census",
    "nurse_to_patient_ratio",
    "year_month",
)

# Nurse hours per resident day below this threshold count as low staffing.
LOW_STAFFING_HOURS = 3


def standardize_staffing(raw: DataFrame) -> DataFrame:
    """Add the CCN, work date, month, nurse hours, census and nurse-to-patient ratio to every row.

    Missing hours and census values count as 0. All rows and raw columns are preserved.
    """
    raw = conform_to_schema(raw, RAW_STAFFING)
    require_columns(raw, REQUIRED_COLUMNS, RAW_STAFFING.name)
    ccn = facility_number(F.col("provnum")).alias("ccn")
    work_date = us_date(F.col("workdate")).alias("work_date")
    return with_measures(raw.select(ccn, *map(literal_column, raw.columns), work_date))


def with_measures(records: DataFrame) -> DataFrame:
    """Add the ``DERIVED_MEASURES`` to rows that have the raw columns and ``work_date``."""
    rn, lpn, cna = map(or_zero, NURSE_HOURS)
    return records.select(
        "*",
        (rn + lpn + cna).alias("total_nurse_hours"),
        or_zero("mdscensus").alias("mds_census"),
    ).withColumns(
        {
            "nurse_to_patient_ratio": safe_divide(
                F.col("total_nurse_hours"), F.col("mds_census")
            ),
            "year_month": F.when(
                F.col("work_date").isNotNull(), us_month(F.col("workdate"))
            ),
        }
    )


def read_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_staffing(read_input(spark, data_dir, RAW_STAFFING))


def filter_dated_records(staffing: DataFrame) -> DataFrame:
    """Keep records with a non-null CCN and work date."""
    dated = staffing.withColumn(
        "work_date", prevent_filter_pushdown(F.col("work_date"))
    )
    return dated.filter(F.col("ccn").isNotNull() & F.col("work_date").isNotNull())


def filter_occupied_records(staffing: DataFrame) -> DataFrame:
    """Keep dated records with a positive census, for which hours per resident are defined."""
    return filter_dated_records(staffing.filter(F.col("mdscensus") > 0))


def _total_aggregates() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.sum("total_nurse_hours").alias("hours"),
        F.sum("mds_census").alias("census"),
    ]


def _aggregate_daily_totals(
    records: DataFrame, *keys: str, **extra_aggs: Reduction
) -> DataFrame:
    return reduce_groups(
        records,
        ["ccn", "work_date", *keys],
        row_count=(F.sum, F.lit(1)),
        hours=(F.sum, F.col("total_nurse_hours")),
        census=(F.sum, F.col("mds_census")),
        **extra_aggs,
    )


def facility_days(staffing: DataFrame) -> DataFrame:
    """Aggregate ``row_count``, ``hours`` and ``census`` per facility-day with residents.

    The result has at most one row per facility and calendar day regardless of input skew, so it
    is safe to apply windows partitioned by facility.
    """
    return _aggregate_daily_totals(filter_occupied_records(staffing))


def aggregate_facility_weeks(staffing: DataFrame) -> DataFrame:
    """Aggregate totals per facility and week (Monday to Sunday). Supports streaming input."""
    week_start = week_start_of(F.col("work_date")).alias("week_start")
    return (
        filter_occupied_records(staffing)
        .groupBy("ccn", week_start)
        .agg(*_total_aggregates())
    )


def aggregate_daily_totals_by_load(staffing: DataFrame) -> DataFrame:
    """Aggregate totals per facility, day and load, including records with no residents.

    ``ratio_sum`` and ``ratio_rows`` allow the mean record-level ratio to be computed downstream.
    """
    ratio = F.col("nurse_to_patient_ratio")
    return _aggregate_daily_totals(
        filter_dated_records(staffing),
        "load_date",
        ratio_sum=(F.sum, ratio),
        ratio_rows=(F.sum, ratio.isNotNull().cast("int")),
    )


def hours_per_resident() -> Column:
    """Compute hours per resident from the aggregated ``hours`` and ``census`` columns."""
    return F.col("hours") / F.col("census")


def is_low_staffed() -> Column:
    """Check whether an aggregated row has fewer than ``LOW_STAFFING_HOURS`` per resident."""
    return F.col("hours") < LOW_STAFFING_HOURS * F.col("census")
