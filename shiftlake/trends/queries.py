"""Trend and comparison queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftlake.sources.inputs import read_input
from shiftlake.sources.schemas import RAW_QUALITY
from shiftlake.trends import facility, overall, states
from shiftlake.warehouse.register import read_register
from shiftlake.warehouse.staffing import read_staffing


def facility_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly KPIs per facility, with the previous month's average ratio."""
    return facility.monthly_trend(read_staffing(spark, data_dir))


def facility_rolling_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's hours per resident by day and over the trailing 7 and 28 days."""
    return facility.rolling_staffing(read_staffing(spark, data_dir))


def low_staffing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive days with under three nurse hours per resident."""
    return facility.find_low_staffing_streaks(read_staffing(spark, data_dir))


def weekend_staffing_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility's weekend and weekday staffing, and count its days without an RN."""
    return facility.weekend_gap(read_staffing(spark, data_dir))


def census_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily census per facility, forward-filling gaps of up to a week."""
    return facility.forward_fill_census(read_staffing(spark, data_dir))


def staffing_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's staffing change point, with the mean level before and after it."""
    return facility.detect_level_shifts(read_staffing(spark, data_dir))


def census_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily average census per state, with its seven-day moving average."""
    return states.census_by_state(
        read_staffing(spark, data_dir), read_register(spark, data_dir)
    )


def nurse_role_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nurse hours and contractor share by state, month and role."""
    return states.role_mix(
        read_staffing(spark, data_dir), read_register(spark, data_dir)
    )


def facility_rank_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank facilities by nurse hours per resident within each state and month."""
    return states.rank_in_state(
        read_staffing(spark, data_dir), read_register(spark, data_dir)
    )


def monthly_kpis_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly KPIs as of each load, reflecting late-arriving and corrected records."""
    return overall.kpis_by_load(read_staffing(spark, data_dir))


def approx_ratio_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of the nurse-to-patient ratio."""
    return overall.ratio_percentiles(read_staffing(spark, data_dir))


def staffing_quality_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate facility scores with staffing ratios for each quality measure."""
    quality = read_input(spark, data_dir, RAW_QUALITY)
    return overall.quality_correlation(read_staffing(spark, data_dir), quality)
