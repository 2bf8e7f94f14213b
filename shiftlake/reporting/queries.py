"""Reporting view and dashboard queries, computed from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftlake.reporting import dashboard, kpis
from shiftlake.reporting.rollup import build_rollup_from_inputs
from shiftlake.reporting.views import build_enriched_fact
from shiftlake.sources.inputs import read_input
from shiftlake.sources.schemas import RAW_QUALITY
from shiftlake.warehouse.quality import current_scores, extract_scores
from shiftlake.warehouse.register import read_register
from shiftlake.warehouse.staffing import read_staffing


def _build_rollup(spark: SparkSession, data_dir: str, *, by_month: bool) -> DataFrame:
    staffing = read_staffing(spark, data_dir)
    register = read_register(spark, data_dir)
    return build_rollup_from_inputs(staffing, register, by_month=by_month)


def view_fact_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fact row with its facility's current name, state and bed count."""
    return build_enriched_fact(
        read_staffing(spark, data_dir), read_register(spark, data_dir)
    )


def view_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staffing ratio, bed utilization, nurse hours and census by month."""
    return kpis.monthly_kpis(_build_rollup(spark, data_dir, by_month=True))


def view_facility_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time bed utilization, staffing ratio and nurse hours by facility."""
    return kpis.facility_kpis(_build_rollup(spark, data_dir, by_month=False))


def dash_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average nurse-to-patient ratio by month."""
    return dashboard.monthly_trend(_build_rollup(spark, data_dir, by_month=True))


def dash_state_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by average nurse-to-patient ratio."""
    return dashboard.state_staffing(_build_rollup(spark, data_dir, by_month=False))


def dash_top_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten provider names with the highest average bed utilization."""
    return dashboard.top_utilization(_build_rollup(spark, data_dir, by_month=False))


def dash_total_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten provider names with the most nurse hours."""
    return dashboard.top_hours(_build_rollup(spark, data_dir, by_month=False))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs by state and month, with subtotals and the grand total."""
    return kpis.state_month_cube(_build_rollup(spark, data_dir, by_month=True))


def utilization_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly distribution of bed utilization, with each band's staffing ratio."""
    return kpis.occupancy_bands(
        read_staffing(spark, data_dir), read_register(spark, data_dir)
    )


def facility_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per facility with register data, staffing KPIs and current quality results."""
    scores = current_scores(extract_scores(read_input(spark, data_dir, RAW_QUALITY)))
    return kpis.build_scorecard(_build_rollup(spark, data_dir, by_month=False), scores)
