"""Data quality queries that run on a directory of input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shiftlake.audits import identity, loads, records
from shiftlake.sources.inputs import read_input
from shiftlake.sources.schemas import FEEDS, RAW_QUALITY, RAW_STAFFING
from shiftlake.sources.scratch import scratch_folder
from shiftlake.warehouse.register import read_register
from shiftlake.warehouse.staffing import NURSE_HOURS, read_staffing


def staffing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staffing records and return the quarantined rows with all failure reasons."""
    _, quarantined_df = records.quarantine_invalid_records(
        read_input(spark, data_dir, RAW_STAFFING),
        read_register(spark, data_dir),
        scratch_folder(spark, "checked-staffing"),
    )
    output_cols = (
        "provnum",
        "workdate",
        "load_date",
        "mdscensus",
        *NURSE_HOURS,
        "reasons",
    )
    return quarantined_df.select(*output_cols)


def staffing_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facility-days whose hours or census changed in a later load."""
    return records.find_restatements(read_staffing(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return date ranges for which a facility reported no staffing data."""
    return records.find_reporting_gaps(read_staffing(spark, data_dir))


def staffing_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's outlier days by hours per resident, such as data entry errors."""
    return records.find_outlier_days(read_staffing(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample five reported days per facility to check against payroll."""
    return records.sample_days(read_staffing(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, empty values and ranges for each column in each raw load."""
    profile_dfs = [
        loads.profile_columns(read_input(spark, data_dir, feed), feed.name)
        for feed in FEEDS
    ]
    return reduce(DataFrame.union, profile_dfs)


def facility_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the three feeds for padded, truncated, unmatched or duplicate CCNs."""
    return loads.audit_keys(
        read_input(spark, data_dir, RAW_STAFFING),
        read_register(spark, data_dir),
        read_input(spark, data_dir, RAW_QUALITY),
    )


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate register keys inflate monthly fact table rows and hours."""
    return loads.reconcile_fact(
        read_staffing(spark, data_dir), read_register(spark, data_dir)
    )


def staffing_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report facility-day arrival lag and cumulative completeness per month and load."""
    return loads.summarize_first_arrivals(read_staffing(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's heavy hitters: CCNs with enough records to dominate the averages."""
    return loads.find_heavy_hitters(read_staffing(spark, data_dir))


def approx_reporting_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct facilities and facility-days per month, per quarter and overall."""
    return loads.estimate_reporting_coverage(read_staffing(spark, data_dir))


def provider_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facilities that share a name and are therefore merged in panels grouped by name."""
    return identity.find_name_collisions(read_register(spark, data_dir))


def provider_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CCN pairs in the same city whose names have an edit distance of at most two."""
    return identity.find_near_duplicates(read_register(spark, data_dir))


def facility_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group CCNs that belong to the same site across renumbering, renaming and relocation."""
    return identity.group_facilities_by_site(read_register(spark, data_dir))
