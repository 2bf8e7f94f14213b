"""Queries that build the warehouse tables from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftlake.sources.inputs import read_raw
from shiftlake.sources.schemas import RAW_QUALITY, RAW_REGISTER, RAW_STAFFING
from shiftlake.sources.scratch import scratch_folder
from shiftlake.sources.tables import write_table
from shiftlake.warehouse.fact import (
    MEASURE_COLUMNS,
    build_as_of_fact,
    build_dimension,
    build_latest_fact,
    build_whole_fact,
    register_renames,
)
from shiftlake.warehouse.processed import DIMENSION, FACT, QUALITY, ProcessedZone
from shiftlake.warehouse.register import (
    ATTRIBUTES,
    read_register,
    register_history,
    snapshot_changes,
    standardize_register,
)
from shiftlake.warehouse.staffing import read_staffing, standardize_staffing


def _create_scratch_zone(spark: SparkSession) -> ProcessedZone:
    return ProcessedZone(spark, scratch_folder(spark, "processed"))


def _preview(table: str, df: DataFrame) -> DataFrame:
    zone = _create_scratch_zone(df.sparkSession)
    zone.write(table, df)
    return zone.preview(table)


def staffing_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staffing record with its CCN, date, month, hours, census and ratio."""
    return standardize_staffing(read_raw(spark, data_dir, RAW_STAFFING))


def provider_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every register row with standardized column names."""
    return standardize_register(read_raw(spark, data_dir, RAW_REGISTER))


def fact_staffing_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join staffing records to their facility's register rows and add bed utilization."""
    staffing = staffing_standardize(spark, data_dir)
    register = provider_standardize(spark, data_dir)
    return build_whole_fact(
        staffing, register.withColumnsRenamed(register_renames(staffing, register))
    )


def dim_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CCN in the staffing data with its current name, state and bed count."""
    return build_dimension(
        read_staffing(spark, data_dir), read_register(spark, data_dir)
    )


def quality_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality scores to a processed zone unchanged and read them back."""
    return _create_scratch_zone(spark).write(
        QUALITY, read_raw(spark, data_dir, RAW_QUALITY)
    )


def preview_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and return ten of its stored rows."""
    return _preview(FACT, fact_staffing_daily(spark, data_dir))


def preview_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension table and return ten of its stored rows."""
    return _preview(DIMENSION, dim_facility(spark, data_dir))


def preview_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality table and return ten of its stored rows."""
    return _preview(QUALITY, read_raw(spark, data_dir, RAW_QUALITY))


def fact_latest_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated fact table (latest loads, current register), partitioned by month."""
    fact = build_latest_fact(
        read_staffing(spark, data_dir), read_register(spark, data_dir)
    )
    projected = fact.select(*MEASURE_COLUMNS, *ATTRIBUTES, "bed_utilization_rate")
    return _create_scratch_zone(spark).write(FACT, projected)


def fact_as_of_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each staffing record to the register as of its work date."""
    staffing = read_staffing(spark, data_dir).select(
        "ccn", "work_date", "load_date", "mds_census"
    )
    return build_as_of_fact(staffing, read_register(spark, data_dir))


def dim_facility_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each facility's name, state and bed count."""
    history = register_history(read_register(spark, data_dir))
    return write_table(history, scratch_folder(spark, "dim_facility_history"))


def provider_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facilities added, removed or changed between consecutive register snapshots."""
    return snapshot_changes(read_register(spark, data_dir))
