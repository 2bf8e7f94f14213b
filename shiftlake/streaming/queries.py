"""Streaming job entry points. Each processes all available data in a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftlake.sources.inputs import input_path, read_input
from shiftlake.sources.schemas import (
    EXPECTED_FILES,
    INGEST_CONTROL,
    JOB_EVENTS,
    LISTING_POLLS,
    RAW_REGISTER,
    RAW_STAFFING,
    Feed,
    Table,
)
from shiftlake.sources.scratch import scratch_folder
from shiftlake.streaming import alerts, staffing, upserts
from shiftlake.streaming.arrivals import read_arrivals, read_feed_arrivals
from shiftlake.warehouse.register import read_register, standardize_register
from shiftlake.warehouse.staffing import standardize_staffing


def _read_input_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    read_stream = read_feed_arrivals if isinstance(table, Feed) else read_arrivals
    return read_stream(spark, input_path(data_dir, table), table)


def _read_staffing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_staffing(_read_input_stream(spark, data_dir, RAW_STAFFING))


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one alert for each failed or timed-out refresh in the job event stream."""
    target = target or scratch_folder(spark, "alerts")
    alerts.raise_alerts(_read_input_stream(spark, data_dir, JOB_EVENTS), target)
    return alerts.read_alerts(spark, target)


def stream_fact_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append incoming staffing records to the fact table, partitioned by month."""
    return staffing.append_fact(
        _read_staffing_stream(spark, data_dir),
        read_register(spark, data_dir),
        target or scratch_folder(spark, "fact"),
    )


def stream_monthly_kpis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the monthly staffing KPI table from incoming records, including late-arriving data."""
    table = staffing.monthly_kpi_table(
        spark, target or scratch_folder(spark, "monthly-kpis")
    )
    staffing.maintain_monthly_kpis(_read_staffing_stream(spark, data_dir), table)
    return table.read()


def stream_low_staffing_weeks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a table of facility-weeks with fewer than three nurse hours per resident."""
    table = staffing.low_staffing_week_table(
        spark, target or scratch_folder(spark, "low-weeks")
    )
    staffing.maintain_low_staffing_weeks(_read_staffing_stream(spark, data_dir), table)
    return table.read().drop("year_month")


def stream_provider_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert each facility's current name, state and bed count from the register stream."""
    table = upserts.current_register_table(
        spark, target or scratch_folder(spark, "register")
    )
    upserts.upsert_register(
        standardize_register(_read_input_stream(spark, data_dir, RAW_REGISTER)), table
    )
    return table.read()


def stream_control_state(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the ingestion state from a stream of file listings that may arrive out of order."""
    table = upserts.file_timestamp_table(
        spark, target or scratch_folder(spark, "stamps")
    )
    upserts.upsert_file_timestamps(
        _read_input_stream(spark, data_dir, LISTING_POLLS),
        read_input(spark, data_dir, EXPECTED_FILES),
        read_input(spark, data_dir, INGEST_CONTROL),
        table,
    )
    return upserts.build_timestamp_report(table)
