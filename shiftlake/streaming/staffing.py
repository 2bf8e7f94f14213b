"""Incrementally update the fact table and staffing KPIs as records arrive.

No watermarks are used because corrections can arrive months late and must still be included.
Streaming state holds one row per month or facility-week, not per record.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.functions.dates import month_of
from shiftlake.sources.schemas import DATE, DOUBLE, STRING, LONG, schema_of
from shiftlake.sources.tables import read_parquet
from shiftlake.sources.versioned import VersionedTable
from shiftlake.streaming.arrivals import run_available_now, run_foreach_batch
from shiftlake.warehouse.fact import MEASURE_COLUMNS, build_fact
from shiftlake.warehouse.register import get_attribute_columns
from shiftlake.warehouse.staffing import (
    aggregate_facility_weeks,
    hours_per_resident,
    is_low_staffed,
)

MONTHLY_KPIS_SCHEMA = schema_of(
    year_month=STRING,
    row_count=LONG,
    total_nurse_hours=DOUBLE,
    avg_mds_census=DOUBLE,
    avg_ratio=DOUBLE,
    last_load_date=STRING,
)
LOW_STAFFING_WEEKS_SCHEMA = schema_of(
    ccn=STRING,
    week_start=DATE,
    row_count=LONG,
    hours_per_resident=DOUBLE,
    year_month=STRING,
)


def monthly_kpi_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, MONTHLY_KPIS_SCHEMA)


def low_staffing_week_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of low-staffed weeks, partitioned by the month of ``week_start``."""
    return VersionedTable(
        spark, root, LOW_STAFFING_WEEKS_SCHEMA, partition_by="year_month"
    )


def append_fact(staffing_df: DataFrame, register_df: DataFrame, path: str) -> DataFrame:
    """Append a standardized staffing stream to the month-partitioned fact table and read it back.

    The file sink logs the files of each committed batch, and Spark reads only those, so replaying
    a batch after a restart does not create duplicates.
    """
    fact_df = build_fact(
        staffing_df.select(*MEASURE_COLUMNS),
        register_df.select("ccn", *get_attribute_columns(register_df)),
    )
    writer = fact_df.writeStream.format("parquet").partitionBy("year_month")
    run_available_now(register_df.sparkSession, writer.option("path", path), path)
    return read_parquet(register_df.sparkSession, fact_df.schema, path)


def maintain_monthly_kpis(staffing_df: DataFrame, table: VersionedTable) -> None:
    """Aggregate the staffing stream and overwrite the table with one row of KPIs per month."""
    kpis_df = staffing_df.groupBy("year_month").agg(
        F.count("*").alias("row_count"),
        F.sum("total_nurse_hours").alias("total_nurse_hours"),
        F.avg("mds_census").alias("avg_mds_census"),
        F.avg("nurse_to_patient_ratio").alias("avg_ratio"),
        # Cast to date, since max over strings would force a sort aggregate over a hash aggregate.
        F.max(F.col("load_date").cast("date")).cast("string").alias("last_load_date"),
    )
    run_foreach_batch(
        kpis_df,
        lambda batch_df: table.update(lambda _: batch_df),
        table.root,
        "complete",
    )


def maintain_low_staffing_weeks(staffing_df: DataFrame, table: VersionedTable) -> None:
    """Upsert low-staffed facility-weeks and delete those that no longer qualify after late data."""
    weeks = aggregate_facility_weeks(staffing_df)
    run_foreach_batch(weeks, partial(_apply_changed_weeks, table), table.root, "update")


def _apply_changed_weeks(table: VersionedTable, weeks: DataFrame) -> None:
    changed_df = weeks.withColumn("year_month", month_of(F.col("week_start"))).persist()
    try:
        affected_months = changed_df.agg(F.collect_set("year_month")).first()[0]
        low_staffed_df = changed_df.filter(is_low_staffed()).withColumn(
            "hours_per_resident", hours_per_resident()
        )

        def merge_changed_weeks(existing_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.join(
                changed_df, ["ccn", "week_start"], "left_anti"
            )
            return low_staffed_df.select(LOW_STAFFING_WEEKS_SCHEMA.names).unionByName(
                unchanged_df
            )

        table.update(merge_changed_weeks, partitions=affected_months)
    finally:
        changed_df.unpersist()
