"""Batch jobs that read a folder of input tables and write to a new scratch location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.ingestion.listing import land_current_files
from shiftlake.ingestion.queries import LISTING_DATE
from shiftlake.plans import incremental
from shiftlake.plans.column_fill import profile_column_completeness
from shiftlake.plans.ingest import summarize_file_outcomes, ingest
from shiftlake.plans.lake import Lake
from shiftlake.plans.refresh import refresh_staffing, run_refresh, summarize
from shiftlake.plans.releases import VersionedZone, refresh_folder
from shiftlake.plans.scheduled import ScheduledRun, run_scheduled
from shiftlake.reporting.dashboard import build_all_panels
from shiftlake.reporting.views import describe_views, publish_views
from shiftlake.sources.catalog import qualify_name
from shiftlake.sources.file_store import FileStore
from shiftlake.sources.inputs import RawTables, read_input
from shiftlake.sources.schemas import (
    INGEST_CONTROL,
    RAW_QUALITY,
    RAW_REGISTER,
    RAW_STAFFING,
)
from shiftlake.sources.scratch import scratch_folder
from shiftlake.warehouse.processed import FACT, ProcessedZone
from shiftlake.warehouse.staffing import read_staffing


def _lake_with_saved_state(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake(spark, scratch_folder(spark, "lake"))
    lake.state.upsert(read_input(spark, data_dir, INGEST_CONTROL))
    return lake


def _run_scheduled_with_history(
    spark: SparkSession, data_dir: str, load_date: str, database: str
) -> tuple[ScheduledRun, Lake, RawTables]:
    lake = _lake_with_saved_state(spark, data_dir)
    store = FileStore.from_tables(spark, data_dir)
    history = RawTables.read(spark, data_dir)
    run = run_scheduled(store, lake, database, history, load_date)
    if run.ingestion.error:
        raise RuntimeError(f"ingestion failed: {run.ingestion.error}")
    return run, lake, history


def ingest_changed_files(
    spark: SparkSession, data_dir: str, load_date: str = LISTING_DATE
) -> DataFrame:
    """Land new and changed files, update the ingestion state, and return each file's outcome."""
    lake = _lake_with_saved_state(spark, data_dir)
    return summarize_file_outcomes(
        ingest(FileStore.from_tables(spark, data_dir), lake, load_date), lake
    )


def etl_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact, dimension and quality tables from all loads and return their row counts."""
    return summarize(run_refresh(spark, data_dir, scratch_folder(spark, "processed")))


def etl_from_deliveries(
    spark: SparkSession,
    data_dir: str,
    load_date: str = LISTING_DATE,
    database: str = "raw_zone",
) -> DataFrame:
    """Land all source files, infer schemas, and refresh from the catalog, keeping all columns."""
    lake = Lake(spark, scratch_folder(spark, "lake"))
    land_current_files(FileStore.from_tables(spark, data_dir), lake.root, load_date)
    lake.discover(database)
    return summarize(
        refresh_folder(RawTables.from_catalog(spark, database), lake.processed_folder)
    )


def processed_atomic_publish(
    spark: SparkSession, data_dir: str, database: str = "released"
) -> DataFrame:
    """Publish the three tables atomically as one release and return its row counts."""
    versioned_zone = VersionedZone(spark, scratch_folder(spark, "releases"), database)
    release = versioned_zone.publish(RawTables.read(spark, data_dir))
    return summarize(release.zone).select(
        F.lit(release.number).alias("release_no"), "*"
    )


def publish_reporting_views(
    spark: SparkSession, data_dir: str, database: str = "default"
) -> DataFrame:
    """Refresh, publish the tables and views to the catalog, and query each view by name."""
    publish_views(
        run_refresh(spark, data_dir, scratch_folder(spark, "processed")), database
    )
    return describe_views(spark, database)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact and dimension tables and build all four panels from that snapshot."""
    zone = ProcessedZone(spark, scratch_folder(spark, "processed"))
    refresh_staffing(
        read_input(spark, data_dir, RAW_STAFFING),
        read_input(spark, data_dir, RAW_REGISTER),
        zone,
    )
    return build_all_panels(zone)


def scheduled_run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    load_date: str = LISTING_DATE,
    database: str = "staffing",
) -> DataFrame:
    """Ingest, refresh from historical and new loads, publish, and return the monthly KPIs."""
    _run_scheduled_with_history(spark, data_dir, load_date, database)
    by_month = spark.table(qualify_name(database, FACT)).groupBy("year_month")
    return by_month.agg(
        F.count("*").alias("fact_rows"),
        F.avg("nurse_to_patient_ratio").alias("avg_nurse_to_patient_ratio"),
        F.avg("bed_utilization_rate").alias("avg_bed_utilization_rate"),
        F.sum("total_nurse_hours").alias("total_nurse_hours"),
        F.avg("mds_census").alias("avg_mds_census"),
    )


def processed_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    load_date: str = LISTING_DATE,
    database: str = "staffing",
) -> DataFrame:
    """Run the scheduled pipeline to pick up new columns, then profile column completeness."""
    run, lake, history = _run_scheduled_with_history(
        spark, data_dir, load_date, database
    )
    headers = run.intakes[0].headers if run.intakes else {}
    return profile_column_completeness(
        lake.processed, lake.raw_tables(history), headers
    )


def staffing_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staffing loads into a stored facility-day table and return it."""
    table = incremental.facility_day_table(
        spark, scratch_folder(spark, "facility-days")
    )
    incremental.merge_staffing_loads(read_staffing(spark, data_dir), table)
    return table.read()


def quality_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the quality loads one at a time into a stored table of current scores."""
    table = incremental.score_table(spark, scratch_folder(spark, "current-scores"))
    raw_quality = read_input(spark, data_dir, RAW_QUALITY)
    incremental.merge_quality_loads(raw_quality, table, loads_per_commit=1)
    return table.read()
