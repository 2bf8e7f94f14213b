"""Ingestion planning, parsing and monitoring queries over a directory of input tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.ingestion.csv_files import detect_header_drift, read_feed, validate_files
from shiftlake.ingestion.discovery import register_raw_tables
from shiftlake.ingestion.listing import (
    resolve_listing_with_counts,
    current_files,
    fetch_current_files,
    diagnose_missing_files,
    land_current_files,
)
from shiftlake.ingestion.manifest import (
    UPLOADED,
    build_manifest,
    flag_folders,
    has_status,
    plan_run,
    write_run_results,
)
from shiftlake.ingestion.monitoring import (
    compute_file_freshness,
    find_outages,
    replay_uploads,
    compute_run_durations,
)
from shiftlake.ingestion.state import IngestionState, diff_timestamps
from shiftlake.session import write_concurrently
from shiftlake.sources.csv_loads import count_csv_loads, write_csv_loads
from shiftlake.sources.file_store import FileStore
from shiftlake.sources.inputs import read_input
from shiftlake.sources.raw_zone import LandedFiles
from shiftlake.sources.schemas import (
    EXPECTED_FILES,
    FEEDS,
    INGEST_CONTROL,
    JOB_EVENTS,
    LISTING_POLLS,
    RAW_QUALITY,
    RAW_REGISTER,
    RAW_STAFFING,
    SOURCE_LISTING,
    Feed,
)
from shiftlake.sources.scratch import materialize, scratch_folder
from shiftlake.warehouse.register import ATTRIBUTES, standardize_register
from shiftlake.warehouse.staffing import REQUIRED_COLUMNS

# Snapshot date of the listing in the input tables.
LISTING_DATE = "2024-11-05"


def _land_deliveries(
    spark: SparkSession, data_dir: str, date: str, *feeds: Feed
) -> LandedFiles:
    root = scratch_folder(spark, "raw-zone")
    land_current_files(FileStore.from_tables(spark, data_dir), root, date, feeds)
    return LandedFiles(spark, root)


def _read_deliveries(
    spark: SparkSession, data_dir: str, feed: Feed, date: str
) -> DataFrame:
    return read_feed(_land_deliveries(spark, data_dir, date, feed).read(feed), feed)


def ingest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the listing to one current file per folder and name."""
    return resolve_listing_with_counts(read_input(spark, data_dir, SOURCE_LISTING))


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dry-run manifest marking each expected file as uploaded, skipped or missing."""
    store = FileStore.from_tables(spark, data_dir)
    saved_state = read_input(spark, data_dir, INGEST_CONTROL)
    manifest = build_manifest(store.expected, store.listing, saved_state).select(
        "file_name", "folder_id", "file_id", "modified_time", "previous_time", "status"
    )
    return flag_folders(manifest, has_status(UPLOADED), "refresh_due")


def missing_file_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each missing file as trashed, misnamed, in another folder or not delivered."""
    store = FileStore.from_tables(spark, data_dir)
    return diagnose_missing_files(store.expected, store.listing)


def ingest_control_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the listed timestamps into the JSON state and return the outcome for each file."""
    state = IngestionState(spark, scratch_folder(spark, "state"))
    state.upsert(read_input(spark, data_dir, INGEST_CONTROL))
    before = state.read()
    store = FileStore.from_tables(spark, data_dir)
    listed = current_files(store.expected, store.listing).filter(
        F.col("file_id").isNotNull()
    )
    state.upsert(materialize(listed.select("file_name", "modified_time"), "listed"))
    return diff_timestamps(before, state.read())


def ingest_run_summary(
    spark: SparkSession, data_dir: str, load_date: str = LISTING_DATE
) -> DataFrame:
    """Write and return a JSON summary per folder: files by status and whether a refresh is due."""
    saved_state = read_input(spark, data_dir, INGEST_CONTROL)
    plan = plan_run(FileStore.from_tables(spark, data_dir), saved_state, load_date)
    return write_run_results(plan, scratch_folder(spark, "results")).drop("error")


def source_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each expected file's header and records, and quarantine what cannot be loaded."""
    store = FileStore.from_tables(spark, data_dir)
    quarantine_dir = scratch_folder(spark, "quarantine")
    return validate_files(store.expected, fetch_current_files(store), quarantine_dir)


def source_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted files whose headers have missing, unknown or duplicate columns."""
    return detect_header_drift(
        fetch_current_files(FileStore.from_tables(spark, data_dir))
    )


def read_staffing_csv(
    spark: SparkSession, data_dir: str, load_date: str = LISTING_DATE
) -> DataFrame:
    """Land the delivered staffing files and read them as one typed table."""
    records = _read_deliveries(spark, data_dir, RAW_STAFFING, load_date)
    return records.select("file_name", "load_date", *REQUIRED_COLUMNS)


def read_provider_csv(
    spark: SparkSession, data_dir: str, load_date: str = LISTING_DATE
) -> DataFrame:
    """Land the delivered register files and read them with standardized column names."""
    register = standardize_register(
        _read_deliveries(spark, data_dir, RAW_REGISTER, load_date)
    )
    name, state, beds = ATTRIBUTES
    return register.select(
        "file_name", "load_date", "ccn", name, "provider_address", state, beds
    )


def read_quality_csv(
    spark: SparkSession, data_dir: str, load_date: str = LISTING_DATE
) -> DataFrame:
    """Land the delivered quality files and read them as one typed table."""
    return _read_deliveries(spark, data_dir, RAW_QUALITY, load_date)


def raw_schema_discovery(
    spark: SparkSession,
    data_dir: str,
    load_date: str = LISTING_DATE,
    database: str = "raw_zone",
) -> DataFrame:
    """Land all delivered files, infer their schemas, and register a table per feed."""
    landed_files = _land_deliveries(spark, data_dir, load_date, *FEEDS)
    return register_raw_tables(
        landed_files, scratch_folder(spark, "raw-tables"), database
    )


def raw_zone_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw history as CSV partitioned by load date and read back per-partition counts."""
    root = scratch_folder(spark, "raw-zone")
    writes = [
        partial(write_csv_loads, read_input(spark, data_dir, feed), root, feed)
        for feed in FEEDS
    ]
    write_concurrently(spark, writes)
    return count_csv_loads(spark, root)


def ingest_replay_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct uploads from the poll history, flagging those overwritten later the same day."""
    tables = (EXPECTED_FILES, LISTING_POLLS, INGEST_CONTROL)
    return replay_uploads(*(read_input(spark, data_dir, table) for table in tables))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and for how long each expected file was missing in the poll history."""
    return compute_file_freshness(
        read_input(spark, data_dir, EXPECTED_FILES),
        read_input(spark, data_dir, LISTING_POLLS),
    )


def refresh_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each job's consecutive refresh failures into outages, with their recovery times."""
    return find_outages(read_input(spark, data_dir, JOB_EVENTS))


def refresh_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each refresh's start, end, outcome and duration to find slow or unfinished runs."""
    return compute_run_durations(read_input(spark, data_dir, JOB_EVENTS))
