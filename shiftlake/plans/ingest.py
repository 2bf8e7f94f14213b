"""Ingestion job: land new and changed files, then save their modification timestamps."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.arithmetic import or_zero
from shiftlake.ingestion.listing import fetch_contents
from shiftlake.ingestion.manifest import (
    FAILED,
    STATUSES,
    UPLOADED,
    propagate_folder_failures,
    has_status,
    plan_run,
    summarize_run,
    write_run_results,
)
from shiftlake.plans.job_events import describe, record_failures, recorded_run
from shiftlake.plans.lake import Lake
from shiftlake.sources.file_store import FileStore
from shiftlake.sources.raw_zone import (
    LANDING_RESULT_SCHEMA,
    LandedFiles,
    checked_load_date,
    try_land_files,
)
from shiftlake.sources.schemas import EXPECTED_FILES
from shiftlake.sources.scratch import materialize, materialize_with_metrics
from shiftlake.sources.storage import join_path, unique_name
from shiftlake.sources.tables import empty_table

log = logging.getLogger(__name__)

JOB_NAME = "ingest"


@dataclass(frozen=True)
class IngestionResult:
    """Result of a run: one ``plan`` row per expected file, one ``receipts`` row per attempted copy.

    ``error`` is set if the whole run failed. ``results_path`` is set once the results are written.
    """

    load_date: str
    plan: DataFrame
    receipts: DataFrame
    files_by_status: dict[str, int]
    error: str | None = None
    results_path: str | None = None

    @property
    def refresh_requested(self) -> bool:
        return self.files_by_status[UPLOADED] > 0


def ingest(
    store: FileStore, lake: Lake, load_date: str | dt.date | None = None
) -> IngestionResult:
    """Land the store's new and changed files under the load date (default: today in UTC).

    Target locations are recorded first and modification timestamps are saved last, so an
    interrupted run can be retried on any day: it detects the same changes and writes the same keys.
    The same applies to a folder with a failed copy, which does not block the other folders. A run
    with no changes writes nothing to the lake.
    """
    load_date = checked_load_date(load_date)
    state = lake.state
    plan, counts, metrics = _materialize_plan(
        plan_run(store, state.read(), load_date, state.begun_landings())
    )
    if not counts[UPLOADED]:
        return IngestionResult(
            load_date, plan, empty_table(lake.spark, LANDING_RESULT_SCHEMA), counts
        )

    state.begin_landings(plan.filter(F.col("load_date").isNotNull()))
    fetched = fetch_contents(
        store, plan.filter(has_status(UPLOADED)).select("file_id", "landed_key")
    )
    landing_results, error = try_land_files(fetched, lake.root, store.root)
    if error:
        plan, counts, metrics = _materialize_plan(
            _with_landing_errors(plan, landing_results)
        )
    # Save state only for files with a landing result; a file deleted mid-run is retried next run.
    landed = plan.filter(has_status(UPLOADED)).join(
        landing_results, "landed_key", "left_semi"
    )
    state.upsert(landed, landed_on=metrics["load_dates"])
    if not metrics["unfinished"]:
        state.finish_landings()
    return IngestionResult(load_date, plan, landing_results, counts)


def ingest_and_report(
    store: FileStore | Callable[[], FileStore],
    lake: Lake,
    load_date: str | dt.date | None = None,
) -> IngestionResult:
    """Run ``ingest`` and write a JSON result per folder, reporting failures instead of raising.

    Run-level failures (such as unreadable state) and folder-level failures are also recorded as job
    events that trigger alerts. Pass a factory function if opening the store can itself fail.
    """
    load_date = checked_load_date(load_date)
    opened_store = None
    try:
        with recorded_run(lake.spark, lake.events_folder, JOB_NAME) as run_id:
            opened_store = store() if callable(store) else store
            run = ingest(opened_store, lake, load_date)
    except Exception as error:
        run = _build_failed_result(opened_store, lake, load_date, describe(error))
    log.info("load %s: %s", load_date, run.files_by_status)

    path = join_path(lake.results_folder, unique_name(load_date))
    results = write_run_results(run.plan, path)
    if run.files_by_status[FAILED] and not run.error:
        job_name = F.concat(F.lit(f"{JOB_NAME}/"), "folder_id").alias("job_name")
        failures = results.filter(has_status(FAILED)).select(
            job_name, F.col("error").alias("message")
        )
        record_failures(failures, lake.events_folder, run_id)
    return replace(run, results_path=path)


def _materialize_plan(plan: DataFrame) -> tuple[DataFrame, dict[str, int], dict]:
    """Return the materialized plan, file counts by status, and observed metrics.

    The metrics include the load dates of uploaded files and the number of unfinished landings.
    """
    plan, metrics = materialize_with_metrics(
        plan,
        "plan",
        **{status: F.count_if(has_status(status)) for status in STATUSES},
        load_dates=F.collect_set(F.when(has_status(UPLOADED), F.col("load_date"))),
        unfinished=F.count_if(F.col("load_date").isNotNull() & ~has_status(UPLOADED)),
    )
    return plan, {status: metrics[status] for status in STATUSES}, metrics


def _with_landing_errors(plan: DataFrame, landing_results: DataFrame) -> DataFrame:
    file_name = F.substring_index("landed_key", "/", -1).alias("file_name")
    errors = landing_results.filter(F.col("landing_error").isNotNull()).select(
        file_name, "landing_error"
    )
    message = F.concat(F.lit("cannot land "), "file_name", F.lit(": "), "landing_error")
    joined = plan.join(errors, "file_name", "left")
    joined = joined.withColumn("error", F.coalesce(message, "error"))
    landed_key = F.when(has_status(UPLOADED), F.col("landed_key"))
    return propagate_folder_failures(joined.drop("landing_error")).withColumn(
        "landed_key", landed_key
    )


def _build_failed_result(
    store: FileStore | None, lake: Lake, load_date: str, error: str
) -> IngestionResult:
    """Mark all expected files as failed, using one placeholder row if they cannot be listed."""
    expected = lake.spark.range(1).select().to(EXPECTED_FILES.schema)
    if store is not None:
        with suppress(Exception):
            expected = materialize(store.expected, "expected")
    failure = {"status": FAILED, "error": error, "load_date": None, "landed_key": None}
    columns = {name: F.lit(value).cast("string") for name, value in failure.items()}
    plan, counts, _ = _materialize_plan(expected.withColumns(columns))
    return IngestionResult(
        load_date, plan, empty_table(lake.spark, LANDING_RESULT_SCHEMA), counts, error
    )


def summarize_file_outcomes(run: IngestionResult, lake: Lake) -> DataFrame:
    """Return each expected file's status, landed key, size and saved modification timestamp."""
    saved_state = lake.state.read().withColumnRenamed("modified_time", "saved_time")
    sizes = run.receipts.select(
        F.substring_index("landed_key", "/", -1).alias("file_name"), "landed_bytes"
    )
    return (
        run.plan.join(sizes, "file_name", "left")
        .withColumn("landed_bytes", F.when(has_status(UPLOADED), F.col("landed_bytes")))
        .join(saved_state, "file_name", "left")
        .select(
            "file_name",
            "folder_id",
            "status",
            "landed_key",
            "landed_bytes",
            "saved_time",
        )
    )


def summarize_folder_outcomes(run: IngestionResult, lake: Lake) -> DataFrame:
    """Return each folder's result, upload count and raw zone file count across all load dates."""
    raw_file_counts = (
        LandedFiles(lake.spark, lake.root).listing().groupBy("file_name").count()
    )
    counts = (
        run.plan.join(raw_file_counts, "file_name", "left")
        .filter(~has_status(FAILED))
        .groupBy("folder_id")
        .agg(
            F.count_if(has_status(UPLOADED)).alias("uploaded"),
            or_zero(F.sum("count")).alias("raw_files"),
        )
    )
    results = summarize_run(run.plan).join(counts, "folder_id", "left")
    return results.select(
        "folder_id",
        "status",
        "status_code",
        "error",
        "uploaded",
        "raw_files",
        "refresh_triggered",
    )
