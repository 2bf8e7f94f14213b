"""Scheduled end-to-end pipeline, from the source folders to the published views."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from shiftlake.plans.ingest import IngestionResult, ingest_and_report
from shiftlake.plans.job_events import recorded_run
from shiftlake.plans.lake import LoadResult, Lake
from shiftlake.plans.releases import publish_folder, refresh_folder
from shiftlake.sources.file_store import FileStore
from shiftlake.sources.inputs import RawTables
from shiftlake.sources.schemas import RAW_REGISTER


@dataclass(frozen=True)
class ScheduledRun:
    """Result of a scheduled run.

    ``refresh_run_id`` identifies the refresh in the job events, or is None if no refresh ran.
    """

    ingestion: IngestionResult
    refresh_run_id: str | None = None
    intakes: tuple[LoadResult, ...] = ()


def run_scheduled(
    store: FileStore | Callable[[], FileStore],
    lake: Lake,
    database: str,
    history: RawTables | None = None,
    load_date: str | dt.date | None = None,
    *,
    atomic: bool = False,
    latest_only: bool = False,
    append: bool = False,
) -> ScheduledRun:
    """Ingest, write each folder's result, refresh if needed, and publish the views.

    ``history`` holds loads that predate the lake, which are included in the refresh. With
    ``append``, new loads are appended to the fact table when that is equivalent to a full rebuild;
    this assumes the history and options are unchanged since the previous run. If the whole
    ingestion fails, the run returns early with that result.
    """
    ingestion = ingest_and_report(store, lake, load_date)
    if ingestion.error:
        return ScheduledRun(ingestion)
    refresh_result = refresh_if_due(
        lake, history, atomic=atomic, latest_only=latest_only, append=append
    )
    publish_folder(lake.spark, lake.processed_folder, database)
    return ScheduledRun(ingestion, *refresh_result)


def refresh_if_due(
    lake: Lake,
    history: RawTables | None = None,
    *,
    atomic: bool = False,
    latest_only: bool = False,
    append: bool = False,
) -> tuple[str | None, tuple[LoadResult, ...]]:
    """Refresh if files have landed since the last refresh, or if a processed table is missing.

    Returns the refresh run ID and the load results. A failure is recorded as a job event and
    re-raised. The request stays pending, so the next run retries the refresh without landing
    the files again.
    """
    state = lake.state
    request = state.pending_refresh()
    if request is None and lake.processed.is_complete():
        return None, ()
    load_dates = request.load_dates if request else ()
    # A register file may have overwritten one from the same day, even if it has no valid records.
    append = append and not any(
        lake.has_landed(RAW_REGISTER, date) for date in load_dates
    )
    with recorded_run(lake.spark, lake.events_folder, "refresh") as run_id:
        load_results = tuple(map(lake.take_in, load_dates))
        refresh_folder(
            lake.raw_tables(history),
            lake.processed_folder,
            atomic=atomic,
            latest_only=latest_only,
            new_loads=load_dates if append else (),
        )
        if request:
            state.mark_refreshed(request)
    return run_id, load_results
