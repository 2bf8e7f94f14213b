"""Record job run state changes as events for failure alerting."""

from __future__ import annotations

import datetime as dt
import json
import logging
import secrets
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.ingestion.monitoring import build_timeout_events
from shiftlake.sources.schemas import JOB_EVENTS
from shiftlake.sources.storage import Storage, join_path, unique_name

log = logging.getLogger(__name__)


def describe(error: Exception) -> str:
    """Return the exception type and message, without JVM stack frames."""
    lines = f"{type(error).__name__}: {error}".splitlines()
    return "\n".join(dict.fromkeys(line for line in lines if not line.startswith("\t")))


@contextmanager
def recorded_run(spark: SparkSession, folder: str, job_name: str) -> Iterator[str]:
    """Write a JSON event when the block starts and when it succeeds or fails; yield the run ID.

    Exceptions are re-raised. Events are written without a Spark job, so they are still recorded
    when Spark cannot run jobs.
    """
    storage = Storage(spark)
    run_id = unique_name("run")

    def write_event(run_state: str, message: str | None = None) -> None:
        event = {
            "event_id": secrets.randbits(63),
            "event_time": dt.datetime.now(dt.UTC).isoformat(),
            "job_name": job_name,
            "job_run_id": run_id,
            "run_state": run_state,
            "message": message,
        }
        storage.create_text(
            join_path(folder, f"{run_id}-{run_state}.json"), json.dumps(event)
        )

    write_event("RUNNING")
    try:
        yield run_id
    except Exception as error:
        log.error("%s %s failed: %s", job_name, run_id, describe(error))
        write_event("FAILED", describe(error))
        raise
    write_event("SUCCEEDED")


def record_failures(failures: DataFrame, folder: str, run_id: str) -> None:
    """Append an event for each partial failure, given as a ``job_name`` and ``message`` row.

    Event IDs are derived from the run ID and job name, so duplicate writes trigger only one alert.
    """
    events = failures.withColumns(
        {
            "event_id": F.shiftrightunsigned(F.xxhash64(F.lit(run_id), "job_name"), 1),
            "event_time": F.current_timestamp(),
            "job_run_id": F.lit(run_id),
            "run_state": F.lit("FAILED"),
        }
    )
    events.select(JOB_EVENTS.schema.names).write.mode("append").json(folder)


def record_timeouts(spark: SparkSession, folder: str, timeout: dt.timedelta) -> None:
    """Append a timeout event for each overdue run, since hung or killed runs cannot report."""
    timeout_events = build_timeout_events(
        spark.read.schema(JOB_EVENTS.schema).json(folder), timeout
    )
    if not timeout_events.isEmpty():
        timeout_events.write.mode("append").json(folder)
