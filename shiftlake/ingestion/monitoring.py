"""Analyze the history of scheduled runs: uploads, missing files and refresh failures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shiftlake.functions.arithmetic import or_zero
from shiftlake.functions.dates import utc_date_of
from shiftlake.operators.joins import join_lookup
from shiftlake.operators.running import with_preceding_sum
from shiftlake.sources.raw_zone import landed_key
from shiftlake.sources.scratch import materialize_with_metrics

RUNNING = "RUNNING"
SUCCEEDED = "SUCCEEDED"
STOPPED = "STOPPED"
TIMEOUT = "TIMEOUT"
# Refresh run states that count as failures and require an alert.
FAILURE_STATES = ("FAILED", TIMEOUT)


def _run_order_window() -> WindowSpec:
    """Return a window partitioned by file name and ordered by poll time.

    Safe once there is one row per file name and run, because the schedule bounds partition size.
    """
    return Window.partitionBy("file_name").orderBy("polled_at")


def replay_uploads(
    expected: DataFrame, polls: DataFrame, saved_state: DataFrame
) -> DataFrame:
    """Reconstruct uploads from the poll history, flagging those overwritten later the same day.

    After a run lists a file, its saved timestamp always equals the listed one. A run therefore
    uploads exactly when the timestamp differs from the previous listing, so no replay loop is
    needed.
    """
    listed = (
        polls.groupBy("file_name", "polled_at")
        .agg(F.max_by(F.struct("file_id", "modified_time"), "list_pos").alias("last"))
        .select("file_name", "polled_at", "last.*")
        .join(expected.select("file_name", "raw_prefix"), "file_name")
        .join(
            saved_state.withColumnRenamed("modified_time", "saved_time"),
            "file_name",
            "left",
        )
    )
    previous_time = F.coalesce(
        F.lag("modified_time").over(_run_order_window()), "saved_time"
    )
    next_key = F.lead("landed_key").over(_run_order_window())
    return (
        listed.withColumn(
            "is_upload", ~F.col("modified_time").eqNullSafe(previous_time)
        )
        .filter("is_upload")
        .withColumn(
            "landed_key", landed_key(utc_date_of(F.col("polled_at")).cast("string"))
        )
        .select(
            "file_name",
            "polled_at",
            "file_id",
            "modified_time",
            "landed_key",
            next_key.eqNullSafe(F.col("landed_key")).alias("overwritten"),
        )
    )


def compute_file_freshness(expected: DataFrame, polls: DataFrame) -> DataFrame:
    """Count the total and maximum consecutive runs in which each expected file was missing."""
    # A single-partition window is safe because the schedule bounds the number of runs.
    run_no = (
        F.row_number()
        .over(Window.partitionBy(F.lit(0)).orderBy("polled_at"))
        .cast("long")
    )
    runs = polls.groupBy("polled_at").agg(
        F.count("*").alias("row_count"), run_no.alias("run_no")
    )
    runs, metrics = materialize_with_metrics(runs, "runs", total=F.count("*"))
    listed = polls.select("file_name", "polled_at")
    presence_stats = (
        join_lookup(listed, runs.drop("row_count"), ["polled_at"], counts=runs)
        .distinct()
        .withColumn(
            "gap", F.col("run_no") - F.lag("run_no", 1, 0).over(_run_order_window()) - 1
        )
        .groupBy("file_name")
        .agg(
            F.count("*").alias("runs_listed"),
            F.max("gap").alias("longest_gap"),
            F.max("run_no").alias("last_run_no"),
            F.max("polled_at").alias("last_listed_at"),
        )
    )
    timestamp_counts = polls.groupBy("file_name").agg(
        F.count_distinct("modified_time").alias("stamps_seen")
    )
    total_runs = F.lit(metrics["total"])
    return (
        expected.join(presence_stats, "file_name", "left")
        .join(timestamp_counts, "file_name", "left")
        .select(
            "file_name",
            or_zero("runs_listed").alias("runs_listed"),
            (total_runs - or_zero("runs_listed")).alias("runs_missing"),
            F.greatest("longest_gap", total_runs - or_zero("last_run_no")).alias(
                "longest_missing"
            ),
            "last_listed_at",
            or_zero("stamps_seen").alias("stamps_seen"),
        )
    )


def find_outages(events: DataFrame) -> DataFrame:
    """Group each job's consecutive failures into outages, with their recovery times.

    Events with the same number of preceding successes form an episode: a series of failures
    followed by at most one success. The events may be arbitrarily skewed by job.
    """
    failed = F.col("run_state").isin(*FAILURE_STATES)
    succeeded = F.col("run_state") == SUCCEEDED
    outcomes = events.filter(failed | succeeded).select(
        "job_name", "event_time", "event_id", "run_state"
    )
    order_by = ["event_time", "event_id"]
    success_flag = succeeded.cast("int")
    episodes = with_preceding_sum(
        outcomes.distinct(), ["job_name"], order_by, success_flag, "episode"
    )
    outages = (
        episodes.groupBy("job_name", "episode")
        .agg(
            F.min("event_time").alias("began_at"),
            F.count_if(failed).alias("failures"),
            F.count_if(F.col("run_state") == TIMEOUT).alias("timeouts"),
            F.max(F.when(succeeded, F.col("event_time"))).alias("recovered_at"),
        )
        .filter(F.col("failures") > 0)
    )
    return with_preceding_sum(
        outages, ["job_name"], ["episode"], F.lit(1), "earlier"
    ).select(
        "job_name",
        (F.col("earlier") + 1).cast("int").alias("outage_no"),
        "began_at",
        "failures",
        "timeouts",
        "recovered_at",
    )


def compute_run_durations(events: DataFrame) -> DataFrame:
    """Compute each run's start, end, outcome and duration, tolerating duplicate or missing events.

    A run with no end event is ``UNFINISHED``. A run with no start event has a null duration.
    """
    is_terminal = F.col("run_state").isin(SUCCEEDED, STOPPED, *FAILURE_STATES)
    end_event = F.when(is_terminal, F.struct("event_time", "event_id", "run_state"))
    runs = events.groupBy("job_name", "job_run_id").agg(
        F.min(F.when(F.col("run_state") == RUNNING, F.col("event_time"))).alias(
            "started_at"
        ),
        F.max(end_event).alias("end"),
    )
    elapsed_micros = F.unix_micros("end.event_time") - F.unix_micros("started_at")
    return runs.select(
        "job_name",
        "job_run_id",
        "started_at",
        F.col("end.event_time").alias("ended_at"),
        F.coalesce("end.run_state", F.lit("UNFINISHED")).alias("outcome"),
        (elapsed_micros / 1e6).alias("seconds"),
    )


def build_timeout_events(events: DataFrame, timeout: dt.timedelta) -> DataFrame:
    """Build a timeout event for each unfinished run that started more than ``timeout`` ago.

    The event is deterministic for a given run and timeout, so detecting it again produces an
    exact duplicate.
    """
    deadline = F.timestamp_micros(
        F.unix_micros("started_at") + timeout // dt.timedelta.resolution
    )
    overdue = F.col("ended_at").isNull() & (deadline < F.current_timestamp())
    return (
        compute_run_durations(events)
        .filter(overdue)
        .select(
            F.xxhash64("job_name", "job_run_id", deadline).alias("event_id"),
            deadline.alias("event_time"),
            "job_name",
            "job_run_id",
            F.lit(TIMEOUT).alias("run_state"),
            F.lit(f"not ended after {timeout}").alias("message"),
        )
    )
