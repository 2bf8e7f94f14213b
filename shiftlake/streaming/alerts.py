"""Raise one alert for each failed or timed-out refresh."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.ingestion.monitoring import FAILURE_STATES
from shiftlake.sources.schemas import JOB_EVENTS
from shiftlake.sources.storage import Storage, join_path, unique_name
from shiftlake.sources.tables import read_parquet
from shiftlake.streaming.arrivals import run_foreach_batch


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(
        spark, JOB_EVENTS.schema, *([path] if Storage(spark).exists(path) else [])
    )


def raise_alerts(events_df: DataFrame, path: str) -> None:
    """Append each failure in a stream of job events to the alert table, exactly once.

    Events are deduplicated against the table. Unlike streaming deduplication, this needs no
    watermark to bound state, so it handles arbitrarily late events and duplicates.
    """
    failures = events_df.filter(F.col("run_state").isin(*FAILURE_STATES))
    run_foreach_batch(failures, partial(append_new_alerts, path=path), path)


def append_new_alerts(failures: DataFrame, path: str) -> None:
    deduped_df = failures.distinct().persist()
    try:
        event_micros = F.unix_micros("event_time")
        min_micros, max_micros = deduped_df.agg(
            F.min(event_micros), F.max(event_micros)
        ).first()
        if min_micros is None:
            return
        # Duplicates share an event time, so only scan alerts within this batch's time range.
        in_time_range = F.col("event_time").between(
            *(F.timestamp_micros(F.lit(t)) for t in (min_micros, max_micros))
        )
        existing_df = read_alerts(failures.sparkSession, path).filter(in_time_range)
        # Use a unique directory so Hadoop does not also commit files from an interrupted attempt.
        batch_dir = join_path(path, f"batch={unique_name('b')}")
        deduped_df.join(existing_df, "event_id", "left_anti").write.parquet(batch_dir)
    finally:
        deduped_df.unpersist()
