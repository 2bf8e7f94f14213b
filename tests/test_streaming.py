"""Tests that streams match batch results regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

import datetime as dt
import io
import os
import shutil
from contextlib import redirect_stdout
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import StreamingQuery

from shiftlake.named_queries import get_query_sql
from shiftlake.sources.inputs import input_path
from shiftlake.sources.schemas import (
    JOB_EVENTS,
    LISTING_POLLS,
    RAW_REGISTER,
    RAW_STAFFING,
)
from shiftlake.sources.versioned import VersionedTable
from shiftlake.streaming import alerts, queries
from shiftlake.streaming.arrivals import read_arrivals
from tests.records import record
from tests.support import (
    Stop,
    assert_same_rows,
    write_uncommitted_rows,
    make_input_df,
    collect_sorted_rows,
    run_sql,
    expect_stop,
    stopped_at,
    write_input,
)


def simulate_file_arrivals(source_dir: str, input_dir: Path, table):
    """Copy static tables up front, then one streamed file per step, each backdated further."""
    stream_dir_name = f"{table.name}.parquet"
    shutil.copytree(
        source_dir, input_dir, ignore=shutil.ignore_patterns(stream_dir_name)
    )
    (input_dir / stream_dir_name).mkdir()
    for step, file in enumerate(sorted(Path(source_dir, stream_dir_name).iterdir())):
        mtime = file.stat().st_mtime - step * 100 * 86_400
        os.utime(shutil.copy(file, input_dir / stream_dir_name), (mtime, mtime))
        yield step


@pytest.mark.parametrize(
    ("query", "table", "sink"),
    [
        (queries.stream_failure_alerts, JOB_EVENTS, (alerts, "append_new_alerts")),
        (queries.stream_monthly_kpis, RAW_STAFFING, (VersionedTable, "update")),
        (queries.stream_low_staffing_weeks, RAW_STAFFING, (VersionedTable, "update")),
        (queries.stream_provider_upsert, RAW_REGISTER, (VersionedTable, "update")),
        (queries.stream_control_state, LISTING_POLLS, (VersionedTable, "update")),
    ],
)
def test_batch_replay_after_sink_write_is_idempotent(
    spark, awkward_dir, tmp_path, query, table, sink
):
    input_dir = tmp_path / "inputs"
    target = str(tmp_path / "target")
    for step in simulate_file_arrivals(awkward_dir, input_dir, table):
        if step == 1:
            with stopped_at(*sink, after=True):
                query(spark, str(input_dir), target)
        else:
            result = query(spark, str(input_dir), target)
    assert_same_rows(result.toArrow(), run_sql(get_query_sql(query), awkward_dir))


def test_backlog_is_processed_in_bounded_batches(spark, awkward_dir, tmp_path):
    backlog_dir = Path(input_path(awkward_dir, JOB_EVENTS))
    events = read_arrivals(spark, str(backlog_dir), JOB_EVENTS, batch_bytes=1)
    alerts.raise_alerts(events, str(tmp_path))
    assert len(list(tmp_path.glob("batch=*"))) == len(list(backlog_dir.iterdir()))
    expected = run_sql(get_query_sql(queries.stream_failure_alerts), awkward_dir)
    assert_same_rows(alerts.read_alerts(spark, str(tmp_path)).toArrow(), expected)


def test_fact_stream_ignores_uncommitted_output_files(spark, awkward_dir, tmp_path):
    input_dir = tmp_path / "inputs"
    target = tmp_path / "fact"
    for step in simulate_file_arrivals(awkward_dir, input_dir, RAW_STAFFING):
        queries.stream_fact_append(spark, str(input_dir), str(target))
        data_file = next((target / "year_month=2024-04").glob("*.parquet"))
        shutil.copy(
            data_file, data_file.with_name(f"left-by-a-lost-task-{step}.parquet")
        )
    fact = queries.stream_fact_append(spark, str(input_dir), str(target))
    assert_same_rows(
        fact.toArrow(), run_sql(get_query_sql(queries.stream_fact_append), awkward_dir)
    )


def test_uncommitted_files_from_failed_batch_do_not_duplicate_alerts(spark, tmp_path):
    def fail_before_commit(writer: DataFrameWriter, path: str) -> None:
        write_uncommitted_rows(make_input_df(spark, JOB_EVENTS, [failure_event]), path)
        raise Stop("stopped by the test")

    event_time = dt.datetime(2024, 11, 5, 12, tzinfo=dt.UTC)
    failure_event = {"event_id": 1, "event_time": event_time, "run_state": "FAILED"}
    write_input(tmp_path, JOB_EVENTS, [failure_event])
    run_stream = partial(
        queries.stream_failure_alerts, spark, str(tmp_path), str(tmp_path / "alerts")
    )
    with mock.patch.object(
        DataFrameWriter, "parquet", fail_before_commit
    ), expect_stop():
        run_stream()
    assert collect_sorted_rows(run_stream(), "event_id") == [(1,)]


def test_late_data_retracts_low_staffing_week(spark, tmp_path):
    def process_batch(*records: dict) -> list[tuple]:
        write_input(tmp_path, RAW_STAFFING, records)
        weeks = queries.stream_low_staffing_weeks(
            spark, str(tmp_path), str(tmp_path / "weeks")
        )
        return collect_sorted_rows(weeks, "week_start", "hours_per_resident")

    assert process_batch(record(day="03/03/2024", hrs_rn=20.0)) == [
        (dt.date(2024, 2, 26), 2.0)
    ]
    assert process_batch(record(day="02/26/2024", hrs_rn=40.0)) == []


def test_fact_stream_supports_aqe_skew_join(spark, awkward_dir, configure, tmp_path):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        }
    )
    with mock.patch.object(StreamingQuery, "stop", autospec=True) as mock_stop:
        queries.stream_fact_append(spark, awkward_dir, str(tmp_path))
    with redirect_stdout(io.StringIO()) as plan:
        mock_stop.call_args.args[0].explain()
    assert "skew=true" in plan.getvalue()


def test_fact_stream_enables_concurrent_writers_in_any_session(spark, tmp_path):
    new_session = spark.newSession()
    original_await = StreamingQuery.awaitTermination
    writer_limits = []

    def await_and_capture_conf(query: StreamingQuery) -> None:
        original_await(query)
        writer_limits.append(
            new_session.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )

    write_input(tmp_path, RAW_STAFFING, [record()])
    write_input(tmp_path, RAW_REGISTER, [])
    with mock.patch.object(StreamingQuery, "awaitTermination", await_and_capture_conf):
        queries.stream_fact_append(new_session, str(tmp_path), str(tmp_path / "fact"))
    assert writer_limits == ["16"]
