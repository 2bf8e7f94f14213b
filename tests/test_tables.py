"""Tests for table storage, the commit log, catalog registration and scratch storage."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shiftlake.session import WRITE_SETTINGS, write_concurrently
from shiftlake.sources.catalog import register_table
from shiftlake.sources.commits import CommitLog
from shiftlake.sources.csv_loads import read_csv_loads, write_csv_loads
from shiftlake.sources.inputs import read_input
from shiftlake.sources.schemas import (
    RAW_REGISTER,
    RAW_STAFFING,
    STRING,
    LONG,
    conform_to_schema,
    schema_of,
)
from shiftlake.sources.scratch import materialize, scratch_scope
from shiftlake.sources.tables import read_table, overwrite_partitions, write_table
from shiftlake.sources.versioned import VersionedTable
from tests.support import read_files, make_df, make_input_df, collect_sorted_rows

MONTHLY_SCHEMA = schema_of(month=STRING, value=LONG)


def test_write_table_drops_stale_partitions_even_in_dynamic_mode(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    write_table(
        make_df(spark, "month value", [("2024-01", 1)]), str(tmp_path), ["month"]
    )
    rows = [(None, 3), ("2024-02", 2)]
    stored_df = write_table(
        make_df(spark, "month value", rows), str(tmp_path), ["month"]
    )
    assert stored_df.schema == MONTHLY_SCHEMA
    assert collect_sorted_rows(stored_df) == rows


def test_overwrite_partitions_replaces_or_clears_targets_and_keeps_data_on_failure(
    spark, tmp_path
):
    old_rows = [("2024-01", 1), ("2024-02", 2), ("2024-03", 3)]
    path = str(tmp_path)
    new_df = make_df(spark, "month value", [("2024-01", 10), ("2024-03", 30)])
    write_table(make_df(spark, "month value", old_rows), path, ["month"])
    failing_df = spark.range(1).select(
        F.lit("2024-01").alias("month"),
        F.raise_error("lost").cast("long").alias("value"),
    )
    with pytest.raises(PySparkException, match="lost"):
        overwrite_partitions(failing_df, path, "month", ["2024-01"])
    assert collect_sorted_rows(read_table(spark, path)) == old_rows
    overwrite_partitions(new_df, path, "month", ["2024-01", "2024-02"])
    assert collect_sorted_rows(read_table(spark, path)) == [
        ("2024-01", 10),
        ("2024-03", 3),
    ]


def test_write_table_preserves_external_session_config(spark, tmp_path):
    external_session = spark.newSession()
    preset_key, *unset_keys = WRITE_SETTINGS
    external_session.conf.set(preset_key, "1m")
    write_table(external_session.range(1), str(tmp_path))
    assert external_session.conf.get(preset_key) == "1m"
    assert {external_session.conf.get(key, None) for key in unset_keys} == {None}


def test_write_concurrently_waits_for_other_writes_before_raising(spark, tmp_path):
    def fail_write() -> None:
        raise OSError("no space left")

    with pytest.raises(OSError, match="no space left"):
        write_concurrently(
            spark, [fail_write, partial(write_table, spark.range(3), str(tmp_path))]
        )
    assert read_table(spark, str(tmp_path)).count() == 3


def test_read_table_rejects_incomplete_or_missing_table(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "half"))
    for name in ("half", "absent"):
        with pytest.raises(FileNotFoundError):
            read_table(spark, str(tmp_path / name))


def test_commit_log_rejects_second_append_from_same_base_commit(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    base_commit = commit_log.latest()
    commit_log.append(base_commit, writer="first")
    with pytest.raises(FileExistsError):
        commit_log.append(base_commit, writer="second")
    assert commit_log.latest().details == {"writer": "first"}


@pytest.fixture
def two_months(spark, tmp_path) -> VersionedTable:
    table = VersionedTable(spark, str(tmp_path), MONTHLY_SCHEMA, partition_by="month")
    table.update(
        lambda _: make_df(spark, "month value", [("2024-01", 1), ("2024-02", 2)]),
        step=1,
    )
    return table


def test_update_rewrites_only_specified_partitions(two_months, tmp_path):
    snapshot_df = two_months.read()
    january_files = read_files(tmp_path / "month=2024-01")
    two_months.update(lambda df: df.withColumn("value", df.value * 10), ["2024-02"])
    assert collect_sorted_rows(two_months.read()) == [("2024-01", 1), ("2024-02", 20)]
    assert read_files(tmp_path / "month=2024-01") == january_files
    assert collect_sorted_rows(snapshot_df) == [("2024-01", 1), ("2024-02", 2)]


def test_update_can_empty_a_partition(two_months):
    two_months.update(lambda df: df.limit(0), ["2024-02"])
    assert collect_sorted_rows(two_months.read()) == [("2024-01", 1)]


def test_failed_update_leaves_data_and_commit_metadata_unchanged(two_months):
    failing_expr = F.when(F.col("value") == 2, F.raise_error("lost")).otherwise(
        F.col("value") * 10
    )
    with pytest.raises(PySparkException, match="lost"):
        two_months.update(lambda df: df.withColumn("value", failing_expr), step=2)
    with pytest.raises(ValueError, match="2024-03"):
        two_months.update(
            lambda df: df.withColumn("month", F.lit("2024-03")), ["2024-02"]
        )
    assert collect_sorted_rows(two_months.read()) == [("2024-01", 1), ("2024-02", 2)]
    assert two_months.notes() == {"step": 1}


def test_register_table_does_not_replace_managed_table(spark, tmp_path):
    spark.range(2).write.saveAsTable("somebody_elses")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, "somebody_elses", str(tmp_path), MONTHLY_SCHEMA)
    assert spark.table("somebody_elses").count() == 2


def test_register_table_accepts_relative_path(spark, tmp_path):
    path = os.path.relpath(tmp_path / "nurses' lake")
    write_table(make_df(spark, "month value", [("2024-01", 1)]), path, ["month"])
    register_table(spark, "relative", path, MONTHLY_SCHEMA, ["month"])
    assert collect_sorted_rows(spark.table("relative"), "month", "value") == [
        ("2024-01", 1)
    ]


def test_csv_loads_round_trip_unchanged(spark, awkward_dir, tmp_path):
    register_df = read_input(spark, awkward_dir, RAW_REGISTER)
    write_csv_loads(register_df, str(tmp_path), RAW_REGISTER)
    assert collect_sorted_rows(
        read_csv_loads(spark, str(tmp_path), RAW_REGISTER)
    ) == collect_sorted_rows(register_df)


def test_rewriting_csv_load_overwrites_only_its_partition(spark, tmp_path):
    def write_loads(*loads: tuple[str, str]) -> None:
        rows = [
            {"provnum": provnum, "load_date": load_date} for provnum, load_date in loads
        ]
        write_csv_loads(
            make_input_df(spark, RAW_STAFFING, rows), str(tmp_path), RAW_STAFFING
        )

    write_loads(("001", "2024-01-05"), ("002", "2024-02-05"))
    write_loads(("003", "2024-02-05"))
    stored_df = read_csv_loads(spark, str(tmp_path), RAW_STAFFING)
    assert collect_sorted_rows(stored_df, "provnum", "load_date") == [
        ("001", "2024-01-05"),
        ("003", "2024-02-05"),
    ]


def test_conform_to_schema_normalizes_names_and_types_and_keeps_extra_columns(spark):
    raw_df = make_df(
        spark, "PROVNUM MDScensus Hrs_RN size.mb", [(15009, " 12 ", "n/a", 1)]
    )
    assert conform_to_schema(raw_df, RAW_STAFFING).first().asDict() == {
        "provnum": "15009",
        "mdscensus": 12,
        "hrs_rn": None,
        "size.mb": 1,
    }


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def write_scratch_file() -> Path:
        return Path(
            materialize(spark.range(1), "rows").inputFiles()[0].removeprefix("file://")
        )

    outer_file = write_scratch_file()
    with scratch_scope(spark):
        inner_file = write_scratch_file()
        assert (
            inner_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and inner_file.exists()
        )
    assert outer_file.exists() and not inner_file.exists()
