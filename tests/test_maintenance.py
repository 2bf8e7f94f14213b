"""Tests for release visibility to SQL readers, release expiry and fact table compaction."""

from __future__ import annotations

import re
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from shiftlake.plans import compaction
from shiftlake.plans.releases import VersionedZone
from shiftlake.reporting import views
from shiftlake.sources.tables import (
    append_rows,
    read_table,
    overwrite_partitions,
    write_table,
)
from shiftlake.warehouse.fact import build_fact
from shiftlake.warehouse.processed import DIMENSION, FACT, QUALITY
from tests.records import (
    entry,
    raw_tables,
    record,
    make_register_df,
    score,
    make_staffing_df,
)
from tests.support import read_files, get_query_plan, collect_sorted_rows, stopped_at


def make_single_facility_tables(spark, ccn: str):
    return raw_tables(spark, [record(ccn)], [entry(ccn, name=ccn)], [score(ccn)])


def get_published_facilities(spark, database: str) -> list[str]:
    """Return the facility visible in each of the three tables and two of the views."""
    columns = {
        FACT: "ccn",
        DIMENSION: "ccn",
        QUALITY: "cms_certification_number_ccn",
        views.ENRICHED_VIEW: "provider_name",
        views.FACILITY_VIEW: "provider_name",
    }
    selects = (
        f"SELECT {column} FROM {database}.{name}" for name, column in columns.items()
    )
    return [
        row[0] for row in type(spark).sql(spark, " UNION ALL ".join(selects)).collect()
    ]


def test_publish_is_atomic_for_sql_readers(spark, tmp_path, monkeypatch):
    releases = VersionedZone(spark, str(tmp_path), "stepwise")
    snapshots = []
    old_tables = make_single_facility_tables(spark, "000001")
    releases.publish(
        replace(old_tables, register=old_tables.register.drop("provider_state"))
    )

    def run_sql_and_snapshot(statement: str):
        result = type(spark).sql(spark, statement)
        snapshots.append(get_published_facilities(spark, "stepwise"))
        return result

    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", run_sql_and_snapshot)
        releases.publish(make_single_facility_tables(spark, "000002"))
    assert sorted(snapshots) == snapshots and set(map(tuple, snapshots)) == {
        ("000001",) * 5,
        ("000002",) * 5,
    }
    assert collect_sorted_rows(
        spark.table(f"stepwise.{DIMENSION}"), "facility_state"
    ) == [("QB",)]

    march_df = spark.table(f"stepwise.{views.MONTHLY_VIEW}").filter(
        "year_month = '2024-03'"
    )
    assert re.search(
        r"PartitionFilters: .*year_month#\d+ = 2024-03",
        plan := get_query_plan(march_df),
    )
    assert "Union" not in plan and "remarks" not in plan
    releases.roll_back()
    assert get_published_facilities(spark, "stepwise") == ["000001"] * 5


def test_expiry_retains_served_release_and_is_irreversible(spark, tmp_path):
    releases = VersionedZone(spark, str(tmp_path), "expiring")
    first_release = releases.publish(make_single_facility_tables(spark, "000001"))
    for ccn in ("000002", "000003"):
        with stopped_at(views, "serve_release"):
            releases.publish(make_single_facility_tables(spark, ccn))
    assert get_published_facilities(spark, "expiring") == ["000001"] * 5

    assert releases.expire(keep=2) == [] and not Path(first_release.zone.root).exists()
    assert get_published_facilities(spark, "expiring") == ["000003"] * 5
    releases.roll_back()
    files_before = read_files(tmp_path)
    releases.expire(keep=1)
    with pytest.raises(FileNotFoundError):
        releases.roll_back()
    assert (
        read_files(tmp_path) == files_before
        and get_published_facilities(spark, "expiring") == ["000002"] * 5
    )
    assert collect_sorted_rows(releases.describe()) == [
        (1, "expired", None, None, None, None, None, None),
        (2, "current", 1, 1, 1, 1, 1, 30.0),
        (3, "withdrawn", 1, 1, 1, None, None, None),
    ]


@pytest.fixture
def scattered(spark, tmp_path) -> str:
    """Write a fragmented table that contains duplicate rows and return its path.

    The March and null partitions have six files each; the April partition has one.
    """
    month = F.when(F.col("id") == 0, "2024-04").when(F.col("id") % 2 == 0, "2024-03")
    df = spark.range(0, 600, numPartitions=6).select(F.col("id") % 250, month)
    write_table(df.toDF("n", "year_month"), str(tmp_path), ["year_month"])
    return str(tmp_path)


def count_files_by_month(spark, path: str) -> dict:
    return {
        month: files.count
        for month, files in compaction.month_files(spark, path).items()
    }


def test_compaction_rewrites_only_fragmented_months_to_target_count(
    spark, scattered, tmp_path
):
    rows_before = collect_sorted_rows(read_table(spark, scattered))
    april_files = read_files(tmp_path / "year_month=2024-04")
    target_bytes = int(compaction.month_files(spark, scattered)[None].size * 0.6)
    compaction.compact_fact(spark, scattered, target_bytes)
    assert count_files_by_month(spark, scattered) == {
        None: 2,
        "2024-03": 2,
        "2024-04": 1,
    }
    assert [len(compaction.compact_fact(spark, scattered)) for _ in range(2)] == [2, 0]
    assert len(list(tmp_path.rglob("*.parquet"))) == 3
    assert collect_sorted_rows(read_table(spark, scattered)) == rows_before
    assert read_files(tmp_path / "year_month=2024-04") == april_files


def test_compaction_distributes_duplicate_rows_evenly_across_files(spark, tmp_path):
    duplicates_df = spark.range(0, 3_000, numPartitions=6).select(
        F.lit(1), F.lit("2024-03")
    )
    write_table(
        duplicates_df.toDF("n", "year_month"), path := str(tmp_path), ["year_month"]
    )
    compaction.compact_fact(
        spark, path, compaction.month_files(spark, path)["2024-03"].size // 3
    )
    row_counts = (
        read_table(spark, path).groupBy("_metadata.file_name").count().collect()
    )
    assert [round(file["count"], -3) for file in row_counts] == [1_000] * 3


def test_compaction_recovers_from_crash_during_partition_overwrite(spark, scattered):
    table_df = read_table(spark, scattered)
    rows_before = collect_sorted_rows(table_df)
    with stopped_at(compaction, "_dealt_to_files"):
        compaction.compact_fact(spark, scattered)
    overwrite_partitions(table_df.limit(0), scattered, "year_month", ["2024-03"])
    compaction.compact_fact(spark, scattered)
    assert collect_sorted_rows(read_table(spark, scattered)) == rows_before
    assert set(count_files_by_month(spark, scattered).values()) == {1}


def test_compaction_avoids_shuffle_and_uses_one_task_per_file(
    spark, scattered, tmp_path
):
    file_counts = {None: 2, "2024-03": 1}
    assert "Exchange" not in get_query_plan(
        compaction._dealt_to_files(read_table(spark, scattered), file_counts)
    )
    compaction.compact_fact(spark, scattered)
    new_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if "2024-04" not in file.parent.name
    ]
    assert len({file.name.split("-")[1] for file in new_files}) == len(new_files) == 2


def test_compaction_backs_up_fragmented_months_without_rewriting_them(
    spark, scattered, tmp_path
):
    def read_data_files(table_dir: Path) -> dict[Path, bytes]:
        files = table_dir.glob("year_month=*/*.parquet")
        return {file.relative_to(table_dir): file.read_bytes() for file in files}

    files_before = read_data_files(tmp_path)
    with stopped_at(compaction, "_dealt_to_files"):
        compaction.compact_fact(spark, scattered)
    (backup_dir,) = tmp_path.glob("_compaction/months-*")
    files_to_compact = [
        file for file in files_before if file.parent.name != "year_month=2024-04"
    ]
    assert read_data_files(backup_dir) == {
        file: files_before[file] for file in files_to_compact
    }
    assert read_data_files(tmp_path) == files_before


def test_compaction_leaves_table_unchanged_if_backup_fails(
    spark, scattered, monkeypatch
):
    rows_before = collect_sorted_rows(read_table(spark, scattered))
    original_copy = compaction.copy_table_files

    def copy_with_path_conflict(files, path: str, target: str) -> None:
        Path(target, "year_month=2024-03").touch()
        original_copy(files, path, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="2024-03"):
        patch.setattr(compaction, "copy_table_files", copy_with_path_conflict)
        compaction.compact_fact(spark, scattered)
    compaction.finish_compaction(spark, scattered)
    assert count_files_by_month(spark, scattered) == {
        None: 6,
        "2024-03": 6,
        "2024-04": 1,
    }
    compaction.compact_fact(spark, scattered)
    assert collect_sorted_rows(read_table(spark, scattered)) == rows_before


def test_compaction_rejects_incomplete_fact_table(spark, tmp_path):
    df = spark.range(0, 4, numPartitions=2).withColumn("year_month", F.lit("2024-03"))
    df.write.partitionBy("year_month").parquet(path := str(tmp_path / "fact"))
    with pytest.raises(FileNotFoundError, match="no finished table"):
        compaction.compact_fact(spark, path)


def test_compaction_report_counts_files_once_before_and_once_after(spark, tmp_path):
    staffing = make_staffing_df(
        spark, record(), record(), record(None), record(day=None)
    )
    fact = build_fact(staffing, make_register_df(spark, entry()))
    path = str(tmp_path / "a 100% fact")
    write_table(fact.limit(0), path, ["year_month"])
    assert compaction.compact_and_report(spark, path).isEmpty()
    for _ in range(2):
        append_rows(fact.coalesce(1), path, ["year_month"])
    with mock.patch.object(
        compaction, "month_files", wraps=compaction.month_files
    ) as spy:
        report = compaction.compact_and_report(spark, path)
    assert spy.call_count == 2
    assert collect_sorted_rows(
        report, "year_month", "row_count", "files_before", "files_after"
    ) == [
        (None, 2, 2, 1),
        ("2024-03", 6, 2, 1),
    ]
    assert collect_sorted_rows(read_table(spark, path)) == collect_sorted_rows(
        fact.union(fact)
    )
