"""Tests for the refresh job, failure recovery, releases and incremental merges."""

from __future__ import annotations

import os
from dataclasses import replace
from pathlib import Path

import pytest

from shiftlake.plans import incremental
from shiftlake.plans import refresh as refresh_job
from shiftlake.plans.refresh import add_loads, refresh, reprocess_month
from shiftlake.plans.releases import VersionedZone, open_processed
from shiftlake.sources.commits import CommitLog
from shiftlake.sources.inputs import read_input
from shiftlake.sources.schemas import RAW_QUALITY, RAW_STAFFING, SchemaError
from shiftlake.warehouse.processed import DIMENSION, FACT, QUALITY, ProcessedZone
from shiftlake.warehouse.staffing import read_staffing
from tests.records import (
    APRIL,
    JANUARY,
    JULY,
    entry,
    raw_tables,
    record,
    score,
    make_staffing_df,
)
from tests.support import (
    read_files,
    write_uncommitted_rows,
    make_input_df,
    collect_sorted_rows,
    stopped_at,
    write_input,
)


@pytest.fixture
def zone(spark, tmp_path) -> ProcessedZone:
    return ProcessedZone(spark, str(tmp_path))


def make_single_facility_tables(spark, ccn: str, day: str = "03/01/2024"):
    return raw_tables(spark, [record(ccn, day=day)], [entry(ccn)], [score(ccn)])


def read_facility_ids(zone: ProcessedZone) -> list[str]:
    """Return the facility IDs from the fact, dimension and quality tables, in that order."""
    return [
        row[0]
        for table in (FACT, DIMENSION, QUALITY)
        for row in zone.read(table).collect()
    ]


def list_month_partitions(zone: ProcessedZone) -> list[str]:
    return sorted(path.name for path in Path(zone.path(FACT)).glob("[!_]*/"))


def test_restarted_refresh_matches_clean_run(spark, zone):
    refresh(make_single_facility_tables(spark, "000001"), zone)
    assert list_month_partitions(zone) == ["year_month=2024-03"]
    updated_raw = make_single_facility_tables(spark, "000002", "04/01/2024")
    with stopped_at(refresh_job, "refresh_dimension"):
        refresh(updated_raw, zone)
    assert read_facility_ids(zone) == ["000002", "000001", "000002"]
    refresh(updated_raw, zone)
    assert read_facility_ids(zone) == ["000002"] * 3
    assert list_month_partitions(zone) == ["year_month=2024-04"]


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("staffing", "mdscensus"),
        ("register", "cms_certification_number_ccn"),
        ("register", "load_date"),
        ("quality", "cms_certification_number_ccn"),
    ],
)
def test_missing_column_fails_before_any_write(spark, zone, tmp_path, table, column):
    raw = make_single_facility_tables(spark, "000001")
    with pytest.raises(SchemaError, match=column):
        refresh(replace(raw, **{table: getattr(raw, table).drop(column)}), zone)
    assert read_files(tmp_path) == {}


def test_preview_of_missing_table_fails(zone):
    with pytest.raises(FileNotFoundError):
        zone.preview(FACT)


def test_reprocess_month_leaves_other_partitions_unchanged(spark, zone):
    records = [record(day="03/01/2024"), record(day="04/01/2024")]
    refresh(raw_tables(spark, records, [entry()]), zone)
    march_dir = Path(zone.path(FACT), "year_month=2024-03")
    march_files = read_files(march_dir)
    updated_raw = raw_tables(
        spark, [*records, *records, record(day="04/01/2023")], [entry()]
    )
    for _ in range(2):
        reprocess_month(updated_raw.staffing, updated_raw.register, zone, "2024-04")
        assert collect_sorted_rows(zone.read(FACT), "year_month") == [
            ("2024-03",),
            ("2024-04",),
            ("2024-04",),
        ]
    assert read_files(march_dir) == march_files
    with pytest.raises(ValueError):
        reprocess_month(updated_raw.staffing, updated_raw.register, zone, "../2024-04")


def test_appending_new_load_is_idempotent_on_retry(spark, zone):
    refresh(make_single_facility_tables(spark, "000001"), zone)
    files_before = read_files(Path(zone.path(FACT)))
    updated_raw = raw_tables(spark, [record(), record("OPENED", load=JULY)], [entry()])
    with stopped_at(ProcessedZone, "record_loads", call=2):
        add_loads(updated_raw, zone, [JULY])
    assert read_files(Path(zone.path(FACT))).items() > files_before.items()
    add_loads(updated_raw, zone, [JULY])
    assert sorted(read_facility_ids(zone)) == ["000001"] * 2 + ["OPENED"] * 2


def test_append_does_not_read_or_modify_existing_fact_or_quality_files(
    spark, zone, tmp_path
):
    refresh(raw_tables(spark, [record(), record(None)], [entry()], [score()]), zone)
    existing_paths = [
        path
        for table in (FACT, QUALITY)
        for path in Path(zone.path(table)).rglob("*.parquet")
    ]
    contents = [path.read_bytes() for path in existing_paths]
    for path in existing_paths:
        path.write_bytes(b"made unreadable by the test")
    files_before = read_files(tmp_path)

    records = [record(ccn, load=JULY) for ccn in ("000001", "OPENED", None)]
    add_loads(
        raw_tables(spark, records, [entry()], [score(), score(load=JULY)]), zone, [JULY]
    )
    assert read_files(tmp_path).items() > files_before.items()
    for path, content in zip(existing_paths, contents):
        path.write_bytes(content)
    assert collect_sorted_rows(zone.read(DIMENSION), "ccn") == [
        (None,),
        ("000001",),
        ("OPENED",),
    ]
    assert (zone.read(FACT).count(), zone.read(QUALITY).count()) == (5, 2)
    assert zone.loads() == {JANUARY, APRIL, JULY}


def test_changed_load_rewrites_only_affected_partitions(spark, zone):
    refresh(make_single_facility_tables(spark, "000001"), zone)
    march_files = read_files(Path(zone.path(FACT), "year_month=2024-03"))
    history = [record(), record(day="04/01/2024", load="2024-05-05")]
    original = [
        record("TYPO", day="never", load=JULY),
        record(day="04/02/2024", load=JULY),
    ]
    corrected = [
        record(day="04/03/2024", load=JULY),
        record("2", day="05/01/2024", load=JULY),
    ]
    add_loads(
        raw_tables(spark, history + original, [entry()]), zone, ["2024-05-05", JULY]
    )
    add_loads(raw_tables(spark, history + corrected, [entry()]), zone, [JULY])

    assert collect_sorted_rows(zone.read(FACT), "workdate") == [
        (row["workdate"],) for row in history + corrected
    ]
    assert collect_sorted_rows(zone.read(DIMENSION), "ccn") == [
        ("000001",),
        ("000002",),
    ]
    assert read_files(Path(zone.path(FACT), "year_month=2024-03")) == march_files


def test_uncommitted_files_from_failed_append_are_ignored(spark, zone):
    refresh(make_single_facility_tables(spark, "000001"), zone)
    write_uncommitted_rows(
        zone.read(FACT).drop("year_month"), zone.path(FACT), "year_month=2024-03"
    )
    add_loads(raw_tables(spark, [record(), record(load=JULY)], [entry()]), zone, [JULY])
    assert collect_sorted_rows(zone.read(FACT), "load_date") == [(APRIL,), (JULY,)]


def test_new_register_snapshot_is_joined_to_existing_records(spark, zone):
    refresh(make_single_facility_tables(spark, "000001"), zone)
    add_loads(
        raw_tables(spark, [record()], [entry(), entry(name="Elm", load=JULY)]),
        zone,
        [JULY],
    )
    assert collect_sorted_rows(zone.read(FACT), "provider_name") == [("Elm",), ("Oak",)]


def test_releases_provide_snapshot_isolation(spark, tmp_path):
    releases = VersionedZone(spark, str(tmp_path))
    first_release = releases.publish(make_single_facility_tables(spark, "000001"))
    with stopped_at(ProcessedZone, "write", call=2):
        releases.publish(make_single_facility_tables(spark, "000002"))
    assert read_facility_ids(open_processed(spark, str(tmp_path))) == ["000001"] * 3

    releases.publish(make_single_facility_tables(spark, "000002"))
    assert read_facility_ids(releases.current().zone) == ["000002"] * 3
    assert read_facility_ids(first_release.zone) == ["000001"] * 3
    assert releases.roll_back().zone == first_release.zone == releases.current().zone


def test_merge_resumes_after_failure_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    staffing = make_staffing_df(
        spark,
        record(day="02/01/2024", hrs_rn=1.0),
        record(day="03/01/2024", hrs_rn=2.0),
        *[record(day="03/01/2024", hrs_rn=3.0, load=JULY)] * 2,
        record(day="never", load="2024-08-05"),
    )
    table = incremental.facility_day_table(spark, str(tmp_path))
    with stopped_at(CommitLog, "append", call=2):
        incremental.merge_staffing_loads(staffing, table, loads_per_commit=1)
    assert table.notes()["merged_loads"] == [APRIL]
    assert collect_sorted_rows(table.read(), "total_nurse_hours") == [(1.0,), (2.0,)]

    february_files = read_files(tmp_path / "year_month=2024-02")
    incremental.merge_staffing_loads(staffing, table, loads_per_commit=1)
    expected = [
        ("2024-02", APRIL, APRIL, 1, 1.0, 10),
        ("2024-03", APRIL, JULY, 2, 6.0, 20),
    ]
    assert collect_sorted_rows(table.read().drop("ccn", "work_date")) == expected
    assert read_files(tmp_path / "year_month=2024-02") == february_files

    files_before = read_files(tmp_path)
    incremental.merge_staffing_loads(staffing, table)
    assert read_files(tmp_path) == files_before
    for load in (JULY, APRIL):
        incremental.merge_staffing_loads(staffing, table, again=[load])
        assert collect_sorted_rows(table.read().drop("ccn", "work_date")) == expected


def test_upsert_applies_newer_null_score_and_keeps_unmatched_scores(spark, tmp_path):
    scores = [score(), score(measure="612"), score(adjusted=None, load=APRIL)]
    raw = make_input_df(spark, RAW_QUALITY, scores)
    table = incremental.score_table(spark, str(tmp_path))
    for replay_loads in ([], [JANUARY]):
        incremental.merge_quality_loads(raw, table, replay_loads, loads_per_commit=1)
        assert collect_sorted_rows(
            table.read(), "measure_code", "adjusted_score", "load_date"
        ) == [
            ("611", None, APRIL),
            ("612", 1.0, JANUARY),
        ]


def test_load_with_added_or_corrected_rows_is_merged_again(spark, tmp_path):
    day_table = incremental.facility_day_table(spark, str(tmp_path / "days"))
    score_table = incremental.score_table(spark, str(tmp_path / "scores"))
    for run, (ccn, adjusted) in enumerate([("000001", 9.0), ("000002", 2.0)]):
        write_input(tmp_path, RAW_STAFFING, [record(ccn)])
        write_input(tmp_path / str(run), RAW_QUALITY, [score(adjusted=adjusted)])
        incremental.merge_staffing_loads(read_staffing(spark, str(tmp_path)), day_table)
        incremental.merge_quality_loads(
            read_input(spark, tmp_path / str(run), RAW_QUALITY), score_table
        )
    assert collect_sorted_rows(day_table.read(), "ccn", "row_count") == [
        ("000001", 1),
        ("000002", 1),
    ]
    assert collect_sorted_rows(score_table.read(), "adjusted_score") == [(2.0,)]
    (replaced_dir,) = day_table.replaced_folders()
    assert not any(
        Path(replaced_dir).name in file for file in day_table.read().inputFiles()
    )


def test_load_fingerprint_uses_file_metadata_instead_of_content(spark, tmp_path):
    write_input(tmp_path, RAW_STAFFING, [record(), record(load=JULY)], files=2)
    before = incremental._fingerprint_loads(read_staffing(spark, str(tmp_path)))
    os.utime(tmp_path / "raw_pbj.parquet/1.parquet", (0, 1))
    after = incremental._fingerprint_loads(read_staffing(spark, str(tmp_path)))
    assert [before[load] == after[load] for load in (APRIL, JULY)] == [True, False]
