"""Tests for the ingestion job, its state and the scheduled run. All file content is synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from shiftlake.ingestion.manifest import plan_run, write_run_results
from shiftlake.ingestion.state import IngestionState
from shiftlake.plans.ingest import ingest, ingest_and_report
from shiftlake.plans.lake import Lake
from shiftlake.plans.scheduled import run_scheduled
from shiftlake.reporting.views import ENRICHED_VIEW, MONTHLY_VIEW, VIEW_COLUMNS
from shiftlake.sources.file_store import FileStore
from shiftlake.sources.schemas import EXPECTED_FILES, SOURCE_LISTING
from shiftlake.sources.tables import read_table
from shiftlake.warehouse.processed import FACT, ProcessedZone
from tests.records import entry, raw_tables, record
from tests.support import (
    read_files,
    make_df,
    make_input_df,
    collect_sorted_rows,
    stopped_at,
)

TODAY, TOMORROW = "2024-11-05", "2024-11-06"


def make_file_store(
    spark, files: dict[str, tuple[str | None, str | None]]
) -> FileStore:
    """Build a store of staffing files from a mapping of ``folder/name`` to ``(mtime, text)``.

    A None mtime omits the file from the listing. A None text makes fetching it fail.
    """
    expected = []
    listing = []
    contents = [("unrelated", b"")]
    for position, (path, (mtime, text)) in enumerate(files.items()):
        folder, name = path.split("/")
        file = {
            "file_id": path,
            "file_name": name,
            "folder_id": folder,
            "parents": [folder],
        }
        expected.append({**file, "raw_prefix": "raw/pbj/", "file_order": position})
        if mtime is not None:
            listing.append(
                {**file, "list_pos": position, "modified_time": mtime, "trashed": False}
            )
        if text is not None:
            contents.append((path, text.encode()))
    return FileStore(
        make_input_df(spark, EXPECTED_FILES, expected),
        make_input_df(spark, SOURCE_LISTING, listing),
        make_df(spark, "file_id content", contents),
    )


def stamps(spark, mtimes: dict[str, str]):
    return make_df(spark, "file_name modified_time", list(mtimes.items()))


def make_october_csv(hours: int) -> str:
    return f"PROVNUM,WorkDate,MDScensus,Hrs_RN\n1,10/01/2024,10,{hours}\n"


def read_json_lines(folder: str | Path) -> list[dict]:
    lines = (
        line
        for path in Path(folder).glob("*.json")
        for line in path.read_text().splitlines()
    )
    return list(map(json.loads, lines))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path))


def test_state_starts_empty_round_trips_any_name_and_skips_noop_upserts(
    spark, lake, tmp_path
):
    assert lake.state.read().isEmpty()
    edge_cases = {'a "b"\\é\n😀': "1", "": "2"}
    assert lake.state.upsert(stamps(spark, edge_cases))
    files_before = read_files(tmp_path)
    assert not lake.state.upsert(stamps(spark, {"": "2"}))
    assert read_files(tmp_path) == files_before
    assert dict(collect_sorted_rows(lake.state.read())) == edge_cases


def test_crash_before_commit_preserves_previous_state(spark, lake):
    lake.state.upsert(stamps(spark, {"a.csv": "1"}))
    with stopped_at(IngestionState, "_commit"):
        lake.state.upsert(stamps(spark, {"a.csv": "2"}))
    assert collect_sorted_rows(lake.state.read()) == [("a.csv", "1")]


def test_corrupt_state_fails_run_instead_of_reingesting_all_files(
    spark, lake, tmp_path
):
    lake.state.upsert(stamps(spark, {"a.csv": "1"}))
    (version_dir,) = Path(lake.state_folder).glob("stamps-*")
    (version_dir / "damaged.txt").write_text('{"b.csv": ')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        ingest(make_file_store(spark, {"f/a.csv": ("1", "x")}), lake, TODAY)
    assert not (tmp_path / "raw").exists()


def test_ingests_only_changed_files_from_folders_without_failures(
    spark, lake, tmp_path
):
    mtimes = {"same.csv": "5", "older.csv": "5", "held.csv": "1", "retired.csv": "1"}
    lake.state.upsert(stamps(spark, mtimes))
    files = {
        "sound/same.csv": ("5", None),
        "sound/older.csv": ("4", "went back"),
        "sound/new.csv": ("1", ""),
        "sound/absent.csv": (None, None),
        "broken/held.csv": ("2", "held back"),
        "broken/lost.csv": ("1", None),
    }
    run = ingest(make_file_store(spark, files), lake, TODAY)
    assert run.files_by_status == {
        "uploaded": 2,
        "skipped": 1,
        "missing": 1,
        "failed": 2,
    }
    landed_files = read_files(tmp_path / f"raw/pbj/load_date={TODAY}")
    assert landed_files == {"older.csv": b"went back", "new.csv": b""}
    assert dict(collect_sorted_rows(lake.state.read())) == mtimes | {
        "older.csv": "4",
        "new.csv": "1",
    }


def test_retry_after_crash_between_landing_and_state_commit_is_idempotent(
    spark, lake, tmp_path
):
    store = make_file_store(spark, {"f/a.csv": ("1", "a"), "g/b.csv": ("1", "b")})
    with stopped_at(IngestionState, "upsert"):
        ingest(store, lake, TODAY)
    landed_files = read_files(tmp_path / "raw")
    assert len(landed_files) == 2 and lake.state.pending_refresh() is None

    assert ingest(store, lake, TODAY).refresh_requested
    assert read_files(tmp_path / "raw") == landed_files
    assert lake.state.pending_refresh().load_dates == (TODAY,)

    files_before = read_files(tmp_path)
    assert not ingest(store, lake, TODAY).refresh_requested
    assert read_files(tmp_path) == files_before


def test_files_landed_during_refresh_remain_pending(spark, lake):
    lake.state.upsert(stamps(spark, {"a.csv": "1"}), landed_on=[TODAY])
    request = lake.state.pending_refresh()
    lake.state.upsert(stamps(spark, {"a.csv": "2"}), landed_on=[TOMORROW])
    lake.state.mark_refreshed(request)
    assert lake.state.pending_refresh().load_dates == (TOMORROW,)


def test_writes_json_result_per_folder_with_error_on_failure(spark, lake, tmp_path):
    files = {"ok/z.csv": ("1", ""), "ok/a.csv": ("1", ""), "bad/lost.csv": ("1", None)}
    plan = plan_run(make_file_store(spark, files), lake.state.read(), TODAY)
    write_run_results(plan, str(tmp_path / "results"))
    results = {
        result.pop("folder_id"): result
        for result in read_json_lines(tmp_path / "results")
    }
    assert results["ok"] == {
        "status": "success",
        "status_code": 200,
        "uploaded_files": [f"raw/pbj/load_date={TODAY}/{name}.csv" for name in "za"],
        "skipped_files": [],
        "missing_files": [],
        "refresh_triggered": True,
    }
    assert results["bad"] == {
        "status": "failed",
        "status_code": 500,
        "refresh_triggered": False,
        "error": "cannot fetch lost.csv",
    }


def test_scheduled_runs_refresh_when_needed_and_retry_failed_refresh(
    spark, lake, tmp_path
):
    history = raw_tables(spark, [record(hrs_rn=1.0)], [entry()])

    def run_pipeline(mtime: str | None, hours: int) -> tuple[bool, dict]:
        store = make_file_store(
            spark, {"f/october.csv": (mtime, make_october_csv(hours))}
        )
        result = run_scheduled(store, lake, "scheduled", history, TODAY)
        months = spark.table(f"scheduled.{MONTHLY_VIEW}").select(
            "year_month", "total_nurse_hours"
        )
        return result.refresh_run_id is not None, dict(months.collect())

    assert run_pipeline(None, 0) == (True, {"2024-03": 1.0})
    with stopped_at(ProcessedZone, "write", call=2):
        run_pipeline("1", 8)
    assert run_pipeline("1", 8) == (True, {"2024-03": 1.0, "2024-10": 8.0})

    processed_files = read_files(tmp_path / "processed")
    assert run_pipeline("1", 8) == (False, {"2024-03": 1.0, "2024-10": 8.0})
    assert read_files(tmp_path / "processed") == processed_files

    assert run_pipeline("2", 9) == (True, {"2024-03": 1.0, "2024-10": 9.0})
    failures = [
        event
        for event in read_json_lines(lake.events_folder)
        if event["run_state"] == "FAILED"
    ]
    assert [event["message"] for event in failures] == ["Stop: stopped by the test"]


def read_failure_messages(lake: Lake) -> list[str]:
    events = read_json_lines(lake.events_folder)
    return [event["message"] for event in events if event["run_state"] == "FAILED"]


def test_next_day_retry_does_not_duplicate_files(spark, lake, tmp_path):
    with stopped_at(IngestionState, "upsert"):
        ingest(make_file_store(spark, {"f/a.csv": ("1", "a")}), lake, TODAY)
    ingest(
        make_file_store(spark, {"f/a.csv": ("1", "a"), "g/b.csv": ("1", "b")}),
        lake,
        TOMORROW,
    )
    expected_files = {
        f"load_date={TODAY}/a.csv": b"a",
        f"load_date={TOMORROW}/b.csv": b"b",
    }
    assert read_files(tmp_path / "raw/pbj") == expected_files
    assert lake.state.pending_refresh().load_dates == (TODAY, TOMORROW)


def test_crash_after_state_commit_does_not_overwrite_landed_file(spark, lake, tmp_path):
    with stopped_at(IngestionState, "finish_landings"):
        ingest(make_file_store(spark, {"f/a.csv": ("1", "first")}), lake, TODAY)
    ingest(make_file_store(spark, {"f/a.csv": ("2", "second")}), lake, TOMORROW)
    assert sorted(read_files(tmp_path / "raw").values()) == [b"first", b"second"]


def test_copy_failure_is_isolated_to_its_folder_and_retried(spark, lake, tmp_path):
    store = make_file_store(
        spark, {"f/a.csv": ("1", "a"), "f/b.csv": ("1", "b"), "g/c.csv": ("1", "c")}
    )
    conflicting_dir = tmp_path / f"raw/pbj/load_date={TODAY}/b.csv"
    conflicting_dir.mkdir(parents=True)
    results = read_json_lines(ingest_and_report(store, lake, TODAY).results_path)
    assert {row["folder_id"]: row["status_code"] for row in results} == {
        "f": 500,
        "g": 200,
    }
    assert collect_sorted_rows(lake.state.read()) == [("c.csv", "1")]

    conflicting_dir.rmdir()
    assert ingest_and_report(store, lake, TOMORROW).files_by_status["uploaded"] == 2
    assert sorted(read_files(tmp_path / "raw").values()) == [b"a", b"b", b"c"]
    (message,) = read_failure_messages(lake)
    assert message.startswith("cannot land b.csv")


def test_run_level_failure_writes_result_and_event(spark, lake):
    def failing_store() -> FileStore:
        raise OSError("the store is down")

    lake.state.upsert(stamps(spark, {"a.csv": "1"}))
    (version_dir,) = Path(lake.state_folder).glob("stamps-*")
    (version_dir / "damaged.txt").write_text('{"b.csv": ')
    state_before = read_files(Path(lake.state_folder))
    healthy_store = make_file_store(spark, {"f/a.csv": ("2", "")})
    for store, folder, cause in [
        (healthy_store, "f", "MALFORMED"),
        (failing_store, None, "down"),
    ]:
        run = run_scheduled(store, lake, "failing", load_date=TODAY)
        (result,) = read_json_lines(run.ingestion.results_path)
        assert (result.get("folder_id"), result["status_code"]) == (folder, 500)
        assert cause in result["error"] and result["error"] in read_failure_messages(
            lake
        )
    assert (
        read_files(Path(lake.state_folder)) == state_before
        and run.refresh_run_id is None
    )


def test_scheduled_run_preserves_source_columns_and_quarantines_bad_input(
    spark, lake, tmp_path
):
    history = raw_tables(spark, [record()], [entry()])
    wide_csv = "PROVNUM,WorkDate,Zip Code,CCN,Hrs RN,Remarks,\n1,10/01/2024,01234,a,b,c,d\nshort\n"
    store = make_file_store(
        spark, {"f/wide.csv": ("1", wide_csv), "f/letter.csv": ("1", "Dear all")}
    )
    (intake,) = run_scheduled(store, lake, "widened", history, TODAY).intakes
    assert (intake.rejected_files, intake.bad_records) == (1, 1)
    quarantined_df = read_table(
        spark, str(tmp_path / "quarantine" / TODAY / "bad_records")
    )
    assert collect_sorted_rows(quarantined_df, "file_name", "record") == [
        ("wide.csv", "short")
    ]

    store = make_file_store(spark, {"f/wide.csv": ("2", make_october_csv(8))})
    run_scheduled(store, lake, "widened", history, TOMORROW, append=True)
    added_columns = ("zip code", "ccn_in_file", "hrs rn_in_file", "remarks", "_in_file")
    fact = lake.processed.read(FACT)
    assert collect_sorted_rows(fact, *added_columns) == [
        (None,) * 5,
        (None,) * 5,
        ("01234", "a", "b", "c", "d"),
    ]
    assert "register remarks" in fact.columns
    assert (
        tuple(spark.table(f"widened.{ENRICHED_VIEW}").columns)
        == VIEW_COLUMNS[ENRICHED_VIEW]
    )
