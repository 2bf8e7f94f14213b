"""End-to-end CLI tests, from on-disk source folders to the dashboard. All data is synthetic."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from shiftlake.cli import SOME_FOLDERS_FAILED, main
from shiftlake.named_queries import discover_queries
from shiftlake.plans.job_events import recorded_run
from shiftlake.plans.lake import Lake
from shiftlake.sources.schemas import FEEDS, RAW_STAFFING
from shiftlake.warehouse.processed import ProcessedZone
from tests.records import APRIL, JANUARY, entry, record, score
from tests.support import read_files, write_files, stopped_at, write_input

STAFFING_CSV = "PROVNUM,WorkDate,MDScensus,Hrs_RN\r\n1,10/01/2024,10,35\r\n"
REGISTER_CSV = 'CMS Certification Number (CCN),Provider Name\n000001,"Oak, Inc."\n'
EXPECTED_FILES_CSV = """file_name,folder_id,raw_prefix,file_order
hours & days.csv,north,raw/pbj/,1
homes.csv,north,raw/provider/,2
scores.csv,south,raw/quality/,1
"""


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args: object, status: int = 0, **options: object) -> str:
        option_args = [
            arg for name, value in options.items() for arg in (f"--{name}", value)
        ]
        assert main([str(arg) for arg in (*args, *option_args)]) == status
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def places(tmp_path) -> dict[str, object]:
    write_files(
        tmp_path / "source/north",
        {"hours & days.csv": STAFFING_CSV, "homes.csv": REGISTER_CSV},
    )
    write_files(tmp_path, {"expected.csv": EXPECTED_FILES_CSV})
    path_options = {name: tmp_path / name for name in ("source", "lake")}
    return {
        **path_options,
        "expected": tmp_path / "expected.csv",
        "load-date": "2024-11-05",
    }


def test_end_to_end_from_source_to_alerts_views_and_dashboard(run, places, tmp_path):
    with stopped_at(ProcessedZone, "write"):
        run("run", **places)
    assert read_files(tmp_path / "lake/raw") == {
        "pbj/load_date=2024-11-05/hours & days.csv": STAFFING_CSV.encode(),
        "provider/load_date=2024-11-05/homes.csv": REGISTER_CSV.encode(),
    }
    assert "stopped by the test" in run("alerts", lake=places["lake"])

    summary = json.loads(run("run", **places))
    assert (summary["uploaded"], summary["skipped"], summary["missing"]) == (0, 2, 1)
    assert summary["refresh_run_id"]

    processed_dir = tmp_path / "lake/processed"
    statement = "SELECT * FROM v_top_facilities_utilization"
    assert "Oak, Inc." in run("publish", statement, processed=processed_dir)
    assert "Oak, Inc." in run("preview", processed=processed_dir)
    run("dashboard", processed=processed_dir, output=tmp_path / "panels")
    assert pq.read_table(tmp_path / "panels")["metric"].to_pylist() == [
        3.5,
        3.5,
        None,
        35.0,
    ]


def test_killed_refresh_raises_single_alert_after_timeout(spark, run, tmp_path):
    events_dir = Lake(spark, str(tmp_path)).events_folder
    with pytest.raises(KeyboardInterrupt), recorded_run(spark, events_dir, "refresh"):
        raise KeyboardInterrupt
    alert_counts = [
        run("alerts", lake=tmp_path, timeout=hours).count("TIMEOUT")
        for hours in (1, 0, 0)
    ]
    assert alert_counts == [0, 1, 1]


def test_ingest_skips_files_matching_adopted_modification_times(run, places, tmp_path):
    os.utime(tmp_path / "source/north/homes.csv", ns=(0, 1_730_602_073_794_000_000))
    timestamps_path = tmp_path / "stamps.json"
    timestamps_path.write_text(
        json.dumps({"homes.csv": "2024-11-03T02:47:53.794Z"}, indent=2)
    )
    run("adopt", lake=places["lake"], stamps=timestamps_path)
    summary = json.loads(run("ingest", **places))
    assert (summary["uploaded"], summary["skipped"], summary["refresh_requested"]) == (
        1,
        1,
        True,
    )
    assert "accepted" in run(
        "validate", "--load-date", "2024-11-05", lake=places["lake"]
    )
    assert "mdscensus" in run("discover", lake=places["lake"])


def test_refresh_from_catalog_preserves_undeclared_columns(run, tmp_path):
    write_files(
        tmp_path / "raw",
        {
            "pbj/load_date=2024-11-05/a.csv": "PROVNUM,WorkDate,MDScensus,Hrs_RN,Hrs_LPN,Hrs_CNA,"
            "County\n1,10/01/2024,10,35,0,0,Hill",
            "provider/load_date=2024-11-05/b.csv": "CMS Certification Number (CCN),County\n"
            "000001,Vale",
        },
    )
    run("discover", lake=tmp_path, database="delivered")
    run(
        "refresh", "--from-catalog", input="delivered", processed=tmp_path / "processed"
    )
    (row,) = pq.read_table(tmp_path / "processed/fact_staffing_daily").to_pylist()
    assert (row["county"], row["register county"], row["mds_census"]) == (
        "Hill",
        "Vale",
        10,
    )


def test_refresh_from_catalog_does_not_alter_source_values(run, tmp_path):
    key_column = "CMS Certification Number (CCN)"
    write_files(
        tmp_path / "raw",
        {
            "pbj/load_date=2024-11-05/a.csv": "PROVNUM,WorkDate,MDScensus\n1,10/01/2024,10.9",
            "provider/load_date=2024-11-05/b.csv": f"{key_column},Number of Certified Beds\n"
            "000001,90\n000002,90.5",
            "quality/load_date=2024-11-05/c.csv": f"{key_column},Measure Code,Footnote\n000001,0521,09",
        },
    )
    run("discover", lake=tmp_path, database="delivered")
    run(
        "refresh", "--from-catalog", input="delivered", processed=tmp_path / "processed"
    )
    (fact_row,) = pq.read_table(tmp_path / "processed/fact_staffing_daily").to_pylist()
    (quality_row,) = pq.read_table(tmp_path / "processed/quality_measures").to_pylist()
    assert (fact_row["certified_beds"], fact_row["mdscensus"]) == ("90", None)
    assert (quality_row["measure_code"], quality_row["footnote"]) == ("0521", "09")


def test_append_mode_preserves_existing_fact_files(run, places, tmp_path):
    fact_dir = tmp_path / "lake/processed/fact_staffing_daily"
    run("run", "--append", **places)
    files_before = read_files(fact_dir)
    write_files(
        tmp_path / "source/north",
        {"hours & days.csv": STAFFING_CSV.replace("10/01", "10/02")},
    )
    run("run", "--append", **{**places, "load-date": "2024-11-06"})
    assert read_files(fact_dir).items() > files_before.items()
    assert sorted(pq.read_table(fact_dir)["workdate"].to_pylist()) == [
        "10/01/2024",
        "10/02/2024",
    ]
    assert json.loads(run("compact", processed=fact_dir.parent)) == ["2024-10"]


def test_exit_status_reports_folder_ingestion_failure(run, awkward_dir, tmp_path):
    output = run(
        "ingest", source=awkward_dir, lake=tmp_path, status=SOME_FOLDERS_FAILED
    )
    assert json.loads(output)["failed"] > 0


def test_jobs_on_raw_tables(run, tmp_path):
    for feed, row in zip(FEEDS, (record(), entry(), score())):
        write_input(tmp_path, feed, [row])
    path_options = {"input": tmp_path, "processed": tmp_path / "processed"}
    assert "2024-03" in run("refresh", "--latest-only", **path_options)
    write_input(tmp_path, RAW_STAFFING, [record("OPENED")])
    run("reprocess", "--latest-only", month="2024-03", **path_options)
    assert (
        "OPENED"
        in pq.read_table(tmp_path / "processed/dim_facility")["ccn"].to_pylist()
    )
    assert json.loads(run("merge", input=tmp_path, tables=tmp_path / "tables")) == {
        "facility_days": {"merged_loads": [APRIL], "replaced_folders": []},
        "current_scores": {"merged_loads": [JANUARY], "replaced_folders": []},
    }
    forecast = run("query", "census_forecast", input=tmp_path, set="year_month=2024-04")
    assert "2024-04-30" in forecast


def test_refresh_keeps_creating_releases_after_atomic_refresh(spark, run, tmp_path):
    for feed, row in zip(FEEDS, (record(), entry(), score())):
        write_input(tmp_path, feed, [row])
    processed_dir = tmp_path / "processed"
    run("refresh", "--atomic", input=tmp_path, processed=processed_dir)
    write_input(tmp_path, RAW_STAFFING, [record("OPENED")])
    run("refresh", input=tmp_path, processed=processed_dir)
    assert "OPENED" in run("preview", processed=processed_dir)
    run("roll-back", processed=processed_dir)
    assert "OPENED" not in run("preview", processed=processed_dir)
    assert spark.table("staffing.v_fact_staffing_enriched").count() == 1
    run("refresh", input=tmp_path, processed=processed_dir)
    files_before = read_files(processed_dir)
    assert len(run("expire", processed=processed_dir, keep=1).splitlines()) == 2
    assert read_files(processed_dir).items() > files_before.items()
    with pytest.raises(SystemExit, match="releases never change"):
        run("reprocess", input=tmp_path, processed=processed_dir, month="2024-03")


def test_list_describes_every_query(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("list").splitlines())
    assert descriptions == {
        name: query.__doc__ for name, query in discover_queries().items()
    }
