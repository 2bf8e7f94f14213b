"""Check report and audit queries against hand-computed results on a small synthetic dataset."""

from __future__ import annotations

import datetime as dt
from hashlib import sha256

import pytest

from shiftlake.named_queries import discover_queries
from shiftlake.sources import schemas
from tests.records import APRIL, JANUARY, JULY, entry, record, score
from tests.support import write_input

FRIDAY, SATURDAY, MONDAY = (dt.date(2024, 3, day) for day in (1, 2, 11))
MARCH = "2024-03"
OAK = "000001"
ELM = "000002"
ASH = "000003"


def at(hours: int) -> dt.datetime:
    return dt.datetime(2024, 11, 5, tzinfo=dt.UTC) + dt.timedelta(hours=hours)


def rows_to_dicts(table: schemas.Table, *rows: tuple) -> list[dict]:
    return [dict(zip(table.schema.names, row)) for row in rows]


TABLES = {
    # The staffing ratios are 3 and 1 for Oak, 6 for Elm, and null for the last record.
    schemas.RAW_STAFFING: [
        record("1", hrs_rn=20.0, hrs_lpn=10.0, hrs_rn_ctr=5.0),
        record(OAK, day="03/02/2024", census=20, hrs_rn=0.0, hrs_cna=20.0, load=JULY),
        record(ELM, day="03/11/2024", hrs_rn=60.0),
        record("0000039", day="soon", census=None, hrs_rn=-4.0),
    ],
    # Oak's two register entries fan out the join, giving utilizations of 0.5, 0.25, 1 and 0.5.
    schemas.RAW_REGISTER: [
        entry(OAK, name="Old", state="ZZ", beds="20"),
        entry(OAK, name="Oak Home", beds="40", load=APRIL),
        entry(ELM, name=" oak  HOME", beds=""),
    ],
    schemas.RAW_QUALITY: [
        score(OAK, adjusted=9.0),
        score(OAK, adjusted=5.0, load=APRIL)
        | {"observed_score": 3.0, "expected_score": 2.0},
        score(OAK, measure="612") | {"observed_score": 1.0, "expected_score": 2.0},
        score(ELM, adjusted=3.0) | {"observed_score": 1.0, "expected_score": 0.0},
    ],
    schemas.EXPECTED_FILES: rows_to_dicts(
        schemas.EXPECTED_FILES,
        *((name, "f", "raw/pbj/", n) for n, name in enumerate("abcde")),
    ),
    schemas.SOURCE_LISTING: rows_to_dicts(
        schemas.SOURCE_LISTING,
        (1, "newer", "a", "9", ["f"], False),
        (2, "later", "a", "2", ["f", "f"], False),
        (3, "binned", "b", "1", ["f"], True),
        (4, "upper", "C ", "1", ["f"], False),
        (5, "moved", "d", "1", ["g", None], False),
    ),
    schemas.SOURCE_FILES: rows_to_dicts(
        schemas.SOURCE_FILES,
        (
            "later",
            ",".join([*schemas.RAW_STAFFING.schema.names[:-2], " Zip", "HRS_RN"]),
        ),
    ),
    schemas.INGEST_CONTROL: rows_to_dicts(
        schemas.INGEST_CONTROL, ("a", "1"), ("b", "1")
    ),
    schemas.LISTING_POLLS: rows_to_dicts(
        schemas.LISTING_POLLS,
        (1, at(5), "x", "a", "1"),
        (2, at(5), "y", "a", "2"),
        (3, at(17), "x", "a", "1"),
        (4, at(29), "z", "b", "1"),
        (5, at(41), "x", "a", "1"),
    ),
    schemas.JOB_EVENTS: rows_to_dicts(
        schemas.JOB_EVENTS,
        (1, at(0), "job", "r1", "RUNNING"),
        *[(2, at(1), "job", "r1", "FAILED")] * 2,
        (3, at(2), "job", "r2", "TIMEOUT"),
        (4, at(3), "job", "r3", "SUCCEEDED"),
        (5, at(4), "job", "r4", "FAILED"),
        (6, at(5), "job", "r5", "RUNNING"),
    ),
}
LANDED_KEY = "raw/pbj/load_date=2024-11-05/a"
REJECT_REASONS = ["bad_key", "bad_date", "negative_value"]
EXPECTED = {
    "ingest_listing": [
        ("f", "a", "later", "2", 2, 3),
        ("f", "C ", "upper", "1", 1, 3),
        ("g", "d", "moved", "1", 1, 1),
    ],
    "missing_file_causes": [
        ("b", "f", "trashed"),
        ("c", "f", "misnamed"),
        ("d", "f", "elsewhere"),
        ("e", "f", "not_delivered"),
    ],
    "source_header_drift": [("a", "raw/pbj/", ["hrs_medaide"], ["zip"], ["hrs_rn"])],
    "ingest_replay_polls": [
        ("a", at(5), "y", "2", LANDED_KEY, True),
        ("a", at(17), "x", "1", LANDED_KEY, False),
    ],
    "source_freshness": [
        ("a", 3, 1, 1, at(41), 2),
        ("b", 1, 3, 2, at(29), 1),
        *((name, 0, 4, 4, None, 0) for name in "cde"),
    ],
    "refresh_outages": [("job", 1, at(1), 2, 1, at(3)), ("job", 2, at(4), 1, 0, None)],
    "refresh_run_durations": [
        ("job", "r1", at(0), at(1), "FAILED", 3600.0),
        ("job", "r2", None, at(2), "TIMEOUT", None),
        ("job", "r3", None, at(3), "SUCCEEDED", None),
        ("job", "r4", None, at(4), "FAILED", None),
        ("job", "r5", at(5), None, "UNFINISHED", None),
    ],
    "kpi_cube": [
        ("state_month", "QB", MARCH, 5, 2.8, 0.5625, 160.0, 14.0),
        ("state", "QB", None, 5, 2.8, 0.5625, 160.0, 14.0),
        ("month", None, MARCH, 5, 2.8, 0.5625, 160.0, 14.0),
        *(
            (level, None, None, 1, None, None, -4.0, 0.0)
            for level in ("state_month", "state", "month")
        ),
        ("total", None, None, 6, 2.8, 0.5625, 156.0, 70 / 6),
    ],
    "utilization_bands": [
        (MARCH, "under_50", 1, 0.2, 3.0),
        (MARCH, "50_to_70", 2, 0.4, 2.0),
        (MARCH, "90_to_100", 1, 0.2, 1.0),
        (MARCH, "unknown", 1, 0.2, 6.0),
        (None, "unknown", 1, 1.0, None),
    ],
    "facility_scorecard": [
        (OAK, "Oak Home", "QB", 2.0, 0.5625, 2, 1, 1.0),
        (ELM, " oak  HOME", "QB", 6.0, None, 0, 0, None),
        (ASH, None, None, None, None, 0, 0, None),
    ],
    "census_trend": [
        ("QB", FRIDAY, 1, 10.0, 10.0),
        ("QB", SATURDAY, 1, 20.0, 15.0),
        ("QB", MONDAY, 1, 10.0, 10.0),
    ],
    "nurse_role_mix": [
        ("QB", MARCH, "rn", 80.0, 5.0, 8 / 11, 0.0625),
        ("QB", MARCH, "lpn", 10.0, 0.0, 1 / 11, 0.0),
        ("QB", MARCH, "cna", 20.0, 0.0, 2 / 11, 0.0),
        (None, None, "rn", -4.0, 0.0, None, None),
        *((None, None, role, 0.0, 0.0, None, None) for role in ("lpn", "cna")),
    ],
    "weekend_staffing_gap": [
        (OAK, 3.0, 1.0, 1 / 3, 0, 1),
        (ELM, 6.0, None, None, 0, 0),
    ],
    "staffing_quality_correlation": [
        ("611", 2, 4.0, 4.0, -1.0),
        ("612", 1, 2.0, 1.0, None),
    ],
    "staffing_quarantine": [
        ("0000039", "soon", APRIL, None, -4.0, None, None, REJECT_REASONS)
    ],
    "facility_key_audit": [
        (OAK, 2, 2, 3, 1, 0, 2, 2),
        (ELM, 1, 1, 1, 0, 0, 1, 1),
        (ASH, 1, 0, 0, 0, 1, 1, 0),
    ],
    "fact_reconciliation": [
        (MARCH, 3, 0, 2, 5, 110.0, 160.0),
        (None, 1, 1, 0, 1, -4.0, -4.0),
    ],
    "staffing_delivery_lag": [
        (MARCH, APRIL, 2, 30.0, 2 / 3),
        (MARCH, JULY, 1, 125.0, 1.0),
    ],
    "provider_name_collisions": [
        (OAK, "Oak Home", "oak home", 2, 1),
        (ELM, " oak  HOME", "oak home", 2, 1),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("tiny")
    for table, rows in TABLES.items():
        write_input(data_dir, table, rows)
    return str(data_dir)


def normalize_rows(rows) -> list[tuple]:
    rounded = (
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )
    return sorted(rounded, key=lambda row: list(map(str, row)))


def result(spark, query_name: str, data_dir) -> list[tuple]:
    rows = discover_queries()[query_name](spark, str(data_dir)).toArrow().to_pylist()
    return normalize_rows(row.values() for row in rows)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, tiny_dir, name):
    assert result(spark, name, tiny_dir) == normalize_rows(EXPECTED[name])


def test_column_profile(spark, tiny_dir):
    profile = result(spark, "raw_column_profile", tiny_dir)
    assert len(profile) == 2 * (11 + 8 + 9)
    assert set(profile) > {
        ("raw_pbj", APRIL, "provnum", 3, 0, 0, 1.0, 7.0),
        ("raw_pbj", APRIL, "hrs_rn", 3, 0, 0, -4.0, 60.0),
        ("raw_pbj", APRIL, "mdscensus", 3, 1, 0, 10.0, 10.0),
        ("raw_provider", JANUARY, "number_of_certified_beds", 2, 0, 1, 0.0, 2.0),
        ("raw_quality", APRIL, "footnote", 1, 1, 0, None, None),
    }


def test_audit_sample_selects_five_distinct_days_with_lowest_hashes(spark, tmp_path):
    days = [dt.date(2024, 3, day) for day in range(1, 9)]
    write_input(
        tmp_path,
        schemas.RAW_STAFFING,
        [record(day=f"{day:%m/%d/%Y}") for day in days * 2],
    )
    days.sort(key=lambda day: sha256(f"{OAK}|{day}".encode()).hexdigest())
    expected = [(OAK, rank, day, 8, 1.6) for rank, day in enumerate(days[:5], 1)]
    assert result(spark, "audit_sample", tmp_path) == expected
