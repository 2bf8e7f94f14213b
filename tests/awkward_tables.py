"""Small input tables with hot keys, ties, duplicates, nulls and malformed text.

All content, including the corrupted files, is synthetic test data.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
from collections.abc import Iterator
from pathlib import Path

from shiftlake.sources import schemas
from shiftlake.sources.schemas import FEEDS, Feed
from tests.support import write_input

HOT_FACILITY = "900001"
FACILITIES = [f"{number:06d}" for number in range(101, 131)] + [
    "01A193",
    "000000",
    HOT_FACILITY,
]
FIRST_DAY = dt.date(2024, 3, 1)
STAFFING_LOADS = [f"2024-{month:02d}-05" for month in range(4, 11)]
SNAPSHOT_LOADS = ["2024-01-05", "2024-04-10", "2024-06-05", "2024-08-05"]

_EDGE_CASE_CCNS = [
    None,
    "",
    "101",
    "0001019",
    "01a193",
    " 00102",
    "N/A",
    "é00101",
    "😀",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "4/1/2024",
    "04/01/2024 ",
    "04/01/2024\n",
    "2024-04-01",
    "02/30/2024",
]
_EDGE_CASE_DATES += [
    "02/29/2023",
    "02/29/2024",
    "13/01/2024",
    "01/01/1900",
    "12/31/2099",
    "01/01/0000",
]
_NAMES = [
    "Oak Manor",
    "oak  manor ",
    "OAK MANOR",
    "Oak Manors",
    "Óak Manor",
    "Elm",
    "El",
    "😀 Elm",
]
_NAMES += ['The "Pines", Inc.', "Ｚ Home", "", " ", None]
_CITIES = ["Big", " BIG", "big", "Évry", "Far", "", None]
_BEDS = [
    "90",
    "100",
    " 80 ",
    "60.0",
    "0",
    "-1",
    "N/A",
    "90 beds",
    "90d",
    "NaN",
    "",
    None,
]
_FILE_NAMES = [
    "{} & Co (East).csv",
    "_{}.csv",
    ".{}.csv",
    "{} 10:30.csv",
    "{}%20[1]*.csv",
]
_FILE_NAMES += ["{}é+.csv.gz", "{}.csv", "{}=x.csv"]
_TIMESTAMPS = [
    "2024-11-01T00:00:00.000Z",
    "2024-11-01T00:00:00Z",
    "2024-11-03T09:00:00.000Z",
]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    expected_files = list(_generate_expected_files(rng))
    listing = list(_generate_listing(rng, expected_files))
    tables = {
        schemas.RAW_STAFFING: _generate_staffing(rng),
        schemas.RAW_REGISTER: _generate_register(rng),
        schemas.RAW_QUALITY: _generate_quality(rng),
        schemas.EXPECTED_FILES: expected_files,
        schemas.SOURCE_LISTING: listing,
        schemas.SOURCE_FILES: _generate_file_contents(rng, expected_files, listing),
        schemas.INGEST_CONTROL: _generate_saved_timestamps(rng, expected_files),
        schemas.LISTING_POLLS: _generate_polls(rng, expected_files),
        schemas.JOB_EVENTS: _generate_job_events(rng),
    }
    for table, rows in tables.items():
        rows = list(rows)
        rng.shuffle(rows)
        write_input(output_dir, table, rows, files=3)


def _generate_hours(rng: random.Random, mean_hours: float) -> float | None:
    """Generate hours rounded to the nearest quarter, so float sums are exact in any order."""
    hours = round(mean_hours * rng.uniform(0.7, 1.3) * 4) / 4
    return rng.choices([hours, None, 0.0, -hours, 10 * hours], [92, 3, 3, 1, 1])[0]


def _generate_staffing(rng: random.Random) -> Iterator[dict]:
    for index, facility in enumerate(FACILITIES):
        for offset in range(10 if index % 11 == 3 else 100):
            day = FIRST_DAY + dt.timedelta(days=offset)
            if rng.random() < 0.05 or (
                index % 5 == 0 and 30 <= offset < 34 + index // 2
            ):
                continue
            for _ in range(
                15 if facility == HOT_FACILITY else rng.choice([1, 1, 1, 2])
            ):
                workdate = (
                    f"{day:%m/%d/%Y}"
                    if rng.random() > 0.03
                    else rng.choice(_EDGE_CASE_DATES)
                )
                census = rng.choices(
                    [40 + 2 * index, 90, 0, -1, None], [80, 9, 4, 2, 5]
                )[0]
                delay_months = rng.choices([0, 1, 3], [8, 1, 1])[0]
                row = {
                    "provnum": (
                        facility if rng.random() > 0.03 else rng.choice(_EDGE_CASE_CCNS)
                    ),
                    "workdate": workdate,
                    "mdscensus": census,
                    "hrs_rn": _generate_hours(rng, 30),
                    "hrs_lpn": _generate_hours(rng, 50),
                    "hrs_cna": _generate_hours(rng, 130 + 40 * (offset > 45)),
                    "hrs_rn_ctr": _generate_hours(rng, 3),
                    "hrs_cna_ctr": _generate_hours(rng, 9),
                    "hrs_admin": _generate_hours(rng, 8),
                    "load_date": STAFFING_LOADS[day.month - 3 + delay_months],
                }
                if index % 8 == 1:
                    row |= {
                        "mdscensus": 50,
                        "hrs_rn": 0.0,
                        "hrs_lpn": 25.0,
                        "hrs_cna": 100.0,
                    }
                yield from [row] * rng.choices([1, 2], [19, 1])[0]


def _generate_register(rng: random.Random) -> Iterator[dict]:
    unregistered_ccns = set(FACILITIES[:2])
    ccns_without_staffing = [f"7000{n:02d}" for n in range(20)]
    for ccn in [*FACILITIES, *ccns_without_staffing, "101", "", None, None]:
        row = {}
        for load_date in SNAPSHOT_LOADS:
            for _ in range(
                0 if ccn in unregistered_ccns else rng.choice([0, 1, 1, 1, 1, 3])
            ):
                if not row or rng.random() < 0.4:
                    row = {
                        "provider_name": rng.choice([*_NAMES, *[f"Home {ccn}"] * 12]),
                        "provider_address": rng.choice(
                            [f"{rng.randrange(150)} Rd", " ", None]
                        ),
                        "provider_city": rng.choice(_CITIES),
                        "provider_state": rng.choice(
                            ["QB", "QB", "QB", "QD", "qb", "", None]
                        ),
                        "number_of_certified_beds": rng.choice(_BEDS),
                        "remarks": rng.choice(
                            [None, 'a, "b"\r\nc\\', "x\ry", "\n", "#" * 5000]
                        ),
                    }
                yield {
                    **row,
                    "cms_certification_number_ccn": ccn,
                    "load_date": load_date,
                }


def _generate_quality(rng: random.Random) -> Iterator[dict]:
    def generate_score() -> float | None:
        return rng.choice([None, 0.0, 1.5, 2.25, round(rng.uniform(0, 30), 3)])

    for ccn in [*FACILITIES[3:], "700001", None]:
        for code in ["611", "612", "constant", "", None]:
            for load_date in rng.choices(SNAPSHOT_LOADS, k=rng.randrange(5)):
                yield {
                    "cms_certification_number_ccn": ccn,
                    "measure_code": code,
                    "adjusted_score": 4.0 if code == "constant" else generate_score(),
                    "observed_score": generate_score(),
                    "expected_score": generate_score(),
                    "footnote": rng.choice([None, "", "too few, withheld"]),
                    "load_date": load_date,
                }
    yield {
        "measure_code": "no facility",
        "adjusted_score": 1.0,
        "load_date": SNAPSHOT_LOADS[0],
    }


def _generate_expected_files(rng: random.Random) -> Iterator[dict]:
    for index in range(90):
        yield {
            "file_name": rng.choice(_FILE_NAMES).format(index),
            "folder_id": "hot" if index % 3 == 0 else f"folder {index % 20}",
            "raw_prefix": rng.choice(FEEDS).prefix,
            "file_order": rng.randrange(3),
        }


def _generate_listing(rng: random.Random, expected_files: list[dict]) -> Iterator[dict]:
    positions = iter(rng.sample(range(10_000), 1000))
    for file in expected_files:
        name = file["file_name"]
        folder = file["folder_id"]
        for copy_index in range(rng.choice([0, 1, 1, 2, 3])):
            parent_choices = [
                [folder],
                [folder, folder],
                [None, "other", folder],
                ["other"],
                [],
                None,
            ]
            yield {
                "list_pos": next(positions),
                "file_id": f"id {name} {copy_index % 2}",
                "file_name": rng.choices([name, name.upper()], [12, 1])[0],
                "modified_time": rng.choice(_TIMESTAMPS),
                "parents": rng.choices(parent_choices, [20, 2, 2, 1, 1, 1])[0],
                "trashed": rng.random() < 0.08,
            }


def _generate_file_contents(
    rng: random.Random, expected_files: list[dict], listing: list[dict]
) -> Iterator[dict]:
    listed_ids = {entry["file_id"] for entry in listing}
    for file in expected_files:
        feed = next(feed for feed in FEEDS if feed.prefix == file["raw_prefix"])
        for file_id in (
            f"id {file['file_name']} {copy_index}" for copy_index in range(2)
        ):
            if file_id in listed_ids and (
                file["folder_id"] == "hot" or rng.random() > 0.08
            ):
                invalid_contents = [
                    "",
                    "\N{BYTE ORDER MARK}",
                    "\r\n\n",
                    "moved to the new portal\nsorry",
                ]
                text = (
                    _generate_csv_text(rng, feed)
                    if rng.random() > 0.12
                    else rng.choice(invalid_contents)
                )
                yield {"file_id": file_id, "csv_text": text}


def _generate_csv_text(rng: random.Random, feed: Feed) -> str:
    extra_headers = ["batch", "size.mb", "load_date", "", "odd`name", feed.key_header]
    headers = [feed.header_of(field.name) for field in feed.delivered_fields]
    headers = [name for name in headers if rng.random() > 0.1] + rng.sample(
        extra_headers, 2
    )
    rng.shuffle(headers)

    def generate_value(header: str) -> str:
        choices_by_header = {
            feed.key_header: [*FACILITIES[:6], "101", ""],
            "workdate": ["10/01/2024", "10/02/2024", "04/15/2024", "10/3/2024", ""],
            "batch": ["1", " +22 ", ""],
            "size.mb": ["1", "-2.50", "1234567890123456789"],
            "load_date": ["", " "],
        }
        default_choices = [
            "50",
            " 12.5 ",
            "7,5",
            "n/a",
            "",
            "-3",
            "1e2",
            'a "b",\r\nc',
            "é\\",
            " x ",
        ]
        return rng.choice(choices_by_header.get(header, default_choices))

    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
    buffer.write(rng.choice(["", "", "\N{BYTE ORDER MARK}", line_ending]))
    writer.writerow(
        rng.choice([name, name.upper(), f" {name.title()} "]) for name in headers
    )
    for _ in range(rng.choice([0, 3, 12])):
        record = [generate_value(header) for header in headers]
        record_variants = [record, record[1:], [*record, ""], [], [" "]]
        writer.writerow(rng.choices(record_variants, [9, 1, 1, 1, 1])[0])
    return buffer.getvalue().removesuffix(rng.choice(["", line_ending]))


def _generate_saved_timestamps(
    rng: random.Random, expected_files: list[dict]
) -> Iterator[dict]:
    names = [file["file_name"] for file in rng.sample(expected_files, 60)]
    for name in [*names, 'old "é"\\\n😀.csv', ""]:
        yield {"file_name": name, "modified_time": rng.choice(_TIMESTAMPS)}


def _generate_polls(rng: random.Random, expected_files: list[dict]) -> Iterator[dict]:
    names = [file["file_name"] for file in expected_files[:40]] + ["not expected.csv"]
    positions = iter(rng.sample(range(10_000), 2000))
    for poll_index in range(9):
        polled_at = dt.datetime(2024, 11, 5, 17, tzinfo=dt.UTC) + dt.timedelta(
            hours=12 * poll_index
        )
        for name in rng.choices(names, k=45) + [names[0]] * 25:
            yield {
                "list_pos": (position := next(positions)),
                "polled_at": polled_at,
                "file_id": f"id {position}",
                "file_name": name,
                "modified_time": rng.choice(_TIMESTAMPS),
            }


def _generate_job_events(rng: random.Random) -> Iterator[dict]:
    states = ["RUNNING", "SUCCEEDED", "SUCCEEDED", "FAILED", "FAILED", "TIMEOUT"]
    states += ["failed", "FAILED "]
    for event_id in range(400):
        event = {
            "event_id": event_id,
            "event_time": dt.datetime(2024, 9, rng.randint(1, 30), 5, tzinfo=dt.UTC),
            "job_name": rng.choice(["hot", "hot", "Hot", f"job {event_id % 30}"]),
            "job_run_id": f"run {event_id // 2}",
            "run_state": rng.choice(states),
            "message": rng.choice([None, "", "line one\nline two"]),
        }
        yield from [event] * rng.choices([1, 2, 40], [40, 8, 1])[0]
