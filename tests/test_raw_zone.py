"""Tests for landing, listing and reading raw files. All file content is synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shiftlake.functions import csv_text
from shiftlake.ingestion.csv_files import read_feed
from shiftlake.plans.lake import Lake
from shiftlake.sources import csv_pieces
from shiftlake.sources.raw_zone import LandedFiles, checked_load_date, land_files
from shiftlake.sources.schemas import RAW_REGISTER, RAW_STAFFING
from shiftlake.sources.tables import read_table
from tests.support import read_files, make_df, write_files, collect_sorted_rows

STAFFING_LOAD_PREFIX = "raw/pbj/load_date=2024-11-05"
REGISTER_LOAD_PREFIX = "raw/provider/load_date=2024-11-05"


def land_raw_files(spark, root, files: dict[str, bytes]):
    return land_files(
        make_df(spark, "landed_key content", list(files.items())), str(root)
    )


def test_landing_preserves_bytes_and_special_file_names(spark, tmp_path):
    names = ["a & b (1).csv", "_hidden.csv", "10:30 [x]*%20.csv", "é.csv.gz"]
    content = b"\xef\xbb\xbfa\r\n\xff"
    files = {
        f"{STAFFING_LOAD_PREFIX}/{name}": content * n for n, name in enumerate(names)
    }
    root = tmp_path / "my lake"
    assert dict(collect_sorted_rows(land_raw_files(spark, root, files))) == {
        key: len(files[key]) for key in files
    }
    assert read_files(root) == files
    listing = LandedFiles(spark, str(root)).listing()
    assert collect_sorted_rows(listing, "raw_prefix", "load_date", "file_name") == [
        ("raw/pbj/", "2024-11-05", name) for name in sorted(names)
    ]


def test_landing_existing_key_overwrites_only_that_file(spark, tmp_path):
    target_key = f"{STAFFING_LOAD_PREFIX}/one.csv"
    other_key = f"{STAFFING_LOAD_PREFIX}/other.csv"
    land_raw_files(spark, tmp_path, {target_key: b"old and long", other_key: b"stays"})
    land_raw_files(spark, tmp_path, {target_key: b"new"})
    assert read_files(tmp_path) == {target_key: b"new", other_key: b"stays"}


def test_landing_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PySparkException, match="not a plain path"):
        land_raw_files(spark, tmp_path / "lake", {"raw/../../escaped.csv": b"x"})
    assert read_files(tmp_path) == {}


def test_load_date_is_validated_and_defaults_to_today():
    before = dt.datetime.now(dt.UTC).date().isoformat()
    assert (
        before <= checked_load_date(None) <= dt.datetime.now(dt.UTC).date().isoformat()
    )
    with pytest.raises(ValueError):
        checked_load_date("2024-02-30")


def test_resolves_columns_from_header_and_load_date_from_partition(spark, tmp_path):
    write_files(
        tmp_path,
        {
            f"{STAFFING_LOAD_PREFIX}/a.csv": 'Hrs_RN, PROVNUM ,hrs_rn\r\n"7,5",001,9\r\n2,002,9\r\nshort',
            f"{STAFFING_LOAD_PREFIX}/no key.csv": "hrs_rn\n1",
            "raw/pbj/load_date=2024-10-05/a.csv": "provnum\n003",
        },
    )

    def read_rows(load_date: str | None) -> list[tuple]:
        splits = LandedFiles(spark, str(tmp_path), load_date).read(RAW_STAFFING)
        return collect_sorted_rows(
            read_feed(splits, RAW_STAFFING), "provnum", "hrs_rn", "load_date"
        )

    november_rows = [("001", None, "2024-11-05"), ("002", 2.0, "2024-11-05")]
    assert read_rows("2024-11-05") == november_rows
    assert read_rows(None) == [*november_rows, ("003", None, "2024-10-05")]


def test_read_fails_if_file_is_replaced_after_listing(spark, tmp_path):
    write_files(tmp_path, {f"{STAFFING_LOAD_PREFIX}/a.csv": "provnum\n001"})
    landed_files = LandedFiles(spark, str(tmp_path))
    write_files(tmp_path, {f"{STAFFING_LOAD_PREFIX}/a.csv": "provnum\n000002\n"})
    with pytest.raises(PySparkException, match="was replaced"):
        landed_files.read(RAW_STAFFING).collect()


@pytest.mark.parametrize("piece_bytes", [20, 61, 400])
def test_splitting_file_preserves_all_records(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", piece_bytes)
    rng, buffer = random.Random(8), io.StringIO()
    tokens = ["é", ",", '"', "\n", "\r\n", "a", "\n" * 150]
    records = [
        (f"{n:06d}", "x" + "".join(rng.choices(tokens, k=n % 6))) for n in range(150)
    ]
    buffer.write("\N{BYTE ORDER MARK}\n")
    csv.writer(buffer).writerows([(RAW_REGISTER.key_header, "Remarks"), *records])
    write_files(tmp_path, {f"{REGISTER_LOAD_PREFIX}/large.csv": buffer.getvalue()})

    splits = LandedFiles(spark, str(tmp_path)).read(RAW_REGISTER)
    assert (
        collect_sorted_rows(
            read_feed(splits, RAW_REGISTER), RAW_REGISTER.key_column, "remarks"
        )
        == records
    )
    header_fits = piece_bytes > 50
    assert splits.count() > 20 if header_fits else splits.count() == 1


@pytest.mark.parametrize("piece_bytes", [9, 16, 53])
def test_split_and_unsplit_reads_match_for_any_quoting(
    spark, tmp_path, monkeypatch, piece_bytes
):
    rng = random.Random(piece_bytes)
    tokens = [
        '6" ramp',
        '"',
        '""',
        ',"two\nlines"',
        ',"a ""b"""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "é",
    ]
    headers = ["a,b\n", '\N{BYTE ORDER MARK}"a\n"\n', '"a,b\n']
    texts = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=n % 60)) for n in range(400)
    ]
    write_files(
        tmp_path / STAFFING_LOAD_PREFIX,
        {f"{n}.csv": text for n, text in enumerate(texts)},
    )

    def read_records() -> list[tuple]:
        splits = LandedFiles(spark, str(tmp_path)).read(RAW_STAFFING)
        records_col = csv_text.records(F.col("content").cast("string"))
        rows = collect_sorted_rows(splits.select("file_name", "offset", records_col))
        return [(name, lines[0], line) for name, _, lines in rows for line in lines[1:]]

    unsplit_records = read_records()
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", piece_bytes)
    assert read_records() == unsplit_records


@pytest.mark.parametrize("stray", ['6" ramp', '"never closed'])
def test_unmatched_quote_does_not_skew_split_sizes(spark, tmp_path, monkeypatch, stray):
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", 101)
    text = f"provnum,note\n000001,{stray}\n" + '000002,""\n' * 300
    write_files(tmp_path / STAFFING_LOAD_PREFIX, {"large.csv": text})
    splits = LandedFiles(spark, str(tmp_path)).read(RAW_STAFFING)
    assert max(len(split.content) for split in splits.collect()) < 130
    assert read_feed(splits, RAW_STAFFING).count() == 301


def test_validation_counts_split_file_once_and_quarantines_bad_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", 64)
    write_files(
        tmp_path / STAFFING_LOAD_PREFIX,
        {
            "large.csv": "provnum,hrs_rn\n" + "000001,8\n" * 40 + "short\n" + "1,2,3",
            "empty.csv": "",
            "letter.csv": "Dear all, the file follows",
        },
    )
    validation_df = Lake(spark, str(tmp_path)).validate("2024-11-05").drop("raw_prefix")
    assert collect_sorted_rows(validation_df) == [
        ("empty.csv", "empty", None, None),
        ("large.csv", "accepted", 40, 2),
        ("letter.csv", "no_key", None, None),
    ]
    bad_records, rejected_files = (
        read_table(spark, str(tmp_path / "quarantine/2024-11-05" / name))
        for name in ("bad_records", "rejected_files")
    )
    assert collect_sorted_rows(bad_records, "file_name", "record") == [
        ("large.csv", "1,2,3"),
        ("large.csv", "short"),
    ]
    assert collect_sorted_rows(rejected_files, "file_name") == [
        ("empty.csv",),
        ("letter.csv",),
    ]


def test_discovery_registers_tables_and_replaces_them_on_rerun(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", 64)
    lake = Lake(spark, str(tmp_path))
    write_files(
        tmp_path, {f"{STAFFING_LOAD_PREFIX}/a.csv": "PROVNUM,Extra\n" + "001,7\n" * 30}
    )
    assert collect_sorted_rows(lake.discover("found").drop("raw_prefix")) == [
        ("extra", "bigint", 1, 30),
        ("provnum", "string", 1, 30),
    ]
    write_files(
        tmp_path, {"raw/pbj/load_date=2024-11-06/b.csv": "extra,provnum\n0.5,002"}
    )
    lake.discover("found")
    table = spark.table("found.raw_pbj")
    assert table.dtypes == [
        ("provnum", "string"),
        ("extra", "double"),
        ("load_date", "string"),
    ]
    assert collect_sorted_rows(table.distinct()) == [
        ("001", 7.0, "2024-11-05"),
        ("002", 0.5, "2024-11-06"),
    ]
    for name in ("raw_pbj", "raw_provider", "raw_quality"):
        columns = spark.catalog.listColumns(f"found.{name}")
        assert [column.name for column in columns if column.isPartition] == [
            "load_date"
        ]
