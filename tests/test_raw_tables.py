"""Tests that queries and jobs handle column aliases and missing raw columns consistently."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shiftlake.plans.queries import etl_full_refresh
from shiftlake.reporting.queries import view_monthly_kpis
from shiftlake.sources.schemas import (
    RAW_QUALITY,
    RAW_REGISTER,
    RAW_STAFFING,
    SchemaError,
)
from shiftlake.streaming.queries import stream_provider_upsert
from shiftlake.warehouse.queries import provider_standardize
from tests.records import APRIL, JANUARY, entry, record, score
from tests.support import collect_sorted_rows, write_input


def write_register_files(input_dir: Path, *rows: dict) -> str:
    """Write one Parquet file per row, containing only that row's columns."""
    (table_dir := input_dir / "raw_provider.parquet").mkdir()
    for index, row in enumerate(rows):
        pq.write_table(pa.Table.from_pylist([row]), table_dir / f"{index}.parquet")
    return str(input_dir)


def test_register_accepts_source_headers_and_extra_columns(spark, tmp_path):
    source_row = {
        "CMS Certification Number (CCN)": "000002",
        "Provider Name": "Elm",
        "Number of Certified Beds": "90",
        "Zip Code": "01234",
        "load_date": APRIL,
    }
    register = provider_standardize(
        spark, write_register_files(tmp_path, entry(), source_row)
    )
    assert collect_sorted_rows(
        register, "ccn", "provider_name", "certified_beds", "Zip Code"
    ) == [
        ("000001", "Oak", "100", None),
        ("000002", "Elm", "90", "01234"),
    ]


def test_stream_upsert_handles_column_name_changes_between_loads(spark, tmp_path):
    input_dir = write_register_files(tmp_path)
    target = str(tmp_path / "current")
    assert stream_provider_upsert(spark, input_dir, target).collect() == []
    source_row = {
        "CMS Certification Number (CCN)": "000002",
        "Provider Name": "Elm",
        "load_date": APRIL,
    }
    for index, row in enumerate([entry(), source_row]):
        file = tmp_path / "raw_provider.parquet" / f"{index}.parquet"
        pq.write_table(pa.Table.from_pylist([row]), file)
        current_df = stream_provider_upsert(spark, input_dir, target)
    assert collect_sorted_rows(
        current_df, "ccn", "provider_name", "certified_beds"
    ) == [
        ("000001", "Oak", "100"),
        ("000002", "Elm", None),
    ]


@pytest.mark.parametrize("query", [provider_standardize, stream_provider_upsert])
def test_register_without_key_column_raises_schema_error(spark, tmp_path, query):
    input_dir = write_register_files(
        tmp_path, {"provider_name": "Oak", "load_date": APRIL}
    )
    with pytest.raises(SchemaError, match=RAW_REGISTER.key_column):
        query(spark, input_dir)


def test_beds_column_is_preserved_when_missing_from_one_load(spark, tmp_path):
    minimal_row = {RAW_REGISTER.key_column: "000001", "load_date": JANUARY}
    input_dir = write_register_files(
        tmp_path, minimal_row, entry(beds="40", load=APRIL)
    )
    write_input(tmp_path, RAW_STAFFING, [record()])
    write_input(tmp_path, RAW_QUALITY, [score()])
    refresh_row = (
        etl_full_refresh(spark, input_dir).filter("year_month = '2024-03'").first()
    )
    view_row = view_monthly_kpis(spark, input_dir).first()
    assert refresh_row.avg_utilization == view_row.avg_bed_utilization_rate == 0.25
