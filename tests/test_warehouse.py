"""Tests for the warehouse model's business rules, using small, hand-checkable datasets."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest

from shiftlake.operators import joins
from shiftlake.sources.schemas import SchemaError
from shiftlake.warehouse import queries
from shiftlake.warehouse.fact import (
    build_as_of_fact,
    build_dimension,
    build_fact,
    build_latest_fact,
)
from shiftlake.warehouse.register import (
    ATTRIBUTES,
    register_history,
    snapshot_changes,
    standardize_register,
)
from shiftlake.warehouse.staffing import standardize_staffing
from tests.records import (
    APRIL,
    JANUARY,
    JULY,
    entry,
    record,
    make_register_df,
    make_staffing_df,
)
from tests.support import make_df, collect_sorted_rows


def test_null_hours_and_census_default_to_zero_and_ratio_requires_positive_census(
    spark,
):
    staffing_df = make_staffing_df(
        spark,
        record(census=10, hrs_rn=None, hrs_lpn=5.0, hrs_cna=20.0, hrs_admin=99.0),
        record(census=None, hrs_rn=8.0),
        record(census=-2, hrs_rn=-8.0),
    )
    assert collect_sorted_rows(
        staffing_df, "mds_census", "total_nurse_hours", "nurse_to_patient_ratio"
    ) == [
        (-2, -8.0, None),
        (0, 8.0, None),
        (10, 25.0, 2.5),
    ]


def test_record_with_invalid_date_is_kept_with_null_month(spark):
    staffing_df = make_staffing_df(
        spark, record(day="02/29/2024"), record(day="02/30/2024")
    )
    assert collect_sorted_rows(staffing_df, "work_date", "year_month") == [
        (None, None),
        (dt.date(2024, 2, 29), "2024-02"),
    ]


def test_standardize_register_renames_csv_headers_and_preserves_values(spark):
    headers = [
        "CMS Certification Number (CCN)",
        "provider name",
        "Number of Certified Beds",
    ]
    raw_df = make_df(spark, "a b c d", [("101", " Oak ", " 90 ", "1")]).toDF(
        *headers, "Tel."
    )
    assert standardize_register(raw_df).first().asDict() == {
        "ccn": "101",
        "provider_name": " Oak ",
        "certified_beds": " 90 ",
        "Tel.": "1",
    }


def test_schema_error_names_missing_and_conflicting_columns(spark):
    staffing_df = make_staffing_df(spark)
    register_df = make_register_df(spark)
    with pytest.raises(SchemaError, match="cms_certification_number_ccn"):
        standardize_register(register_df.select("provider_name"))
    with pytest.raises(SchemaError, match="hrs_lpn"):
        standardize_staffing(staffing_df.select("provnum", "workdate"))
    with pytest.raises(SchemaError, match="provider_city"):
        build_fact(
            staffing_df.withColumnRenamed("hrs_admin", "provider_city"), register_df
        )


def test_fact_left_joins_all_matching_register_rows(spark):
    staffing_df = make_staffing_df(
        spark, record("1", census=45), record("2"), record(None)
    )
    register_df = make_register_df(
        spark,
        entry("000001", beds=" 90 "),
        entry("000001", beds="30", load=APRIL),
        entry("000001", beds="0", load=JULY),
        entry("2"),
        entry(None),
    )
    fact_df = build_fact(staffing_df, register_df)
    assert collect_sorted_rows(
        fact_df, "ccn", "certified_beds", "bed_utilization_rate"
    ) == [
        (None, None, None),
        ("000001", " 90 ", 0.5),
        ("000001", "0", None),
        ("000001", "30", 1.5),
        ("000002", None, None),
    ]


@pytest.mark.parametrize(
    "absent",
    [columns for size in (1, 2, 3) for columns in combinations(ATTRIBUTES, size)],
)
def test_optional_register_columns_can_be_missing(spark, absent):
    staffing_df = make_staffing_df(spark, record())
    register_df = make_register_df(spark, entry()).drop(*absent)
    fact_df = build_fact(staffing_df, register_df)
    dim_df = build_dimension(staffing_df, register_df)
    assert dict(fact_df.dtypes)["bed_utilization_rate"] == "double"
    assert (fact_df.first().bed_utilization_rate is None) == (
        "certified_beds" in absent
    )
    assert list(dim_df.first().asDict()) == [
        "ccn",
        *(c for c in ATTRIBUTES if c not in absent),
    ]


def test_dimension_selects_one_whole_row_per_facility_from_latest_load(spark):
    staffing_df = make_staffing_df(
        spark, record("1"), record("01"), record("2"), record(None)
    )
    register_df = make_register_df(
        spark,
        entry(name="Older", state="QB"),
        entry(name=None, state="AA", load=APRIL),
        entry(name="Birch", state="QB", load=APRIL),
        entry(name="Ash", state=None, load=APRIL),
        entry("000009"),
    )
    assert collect_sorted_rows(build_dimension(staffing_df, register_df)) == [
        (None, None, None, None),
        ("000001", "Ash", None, "100"),
        ("000002", None, None, None),
    ]


def test_latest_fact_keeps_distinct_records_from_latest_load_per_day(spark):
    staffing_df = make_staffing_df(
        spark,
        record(hrs_rn=1.0, load=APRIL),
        record(hrs_rn=2.0, load=JULY),
        record(hrs_rn=2.0, load=JULY),
        record(hrs_rn=3.0, load=JULY),
        record(hrs_rn=4.0, load=APRIL, day="03/02/2024"),
        record(hrs_rn=5.0, day="never"),
    )
    register_df = make_register_df(
        spark, entry(name="Old"), entry(name="New", load=APRIL)
    )
    fact_df = build_latest_fact(staffing_df, register_df)
    assert collect_sorted_rows(fact_df, "hrs_rn", "provider_name") == [
        (2.0, "New"),
        (3.0, "New"),
        (4.0, "New"),
    ]


@pytest.mark.parametrize("rows_per_slice", [joins.ROWS_PER_SLICE, 3, 1])
def test_latest_fact_handles_edge_cases_identically_with_and_without_skew(
    spark, as_if_large, monkeypatch, rows_per_slice
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", rows_per_slice)
    staffing_df = make_staffing_df(
        spark,
        record(hrs_rn=1.0, load=None),
        record(hrs_rn=2.0),
        record(hrs_rn=2.0, hrs_admin=0.0),
        record("1", hrs_rn=2.0),
        *[record(hrs_rn=None, census=None, load=None, day="03/02/2024")] * 2,
        *[record(hrs_rn=float("nan"), day="03/03/2024")] * 2,
        *(record(hrs_rn=zero, day="03/04/2024") for zero in (-0.0, 0.0)),
        *(
            record(hrs_rn=3.0, day="03/05/2024", load=load_date)
            for load_date in (APRIL, "2024-4-5", JANUARY)
        ),
        record("2", hrs_rn=4.0, load=None),
        record(None),
        record(day=None),
    )
    register_df = make_register_df(spark, entry(), entry(), entry(None))
    fact_df = build_latest_fact(staffing_df, register_df)
    assert collect_sorted_rows(
        fact_df.selectExpr("string(hrs_rn)", "provider_name")
    ) == [
        *((hours, "Oak") for hours in (None, "0.0", "2.0", "2.0", "2.0", "3.0", "3.0")),
        ("4.0", None),
        ("NaN", "Oak"),
    ]
    assert fact_df.columns == [
        *staffing_df.columns,
        *ATTRIBUTES,
        "bed_utilization_rate",
    ]


def test_distinct_strings_never_parse_to_same_work_date(spark):
    # Synthetic inputs: mutate every pair of character positions in a date string.
    base_date = "03/01/0202"
    replacement_chars = "0123 +-T.:/\t\0"
    date_strings = {
        f"{base_date[:i]}{first_char}{base_date[i + 1 : j]}{second_char}{base_date[j + 1 :]}"
        for i, j in combinations(range(len(base_date)), 2)
        for first_char in replacement_chars
        for second_char in replacement_chars
    }
    staffing_df = make_staffing_df(
        spark, *(record(day=date_str) for date_str in date_strings)
    )
    parsed_dates = collect_sorted_rows(
        staffing_df.dropna(subset="work_date"), "work_date"
    )
    assert len(parsed_dates) == len(set(parsed_dates)) > 1


def test_latest_fact_handles_empty_staffing_or_register(spark):
    assert build_latest_fact(
        make_staffing_df(spark), make_register_df(spark, entry())
    ).isEmpty()
    fact_df = build_latest_fact(
        make_staffing_df(spark, record()), make_register_df(spark)
    )
    assert collect_sorted_rows(fact_df, "ccn", "provider_name") == [("000001", None)]


def test_as_of_fact_never_uses_a_later_snapshot(spark):
    work_dates = ["never", "01/04/2024", "01/05/2024", "04/04/2024", "04/05/2024"]
    staffing_df = make_staffing_df(
        spark, *(record(day=work_date) for work_date in work_dates)
    )
    register_df = make_register_df(
        spark, entry(beds="10", load=JANUARY), entry(beds="20", load=APRIL)
    )
    fact_rows = collect_sorted_rows(
        build_as_of_fact(staffing_df, register_df), "work_date", "certified_beds"
    )
    assert [beds for _, beds in fact_rows] == [None, None, "10", "10", "20"]


def test_register_history_creates_version_for_every_change_including_reverts(spark):
    beds_by_load = {JANUARY: "10", "2024-02-05": "10", APRIL: None, JULY: "10"}
    register_df = make_register_df(
        spark,
        *(entry(beds=beds, load=load_date) for load_date, beds in beds_by_load.items()),
    )
    january, april, july = map(dt.date.fromisoformat, (JANUARY, APRIL, JULY))
    assert collect_sorted_rows(
        register_history(register_df).drop("ccn", "provider_name", "facility_state")
    ) == [
        (1, "10", january, april, False),
        (2, None, april, july, False),
        (3, "10", july, None, True),
    ]


def test_facility_missing_from_one_snapshot_is_removed_then_added(spark):
    register_df = make_register_df(
        spark, entry(), entry(None, load=APRIL), entry(name="Elm", load=JULY)
    )
    assert collect_sorted_rows(snapshot_changes(register_df)) == [
        (APRIL, "000001", "removed", []),
        (JULY, "000001", "added", []),
    ]


@pytest.mark.parametrize(
    ("preview", "table"),
    [
        (queries.preview_fact, queries.fact_staffing_daily),
        (queries.preview_dim, queries.dim_facility),
        (queries.preview_quality, queries.quality_measures),
    ],
)
def test_preview_returns_ten_table_rows_with_same_schema(
    spark, awkward_dir, preview, table
):
    preview_df = preview(spark, awkward_dir)
    full_df = table(spark, awkward_dir)
    row_counts = Counter(preview_df.collect())
    assert preview_df.dtypes == full_df.dtypes
    assert row_counts.total() == 10
    assert row_counts <= Counter(full_df.collect())
