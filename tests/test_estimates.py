"""Tests that compare sketch-based estimates with exact results."""

from __future__ import annotations

import pytest

from shiftlake.audits.queries import approx_heavy_keys, approx_reporting_facilities
from shiftlake.sources.schemas import RAW_STAFFING
from shiftlake.trends.overall import PERCENTILES
from shiftlake.trends.queries import approx_ratio_percentiles
from tests.records import record
from tests.support import sample_data_dir, run_sql_to_pandas, write_input


@pytest.fixture(scope="module", params=["awkward", "sample", "many facilities"])
def data_dir(request, awkward_dir, tmp_path_factory) -> str:
    if request.param != "many facilities":
        return awkward_dir if request.param == "awkward" else sample_data_dir("sf0.01")
    # Far more facilities than a sketch can track, plus a heavy key with just 2% of the records.
    input_dir = tmp_path_factory.mktemp("many")
    records = (
        record("HEAVY1" if n % 50 == 0 else str(n), hrs_rn=n / 4)
        for n in range(100_000)
    )
    write_input(input_dir, RAW_STAFFING, records, files=7)
    return str(input_dir)


def test_percentiles_are_observed_ratios_within_half_percent_rank_error(
    spark, data_dir
):
    exact = run_sql_to_pandas(
        "SELECT coalesce(year_month, '') AS month, nurse_to_patient_ratio AS ratio "
        "FROM staffing WHERE ratio IS NOT NULL",
        data_dir,
    )
    months = approx_ratio_percentiles(spark, data_dir).fillna("").collect()
    assert sorted(month.year_month for month in months) == sorted(set(exact.month))
    for month in months:
        ratios = exact.ratio[exact.month == month.year_month]
        assert month.row_count == len(ratios)
        for name, quantile in PERCENTILES.items():
            assert (ratios == month[name]).any()
            assert (ratios < month[name]).mean() <= quantile + 0.005
            assert (ratios <= month[name]).mean() >= quantile - 0.005


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql_to_pandas(
        "SELECT period, count(*) AS row_count, count(DISTINCT ccn) AS facilities, "
        "       count(DISTINCT (ccn, work_date)) AS facility_days "
        "FROM (SELECT *, unnest([year_month, year_month[:5] || 'Q' || quarter(work_date), 'all']) "
        "      AS period FROM dated) GROUP BY period",
        data_dir,
    ).set_index("period")
    periods = approx_reporting_facilities(spark, data_dir).collect()
    assert sorted(row.period for row in periods) == sorted(exact.index)
    for row in periods:
        assert row.row_count == exact.row_count[row.period]
        for name in ("facilities", "facility_days"):
            assert row[name] == pytest.approx(exact[name][row.period], rel=0.05, abs=2)


def test_heavy_keys_include_all_at_two_percent_and_none_below_one_percent(
    spark, data_dir
):
    exact = run_sql_to_pandas(
        "SELECT load_date, ccn, count(*) AS n, "
        "       sum(n) OVER (PARTITION BY load_date)::BIGINT AS total "
        "FROM staffing WHERE ccn IS NOT NULL GROUP BY load_date, ccn",
        data_dir,
    )
    estimates = approx_heavy_keys(spark, data_dir).toPandas()
    merged = exact.merge(estimates, "outer", on=["load_date", "ccn"], validate="1:1")
    matched = merged[merged.load_rows.notna()]
    unmatched = merged[merged.load_rows.isna()]
    assert len(matched) > 0
    assert (unmatched.n < 0.02 * unmatched.total).all()
    assert (matched.n >= 0.01 * matched.total).all()
    assert (matched.load_rows == matched.total).all()
    assert ((matched.estimated_rows - matched.n).abs() <= 0.01 * matched.total).all()
