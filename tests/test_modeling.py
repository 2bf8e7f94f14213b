"""Tests for the models against ordinary least squares and on held-out weeks and days."""

from __future__ import annotations

import datetime as dt
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shiftlake.modeling import census_forecast, mix_adjustment, queries
from shiftlake.modeling.census_forecast import forecast_census
from shiftlake.modeling.expected_hours import expected_hours
from shiftlake.modeling.mix_adjustment import fit_mix_adjusted_trend
from shiftlake.modeling.peers import FEATURES, assign_peer_groups
from shiftlake.modeling.staffing_risk import predict_low_weeks
from shiftlake.named_queries import discover_queries
from shiftlake.warehouse.staffing import read_staffing
from tests.records import record, make_register_df, make_staffing_df
from tests.support import (
    make_df,
    collect_sorted_rows,
    sample_data_dir,
    run_sql_to_pandas,
)


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else sample_data_dir("sf0.01")


def perturb_from_day(staffing, column: str, start_date: dt.date):
    """Triple the column's values from ``start_date`` onward and repartition all rows."""
    factor = F.when(F.col("work_date") >= start_date, 3).otherwise(1)
    return staffing.withColumn(column, F.col(column) * factor).repartition(5)


def test_expected_hours_match_per_state_least_squares_fit(spark, data_dir):
    observations = run_sql_to_pandas(
        "SELECT ccn, facility_state, total_nurse_hours AS hours, 1 AS base, mdscensus, "
        "       mdscensus * (isodow(work_date) > 5)::INTEGER AS weekend "
        "FROM occupied JOIN dimension USING (ccn)",
        data_dir,
    )
    for _, group in observations.groupby("facility_state", dropna=False):
        design = group[["base", "mdscensus", "weekend"]].to_numpy(float)
        observations.loc[group.index, "fitted"] = (
            design @ np.linalg.lstsq(design, group.hours)[0]
        )
    expected = observations.groupby("ccn")[["base", "hours", "fitted"]].sum()
    actual = (
        queries.expected_hours_model(spark, data_dir)
        .toPandas()
        .set_index("ccn")
        .sort_index()
    )
    assert list(actual.index) == list(expected.index)
    np.testing.assert_allclose(
        actual[["row_count", "actual_hours", "expected_hours"]], expected
    )


def test_expected_hours_handles_rank_deficient_design_matrix(spark):
    staffing = make_staffing_df(
        spark, record("1", hrs_rn=20.0), record("2", hrs_rn=40.0)
    )
    fitted_df = expected_hours(staffing, make_register_df(spark))
    assert collect_sorted_rows(fitted_df, "expected_hours") == [(30.0,), (30.0,)]


def test_month_levels_match_least_squares_fit(spark, data_dir):
    panel = run_sql_to_pandas(
        "SELECT ccn, year_month, avg(nurse_to_patient_ratio) AS ratio FROM occupied GROUP BY ALL",
        data_dir,
    )
    months, facilities = (
        pd.get_dummies(panel[key], dtype=float) for key in ("year_month", "ccn")
    )
    coefficients = np.linalg.lstsq(np.hstack([months, facilities]), panel.ratio)[0]
    month_levels, facility_effects = np.split(coefficients, [months.shape[1]])
    actual = (
        queries.mix_adjusted_monthly_trend(spark, data_dir)
        .toPandas()
        .sort_values("year_month")
    )
    assert list(actual.year_month) == list(months.columns)
    assert list(actual.facilities) == list(months.sum())
    np.testing.assert_allclose(
        actual.plain_ratio, panel.groupby("year_month").ratio.mean()
    )
    np.testing.assert_allclose(
        actual.adjusted_ratio, month_levels + facility_effects.mean()
    )


def test_new_facility_does_not_shift_trend_and_disconnected_months_keep_their_level(
    spark,
):
    staffing = make_staffing_df(
        spark,
        record("1", day="01/01/2024", hrs_rn=20.0),
        record("1", day="02/01/2024", hrs_rn=20.0),
        record("2", day="02/01/2024", hrs_rn=60.0),
        record("3", day="07/01/2024", hrs_rn=90.0),
    )
    trend = collect_sorted_rows(
        fit_mix_adjusted_trend(staffing), "plain_ratio", "adjusted_ratio"
    )
    np.testing.assert_allclose(trend, [(2, 4), (4, 4), (9, 9)])


def test_recovers_levels_from_chained_months_with_mistyped_years(spark):
    levels = dict(zip([1, 224, 1900, 2024, 2204, 9999], [2.0, 5.0, 3.0, 4.0, 1.5, 6.0]))
    facility_specs = zip(pairwise(levels), [-1.0, 0.5, 0.0, 1.5, -1.0])
    records = [
        record(str(ccn), day=f"03/01/{year:04d}", hrs_rn=10 * (levels[year] + effect))
        for ccn, (years, effect) in enumerate(facility_specs)
        for year in years
    ]
    trend = (
        fit_mix_adjusted_trend(make_staffing_df(spark, *records))
        .toPandas()
        .sort_values("year_month")
    )
    np.testing.assert_allclose(trend.adjusted_ratio, list(levels.values()))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_peer_groups_converge_with_low_within_cluster_variance(spark, scale):
    actual = (
        queries.facility_peer_clusters(spark, sample_data_dir(scale))
        .toPandas()
        .sort_values("ccn")
    )
    expected = run_sql_to_pandas(
        "SELECT avg(mdscensus), avg(nurse_to_patient_ratio), avg(coalesce(hrs_rn, 0) / mdscensus) "
        "FROM staffing WHERE ccn IS NOT NULL AND mdscensus > 0 "
        "GROUP BY ccn HAVING count(*) >= 28 ORDER BY ccn",
        sample_data_dir(scale),
    )
    np.testing.assert_allclose(actual[list(FEATURES)], expected)
    points = ((expected - expected.mean()) / expected.std(ddof=0)).to_numpy()
    labels = actual.peer_group.values
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    nearest_labels = (
        ((points[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_labels == labels).mean() >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_identical_facilities_form_one_peer_group(spark):
    staffing = make_staffing_df(
        spark, *[record(ccn) for ccn in "12345"] * 28, record("6")
    )
    assert collect_sorted_rows(assign_peer_groups(staffing), "peer_group") == [(0,)] * 5


def test_forecast_beats_august_mean_without_leaking_september_data(spark):
    data_dir = sample_data_dir("sf0.01")
    forecast = queries.census_forecast(spark, data_dir)
    days = run_sql_to_pandas(
        "SELECT ccn, work_date, year_month, avg(mdscensus) AS census FROM occupied GROUP BY ALL",
        data_dir,
    )
    august_mean = days[days.year_month == "2024-08"].groupby("ccn").census.mean()
    merged = forecast.toPandas().merge(
        days, "left", on=["ccn", "work_date"], validate="1:1"
    )
    assert merged.groupby("ccn").size().to_dict() == dict.fromkeys(
        august_mean.index, 30
    )
    np.testing.assert_allclose(merged.actual_census, merged.census)
    assert (merged.forecast_census >= 0).all()
    mae = (merged.forecast_census - merged.census).abs().mean()
    assert mae <= 0.95 * (merged.ccn.map(august_mean) - merged.census).abs().mean()

    perturbed_df = perturb_from_day(
        read_staffing(spark, data_dir), "mdscensus", dt.date(2024, 9, 1)
    )
    columns = ("ccn", "work_date", "forecast_census")
    assert collect_sorted_rows(
        forecast_census(perturbed_df, "2024-09"), *columns
    ) == collect_sorted_rows(forecast, *columns)


def test_forecast_from_single_day_carries_census_forward(spark):
    forecast = forecast_census(
        make_staffing_df(spark, record(day="01/01/2024", census=7)), "2024-02"
    )
    assert (
        collect_sorted_rows(forecast, "forecast_census", "actual_census")
        == [(7.0, None)] * 29
    )


def test_risk_beats_base_rate_without_data_leakage(spark):
    data_dir = sample_data_dir("sf0.01")
    test_start = dt.date(2024, 8, 5)
    risks = queries.low_staffing_risk(spark, data_dir)
    weeks = run_sql_to_pandas(
        "SELECT ccn, date_trunc('week', work_date)::DATE AS week_start, "
        "       sum(hours) < 3 * sum(census) AS low FROM days GROUP BY 1, 2 "
        "QUALIFY lag(week_start) OVER (PARTITION BY ccn ORDER BY week_start) = week_start - 7",
        data_dir,
    )
    is_train = weeks.week_start < test_start
    merged = risks.toPandas().merge(
        weeks[~is_train], "outer", on=["ccn", "week_start"], validate="1:1"
    )
    assert (merged.was_low == merged.low).all() and merged.risk.between(0, 1).all()
    brier_score = ((merged.risk - merged.low) ** 2).mean()
    assert brier_score <= 0.65 * ((weeks.low[is_train].mean() - merged.low) ** 2).mean()

    perturbed_df = perturb_from_day(
        read_staffing(spark, data_dir), "total_nurse_hours", test_start
    )
    before, after = (
        collect_sorted_rows(
            result_df.where(F.col("week_start") == test_start), "ccn", "risk"
        )
        for result_df in (risks, predict_low_weeks(perturbed_df, test_start))
    )
    assert before == after


def test_risk_falls_back_to_facility_history_without_training_weeks(spark):
    staffing = make_staffing_df(
        spark, record(day="08/05/2024", hrs_rn=1.0), record(day="08/12/2024")
    )
    risks = predict_low_weeks(staffing, dt.date(2024, 8, 5))
    assert collect_sorted_rows(risks, "risk", "was_low") == [(1.0, False)]


@pytest.mark.parametrize(
    "query",
    [
        query
        for query in discover_queries().values()
        if query.__module__ == queries.__name__
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_baseline_census_uses_full_history(spark):
    days = [("1", dt.date(2021, 1, 1), 10.0), ("1", dt.date(2024, 8, 31), 30.0)]
    days = make_df(spark, "ccn work_date census", days)
    assert (
        census_forecast._compute_levels(days, dt.date(2024, 9, 1)).first().usual == 20.0
    )


def test_month_fit_raises_if_it_does_not_converge(spark, monkeypatch):
    rng = np.random.default_rng(0)
    monkeypatch.setattr(
        mix_adjustment._Coverage,
        "sum_of_facility_means",
        lambda _, x: rng.normal(size=len(x)),
    )
    records = [
        record(day=f"0{month}/01/2024", hrs_rn=month**2.0) for month in range(1, 8)
    ]
    with pytest.raises(ArithmeticError, match="do not settle"):
        fit_mix_adjusted_trend(make_staffing_df(spark, *records))
