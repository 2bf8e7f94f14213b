"""Edge case tests for trends and audits over daily facility time series."""

from __future__ import annotations

import datetime as dt
import random
from itertools import pairwise

import pytest

from shiftlake.audits import records
from shiftlake.trends import facility, overall
from tests.records import APRIL, JULY, record, make_staffing_df
from tests.support import collect_sorted_rows


def date(offset: int) -> dt.date:
    return dt.date(2024, 2, 26) + dt.timedelta(days=offset)


def make_staffing_series(spark, hours_per_resident: dict[int, float]):
    daily_hours = hours_per_resident.items()
    return make_staffing_df(
        spark,
        *(
            record(day=f"{date(n):%m/%d/%Y}", hrs_rn=10.0 * hours)
            for n, hours in daily_hours
        ),
    )


def test_low_staffing_streak_ends_at_exactly_three_hours_or_missing_day(spark):
    staffing = make_staffing_series(spark, {0: 2, 1: 2, 2: 2, 3: 3, 4: 1, 5: 1, 7: 1})
    assert collect_sorted_rows(
        facility.find_low_staffing_streaks(staffing).drop("ccn")
    ) == [(date(0), date(2), 3, 2.0)]


def test_rolling_windows_count_calendar_days_not_rows(spark):
    rolling_df = facility.rolling_staffing(
        make_staffing_series(spark, {0: 1, 6: 3, 7: 5, 28: 7})
    )
    assert collect_sorted_rows(
        rolling_df, "hours_per_resident_7d", "hours_per_resident_28d", "days_28d"
    ) == [
        (1.0, 1.0, 1),
        (2.0, 2.0, 2),
        (4.0, 3.0, 3),
        (7.0, 5.0, 3),
    ]


def test_forward_fill_only_fills_gaps_up_to_one_week(spark):
    staffing = make_staffing_series(spark, {0: 1, 8: 1, 17: 1})
    filled_df = facility.forward_fill_census(staffing).filter("filled")
    assert collect_sorted_rows(filled_df, "work_date") == [
        (date(n),) for n in range(1, 8)
    ]
    gaps = records.find_reporting_gaps(staffing).drop("ccn")
    assert collect_sorted_rows(gaps) == [(date(1), date(7), 7), (date(9), date(16), 8)]


def test_previous_ratio_is_null_when_prior_month_is_missing(spark):
    trend = facility.monthly_trend(make_staffing_series(spark, {0: 1, 10: 2, 70: 3}))
    assert collect_sorted_rows(trend, "avg_ratio", "previous_avg_ratio") == [
        (1, None),
        (2, 1),
        (3, None),
    ]


@pytest.mark.parametrize(("step_on", "found_on"), [(40, 40), (5, 28), (100, 28)])
def test_level_shift_requires_four_weeks_per_side_and_picks_earliest_tie(
    spark, step_on, found_on
):
    staffing = make_staffing_series(
        spark, {n: 3.1 if n < step_on else 4.3 for n in range(80)}
    )
    assert collect_sorted_rows(
        facility.detect_level_shifts(staffing), "shift_date"
    ) == [(date(found_on),)]


def test_outlier_detection_requires_two_weeks_of_data(spark):
    daily_hours = {n: 3 + n % 3 / 10 for n in range(1, 14)} | {0: 30}
    assert collect_sorted_rows(
        records.find_outlier_days(make_staffing_series(spark, daily_hours)), "work_date"
    ) == [(date(0),)]
    del daily_hours[13]
    assert records.find_outlier_days(make_staffing_series(spark, daily_hours)).isEmpty()


def test_restatement_takes_effect_from_its_load_date(spark):
    staffing = make_staffing_df(
        spark,
        record(hrs_rn=1.0),
        record(None, load="2024-05-05"),
        record(hrs_rn=2.0, load=JULY),
    )
    assert collect_sorted_rows(
        overall.kpis_by_load(staffing), "as_of", "total_nurse_hours"
    ) == [
        (APRIL, 1.0),
        ("2024-05-05", 1.0),
        (JULY, 2.0),
    ]
    assert collect_sorted_rows(
        records.find_restatements(staffing), "previous_hours", "new_hours"
    ) == [(1.0, 2.0)]


def test_gaps_are_detected_across_bitmask_boundaries_and_before_1970(spark):
    rng = random.Random(9)
    offsets = sorted(
        {*range(130), *rng.sample(range(130, 900), 500), *range(-19_850, -19_700, 2)}
    )
    gaps = records.find_reporting_gaps(
        make_staffing_series(spark, dict.fromkeys(offsets, 3))
    )
    assert collect_sorted_rows(gaps.drop("ccn")) == [
        (date(prev_offset + 1), date(next_offset - 1), next_offset - prev_offset - 1)
        for prev_offset, next_offset in pairwise(offsets)
        if next_offset > prev_offset + 1
    ]
