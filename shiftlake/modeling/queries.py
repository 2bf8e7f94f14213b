"""Named queries that fit the models to a directory of input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shiftlake.modeling.census_forecast import forecast_census
from shiftlake.modeling.expected_hours import expected_hours
from shiftlake.modeling.mix_adjustment import fit_mix_adjusted_trend
from shiftlake.modeling.peers import assign_peer_groups
from shiftlake.modeling.staffing_risk import predict_low_weeks
from shiftlake.warehouse.register import read_register
from shiftlake.warehouse.staffing import read_staffing


def facility_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facilities into four groups by size, staffing level and registered-nurse coverage."""
    return assign_peer_groups(read_staffing(spark, data_dir))


def expected_hours_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility's nurse hours with the hours expected for its census and state."""
    return expected_hours(
        read_staffing(spark, data_dir), read_register(spark, data_dir)
    )


def mix_adjusted_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly staffing trend, adjusted for the mix of reporting facilities."""
    return fit_mix_adjusted_trend(read_staffing(spark, data_dir))


def census_forecast(
    spark: SparkSession, data_dir: str, year_month: str = "2024-09"
) -> DataFrame:
    """Forecast each facility's daily census for a month from prior history, alongside actuals."""
    return forecast_census(read_staffing(spark, data_dir), year_month)


def low_staffing_risk(
    spark: SparkSession, data_dir: str, first_week: str = "2024-08-05"
) -> DataFrame:
    """Predict the probability that a facility-week falls below three nurse hours per resident."""
    return predict_low_weeks(
        read_staffing(spark, data_dir), dt.date.fromisoformat(first_week)
    )
