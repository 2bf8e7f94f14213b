"""Forecast each facility's daily census for a calendar month from its prior history.

The census drifts slowly and reverts to the facility's long-run mean. The forecast starts at an
exponentially weighted average of the recent census and decays towards that mean at a fixed daily
rate. The smoothing half-life and persistence are selected by backtesting on the previous month,
for which actuals are available.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.sources.scratch import materialize
from shiftlake.warehouse.staffing import filter_occupied_records

_HALF_LIVES_IN_DAYS = (0.5, 2.0, 7.0)
_DAILY_PERSISTENCES = (1.0, 0.995, 0.99, 0.98, 0.95, 0.8)
# Round errors and forecasts because their last digits depend on summation order.
_DECIMALS = 6


@dataclass(frozen=True)
class _Model:
    smoothing: int
    persistence: float

    def forecast(self) -> Column:
        """Build the forecast expression from ``work_date`` and the ``_compute_levels`` columns."""
        decay = F.pow(F.lit(self.persistence), F.datediff("work_date", "last_day"))
        return F.col("usual") + decay * (
            F.col(f"recent_{self.smoothing}") - F.col("usual")
        )


def _previous_month_start(start: dt.date) -> dt.date:
    return (start - dt.timedelta(days=1)).replace(day=1)


def _next_month_start(start: dt.date) -> dt.date:
    return (start + dt.timedelta(days=31)).replace(day=1)


def _filter_date_range(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return df.filter((F.col("work_date") >= start) & (F.col("work_date") < end))


def _compute_levels(daily_df: DataFrame, start: dt.date) -> DataFrame:
    """Compute each facility's long-run and smoothed census from the days before ``start``.

    Only facilities that reported in the previous month are included.
    """
    age = F.datediff(F.lit(start), "work_date")
    weights = [
        F.exp(age * (-math.log(2) / half_life)) for half_life in _HALF_LIVES_IN_DAYS
    ]
    smoothed = [
        F.try_divide(F.sum(weight * F.col("census")), F.sum(weight))
        for weight in weights
    ]
    return (
        daily_df.filter(F.col("work_date") < start)
        .groupBy("ccn")
        .agg(
            F.max("work_date").alias("last_day"),
            F.avg("census").alias("usual"),
            *(mean.alias(f"recent_{index}") for index, mean in enumerate(smoothed)),
        )
        .filter(F.col("last_day") >= _previous_month_start(start))
    )


def _choose_model(daily_df: DataFrame, start: dt.date) -> _Model:
    """Select the model with the lowest mean absolute error in the month before ``start``.

    Without validation data, default to the first model, which carries the latest census forward.
    """
    val_start = _previous_month_start(start)
    val_df = _filter_date_range(daily_df, val_start, start).join(
        _compute_levels(daily_df, val_start), "ccn"
    )
    models = [
        _Model(*params)
        for params in product(range(len(_HALF_LIVES_IN_DAYS)), _DAILY_PERSISTENCES)
    ]
    errors = val_df.agg(
        *(F.avg(F.abs(m.forecast() - F.col("census"))) for m in models)
    ).first()
    return min(zip(models, errors), key=lambda pair: round(pair[1] or 0.0, _DECIMALS))[
        0
    ]


def forecast_census(staffing: DataFrame, year_month: str) -> DataFrame:
    """Return the daily forecast for a yyyy-MM month, with the actual census where reported."""
    start = dt.date.fromisoformat(f"{year_month}-01")
    end = _next_month_start(start)
    by_day = filter_occupied_records(staffing).groupBy("ccn", "work_date")
    daily_df = materialize(
        by_day.agg(F.avg("mdscensus").alias("census")), "daily-census"
    )
    model = _choose_model(daily_df, start)
    forecast_dates = F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1)))
    actuals = _filter_date_range(daily_df, start, end).withColumnRenamed(
        "census", "actual_census"
    )
    return (
        _compute_levels(daily_df, start)
        .withColumn("work_date", F.explode(forecast_dates))
        .select(
            "ccn",
            "work_date",
            F.round(model.forecast(), _DECIMALS).alias("forecast_census"),
        )
        .join(actuals, ["ccn", "work_date"], "left")
    )
