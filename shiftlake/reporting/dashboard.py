"""The four dashboard panels. Each has a rank column (``rk``), a label and a metric."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.reporting.rollup import (
    avg_ratio,
    avg_utilization,
    build_rollup_from_fact,
    total_hours,
)
from shiftlake.sources.scratch import materialize
from shiftlake.warehouse.processed import DIMENSION, FACT, ProcessedZone

TOP_N_NAMES = 10
# Round metrics to this precision when ranking so that summation order does not affect ties.
_TIE_DECIMALS = 12


def _add_row_numbers(panel: DataFrame, order_by: list[Column]) -> DataFrame:
    """Add ``rk``. Sorts in one partition, so use only on small results (months, states, top N)."""
    return panel.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rk"), "*"
    ).orderBy("rk")


def _rank_panel(panel: DataFrame, top: int | None = None) -> DataFrame:
    label, metric = panel.columns
    order_by = [
        F.round(metric, _TIE_DECIMALS).desc_nulls_last(),
        F.asc_nulls_last(label),
    ]
    return _add_row_numbers(
        panel if top is None else panel.orderBy(*order_by).limit(top), order_by
    )


def monthly_trend(rollup: DataFrame) -> DataFrame:
    panel = rollup.groupBy("year_month").agg(avg_ratio().alias("avg_ratio"))
    return _add_row_numbers(panel, [F.asc_nulls_last("year_month")])


def state_staffing(rollup: DataFrame) -> DataFrame:
    """Rank states by average staffing ratio.

    Records with a null CCN are excluded. Unmatched facilities are grouped under a null state.
    """
    with_ccn = rollup.filter(F.col("ccn").isNotNull())
    return _rank_panel(
        with_ccn.groupBy("facility_state").agg(avg_ratio().alias("avg_ratio"))
    )


def top_utilization(rollup: DataFrame, top: int = TOP_N_NAMES) -> DataFrame:
    """Return the top providers by average utilization, combining facilities that share a name."""
    panel = rollup.groupBy("provider_name").agg(
        avg_utilization().alias("avg_utilization")
    )
    return _rank_panel(panel, top)


def top_hours(rollup: DataFrame, top: int = TOP_N_NAMES) -> DataFrame:
    """Return the top providers by total nurse hours, combining facilities that share a name."""
    panel = rollup.groupBy("provider_name").agg(
        total_hours().alias("total_nurse_hours")
    )
    return _rank_panel(panel, top)


PANELS = {
    "dash_monthly_trend": monthly_trend,
    "dash_state_staffing": state_staffing,
    "dash_top_utilization": top_utilization,
    "dash_total_hours": top_hours,
}


def build_all_panels(zone: ProcessedZone) -> DataFrame:
    """Return ``(panel, rk, label, metric)`` rows from one read of the fact and dimension tables.

    This keeps the panels consistent, even if a refresh starts before they are displayed.
    """
    rollup = materialize(
        build_rollup_from_fact(zone.read(FACT), zone.read(DIMENSION), by_month=True),
        "rollup",
    )
    panels = [
        build_panel(rollup)
        .toDF("rk", "label", "metric")
        .select(F.lit(name).alias("panel"), "*")
        for name, build_panel in PANELS.items()
    ]
    return reduce(DataFrame.union, panels)
