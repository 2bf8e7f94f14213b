"""KPI tables aggregated by month, facility, state and month, and occupancy band."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.functions.arithmetic import or_zero, safe_divide
from shiftlake.reporting.rollup import (
    avg_census,
    avg_ratio,
    avg_utilization,
    fact_rows,
    total_hours,
)
from shiftlake.warehouse.register import drop_null_ccn, parse_bed_count


def _core_kpi_aggregates() -> list[Column]:
    return [
        avg_ratio().alias("avg_nurse_to_patient_ratio"),
        avg_utilization().alias("avg_bed_utilization_rate"),
        total_hours().alias("total_nurse_hours"),
        avg_census().alias("avg_mds_census"),
    ]


def monthly_kpis(rollup: DataFrame) -> DataFrame:
    return rollup.groupBy("year_month").agg(*_core_kpi_aggregates())


def facility_kpis(rollup: DataFrame) -> DataFrame:
    return rollup.groupBy("provider_name", "ccn").agg(
        avg_utilization().alias("avg_bed_utilization_rate"),
        avg_ratio().alias("avg_nurse_to_patient_ratio"),
        total_hours().alias("total_nurse_hours"),
    )


def state_month_cube(rollup: DataFrame) -> DataFrame:
    """Aggregate the KPIs by state and month, including all subtotals.

    The ``grain`` column distinguishes subtotal rows from groups with a null key.
    """
    grains = F.lit(["state_month", "state", "month", "total"])
    group_keys = ["facility_state", "year_month"]
    return (
        rollup.cube(group_keys)
        .agg(
            F.grouping_id().alias("level"),
            fact_rows().alias("row_count"),
            *_core_kpi_aggregates(),
        )
        .select(F.get(grains, F.col("level").cast("int")).alias("grain"), "*")
        .drop("level")
    )


def occupancy_bands(staffing: DataFrame, register: DataFrame) -> DataFrame:
    """Compute the monthly fact row distribution and average staffing ratio per utilization band.

    The band depends only on census and beds, so each side is pre-aggregated before the join.
    """
    staffing_by_census = staffing.groupBy("ccn", "year_month", "mds_census").agg(
        F.count("*").alias("records"),
        F.sum("nurse_to_patient_ratio").alias("ratios"),
        F.count("nurse_to_patient_ratio").alias("rated"),
    )
    register_by_beds = (
        drop_null_ccn(register)
        .groupBy("ccn", parse_bed_count(register).alias("beds"))
        .agg(F.count("*").alias("matches"))
    )
    utilization = F.col("mds_census") / F.col("beds")
    band = (
        F.when(utilization.isNull(), "unknown")
        .when(utilization < 0.5, "under_50")
        .when(utilization < 0.7, "50_to_70")
        .when(utilization < 0.9, "70_to_90")
        .when(utilization <= 1, "90_to_100")
        .otherwise("over_100")
    )

    def weighted_sum(column: str) -> Column:
        return F.sum(F.col(column) * F.coalesce("matches", F.lit(1)))

    monthly_row_count = F.sum("row_count").over(Window.partitionBy("year_month"))
    return (
        staffing_by_census.join(register_by_beds, "ccn", "left")
        .groupBy("year_month", band.alias("band"))
        .agg(
            weighted_sum("records").alias("row_count"),
            safe_divide(weighted_sum("ratios"), weighted_sum("rated")).alias(
                "avg_ratio"
            ),
        )
        .withColumn("month_share", F.col("row_count") / monthly_row_count)
        .select("year_month", "band", "row_count", "month_share", "avg_ratio")
    )


def build_scorecard(rollup: DataFrame, scores: DataFrame) -> DataFrame:
    """Build one row per facility with its attributes, staffing KPIs and current quality results."""
    observed = F.col("observed_score")
    expected = F.col("expected_score")
    quality_metrics = (
        scores.filter(observed.isNotNull() & (expected > 0))
        .groupBy("ccn")
        .agg(
            F.count("*").alias("measures_scored"),
            F.count_if(observed > expected).alias("measures_worse"),
            F.avg(observed / expected).alias("avg_observed_to_expected"),
        )
    )
    staffing_kpis = (
        rollup.filter(F.col("ccn").isNotNull())
        .groupBy("ccn", "provider_name", "facility_state")
        .agg(
            avg_ratio().alias("avg_nurse_to_patient_ratio"),
            avg_utilization().alias("avg_bed_utilization_rate"),
        )
    )
    return staffing_kpis.join(quality_metrics, "ccn", "left").withColumns(
        {name: or_zero(name) for name in ("measures_scored", "measures_worse")}
    )
