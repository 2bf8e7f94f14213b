"""Metrics across all facilities: KPIs by load, percentiles and correlation with quality scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.functions.arithmetic import safe_divide
from shiftlake.functions.dates import month_of
from shiftlake.sources.schemas import RAW_QUALITY
from shiftlake.warehouse.staffing import aggregate_daily_totals_by_load

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# Relative tolerance within which a set of values is treated as constant.
_CONSTANT_TOLERANCE = 1e-12


def kpis_by_load(staffing: DataFrame) -> DataFrame:
    """Return monthly KPIs as of each load, with later deliveries superseding earlier ones.

    A delivery is valid from its load date until the next delivery for the same facility-day.
    Pre-aggregating by month and validity interval leaves only a few rows to explode per load.
    """
    load_window = Window.partitionBy("ccn", "work_date").orderBy("load_date")
    sums = [
        F.sum(name).alias(name) for name in ("days", "hours", "ratio_sum", "ratio_rows")
    ]
    interval_totals = (
        aggregate_daily_totals_by_load(staffing)
        .withColumns(
            {"replaced_on": F.lead("load_date").over(load_window), "days": F.lit(1)}
        )
        .groupBy(
            month_of(F.col("work_date")).alias("year_month"), "load_date", "replaced_on"
        )
        .agg(*sums)
    )
    load_dates = (
        staffing.select("load_date")
        .distinct()
        .agg(F.collect_list("load_date"))
        .scalar()
    )
    as_of = F.col("as_of")
    return (
        interval_totals.withColumn("as_of", F.explode(load_dates))
        .filter(as_of >= F.col("load_date"))
        .filter(F.col("replaced_on").isNull() | (as_of < F.col("replaced_on")))
        .groupBy("as_of", "year_month")
        .agg(
            F.sum("days").alias("facility_days"),
            F.sum("hours").alias("total_nurse_hours"),
            safe_divide(F.sum("ratio_sum"), F.sum("ratio_rows")).alias("avg_ratio"),
        )
    )


def ratio_percentiles(staffing: DataFrame) -> DataFrame:
    """Estimate monthly percentiles of the nurse-to-patient ratio using mergeable sketches."""
    estimates = F.percentile_approx(
        "nurse_to_patient_ratio", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        staffing.filter(F.col("mdscensus") > 0)
        .groupBy("year_month")
        .agg(
            F.count("*").alias("row_count"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def quality_correlation(staffing: DataFrame, raw_quality: DataFrame) -> DataFrame:
    """Correlate facilities' latest adjusted scores with their mean staffing ratio, per measure."""
    ratios = staffing.groupBy("ccn").agg(F.avg("nurse_to_patient_ratio").alias("ratio"))
    # Keep rows with a null CCN so that their measure still appears in the output.
    scores = (
        raw_quality.filter(F.col("measure_code").isNotNull())
        .groupBy(F.col(RAW_QUALITY.key_column).alias("ccn"), "measure_code")
        .agg(
            F.max(F.struct("load_date", "adjusted_score"))["adjusted_score"].alias(
                "score"
            )
        )
    )
    has_both = F.col("ratio").isNotNull() & F.col("score").isNotNull()
    ratio = F.when(has_both, F.col("ratio"))
    score = F.when(has_both, F.col("score"))

    def has_variance(value: Column) -> Column:
        return F.max(value) - F.min(value) > _CONSTANT_TOLERANCE * F.max(F.abs(value))

    pearson = safe_divide(
        F.covar_pop(ratio, score), F.stddev_pop(ratio) * F.stddev_pop(score)
    )
    return (
        scores.join(ratios, "ccn", "left")
        .groupBy("measure_code")
        .agg(
            F.count_if(has_both).alias("facilities"),
            F.avg(ratio).alias("avg_ratio"),
            F.avg(score).alias("avg_score"),
            F.when(has_variance(ratio) & has_variance(score), pearson).alias(
                "correlation"
            ),
        )
    )
