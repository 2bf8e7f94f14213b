"""Load-level checks: column profiling, cross-feed key audits, coverage and reconciliation."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from shiftlake.functions.arithmetic import or_zero
from shiftlake.functions.dates import month_of
from shiftlake.functions.parsing import FACILITY_NUMBER_LENGTH, facility_number
from shiftlake.operators.partitions import reduce_groups
from shiftlake.sources.schemas import RAW_QUALITY, STRING, literal_column
from shiftlake.warehouse.register import drop_null_ccn
from shiftlake.warehouse.staffing import filter_dated_records

# With 2**14 buckets a distinct count has a standard error of 0.8%.
_HLL_LOG2 = 14
# Tracking this many keys keeps the count error below 0.1% of the load's row count.
_TRACKED_KEYS = 4096


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute null counts, empty counts and min/max per column and load in a single pass.

    For string columns, min/max refer to string length.
    """

    def profile_column(field: StructField) -> Column:
        column = literal_column(field.name)
        is_string = field.dataType == STRING
        measure = F.length(column) if is_string else column
        empty_count = F.count_if(column == "") if is_string else F.lit(0).cast("long")
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
            empty_count.alias("empty_count"),
            F.min(measure).cast("double").alias("min_value"),
            F.max(measure).cast("double").alias("max_value"),
        )

    profiles = [
        profile_column(field) for field in df.schema if field.name != "load_date"
    ]
    return (
        df.groupBy("load_date")
        .agg(F.array(*profiles).alias("profiles"))
        .select(
            F.lit(table_name).alias("table_name"), "load_date", F.inline("profiles")
        )
    )


def audit_keys(
    raw_staffing_df: DataFrame, register_df: DataFrame, raw_quality_df: DataFrame
) -> DataFrame:
    """Count each CCN's rows per feed, and its padded, truncated and distinct raw staffing keys."""
    row_count = F.col("count")
    key_length = F.length("provnum")
    feed_count_dfs = [
        raw_staffing_df.groupBy("provnum")
        .count()
        .select(
            facility_number(F.col("provnum")).alias("ccn"),
            row_count.alias("staffing_rows"),
            F.when(key_length < FACILITY_NUMBER_LENGTH, row_count).alias("padded_rows"),
            F.when(key_length > FACILITY_NUMBER_LENGTH, row_count).alias("cut_rows"),
            F.col("provnum").isNotNull().cast("long").alias("spellings"),
        ),
        register_df.groupBy("ccn", "load_date")
        .count()
        .select(
            "ccn", row_count.alias("provider_rows"), F.lit(1).alias("provider_loads")
        ),
        raw_quality_df.groupBy(F.col(RAW_QUALITY.key_column).alias("ccn")).agg(
            F.count("*").alias("quality_rows")
        ),
    ]
    metric_cols = (
        "staffing_rows",
        "provider_rows",
        "quality_rows",
        "padded_rows",
        "cut_rows",
        "spellings",
        "provider_loads",
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), feed_count_dfs)
        .groupBy("ccn")
        .agg(*(or_zero(F.sum(name)).alias(name) for name in metric_cols))
    )


def reconcile_fact(staffing_df: DataFrame, register_df: DataFrame) -> DataFrame:
    """Compare monthly row counts and hours between the raw data and the fact table.

    Duplicate register keys inflate the fact totals through join fan-out.
    """
    facility_months_df = staffing_df.groupBy("ccn", "year_month").agg(
        F.count("*").alias("rows"), F.sum("total_nurse_hours").alias("hours")
    )
    match_counts_df = (
        drop_null_ccn(register_df).groupBy("ccn").agg(F.count("*").alias("matches"))
    )
    row_count = F.col("rows")
    match_count = or_zero("matches")
    fan_out = F.greatest(match_count, F.lit(1))
    return (
        facility_months_df.join(match_counts_df, "ccn", "left")
        .groupBy("year_month")
        .agg(
            F.sum(row_count).alias("raw_rows"),
            F.sum(F.when(match_count == 0, row_count).otherwise(0)).alias(
                "unmatched_rows"
            ),
            F.sum(F.when(match_count > 1, row_count).otherwise(0)).alias(
                "multiplied_rows"
            ),
            F.sum(row_count * fan_out).alias("fact_rows"),
            F.sum("hours").alias("raw_hours"),
            F.sum(F.col("hours") * fan_out).alias("fact_hours"),
        )
    )


def summarize_first_arrivals(staffing_df: DataFrame) -> DataFrame:
    """Count first-seen facility-days and compute their average arrival lag per month and load.

    ``share_known`` is the cumulative fraction of the month's facility-days received as of that
    load. It indicates how long to wait before treating a month's metrics as final.
    """
    month_window = Window.partitionBy("year_month")
    first_load = (F.min, F.col("load_date").cast("date"))
    cumulative_days = F.sum("new_days").over(month_window.orderBy("load_date"))
    return (
        reduce_groups(
            filter_dated_records(staffing_df),
            ["ccn", "work_date"],
            first_load=first_load,
        )
        .groupBy(
            month_of(F.col("work_date")).alias("year_month"),
            F.col("first_load").cast("string").alias("load_date"),
        )
        .agg(
            F.count("*").alias("new_days"),
            F.avg(F.datediff("first_load", "work_date")).alias("avg_lag_days"),
        )
        .withColumn(
            "share_known", cumulative_days / F.sum("new_days").over(month_window)
        )
    )


def find_heavy_hitters(staffing_df: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return CCNs whose estimated share of a load's records is at least ``min_share``.

    Only one frequent-items sketch per task and load is shuffled, regardless of CCN cardinality.
    """
    k = F.lit(int(1 / min_share) + 1)
    top_k = F.call_function("approx_top_k", F.col("ccn"), k, F.lit(_TRACKED_KEYS))
    return (
        staffing_df.filter(F.col("ccn").isNotNull())
        .groupBy("load_date")
        .agg(top_k.alias("frequent"), F.count("*").alias("load_rows"))
        .select(
            "load_date",
            F.inline("frequent").alias("ccn", "estimated_rows"),
            "load_rows",
        )
        .filter(F.col("estimated_rows") >= min_share * F.col("load_rows"))
    )


def estimate_reporting_coverage(staffing_df: DataFrame) -> DataFrame:
    """Estimate distinct facilities and facility-days per month, per quarter and for ``all``.

    HyperLogLog sketches are built once per month, then merged for the longer periods.
    """
    hashed_keys = {
        "facilities": F.xxhash64("ccn"),
        "facility_days": F.xxhash64("ccn", "work_date"),
    }
    sketches = [
        F.hll_sketch_agg(key, _HLL_LOG2).alias(name)
        for name, key in hashed_keys.items()
    ]
    row_count = F.count("*").alias("row_count")
    monthly_df = (
        filter_dated_records(staffing_df)
        .groupBy("year_month")
        .agg(row_count, *sketches)
    )
    month = F.col("year_month")
    quarter = F.concat(month.substr(1, 5), F.lit("Q"), F.quarter(month.cast("date")))
    return (
        monthly_df.withColumn(
            "period", F.explode(F.array(month, quarter, F.lit("all")))
        )
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in hashed_keys
            ),
        )
    )
