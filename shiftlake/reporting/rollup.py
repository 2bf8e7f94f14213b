"""Pre-aggregate the fact table by facility, or facility and month, with dimension attributes.

Every KPI is a ratio of sums, so all reports can be derived from this small table. It can be built
from a stored fact table, or directly from the staffing and register inputs without join fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.arithmetic import or_zero, safe_divide
from shiftlake.warehouse.register import (
    ATTRIBUTES,
    get_attribute_columns,
    drop_null_ccn,
    latest_row_struct,
    unpack_latest_row,
    parse_bed_count,
)


def _staffing_sums() -> dict[str, Column]:
    return {
        "row_count": F.count("*"),
        "hours": F.sum("total_nurse_hours"),
        "census": F.sum("mds_census"),
        "ratio_sum": F.sum("nurse_to_patient_ratio"),
        "ratio_rows": F.count("nurse_to_patient_ratio"),
    }


def _aggregate_by_facility(
    df: DataFrame, by_month: bool, aggs: dict[str, Column]
) -> DataFrame:
    group_keys = ["ccn", "year_month"] if by_month else ["ccn"]
    return df.groupBy(group_keys).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )


def build_rollup_from_fact(
    fact: DataFrame, dimension: DataFrame, *, by_month: bool
) -> DataFrame:
    """Aggregate the fact table and join the dimension, filling missing attributes with null."""
    null_columns = {
        a: F.lit(None).cast("string") for a in ATTRIBUTES if a not in dimension.columns
    }
    aggs = {
        **_staffing_sums(),
        "utilization_sum": F.sum("bed_utilization_rate"),
        "utilization_rows": F.count("bed_utilization_rate"),
    }
    return _aggregate_by_facility(fact, by_month, aggs).join(
        dimension.withColumns(null_columns), "ccn", "left"
    )


def build_rollup_from_inputs(
    staffing: DataFrame, register: DataFrame, *, by_month: bool
) -> DataFrame:
    """Build the same rollup as ``build_rollup_from_fact`` directly from the inputs.

    A staffing record appears in the fact table once per matching register row, so its sums are
    weighted by ``matches``. Its utilization rates add up to its census times the sum of 1 / beds.
    """
    attributes = get_attribute_columns(register)
    facility_weights = (
        drop_null_ccn(register)
        .withColumn("beds", parse_bed_count(register))
        .groupBy("ccn")
        .agg(
            F.count("*").alias("matches"),
            F.count("beds").alias("rows_with_beds"),
            F.sum(1 / F.col("beds")).alias("inverse_beds"),
            latest_row_struct(attributes),
        )
        .select(
            "ccn",
            "matches",
            "rows_with_beds",
            "inverse_beds",
            *unpack_latest_row(attributes),
        )
    )
    aggs = _staffing_sums()
    fanout = F.coalesce("matches", F.lit(1))
    return (
        _aggregate_by_facility(staffing, by_month, aggs)
        .join(facility_weights, "ccn", "left")
        .withColumns(
            {
                **{name: F.col(name) * fanout for name in aggs},
                "utilization_sum": F.col("census") * F.col("inverse_beds"),
                "utilization_rows": F.col("row_count") * or_zero("rows_with_beds"),
            }
        )
        .drop("matches", "rows_with_beds", "inverse_beds")
    )


def fact_rows() -> Column:
    return F.sum("row_count")


def total_hours() -> Column:
    return F.sum("hours")


def avg_census() -> Column:
    return safe_divide(F.sum("census"), fact_rows())


def avg_ratio() -> Column:
    """Return the unweighted mean of the row-level ratios, not total hours over total census."""
    return safe_divide(F.sum("ratio_sum"), F.sum("ratio_rows"))


def avg_utilization() -> Column:
    return safe_divide(F.sum("utilization_sum"), F.sum("utilization_rows"))
