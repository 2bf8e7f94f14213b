"""State-level comparisons, based on each facility's current state.

Records are aggregated per facility before the register join to avoid skew from hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.arithmetic import or_zero, safe_divide
from shiftlake.functions.dates import trailing_days_window
from shiftlake.operators.joins import join_lookup
from shiftlake.operators.running import with_descending_rank
from shiftlake.sources.scratch import materialize
from shiftlake.warehouse.register import current_states
from shiftlake.warehouse.staffing import (
    NURSE_ROLES,
    filter_dated_records,
    filter_occupied_records,
)


def census_by_state(staffing: DataFrame, register: DataFrame) -> DataFrame:
    """Return the mean census per state and day, with its trailing seven-day average."""
    window_7d = trailing_days_window("facility_state", "work_date", 7)
    return (
        filter_dated_records(staffing)
        .groupBy("ccn", "work_date")
        .agg(F.count("*").alias("records"), F.sum("mds_census").alias("census"))
        .join(current_states(register), "ccn", "left")
        .groupBy("facility_state", "work_date")
        .agg(
            F.count("*").alias("facilities"),
            F.sum("records").alias("records"),
            F.sum("census").alias("census"),
        )
        .select(
            "facility_state",
            "work_date",
            "facilities",
            (F.col("census") / F.col("records")).alias("avg_census"),
            (F.sum("census").over(window_7d) / F.sum("records").over(window_7d)).alias(
                "avg_census_7d"
            ),
        )
    )


def role_mix(staffing: DataFrame, register: DataFrame) -> DataFrame:
    """Return hours, share of total hours and contractor share by state, month and nurse role."""
    hour_columns = [
        f"hrs_{role}{suffix}" for role in NURSE_ROLES for suffix in ("", "_ctr")
    ]
    sums = [or_zero(F.sum(name)).alias(name) for name in hour_columns]
    total_hours = sum(F.col(f"hrs_{role}") for role in NURSE_ROLES)

    def build_role_struct(role: str) -> Column:
        hours = F.col(f"hrs_{role}")
        contract_hours = F.col(f"hrs_{role}_ctr")
        return F.struct(
            F.lit(role).alias("nurse_role"),
            hours.alias("role_hours"),
            contract_hours.alias("contract_hours"),
            safe_divide(hours, total_hours).alias("role_share"),
            safe_divide(contract_hours, hours).alias("contract_share"),
        )

    return (
        staffing.groupBy("ccn", "year_month")
        .agg(*sums)
        .join(current_states(register), "ccn", "left")
        .groupBy("facility_state", "year_month")
        .agg(*sums)
        .select(
            "facility_state",
            "year_month",
            F.inline(F.array(*map(build_role_struct, NURSE_ROLES))),
        )
    )


def rank_in_state(staffing: DataFrame, register: DataFrame) -> DataFrame:
    """Rank facilities by hours per resident within each state and month.

    One state may hold a large share of all facilities, so its ranking is distributed across tasks.
    """
    group_keys = ["facility_state", "year_month"]
    facility_months = materialize(
        filter_occupied_records(staffing)
        .groupBy("ccn", "year_month")
        .agg(
            (F.sum("total_nurse_hours") / F.sum("mds_census")).alias(
                "hours_per_resident"
            )
        )
        .join(current_states(register).dropna(), "ccn")
        .select("ccn", "year_month", "facility_state", "hours_per_resident"),
        "facility-months",
    )
    peer_counts = facility_months.groupBy(group_keys).agg(F.count("*").alias("peers"))
    ranked = with_descending_rank(
        facility_months, group_keys, "hours_per_resident", "state_rank"
    )
    return join_lookup(ranked, materialize(peer_counts, "peers"), group_keys).select(
        *facility_months.columns, "peers", "state_rank"
    )
