"""Build the three variants of the daily staffing fact table, and the facility dimension."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.functions.parsing import us_date
from shiftlake.operators.joins import (
    SaltedPartitioning,
    estimate_key_counts,
    fits_broadcast,
    join_lookup,
    split_hot_keys,
)
from shiftlake.operators.partitions import estimate_partition_count, reduce_groups
from shiftlake.sources.schemas import SchemaError, literal_column
from shiftlake.sources.scratch import materialize
from shiftlake.warehouse.register import (
    get_attribute_columns,
    current_register,
    drop_null_ccn,
    snapshot_periods,
    parse_bed_count,
)
from shiftlake.warehouse.staffing import (
    DERIVED_MEASURES,
    filter_dated_records,
    with_measures,
)

# The fact table's staffing columns, excluding the raw ones.
MEASURE_COLUMNS = (
    "ccn",
    "load_date",
    "work_date",
    "total_nurse_hours",
    "mds_census",
    "nurse_to_patient_ratio",
    "year_month",
)

_FACILITY_DAY_KEYS = ["ccn", "work_date"]


def register_renames(staffing: DataFrame, register: DataFrame) -> dict[str, str]:
    """Map register columns that collide with staffing columns to unique names, to keep both."""
    staffing_names = {name.lower() for name in staffing.columns} - {"ccn", "load_date"}
    used_names = {name.lower() for name in (*staffing.columns, *register.columns)}
    renames = {}
    for name in register.columns:
        if name.lower() in staffing_names:
            renames[name] = name
            while renames[name].lower() in used_names:
                renames[name] = f"register {renames[name]}"
            used_names.add(renames[name].lower())
    return renames


def _join_register(
    staffing: DataFrame,
    register: DataFrame,
    where: Column | None = None,
    join: Callable[..., DataFrame] = join_lookup,
) -> DataFrame:
    """Left join the register on ``ccn``, adding the ``_beds`` column for ``_with_utilization``."""
    staffing_names = {name.lower() for name in staffing.columns} - {"ccn"}
    collisions = [name for name in register.columns if name.lower() in staffing_names]
    if collisions:
        raise SchemaError(f"staffing and register both have the column(s) {collisions}")
    # Parse the bed count once per register row rather than once per fact row.
    lookup = drop_null_ccn(register).withColumn("_beds", parse_bed_count(register))
    return join(staffing, lookup, ["ccn"], where=where, hashed=True)


def _with_utilization(joined: DataFrame) -> DataFrame:
    rate = F.col("mds_census") / F.col("_beds")
    return joined.withColumn("bed_utilization_rate", rate).drop("_beds")


def build_fact(staffing: DataFrame, register: DataFrame) -> DataFrame:
    """Left join each staffing record to every register row for its facility.

    The join fans out across register snapshots, so three snapshots yield three rows per record. Use
    ``build_latest_fact`` to avoid this. ``staffing`` may be a streaming DataFrame. For records with
    only ``ccn`` and the raw columns, the work date and measures are derived after the join.
    """
    joined = _join_register(staffing, register.drop("load_date"))
    if "mds_census" not in staffing.columns:
        joined = with_measures(
            joined.withColumn("work_date", us_date(F.col("workdate")))
        )
    return _with_utilization(joined)


def build_whole_fact(staffing: DataFrame, register: DataFrame) -> DataFrame:
    """Run ``build_fact`` on records that have every column from ``standardize_staffing``.

    If the join needs a shuffle, derived columns are dropped before it and recomputed afterwards.
    """
    if fits_broadcast(register, decoded=True) or register_renames(staffing, register):
        return build_fact(staffing, register)
    fact = build_fact(staffing.drop("work_date", *DERIVED_MEASURES), register)
    added_columns = [name for name in fact.columns if name not in staffing.columns]
    return fact.select(*map(literal_column, [*staffing.columns, *added_columns]))


def build_latest_fact(staffing: DataFrame, register: DataFrame) -> DataFrame:
    """Build the deduplicated fact table.

    Keep the distinct records from each facility-day's latest load and join them to the facility's
    current register row. ``staffing`` must be the output of ``standardize_staffing``.
    """
    current = current_register(register).select("ccn", *get_attribute_columns(register))
    # Sample the input for hot keys; sampling the latest records would deduplicate twice.
    key_counts = materialize(estimate_key_counts(staffing, ["ccn"]), "facility-counts")
    records = filter_dated_records(staffing).drop(*DERIVED_MEASURES)
    # Only a hot facility can have a day with too many records for one task.
    _, hot_facility_records = split_hot_keys(records, ["ccn"], key_counts)
    duplicate_days = _find_duplicate_days(hot_facility_records)
    regular_records, hot_day_records = split_hot_keys(
        records, _FACILITY_DAY_KEYS, duplicate_days
    )
    # A valid date has only one string representation, so the raw string also identifies the day.
    layout = SaltedPartitioning(
        "ccn", "workdate", key_counts, estimate_partition_count(records)
    )

    def enrich_records(latest: DataFrame, join: Callable[..., DataFrame]) -> DataFrame:
        joined = _join_register(with_measures(latest), current, join=join)
        columns = [
            *staffing.columns,
            *get_attribute_columns(register),
            "bed_utilization_rate",
        ]
        return _with_utilization(joined).select(*map(literal_column, columns))

    fact = enrich_records(
        _get_latest_records_by_window(regular_records, layout), layout.join
    )
    salted_join = partial(join_lookup, counts=key_counts)
    return fact.union(
        enrich_records(
            _get_latest_records(hot_day_records, duplicate_days), salted_join
        )
    )


def _get_latest_records_by_window(
    records: DataFrame, layout: SaltedPartitioning
) -> DataFrame:
    """Like ``_get_latest_records``, for days that fit a task; shares the register join shuffle."""
    raw = records.drop("work_date")
    load_date = F.col("load_date").cast("date")
    value_columns = [
        literal_column(name) for name in raw.columns if name not in ("ccn", "workdate")
    ]
    day_window = layout.window().orderBy(load_date.desc(), *value_columns)
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_latest_load = load_date.eqNullSafe(F.first(load_date).over(running_window))
    # Duplicates share a rank, which equals the row number of the first occurrence.
    is_first_occurrence = F.rank().over(running_window) == F.row_number().over(
        running_window
    )
    flagged = layout.deal(raw).withColumn(
        "_is_wanted", is_latest_load & is_first_occurrence
    )
    latest = flagged.filter("_is_wanted").drop("_is_wanted")
    # -0.0 and 0.0 count as duplicates. Adding 0 normalizes the sign, whichever one is kept.
    normalized = {
        name: literal_column(name) + 0
        for name, dtype in raw.dtypes
        if dtype == "double"
    }
    return latest.withColumns({**normalized, "work_date": us_date(F.col("workdate"))})


def _find_duplicate_days(records: DataFrame) -> DataFrame:
    load_date = F.col("load_date").cast("date")
    days = reduce_groups(
        records,
        _FACILITY_DAY_KEYS,
        row_count=(F.sum, F.lit(1)),
        last_load=(F.max, load_date),
    )
    return materialize(days.filter(F.col("row_count") > 1), "repeated-days")


def _get_latest_records(records: DataFrame, duplicate_days: DataFrame) -> DataFrame:
    # Use an aggregate and a join rather than a window: a facility-day may be heavily skewed.
    load_date = F.col("load_date").cast("date")
    last_loads = duplicate_days.drop("row_count")
    num_partitions = estimate_partition_count(records)
    joined = join_lookup(
        records,
        last_loads,
        _FACILITY_DAY_KEYS,
        counts=duplicate_days,
        hashed=True,
        partitions=num_partitions,
    )
    latest = joined.filter(
        F.col("last_load").isNull() | (F.col("last_load") == load_date)
    )
    return latest.drop("last_load").distinct()


def build_as_of_fact(staffing: DataFrame, register: DataFrame) -> DataFrame:
    """Left join each staffing record to the latest register snapshot as of its work date."""
    periods = snapshot_periods(register).withColumnRenamed(
        "load_date", "provider_load_date"
    )
    day = F.col("work_date")
    in_period = (F.col("known_from") <= day) & (
        F.col("known_to").isNull() | (day < F.col("known_to"))
    )
    joined = _join_register(staffing, periods, in_period)
    return _with_utilization(joined).drop("known_from", "known_to")


def build_dimension(staffing: DataFrame, register: DataFrame) -> DataFrame:
    """Return one row per CCN in ``staffing``, including null, with its current attributes.

    Only ``ccn`` is read from ``staffing``, so the fact table can be passed instead.
    """
    current = current_register(register).select("ccn", *get_attribute_columns(register))
    return staffing.select("ccn").distinct().join(current, "ccn", "left")


def summarize_fact_by_month(fact: DataFrame) -> DataFrame:
    """Summarize the stored fact table for job reports: monthly row and facility counts and KPIs."""
    return fact.groupBy("year_month").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("ccn").alias("facilities"),
        F.sum("total_nurse_hours").alias("total_nurse_hours"),
        F.avg("nurse_to_patient_ratio").alias("avg_ratio"),
        F.avg("bed_utilization_rate").alias("avg_utilization"),
    )
