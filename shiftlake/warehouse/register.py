"""Standardize the facility register, and derive each facility's current row and history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shiftlake.functions.parsing import decimal_number
from shiftlake.sources.inputs import read_input
from shiftlake.sources.schemas import RAW_REGISTER, conform_to_schema, require_columns

# Maps raw register column names to their names in the processed tables.
STANDARD_NAMES = {
    "cms_certification_number_ccn": "ccn",
    "provider_state": "facility_state",
    "number_of_certified_beds": "certified_beds",
}
# Attributes of the facility dimension. Each is optional in the register.
ATTRIBUTES = ("provider_name", "facility_state", "certified_beds")


def standardize_register(raw: DataFrame) -> DataFrame:
    """Standardize the CCN, name, state and bed count column names, leaving values unchanged."""
    register = conform_to_schema(raw, RAW_REGISTER)
    require_columns(register, [RAW_REGISTER.key_column], RAW_REGISTER.name)
    return register.withColumnsRenamed(STANDARD_NAMES)


def read_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_register(read_input(spark, data_dir, RAW_REGISTER))


def get_attribute_columns(register: DataFrame) -> list[str]:
    return [name for name in ATTRIBUTES if name in register.columns]


def drop_null_ccn(register: DataFrame) -> DataFrame:
    """Drop rows with a null CCN, since a null join key never matches."""
    return register.filter(F.col("ccn").isNotNull())


def parse_bed_count(register: DataFrame) -> Column:
    """Parse the bed count as a number; null if it is missing or not positive."""
    if "certified_beds" not in register.columns:
        return F.lit(None).cast("double")
    beds = decimal_number(F.col("certified_beds"))
    return F.when(beds > 0, beds)


def latest_row_struct(attributes: Sequence[str]) -> Column:
    """Build an aggregate that selects the latest row as a struct of ``load_date`` and attributes.

    Ties within a load are broken by ascending attributes, nulls last, so reruns are deterministic.
    Partial aggregation reduces rows before the shuffle, however often a CCN is repeated.
    """
    sort_keys = [(-F.unix_date(F.col("load_date").cast("date"))).alias("age")]
    for name in attributes:
        sort_keys += [F.col(name).isNull().alias(f"lacks_{name}"), F.col(name)]
    return F.min(F.struct(*sort_keys, "load_date")).alias("preferred")


def unpack_latest_row(names: Sequence[str]) -> list[Column]:
    """Extract the named fields from the result of ``latest_row_struct``."""
    return [F.col("preferred")[name].alias(name) for name in names]


def current_register(register: DataFrame) -> DataFrame:
    """Return one row per facility with its current attributes and its latest and first load dates.

    The result is itself a valid register, so new rows can be upserted by calling this on the union.
    """
    attributes = get_attribute_columns(register)
    first_load_column = (
        "first_load_date" if "first_load_date" in register.columns else "load_date"
    )
    return (
        drop_null_ccn(register)
        .groupBy("ccn")
        .agg(
            latest_row_struct(attributes),
            F.min(first_load_column).alias("first_load_date"),
        )
        .select(
            "ccn", *unpack_latest_row([*attributes, "load_date"]), "first_load_date"
        )
    )


def current_states(register: DataFrame) -> DataFrame:
    return current_register(register).select("ccn", "facility_state")


def register_snapshots(register: DataFrame) -> DataFrame:
    """Deduplicate by facility and load, bounding each facility's rows by the number of loads."""
    attributes = get_attribute_columns(register)
    return (
        drop_null_ccn(register)
        .groupBy("ccn", "load_date")
        .agg(latest_row_struct(attributes))
        .select("ccn", "load_date", *unpack_latest_row(attributes))
    )


def _facility_load_window() -> WindowSpec:
    return Window.partitionBy("ccn").orderBy("load_date")


def register_history(register: DataFrame) -> DataFrame:
    """Build SCD Type 2 facility history; a version is valid from its load until the next change."""
    attributes = get_attribute_columns(register)
    values = F.struct(*attributes)
    next_load = F.lead("load_date").over(_facility_load_window())
    return (
        register_snapshots(register)
        .withColumn(
            "starts_version",
            ~values.eqNullSafe(F.lag(values).over(_facility_load_window())),
        )
        .filter("starts_version")
        .select(
            "ccn",
            F.row_number().over(_facility_load_window()).alias("version_no"),
            *attributes,
            F.col("load_date").cast("date").alias("valid_from"),
            next_load.cast("date").alias("valid_to"),
            next_load.isNull().alias("is_current"),
        )
    )


def snapshot_periods(register: DataFrame) -> DataFrame:
    """Return each snapshot with its validity interval; ``known_to`` is exclusive."""
    return register_snapshots(register).withColumns(
        {
            "known_from": F.col("load_date").cast("date"),
            "known_to": F.lead("load_date").over(_facility_load_window()).cast("date"),
        }
    )


def snapshot_changes(register: DataFrame) -> DataFrame:
    """Return the facilities added, removed or changed in each load relative to the previous one."""
    attributes = get_attribute_columns(register)
    # The collected array stays small: there is at most one load per calendar day.
    load_dates = register.agg(F.array_sort(F.collect_set("load_date"))).scalar()
    previous = F.lag(F.struct("position", *attributes)).over(_facility_load_window())
    snapshots = (
        register_snapshots(register)
        .withColumn("loads", load_dates)
        .withColumn(
            "position", F.array_position("loads", F.col("load_date")).cast("int")
        )
        .withColumn("following_load", F.get("loads", "position"))
        .drop("loads")
        .withColumns(
            {
                "previous": previous,
                "next_load": F.lead("load_date").over(_facility_load_window()),
            }
        )
    )
    in_previous_load = F.col("previous.position").eqNullSafe(F.col("position") - 1)
    in_next_load = F.col("next_load").eqNullSafe(F.col("following_load"))
    changed_columns = F.array_compact(
        F.array(
            *(
                F.when(~F.col(name).eqNullSafe(F.col("previous")[name]), F.lit(name))
                for name in attributes
            )
        ).cast("array<string>")
    )

    def build_change(
        condition: Column,
        load_column: str,
        change_type: str,
        columns: Column | None = None,
    ) -> Column:
        column_names = F.array().cast("array<string>") if columns is None else columns
        details = F.struct(
            F.col(load_column).alias("load_date"),
            F.lit(change_type).alias("change_type"),
            column_names.alias("changed_columns"),
        )
        return F.when(condition, details)

    changes = F.array(
        build_change(~in_previous_load & (F.col("position") > 1), "load_date", "added"),
        build_change(
            in_previous_load & (F.size(changed_columns) > 0),
            "load_date",
            "changed",
            changed_columns,
        ),
        build_change(~in_next_load, "following_load", "removed"),
    )
    return snapshots.select("ccn", F.inline(F.array_compact(changes))).select(
        "load_date", "ccn", "change_type", "changed_columns"
    )
