"""Refresh job: rebuild the processed tables from all loads in the raw tables."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.plans.compaction import finish_compaction
from shiftlake.session import write_concurrently
from shiftlake.sources.inputs import RawTables
from shiftlake.sources.schemas import (
    RAW_QUALITY,
    RAW_REGISTER,
    conform_to_schema,
    literal_column,
    require_columns,
)
from shiftlake.sources.scratch import materialize
from shiftlake.sources.tables import (
    append_rows,
    can_append,
    isin_null_safe,
    overwrite_partitions,
)
from shiftlake.warehouse.fact import (
    build_dimension,
    build_latest_fact,
    build_whole_fact,
    summarize_fact_by_month,
    register_renames,
)
from shiftlake.warehouse.processed import (
    DIMENSION,
    FACT,
    PARTITIONING,
    QUALITY,
    ProcessedZone,
)
from shiftlake.warehouse.register import standardize_register
from shiftlake.warehouse.staffing import standardize_staffing

log = logging.getLogger(__name__)


def run_refresh(
    spark: SparkSession, data_dir: str, processed_dir: str, *, latest_only: bool = False
) -> ProcessedZone:
    """Refresh the tables in ``processed_dir`` from the raw tables in ``data_dir``."""
    zone = ProcessedZone(spark, processed_dir)
    refresh(RawTables.read(spark, data_dir), zone, latest_only=latest_only)
    return zone


def refresh(raw: RawTables, zone: ProcessedZone, *, latest_only: bool = False) -> None:
    """Overwrite all three tables. Required columns are validated before anything is written.

    The refresh is idempotent, so an interrupted run can be retried. It is not atomic: readers may
    see a mix of old and new tables while it runs. Use ``VersionedZone`` to prevent that.

    ``latest_only`` deduplicates redelivered records and register snapshots in the fact table.
    """
    require_columns(
        conform_to_schema(raw.quality, RAW_QUALITY),
        [RAW_QUALITY.key_column],
        RAW_QUALITY.name,
    )
    fact = _build_fact_table(
        standardize_staffing(raw.staffing), raw.register, latest_only
    )
    load_dates = set()

    def write_staffing() -> None:
        zone.write(FACT, fact)
        refresh_dimension(raw.register, zone)

    def write_quality() -> None:
        zone.write(QUALITY, raw.quality)
        load_dates.update(_collect_load_dates(raw))

    zone.record_loads(None)
    write_concurrently(zone.spark, [write_staffing, write_quality])
    zone.record_loads(load_dates)
    log.info("refreshed %s", zone.root)


def add_loads(raw: RawTables, zone: ProcessedZone, load_dates: Collection[str]) -> None:
    """Apply loads incrementally. Equivalent to ``refresh`` if only these are missing or stale.

    A new load's fact rows, new facilities and quality rows are appended. Existing fact and quality
    files are not read or modified, so cost scales with the load rather than the history. If a load
    has changed (e.g. after a second run that day), only the affected fact partitions are rewritten.

    Falls back to a full refresh for a register snapshot (which affects every month), for new
    columns, and after an interrupted run.
    """
    is_new = F.col("load_date").isin(*load_dates)
    staffing = standardize_staffing(raw.staffing).filter(is_new)
    new_rows = {
        FACT: _build_fact_table(staffing, raw.register),
        DIMENSION: build_dimension(staffing, standardize_register(raw.register)),
        QUALITY: raw.quality.filter(is_new),
    }
    stored_loads = zone.loads()
    can_load_incrementally = (
        stored_loads is not None
        and all(can_append(rows, zone.path(table)) for table, rows in new_rows.items())
        and raw.register.filter(is_new).isEmpty()
    )
    if not can_load_incrementally:
        refresh(raw, zone)
        return

    finish_compaction(zone.spark, zone.path(FACT))
    zone.record_loads(None)
    if stored_loads.isdisjoint(load_dates):
        _append(new_rows, zone)
    else:
        _replace_fact_rows(is_new, new_rows[FACT], zone)
        refresh_dimension(raw.register, zone)
        zone.write(QUALITY, raw.quality)
    zone.record_loads(stored_loads.union(load_dates))
    log.info("added %s to %s", sorted(load_dates), zone.root)


def _append(new_rows: dict[str, DataFrame], zone: ProcessedZone) -> None:
    existing_keys = zone.read(DIMENSION).select(F.col("ccn").alias("known"))
    new_facilities = new_rows[DIMENSION].join(
        existing_keys, F.col("ccn").eqNullSafe(F.col("known")), "left_anti"
    )
    append_tasks = [
        partial(append_rows, rows, zone.path(table), PARTITIONING[table])
        for table, rows in (new_rows | {DIMENSION: new_facilities}).items()
    ]
    write_concurrently(zone.spark, append_tasks)


def _replace_fact_rows(
    replace_where: Column, rows: DataFrame, zone: ProcessedZone
) -> None:
    """Replace matching fact rows with ``rows``, overwriting only the affected month partitions."""
    existing = zone.read(FACT)
    affected_months = (
        existing.filter(replace_where).unionByName(rows).select("year_month").distinct()
    )
    months = [month for (month,) in affected_months.collect()]
    retained_rows = existing.filter(
        isin_null_safe("year_month", months) & ~replace_where
    )
    fact = materialize(retained_rows, "staying-rows").unionByName(rows)
    overwrite_partitions(fact, zone.path(FACT), "year_month", months)


def _collect_load_dates(raw: RawTables) -> set[str]:
    load_date_col = F.col("load_date").cast("string")
    date_dfs = [
        table.select(load_date_col) for table in raw if "load_date" in table.columns
    ]
    return {
        date
        for (date,) in reduce(DataFrame.union, date_dfs).dropna().distinct().collect()
    }


def refresh_staffing(
    raw_staffing: DataFrame,
    raw_register: DataFrame,
    zone: ProcessedZone,
    *,
    latest_only: bool = False,
) -> None:
    """Overwrite the fact and dimension tables. Register name, state and beds are optional."""
    zone.write(
        FACT,
        _build_fact_table(
            standardize_staffing(raw_staffing), raw_register, latest_only
        ),
    )
    refresh_dimension(raw_register, zone)


def refresh_dimension(raw_register: DataFrame, zone: ProcessedZone) -> None:
    """Rebuild the dimension table for the facilities in the stored fact table."""
    zone.write(
        DIMENSION, build_dimension(zone.read(FACT), standardize_register(raw_register))
    )


def reprocess_month(
    raw_staffing: DataFrame,
    raw_register: DataFrame,
    zone: ProcessedZone,
    year_month: str,
    *,
    latest_only: bool = False,
) -> None:
    """Rebuild one yyyy-MM fact partition from all loads, leaving other partitions unchanged.

    If the month may have new facilities, follow up with ``refresh_dimension``.
    """
    month = dt.date.fromisoformat(f"{year_month}-01")
    # Filter on the raw string so predicate pushdown can skip other months' data.
    month_filter = F.col("workdate").startswith(f"{month:%m}/")
    staffing = standardize_staffing(raw_staffing).filter(month_filter)
    stored_columns = map(literal_column, zone.read(FACT).columns)
    fact = _build_fact_table(staffing, raw_register, latest_only).select(
        *stored_columns
    )
    finish_compaction(zone.spark, zone.path(FACT))
    # This partition may now include loads that the others lack, so appending is no longer safe.
    zone.record_loads(None)
    overwrite_partitions(fact, zone.path(FACT), "year_month", [year_month])


def _build_fact_table(
    staffing: DataFrame, raw_register: DataFrame, latest_only: bool = False
) -> DataFrame:
    register = standardize_register(raw_register)
    require_columns(register, ["load_date"], RAW_REGISTER.name)
    register = register.withColumnsRenamed(register_renames(staffing, register))
    return (build_latest_fact if latest_only else build_whole_fact)(staffing, register)


def summarize(zone: ProcessedZone) -> DataFrame:
    """Return summary counts: one row per fact table month and one for each other table."""

    def count_rows_and_facilities(rows: DataFrame, key: str) -> DataFrame:
        return rows.agg(
            F.count("*").alias("row_count"), F.count_distinct(key).alias("facilities")
        )

    summaries = {
        FACT: summarize_fact_by_month(zone.read(FACT)),
        DIMENSION: count_rows_and_facilities(zone.read(DIMENSION), "ccn"),
        QUALITY: count_rows_and_facilities(
            conform_to_schema(zone.read(QUALITY), RAW_QUALITY), RAW_QUALITY.key_column
        ),
    }
    labeled = (
        rows.select(F.lit(table).alias("table_name"), "*")
        for table, rows in summaries.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labeled)
