"""Define the three SQL reporting views and build the enriched fact DataFrame."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.operators.joins import join_lookup
from shiftlake.sources import catalog
from shiftlake.sources.catalog import qualify_name
from shiftlake.sources.scratch import materialize
from shiftlake.sources.storage import Storage
from shiftlake.warehouse.fact import build_fact
from shiftlake.warehouse.processed import DIMENSION, FACT, PARTITIONING, ProcessedZone
from shiftlake.warehouse.register import ATTRIBUTES, current_register, drop_null_ccn

# Dashboards and saved queries depend on these view names and columns.
ENRICHED_VIEW = "v_fact_staffing_enriched"
MONTHLY_VIEW = "v_monthly_staffing_kpis"
FACILITY_VIEW = "v_top_facilities_utilization"
# Points to the active release. All public views read through it.
_CURRENT_RELEASE_VIEW = "served_release"
VIEW_COLUMNS = {
    ENRICHED_VIEW: (
        "ccn",
        "work_date",
        "year_month",
        "provider_name",
        "facility_state",
        "certified_beds",
        "mds_census",
        "hrs_rn",
        "hrs_lpn",
        "hrs_cna",
        "total_nurse_hours",
        "nurse_to_patient_ratio",
        "bed_utilization_rate",
    ),
    MONTHLY_VIEW: (
        "year_month",
        "avg_nurse_to_patient_ratio",
        "avg_bed_utilization_rate",
        "total_nurse_hours",
        "avg_mds_census",
    ),
    FACILITY_VIEW: (
        "provider_name",
        "ccn",
        "avg_bed_utilization_rate",
        "avg_nurse_to_patient_ratio",
        "total_nurse_hours",
    ),
}
_KPI_SQL = {
    "avg_nurse_to_patient_ratio": "avg(nurse_to_patient_ratio)",
    "avg_bed_utilization_rate": "avg(bed_utilization_rate)",
    "avg_mds_census": "avg(mds_census)",
    "total_nurse_hours": "sum(total_nurse_hours)",
}


def build_enriched_fact(staffing: DataFrame, register: DataFrame) -> DataFrame:
    """Build the enriched view's rows directly from the inputs.

    The current attributes are joined to the register first, so the staffing records are joined
    once rather than twice. Utilization still uses each register row's own bed count.
    """
    current_attrs = current_register(register).select(
        "ccn", F.struct(*ATTRIBUTES).alias("current")
    )
    register_beds = drop_null_ccn(register).select("ccn", "certified_beds")
    lookup = materialize(join_lookup(register_beds, current_attrs, ["ccn"]), "register")
    fact = build_fact(staffing, lookup).withColumns(
        {a: F.col("current")[a] for a in ATTRIBUTES}
    )
    return fact.select(*VIEW_COLUMNS[ENRICHED_VIEW])


def _enriched_sql(
    fact_table: str, dimension_table: str, dimension_columns: Sequence[str]
) -> str:
    """Build the enriched view's query. Missing attributes are null to keep the schema stable."""

    def column_sql(column: str) -> str:
        if column not in ATTRIBUTES:
            return f"fact.{column}"
        return (
            f"facility.{column}"
            if column in dimension_columns
            else "CAST(NULL AS STRING)"
        )

    columns = ", ".join(
        f"{column_sql(column)} AS {column}" for column in VIEW_COLUMNS[ENRICHED_VIEW]
    )
    # A null CCN has null attributes, so <=> returns the same rows as =. With =, Spark would leave
    # a skewed join key in one task to avoid an extra shuffle when grouping by facility.
    return (
        f"SELECT {columns} FROM {fact_table} AS fact "
        f"LEFT JOIN {dimension_table} AS facility ON fact.ccn <=> facility.ccn"
    )


def _kpi_sql(database: str, view: str) -> str:
    columns = ", ".join(
        f"{_KPI_SQL.get(name, name)} AS {name}" for name in VIEW_COLUMNS[view]
    )
    return f"SELECT {columns} FROM {qualify_name(database, ENRICHED_VIEW)} GROUP BY ALL"


def publish_views(zone: ProcessedZone, database: str) -> None:
    """Register the processed tables in the database, and create or replace the views over them.

    Call this after each refresh so that the catalog picks up added and removed month partitions.
    """
    spark = zone.spark
    if spark.catalog.tableExists(qualify_name(database, _CURRENT_RELEASE_VIEW)):
        for view in (*PARTITIONING, _CURRENT_RELEASE_VIEW):
            if catalog.get_table_type(spark, qualify_name(database, view)) == "VIEW":
                spark.sql(f"DROP VIEW {qualify_name(database, view)}")
    names = {table: qualify_name(database, table) for table in PARTITIONING}
    enriched_query = _register_tables(zone, database, names, names)
    catalog.define_view(spark, qualify_name(database, ENRICHED_VIEW), enriched_query)
    _define_kpi_views(spark, database)


def serve_release(zone: ProcessedZone, database: str) -> None:
    """Atomically point the three public table names and three views at an immutable zone.

    The zone's tables are registered under release-specific names. A single view unions them all,
    and each public view selects its own branch, so altering that one view completes the cutover.
    The optimizer eliminates the other branches and still prunes columns and month partitions.
    """
    spark = zone.spark
    names = _get_release_table_names(zone, database)
    # Existing tables may be in use. After an interrupted run they need at most partition recovery.
    missing_tables = [
        table for table, name in names.items() if not spark.catalog.tableExists(name)
    ]
    sources = {
        ENRICHED_VIEW: f"({_register_tables(zone, database, names, missing_tables)})",
        **names,
    }
    if FACT not in missing_tables:
        spark.catalog.recoverPartitions(names[FACT])

    def build_branch_sql(source: str) -> str:
        columns = (
            f"{'struct(*)' if alias == source else 'NULL'} AS {alias}"
            for alias in sources
        )
        return f"SELECT '{source}' AS part, {', '.join(columns)} FROM {sources[source]}"

    release_view = qualify_name(database, _CURRENT_RELEASE_VIEW)
    catalog.define_view(
        spark, release_view, " UNION ALL ".join(map(build_branch_sql, sources))
    )
    for source in sources:
        query = f"SELECT {source}.* FROM {release_view} WHERE part = '{source}'"
        catalog.define_view(spark, qualify_name(database, source), query, evolving=True)
    _define_kpi_views(spark, database)


def unregister_release(zone: ProcessedZone, database: str) -> None:
    """Remove an inactive release's tables from the catalog."""
    for name in _get_release_table_names(zone, database).values():
        catalog.unregister_table(zone.spark, name)


def _get_release_table_names(zone: ProcessedZone, database: str) -> dict[str, str]:
    """Derive table names from the zone's location, so that a relocated lake is re-registered."""
    path_hash = hashlib.sha256(
        Storage(zone.spark).absolute(zone.root).encode()
    ).hexdigest()[:12]
    return {
        table: qualify_name(database, f"{table}_{path_hash}") for table in PARTITIONING
    }


def _register_tables(
    zone: ProcessedZone, database: str, names: Mapping[str, str], tables: Iterable[str]
) -> str:
    """Register ``tables`` under their ``names`` and return the enriched view's query."""
    schemas = {table: zone.read(table).schema for table in PARTITIONING}
    catalog.ensure_database(zone.spark, database, zone.root)
    for table in tables:
        path = zone.path(table)
        partition_by = PARTITIONING[table]
        catalog.register_table(
            zone.spark, names[table], path, schemas[table], partition_by
        )
    return _enriched_sql(names[FACT], names[DIMENSION], schemas[DIMENSION].names)


def _define_kpi_views(spark: SparkSession, database: str) -> None:
    for view in (MONTHLY_VIEW, FACILITY_VIEW):
        catalog.define_view(
            spark, qualify_name(database, view), _kpi_sql(database, view)
        )


def describe_views(spark: SparkSession, database: str) -> DataFrame:
    """Return each view's columns, row count and total nurse hours (equal across all three)."""

    def describe_view(view: str) -> DataFrame:
        df = spark.table(qualify_name(database, view))
        return df.agg(
            F.lit(view).alias("view_name"),
            F.lit(df.columns).alias("column_names"),
            F.count("*").alias("row_count"),
            F.sum("total_nurse_hours").alias("total_nurse_hours"),
        )

    return reduce(DataFrame.union, map(describe_view, VIEW_COLUMNS))
