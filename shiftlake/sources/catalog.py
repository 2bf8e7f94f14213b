"""Register stored tables in Spark's catalog, so that SQL users can query them by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from shiftlake.sources.storage import Storage


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualify_name(database: str, name: str) -> str:
    return f"{quoted(database)}.{quoted(name)}"


def _location_clause(spark: SparkSession, path: str) -> str:
    """Build a LOCATION clause with an absolute path.

    Spark would resolve a relative path against its warehouse directory.
    """
    escaped_path = (
        Storage(spark).absolute(path).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped_path}'"


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} {_location_clause(spark, location)}"
    )


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Register a Parquet directory as an external table, replacing any existing registration."""
    if not Storage(spark).exists(path):
        raise FileNotFoundError(path)
    columns = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    unregister_table(spark, name)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet {partition_clause} {_location_clause(spark, path)}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)


def get_table_type(spark: SparkSession, name: str) -> str | None:
    """Return ``EXTERNAL``, ``MANAGED`` or ``VIEW``, or None if ``name`` does not exist."""
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def unregister_table(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog, if it exists.

    Managed tables are rejected, because dropping one would delete its files.
    """
    table_type = get_table_type(spark, name)
    if table_type not in (None, "EXTERNAL"):
        raise ValueError(f"{name} exists and is not an external table")
    if table_type:
        spark.sql(f"DROP TABLE {name}")


def define_view(
    spark: SparkSession, name: str, query: str, *, evolving: bool = False
) -> None:
    """Create the view, or alter it atomically; CREATE OR REPLACE would drop it first.

    If ``evolving`` is set, create it with schema evolution so that its columns track the query's.
    """
    if get_table_type(spark, name) == "VIEW":
        spark.sql(f"ALTER VIEW {name} AS {query}")
    else:
        unregister_table(spark, name)
        spark.sql(
            f"CREATE VIEW {name} {'WITH SCHEMA EVOLUTION' if evolving else ''} AS {query}"
        )
