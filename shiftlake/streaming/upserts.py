"""Upsert streams into current-state tables.

Each merge keeps the latest row per key, ordered by the rows' own column values. The result is
therefore unaffected by arrival order or replayed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.sources.schemas import TIMESTAMP, STRING, LONG, schema_of
from shiftlake.sources.versioned import VersionedTable
from shiftlake.streaming.arrivals import run_foreach_batch
from shiftlake.warehouse.register import ATTRIBUTES, current_register

CURRENT_REGISTER_SCHEMA = schema_of(
    ccn=STRING,
    **dict.fromkeys(ATTRIBUTES, STRING),
    load_date=STRING,
    first_load_date=STRING,
)
FILE_TIMESTAMPS_SCHEMA = schema_of(
    file_name=STRING,
    polled_at=TIMESTAMP,
    list_pos=LONG,
    modified_time=STRING,
    file_id=STRING,
    saved_time=STRING,
)


def current_register_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, CURRENT_REGISTER_SCHEMA)


def file_timestamp_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, FILE_TIMESTAMPS_SCHEMA)


def upsert_register(register_df: DataFrame, table: VersionedTable) -> None:
    """Upsert each facility's current name, state and bed count from a stream of register rows."""
    updates_df = register_df.withColumn("first_load_date", F.col("load_date"))

    def upsert_batch(batch_df: DataFrame) -> None:
        table.update(
            lambda existing_df: current_register(batch_df.unionByName(existing_df))
        )

    run_foreach_batch(
        updates_df.select(CURRENT_REGISTER_SCHEMA.names), upsert_batch, table.root
    )


def upsert_file_timestamps(
    polls_df: DataFrame,
    expected_files_df: DataFrame,
    control_df: DataFrame,
    table: VersionedTable,
) -> None:
    """Upsert the latest listing for each expected file name from a stream of polls.

    ``control_df`` provides the initial timestamps and is ignored once the table exists.
    """
    if not table.exists():
        initial_df = control_df.withColumn("saved_time", F.col("modified_time"))
        table.update(
            lambda empty_df: empty_df.unionByName(initial_df, allowMissingColumns=True)
        )

    def upsert_batch(batch_df: DataFrame) -> None:
        # Deduplicate by file name before the join, since a file may be listed many times.
        latest_df = _get_latest_listings(
            batch_df.withColumn("saved_time", F.lit(None).cast("string"))
        )
        updates_df = latest_df.join(expected_files_df, "file_name", "left_semi")
        table.update(
            lambda existing_df: _get_latest_listings(
                updates_df.unionByName(existing_df)
            )
        )

    run_foreach_batch(polls_df, upsert_batch, table.root)


def _get_latest_listings(df: DataFrame) -> DataFrame:
    # Initial control rows have a null polled_at. Nulls sort first, so any poll supersedes them.
    listing = F.struct("polled_at", "list_pos", "modified_time", "file_id")
    return (
        df.groupBy("file_name")
        .agg(F.max(listing).alias("latest"), F.max("saved_time").alias("saved_time"))
        .select("file_name", "latest.*", "saved_time")
    )


def build_timestamp_report(table: VersionedTable) -> DataFrame:
    """Return current file timestamps, flagged as ``changed`` if they differ from ``saved_time``."""
    is_changed = ~F.col("modified_time").eqNullSafe(F.col("saved_time"))
    return table.read().select(
        "file_name",
        "modified_time",
        "file_id",
        "polled_at",
        is_changed.alias("changed"),
    )
