"""Incrementally update stored tables by merging new and changed loads."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import partial
from itertools import batched

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlake.functions.dates import month_of
from shiftlake.sources.schemas import DATE, DOUBLE, STRING, LONG, schema_of
from shiftlake.sources.versioned import VersionedTable
from shiftlake.warehouse.quality import SCORES, current_scores, extract_scores
from shiftlake.warehouse.staffing import aggregate_daily_totals_by_load

FACILITY_DAYS_SCHEMA = schema_of(
    ccn=STRING,
    work_date=DATE,
    year_month=STRING,
    first_load_date=STRING,
    last_load_date=STRING,
    row_count=LONG,
    total_nurse_hours=DOUBLE,
    mds_census=LONG,
)
CURRENT_SCORES_SCHEMA = schema_of(
    ccn=STRING,
    measure_code=STRING,
    **dict.fromkeys(SCORES, DOUBLE),
    load_date=STRING,
    first_load_date=STRING,
)

# Batch size for merging a backlog. Balances fewer rewrites against rework after an interruption.
LOADS_PER_COMMIT = 6


def facility_day_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, FACILITY_DAYS_SCHEMA, partition_by="year_month")


def score_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, CURRENT_SCORES_SCHEMA)


def _fingerprint_loads(df: DataFrame) -> dict[str, str]:
    """Return a fingerprint per load to detect changes, such as appends from a same-day rerun.

    File sources are hashed by file name, size and modification time, so only ``load_date`` is read.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        cols = [
            metadata[name]
            for name in ("file_name", "file_size", "file_modification_time")
        ]
    except AnalysisException:
        cols = ["*"]
    by_hash = df.select("load_date", F.xxhash64(*cols).alias("mark")).groupBy(
        "load_date", "mark"
    )
    fingerprint = F.hex(F.bit_xor(F.xxhash64("mark", "count")))
    return dict(by_hash.count().groupBy("load_date").agg(fingerprint).collect())


def _commits(
    df: DataFrame, table: VersionedTable, again: Collection[str], batch_size: int
) -> Iterator[tuple[DataFrame, dict]]:
    """Yield the rows and commit metadata for each batch of pending loads, in date order."""
    merged = table.notes().get("fingerprints", {})
    current = _fingerprint_loads(df)
    pending = sorted(
        load for load in current if load in again or current[load] != merged.get(load)
    )
    for loads in batched(pending, batch_size):
        merged = merged | {load: current[load] for load in loads}
        metadata = {"merged_loads": sorted(merged), "fingerprints": merged}
        yield df.filter(F.col("load_date").isin(*loads)), metadata


def merge_staffing_loads(
    staffing: DataFrame,
    table: VersionedTable,
    again: Collection[str] = (),
    loads_per_commit: int = LOADS_PER_COMMIT,
) -> None:
    """Merge new and changed loads, plus those in ``again``, rewriting only the affected months.

    The latest load takes precedence for each facility-day, regardless of merge order.
    """
    affected_months = F.collect_set(
        F.when(F.col("ccn").isNotNull(), F.col("year_month"))
    )
    for batch, metadata in _commits(staffing, table, again, loads_per_commit):
        months = batch.agg(affected_months).first()[0]
        table.update(
            partial(_merge_days, aggregate_daily_totals_by_load(batch)),
            partitions=months,
            **metadata,
        )


def _merge_days(arriving: DataFrame, stored: DataFrame) -> DataFrame:
    updates = arriving.select(
        "ccn",
        "work_date",
        F.col("load_date").alias("first_load_date"),
        F.col("load_date").alias("last_load_date"),
        "row_count",
        F.col("hours").alias("total_nurse_hours"),
        F.col("census").alias("mds_census"),
        F.lit(True).alias("is_new"),
    )
    existing = stored.drop("year_month").withColumn("is_new", F.lit(False))
    # Each facility-day has one row per load here. A reprocessed load replaces its stored version.
    latest_first = Window.partitionBy("work_date", "ccn").orderBy(
        F.desc("last_load_date"), F.desc("is_new")
    )
    full_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        existing.unionByName(updates)
        .withColumns(
            {
                "first_load_date": F.min("first_load_date").over(full_window),
                "recency": F.row_number().over(latest_first),
            }
        )
        .filter(F.col("recency") == 1)
        .withColumn("year_month", month_of(F.col("work_date")))
    )


def merge_quality_loads(
    raw: DataFrame,
    table: VersionedTable,
    again: Collection[str] = (),
    loads_per_commit: int = LOADS_PER_COMMIT,
) -> None:
    """Upsert new and changed loads, plus those in ``again``, keeping scores absent from a load."""
    for batch, metadata in _commits(raw, table, again, loads_per_commit):
        table.update(partial(_merge_scores, extract_scores(batch)), **metadata)


def _merge_scores(arriving: DataFrame, stored: DataFrame) -> DataFrame:
    # Null out a reprocessed load's stored scores so the new ones replace them: nulls lose ties.
    join_keys = ["ccn", "measure_code", "load_date"]
    redelivered = arriving.select(*join_keys, F.lit(True).alias("again")).distinct()
    masked_scores = {
        name: F.when(F.col("again").isNull(), F.col(name)) for name in SCORES
    }
    existing = (
        stored.join(redelivered, join_keys, "left")
        .withColumns(masked_scores)
        .drop("again")
    )
    return current_scores(existing.unionByName(arriving))
