"""Build the file manifest for an ingestion run and report the results per folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.ingestion.listing import current_files
from shiftlake.operators.running import with_group_aggregate
from shiftlake.sources.file_store import FileStore
from shiftlake.sources.raw_zone import landed_key

UPLOADED = "uploaded"
SKIPPED = "skipped"
MISSING = "missing"
FAILED = "failed"
STATUSES = (UPLOADED, SKIPPED, MISSING, FAILED)

# HTTP-style status codes for per-folder results.
_SUCCESS_CODE, _FAILURE_CODE = 200, 500


def has_status(status: str) -> Column:
    return F.col("status") == status


def build_manifest(
    expected: DataFrame, listing: DataFrame, saved_state: DataFrame
) -> DataFrame:
    """Return each expected file with its ``previous_time`` and ingestion ``status``.

    Timestamps are compared only for equality, so reverting to an older one also counts as a change.
    """
    previous = saved_state.select(
        "file_name", F.col("modified_time").alias("previous_time")
    )
    status = (
        F.when(F.col("file_id").isNull(), MISSING)
        .when(F.col("modified_time") == F.col("previous_time"), SKIPPED)
        .otherwise(UPLOADED)
    )
    files = current_files(expected, listing).join(previous, "file_name", "left")
    return files.withColumn("status", status)


def flag_folders(files: DataFrame, condition: Column, output_col: str) -> DataFrame:
    """Add ``output_col``, indicating whether any file in the row's folder meets ``condition``."""
    return with_group_aggregate(
        files, "folder_id", "file_name", F.bool_or, condition, output_col
    )


def plan_run(
    store: FileStore,
    saved_state: DataFrame,
    load_date: str,
    pending_landings: DataFrame | None = None,
) -> DataFrame:
    """Build the manifest to execute, with a ``landed_key`` for each file to upload.

    A changed file that cannot be fetched gets an ``error``, which fails its folder.
    ``pending_landings`` holds the landings started by earlier runs. If a file's saved timestamp
    has not changed since then, the file may already exist under the earlier ``load_date``, so
    that date is reused to avoid a duplicate.
    """
    fetchable = store.contents.select("file_id", F.lit(True).alias("fetchable"))
    is_unfetchable = has_status(UPLOADED) & F.col("fetchable").isNull()
    manifest = (
        build_manifest(store.expected, store.listing, saved_state)
        # Use the file name as the join key for unlisted files to avoid skew from null keys.
        .withColumn("_sought", F.coalesce("file_id", "file_name"))
        .join(fetchable.withColumnRenamed("file_id", "_sought"), "_sought", "left")
        .withColumn(
            "error",
            F.when(is_unfetchable, F.concat(F.lit("cannot fetch "), "file_name")),
        )
        .drop("_sought", "fetchable")
    )
    pending_date = F.lit(None).cast("string")
    if pending_landings is not None:
        pending = pending_landings.select(
            "file_name", F.struct("previous_time", "load_date").alias("begun")
        )
        manifest = manifest.join(pending, "file_name", "left")
        is_uncommitted = F.col("begun.previous_time").eqNullSafe(F.col("previous_time"))
        pending_date = F.when(is_uncommitted, F.col("begun.load_date"))
    return (
        propagate_folder_failures(manifest)
        .withColumn(
            "load_date",
            F.coalesce(pending_date, F.when(has_status(UPLOADED), load_date)),
        )
        .withColumn(
            "landed_key", F.when(has_status(UPLOADED), landed_key(F.col("load_date")))
        )
        .drop("begun")
    )


def propagate_folder_failures(files: DataFrame) -> DataFrame:
    """Mark every file in a folder as failed if any of them has an ``error``."""
    status = F.when(F.col("folder_failed"), FAILED).otherwise(F.col("status"))
    flagged = flag_folders(files, F.col("error").isNotNull(), "folder_failed")
    return flagged.withColumn("status", status).drop("folder_failed")


def summarize_run(plan: DataFrame) -> DataFrame:
    """Return one row per folder with its files by status in processing order, or an ``error``."""

    def collect_ordered(condition: Column, value_col: str) -> Column:
        entry = F.struct("file_order", "file_name", F.col(value_col).alias("value"))
        return F.array_sort(F.collect_list(F.when(condition, entry)))["value"]

    failed = F.bool_or(has_status(FAILED))
    errors = F.array_join(F.array_sort(F.collect_set("error")), "; ")
    return plan.groupBy("folder_id").agg(
        F.when(failed, FAILED).otherwise("success").alias("status"),
        F.when(failed, _FAILURE_CODE).otherwise(_SUCCESS_CODE).alias("status_code"),
        F.when(~failed, collect_ordered(has_status(UPLOADED), "landed_key")).alias(
            "uploaded_files"
        ),
        F.when(~failed, collect_ordered(has_status(SKIPPED), "file_name")).alias(
            "skipped_files"
        ),
        F.when(~failed, collect_ordered(has_status(MISSING), "file_name")).alias(
            "missing_files"
        ),
        F.bool_or(has_status(UPLOADED)).alias("refresh_triggered"),
        F.when(failed, errors).alias("error"),
    )


def write_run_results(plan: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per folder to a new path and read the results back."""
    results = summarize_run(plan)
    results.write.json(path)
    return plan.sparkSession.read.schema(results.schema).json(path, mode="FAILFAST")
