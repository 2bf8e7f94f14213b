"""Compact small files left by appends to the fact table's month partitions, preserving all rows."""

from __future__ import annotations

import math
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.session import tuned_for_writing
from shiftlake.sources.commits import CommitLog
from shiftlake.sources.storage import Storage, join_path
from shiftlake.sources.tables import (
    CODEC,
    NULL_PARTITION,
    copy_table_files,
    isin_null_safe,
    read_table,
)
from shiftlake.warehouse.fact import summarize_fact_by_month

TARGET_FILE_BYTES = 128 * 1024**2

# The underscore hides this folder from readers. A refresh that replaces the fact table deletes it.
_WORK_FOLDER = "_compaction"
# Output files are built from whole input splits, so several splits per file keep sizes balanced.
_SPLITS_PER_FILE = 4


@dataclass(frozen=True)
class MonthFileStats:
    count: int
    size: int


def month_files(
    spark: SparkSession, fact_path: str
) -> dict[str | None, MonthFileStats]:
    """Return the file count and total size per month, including None, without opening any file."""
    months = (
        _list_data_files(spark, fact_path)
        .groupBy("year_month")
        .agg(F.count("*"), F.sum("length"))
    )
    return {
        month: MonthFileStats(count, size) for month, count, size in months.collect()
    }


def compact_fact(
    spark: SparkSession,
    fact_path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    *,
    months: dict[str | None, MonthFileStats] | None = None,
) -> list[str | None]:
    """Compact partitions with more files than their size requires, and return their months.

    The original files are backed up, and the backup is committed before any file is replaced.
    After an interruption, this job or the next append to the fact table restores the partitions
    from that backup. Pass a fresh ``month_files`` result as ``months`` to avoid recomputing it.
    """
    if target_bytes < 1:
        raise ValueError("the target size must be positive")
    finish_compaction(spark, fact_path)
    if months is None:
        months = month_files(spark, fact_path)
    targets = {
        month: target_count
        for month, stats in months.items()
        if stats.count > (target_count := math.ceil(stats.size / target_bytes))
    }
    if targets:
        work_dir = join_path(fact_path, _WORK_FOLDER)
        log = _log(spark, fact_path)
        backup, remove_backup = Storage(spark).new_folder(work_dir, "months")
        old_files = _list_data_files(spark, fact_path).filter(
            _lookup_by_month(targets).isNotNull()
        )
        copy_table_files(old_files, fact_path, join_path(work_dir, backup))
        log.append(log.latest(), copy=backup, files=list(targets.items()))
        finish_compaction(spark, fact_path)
        remove_backup()
    return list(targets)


def compact_and_report(
    spark: SparkSession, fact_path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact and reread the table, returning a monthly summary with before/after file stats."""
    finish_compaction(spark, fact_path)
    stats_before = month_files(spark, fact_path)
    compact_fact(spark, fact_path, target_bytes, months=stats_before)
    metrics = {
        "files_before": {month: s.count for month, s in stats_before.items()},
        "bytes_before": {month: s.size for month, s in stats_before.items()},
        "files_after": {
            month: s.count for month, s in month_files(spark, fact_path).items()
        },
    }
    summary = summarize_fact_by_month(read_table(spark, fact_path))
    return summary.withColumns(
        {name: _lookup_by_month(values) for name, values in metrics.items()}
    )


def finish_compaction(spark: SparkSession, fact_path: str) -> None:
    """Complete any pending compaction by overwriting its partitions from the committed backup."""
    log = _log(spark, fact_path)
    commit = log.latest()
    if commit.details:
        backup_df = read_table(
            spark, join_path(fact_path, _WORK_FOLDER, commit.details["copy"])
        )
        file_counts = dict(commit.details["files"])
        writer = _dealt_to_files(backup_df, file_counts).write.partitionBy("year_month")
        writer.options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
        with _override_split_size(spark, max(file_counts.values())):
            writer.parquet(fact_path, mode="overwrite", compression=CODEC)
        log.append(commit)


def _log(spark: SparkSession, fact_path: str) -> CommitLog:
    return CommitLog(spark, join_path(fact_path, _WORK_FOLDER, "_commits"))


def _list_data_files(spark: SparkSession, fact_path: str) -> DataFrame:
    """List each ``file``, relative to the table root, with its ``year_month`` and ``length``."""
    files = spark.read.format("binaryFile").load(fact_path, recursiveFileLookup=True)
    pattern = r"/(year_month=([^/]+)/[^/]+)\z"
    return files.select(
        F.regexp_extract("path", pattern, 1).alias("file"),
        F.nullif(F.regexp_extract("path", pattern, 2), F.lit(NULL_PARTITION)).alias(
            "year_month"
        ),
        "length",
    )


def _lookup_by_month(values: dict[str | None, int]) -> Column:
    """Look up each row's month in ``values``, returning null if it is missing."""
    pairs = (
        F.lit(item)
        for month, n in values.items()
        for item in (month or NULL_PARTITION, n)
    )
    by_month = F.create_map(*pairs).cast("map<string,bigint>")
    return by_month[F.coalesce("year_month", F.lit(NULL_PARTITION))]


def _override_split_size(spark: SparkSession, files: int) -> AbstractContextManager:
    """Temporarily configure scans to produce enough input splits for ``files`` output files."""
    min_splits = max(_SPLITS_PER_FILE * files, spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.files.minPartitionNum": str(min_splits),
        # Spark would otherwise run a union of single-file months as one task.
        "spark.sql.unionOutputPartitioning": "false",
    }
    return tuned_for_writing(spark, settings)


def _dealt_to_files(rows: DataFrame, files: dict[str | None, int]) -> DataFrame:
    """Coalesce each month's input splits into one partition per output file.

    There is no shuffle or sort, so adjacent rows stay together and compression is preserved.
    """
    months = (
        rows.filter(isin_null_safe("year_month", [m])).coalesce(n)
        for m, n in files.items()
    )
    return reduce(DataFrame.union, months)
