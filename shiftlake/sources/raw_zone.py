"""Store and read unmodified source files at ``<prefix>load_date=<date>/<file name>``."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.functions.arithmetic import or_zero
from shiftlake.sources import csv_pieces
from shiftlake.sources.files import list_files, write_files
from shiftlake.sources.schemas import FEEDS, STRING, LONG, Feed, schema_of
from shiftlake.sources.scratch import materialize_with_metrics
from shiftlake.sources.storage import Storage, join_path

LANDING_RESULT_SCHEMA = schema_of(
    landed_key=STRING, landed_bytes=LONG, landing_error=STRING
)

_LOAD_PARTITION_PREFIX = "load_date="
_KEY_PATTERN = rf"(?s)\A(.*/){_LOAD_PARTITION_PREFIX}([^/]*)/([^/]*)\z"
_KEY_PARTS = ("raw_prefix", "load_date", "file_name")


def checked_load_date(load_date: str | dt.date | None) -> str:
    """Validate the load date and format it as yyyy-MM-dd, defaulting to today in UTC."""
    if load_date is None:
        load_date = dt.datetime.now(dt.UTC).date()
    return dt.date.fromisoformat(str(load_date)).isoformat()


def load_folder(root: str, feed: Feed, load_date: str) -> str:
    return join_path(root, feed.prefix, _LOAD_PARTITION_PREFIX + load_date)


def landed_key(load_date: Column) -> Column:
    """Build a file's raw zone key from its ``raw_prefix``, load date and ``file_name``."""
    return F.concat(
        "raw_prefix", F.lit(_LOAD_PARTITION_PREFIX), load_date, F.lit("/"), "file_name"
    )


def _extract_path_parts() -> list[Column]:
    groups = enumerate(_KEY_PARTS, start=1)
    return [
        F.regexp_extract("path", _KEY_PATTERN, group).alias(name)
        for group, name in groups
    ]


def try_land_files(
    files_df: DataFrame, root: str, source_root: str | None = None
) -> tuple[DataFrame, str | None]:
    """Write each row's ``content`` to its ``landed_key`` under ``root``, recording any failures.

    Returns one result row per file, plus one error message if any write failed. If ``source_root``
    is set, each file is copied from ``<source_root>/<file_id>`` instead.
    """
    source_col = F.col("file_id" if source_root else "content").alias("source")
    manifest_df = files_df.select(F.col("landed_key").alias("path"), source_col)
    writes_df = write_files(manifest_df, root, source_root).toDF(
        *LANDING_RESULT_SCHEMA.names
    )
    results_df, metrics = materialize_with_metrics(
        writes_df, "receipts", error=F.min("landing_error")
    )
    return results_df, metrics["error"]


def land_files(
    files_df: DataFrame, root: str, source_root: str | None = None
) -> DataFrame:
    """Write files with ``try_land_files`` and raise ``OSError`` if any write fails."""
    results_df, error = try_land_files(files_df, root, source_root)
    if error:
        raise OSError(error)
    return results_df.drop("landing_error")


class LandedFiles:
    """A snapshot of the raw zone file listing for one load or all loads, taken at construction."""

    def __init__(self, spark: SparkSession, root: str, load_date: str | None = None):
        def sum_read_cost(condition: Column) -> Column:
            return or_zero(F.sum(F.when(condition, csv_pieces.estimate_read_cost())))

        self._root = root
        self._files, self._costs = materialize_with_metrics(
            list_files(_list_load_folders(spark, root, load_date), root),
            "landed",
            large=sum_read_cost(F.col("size") > csv_pieces.PIECE_BYTES),
            **{
                feed.name: sum_read_cost(F.col("path").startswith(feed.prefix))
                for feed in FEEDS
            },
        )
        if self._costs["large"]:
            self._pieces = csv_pieces.plan_file_splits(
                self._files, root, self._costs["large"]
            )
        else:
            self._pieces = csv_pieces.plan_whole_file_splits(self._files)

    def listing(self) -> DataFrame:
        """Return ``(raw_prefix, load_date, file_name, landed_bytes)`` for each file."""
        return self._files.select(
            *_extract_path_parts(), F.col("size").alias("landed_bytes")
        )

    def read(self, *feeds: Feed) -> DataFrame:
        """Read the feeds' splits as ``(raw_prefix, load_date, file_name, offset, content)``."""
        raw_prefix, *_ = path_parts = _extract_path_parts()
        splits_df = self._pieces.filter(
            raw_prefix.isin([feed.prefix for feed in feeds])
        )
        read_cost = sum(self._costs[feed.name] for feed in feeds)
        return csv_pieces.read_splits(splits_df, self._root, read_cost).select(
            *path_parts, "offset", "content"
        )


def _list_load_folders(
    spark: SparkSession, root: str, load_date: str | None
) -> DataFrame:
    """List the load partition directories. There is at most one per feed and calendar day."""
    storage = Storage(spark)
    partition_dirs = [
        feed.prefix + name
        for feed in FEEDS
        for name in storage.names_in(join_path(root, feed.prefix))
        if name.startswith(_LOAD_PARTITION_PREFIX)
        and load_date in (None, name.removeprefix(_LOAD_PARTITION_PREFIX))
    ]
    return spark.createDataFrame(
        pa.table({"folder": pa.array(partition_dirs, pa.string())})
    )
