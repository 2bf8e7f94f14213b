"""The upstream file store that source files are ingested from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.sources.files import list_files
from shiftlake.sources.inputs import read_input
from shiftlake.sources.schemas import EXPECTED_FILES, SOURCE_FILES, SOURCE_LISTING
from shiftlake.sources.scratch import materialize


@dataclass(frozen=True)
class FileStore:
    """A source's expected files, file listing and fetchable contents.

    ``contents`` has each fetchable ``file_id`` with its ``content``. If ``root`` is set, the
    ``content`` column is not required, because the ID is the file's path relative to ``root``.
    """

    expected: DataFrame
    listing: DataFrame
    contents: DataFrame
    root: str | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> FileStore:
        """Load a store that has been exported to three input tables."""
        contents = read_input(spark, data_dir, SOURCE_FILES).select(
            "file_id", F.col("csv_text").cast("binary").alias("content")
        )
        return cls(
            read_input(spark, data_dir, EXPECTED_FILES),
            read_input(spark, data_dir, SOURCE_LISTING),
            contents,
        )

    @classmethod
    def from_folders(cls, expected: DataFrame, root: str) -> FileStore:
        """Create a store from a snapshot listing of files at ``<root>/<folder_id>/<file_name>``.

        Each file's timestamp is its modification time. Listing does not open any files.
        """
        parallelism = expected.sparkSession.sparkContext.defaultParallelism
        folders = (
            expected.select(F.col("folder_id").alias("folder"))
            .distinct()
            .repartition(parallelism)
        )
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        modified_at = F.timestamp_add("MILLISECOND", "modified_ms", epoch)
        listing = list_files(folders, root).select(
            F.xxhash64("path").alias("list_pos"),
            F.col("path").alias("file_id"),
            "file_name",
            F.date_format(modified_at, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias(
                "modified_time"
            ),
            F.array("folder").alias("parents"),
            F.lit(False).alias("trashed"),
        )
        listing = materialize(listing, "listing")
        return cls(expected, listing, listing.select("file_id"), root)
