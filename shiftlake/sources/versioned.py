"""Versioned Parquet tables that support read-modify-write updates."""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftlake.session import tuned_for_writing
from shiftlake.sources.commits import Commit, CommitLog
from shiftlake.sources.storage import Storage, join_path, unique_name
from shiftlake.sources.tables import read_parquet

_UNPARTITIONED_KEY = "."


class VersionedTable:
    """A copy-on-write table whose updates become visible only after they are committed.

    Data is stored in ``<root>/version=<id>``, or in ``<root>/<column>=<value>/version=<id>`` if
    the table is partitioned. Partition values must be path-safe strings, such as months.
    Superseded versions are retained because readers may still be using them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self._schema = schema
        self._partition_by = partition_by
        self._log = CommitLog(spark, join_path(root, "_commits"))

    def notes(self) -> dict[str, Any]:
        """Return the accumulated commit metadata, which is empty before the first update."""
        return self._log.latest().details.get("notes", {})

    def exists(self) -> bool:
        return self._log.latest().number > 0

    def read(self) -> DataFrame:
        """Read the latest committed snapshot, which is empty before the first update."""
        return self._read(self._versions(self._log.latest()))

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
        **notes: Any,
    ) -> None:
        """Apply ``transform`` to the current data and atomically commit the result with ``notes``.

        If ``partitions`` is set, only those partitions are read and rewritten, and ``transform``
        must not produce rows outside them.
        """
        last_commit = self._log.latest()
        versions = self._versions(last_commit)
        replaced = {
            partition: version
            for partition, version in versions.items()
            if partitions is None or partition in partitions
        }
        with tuned_for_writing(self.spark):
            written = self._write(
                transform(self._read(replaced)).select(self._schema.names)
            )
        if partitions is not None and not set(written) <= set(partitions):
            raise ValueError(
                f"update wrote {sorted(written)}, not only {sorted(partitions)}"
            )
        unchanged = {
            partition: versions[partition]
            for partition in versions.keys() - replaced.keys()
        }
        self._log.append(
            last_commit,
            versions=dict(sorted({**unchanged, **written}.items())),
            notes={**last_commit.details.get("notes", {}), **notes},
        )

    def replaced_folders(self) -> list[str]:
        """List version directories not in the latest commit. Do not call during an update."""
        active_dirs = {
            self._folder(*version)
            for version in self._versions(self._log.latest()).items()
        }
        storage = Storage(self.spark)
        all_dirs = storage.matching(self._folder("*", "*"))
        return sorted(set(all_dirs) - set(map(storage.absolute, active_dirs)))

    @staticmethod
    def _versions(commit: Commit) -> dict[str, str]:
        return commit.details.get("versions", {})

    def _folder(self, partition: str, version: str) -> str:
        partition_dirs = (
            [f"{self._partition_by}={partition}"] if self._partition_by else []
        )
        return join_path(self.root, *partition_dirs, f"version={version}")

    def _read(self, versions: dict[str, str]) -> DataFrame:
        paths = [
            self._folder(partition, version) for partition, version in versions.items()
        ]
        return read_parquet(self.spark, self._schema, *paths, basePath=self.root)

    def _write(self, df: DataFrame) -> dict[str, str]:
        version = unique_name("v")
        if not self._partition_by:
            df.write.parquet(self._folder(_UNPARTITIONED_KEY, version))
            return {_UNPARTITIONED_KEY: version}
        writer = df.withColumn("version", F.lit(version)).write.mode("append")
        writer.partitionBy(self._partition_by, "version").parquet(self.root)
        paths = Storage(self.spark).matching(self._folder("*", version))
        return {path.split("/")[-2].partition("=")[2]: version for path in paths}
