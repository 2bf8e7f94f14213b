"""The processed zone, which stores the fact, dimension and quality tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shiftlake.sources.commits import CommitLog
from shiftlake.sources.storage import join_path
from shiftlake.sources.tables import read_table, table_exists, write_table

FACT = "fact_staffing_daily"
DIMENSION = "dim_facility"
QUALITY = "quality_measures"
PARTITIONING = {FACT: ("year_month",), DIMENSION: (), QUALITY: ()}

PREVIEW_ROWS = 10


@dataclass(frozen=True)
class ProcessedZone:
    """A directory with one Parquet table per name in ``PARTITIONING``."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return join_path(self.root, table)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the entire table and return the stored data."""
        return write_table(df, self.path(table), PARTITIONING[table])

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.path(table))

    def preview(self, table: str) -> DataFrame:
        """Return a few rows with all columns as a smoke test; fails if the table is unreadable."""
        return self.read(table).limit(PREVIEW_ROWS)

    def loads(self) -> set[str] | None:
        """Return the fully processed load dates, or None after an incomplete update."""
        load_dates = self._load_log().latest().details.get("loads")
        return None if load_dates is None else set(load_dates)

    def record_loads(self, load_dates: Iterable[str] | None) -> None:
        """Commit the load state: pass None before updating the tables, and the load dates after."""
        log = self._load_log()
        last_commit = log.latest()
        if load_dates is not None or last_commit.number:
            log.append(
                last_commit, loads=None if load_dates is None else sorted(load_dates)
            )

    def _load_log(self) -> CommitLog:
        """Return the load log, stored under the fact table so that an overwrite resets it."""
        return CommitLog(self.spark, join_path(self.path(FACT), "_loads"))

    def is_complete(self) -> bool:
        return all(table_exists(self.spark, self.path(table)) for table in PARTITIONING)
