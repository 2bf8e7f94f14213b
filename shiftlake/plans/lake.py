"""Data lake directory layout and access to its zones."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.ingestion import csv_files
from shiftlake.ingestion.discovery import register_raw_tables
from shiftlake.ingestion.state import IngestionState
from shiftlake.plans.releases import open_processed
from shiftlake.session import run_concurrently, write_concurrently
from shiftlake.sources.catalog import qualify_name, register_table, unregister_table
from shiftlake.sources.inputs import RawTables, loads_table_name
from shiftlake.sources.raw_zone import LandedFiles, load_folder
from shiftlake.sources.schemas import FEEDS, Feed, conform_to_schema, literal_column
from shiftlake.sources.scratch import materialize_with_metrics
from shiftlake.sources.storage import Storage, join_path
from shiftlake.sources.tables import empty_table, overwrite_partitions
from shiftlake.warehouse.processed import ProcessedZone


@dataclass(frozen=True)
class LoadResult:
    """Result of a load: quarantine counts and header column names by feed prefix."""

    load_date: str
    rejected_files: int
    bad_records: int
    headers: dict[str, set[str]]


@dataclass(frozen=True)
class Lake:
    """A data lake root folder with the following layout.

    ``raw/``         unmodified source files, by feed and load date
    ``loads/``       valid records with all columns as Parquet, so CSV is parsed only once
    ``quarantine/``  rejected files and bad records for each load
    ``discovered/``  valid records with inferred column types
    ``processed/``   fact, dimension and quality tables
    ``control/``     ingestion state, run results, job events and alerts
    """

    spark: SparkSession
    root: str

    @property
    def state(self) -> IngestionState:
        return IngestionState(self.spark, self.state_folder)

    @property
    def processed(self) -> ProcessedZone:
        return open_processed(self.spark, self.processed_folder)

    @property
    def processed_folder(self) -> str:
        return join_path(self.root, "processed")

    @property
    def state_folder(self) -> str:
        return join_path(self.root, "control/state")

    @property
    def results_folder(self) -> str:
        return join_path(self.root, "control/results")

    @property
    def events_folder(self) -> str:
        return join_path(self.root, "control/job_events")

    @property
    def alerts_folder(self) -> str:
        return join_path(self.root, "control/alerts")

    def _loads_folder(self, feed: Feed) -> str:
        return join_path(self.root, "loads", feed.name)

    def has_landed(self, feed: Feed, load_date: str) -> bool:
        return Storage(self.spark).exists(load_folder(self.root, feed, load_date))

    def _quarantine_folder(self, load_date: str) -> str:
        return join_path(self.root, "quarantine", load_date)

    def take_in(self, load_date: str) -> LoadResult:
        """Load the files landed on a date into the raw tables, overwriting only that partition.

        All source columns are preserved. Rejected files and bad records are quarantined.
        """
        landed = LandedFiles(self.spark, self.root, load_date)
        is_accepted = F.col("verdict") == csv_files.ACCEPTED
        is_first_chunk = F.col("offset") == 0
        prefixed_header = F.array_prepend("header", F.col("raw_prefix"))
        inspected, metrics = materialize_with_metrics(
            csv_files.inspect_files(landed.read(*FEEDS)),
            "inspected-files",
            rejected=F.count_if(is_first_chunk & ~is_accepted),
            bad=F.sum(F.array_size("bad")),
            layouts=F.collect_set(F.when(is_accepted, prefixed_header)),
        )
        headers = {feed.prefix: set() for feed in FEEDS}
        for prefix, *column_names in metrics["layouts"]:
            headers[prefix].update(column_names)

        def write_feed(feed: Feed) -> None:
            load = csv_files.read_load(landed.read(feed), feed, headers[feed.prefix])
            overwrite_partitions(
                load, self._loads_folder(feed), "load_date", [load_date]
            )

        def write_quarantine() -> None:
            folder = self._quarantine_folder(load_date)
            csv_files.write_quarantine(
                inspected, inspected.filter(is_first_chunk), folder
            )

        write_concurrently(
            self.spark,
            [*(partial(write_feed, feed) for feed in FEEDS), write_quarantine],
        )
        return LoadResult(load_date, metrics["rejected"], metrics["bad"] or 0, headers)

    def validate(self, load_date: str) -> DataFrame:
        """Validate each file landed on a date and quarantine the data that ``take_in`` rejects."""
        landed = LandedFiles(self.spark, self.root, load_date)
        folder = self._quarantine_folder(load_date)
        return csv_files.validate_files(landed.listing(), landed.read(*FEEDS), folder)

    def discover(self, database: str) -> DataFrame:
        """Infer and register the raw zone schemas, and return all columns with their types.

        Each feed gets a table with inferred types for exploration and a loads table (see
        ``loads_table_name``) for the refresh. Values in the loads table never depend on other files.
        """
        landed = LandedFiles(self.spark, self.root)
        columns = register_raw_tables(
            landed, join_path(self.root, "discovered"), database
        )
        for (load_date,) in landed.listing().select("load_date").distinct().collect():
            self.take_in(load_date)
        for feed, loads in zip(FEEDS, self.raw_tables()):
            table_name = qualify_name(database, loads_table_name(feed))
            folder = self._loads_folder(feed)
            if Storage(self.spark).exists(folder):
                register_table(
                    self.spark, table_name, folder, loads.schema, ["load_date"]
                )
            else:
                unregister_table(self.spark, table_name)
        return columns

    def raw_tables(self, history: RawTables | None = None) -> RawTables:
        """Return all stored loads, appended to ``history`` if given. History is read in place."""
        tables = run_concurrently(
            self.spark, [partial(self._read_loads, feed) for feed in FEEDS]
        )
        return RawTables(
            *(
                tables
                if history is None
                else map(_union_with_schema_evolution, history, tables)
            )
        )

    def _read_loads(self, feed: Feed) -> DataFrame:
        """Read a feed's loads with declared columns first, then extra columns sorted by name."""
        folder = self._loads_folder(feed)
        if not Storage(self.spark).matching(join_path(folder, "load_date=*")):
            return empty_table(self.spark, feed.schema)
        loads = conform_to_schema(
            self.spark.read.parquet(folder, mergeSchema=True), feed
        )
        extra_columns = sorted(set(loads.columns) - set(feed.schema.names))
        return loads.select(*feed.schema.names, *map(literal_column, extra_columns))


def _union_with_schema_evolution(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union by name, casting columns that are strings in ``new`` to string to avoid data loss."""
    string_columns = {name.lower() for name, dtype in new.dtypes if dtype == "string"}
    to_cast = [
        name
        for name, dtype in old.dtypes
        if dtype != "string" and name.lower() in string_columns
    ]
    old = old.withColumns(
        {name: literal_column(name).cast("string") for name in to_cast}
    )
    return old.unionByName(new, allowMissingColumns=True)
