"""Ingestion state persisted between runs: landed file timestamps and pending refreshes."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.sources.commits import Commit, CommitLog
from shiftlake.sources.schemas import INGEST_CONTROL, STRING, schema_of
from shiftlake.sources.storage import join_path, unique_name
from shiftlake.sources.tables import empty_table, read_parquet

_LANDINGS_SCHEMA = schema_of(file_name=STRING, previous_time=STRING, load_date=STRING)


def read_timestamps(
    spark: SparkSession, path: str, *, whole_files: bool = False
) -> DataFrame:
    """Read JSON maps of file name to timestamp, one per line or file. Fail on malformed JSON."""
    timestamps = F.from_json("value", "map<string,string>", {"mode": "FAILFAST"})
    documents = spark.read.text(path, wholetext=whole_files)
    return documents.select(F.explode(timestamps).alias("file_name", "modified_time"))


def diff_timestamps(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``after`` with an ``outcome`` per file: ``inserted``, ``updated`` or ``kept``."""
    outcome = (
        F.when(F.col("previous_time").isNull(), "inserted")
        .when(F.col("previous_time") != F.col("modified_time"), "updated")
        .otherwise("kept")
    )
    previous = before.withColumnRenamed("modified_time", "previous_time")
    joined = after.join(previous, "file_name", "left")
    return joined.select(*after.columns, outcome.alias("outcome"))


@dataclass(frozen=True)
class RefreshRequest:
    """The load dates landed since the last refresh, as of a given state commit."""

    commit: int
    load_dates: tuple[str, ...]


class IngestionState:
    """A versioned store of file timestamps and refresh requests.

    Timestamps are stored as JSON Lines, one ``{"name": "timestamp"}`` per line, to scale to any
    number of files. Each version is written to a new folder and then committed. The same commit
    requests the refresh, so a file is never recorded as landed without its refresh request.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._saves = CommitLog(spark, join_path(folder, "_commits"))
        self._refreshes = CommitLog(spark, join_path(folder, "_refreshes"))
        self._landings = CommitLog(spark, join_path(folder, "_landings"))

    def read(self) -> DataFrame:
        """Return the latest ``(file_name, modified_time)`` rows; empty if no state was saved."""
        return self._read(self._saves.latest())

    def upsert(self, updates: DataFrame, landed_on: Iterable[str] = ()) -> bool:
        """Upsert timestamps by file name and return whether the state changed.

        Commits only if it changed. The commit also requests a refresh for the load dates in
        ``landed_on``.
        """
        previous = self._saves.latest()
        saved_state = self._read(previous)
        updates = updates.select(INGEST_CONTROL.schema.names)
        if updates.join(saved_state, updates.columns, "left_anti").isEmpty():
            return False
        merged = saved_state.join(updates, "file_name", "left_anti").unionByName(
            updates
        )
        version = unique_name("stamps")
        documents = merged.select(F.to_json(F.create_map("file_name", "modified_time")))
        documents.write.text(join_path(self._folder, version))
        self._commit(previous, version, landed_on)
        return True

    def begun_landings(self) -> DataFrame | None:
        """Return the files last recorded by ``begin_landings``, or None if none are pending."""
        version = self._landings.latest().details.get("files")
        if version is None:
            return None
        return read_parquet(
            self._spark, _LANDINGS_SCHEMA, join_path(self._folder, version)
        )

    def begin_landings(self, files: DataFrame) -> None:
        """Record each file's target ``load_date`` and its ``previous_time`` before landing it."""
        previous = self._landings.latest()
        version = unique_name("landings")
        files.select(_LANDINGS_SCHEMA.names).write.parquet(
            join_path(self._folder, version)
        )
        self._landings.append(previous, files=version)

    def finish_landings(self) -> None:
        self._landings.append(self._landings.latest())

    def request_refresh(self, load_dates: Iterable[str]) -> None:
        """Request a refresh for loads written to the raw zone outside normal ingestion."""
        previous = self._saves.latest()
        self._commit(previous, previous.details.get("stamps"), load_dates)

    def pending_refresh(self) -> RefreshRequest | None:
        refreshed_commit = self._refreshes.latest().details.get("commit", 0)
        latest = self._saves.latest()
        requests = latest.details.get("requests", {})
        load_dates = sorted(
            date for date, commit in requests.items() if commit > refreshed_commit
        )
        return RefreshRequest(latest.number, tuple(load_dates)) if load_dates else None

    def mark_refreshed(self, request: RefreshRequest) -> None:
        """Mark a request as completed. Files that landed after it was read remain pending."""
        self._refreshes.append(self._refreshes.latest(), commit=request.commit)

    def _read(self, commit: Commit) -> DataFrame:
        version = commit.details.get("stamps")
        if version is None:
            return empty_table(self._spark, INGEST_CONTROL.schema)
        return read_timestamps(self._spark, join_path(self._folder, version))

    def _commit(
        self, previous: Commit, version: str | None, load_dates: Iterable[str]
    ) -> None:
        requests = previous.details.get("requests", {}) | dict.fromkeys(
            load_dates, previous.number + 1
        )
        self._saves.append(previous, stamps=version, requests=requests)
