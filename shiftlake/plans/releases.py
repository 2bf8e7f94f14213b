"""Versioned releases: refresh all three tables into a new folder, then switch readers atomically."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from shiftlake.plans.refresh import add_loads, refresh
from shiftlake.reporting import views
from shiftlake.sources.catalog import ensure_database, qualify_name
from shiftlake.sources.commits import Commit, CommitLog
from shiftlake.sources.inputs import RawTables
from shiftlake.sources.schemas import DOUBLE, STRING, LONG, schema_of
from shiftlake.sources.storage import Storage, join_path
from shiftlake.sources.tables import empty_table
from shiftlake.warehouse.processed import DIMENSION, FACT, QUALITY, ProcessedZone

CURRENT = "current"
REPLACED = "replaced"
WITHDRAWN = "withdrawn"
EXPIRED = "expired"

_ROW_COUNT_TABLES = {"fact_rows": FACT, "dim_rows": DIMENSION, "quality_rows": QUALITY}
_RELEASE_SUMMARY_SCHEMA = schema_of(
    release_no=IntegerType(),
    state=STRING,
    **dict.fromkeys([*_ROW_COUNT_TABLES, "view_rows", "view_providers"], LONG),
    view_hours=DOUBLE,
)


@dataclass(frozen=True)
class Release:
    """An immutable snapshot of the three tables from one refresh, safe for long-running reads."""

    number: int
    state: str
    zone: ProcessedZone


class VersionedZone:
    """A folder of processed zone releases, one of which is current.

    If ``database`` is given, its tables and views track the current release. They are updated right
    after the commit log, so a crash in between leaves SQL readers on the complete previous release.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self._spark = spark
        self._root = root
        self._database = database
        self._log = CommitLog(spark, join_path(root, "_commits"))
        self._removers: dict[int, Callable[[], object]] = {}

    def exists(self) -> bool:
        return self._log.latest().number > 0

    def releases(self) -> list[Release]:
        """Return every release ever published, numbered from 1."""
        states = enumerate(_get_release_states(self._log.latest()).items(), 1)
        return [
            Release(number, state, self._zone(folder))
            for number, (folder, state) in states
        ]

    def current(self) -> Release:
        for release in self.releases():
            if release.state == CURRENT:
                return release
        raise FileNotFoundError(f"nothing has been published in {self._root}")

    def publish(self, raw: RawTables, *, latest_only: bool = False) -> Release:
        """Refresh into a new folder and commit it as current. Readers see no change until then."""
        base_commit = self._log.latest()
        folder, cleanup = Storage(self._spark).new_folder(self._root, "release")
        refresh(raw, self._zone(folder), latest_only=latest_only)
        states = _transition_current_release(REPLACED, base_commit) | {folder: CURRENT}
        self._log.append(base_commit, releases=states)
        self._removers[len(states)] = cleanup
        return self.serve()

    def roll_back(self) -> Release:
        """Withdraw the current release and restore the previous one, leaving data files untouched."""
        base_commit = self._log.latest()
        candidates = [
            folder
            for folder, state in _get_release_states(base_commit).items()
            if state == REPLACED
        ]
        if not candidates:
            raise FileNotFoundError(
                f"no unexpired release to go back to in {self._root}"
            )
        states = _transition_current_release(WITHDRAWN, base_commit) | {
            candidates[-1]: CURRENT
        }
        self._log.append(base_commit, releases=states)
        return self.serve()

    def expire(self, keep: int) -> list[str]:
        """Permanently expire all releases except the latest ``keep`` and the current one.

        Only files published by this instance are deleted. Expired folders created by other runs
        are left in place, and their paths are returned for their owner to clean up.
        """
        if keep < 1:
            raise ValueError("at least one release must be kept")
        self.serve()
        base_commit = self._log.latest()
        states = _get_release_states(base_commit)
        to_expire = [
            folder
            for folder in list(states)[:-keep]
            if states[folder] in (REPLACED, WITHDRAWN)
        ]
        if to_expire:
            self._log.append(
                base_commit, releases=states | dict.fromkeys(to_expire, EXPIRED)
            )
        expired = [release for release in self.releases() if release.state == EXPIRED]
        pending_cleanup = [
            release
            for release in expired
            if Storage(self._spark).exists(release.zone.root)
        ]
        for release in pending_cleanup:
            if self._database:
                views.unregister_release(release.zone, self._database)
            if release.number in self._removers:
                self._removers[release.number]()
        return [
            release.zone.root
            for release in pending_cleanup
            if release.number not in self._removers
        ]

    def serve(self) -> Release:
        """Point the database, if configured, at the current release and return the release."""
        current = self.current()
        if self._database:
            ensure_database(self._spark, self._database, self._root)
            views.serve_release(current.zone, self._database)
        return current

    def describe(self) -> DataFrame:
        """Return one row per release with its state, row counts and, if current, view metrics."""
        summaries = map(self._describe, self.releases())
        return reduce(
            DataFrame.union,
            summaries,
            empty_table(self._spark, _RELEASE_SUMMARY_SCHEMA),
        )

    def _describe(self, release: Release) -> DataFrame:
        columns = {"release_no": F.lit(release.number), "state": F.lit(release.state)}
        if release.state != EXPIRED:
            for name, table in _ROW_COUNT_TABLES.items():
                columns[name] = release.zone.read(table).agg(F.count("*")).scalar()
        summary = self._spark.range(1).select()
        if release.state == CURRENT and self._database:
            summary = self._spark.table(
                qualify_name(self._database, views.ENRICHED_VIEW)
            ).agg(
                F.count("*").alias("view_rows"),
                F.count_distinct("provider_name").alias("view_providers"),
                F.sum("total_nurse_hours").alias("view_hours"),
            )
        return summary.withColumns(columns).to(_RELEASE_SUMMARY_SCHEMA)

    def _zone(self, folder: str) -> ProcessedZone:
        return ProcessedZone(self._spark, join_path(self._root, folder))


def _get_release_states(commit: Commit) -> dict[str, str]:
    """Map each release folder to its state, oldest first. Legacy logs list only the last two."""
    details = commit.details
    legacy_states = {details.get("replaced"): REPLACED, details.get("folder"): CURRENT}
    return details.get(
        "releases", {folder: state for folder, state in legacy_states.items() if folder}
    )


def _transition_current_release(new_state: str, commit: Commit) -> dict[str, str]:
    return {
        folder: new_state if s == CURRENT else s
        for folder, s in _get_release_states(commit).items()
    }


def publish_folder(spark: SparkSession, root: str, database: str) -> None:
    """Register the zone returned by ``open_processed`` as tables and views in a database."""
    versioned_zone = VersionedZone(spark, root, database)
    if versioned_zone.exists():
        versioned_zone.serve()
    else:
        views.publish_views(ProcessedZone(spark, root), database)


def open_processed(spark: SparkSession, root: str) -> ProcessedZone:
    """Return the current release's zone, or the unversioned zone at ``root`` if there is none."""
    versioned_zone = VersionedZone(spark, root)
    return (
        versioned_zone.current().zone
        if versioned_zone.exists()
        else ProcessedZone(spark, root)
    )


def refresh_folder(
    raw: RawTables,
    root: str,
    *,
    atomic: bool = False,
    latest_only: bool = False,
    new_loads: Collection[str] = (),
) -> ProcessedZone:
    """Refresh the tables read by ``open_processed``, in place or as a new release if ``atomic``.

    A folder that already has releases always gets a new one, since readers only use the current
    release. If the tables are missing only ``new_loads``, ``add_loads`` applies them incrementally.
    ``new_loads`` is ignored for releases and with ``latest_only``, where new rows supersede old ones.
    """
    spark = raw.staffing.sparkSession
    versioned_zone = VersionedZone(spark, root)
    if atomic or versioned_zone.exists():
        return versioned_zone.publish(raw, latest_only=latest_only).zone
    zone = ProcessedZone(spark, root)
    if new_loads and not latest_only:
        add_loads(raw, zone, new_loads)
    else:
        refresh(raw, zone, latest_only=latest_only)
    return zone
