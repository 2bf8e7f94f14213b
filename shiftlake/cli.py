"""Run data lake jobs and queries. Paths are directories on any storage accessible to Spark."""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shiftlake.ingestion.manifest import FAILED
from shiftlake.ingestion.state import read_timestamps
from shiftlake.named_queries import discover_queries
from shiftlake.plans import incremental
from shiftlake.plans.compaction import TARGET_FILE_BYTES, compact_fact
from shiftlake.plans.ingest import IngestionResult, ingest_and_report
from shiftlake.plans.job_events import record_timeouts
from shiftlake.plans.lake import Lake
from shiftlake.plans.refresh import refresh_dimension, reprocess_month, summarize
from shiftlake.plans.releases import (
    VersionedZone,
    open_processed,
    publish_folder,
    refresh_folder,
)
from shiftlake.plans.scheduled import run_scheduled
from shiftlake.reporting.dashboard import build_all_panels
from shiftlake.session import build_session
from shiftlake.sources.file_store import FileStore
from shiftlake.sources.inputs import RawTables
from shiftlake.sources.raw_zone import checked_load_date
from shiftlake.sources.schemas import EXPECTED_FILES, JOB_EVENTS
from shiftlake.sources.scratch import scratch_scope
from shiftlake.sources.storage import join_path
from shiftlake.streaming.alerts import raise_alerts, read_alerts
from shiftlake.streaming.arrivals import read_arrivals
from shiftlake.warehouse.processed import FACT, PARTITIONING, ProcessedZone
from shiftlake.warehouse.staffing import standardize_staffing

# Exit codes for total and partial ingestion failure.
INGESTION_FAILED = 1
SOME_FOLDERS_FAILED = 3

_OPTIONS = {
    "--source": {
        "required": True,
        "help": "the file store: its three tables, or its folders",
    },
    "--expected": {
        "help": "CSV of the expected files; --source then holds real folders"
    },
    "--lake": {"required": True, "help": "the lake's root"},
    "--load-date": {
        "type": checked_load_date,
        "help": "yyyy-MM-dd; default: today in UTC",
    },
    "--history": {"help": "raw tables from before the lake, to be refreshed with it"},
    "--input": {"required": True, "help": "the folder of input tables"},
    "--from-catalog": {
        "action": "store_true",
        "help": "--input is a database of raw tables",
    },
    "--processed": {"required": True, "help": "the folder of the processed tables"},
    "--database": {
        "default": "staffing",
        "help": "where tables and views are registered",
    },
    "--latest-only": {
        "action": "store_true",
        "help": "count no redelivery or snapshot twice",
    },
    "--atomic": {
        "action": "store_true",
        "help": "switch all three tables at once, as a release",
    },
    "--append": {
        "action": "store_true",
        "help": "add new loads to the fact where that is enough",
    },
    "--keep": {
        "required": True,
        "type": int,
        "help": "how many of the newest releases stay",
    },
    "--file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the size to merge to",
    },
    "--month": {"required": True, "help": "yyyy-MM"},
    "--tables": {
        "required": True,
        "help": "the folder of the incrementally kept tables",
    },
    "--again": {"nargs": "+", "default": [], "help": "load dates to merge once more"},
    "--stamps": {
        "help": "a JSON object from file names to the stamps they were landed with"
    },
    "--loads": {
        "nargs": "+",
        "default": [],
        "type": checked_load_date,
        "help": "load dates",
    },
    "--timeout": {
        "type": float,
        "default": 12,
        "help": "hours that a refresh may take",
    },
    "--output": {
        "help": "write the result as Parquet to this new folder; default: show it"
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
    "--set": {
        "nargs": "+",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "query parameters",
    },
    "statement": {"nargs": "?", "help": "SQL to run on the views"},
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "see the list command",
    },
}


def _open_file_store(spark: SparkSession, args: Namespace) -> FileStore:
    if args.expected is None:
        return FileStore.from_tables(spark, args.source)
    reader = spark.read.schema(EXPECTED_FILES.schema)
    expected_df = reader.csv(
        args.expected, header=True, enforceSchema=False, mode="FAILFAST"
    )
    return FileStore.from_folders(expected_df, args.source)


def _read_raw_tables(spark: SparkSession, args: Namespace) -> RawTables:
    read = RawTables.from_catalog if args.from_catalog else RawTables.read
    return read(spark, args.input)


def _report_run(result: IngestionResult, **details: object) -> int:
    summary = {"load_date": result.load_date, **result.files_by_status, **details}
    print(
        json.dumps({**summary, "error": result.error, "results": result.results_path})
    )
    if result.error:
        return INGESTION_FAILED
    return SOME_FOLDERS_FAILED if result.files_by_status[FAILED] else 0


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=40)


def _run(spark: SparkSession, args: Namespace) -> int:
    """Run the scheduled pipeline: ingest, refresh if needed, and publish the views."""
    result = run_scheduled(
        partial(_open_file_store, spark, args),
        Lake(spark, args.lake),
        args.database,
        RawTables.read(spark, args.history) if args.history else None,
        args.load_date,
        atomic=args.atomic,
        latest_only=args.latest_only,
        append=args.append,
    )
    return _report_run(
        result.ingestion,
        refresh_run_id=result.refresh_run_id,
        rejected_files=sum(intake.rejected_files for intake in result.intakes),
        bad_records=sum(intake.bad_records for intake in result.intakes),
    )


def _ingest(spark: SparkSession, args: Namespace) -> int:
    """Ingest new and changed files, deferring the refresh to the next scheduled run."""
    result = ingest_and_report(
        partial(_open_file_store, spark, args), Lake(spark, args.lake), args.load_date
    )
    return _report_run(result, refresh_requested=result.refresh_requested)


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Adopt an externally populated raw zone and import its saved file timestamps."""
    state = Lake(spark, args.lake).state
    if args.stamps:
        state.upsert(read_timestamps(spark, args.stamps, whole_files=True))
    state.request_refresh(args.loads)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate one load's files and quarantine unreadable files and records."""
    results_df = Lake(spark, args.lake).validate(checked_load_date(args.load_date))
    _write_or_show(results_df.orderBy("verdict", "bad_records", ascending=False), args)


def _discover(spark: SparkSession, args: Namespace) -> None:
    """Infer the schemas of all ingested files and register a raw table per feed."""
    columns_df = Lake(spark, args.lake).discover(args.database)
    _write_or_show(columns_df.orderBy("raw_prefix", "column_name"), args)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the processed tables from raw tables and report row counts."""
    raw = _read_raw_tables(spark, args)
    zone = refresh_folder(
        raw, args.processed, atomic=args.atomic, latest_only=args.latest_only
    )
    _write_or_show(summarize(zone).orderBy("table_name", "year_month"), args)


def _roll_back(spark: SparkSession, args: Namespace) -> None:
    """Roll back the tables and views to the previous release."""
    print(VersionedZone(spark, args.processed, args.database).roll_back().zone.root)


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Expire old releases and list their now unreferenced directories."""
    for folder in VersionedZone(spark, args.processed, args.database).expire(args.keep):
        print(folder)


def _open_processed_zone(spark: SparkSession, args: Namespace) -> ProcessedZone:
    if VersionedZone(spark, args.processed).exists():
        raise SystemExit(
            "releases never change; publish a new one with the refresh command"
        )
    return ProcessedZone(spark, args.processed)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the fact table's monthly partitions and list the rewritten months."""
    print(
        json.dumps(
            compact_fact(
                spark, _open_processed_zone(spark, args).path(FACT), args.file_bytes
            )
        )
    )


def _reprocess(spark: SparkSession, args: Namespace) -> None:
    """Rebuild one month of the fact table and refresh the dimension table to match."""
    zone = _open_processed_zone(spark, args)
    raw = _read_raw_tables(spark, args)
    reprocess_month(
        raw.staffing, raw.register, zone, args.month, latest_only=args.latest_only
    )
    refresh_dimension(raw.register, zone)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge new and changed loads into the facility-day and current quality score tables."""
    raw = _read_raw_tables(spark, args)
    days_table = incremental.facility_day_table(
        spark, join_path(args.tables, "facility_days")
    )
    scores_table = incremental.score_table(
        spark, join_path(args.tables, "current_scores")
    )
    incremental.merge_staffing_loads(
        standardize_staffing(raw.staffing), days_table, args.again
    )
    incremental.merge_quality_loads(raw.quality, scores_table, args.again)
    report = {
        name: {
            "merged_loads": table.notes().get("merged_loads", []),
            "replaced_folders": table.replaced_folders(),
        }
        for name, table in {
            "facility_days": days_table,
            "current_scores": scores_table,
        }.items()
    }
    print(json.dumps(report))


def _preview(spark: SparkSession, args: Namespace) -> None:
    """Show a few rows of each processed table; fail if one cannot be read."""
    zone = open_processed(spark, args.processed)
    for table in PARTITIONING:
        print(table)
        zone.preview(table).show()


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Register the processed tables and views, then optionally run a SQL statement on them."""
    publish_folder(spark, args.processed, args.database)
    if args.statement:
        spark.catalog.setCurrentDatabase(args.database)
        _write_or_show(spark.sql(args.statement), args)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute the four dashboard panels from the processed tables."""
    _write_or_show(
        build_all_panels(open_processed(spark, args.processed)).orderBy("panel", "rk"),
        args,
    )


def _alerts(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert for each failed or timed-out run and show the latest alerts."""
    lake = Lake(spark, args.lake)
    record_timeouts(spark, lake.events_folder, dt.timedelta(hours=args.timeout))
    raise_alerts(
        read_arrivals(spark, lake.events_folder, JOB_EVENTS, "json"), lake.alerts_folder
    )
    _write_or_show(
        read_alerts(spark, lake.alerts_folder).orderBy("event_time", ascending=False),
        args,
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of input tables."""
    parameters = dict(setting.split("=", 1) for setting in args.set)
    _write_or_show(discover_queries()[args.name](spark, args.input, **parameters), args)


_SOURCE_OPTIONS = ("--source", "--expected", "--lake", "--load-date")
_RAW_OPTIONS = ("--input", "--from-catalog")
_OUTPUT_OPTIONS = ("--output", "--rows")
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], int | None], Sequence[str]]
] = {
    "run": (
        _run,
        (
            *_SOURCE_OPTIONS,
            "--history",
            "--database",
            "--atomic",
            "--latest-only",
            "--append",
        ),
    ),
    "ingest": (_ingest, _SOURCE_OPTIONS),
    "adopt": (_adopt, ("--lake", "--stamps", "--loads")),
    "validate": (_validate, ("--lake", "--load-date", *_OUTPUT_OPTIONS)),
    "discover": (_discover, ("--lake", "--database", *_OUTPUT_OPTIONS)),
    "refresh": (
        _refresh,
        (*_RAW_OPTIONS, "--processed", "--atomic", "--latest-only", *_OUTPUT_OPTIONS),
    ),
    "roll-back": (_roll_back, ("--processed", "--database")),
    "expire": (_expire, ("--processed", "--database", "--keep")),
    "compact": (_compact, ("--processed", "--file-bytes")),
    "reprocess": (
        _reprocess,
        (*_RAW_OPTIONS, "--processed", "--month", "--latest-only"),
    ),
    "merge": (_merge, (*_RAW_OPTIONS, "--tables", "--again")),
    "preview": (_preview, ("--processed",)),
    "publish": (_publish, ("statement", "--processed", "--database", *_OUTPUT_OPTIONS)),
    "dashboard": (_dashboard, ("--processed", *_OUTPUT_OPTIONS)),
    "alerts": (_alerts, ("--lake", "--timeout", *_OUTPUT_OPTIONS)),
    "query": (_query, ("name", "--input", "--set", *_OUTPUT_OPTIONS)),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shiftlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30} {query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shiftlake").setLevel(logging.INFO)
    spark = build_session()
    handler, _ = _COMMANDS[args.command]
    with scratch_scope(spark):
        return handler(spark, args) or 0
