"""Validate source CSV files and parse their records, resolving columns by header name.

Input rows have a ``raw_prefix``, a ``file_name`` and a ``content`` column. The content is either
the whole file, or its header followed by the records starting at byte ``offset``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.functions import csv_text
from shiftlake.functions.parsing import prevent_filter_pushdown, parse_as
from shiftlake.sources.schemas import FEEDS, Feed
from shiftlake.sources.scratch import materialize
from shiftlake.sources.storage import join_path
from shiftlake.sources.tables import write_table

ABSENT = "absent"
EMPTY = "empty"
NO_KEY = "no_key"
ACCEPTED = "accepted"


@dataclass(frozen=True)
class CsvColumn:
    """A CSV column's lowercase header and data type (``string``, ``bigint`` or ``double``)."""

    header: str
    data_type: str

    def value_of(self, text: Column) -> Column:
        """Parse an unquoted field as this column's type; return null if empty or malformed."""
        if self.data_type == "string":
            return F.nullif(text, F.lit(""))
        return parse_as(text, self.data_type)


def _lookup_by_feed(get_value: Callable[[Feed], object]) -> Column:
    """Look up a per-feed value by each row's ``raw_prefix``."""
    pairs = [F.lit(item) for feed in FEEDS for item in (feed.prefix, get_value(feed))]
    return F.create_map(*pairs)[F.col("raw_prefix")]


def _content_as_text() -> Column:
    return F.col("content").cast("string")


def _with_header_and_verdict(files: DataFrame) -> DataFrame:
    verdict = (
        F.when(F.col("header").isNull(), EMPTY)
        .when(
            F.array_contains("header", _lookup_by_feed(lambda feed: feed.key_header)),
            ACCEPTED,
        )
        .otherwise(NO_KEY)
    )
    header = prevent_filter_pushdown(csv_text.header(_content_as_text()))
    return files.withColumn("header", header).withColumn("verdict", verdict)


def filter_accepted_files(files: DataFrame) -> DataFrame:
    """Return the files whose ``header`` contains their feed's key column."""
    return _with_header_and_verdict(files).filter(F.col("verdict") == ACCEPTED)


def parse_well_formed_records(
    accepted_files: DataFrame, keep: Sequence[Column | str]
) -> DataFrame:
    """Split records into ``fields``, dropping those whose field count differs from the header's.

    The header is included as record 0.
    """
    records = accepted_files.select(
        *keep,
        F.size("header").alias("_width"),
        F.posexplode(csv_text.records(_content_as_text())).alias(
            "record_no", "_record"
        ),
    )
    return (
        records.withColumn(
            "fields", prevent_filter_pushdown(csv_text.fields(F.col("_record")))
        )
        .filter(F.size("fields") == F.col("_width"))
        .drop("_width", "_record")
    )


def read_columns(
    files: DataFrame, columns: Mapping[str, CsvColumn], keep: Sequence[str]
) -> DataFrame:
    """Read ``columns`` from accepted files, returning one row per well-formed record.

    The file-level ``keep`` columns come first. Missing columns, empty fields and malformed numbers
    become null. If a header is duplicated, its first occurrence is used.
    """
    positions = F.array(
        *(F.array_position("header", c.header) - 1 for c in columns.values())
    )
    with_positions = filter_accepted_files(files).withColumn(
        "positions", positions.cast("array<int>")
    )
    records = parse_well_formed_records(with_positions, [*keep, "positions"]).filter(
        F.col("record_no") > 0
    )
    field_aliases = [f"_field_{index}" for index in range(len(columns))]
    raw_fields = records.select(
        *keep,
        *(
            csv_text.unquoted(F.get("fields", F.col("positions")[index])).alias(
                field_alias
            )
            for index, field_alias in enumerate(field_aliases)
        ),
    )
    return raw_fields.select(
        *keep,
        *(
            column.value_of(F.col(field_alias)).alias(name)
            for field_alias, (name, column) in zip(field_aliases, columns.items())
        ),
    )


def _declared_columns(feed: Feed) -> dict[str, CsvColumn]:
    return {
        field.name: CsvColumn(feed.header_of(field.name), field.dataType.simpleString())
        for field in feed.delivered_fields
    }


def read_feed(landed_files: DataFrame, feed: Feed) -> DataFrame:
    """Read the feed's declared columns from its landed files, with each record's ``file_name``."""
    records = read_columns(
        landed_files, _declared_columns(feed), keep=["file_name", "load_date"]
    )
    return records.select("file_name", *feed.schema.names)


def read_load(landed_files: DataFrame, feed: Feed, headers: Iterable[str]) -> DataFrame:
    """Read the feed's declared columns, plus any undeclared ``headers`` as strings."""
    return read_columns(landed_files, load_columns(feed, headers), keep=["load_date"])


def load_columns(feed: Feed, headers: Iterable[str]) -> dict[str, CsvColumn]:
    """Return the columns of a load with the given headers, keyed by stored column name."""
    declared = _declared_columns(feed)
    undeclared = sorted(set(headers) - {column.header for column in declared.values()})
    return declared | {
        feed.added_column(header): CsvColumn(header, "string") for header in undeclared
    }


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report missing, unknown and duplicate columns for each accepted file that has any.

    These files load without error, but missing or misnamed hours columns are treated as 0.
    """
    declared = _lookup_by_feed(
        lambda feed: [feed.header_of(f.name) for f in feed.delivered_fields]
    )
    duplicates = F.filter(
        "header", lambda name, index: F.array_position("header", name) <= index
    )
    drift_columns = {
        "absent_columns": F.array_sort(F.array_except(declared, "header")),
        "unknown_columns": F.array_sort(F.array_except("header", declared)),
        "repeated_columns": F.array_sort(F.array_distinct(duplicates)),
    }
    return (
        filter_accepted_files(files.filter(F.col("offset") == 0))
        .withColumns(drift_columns)
        .filter(F.size(F.concat(*drift_columns)) > 0)
        .select("file_name", "raw_prefix", *drift_columns)
    )


def inspect_files(files: DataFrame) -> DataFrame:
    """Return each file's ``verdict`` and, if accepted, its valid record count and bad records."""
    records = F.when(F.col("verdict") == ACCEPTED, csv_text.records(_content_as_text()))

    def capture_bad_record(record: Column, record_no: Column) -> Column:
        is_malformed = F.size(csv_text.fields(record)) != F.size("header")
        return F.when(
            is_malformed, F.struct(record_no.alias("record_no"), record.alias("record"))
        )

    return (
        _with_header_and_verdict(files)
        .withColumn("records", records)
        .withColumn("bad", F.array_compact(F.transform("records", capture_bad_record)))
        .select(
            "raw_prefix",
            "file_name",
            "offset",
            "header",
            "verdict",
            (F.array_size("records") - 1 - F.array_size("bad"))
            .cast("long")
            .alias("good_records"),
            "bad",
        )
    )


def validate_files(
    expected: DataFrame, files: DataFrame, quarantine_dir: str
) -> DataFrame:
    """Return a verdict for every expected file and quarantine data that cannot be loaded.

    Writes the ``bad_records`` and ``rejected_files`` tables under ``quarantine_dir``. A bad
    record's ``record_no`` is relative to its ``offset``. Each file is read once.
    """
    inspected = materialize(inspect_files(files), "inspected-files")
    counts = inspected.groupBy("file_name", "verdict").agg(
        F.sum("good_records").alias("good_records"),
        F.sum(F.array_size("bad")).alias("bad_records"),
    )
    verdicts = (
        expected.select("file_name", "raw_prefix")
        .join(counts, "file_name", "left")
        .fillna({"verdict": ABSENT})
    )
    write_quarantine(inspected, verdicts, quarantine_dir)
    return verdicts


def write_quarantine(
    inspected: DataFrame, verdicts: DataFrame, quarantine_dir: str
) -> None:
    """Write the bad records from ``inspect_files`` and the list of rejected files to quarantine."""
    bad_records = inspected.select("file_name", "offset", F.inline("bad"))
    rejected = verdicts.filter(F.col("verdict") != ACCEPTED)
    write_table(bad_records, join_path(quarantine_dir, "bad_records"))
    write_table(
        rejected.select("file_name", "raw_prefix", "verdict"),
        join_path(quarantine_dir, "rejected_files"),
    )
