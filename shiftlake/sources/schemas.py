"""Declared schemas for the input tables and the three raw zone feeds."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shiftlake.functions.parsing import parse_as

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Reserved for columns that the refresh adds or renames. Source columns must not collide with them.
_DERIVED_COLUMNS = (
    "ccn",
    "work_date",
    "year_month",
    "total_nurse_hours",
    "mds_census",
    "nurse_to_patient_ratio",
    "facility_state",
    "certified_beds",
    "bed_utilization_rate",
    "first_load_date",
)
_COLLISION_SUFFIX = "_in_file"


def schema_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


class SchemaError(ValueError):
    """Raised when a table's schema does not meet a job's requirements."""


@dataclass(frozen=True)
class Table:
    """An input table, stored as ``<name>.parquet``."""

    name: str
    schema: StructType


@dataclass(frozen=True)
class Feed(Table):
    """A raw table loaded from source CSV files."""

    prefix: str
    key_column: str
    key_header: str
    spaced_headers: bool
    required_values: tuple[str, ...] = ()

    @property
    def delivered_fields(self) -> list[StructField]:
        """The source file fields, excluding ``load_date``, which comes from the partition path."""
        return [field for field in self.schema if field.name != "load_date"]

    def header_of(self, column: str) -> str:
        """Return the column's CSV header in lowercase."""
        if column == self.key_column:
            return self.key_header
        return column.replace("_", " ") if self.spaced_headers else column

    def added_column(self, header: str) -> str:
        """Return the column name for an undeclared header, suffixed if it could collide."""
        is_reserved = (
            normalize_column_name(header) in self.schema.names
            or header in _DERIVED_COLUMNS
        )
        needs_escaping = header[:1] in ("", "_") or header.endswith(_COLLISION_SUFFIX)
        return header + _COLLISION_SUFFIX if is_reserved or needs_escaping else header


RAW_STAFFING = Feed(
    name="raw_pbj",
    prefix="raw/pbj/",
    key_column="provnum",
    key_header="provnum",
    spaced_headers=False,
    required_values=("workdate", "mdscensus", "hrs_rn", "hrs_lpn", "hrs_cna"),
    schema=schema_of(
        provnum=STRING,
        workdate=STRING,
        mdscensus=LONG,
        hrs_rn=DOUBLE,
        hrs_lpn=DOUBLE,
        hrs_cna=DOUBLE,
        hrs_rn_ctr=DOUBLE,
        hrs_lpn_ctr=DOUBLE,
        hrs_cna_ctr=DOUBLE,
        hrs_admin=DOUBLE,
        hrs_medaide=DOUBLE,
        load_date=STRING,
    ),
)
RAW_REGISTER = Feed(
    name="raw_provider",
    prefix="raw/provider/",
    key_column="cms_certification_number_ccn",
    key_header="cms certification number (ccn)",
    spaced_headers=True,
    schema=schema_of(
        cms_certification_number_ccn=STRING,
        provider_name=STRING,
        provider_address=STRING,
        provider_city=STRING,
        provider_state=STRING,
        ownership_type=STRING,
        number_of_certified_beds=STRING,
        remarks=STRING,
        load_date=STRING,
    ),
)
RAW_QUALITY = Feed(
    name="raw_quality",
    prefix="raw/quality/",
    key_column="cms_certification_number_ccn",
    key_header="cms certification number (ccn)",
    spaced_headers=True,
    schema=schema_of(
        cms_certification_number_ccn=STRING,
        measure_code=STRING,
        measure_description=STRING,
        resident_type=STRING,
        adjusted_score=DOUBLE,
        observed_score=DOUBLE,
        expected_score=DOUBLE,
        footnote=STRING,
        measure_period=STRING,
        load_date=STRING,
    ),
)
FEEDS = (RAW_STAFFING, RAW_REGISTER, RAW_QUALITY)

EXPECTED_FILES = Table(
    "expected_files",
    schema_of(
        file_name=STRING, folder_id=STRING, raw_prefix=STRING, file_order=IntegerType()
    ),
)
SOURCE_LISTING = Table(
    "source_listing",
    schema_of(
        list_pos=LONG,
        file_id=STRING,
        file_name=STRING,
        modified_time=STRING,
        parents=ArrayType(STRING),
        trashed=BooleanType(),
    ),
)
SOURCE_FILES = Table("source_files", schema_of(file_id=STRING, csv_text=STRING))
INGEST_CONTROL = Table(
    "ingest_control", schema_of(file_name=STRING, modified_time=STRING)
)
LISTING_POLLS = Table(
    "listing_polls",
    schema_of(
        list_pos=LONG,
        polled_at=TIMESTAMP,
        file_id=STRING,
        file_name=STRING,
        modified_time=STRING,
    ),
)
JOB_EVENTS = Table(
    "job_events",
    schema_of(
        event_id=LONG,
        event_time=TIMESTAMP,
        job_name=STRING,
        job_run_id=STRING,
        run_state=STRING,
        message=STRING,
    ),
)
INPUT_TABLES = (
    *FEEDS,
    EXPECTED_FILES,
    SOURCE_LISTING,
    SOURCE_FILES,
    INGEST_CONTROL,
    LISTING_POLLS,
    JOB_EVENTS,
)


def normalize_column_name(header: str) -> str:
    """A header as a plain column name: ``Provider Name`` gives ``provider_name``."""
    return re.sub(r"[\W_]+", "_", header.lower()).strip("_")


def literal_column(name: str) -> Column:
    """Return a quoted column reference, so dots and backticks in the name are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(
            f"{table_name} lacks the required column(s) {missing}; it has {df.columns}"
        )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Rename and cast columns to the table's declared schema, matching on normalized names.

    Missing columns are not added, and undeclared columns pass through. Name variants from
    different loads are coalesced into one column.
    """
    declared_types = {field.name: field.dataType for field in table.schema}
    if all(declared_types.get(field.name) == field.dataType for field in df.schema):
        return df
    variants: dict[str, list[Column]] = {}
    for field in df.schema:
        column, name = literal_column(field.name), normalize_column_name(field.name)
        if name not in declared_types:
            name = field.name
        elif field.dataType == STRING:
            column = parse_as(column, declared_types[name].simpleString())
        else:
            column = column.try_cast(declared_types[name])
        variants.setdefault(name, []).append(column)
    return df.select(
        [F.coalesce(*columns).alias(name) for name, columns in variants.items()]
    )
