"""Map source columns to the processed tables and profile their completeness."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.ingestion.csv_files import load_columns
from shiftlake.sources.inputs import RawTables
from shiftlake.sources.schemas import (
    RAW_QUALITY,
    RAW_REGISTER,
    RAW_STAFFING,
    Feed,
    literal_column,
)
from shiftlake.warehouse.fact import register_renames
from shiftlake.warehouse.processed import FACT, QUALITY, ProcessedZone
from shiftlake.warehouse.register import STANDARD_NAMES, standardize_register
from shiftlake.warehouse.staffing import standardize_staffing


def profile_column_completeness(
    zone: ProcessedZone, raw: RawTables, headers: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Return one row per non-key column of each feed, including extra columns in ``headers``.

    ``filled`` counts stored values that are neither null nor blank, which reveals columns present
    only in recent loads. The zone must have been refreshed from ``raw``.
    """
    renames = register_renames(
        standardize_staffing(raw.staffing), standardize_register(raw.register)
    )

    def resolve_column(feed: Feed, name: str) -> Column:
        if feed is RAW_REGISTER:
            name = STANDARD_NAMES.get(name, name)
            name = renames.get(name, name)
        return literal_column(name)

    def profile_table(table: str, *feeds: Feed) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(feed.prefix).alias("raw_prefix"),
                F.lit(column.header).alias("column_name"),
                F.lit(table).alias("table_name"),
                F.lit(name not in feed.schema.names).alias("added"),
                F.count("*").alias("row_count"),
                _count_populated(resolve_column(feed, name), column.data_type).alias(
                    "filled"
                ),
            )
            for feed in feeds
            for name, column in load_columns(feed, headers.get(feed.prefix, ())).items()
            if name != feed.key_column
        ]
        return (
            zone.read(table)
            .agg(F.array(*column_stats).alias("lines"))
            .select(F.inline("lines"))
        )

    return profile_table(FACT, RAW_STAFFING, RAW_REGISTER).union(
        profile_table(QUALITY, RAW_QUALITY)
    )


def _count_populated(value: Column, data_type: str) -> Column:
    return F.count_if(F.trim(value) != "") if data_type == "string" else F.count(value)
