"""Infer the schemas of landed files and register one table per feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shiftlake.functions import csv_text
from shiftlake.ingestion.csv_files import (
    CsvColumn,
    filter_accepted_files,
    read_columns,
    parse_well_formed_records,
)
from shiftlake.session import write_concurrently
from shiftlake.sources.catalog import ensure_database, qualify_name, register_table
from shiftlake.sources.raw_zone import LandedFiles
from shiftlake.sources.schemas import FEEDS, Feed
from shiftlake.sources.scratch import materialize
from shiftlake.sources.storage import join_path
from shiftlake.sources.tables import write_table

# Ordered from narrowest to widest. A column gets the widest type required by any of its values.
_TYPES = ("bigint", "double", "string")
_BIGINT = r"\A[+-]?[0-9]{1,18}\z"
_DOUBLE = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"


def discover_columns(files: DataFrame) -> DataFrame:
    """Return the inferred type, file count and non-blank value count per feed and column."""
    deduplicated_names = F.transform(
        "header",
        lambda name, index: F.when(F.array_position("header", name) == index + 1, name),
    )
    accepted_files = filter_accepted_files(files).withColumn(
        "names", deduplicated_names
    )
    values = (
        parse_well_formed_records(accepted_files, ["raw_prefix", "offset", "names"])
        .select("*", F.posexplode("fields").alias("index", "field"))
        .select(
            "raw_prefix",
            "offset",
            F.get("names", "index").alias("column_name"),
            (F.col("record_no") == 0).alias("is_header"),
            F.trim(csv_text.unquoted(F.col("field"))).alias("value"),
        )
        .filter(F.col("column_name").isNotNull())
    )
    value = F.col("value")
    has_value = ~F.col("is_header") & (value != "")
    type_index = (
        F.when(value.rlike(_BIGINT), 0).when(value.rlike(_DOUBLE), 1).otherwise(2)
    )
    # Keep facility numbers as strings, even when all are numeric, to preserve leading zeros.
    is_key = F.col("column_name").isin([feed.key_header for feed in FEEDS])
    widest_type = F.get(
        F.lit(list(_TYPES)), F.when(~is_key, F.max(F.when(has_value, type_index)))
    )
    return values.groupBy("raw_prefix", "column_name").agg(
        F.coalesce(widest_type, F.lit("string")).alias("data_type"),
        F.count_if(F.col("is_header") & (F.col("offset") == 0)).alias("files"),
        F.count_if(has_value).alias("filled"),
    )


def _table_columns(feed: Feed, discovered: list[Row]) -> dict[str, CsvColumn]:
    """Return the key column, then the rest sorted by header. Suffix empty or reserved names."""
    columns = {feed.key_header: CsvColumn(feed.key_header, "string")}
    types = {
        row.column_name: row.data_type
        for row in discovered
        if row.raw_prefix == feed.prefix
    }
    for header, data_type in sorted(types.items()):
        name = header
        while name in ("", "load_date") or (name != header and name in types):
            name += "_in_file"
        columns[name] = CsvColumn(header, data_type)
    return columns


def register_raw_tables(
    landed_files: LandedFiles, tables_dir: str, database: str
) -> DataFrame:
    """Discover the landed files' columns, register a table per feed, and return the columns.

    Records are stored as Parquet under ``tables_dir`` because a table defined directly on the CSV
    files would resolve their varying columns by position. Rerunning overwrites the tables and
    their catalog entries.
    """
    columns = materialize(discover_columns(landed_files.read(*FEEDS)), "columns")
    spark = columns.sparkSession
    discovered = columns.collect()
    ensure_database(spark, database, tables_dir)

    def write_and_register(feed: Feed) -> None:
        df = read_columns(
            landed_files.read(feed), _table_columns(feed, discovered), ["load_date"]
        )
        path = join_path(tables_dir, feed.name)
        write_table(df, path, ["load_date"])
        register_table(
            spark, qualify_name(database, feed.name), path, df.schema, ["load_date"]
        )

    write_concurrently(spark, [partial(write_and_register, feed) for feed in FEEDS])
    return columns
