"""Read input tables from a directory containing one ``<name>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.session import run_concurrently
from shiftlake.sources.catalog import qualify_name
from shiftlake.sources.schemas import (
    FEEDS,
    Feed,
    Table,
    conform_to_schema,
    require_columns,
)
from shiftlake.sources.storage import join_path


def input_path(data_dir: str, table: Table) -> str:
    return join_path(data_dir, f"{table.name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a raw table with schema merging and conform its declared columns to the feed's schema.

    Raises ``SchemaError`` if the facility key or another required column is missing.
    """
    return _conform_and_validate(
        spark.read.parquet(input_path(data_dir, feed), mergeSchema=True), feed
    )


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read only the table's declared columns, filling missing optional columns with nulls."""
    if isinstance(table, Feed):
        return select_declared_columns(read_raw(spark, data_dir, table), table)
    return spark.read.schema(table.schema).parquet(input_path(data_dir, table))


def select_declared_columns(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Conform a batch or streaming DataFrame and select exactly the feed's declared columns."""
    df = _conform_and_validate(raw_df, feed)
    if df.columns == feed.schema.names:
        return df
    missing = [field for field in feed.schema if field.name not in df.columns]
    filled_df = df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing}
    )
    return filled_df.select(feed.schema.names)


def _conform_and_validate(raw_df: DataFrame, feed: Feed) -> DataFrame:
    df = conform_to_schema(raw_df, feed)
    require_columns(df, [feed.key_column, *feed.required_values], feed.name)
    return df


def loads_table_name(feed: Feed) -> str:
    """Return the name of the feed's catalog table that uses declared rather than inferred types."""
    return f"{feed.name}_loads"


@dataclass(frozen=True)
class RawTables:
    """The raw tables for the three feeds, including all loads."""

    staffing: DataFrame
    register: DataFrame
    quality: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> RawTables:
        """Read the raw tables without adding missing columns, so a refresh can detect them."""
        read_tasks = [partial(read_raw, spark, data_dir, feed) for feed in FEEDS]
        return cls(*run_concurrently(spark, read_tasks))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> RawTables:
        """Read each feed from its ``loads_table_name`` table, falling back to the feed's name.

        Declared types are preferred because inference drops leading zeros from codes like ``0521``.
        """

        def read_feed(feed: Feed) -> DataFrame:
            loads_table, fallback_table = (
                qualify_name(database, name)
                for name in (loads_table_name(feed), feed.name)
            )
            return conform_to_schema(
                spark.table(
                    loads_table
                    if spark.catalog.tableExists(loads_table)
                    else fallback_table
                ),
                feed,
            )

        return cls(*map(read_feed, FEEDS))

    def __iter__(self) -> Iterator[DataFrame]:
        """Iterate over the tables in ``FEEDS`` order."""
        return iter((self.staffing, self.register, self.quality))
