"""Store raw tables as CSV partitioned by load date, with the source files' layout and headers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.session import tuned_for_writing
from shiftlake.sources.schemas import FEEDS, Feed
from shiftlake.sources.storage import join_path, unique_name

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable, so keep each one small enough for a single task.
_MAX_RECORDS_PER_FILE = 1_000_000


def write_csv_loads(rows: DataFrame, root: str, feed: Feed) -> None:
    """Write ``rows`` as CSV, overwriting only the ``load_date`` partitions they belong to."""
    aliased_columns = [
        F.col(f.name).alias(feed.header_of(f.name)) for f in feed.delivered_fields
    ]
    writer = (
        rows.select(*aliased_columns, "load_date")
        .write.mode("overwrite")
        .partitionBy("load_date")
        .options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=_MAX_RECORDS_PER_FILE
        )
        .options(**_CSV_OPTIONS)
    )
    with tuned_for_writing(rows.sparkSession):
        writer.csv(join_path(root, feed.prefix))


def read_csv_loads(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Read ``write_csv_loads`` output with the declared schema and ``load_date`` partition column.

    Columns are matched by position. Use ``read_feed`` for source files, whose columns vary.
    """
    # Unquoted empty fields are null regardless of nullValue. The default would make "" null too.
    return (
        spark.read.schema(feed.schema)
        .options(
            multiLine="true",
            mode="FAILFAST",
            nullValue=unique_name("null"),
            **_CSV_OPTIONS,
        )
        .csv(join_path(root, feed.prefix))
    )


def count_csv_loads(spark: SparkSession, root: str) -> DataFrame:
    """Count rows, missing facility keys and distinct facility keys per feed and load date."""
    key_dfs = [
        read_csv_loads(spark, root, feed).select(
            F.lit(feed.prefix).alias("raw_prefix"),
            "load_date",
            F.nullif(F.col(feed.key_column), F.lit("")).alias("key"),
        )
        for feed in FEEDS
    ]
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("raw_prefix", "load_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("key").isNull()).alias("null_keys"),
            F.count_distinct("key").alias("distinct_keys"),
        )
    )
