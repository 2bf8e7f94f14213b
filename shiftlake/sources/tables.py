"""Read and write plain Parquet tables that are updated in place.

A schema file is written after each table's data. It serves as a completion marker and preserves
the column types and order of partitioned or empty tables.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftlake.session import tuned_for_writing
from shiftlake.sources.files import write_files
from shiftlake.sources.schemas import literal_column
from shiftlake.sources.storage import Storage, join_path

# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Tables are long-lived and read often, so use a codec that compresses better than Spark's default.
CODEC = "zstd"

_SCHEMA_FILE = "_schema.json"
_UNCOMMITTED_FOLDER = "_temporary"


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the whole table, dropping partitions not in ``rows``, and read it back."""
    spark = rows.sparkSession
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with tuned_for_writing(spark):
        writer.partitionBy(*partition_by).parquet(path, compression=CODEC)
    Storage(spark).create_text(join_path(path, _SCHEMA_FILE), rows.schema.json())
    return read_parquet(spark, rows.schema, path)


def can_append(rows: DataFrame, path: str) -> bool:
    """Return whether the table is complete, has a matching schema, and has no uncommitted files.

    Hadoop would commit files left by an interrupted write along with the next append.
    """
    spark = rows.sparkSession
    return (
        table_exists(spark, path)
        and read_table(spark, path).dtypes == rows.dtypes
        and not Storage(spark).exists(join_path(path, _UNCOMMITTED_FOLDER))
    )


def append_rows(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows already checked with ``can_append``. Interruption may leave a partial append."""
    with tuned_for_writing(rows.sparkSession):
        rows.write.mode("append").partitionBy(*partition_by).parquet(
            path, compression=CODEC
        )


def isin_null_safe(column: str, values: Collection[str | None]) -> Column:
    """Build a null-safe ``isin`` condition, where ``None`` in ``values`` matches null."""
    is_match = F.col(column).isin([value for value in values if value is not None])
    return is_match | F.col(column).isNull() if None in values else is_match


def overwrite_partitions(
    rows: DataFrame, path: str, partition_col: str, values: Collection[str | None]
) -> None:
    """Overwrite only the partitions listed in ``values`` with the matching rows.

    Old files remain until the new ones are complete. Listed partitions with no rows are truncated.
    """
    observation = Observation()
    partition_value = F.coalesce(partition_col, F.lit(NULL_PARTITION))
    filtered_df = rows.filter(isin_null_safe(partition_col, values))
    writer = filtered_df.observe(
        observation, F.collect_set(partition_value).alias("values")
    ).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic")
    with tuned_for_writing(rows.sparkSession):
        writer.partitionBy(partition_col).parquet(path, compression=CODEC)
    for value in {value or NULL_PARTITION for value in values} - set(
        observation.get["values"]
    ):
        empty_writer = rows.drop(partition_col).limit(0).write.mode("overwrite")
        empty_writer.parquet(join_path(path, f"{partition_col}={value}"))


def copy_table_files(files: DataFrame, path: str, target: str) -> None:
    """Copy the data files in the ``file`` column, relative to ``path``, to a new table.

    Spark tasks copy the bytes without decoding rows. If any copy fails, ``OSError`` is raised
    and the target table is left incomplete.
    """
    spark = files.sparkSession
    storage = Storage(files.sparkSession)
    if not table_exists(spark, path):
        raise FileNotFoundError(f"no finished table at {path}")
    manifest_df = files.select(
        F.col("file").alias("path"), F.col("file").alias("source")
    )
    with tuned_for_writing(spark):
        (error,) = write_files(manifest_df, target, path).agg(F.min("error")).first()
    if error:
        raise OSError(error)
    schema = storage.read_text(join_path(path, _SCHEMA_FILE))
    storage.create_text(join_path(target, _SCHEMA_FILE), schema)


def table_exists(spark: SparkSession, path: str) -> bool:
    return Storage(spark).exists(join_path(path, _SCHEMA_FILE))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table. Raises ``FileNotFoundError`` if it is missing or incomplete."""
    if not table_exists(spark, path):
        raise FileNotFoundError(f"no finished table at {path}")
    schema = json.loads(Storage(spark).read_text(join_path(path, _SCHEMA_FILE)))
    return read_parquet(spark, StructType.fromJson(schema), path)


def read_parquet(
    spark: SparkSession, schema: StructType, *paths: str, **options: str
) -> DataFrame:
    """Read exactly the schema's columns in schema order, including partition columns."""
    if not paths:
        return empty_table(spark, schema)
    df = spark.read.schema(schema).options(**options).parquet(*paths)
    return df.select([literal_column(name) for name in schema.names])


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from the query plan."""
    return spark.createDataFrame([], schema).limit(0)
