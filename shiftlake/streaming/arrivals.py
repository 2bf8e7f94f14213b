"""Read incoming files as a stream and run streaming queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shiftlake.session import tuned_for_writing
from shiftlake.sources.inputs import select_declared_columns
from shiftlake.sources.schemas import Feed, Table
from shiftlake.sources.storage import Storage, join_path

# Split a backlog into micro-batches of about this size, so a restart replays at most one of them.
BATCH_BYTES = 256 * 1024**3


def read_arrivals(
    spark: SparkSession,
    path: str,
    table: Table,
    file_format: str = "parquet",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Read the files at ``path`` as a stream with the table's declared schema.

    Each file is read once, so it must be created atomically and never rewritten.
    """
    if Storage(spark).is_file(path):
        # The file source accepts a directory or glob pattern, but not a single file path.
        parent_dir, _, file_name = str(path).rpartition("/")
        path = f"{parent_dir or '.'}/{{{file_name}}}"
    # The default maxFileAge would skip files over a week older than the newest file seen.
    reader = spark.readStream.schema(table.schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", batch_bytes)
        .format(file_format)
        .load(str(path))
    )


def read_feed_arrivals(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Stream a raw table's Parquet files, conforming and validating them as the batch jobs do.

    Column names are inferred from the existing files, which ``run_available_now`` then processes.
    """
    try:
        source_table = Table(
            feed.name, spark.read.parquet(str(path), mergeSchema=True).schema
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        source_table = feed
    return select_declared_columns(read_arrivals(spark, path, source_table), feed)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, target: str
) -> None:
    """Process all available data and stop. The checkpoint is stored with the target it tracks."""
    checkpoint = join_path(target, "_checkpoint")
    # The file sink checks this session's config on every batch to decide whether to sort
    # rows by partition.
    with tuned_for_writing(spark):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def run_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    target: str,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch using ``run_available_now``.

    ``process_batch`` must be idempotent because an interrupted batch is replayed on restart.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    run_available_now(stream_df.sparkSession, writer, target)
