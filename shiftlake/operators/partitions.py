"""Scale shuffle partition counts with input size to keep task sizes bounded."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An aggregate function that can merge its own partial results (e.g. sum or min), and its input.
Reduction = tuple[Callable[[str], Column], Column]

# On-disk input size. Staffing records compress to about ten bytes, so this is about 400,000 rows.
BYTES_PER_PARTITION = 4 * 1024**2
_MAX_PARTITIONS = 100_000
# Spark reports Long.MaxValue for a source of unknown size.
_UNKNOWN_SIZE = 2**63 - 1


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate one partition per ``BYTES_PER_PARTITION`` of input, and at least one per core."""
    spark = rows.sparkSession
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    if size >= _UNKNOWN_SIZE:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(-(-size // BYTES_PER_PARTITION), _MAX_PARTITIONS)
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def reduce_groups(
    rows: DataFrame, keys: Sequence[str], **reductions: Reduction
) -> DataFrame:
    """Aggregate in two stages by high-cardinality keys, with nearly as many groups as rows.

    A plain ``groupBy`` holds all groups of a scan task in memory and coalesces partitions by
    compressed size. This repartitions first, splitting large groups by their source partition.
    The result is partitioned by the first key, so windows on that key need no further shuffle.
    The groups for any one value of the first key must fit in a single task.
    """
    num_partitions = estimate_partition_count(rows)
    input_cols = [value.alias(name) for name, (_, value) in reductions.items()]
    agg_exprs = [
        agg_func(name).alias(name) for name, (agg_func, _) in reductions.items()
    ]
    return (
        rows.select(*keys, *input_cols, F.spark_partition_id().alias("_task"))
        .repartition(num_partitions, *keys, "_task")
        .groupBy(*keys, "_task")
        .agg(*agg_exprs)
        .repartition(num_partitions, keys[0])
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
