"""Aggregates, running sums and ranks within groups that are too large for one window partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.functions.arithmetic import or_zero
from shiftlake.operators.joins import join_lookup
from shiftlake.sources.scratch import materialize

# A group is spread over at most this many tasks; a single task merges its partial aggregates.
_SLICES_PER_GROUP = 1024


def with_group_aggregate(
    df: DataFrame,
    group_col: str,
    salt_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name``: ``agg_func`` (e.g. sum or max) of ``value`` over the row's group.

    Rows are salted by a hash of ``salt_col``, which distinguishes rows within a group. Only partial
    aggregates pass through a window. ``group_col`` must be non-null, and ``df`` is read twice.
    """
    salted = df.withColumn(
        "_slice", F.pmod(F.xxhash64(salt_col), F.lit(_SLICES_PER_GROUP))
    )
    aggregates = (
        salted.groupBy(group_col, "_slice")
        .agg(agg_func(value).alias(name))
        .withColumn(name, agg_func(F.col(name)).over(Window.partitionBy(group_col)))
    )
    return salted.join(aggregates, [group_col, "_slice"], "left").select(
        *df.columns, name
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the group's preceding rows, 0 for the first.

    Rows are range-partitioned into evenly sized slices. Each slice computes a local running sum and
    offsets its first group by the total from earlier slices. ``order_by`` must be unique per group.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "slices",
    )
    preceding = (Window.unboundedPreceding, -1)
    across_slices = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*preceding)
    within_slice = (
        Window.partitionBy(*keys, "_slice").orderBy(*order_by).rowsBetween(*preceding)
    )

    # Only one group can span a slice boundary, so this has at most one row per slice.
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.sum(value).alias("_total"))
        .select(
            "_slice",
            F.struct(*keys).alias("_group"),
            F.sum("_total").over(across_slices).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    group_offset = F.when(F.col("_group") == F.struct(*keys), F.col("_carried"))
    return (
        partitioned.withColumn(name, or_zero(F.sum(value).over(within_slice)))
        .join(F.broadcast(offsets), "_slice", "left")
        .withColumn(name, F.col(name) + or_zero(group_offset))
        .drop("_slice", "_group", "_carried")
    )


def with_descending_rank(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column ``name``: 1 plus the number of the group's rows with a greater non-null ``value``.

    Each distinct value is ranked once, so large numbers of ties add no ranking cost.
    ``df`` is read more than once.
    """
    value_counts = df.groupBy(*keys, value).agg(F.count("*").alias("_ties"))
    preceding_counts = with_preceding_sum(
        value_counts, keys, [F.desc(value)], F.col("_ties"), name
    )
    ranks = preceding_counts.select(*keys, value, (F.col(name) + 1).alias(name))
    return join_lookup(df, ranks, [*keys, value], match_nulls=True)
