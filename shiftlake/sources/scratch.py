"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shiftlake.session import tuned_for_writing
from shiftlake.sources.storage import Storage, join_path, unique_name

# Scratch data created outside a scope is never deleted, since its last use cannot be determined.
_scopes = [unique_name("shiftlake")]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shiftlake-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the innermost ``scratch_scope``."""
    return join_path(_get_checkpoint_dir(spark), _scopes[-1], unique_name(label))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's scratch data in a temporary directory that is deleted on exit.

    DataFrames are lazy and may read scratch data, so write or collect them inside the block.
    """
    with Storage(spark).temporary_folder(_get_checkpoint_dir(spark)) as scope_name:
        _scopes.append(scope_name)
        try:
            yield
        finally:
            _scopes.remove(scope_name)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back.

    This truncates the lineage, survives executor loss, keeps nondeterministic results stable
    across retries, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, label)
    with tuned_for_writing(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and return it with the metrics observed during the write."""
    observation = Observation()
    metric_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metric_cols), label), observation.get
