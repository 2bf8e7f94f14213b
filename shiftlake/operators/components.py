"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest path, and no step collects a node's
neighbours into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.operators.joins import join_lookup
from shiftlake.sources.scratch import materialize


def connected_components(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; the root is its component's minimum node."""
    edges = materialize(
        pairs.filter(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent"))
        .distinct(),
        "edges",
    )
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "edges")), "edges"
        )
    return edges.withColumnRenamed("parent", "root")


def _with_min_parent(edges: DataFrame, join_key: str) -> DataFrame:
    """Add ``least``: the minimum parent of the edge's ``node`` or ``parent``, or null if none."""
    min_parents = edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("parent").alias("least")
    )
    # The join key is never null, but a null-safe join reshuffles the aggregate. This lets AQE
    # split a high-degree node that falls below the salting threshold.
    return join_lookup(edges, min_parents, [join_key], match_nulls=True)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    joined = _with_min_parent(edges, "parent")
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum parent, and attach its other parents to that one."""
    joined = _with_min_parent(edges, "node")
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    endpoints = edges.select(F.posexplode(F.array("node", "parent")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.count_if(F.col("end") == 0).alias("parents"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("parents") > 0) & (F.col("edges") > 1)).isEmpty()
