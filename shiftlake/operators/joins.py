"""Left joins that handle data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# A key with more rows than this is split into slices of about this size.
ROWS_PER_SLICE = 200_000
# Limits on the hot-key table size and on the replication factor of a lookup row. Keys over the
# limit are joined without salting; each holds less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_MAX_SLICES = 100_000
_SAMPLED_ROWS_PER_SLICE = 200
# Spark estimates scan size from compressed files. The rows take about 10x that in a hash table.
_DECODED_SIZE_FACTOR = 10
# ``SaltedPartitioning`` shrinks slices by this factor, so partitions hold many and stay balanced.
_LAYOUT_GRANULARITY = 20
# Subkeys are hashed to salts; with too few salts, large subkeys would often collide.
_SALTS_PER_SLICE = 50


def fits_broadcast(rows: DataFrame, decoded: bool = False) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``.

    With ``decoded``, it is the rows' likely size in memory that must be.
    """
    limit = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes * (_DECODED_SIZE_FACTOR if decoded else 1) <= limit


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    where: Column | None = None,
    match_nulls: bool = False,
    counts: DataFrame | None = None,
    hashed: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Left join ``rows`` to ``lookup`` on ``keys`` and the optional ``where`` condition.

    A small lookup is broadcast. Otherwise hot keys, including null, are detected by sampling;
    their rows are salted and their lookup rows replicated per salt. Adaptive query execution (AQE)
    alone is not enough: it cannot split a join whose lookup comes directly from an aggregation on
    the same key.

    Sampling re-evaluates ``rows``, so pass a scan or a materialized table, or provide ``counts``:
    the frequent keys with their ``row_count``. Streams cannot be sampled and are left to AQE.

    ``hashed`` requests a shuffle hash join, which holds each lookup partition in memory and avoids
    sorting. It suits lookups with few rows per key. Setting ``partitions`` forces a shuffle into
    that many partitions.
    """
    keys = list(keys)
    if not partitions and fits_broadcast(lookup, decoded=hashed):
        return _left_join(rows, F.broadcast(lookup), keys, where, match_nulls)
    if counts is None and not rows.isStreaming:
        counts = estimate_key_counts(rows, keys)
    hot_keys = None if counts is None else _find_hot_keys(counts, keys)
    shuffle_join = partial(
        _left_join,
        where=where,
        match_nulls=match_nulls,
        hashed=hashed,
        partitions=partitions,
    )
    if hot_keys is None:
        return shuffle_join(rows, lookup, keys)

    num_salts = F.coalesce("_slices", F.lit(1))
    # A row stays in its partition across task retries, so its salt is stable. Unlike a row hash,
    # the partition ID also spreads out exact duplicates.
    salted = _left_join(rows, F.broadcast(hot_keys), keys, match_nulls=True).withColumn(
        "_salt", F.pmod(F.spark_partition_id(), num_salts)
    )
    replicated = _left_join(
        lookup, F.broadcast(hot_keys), keys, match_nulls=True
    ).withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    joined = shuffle_join(
        salted.drop("_slices"), replicated.drop("_slices"), [*keys, "_salt"]
    )
    return joined.drop("_salt")


class SaltedPartitioning:
    """Share one shuffle between a window over ``key`` and ``subkey`` and a later join on ``key``.

    Rows are partitioned by key, and frequent keys are salted by subkey. A (key, subkey) pair is
    never split, so separate hot pairs first with ``split_hot_keys``. ``counts`` holds the frequent
    keys with their ``row_count``.
    """

    def __init__(self, key: str, subkey: str, counts: DataFrame, partitions: int):
        self._key, self._subkey = key, subkey
        scaled_counts = counts.withColumn(
            "row_count", F.col("row_count") * _LAYOUT_GRANULARITY
        )
        self._frequent = _find_hot_keys(scaled_counts, [key])
        # Use more partitions for frequent keys, which skew partitions and enlarge window buffers.
        self._partitions = (
            partitions
            if self._frequent is None
            else _double_partition_count(partitions, counts)
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Salt and repartition the rows, adding a ``_salt`` column that ``join`` later drops."""
        return self._salted(rows, F.pmod(F.hash(self._subkey), "_slices"))

    def window(self) -> WindowSpec:
        """Return a window over salted rows with the same key and subkey."""
        return Window.partitionBy(self._key, "_salt", self._subkey)

    def join(
        self, salted: DataFrame, lookup: DataFrame, keys: list[str], **options
    ) -> DataFrame:
        """Apply ``join_lookup`` to the output of ``deal``, shuffling only the lookup."""
        replicated = self._salted(
            lookup, F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
        )
        keys = [*keys, "_salt"]
        # Frequent keys are already salted, so pass empty counts to skip sampling.
        empty_counts = replicated.select(*keys, F.lit(0).alias("row_count")).limit(0)
        return join_lookup(
            salted, replicated, keys, counts=empty_counts, **options
        ).drop("_salt")

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        num_salts = F.lit(1)
        if self._frequent is not None:
            rows = _left_join(
                rows, F.broadcast(self._frequent), [self._key], match_nulls=True
            )
            num_salts = F.coalesce(F.col("_slices") * _SALTS_PER_SLICE, num_salts)
        salted = (
            rows.withColumn("_slices", num_salts)
            .withColumn("_salt", salt)
            .drop("_slices")
        )
        return salted.repartition(self._partitions, self._key, "_salt")


def _double_partition_count(partitions: int, rows: DataFrame) -> int:
    """Double the count without crossing the bypass threshold, above which tasks buffer output."""
    conf = rows.sparkSession.sparkContext.getConf()
    threshold = int(conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return min(2 * partitions, threshold) if partitions <= threshold else 2 * partitions


def split_hot_keys(
    rows: DataFrame, keys: list[str], counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into regular and hot-key rows, based on ``row_count`` in ``counts``.

    If there are no hot keys, the optimizer prunes everything built on the empty second DataFrame.
    """
    hot_keys = _find_hot_keys(counts, keys)
    if hot_keys is None:
        return rows, rows.limit(0)
    flagged = _left_join(rows, F.broadcast(hot_keys), keys, match_nulls=True)
    is_hot = F.col("_slices").isNotNull()
    return flagged.filter(~is_hot).drop("_slices"), flagged.filter(is_hot).drop(
        "_slices"
    )


def estimate_key_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Estimate the ``row_count`` of frequent keys from a sample."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / ROWS_PER_SLICE)
    sample = rows.select(keys).sample(fraction, seed=0)
    return sample.groupBy(keys).agg((F.count("*") / fraction).alias("row_count"))


def _find_hot_keys(counts: DataFrame, keys: list[str]) -> DataFrame | None:
    """Collect keys needing multiple slices into a local DataFrame, or return None if none do."""
    num_slices = F.least(
        F.ceil(F.col("row_count") / ROWS_PER_SLICE), F.lit(_MAX_SLICES)
    )
    hot_keys = (
        counts.filter(F.col("row_count") > ROWS_PER_SLICE)
        .select(*keys, num_slices.cast("int").alias("_slices"))
        .orderBy(F.desc("_slices"))
        .limit(_MAX_HOT_KEYS)
    )
    table = hot_keys.toArrow()
    return (
        counts.sparkSession.createDataFrame(table, hot_keys.schema)
        if table.num_rows
        else None
    )


def _left_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    where: Column | None = None,
    match_nulls: bool = False,
    hashed: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    if partitions:
        rows = rows.repartition(partitions, *keys)
        lookup = lookup.repartition(partitions, *keys)
    if hashed:
        lookup = lookup.hint("shuffle_hash")
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if match_nulls
            else F.col(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    joined = rows.join(
        lookup.withColumnsRenamed(key_aliases), reduce(and_, conditions), "left"
    )
    return joined.drop(*key_aliases.values())
