"""Exact nearest-neighbor search over 64-bit codes by multi-index hashing (Norouzi et al., 2012).

Codes are split into m segments, and every row is indexed by each segment. If two codes differ in
fewer than m * (r + 1) bits, at least one segment differs in at most r. Each pass therefore widens
the probe radius by one bit, verifies the candidates' full Hamming distance, and finalizes queries
whose k-th distance is within that bound. Queries and index are both partitioned by segment value;
neither is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.llm.arrays import concat_ranges, run_offsets
from shiftlake.llm.hamming import BitFlipVariants, shard_of
from shiftlake.llm.tasks import share
from shiftlake.operators.joins import join_lookup
from shiftlake.sources.scratch import materialize, materialize_with_metrics

BITS = 64
# Using at least three segments keeps the number of bit-flip masks per radius under a million.
_MIN_SEGMENTS, _MAX_SEGMENTS = 3, 16
_ROWS_PER_SHARD = 4096
_QUERY_BATCH_SIZE = 128
# Verifying this many candidates per query is cheaper than another pass over the index.
_FIRST_PASS_CANDIDATES = 1500
_SHARD_KEYS = ["segment", "shard"]


def sign_code(vector: Column) -> Column:
    """Hash a vector to a 64-bit code whose Hamming distance approximates angular distance.

    Bit i is set if coordinate i is positive; longer vectors first sum every 64th coordinate.
    Null and NaN coordinates are treated as 0. A null or empty vector produces a null code.
    """

    def sign_bit(position: Column) -> Column:
        indices = F.sequence(
            position, F.greatest(position, F.size(vector) - 1), F.lit(BITS)
        )
        zero = F.lit(0.0)
        total = F.aggregate(
            indices,
            zero,
            lambda acc, i: acc + F.coalesce(F.nanvl(F.get(vector, i), zero), zero),
        )
        return F.call_function("shiftleft", (total > 0).cast("long"), position)

    positions = F.sequence(F.lit(0), F.lit(BITS - 1))
    code = F.aggregate(
        positions, F.lit(0).cast("long"), lambda acc, i: acc.bitwiseOR(sign_bit(i))
    )
    return F.when(F.size(vector) > 0, code)


def find_nearest_codes(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    key: str = "id",
    code: str = "code",
) -> DataFrame:
    """Return each query's exact ``k`` nearest rows as ``(query_id, rank, neighbor_id, distance)``.

    Both inputs need an integer ``key`` and a long ``code``; other columns are ignored. Ties are
    broken by ascending id, and a query present in ``rows`` also matches itself. Both inputs are
    deduplicated, and rows with a null key or code are dropped. With fewer than ``k`` rows, each
    query matches all of them. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_codes = materialize(_select_distinct_codes(queries, key, code), "queries")
    # Ties are broken by ascending id, so only the k smallest ids per code can appear in a result.
    row_num = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    top_k_per_code = (
        _select_distinct_codes(rows, key, code)
        .withColumn("place", row_num)
        .filter(F.col("place") <= k)
    )
    index_rows, metrics = materialize_with_metrics(
        top_k_per_code.drop("place"), "codes", size=F.count("*")
    )

    neighbors = _search(
        query_codes.select("code").distinct(), index_rows, metrics["size"], k
    )
    ranked = join_lookup(query_codes, neighbors, ["code"]).select(
        "id", F.posexplode("nearest")
    )
    return ranked.select(
        F.col("id").alias("query_id"),
        (F.col("pos") + 1).alias("rank"),
        F.col("col.id").alias("neighbor_id"),
        "col.distance",
    )


def _select_distinct_codes(rows: DataFrame, key: str, code: str) -> DataFrame:
    projected = rows.select(
        F.col(key).cast("long").alias("id"), F.col(code).cast("long").alias("code")
    )
    return projected.dropna().distinct()


@dataclass(frozen=True)
class _SegmentLayout:
    """Equal-width code segments. Leftover bits count toward the distance but are not indexed."""

    segments: int
    width: int
    shard_bits: int

    @classmethod
    def for_rows(cls, rows: int) -> _SegmentLayout:
        """Choose segments of about log2(rows) bits, giving roughly one row per segment value."""
        segments = min(
            max(round(BITS / math.log2(rows + 2)), _MIN_SEGMENTS), _MAX_SEGMENTS
        )
        width = BITS // segments
        return cls(
            segments, width, min(max((rows // _ROWS_PER_SHARD).bit_length(), 1), width)
        )

    def passes(self, rows: int) -> Iterator[range]:
        """Yield the Hamming radii to probe in each pass.

        The first pass covers all radii expected to match few random codes; later passes add one each.
        """
        hits_per_lookup = self.segments * rows / 2**self.width
        lookups = accumulate(
            math.comb(self.width, radius) for radius in range(self.width + 1)
        )
        num_initial_radii = max(
            1,
            sum(total * hits_per_lookup <= _FIRST_PASS_CANDIDATES for total in lookups),
        )
        yield range(num_initial_radii)
        yield from (range(radius, radius + 1) for radius in count(num_initial_radii))

    def by_segment(self, rows: DataFrame) -> DataFrame:
        """Explode to one row per segment, with its index in ``segment`` and bits in ``value``."""
        values = [
            F.shiftrightunsigned("code", segment * self.width).bitwiseAND(
                2**self.width - 1
            )
            for segment in range(self.segments)
        ]
        return rows.select(
            "*", F.posexplode(F.array(*values)).alias("segment", "value")
        )

    def values(self, codes: np.ndarray, segment: int) -> np.ndarray:
        return (codes >> np.uint64(segment * self.width)) & np.uint64(2**self.width - 1)


def _search(codes: DataFrame, index_rows: DataFrame, size: int, k: int) -> DataFrame:
    """Return ``(code, nearest)`` for each distinct query code."""
    layout = _SegmentLayout.for_rows(size)
    shard = shard_of(F.col("value"), layout.width, layout.shard_bits)
    entries = layout.by_segment(index_rows).withColumn("shard", shard)
    index = materialize(_pack_into_blocks(entries, codes="code", ids="id"), "index")

    kth_distance = F.coalesce(
        F.get("nearest", min(k, size) - 1)["distance"], F.lit(BITS if size else 0)
    )
    pending = codes.withColumn(
        "nearest", F.array().cast("array<struct<distance:int,id:long>>")
    )
    completed = []
    for radii in layout.passes(size):
        shell = BitFlipVariants(layout.width, radii, layout.shard_bits)
        probes = layout.by_segment(
            pending.select("code", kth_distance.cast("long").alias("bound"))
        )
        probes = probes.withColumn("shard", shell.shards(F.col("value")))
        probe_fn = partial(
            _probe, layout=layout, shell=share(codes.sparkSession, shell), k=k
        )
        joined = index.join(
            _pack_into_blocks(probes, queries="code", bounds="bound"), _SHARD_KEYS
        )
        candidates = joined.mapInArrow(probe_fn, "code long, distance int, id long")

        is_complete = kth_distance < layout.segments * radii.stop
        state, metrics = materialize_with_metrics(
            _merge_top_k(pending, candidates, k),
            "nearest",
            open=F.count_if(~is_complete),
        )
        completed.append(state.filter(is_complete))
        if not metrics["open"]:
            return reduce(DataFrame.unionByName, completed)
        pending = state.filter(~is_complete)


def _pack_into_blocks(rows: DataFrame, **array_columns: str) -> DataFrame:
    """Pack the rows of each segment and shard into arrays no longer than one Arrow batch.

    This splits a skewed shard into many blocks, which adaptive query execution spreads over tasks.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = run_offsets(*(batch[name].to_numpy() for name in _SHARD_KEYS))
            blocks = batch.select(_SHARD_KEYS).take(offsets[:-1])
            for name, column in array_columns.items():
                blocks = blocks.append_column(
                    name, pa.ListArray.from_arrays(offsets, batch[column])
                )
            yield blocks

    rebalanced = rows.select(*_SHARD_KEYS, *array_columns.values()).hint(
        "rebalance", *_SHARD_KEYS
    )
    schema = ", ".join(
        [
            "segment int",
            "shard long",
            *(f"{name} array<long>" for name in array_columns),
        ]
    )
    return rebalanced.sortWithinPartitions(_SHARD_KEYS).mapInArrow(pack_batches, schema)


def _probe(batches, layout: _SegmentLayout, shell, k: int) -> Iterator[pa.RecordBatch]:
    """Probe each index block with its joined query block and yield each query's local top k."""
    for block in (block for batch in batches for block in batch.to_struct_array()):
        segment, shard = (block[name].as_py() for name in _SHARD_KEYS)
        ids, bounds = (block[name].values.to_numpy() for name in ("ids", "bounds"))
        codes, queries = (
            block[name].values.to_numpy().view(np.uint64)
            for name in ("codes", "queries")
        )
        order = np.argsort(layout.values(codes, segment))
        values = layout.values(codes[order], segment)
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_batch = queries[batch_start : batch_start + _QUERY_BATCH_SIZE]
            local_queries, probe_values = shell.value.within(
                shard, layout.values(query_batch, segment)
            )
            starts = np.searchsorted(values, probe_values)
            sizes = np.searchsorted(values, probe_values, "right") - starts
            query_idx = np.repeat(local_queries + batch_start, sizes)
            row_idx = order[concat_ranges(starts, sizes)]
            distance = np.bitwise_count(queries[query_idx] ^ codes[row_idx]).astype(
                np.int32
            )

            hits = np.flatnonzero(distance <= bounds[query_idx])
            hits = hits[
                np.lexsort((ids[row_idx[hits]], distance[hits], query_idx[hits]))
            ]
            offsets = run_offsets(query_idx[hits])
            top_k = hits[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]
            code = queries[query_idx[top_k]].view(np.int64)
            yield pa.record_batch(
                {"code": code, "distance": distance[top_k], "id": ids[row_idx[top_k]]}
            )


def _merge_top_k(pending: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Merge candidates into each pending query's top ``k``, deduplicating hits across segments."""
    previous_hits = pending.select("code", F.explode_outer("nearest").alias("hit"))
    hits = previous_hits.unionByName(
        candidates.select("code", F.struct("distance", "id").alias("hit"))
    )
    rank = F.dense_rank().over(
        Window.partitionBy("code").orderBy(F.asc_nulls_last("hit"))
    )
    top_k = hits.withColumn("place", rank).filter(F.col("place") <= k)
    return top_k.groupBy("code").agg(
        F.sort_array(F.collect_set("hit")).alias("nearest")
    )
