"""Group near-duplicates by SimHash fingerprint (Charikar, 2002) with a meet-in-the-middle search.

Two fingerprints are within a Hamming distance if and only if some bit-flip variant is within half
that distance of both. Each distinct fingerprint therefore emits its Hamming ball of variants, equal
variants are shuffled to the same shard, and colliding fingerprints are verified and linked. The
search is exact: candidates are not capped and no link is missed.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.llm.arrays import offsets_to_parent_indices, run_offsets
from shiftlake.llm.corpus import pack_rows, unpack_rows, sanitize_text
from shiftlake.llm.hamming import BitFlipVariants
from shiftlake.llm.sparse_join import join_sparse
from shiftlake.llm.tasks import add_columns
from shiftlake.llm.words import Characters, shingle_hashes
from shiftlake.operators.components import connected_components
from shiftlake.operators.joins import join_lookup
from shiftlake.sources.scratch import materialize, materialize_with_metrics

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# A task sorts one shard's variants at a time. The number of shards scales with the corpus size.
_VARIANTS_PER_SHARD = 1_000_000
_MIN_SHARD_BITS = 10


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash ``fingerprint`` column: the bitwise majority of each text's shingle hashes.

    ASCII letters are lowercased first. Tied bits are 0, and a text with no words has fingerprint 0.
    """
    compute_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return add_columns(docs, sanitize_text(), compute_fn, "fingerprint long")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every input row, including duplicates.

    ``component_id`` is the minimum id reachable through edges of at most ``max_distance`` bits; it
    is null only if every id in the group is null. Null, empty and blank texts form one group, and
    long texts are not truncated. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = with_fingerprints(docs, shingle_words).select(
        "doc_id", "fingerprint"
    )
    grouped = _with_component_min(
        materialize(fingerprints, "fingerprints"), "doc_id", max_distance
    )
    return grouped.select("doc_id", "fingerprint", F.col("least").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the minimum id in each near-duplicate group, with all its columns.

    Null ids sort last, and a hash of the text breaks ties between rows with the same id.
    """
    row_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    )
    packed = pack_rows(docs, identity=row_key, text=F.col("text"))
    fingerprints = with_fingerprints(packed, shingle_words).select(
        "identity", "fingerprint"
    )
    grouped = _with_component_min(
        materialize(fingerprints, "fingerprints"), "identity", max_distance
    )
    is_canonical = (F.col("identity") == F.col("least")).alias("stays")
    duplicates, metrics = materialize_with_metrics(
        grouped.groupBy("identity", is_canonical)
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1)),
        "duplicates",
        size=F.count("*"),
        repeated=F.count_if("stays"),
    )
    flagged = join_sparse(packed, duplicates, ["identity"], metrics["size"])
    deduped = flagged.filter(F.col("stays").isNull()).select("row")
    if metrics["repeated"]:
        # Group by an expression other than the join key so Spark can still split a skewed join.
        exact_copies = flagged.filter("stays").groupBy(F.array("identity"))
        deduped = deduped.union(
            exact_copies.agg(F.first("row").alias("row")).select("row")
        )
    return unpack_rows(deduped)


def link_fingerprints(
    fingerprints: DataFrame, num_fingerprints: int, max_distance: int
) -> DataFrame:
    """Return ``(left, right)`` edges that connect distinct fingerprints within ``max_distance``.

    The edges give the same connected components as the full set of near pairs. An edge may be
    transitive, so its own endpoints can be more than ``max_distance`` apart.
    """
    flip_counts = range(math.ceil(max_distance / 2) + 1)
    num_shards = (
        num_fingerprints
        * sum(math.comb(BITS, n) for n in flip_counts)
        // _VARIANTS_PER_SHARD
    )
    hamming_ball = BitFlipVariants(
        BITS, flip_counts, max(_MIN_SHARD_BITS, num_shards.bit_length())
    )

    def link_shard(shard_rows: pa.Table) -> pa.Table:
        codes = np.sort(shard_rows["fingerprint"].to_numpy())
        pairs = _find_colliding_pairs(
            codes.view(np.uint64), shard_rows["shard"][0].as_py(), hamming_ball
        )
        left, right = codes.view(np.uint64)[pairs]
        roots = _find_component_roots(
            len(codes), *pairs[:, np.bitwise_count(left ^ right) <= max_distance]
        )
        non_roots = np.flatnonzero(roots != np.arange(len(codes)))
        return pa.table({"left": codes[non_roots], "right": codes[roots[non_roots]]})

    sharded = fingerprints.select(
        "fingerprint", hamming_ball.shards(F.col("fingerprint")).alias("shard")
    )
    return sharded.groupBy("shard").applyInArrow(link_shard, "left long, right long")


def _with_component_min(
    fingerprints: DataFrame, key_col: str, max_distance: int
) -> DataFrame:
    """Add ``least``, each component's minimum ``key_col``. Equal fingerprints are searched once."""
    distinct, metrics = materialize_with_metrics(
        fingerprints.groupBy("fingerprint").agg(F.min(key_col).alias("least")),
        "distinct",
        size=F.count("*"),
    )
    edges = link_fingerprints(distinct, metrics["size"], max_distance)
    roots = connected_components(edges, "left", "right").withColumnRenamed(
        "node", "fingerprint"
    )
    with_root = join_lookup(distinct, roots, ["fingerprint"])
    with_root = materialize(
        with_root.withColumn("root", F.coalesce("root", "fingerprint")), "rooted"
    )
    min_keys = materialize(
        with_root.groupBy("root").agg(F.min("least").alias("least")), "groups"
    )
    grouped = join_lookup(with_root.drop("least"), min_keys, ["root"]).drop("root")
    return join_lookup(fingerprints, materialize(grouped, "grouped"), ["fingerprint"])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict[str, np.ndarray]:
    hashes, offsets = shingle_hashes(
        Characters(pc.ascii_lower(texts)).words(), shingle_words
    )
    # Counting byte values takes eight passes over the hashes; counting each bit would take 64.
    byte_to_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    bin_offsets = offsets_to_parent_indices(offsets) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return {"fingerprint": np.packbits(majority).view(np.int64)}


def _find_colliding_pairs(
    codes: np.ndarray, shard: int, hamming_ball: BitFlipVariants
) -> np.ndarray:
    """Return the distinct index pairs of ``codes`` that share a variant in this shard, as (2, n).

    Each code is paired only with the code nearest to the variant. If two codes are within range
    through this variant, both are within range of the nearest one, so connectivity is preserved.
    """
    code_indices, variants = hamming_ball.within(shard, codes)
    order = np.argsort(variants)
    run_lengths = np.diff(run_offsets(variants[order]))
    colliding = order[np.repeat(run_lengths > 1, run_lengths)]
    code_indices = code_indices[colliding]
    variants = variants[colliding]

    offsets = run_offsets(variants)
    sort_keys = (
        np.bitwise_count(codes[code_indices] ^ variants).astype(np.int64) * len(codes)
        + code_indices
    )
    nearest = np.minimum.reduceat(sort_keys, offsets[:-1]) % len(codes)
    pair_keys = np.unique(
        code_indices * len(codes) + np.repeat(nearest, np.diff(offsets))
    )
    return np.stack(np.divmod(pair_keys, len(codes)))


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node to its component's minimum node, so a shard emits at most one edge per node."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
