"""Join documents to a lookup that matches few of them, without shuffling the unmatched texts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.operators.joins import fits_broadcast

# The Bloom filter is broadcast, so it is capped at this many 64-bit words. The false positive rate
# is about 1% at four keys per word, and about a third at 24.
_MAX_WORDS = 2**22
_KEYS_PER_WORD, _MAX_KEYS_PER_WORD = 4, 24
_BITS_PER_KEY = 3


def join_sparse(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], count: int
) -> DataFrame:
    """Left join ``rows`` to a materialized ``lookup`` of ``count`` rows with unique join keys.

    A lookup within Spark's broadcast threshold is broadcast. For a larger one, a Bloom filter is
    broadcast instead and only rows that pass it are shuffled. If the keys would saturate the
    largest filter, all rows are shuffled. Rows are never sorted, and AQE splits skewed keys.
    """
    join_keys = list(join_keys)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), join_keys, "left")
    hinted_lookup = lookup.hint("shuffle_hash")
    if count > _MAX_WORDS * _MAX_KEYS_PER_WORD:
        return rows.join(hinted_lookup, join_keys, "left")

    key_hash = F.xxhash64(*join_keys)
    num_words = min(count // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = F.pmod(
        F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words)
    )
    positions = (
        F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63)
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    joined = probed.filter(may_match).join(hinted_lookup, join_keys, "left")
    return joined.unionByName(probed.filter(~may_match), True).drop("_word", "_bits")
