"""Route bit-flip variants of binary codes to their shards without emitting a row per variant.

A variant's shard is computed by XOR-folding its bits. Folding is linear, so applying a bit-flip
mask XORs the code's shard with the folded mask, called its route. There are few distinct routes,
so one row per (code, route) represents all variants sent to the same shard. Every bit contributes
to the shard, which spreads clusters of similar codes across many shards.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftlake.llm.arrays import concat_ranges, run_offsets


def shard_of(code: Column, width: int, shard_bits: int) -> Column:
    """Compute the shard id of a ``width``-bit code by XOR-folding it to ``shard_bits`` bits."""
    parts = (F.shiftrightunsigned(code, shift) for shift in range(0, width, shard_bits))
    return reduce(lambda a, b: a.bitwiseXOR(b), parts).bitwiseAND(2**shard_bits - 1)


class BitFlipVariants:
    """Enumerate the variants of a ``width``-bit code at each Hamming distance in ``radii``."""

    def __init__(self, width: int, radii: Iterable[int], shard_bits: int):
        self._width, self._shard_bits = width, shard_bits
        bits = [1 << bit for bit in range(width)]
        masks = np.fromiter(
            (sum(subset) for n in radii for subset in combinations(bits, n)), np.uint64
        )
        self._masks = masks[np.argsort(self._fold(masks), kind="stable")]
        self._offsets = run_offsets(self._fold(self._masks))
        self._routes = self._fold(self._masks[self._offsets[:-1]])

    def shards(self, code: Column) -> Column:
        """Explode a code into one row per shard that holds any of its variants."""
        base_shards = F.array_repeat(
            shard_of(code, self._width, self._shard_bits), len(self._routes)
        )
        routes = F.from_json(F.lit(str(self._routes.tolist())), "array<long>")
        return F.explode(
            F.zip_with(
                base_shards, routes, lambda shard, route: shard.bitwiseXOR(route)
            )
        )

    def within(self, shard: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(code_indices, variants)`` for the variants of ``codes`` that belong to ``shard``.

        All codes must have been routed to this shard.
        """
        route_indices = np.searchsorted(
            self._routes, self._fold(codes) ^ np.uint64(shard)
        )
        sizes = np.diff(self._offsets)[route_indices]
        code_indices = np.repeat(np.arange(len(codes)), sizes)
        return (
            code_indices,
            codes[code_indices]
            ^ self._masks[concat_ranges(self._offsets[route_indices], sizes)],
        )

    def _fold(self, codes: np.ndarray) -> np.ndarray:
        parts = (
            codes >> np.uint64(shift)
            for shift in range(0, self._width, self._shard_bits)
        )
        return reduce(np.bitwise_xor, parts) & np.uint64(2**self._shard_bits - 1)
