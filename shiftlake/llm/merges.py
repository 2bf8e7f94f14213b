"""Byte-pair encoding (BPE) of a single word using dynamic programming over its prefixes.

A token sequence is a valid BPE encoding if and only if each adjacent pair is itself a valid
encoding (van Antwerpen and Neubeck, 2024). Each prefix therefore has a unique last token: the one
that ends there and is compatible with the last token of the remaining prefix.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import ahocorasick

_MAX_CACHED_PAIRS = 300_000
_UNMERGED = -1


class BoundedCache(dict):
    """Memoization cache for a single-argument function, cleared when full to bound memory use."""

    def __init__(
        self, function: Callable, capacity: int, cost: Callable = lambda key: 1
    ):
        super().__init__()
        self._function = function
        self._capacity = capacity
        self._cost = cost
        self._used = 0

    def __missing__(self, key):
        if self._used >= self._capacity:
            self.clear()
            self._used = 0
        self._used += self._cost(key)
        value = self[key] = self._function(key)
        return value


class MergeTable:
    """BPE merge rules for encoding words.

    ``alphabet`` maps symbols to ids. ``merges`` lists ``(left, right, merged)`` ids in rank order.
    """

    def __init__(
        self, alphabet: Mapping[str, int], merges: Sequence[tuple[int, int, int]]
    ):
        self._size = vocab_size = 1 + max(
            [*alphabet.values(), *(merged for _, _, merged in merges)]
        )
        self._never = len(merges)
        self._rank_of_pair = {
            a * vocab_size + b: rank for rank, (a, b, _) in enumerate(merges)
        }
        self._rank, self._left, self._right = (
            [_UNMERGED] * vocab_size for _ in range(3)
        )
        self._follows = BoundedCache(self._pair_follows, _MAX_CACHED_PAIRS)

        token_text = {token: symbol for symbol, token in alphabet.items()}
        known_tokens = set(token_text)
        for rank, (left, right, merged) in enumerate(merges):
            if merged in known_tokens or not known_tokens >= {left, right}:
                raise ValueError(
                    f"merge {rank} does not make a new token of two earlier ones"
                )
            known_tokens.add(merged)
            self._rank[merged], self._left[merged], self._right[merged] = (
                rank,
                left,
                right,
            )
            # A token is unreachable if an earlier merge always consumes part of its components.
            if (
                left in token_text
                and right in token_text
                and self._stay_apart(left, right, rank)
            ):
                token_text[merged] = token_text[left] + token_text[right]

        self._automaton = ahocorasick.Automaton()
        for token, symbols in token_text.items():
            self._automaton.add_word(symbols, (len(symbols), token))
        self._automaton.make_automaton()

    def encode(self, symbols: str) -> list[int]:
        """Encode ``symbols`` as token ids in linear time, as if applying merges in rank order."""
        is_compatible = self._follows
        vocab_size = self._size
        last_tokens = []
        for end, match in self._automaton.iter(symbols):
            if end == len(last_tokens):
                length, token = match
                if (
                    length > end
                    or is_compatible[last_tokens[end - length][1] * vocab_size + token]
                ):
                    last_tokens.append(match)

        tokens, end = [], len(symbols)
        while end:
            length, token = last_tokens[end - 1]
            tokens.append(token)
            end -= length
        return tokens[::-1]

    def _pair_follows(self, pair_key: int) -> bool:
        return self._stay_apart(*divmod(pair_key, self._size), self._never)

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge ranked before ``rank_limit`` crosses the tokens' boundary.

        Undoes both tokens' merges in reverse order to check every pair that was ever adjacent at
        the boundary. Merges of equal rank apply from left to right.
        """
        rank = self._rank
        left_limit = right_limit = rank_limit
        while True:
            boundary_rank = self._rank_of_pair.get(
                left * self._size + right, self._never
            )
            if boundary_rank < left_limit and boundary_rank <= right_limit:
                return False
            if rank[left] > rank[right]:
                left_limit, left = rank[left], self._right[left]
            elif rank[right] != _UNMERGED:
                right_limit = rank[right]
                right = self._left[right]
            else:
                return True
