"""Vectorized tokenization of text batches into words or lines, without a Python object per word."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from shiftlake.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

SHINGLE_SEED = 42
_HASH_BATCH_WORDS = 2**14


@cache
def character_table(*classes: str) -> np.ndarray:
    """Map each code point to the 1-based index of its first matching regex class, or 0 if none."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    table = np.zeros(len(all_chars), np.uint8)
    for class_id, pattern in reversed(list(enumerate(classes, 1))):
        for match in regex.finditer(f"{pattern}+", all_chars, regex.V1):
            table[match.start() : match.end()] = class_id
    return table


@dataclass(frozen=True)
class TextSegments:
    """The words or lines of all texts in order, with batch-relative ``starts`` and ``ends``."""

    strings: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return offsets_to_parent_indices(self.offsets)


class Characters:
    """The concatenated code points of a batch of non-null texts."""

    def __init__(self, texts: pa.Array):
        self._joined = "".join(texts.to_numpy(zero_copy_only=False))
        self.points = np.frombuffer(self._joined.encode("utf-32-le"), "<u4")
        self.offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def words(self) -> TextSegments:
        """Split on ASCII whitespace (space, and tab through carriage return)."""
        return self.pieces(
            (self.points != 32) & ((self.points < 9) | (self.points > 13))
        )

    def pieces(self, class_ids: np.ndarray) -> TextSegments:
        """Split each text into maximal runs of characters with the same nonzero class id."""
        is_boundary = np.ones(len(class_ids) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        run_indices = np.flatnonzero(class_ids[boundaries[:-1]])

        utf8 = f"{self._joined} ".encode()
        byte_offsets = np.flatnonzero(np.frombuffer(utf8, np.uint8) & 0xC0 != 0x80)
        runs = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1,
            pa.py_buffer(byte_offsets[boundaries]),
            pa.py_buffer(utf8),
        )
        starts = boundaries[run_indices]
        offsets = np.searchsorted(starts, self.offsets)
        return TextSegments(
            runs.take(run_indices), starts, boundaries[run_indices + 1], offsets
        )


class WordIndex:
    """A hash index over distinct words, built once so that lookups avoid a full scan."""

    def __init__(self, words: pa.Array):
        hashes = _word_hashes(words)
        self._words = words
        self._by_hash = np.argsort(hashes).astype(np.int32)
        self._hashes = hashes[self._by_hash]

    def __len__(self) -> int:
        return len(self._words)

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the vocabulary, or -1 if it is not found."""
        indices = np.full(len(words), -1)
        if not len(self):
            return indices
        hashes = _word_hashes(words)
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes[:-1], hashes[order])
        hash_matches = self._hashes[slots] == hashes[order]
        indices[order[hash_matches]] = self._by_hash[slots[hash_matches]]
        candidates = self._words.take(pa.array(indices, mask=indices < 0))
        # Resolve hash collisions with an exact lookup.
        collisions = pc.indices_nonzero(pc.not_equal(candidates, words)).to_numpy()
        if len(collisions):
            indices[collisions] = pc.index_in(
                words.take(collisions), self._words
            ).fill_null(-1)
        return indices


def _word_hashes(words: pa.Array) -> np.ndarray:
    starts = range(0, len(words), _HASH_BATCH_WORDS)
    encoded = words.cast(pa.large_binary())
    chunks = (encoded.slice(start, _HASH_BATCH_WORDS) for start in starts)
    values = chain.from_iterable(
        chunk.to_numpy(zero_copy_only=False) for chunk in chunks
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(words))


def shingle_hashes(words: TextSegments, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of each space-joined ``size``-word shingle, and per-text offsets.

    A shorter text yields a single shingle of all its words, and a text without words yields none.
    """
    width = np.minimum(words.per_text, size)
    counts = np.where(width > 0, words.per_text - width + 1, 0)
    widths = np.repeat(width, counts)
    tokens = words.strings.take(
        concat_ranges(concat_ranges(words.offsets[:-1], counts), widths)
    )
    lists = pa.LargeListArray.from_arrays(
        sizes_to_offsets(widths), tokens.cast(pa.large_binary())
    )
    shingles = pc.binary_join(lists, pa.scalar(b" ", pa.large_binary()))
    hashes = map(
        xxhash.xxh64_intdigest,
        shingles.to_numpy(zero_copy_only=False),
        repeat(SHINGLE_SEED),
    )
    return np.fromiter(hashes, np.uint64, len(shingles)), sizes_to_offsets(counts)
