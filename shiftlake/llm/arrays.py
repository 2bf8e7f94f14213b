"""NumPy helpers for ragged arrays: many short lists stored as flat values plus ``offsets``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements with equal keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def reduce_lists(
    values: np.ndarray,
    offsets: np.ndarray,
    ufunc: np.ufunc = np.add,
    dtype: type = np.int64,
) -> np.ndarray:
    """Reduce each list with ``ufunc`` (sum by default), returning 0 for empty lists."""
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    result = np.zeros(len(offsets) - 1, dtype)
    result[nonempty_indices] = ufunc.reduceat(
        values, offsets[nonempty_indices], dtype=dtype
    )
    return result


def factorize(keys: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode keys in order of first appearance; return the codes and distinct keys."""
    encoded = pc.dictionary_encode(keys)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def build_struct_lists(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list-of-structs array from offsets and flat field arrays."""
    elements = pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )
    return pa.ListArray.from_arrays(offsets, elements)
