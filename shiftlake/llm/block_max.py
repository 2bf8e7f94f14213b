"""Exact top-k dot product search over sparse vectors using a block-max inverted index.

As in Ding and Suel (2011), long posting lists are split into blocks that store their maximum
weight. The short posting lists of rare terms are accumulated first. Together these give an upper
bound on each block's scores, so a query scans only blocks whose bound reaches its current k-th score.

The index stores low-precision weights with a known error bound. Every row that could be in the
top k within that error is rescored from its original vector, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np

from shiftlake.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    reduce_lists,
)

# Round scores so that floating-point summation order cannot break a tie.
_DIGITS = 12
_MARGIN = 2 * 10.0**-_DIGITS
# A term shared by more than this fraction of (query, row) pairs is stored densely, with a weight
# for every row in the block. At that density it is faster to scan than a posting list.
_FREQUENT_SHARE = 1 / 128
# Defer blocks below this fraction of a query's highest bound until a threshold may prune them.
_CANDIDATE_SHARE = 1 / 10
_NUM_CLUSTERS = 8
_CLUSTERING_TERMS = 1024
_CLUSTERING_SAMPLE_ROWS = 2048
_CLUSTERING_ITERATIONS = 10
_QUERY_BATCH_SIZE = 128

Neighbors = tuple[np.ndarray, np.ndarray]
# Query indices, row indices and approximate scores.
_Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors in CSR format, each with distinct ``terms`` and positive ``weights``."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __post_init__(self) -> None:
        for name in ("terms", "weights"):
            object.__setattr__(self, name, np.ascontiguousarray(getattr(self, name)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.offsets[row], self.offsets[row + 1])
        return self.terms[span], self.weights[span]

    def sizes(self, rows: np.ndarray) -> np.ndarray:
        return self.offsets[rows + 1] - self.offsets[rows]

    def terms_of(self, rows: np.ndarray) -> np.ndarray:
        return _joined(self.terms, self.offsets[rows], self.offsets[rows + 1])

    def weights_of(self, rows: np.ndarray) -> np.ndarray:
        return _joined(self.weights, self.offsets[rows], self.offsets[rows + 1])

    def take(self, rows: np.ndarray) -> SparseVectors:
        offsets = sizes_to_offsets(self.sizes(rows))
        return SparseVectors(offsets, self.terms_of(rows), self.weights_of(rows))

    def products(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        scratch: np.ndarray,
    ) -> np.ndarray:
        """Return the dot product of each given row with a sparse vector.

        ``scratch`` must be a zero-filled buffer with one entry per vocabulary term.
        """
        scratch[terms] = weights
        products = scratch.take(self.terms_of(rows), mode="clip")
        scratch[terms] = 0
        products *= self.weights_of(rows)
        return reduce_lists(
            products, sizes_to_offsets(self.sizes(rows)), dtype=np.float64
        )


class BlockMaxIndex:
    """Inverted index of postings by term and row slot. Similar rows get slots in the same blocks.

    Each posting is packed into one integer: a weight with its low bits replaced by the slot. The
    product of any two weights must be within the float32 range.
    """

    def __init__(self, vectors: SparseVectors, term_count: int, block_rows: int = 512):
        doc_freqs = np.zeros(term_count, np.int64)
        np.add.at(doc_freqs, vectors.terms, 1)
        self._vectors = vectors
        self._groups = _SphericalKMeans(vectors, doc_freqs)
        layout = list(self._layout(term_count, block_rows))
        is_frequent = np.zeros(term_count, bool)
        for _, frequent_terms, counts in layout:
            doc_freqs[frequent_terms] -= counts
            is_frequent[frequent_terms] = True
        num_frequent = np.count_nonzero(is_frequent)
        self._rank_of = np.full(term_count, num_frequent, np.int32)
        self._rank_of[is_frequent] = np.arange(num_frequent)
        self._rows = np.zeros((len(layout), block_rows), np.int64)
        self._maxima = np.zeros((len(layout), num_frequent + 1), np.float32)
        self._blocks: list[tuple[np.ndarray, np.ndarray]] = []
        self._of_term = sizes_to_offsets(doc_freqs)
        self._place_mask = 2 ** (self._rows.size - 1).bit_length() - 1
        self._postings = np.empty(
            doc_freqs.sum(), np.uint32 if self._place_mask < 2**16 else np.uint64
        )
        self._weight_type = np.dtype(f"f{self._postings.itemsize}")

        write_offsets = self._of_term[:-1].copy()
        for rows, frequent_terms, _ in layout:
            self._add_block(rows, frequent_terms, write_offsets)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> Neighbors:
        """Return up to ``k`` top rows scoring above 0, and their scores. Break ties by row index."""
        return self.nearest_of_each(
            SparseVectors(sizes_to_offsets([len(terms)]), terms, weights), k
        )[0]

    def nearest_of_each(self, queries: SparseVectors, k: int) -> list[Neighbors]:
        """Return ``nearest`` for each query, batching similar queries to share block scans."""
        results = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
        if not results or not self._blocks:
            return results
        rare_scores = np.empty(
            (min(len(queries), _QUERY_BATCH_SIZE), *self._rows.shape), np.float32
        )
        scratch = np.zeros(len(self._rank_of))
        for query_ids in _split_into_batches(
            np.concatenate(self._groups.split(queries)), _QUERY_BATCH_SIZE
        ):
            for query, rows in zip(
                query_ids, self._candidates(queries.take(query_ids), k, rare_scores)
            ):
                scores = self._vectors.products(rows, *queries[query], scratch).round(
                    _DIGITS
                )
                top_k = np.lexsort((rows, -scores))[:k]
                results[query] = rows[top_k], scores[top_k]
        return results

    def _layout(
        self, term_count: int, block_rows: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each block's rows, frequent terms and their document frequencies in the block.

        Assumes that queries scanning a block have the same term distribution as its cluster.
        """
        for cluster in self._groups.split(self._vectors):
            blocks = _split_into_batches(cluster, block_rows)
            term_probs = np.zeros(term_count)
            for rows in blocks:
                np.add.at(term_probs, self._vectors.terms_of(rows), 1 / len(cluster))
            for rows in blocks:
                terms, counts = np.unique(
                    self._vectors.terms_of(rows), return_counts=True
                )
                is_frequent = (counts > 1) & (
                    term_probs[terms] * counts > _FREQUENT_SHARE * block_rows
                )
                yield rows, terms[is_frequent], counts[is_frequent]

    def _add_block(
        self, rows: np.ndarray, frequent_terms: np.ndarray, write_offsets: np.ndarray
    ) -> None:
        """Index a block and advance ``write_offsets``, each term's next posting offset, in place."""
        block = len(self._blocks)
        block_rows = self._rows.shape[1]
        vectors = self._vectors.take(rows)
        local_rows = offsets_to_parent_indices(vectors.offsets)
        is_frequent = np.isin(vectors.terms, frequent_terms)
        weights = np.zeros((len(frequent_terms), block_rows), np.float32, order="F")
        term_indices = np.searchsorted(frequent_terms, vectors.terms[is_frequent])
        weights[term_indices, local_rows[is_frequent]] = vectors.weights[is_frequent]
        self._blocks.append((self._rank_of[frequent_terms], weights))
        self._maxima[block, self._rank_of[frequent_terms]] = weights.max(axis=1)
        self._rows[block, : len(rows)] = rows

        rare_indices = np.flatnonzero(~is_frequent)
        rare_indices = rare_indices[np.argsort(vectors.terms[rare_indices])]
        terms, counts = np.unique(vectors.terms[rare_indices], return_counts=True)
        slots = (block * block_rows + local_rows[rare_indices]).astype(
            self._postings.dtype
        )
        weight_bits = (
            vectors.weights[rare_indices].astype(self._weight_type).view(slots.dtype)
        )
        step = self._place_mask + 1
        postings = (weight_bits - slots + step // 2) // step * step + slots
        self._postings[concat_ranges(write_offsets[terms], counts)] = postings
        write_offsets[terms] += counts

    def _candidates(
        self, queries: SparseVectors, k: int, rare_scores: np.ndarray
    ) -> list[np.ndarray]:
        """Return the rows that could be in each query's top k, based on approximate scores."""
        query_weights = np.zeros((self._maxima.shape[1], len(queries)), np.float32)
        query_weights[
            self._rank_of[queries.terms], offsets_to_parent_indices(queries.offsets)
        ] = queries.weights
        rare_maxima = self._rare_sums(queries, rare_scores)
        bounds = rare_maxima.T + self._maxima @ query_weights
        # Products are positive, so a sum's relative error is at most one product's, plus rounding.
        quantization_error = (
            (self._place_mask + 1) / 2 * float(np.finfo(self._weight_type).eps)
        )
        summation_error = (np.diff(queries.offsets) + 8) * float(
            np.finfo(np.float32).eps
        )
        candidates = _TopKCandidates(
            k, quantization_error * (1 + 2 * quantization_error) + summation_error
        )
        high_priority = bounds >= _CANDIDATE_SHARE * bounds.max(axis=0)
        block_order = np.argsort(-rare_maxima.sum(axis=0), kind="stable")
        for scheduled, block in product((high_priority, ~high_priority), block_order):
            thresholds = candidates.floors
            query_ids = np.flatnonzero(
                (scheduled[block] | (thresholds > 0)) & (bounds[block] > thresholds)
            )
            bounds[block, query_ids] = 0
            if len(query_ids):
                candidates.offer(
                    query_ids,
                    self._rows[block],
                    self._score(query_ids, block, query_weights, rare_scores),
                )
        return candidates.rows()

    def _rare_sums(self, queries: SparseVectors, rare_scores: np.ndarray) -> np.ndarray:
        """Sum rare-term scores into ``rare_scores[query, block, slot]`` and return block maxima."""
        rare_maxima = np.empty((len(queries), len(self._blocks)), np.float32)
        starts = self._of_term[queries.terms]
        ends = self._of_term[queries.terms + 1]
        query_weights = queries.weights.astype(np.float32)
        sizes = ends - starts
        for query, span in enumerate(
            map(slice, queries.offsets[:-1], queries.offsets[1:])
        ):
            postings = _joined(self._postings, starts[span], ends[span])
            products = query_weights[span].repeat(sizes[span])
            products *= postings.view(self._weight_type)
            postings &= self._place_mask
            rare_scores[query].fill(0)
            np.add.at(
                rare_scores[query].reshape(-1), postings.astype(np.intp), products
            )
            rare_maxima[query] = rare_scores[query].max(axis=1)
        return rare_maxima

    def _score(
        self,
        query_ids: np.ndarray,
        block: int,
        query_weights: np.ndarray,
        rare_scores: np.ndarray,
    ) -> np.ndarray:
        """Return approximate scores over all terms for a block's rows against the given queries."""
        ranks, weights = self._blocks[block]
        query_weights = query_weights.take(ranks, axis=0)
        if len(query_ids) < query_weights.shape[1]:
            query_weights = query_weights.take(query_ids, axis=1)
        scores = query_weights.T @ weights
        scores += rare_scores[query_ids, block]
        return scores


class _SphericalKMeans:
    """Spherical k-means on the presence of the most common terms; tends to cluster by language.

    Fitted on about ``_CLUSTERING_SAMPLE_ROWS`` rows. Clustering affects search speed, not results.
    """

    def __init__(self, vectors: SparseVectors, uses: np.ndarray):
        top_terms = np.argsort(-uses, kind="stable")[:_CLUSTERING_TERMS]
        self._width = len(top_terms)
        self._column_of = np.full(len(uses), self._width, np.int16)
        self._column_of[top_terms] = np.arange(self._width)
        rows = np.arange(0, len(vectors), len(vectors) // _CLUSTERING_SAMPLE_ROWS + 1)
        sample = self._profiles(vectors, rows)
        cluster_sums = sample[:: len(sample) // _NUM_CLUSTERS + 1]
        for _ in range(_CLUSTERING_ITERATIONS if len(sample) else 0):
            self._centres = cluster_sums / np.maximum(
                np.linalg.norm(cluster_sums, axis=1, keepdims=True), 1
            )
            cluster_sums = (
                np.arange(len(cluster_sums))[:, None] == self._closest(sample)
            ) @ sample

    def split(self, vectors: SparseVectors) -> list[np.ndarray]:
        """Return the row indices of each non-empty cluster, with rows sorted by term count."""
        rows = np.argsort(np.diff(vectors.offsets), kind="stable")
        labels = np.empty(len(rows), np.int64)
        for batch in _split_into_batches(np.arange(len(rows)), _CLUSTERING_SAMPLE_ROWS):
            labels[batch] = self._closest(self._profiles(vectors, batch))
        return [rows[labels[rows] == label] for label in np.unique(labels)]

    def _profiles(self, vectors: SparseVectors, rows: np.ndarray) -> np.ndarray:
        features = np.zeros((len(rows), self._width + 1), np.float32)
        local_rows = np.arange(len(rows)).repeat(vectors.sizes(rows))
        features[local_rows, self._column_of.take(vectors.terms_of(rows))] = 1
        return features[:, :-1]

    def _closest(self, features: np.ndarray) -> np.ndarray:
        return (features @ self._centres.T).argmax(axis=1)


class _TopKCandidates:
    """Track each query's top-``k`` candidates, given the relative score error bounds ``errors``.

    ``floors`` holds each query's pruning threshold. A row whose approximate score does not exceed
    it is guaranteed to rank below ``k`` other rows.
    """

    def __init__(self, k: int, errors: np.ndarray):
        self.floors = np.zeros(len(errors), np.float32)
        self._k = k
        self._errors = errors
        self._unsorted = 0
        self._kept = 0
        self._hits: list[_Hits] = [
            (*np.empty((2, 0), np.int64), np.empty(0, np.float32))
        ]

    def offer(
        self, query_ids: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        uninitialized = np.flatnonzero(self.floors[query_ids] == 0)
        if len(uninitialized) and len(rows) >= self._k:
            self._raise_floors(
                query_ids[uninitialized],
                np.partition(scores[uninitialized], -self._k)[:, -self._k],
            )
        hit_indices = np.flatnonzero(scores > self.floors[query_ids, None])
        local_queries, local_rows = np.divmod(hit_indices, len(rows))
        self._hits.append(
            (query_ids[local_queries], rows[local_rows], scores.take(hit_indices))
        )
        self._unsorted += len(hit_indices)
        if self._unsorted > self._kept // 2:
            self._prune()

    def rows(self) -> list[np.ndarray]:
        query_ids, rows, _ = self._prune()
        return np.split(
            rows, np.searchsorted(query_ids, np.arange(1, len(self.floors)))
        )

    def _prune(self) -> _Hits:
        query_ids, rows, scores = map(np.concatenate, zip(*self._hits))
        order = np.argsort(-scores)
        order = order[np.argsort(query_ids[order].astype(np.int16), kind="stable")]
        counts = np.bincount(query_ids, minlength=len(self.floors))
        full_queries = np.flatnonzero(counts >= self._k)
        self._raise_floors(
            full_queries,
            scores[order[sizes_to_offsets(counts)[full_queries] + self._k - 1]],
        )
        order = order[(scores > self.floors[query_ids])[order]]
        self._hits = [(query_ids[order], rows[order], scores[order])]
        self._unsorted, self._kept = 0, len(order)
        return self._hits[0]

    def _raise_floors(self, query_ids: np.ndarray, kth_scores: np.ndarray) -> None:
        thresholds = kth_scores * (1 - 2 * self._errors[query_ids]) - _MARGIN
        self.floors[query_ids] = np.maximum(self.floors[query_ids], thresholds)


def _split_into_batches(rows: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def _joined(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate slices into a new array. Memoryviews are much cheaper to create than arrays."""
    view = values.data
    slices = [view[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return np.frombuffer(bytearray().join(slices), values.dtype)
