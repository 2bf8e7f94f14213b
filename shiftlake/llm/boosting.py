"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row. The children of node i are 2i + 1 and 2i + 2.

    A sample goes right if its feature value exceeds the threshold. Nodes where no split reduced
    the loss have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees at once, level by level."""
        num_trees, num_internal_nodes = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(
            self.base + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class Boosting:
    """Newton boosting with logistic loss (Chen and Guestrin, 2016) on binned features."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    min_leaf_rows: int = 2
    ridge: float = 1.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit the ensemble, choosing the first split on ties. With no samples, it predicts 0.5."""
        edges = np.array([self._edges(column) for column in samples.T])
        binned = np.array(
            [
                np.searchsorted(bin_edges, column)
                for bin_edges, column in zip(edges, samples.T)
            ]
        )
        base_margin = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        margins = np.full(len(labels), base_margin)
        fitted_trees = []
        for _ in range(self.trees):
            probs = sigmoid(margins)
            gradients, hessians = probs - labels, probs * (1 - probs)
            features, split_bins, leaf_ids = self._grow(binned, gradients, hessians)
            grad_sum, hess_sum = (
                np.bincount(leaf_ids, w, 2**self.depth) for w in (gradients, hessians)
            )
            leaf_values = -self.learning_rate * grad_sum / (hess_sum + self.ridge)
            margins += leaf_values[leaf_ids]
            fitted_trees.append((features, edges[features, split_bins], leaf_values))
        return Forest(base_margin, *map(np.array, zip(*fitted_trees)))

    def _edges(self, column: np.ndarray) -> np.ndarray:
        """Return upper bin edges, midway from each quantile to the next value, padded with inf."""
        values = np.unique(column).astype(np.float64)
        lower_indices = np.arange(len(values) - 1)
        if len(values) > self.bins:
            quantiles = np.sort(column)[
                np.arange(1, self.bins) * len(column) // self.bins
            ]
            lower_indices = np.intersect1d(
                lower_indices, np.searchsorted(values, quantiles)
            )
        midpoints = (values[lower_indices] + values[lower_indices + 1]) / 2
        return np.pad(
            midpoints, (0, self.bins - len(midpoints)), constant_values=np.inf
        )

    def _grow(
        self, binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Grow a tree. Return each split's feature and last left bin, and each sample's leaf."""
        rows = np.arange(len(gradients))
        node = np.zeros(len(gradients), np.int64)
        features, split_bins = [], []
        for level in range(self.depth):
            gains = [
                self._gains(node * self.bins + bins, 2**level, gradients, hessians)
                for bins in binned
            ]
            gains = np.hstack(gains)
            feature, split_bin = np.divmod(gains.argmax(axis=1), self.bins)
            split_bin[gains.max(axis=1) <= 1e-9] = self.bins - 1
            node = 2 * node + (binned[feature[node], rows] > split_bin[node])
            features.append(feature)
            split_bins.append(split_bin)
        return np.concatenate(features), np.concatenate(split_bins), node

    def _gains(
        self,
        hist_indices: np.ndarray,
        num_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> np.ndarray:
        """Return the loss reduction from splitting one feature after each bin, as ``[node, bin]``."""
        count, grad_sum, hess_sum = (
            np.bincount(hist_indices, weights, num_nodes * self.bins)
            .reshape(num_nodes, -1)
            .cumsum(axis=1)
            for weights in (None, gradients, hessians)
        )
        left = grad_sum**2 / (hess_sum + self.ridge)
        right = (grad_sum[:, -1:] - grad_sum) ** 2 / (
            hess_sum[:, -1:] - hess_sum + self.ridge
        )
        is_valid_split = np.minimum(count, count[:, -1:] - count) >= self.min_leaf_rows
        return np.where(is_valid_split, left + right - left[:, -1:], 0.0)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))
