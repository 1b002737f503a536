"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Splits and leaves follow the second-order rule of Chen and Guestrin, "XGBoost: A Scalable Tree Boosting System" (2016).
"""

from typing import NamedTuple

import numpy as np


class Boosting(NamedTuple):
    """Hyperparameters for tree count and depth, feature binning and regularization."""

    n_trees: int = 80
    depth: int = 4
    learning_rate: float = 0.1
    n_bins: int = 64
    min_leaf_rows: int = 5
    l2_penalty: float = 5.0


class Forest(NamedTuple):
    """Complete binary trees, one per row of each array. Node ``n`` has the children ``2n + 1`` and ``2n + 2``.

    A sample goes right if its ``feature`` is above the ``threshold``, which is infinite at a node that doesn't split.
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability. Each level is vectorized over all rows and trees."""
        n_trees, n_splits = self.feature.shape
        trees = np.arange(n_trees)
        node = np.zeros((len(features), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(features, self.feature[trees, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[trees, node])
        return _sigmoid(self.prior + self.leaf[trees, node - n_splits].sum(axis=1))


def fit_forest(
    features: np.ndarray, labels: np.ndarray, params: Boosting = Boosting()
) -> Forest:
    """Fit a forest that minimises log loss on ``labels`` in [0, 1]. With no training rows, it always predicts 0.5."""
    n_splits = 2**params.depth - 1
    positive_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    forest = Forest(
        float(np.log(positive_rate / (1 - positive_rate))),
        np.zeros((params.n_trees, n_splits), np.intp),
        np.full((params.n_trees, n_splits), np.inf),
        np.zeros((params.n_trees, n_splits + 1)),
    )
    if not len(labels):
        return forest

    edges = np.stack(
        [_compute_bin_edges(column, params.n_bins) for column in features.T]
    )
    bins = np.stack(
        [
            np.searchsorted(upper_edges, column)
            for upper_edges, column in zip(edges, features.T)
        ]
    )
    rows = np.arange(len(labels))
    margins = np.full(len(labels), forest.prior)
    for tree in range(params.n_trees):
        predicted = _sigmoid(margins)
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        node = np.zeros(len(labels), np.intp)
        for width in 2 ** np.arange(params.depth):
            histograms = _build_histograms(
                bins, node, (gradients, hessians, None), width, params.n_bins
            )
            feature, last_left_bin = _find_best_splits(histograms, params)
            forest.feature[tree, width - 1 : 2 * width - 1] = feature
            forest.threshold[tree, width - 1 : 2 * width - 1] = edges[
                feature, last_left_bin
            ]
            node = 2 * node + (bins[feature[node], rows] > last_left_bin[node])
        gradient_sum, hessian_sum = (
            np.bincount(node, terms, n_splits + 1) for terms in (gradients, hessians)
        )
        forest.leaf[tree] = (
            -params.learning_rate * gradient_sum / (hessian_sum + params.l2_penalty)
        )
        margins += forest.leaf[tree, node]
    return forest


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two observed values. The last is infinite."""
    distinct = np.append(np.unique(values), np.inf).astype(np.float64)
    if len(distinct) > n_bins + 1:
        ranks = np.searchsorted(
            distinct,
            np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower"),
        )
    else:
        ranks = np.minimum(np.arange(n_bins), len(distinct) - 2)
    return (distinct[ranks] + distinct[ranks + 1]) / 2


def _build_histograms(
    bins: np.ndarray, node: np.ndarray, weights: tuple, n_nodes: int, n_bins: int
) -> np.ndarray:
    """Sum each of the ``weights`` by node, feature and bin. A weight of None counts the rows."""
    histograms = np.empty((len(weights), n_nodes, len(bins), n_bins))
    node_offsets = node * n_bins
    for feature, feature_bins in enumerate(bins):
        flat_indices = node_offsets + feature_bins
        for sums, weight in zip(histograms, weights):
            sums[:, feature] = np.bincount(
                flat_indices, weight, n_nodes * n_bins
            ).reshape(n_nodes, n_bins)
    return histograms


def _find_best_splits(
    histograms: np.ndarray, params: Boosting
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and the last bin that goes left (the final bin if no gain is positive)."""

    def score(sums: np.ndarray) -> np.ndarray:
        gradient_sum, hessian_sum, _ = sums
        return gradient_sum**2 / (hessian_sum + params.l2_penalty)

    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    is_allowed = np.minimum(left[-1], right[-1]) >= params.min_leaf_rows
    gains = np.where(is_allowed, score(left) + score(right) - score(parent), 0).reshape(
        len(is_allowed), -1
    )
    feature, last_left_bin = np.divmod(gains.argmax(axis=1), params.n_bins)
    return feature, np.where(gains.max(axis=1) > 0, last_left_bin, params.n_bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
