"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Splits and leaf values follow Chen and Guestrin, "XGBoost: a scalable tree boosting system" (KDD
2016). Every tree is complete, so the children of node i are 2i + 1 and 2i + 2, and traversal is
vectorized across all rows and trees, one level per step.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2_PENALTY = 1.0
_MIN_CHILD_HESSIAN = 1.0


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class GradientBoostedTrees:
    """A tree ensemble with one row per tree in each array. Values above a threshold go right."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        num_trees, num_internal_nodes = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.prior + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two observed values."""
    distinct = np.unique(values)
    midpoints = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
    quantiles = np.quantile(
        values, np.arange(1, _NUM_BINS + 1) / _NUM_BINS, method="lower"
    )
    return midpoints[np.searchsorted(distinct, quantiles)]


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    grads: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last left-side bin for each node in a level.

    If no split has positive gain, all bins go left.
    """
    hist_indices = binned + nodes * _NUM_BINS
    left_grad, left_hess = (
        np.stack(
            [
                np.bincount(column, weights, num_nodes * _NUM_BINS)
                for column in hist_indices
            ]
        )
        .reshape(len(binned), num_nodes, _NUM_BINS)
        .cumsum(axis=2)
        for weights in (grads, hessians)
    )
    grad_sum = left_grad[..., -1:]
    hess_sum = left_hess[..., -1:]
    gains = (
        left_grad**2 / (left_hess + _L2_PENALTY)
        + (grad_sum - left_grad) ** 2 / (hess_sum - left_hess + _L2_PENALTY)
        - grad_sum**2 / (hess_sum + _L2_PENALTY)
    )
    gains[np.minimum(left_hess, hess_sum - left_hess) < _MIN_CHILD_HESSIAN] = 0
    gains = gains.transpose(1, 0, 2).reshape(num_nodes, -1)
    features, bins = np.divmod(gains.argmax(axis=1), _NUM_BINS)
    return features, np.where(gains.max(axis=1) > 0, bins, _NUM_BINS - 1)


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float,
) -> GradientBoostedTrees:
    """Fit an ensemble by minimizing logistic loss. With no samples, every probability is 0.5."""
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    features = np.zeros((trees, 2**depth - 1), np.int64)
    model = GradientBoostedTrees(
        prior, features, np.full(features.shape, np.inf), np.zeros((trees, 2**depth))
    )
    if not len(samples):
        return model
    edges = np.stack([_bin_edges(column) for column in samples.T])
    binned = np.stack(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
    )
    log_odds = np.full(len(samples), prior)
    sample_indices = np.arange(len(samples))
    for tree in range(trees):
        predicted = _sigmoid(log_odds)
        grads, hessians = predicted - labels, predicted * (1 - predicted)
        nodes = np.zeros(len(samples), np.int64)
        for num_nodes in (2**level for level in range(depth)):
            split_features, bins = _find_best_splits(
                binned, nodes, num_nodes, grads, hessians
            )
            model.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = split_features
            model.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                split_features, bins
            ]
            nodes = 2 * nodes + (
                binned[split_features[nodes], sample_indices] > bins[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, weights, 2**depth) for weights in (grads, hessians)
        )
        model.leaves[tree] = -learning_rate * grad_sum / (hess_sum + _L2_PENALTY)
        log_odds += model.leaves[tree, nodes]
    return model
