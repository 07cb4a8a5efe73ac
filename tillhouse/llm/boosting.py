"""Gradient-boosted trees (Friedman, 2001) for a small labelled sample, with calibrated probabilities.

The model is stored as a few NumPy arrays, so each task can score its candidates locally. Spark MLlib trees would
require one row per candidate, then a shuffle of the texts to join the selected candidates back.
"""

from typing import NamedTuple

import numpy as np

_BINS = 32
_L2_REGULARIZATION = 1.0

# Fraction of rows subsampled to find each tree's splits. Leaf values are computed from all rows.
_SPLITTING_SHARE = 0.3


class BoostedTrees(NamedTuple):
    """Ensemble of complete binary trees, one per array row. Node ``n`` has children ``2n`` and ``2n + 1``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds for each row, summed over all trees."""
        n_trees, n_leaves = self.leaf_value.shape
        tree_indices = np.arange(n_trees)
        row_indices = np.arange(len(features))[:, None]
        node_ids = np.ones((len(features), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            node_ids = 2 * node_ids + (
                features[row_indices, self.feature[tree_indices, node_ids]]
                > self.threshold[tree_indices, node_ids]
            )
        return self.leaf_value[tree_indices, node_ids - n_leaves].sum(axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated positive-class probability for each row."""
        return _sigmoid(self.slope * self.log_odds(features) + self.intercept)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy of the model calibrated with Platt scaling. The rows must be held out from training."""
        design_matrix = np.column_stack(
            [self.log_odds(features), np.ones(len(features))]
        )
        smoothed_labels = np.where(
            labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
        )
        coefficients = np.zeros(2)
        for _ in range(30):
            probabilities = _sigmoid(design_matrix @ coefficients)
            hessian = (
                design_matrix.T * probabilities * (1 - probabilities)
            ) @ design_matrix + 1e-6 * np.eye(2)
            coefficients += np.linalg.solve(
                hessian, design_matrix.T @ (smoothed_labels - probabilities)
            )
        return self._replace(
            slope=float(coefficients[0]), intercept=float(coefficients[1])
        )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
    seed: int = 0,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, using level-wise, histogram-based splits."""
    n_features = features.shape[1]
    n_leaves = 1 << depth
    bin_edges = np.array([_bin_edges(column) for column in features.T])
    binned_features = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    flat_bins = binned_features + _BINS * np.arange(n_features)
    row_indices = np.arange(len(features))
    model = BoostedTrees(
        np.zeros((trees, n_leaves), np.int64),
        np.zeros((trees, n_leaves)),
        np.zeros((trees, n_leaves)),
    )
    log_odds = np.zeros(len(features))
    rng = np.random.default_rng(seed)
    for tree_index in range(trees):
        probabilities = _sigmoid(log_odds)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        node_ids = np.zeros(len(features), np.int64)
        sampled_rows = np.flatnonzero(rng.random(len(features)) < _SPLITTING_SHARE)
        sampled_bins, sampled_weights = flat_bins[sampled_rows], [
            np.repeat(values[sampled_rows], n_features)
            for values in (residuals, hessians)
        ]
        for n_nodes in 1 << np.arange(depth):
            histogram_indices = (
                sampled_bins + (node_ids[sampled_rows] * n_features * _BINS)[:, None]
            ).ravel()
            left_residuals, left_hessians = (
                np.bincount(histogram_indices, weights, n_nodes * n_features * _BINS)
                .reshape(n_nodes, n_features, -1)
                .cumsum(2)
                for weights in sampled_weights
            )
            gain = left_residuals**2 / (left_hessians + _L2_REGULARIZATION)
            gain += (left_residuals[..., -1:] - left_residuals) ** 2 / (
                left_hessians[..., -1:] - left_hessians + _L2_REGULARIZATION
            )
            split_features, split_bins = np.divmod(
                gain.reshape(n_nodes, -1).argmax(axis=1), _BINS
            )
            model.feature[tree_index, n_nodes : 2 * n_nodes] = split_features
            model.threshold[tree_index, n_nodes : 2 * n_nodes] = bin_edges[
                split_features, split_bins
            ]
            node_ids = 2 * node_ids + (
                binned_features[row_indices, split_features[node_ids]]
                > split_bins[node_ids]
            )
        newton_step = np.bincount(node_ids, residuals, n_leaves) / (
            np.bincount(node_ids, hessians, n_leaves) + _L2_REGULARIZATION
        )
        model.leaf_value[tree_index] = learning_rate * newton_step
        log_odds += model.leaf_value[tree_index, node_ids]
    return model


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return ``_BINS`` upper bin edges, using distinct values for low-cardinality features and quantiles otherwise."""
    edges = np.unique(values)
    if len(edges) >= _BINS:
        edges = np.unique(
            np.quantile(values, np.arange(1, _BINS) / _BINS, method="lower")
        )
    return np.append(edges, np.full(_BINS - len(edges), np.inf))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
