"""Gradient-boosted trees and isotonic calibration, for a bounded sample of dense features."""

from typing import NamedTuple

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 3


class BoostedTrees(NamedTuple):
    """An ensemble of complete binary trees of equal depth, each stored in level order."""

    prior: float
    features: np.ndarray  # (tree, internal node)
    thresholds: np.ndarray  # (tree, internal node): larger values go to the right child
    leaves: np.ndarray  # (tree, leaf)

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        n_trees, n_internal = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return self.prior + self.leaves[tree, node - n_internal].sum(axis=1)


class Calibration(NamedTuple):
    """A non-decreasing, piecewise linear mapping from raw scores to probabilities."""

    scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 3,
    lr: float = 0.2,
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss, choosing splits from quantile histograms."""
    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    split_shape = (n_trees, 2**depth - 1)
    log_odds = np.full(len(labels), prior)
    leaf_values = np.zeros((n_trees, 2**depth))
    trees = BoostedTrees(
        prior, np.zeros(split_shape, int), np.zeros(split_shape), leaf_values
    )

    for features, thresholds, leaves in zip(
        trees.features, trees.thresholds, trees.leaves
    ):
        probs = 1 / (1 + np.exp(-log_odds))
        residuals, hessians = labels - probs, probs * (1 - probs)
        node = np.zeros(len(labels), np.int64)
        for n_nodes in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                bins, node, n_nodes, residuals, hessians
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            features[level], thresholds[level] = feature, bin_edges[feature, split_bin]
            node = 2 * node + (
                bins[np.arange(len(node)), feature[node]] > split_bin[node]
            )
        resid_sum, hess_sum = (
            np.bincount(node, x, len(leaves)) for x in (residuals, hessians)
        )
        leaves[:] = lr * resid_sum / (hess_sum + _L2_PENALTY)
        log_odds += leaves[node]
    return trees


def fit_isotonic(scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit isotonic regression by pooling adjacent violators. Empty input yields a constant 0."""
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for score, positives, count in zip(
        unique_scores, np.bincount(inverse, labels), counts
    ):
        min_score = score
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            min_score, _, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((min_score, score, positives, count))
    table = np.array(pools or [(0, 0, 0, 1)])
    return Calibration(table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return quantiles of the midpoints between distinct values, ending in infinity (no split)."""
    distinct = np.unique(values)
    midpoints = np.append((distinct[1:] + distinct[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _BINS).astype(int)]


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    n_features = bins.shape[1]
    hist_idx = (
        (node[:, None] * n_features + np.arange(n_features)) * _BINS + bins
    ).ravel()

    def sum_left_right(values: np.ndarray | None) -> np.ndarray:
        weights = None if values is None else np.repeat(values, n_features)
        histogram = np.bincount(hist_idx, weights, n_nodes * n_features * _BINS)
        left = histogram.reshape(n_nodes, n_features, _BINS).cumsum(axis=2)
        return np.stack([left, left[..., -1:] - left])

    gain = (
        sum_left_right(residuals) ** 2 / (sum_left_right(hessians) + _L2_PENALTY)
    ).sum(axis=0)
    gain[..., :-1][sum_left_right(None).min(axis=0)[..., :-1] < _MIN_LEAF_ROWS] = (
        -np.inf
    )
    # Round so that ties resolve to the lowest feature index regardless of summation order.
    return np.divmod(gain.round(9).reshape(n_nodes, -1).argmax(axis=1), _BINS)
