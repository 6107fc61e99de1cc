"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``feature_share`` is the fraction of features randomly sampled for each tree."""

    trees: int = 60
    depth: int = 4
    bins: int = 255
    learning_rate: float = 0.2
    feature_share: float = 0.5
    leaf_penalty: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    Values above the threshold go to ``2n + 2``. A node that doesn't split has an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all rows one level at a time."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1))


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit trees by Newton boosting on logistic loss. Empty or single-class input gives predictions near the prior."""
    n_rows, n_features = rows.shape
    n_leaves = 2**params.depth
    forest = Forest(
        bias=float(np.log((labels.sum() + 0.5) / (n_rows - labels.sum() + 0.5))),
        features=np.zeros((params.trees, n_leaves - 1), np.int64),
        thresholds=np.full((params.trees, n_leaves - 1), np.inf),
        leaves=np.zeros((params.trees, n_leaves)),
    )
    edges = np.array([_bin_edges(column, params.bins) for column in rows.T])
    binned = np.array(
        [
            np.searchsorted(upper_edges, column)
            for upper_edges, column in zip(edges, rows.T)
        ]
    )
    rng = np.random.default_rng(params.seed)
    margins = np.full(n_rows, forest.bias)
    for tree in range(params.trees):
        predictions = _sigmoid(margins)
        gradients, hessians = predictions - labels, predictions * (1 - predictions)
        sampled_features = rng.permutation(n_features)[
            : max(1, round(params.feature_share * n_features))
        ]
        nodes = np.zeros(n_rows, np.int64)
        for n_nodes in 2 ** np.arange(params.depth):
            node_bin_ids = nodes * params.bins + binned[sampled_features]
            gains = np.stack(
                [
                    _split_gains(ids, gradients, hessians, n_nodes, params)
                    for ids in node_bin_ids
                ],
                axis=1,
            )
            best_indices, split_bins = np.divmod(
                gains.reshape(n_nodes, -1).argmax(axis=1), params.bins
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            features = sampled_features[best_indices]
            forest.features[tree, level], forest.thresholds[tree, level] = (
                features,
                edges[features, split_bins],
            )
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(n_rows)] > split_bins[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, values, n_leaves) for values in (gradients, hessians)
        )
        forest.leaves[tree] = (
            -params.learning_rate * grad_sum / (hess_sum + params.leaf_penalty)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges at midpoints between distinct values. The last bin and unused bins end at infinity."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= n_bins:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, n_bins - 1).astype(int)
        ]
    return np.pad(midpoints, (0, n_bins - len(midpoints)), constant_values=np.inf)


def _split_gains(
    node_bin_ids: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    n_nodes: int,
    params: BoostingParams,
):
    """Compute one feature's gain from splitting each node after each bin. The last bin represents no split."""
    cum_grad, cum_hess = (
        np.bincount(node_bin_ids, values, n_nodes * params.bins)
        .reshape(n_nodes, -1)
        .cumsum(axis=1)
        for values in (gradients, hessians)
    )
    left_score = cum_grad**2 / (cum_hess + params.leaf_penalty)
    right_score = (cum_grad[:, -1:] - cum_grad) ** 2 / (
        cum_hess[:, -1:] - cum_hess + params.leaf_penalty
    )
    gains = left_score + right_score - left_score[:, -1:]
    gains[:, -1] = 1e-9
    return gains


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
