"""Histogram-based gradient-boosted trees for binary classification."""

from dataclasses import dataclass

import numpy as np

# Prior probability of the positive class, weighted as one training row.
PRIOR_SCORE = 0.9


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `ridge` is an L2 penalty that shrinks leaves with few rows."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    min_leaf_rows: int = 5
    ridge: float = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, stored one per array row. Node `i` has children 2i+1 and 2i+2."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorized over samples and trees at each level."""
        trees = np.arange(len(self.features))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.base + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> BoostedTrees:
    """Fit trees to minimize logistic loss with Newton steps (Friedman, 2001; Ke et al., 2017)."""
    edges = np.stack([_bin_edges(column, params.bins) for column in samples.T])
    binned = np.stack(list(map(np.searchsorted, edges, samples.T)))
    positive_rate = (labels.sum() + PRIOR_SCORE) / (len(labels) + 1)
    base_margin = float(np.log(positive_rate / (1 - positive_rate)))
    margins = np.full(len(labels), base_margin)
    features = np.zeros((params.trees, 2**params.depth - 1), np.intp)
    split_bins = np.zeros_like(features)
    leaves = np.zeros((params.trees, 2**params.depth))

    for tree in range(params.trees):
        probabilities = _sigmoid(margins)
        gradients = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        nodes = np.zeros(len(labels), np.intp)
        for num_nodes in 2 ** np.arange(params.depth):
            feature, split_bin = _find_best_splits(
                binned, nodes, num_nodes, gradients, hessians, params
            )
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            features[tree, level], split_bins[tree, level] = feature, split_bin
            nodes = 2 * nodes + (
                binned[feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
            )
        grad_sums = np.bincount(nodes, gradients, leaves.shape[1])
        hess_sums = np.bincount(nodes, hessians, leaves.shape[1])
        leaves[tree] = params.learning_rate * grad_sums / (hess_sums + params.ridge)
        margins += leaves[tree, nodes]
    return BoostedTrees(base_margin, features, edges[features, split_bins], leaves)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between values and padded with infinity."""
    edges = np.full(num_bins, np.inf)
    sorted_values = np.sort(values)
    if len(sorted_values):
        quantiles = np.unique(
            sorted_values[np.arange(1, num_bins) * len(sorted_values) // num_bins]
        )
        quantiles = quantiles[quantiles < sorted_values[-1]]
        edges[: len(quantiles)] = (
            quantiles
            + sorted_values[np.searchsorted(sorted_values, quantiles, "right")]
        ) / 2
    return edges


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level.

    If no split has a positive gain, all bins go to the left child.
    """
    hist_indices = nodes * params.bins + binned

    def sum_left_right(weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        histograms = [
            np.bincount(indices, weights, num_nodes * params.bins)
            for indices in hist_indices
        ]
        left = (
            np.reshape(histograms, (-1, num_nodes, params.bins))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )
        return left, left[..., -1:] - left

    grad_sums = sum_left_right(gradients)
    hess_sums = sum_left_right(hessians)
    gains = sum(
        grad**2 / (hess + params.ridge)
        for grad, hess in zip(grad_sums, hess_sums, strict=True)
    )
    gains -= gains[..., -1:]
    gains[np.minimum(*sum_left_right(None)) < params.min_leaf_rows] = 0
    feature = gains.max(axis=2).argmax(axis=1)
    bin_gains = gains[np.arange(num_nodes), feature]
    # Empty bins produce tied splits; the middle one leaves the widest margin for unseen samples.
    split_bin = (
        bin_gains.argmax(axis=1) + params.bins - 1 - bin_gains[:, ::-1].argmax(axis=1)
    ) // 2
    split_bin = np.where(
        bin_gains[np.arange(num_nodes), split_bin] == bin_gains.max(axis=1),
        split_bin,
        bin_gains.argmax(axis=1),
    )
    return feature, np.where(bin_gains.max(axis=1) > 0, split_bin, params.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
