"""A random forest (Breiman, 2001) that scores rows using only built-in Spark functions.

The forest is trained on a bounded sample of features computed by Spark. Bootstrap weights and each
node's candidate features are derived from the seed, so training is deterministic for the same rows.
"""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, coalesce, get, lit, sequence

from trawline.functions.arrays import bind
from trawline.llm.literals import nested_literal

LEAF = -1


@dataclass(frozen=True)
class RandomForest:
    """A forest stored as three parallel lists indexed by node, with the roots first.

    A row moves to the left child, given by `lows`, if its feature is at most the node's value, and
    otherwise to the right child at the next index. A leaf has the feature `LEAF`, and its value is
    the fraction of its samples with label 1.
    """

    trees: int
    depth: int
    features: list[int]
    values: list[float]
    lows: list[int]

    def score(self, features: Column) -> Column:
        """Return the probability of label 1 for a feature array, averaged over all trees."""
        split_features = nested_literal(self.features, "array<int>")
        left_children = nested_literal(self.lows, "array<int>")
        values = nested_literal(self.values, "array<double>")

        def sum_tree_scores(row: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                goes_right = get(row, split_features[node]) > values[node]
                return coalesce(left_children[node] + goes_right.cast("int"), node)

            def add_tree_score(acc: Column, root: Column) -> Column:
                levels = array_repeat(lit(0), self.depth)
                return acc + values[aggregate(levels, root, descend)]

            return aggregate(
                sequence(lit(0), lit(self.trees - 1)), lit(0.0), add_tree_score
            )

        return bind(features, sum_tree_scores) / self.trees


def fit_forest(
    rows: Sequence[Sequence[float]],
    labels: Sequence[int],
    trees: int = 24,
    depth: int = 12,
    seed: int = 0,
) -> RandomForest:
    """Fit a forest on feature rows with binary labels. With no rows, every input scores 1.

    Each node uses the split with the lowest Gini impurity among a random half of the features,
    falling back to the other half if the first has no valid split.
    """
    feature_matrix = np.array(rows, float)
    targets = np.array(labels, int)
    features, values, left_children = [], [], []
    tree_weights = [bootstrap_counts(seed, tree, len(targets)) for tree in range(trees)]
    queue = deque((np.flatnonzero(weights), weights, 0) for weights in tree_weights)
    while queue:
        (row_indices, weights, level), node = queue.popleft(), len(features)
        node_data = (
            feature_matrix[row_indices],
            targets[row_indices],
            weights[row_indices],
        )
        positive_rate = (
            float(np.average(node_data[1], weights=node_data[2]))
            if len(row_indices)
            else 1.0
        )
        split = None
        if level < depth and 0 < positive_rate < 1:
            primary_features, fallback_features = split_feature_candidates(
                seed, node, feature_matrix.shape[1]
            )
            split = _find_best_split(*node_data, primary_features) or _find_best_split(
                *node_data, fallback_features
            )
        feature, value = split or (LEAF, positive_rate)
        features.append(feature)
        values.append(value)
        left_children.append(node + len(queue) + 1 if split else 0)
        if split:
            goes_right = feature_matrix[row_indices, feature] > value
            queue += [
                (row_indices[mask], weights, level + 1)
                for mask in (~goes_right, goes_right)
            ]
    return RandomForest(trees, depth, features, values, left_children)


def bootstrap_counts(seed: int, tree: int, num_rows: int) -> np.ndarray:
    """Return how many times each row appears in a tree's Poisson bootstrap sample."""
    return np.random.default_rng([seed, 0, tree]).poisson(1, num_rows)


def split_feature_candidates(
    seed: int, node: int, num_features: int
) -> list[np.ndarray]:
    """Randomly split the feature indices into a node's primary and fallback candidates."""
    return np.array_split(
        np.random.default_rng([seed, 1, node]).permutation(num_features), 2
    )


def _find_best_split(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    feature_indices: np.ndarray,
) -> tuple[int, float] | None:
    """Return the best (feature, threshold) split, or None if all candidate features are constant."""
    order = np.argsort(feature_matrix[:, feature_indices], axis=0, kind="stable")
    values = np.take_along_axis(feature_matrix[:, feature_indices], order, axis=0)
    if not (can_split := values[1:] > values[:-1]).any():
        return None
    cum_counts = weights[order].cumsum(axis=0)
    cum_positives = (weights * labels)[order].cumsum(axis=0)
    sides = (cum_counts[:-1], cum_positives[:-1]), (
        cum_counts[-1] - cum_counts[:-1],
        cum_positives[-1] - cum_positives[:-1],
    )
    impurity = sum(
        positives * (total - positives) / total for total, positives in sides
    )
    row, column = np.unravel_index(
        np.where(can_split, impurity, np.inf).argmin(), can_split.shape
    )
    return int(feature_indices[column]), float(values[row : row + 2, column].mean())
