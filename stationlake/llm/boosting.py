"""Gradient-boosted trees for binary classification, fitted on a small count table and applied as a column expression."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.llm.calibration import logistic

_RIDGE = 1.0
_MIN_SPLIT_GAIN = 0.5


class Split(NamedTuple):
    """An internal tree node. Rows whose feature value is at most ``limit`` go to ``low``. Leaves are plain floats."""

    feature: int
    limit: int
    low: Split | float
    high: Split | float


Tree = Split | float


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    """Grow a tree greedily, choosing the splits whose Newton steps reduce the logistic loss most."""

    def leaf_score(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _RIDGE)

    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    candidates = []
    for feature, values in enumerate(features.T if depth else ()):
        left_sums = (
            np.bincount(values, residuals).cumsum(),
            np.bincount(values, hessians).cumsum(),
        )
        gains = (
            leaf_score(*left_sums)
            + leaf_score(residual_sum - left_sums[0], hessian_sum - left_sums[1])
            - leaf_score(residual_sum, hessian_sum)
        )
        candidates.append((gains.max(), feature, int(gains.argmax())))
    gain, feature, threshold = max(candidates, default=(0, 0, 0))
    if gain < _MIN_SPLIT_GAIN:
        return float(learning_rate * residual_sum / (hessian_sum + _RIDGE))
    is_left = features[:, feature] <= threshold
    subtrees = (
        _grow_tree(
            features[mask], residuals[mask], hessians[mask], depth - 1, learning_rate
        )
        for mask in (is_left, ~is_left)
    )
    return Split(feature, threshold, *subtrees)


def _predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    return np.where(
        features[:, tree.feature] <= tree.limit,
        _predict_tree(tree.low, features),
        _predict_tree(tree.high, features),
    )


def tree_from_lists(tree: list | float) -> Tree:
    """Deserialise a tree from its JSON representation as nested lists."""
    if not isinstance(tree, list):
        return float(tree)
    feature, threshold, left, right = tree
    return Split(
        int(feature), int(threshold), tree_from_lists(left), tree_from_lists(right)
    )


def _tree_to_sql(tree: Tree) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    return f"if(f[{tree.feature}] <= {tree.limit}, {_tree_to_sql(tree.low)}, {_tree_to_sql(tree.high)})"


class BoostedTrees(NamedTuple):
    """A tree ensemble whose predictions sum to the log-odds of the positive class."""

    trees: list[Tree]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of a feature matrix."""
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def margin(self, features: Column) -> Column:
        """Return the log-odds for an array column of features."""
        sum_sql = " + ".join(["0D", *map(_tree_to_sql, self.trees)])
        return F.call_function(
            "transform", F.array(features), F.expr(f"f -> {sum_sql}")
        )[0]


def fit_boosted_trees(
    features: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
    num_trees: int = 30,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit an ensemble to distinct rows of small non-negative integers, each with its positive and negative counts."""
    trees = []
    margins = np.zeros(len(features))
    totals = positives + negatives
    for _ in range(num_trees if len(features) else 0):
        probs = logistic(margins)
        trees.append(
            _grow_tree(
                features,
                positives - totals * probs,
                totals * probs * (1 - probs),
                max_depth,
                learning_rate,
            )
        )
        margins += _predict_tree(trees[-1], features)
    return BoostedTrees(trees)
