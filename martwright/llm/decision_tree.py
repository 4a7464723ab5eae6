"""A binary classification tree, grown greedily on Gini impurity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """An internal node: rows with `feature` <= `threshold` go to `low`, the rest to `high`."""

    feature: int
    threshold: float
    low: Tree
    high: Tree


# A leaf is represented by its predicted label.
Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Fit a decision tree. Tied splits use the lowest feature index; tied leaves predict True."""
    majority_label = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or len(labels) < 2 * min_leaf or labels.min() == labels.max():
        return majority_label
    splits = [_find_best_split(values, labels, min_leaf) for values in features.T]
    feature = min(range(len(splits)), key=lambda i: splits[i][0])
    impurity, threshold = splits[feature]
    if impurity == np.inf:
        return majority_label
    is_low = features[:, feature] <= threshold
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(feature, threshold, low, high)


def classify(tree: Tree, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    predictions = np.empty(len(features), bool)
    is_low = features[:, tree.feature] <= tree.threshold
    predictions[is_low] = classify(tree.low, features[is_low])
    predictions[~is_low] = classify(tree.high, features[~is_low])
    return predictions


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return the impurity and threshold of the lowest-impurity split on one feature."""
    order = values.argsort(kind="stable")
    values = values[order]
    cum_positives = labels[order].cumsum()
    n_low = np.arange(1, len(values))
    n_pos_low = cum_positives[:-1]
    n_high = len(values) - n_low
    n_pos_high = cum_positives[-1] - n_pos_low
    impurity = n_pos_low * (1 - n_pos_low / n_low) + n_pos_high * (
        1 - n_pos_high / n_high
    )
    impurity[(values[1:] == values[:-1]) | (np.minimum(n_low, n_high) < min_leaf)] = (
        np.inf
    )
    best_idx = impurity.argmin()
    return (
        round(float(impurity[best_idx]), 9),
        float(values[best_idx] + values[best_idx + 1]) / 2,
    )
