"""A binary classification tree, grown by Gini impurity on a small table and applied to arrays inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """Rows whose ``feature`` is at most ``threshold`` go ``low``, the others ``high``. A leaf is its verdict."""

    feature: int
    threshold: float
    low: Split | bool
    high: Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Split | bool:
    """Ties between splits go to the earlier feature and the lower threshold; a tied or empty leaf says no."""
    majority = bool(2 * labels.sum() > len(labels))
    if max_depth == 0 or len(labels) < 2 * min_leaf or labels.all() or not labels.any():
        return majority
    order = np.argsort(features.T, axis=1, kind="stable")
    values = np.take_along_axis(features.T, order, axis=1)
    rows_low = np.arange(1, len(labels))
    rows_high = len(labels) - rows_low
    true_low = np.cumsum(labels[order], axis=1)[:, :-1]
    true_high = labels.sum() - true_low
    impurity = true_low * (1 - true_low / rows_low) + true_high * (
        1 - true_high / rows_high
    )
    allowed = (values[:, :-1] < values[:, 1:]) & (
        np.minimum(rows_low, rows_high) >= min_leaf
    )
    if not allowed.any():
        return majority
    feature, place = np.unravel_index(
        np.argmin(np.where(allowed, impurity, np.inf)), impurity.shape
    )
    threshold = float(values[feature, place : place + 2].mean())
    below = features[:, feature] <= threshold
    low, high = (
        fit_tree(features[side], labels[side], max_depth - 1, min_leaf)
        for side in (below, ~below)
    )
    return low if low == high else Split(int(feature), threshold, low, high)


def classify(tree: Split | bool, features: np.ndarray) -> np.ndarray:
    """The verdict for each row."""
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    below = features[:, tree.feature] <= tree.threshold
    verdicts = np.empty(len(features), bool)
    verdicts[below], verdicts[~below] = classify(tree.low, features[below]), classify(
        tree.high, features[~below]
    )
    return verdicts
