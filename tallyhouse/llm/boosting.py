"""Small gradient-boosted trees, trained on a bounded sample and compiled to SQL for inference.

Uses logistic loss with second-order split gains and leaf weights, as in Chen and Guestrin,
"XGBoost: A Scalable Tree Boosting System" (2016). Unlike a row-based model, a single SQL
expression can score array elements in place.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.4
_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 0.5
_NEWTON_STEPS = 50


class Split(NamedTuple):
    """Tree node that routes to ``low`` if the feature value is <= ``threshold``, else ``high``."""

    feature: int
    threshold: int
    low: Split | float
    high: Split | float


Tree = Split | float


def fit_trees(
    features: np.ndarray, labels: np.ndarray, count: int, depth: int
) -> list[Tree]:
    """Fit trees that sum to the positive-class log odds. Features are small non-negative ints."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(count):
        probs = logistic(margins)
        trees.append(_grow_tree(features, labels - probs, probs * (1 - probs), depth))
        margins += _predict_tree(trees[-1], features)
    return trees


def predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the raw margin (sum of tree outputs) for each feature row."""
    return sum(_predict_tree(tree, features) for tree in trees)


def margin_sql(trees: list[Tree], features_expr: str) -> str:
    """Build a Spark SQL expression for the raw margin of the feature array ``features_expr``."""

    def tree_to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}D"
        condition = f"{features_expr}[{tree.feature}] <= {tree.threshold}"
        return f"if({condition}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

    return " + ".join(map(tree_to_sql, trees))


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on held-out scores and return the log-odds slope and intercept."""
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design = np.column_stack([scores, np.ones(len(scores))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = logistic(design @ coefficients)
        hessian = design.T * (probs * (1 - probs)) @ design + np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = residual_sum**2 / (hessian_sum + _L2_REGULARIZATION) + _MIN_SPLIT_GAIN
    best_split = None
    for feature, values in enumerate(features.T if depth and len(residuals) else ()):
        left_residual = np.bincount(values, residuals).cumsum()
        left_hessian = np.bincount(values, hessians).cumsum()
        gains = left_residual**2 / (left_hessian + _L2_REGULARIZATION)
        gains += (residual_sum - left_residual) ** 2 / (
            hessian_sum - left_hessian + _L2_REGULARIZATION
        )
        if gains.max() > best_gain:
            # Unobserved feature values produce tied gains; pick the middle threshold.
            tied_thresholds = np.flatnonzero(gains == gains.max())
            best_gain = gains.max()
            best_split = (feature, int(tied_thresholds[len(tied_thresholds) // 2]))
    if best_split is None:
        return float(_LEARNING_RATE * residual_sum / (hessian_sum + _L2_REGULARIZATION))
    left_mask = features[:, best_split[0]] <= best_split[1]
    subsets = [
        (features[mask], residuals[mask], hessians[mask])
        for mask in (left_mask, ~left_mask)
    ]
    return Split(*best_split, *(_grow_tree(*subset, depth - 1) for subset in subsets))


def _predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    left_mask = features[:, tree.feature] <= tree.threshold
    return np.where(
        left_mask, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )
