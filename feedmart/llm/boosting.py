"""Gradient-boosted trees for binary classification, scored as a native column expression."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

# The L2 penalty on leaf values, and the minimum gain required to split a node.
_PENALTY, _MIN_GAIN = 1.0, 0.5


@dataclass(frozen=True)
class _Split:
    feature: int
    cut: float
    low: _Split | float
    high: _Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of regression trees whose leaves sum to the log-odds of the positive class."""

    trees: tuple[_Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int,
        max_depth: int,
        learning_rate: float,
    ) -> BoostedTrees:
        """Fit each tree with a Newton step on the logistic loss, scaled by ``learning_rate``."""
        log_odds, fitted_trees = np.zeros(len(labels)), []

        def build_tree(rows: np.ndarray, depth: int) -> _Split | float:
            if depth and (
                split := _find_best_split(
                    features[rows], residuals[rows], hessians[rows]
                )
            ):
                is_left = features[rows, split[0]] <= split[1]
                return _Split(
                    *split,
                    build_tree(rows[is_left], depth - 1),
                    build_tree(rows[~is_left], depth - 1),
                )
            leaf_value = float(
                learning_rate
                * residuals[rows].sum()
                / (hessians[rows].sum() + _PENALTY)
            )
            log_odds[rows] += leaf_value
            return leaf_value

        for _ in range(trees):
            probabilities = 1 / (1 + np.exp(-log_odds))
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            fitted_trees.append(build_tree(np.arange(len(labels)), max_depth))
        return cls(tuple(fitted_trees))

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for the ``features`` array column."""
        get_feature = cache(features.getItem)

        def score_node(node: _Split | float) -> Column:
            if not isinstance(node, _Split):
                return lit(node)
            left_branch = when(
                get_feature(node.feature) <= node.cut, score_node(node.low)
            )
            return left_branch.otherwise(score_node(node.high))

        return 1 / (1 + exp(-sum(map(score_node, self.trees), lit(0.0))))


def _find_best_split(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[int, float] | None:
    """Return the feature and threshold with the highest gain, or None if the gain is too small."""

    def split_score(residual_sums: np.ndarray, hessian_sums: np.ndarray) -> np.ndarray:
        return residual_sums**2 / (hessian_sums + _PENALTY)

    totals = residuals.sum(), hessians.sum()
    best_split = None
    best_score = split_score(*totals) + _MIN_GAIN
    for feature, column in enumerate(features.T):
        values, bins = np.unique(column, return_inverse=True)
        if len(values) < 2:
            continue
        left = [
            np.bincount(bins, weights).cumsum()[:-1]
            for weights in (residuals, hessians)
        ]
        scores = split_score(*left) + split_score(
            totals[0] - left[0], totals[1] - left[1]
        )
        if scores[i := scores.argmax()] > best_score:
            best_split = (feature, float(values[i : i + 2].mean()))
            best_score = scores[i]
    return best_split
