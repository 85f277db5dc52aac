"""Isolation forest anomaly detection: anomalies take fewer random splits to isolate than inliers.

Scoring follows Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008). Low-quality documents form large
clusters that would cause masking, so the trees are trained on inliers only. Split thresholds are
therefore sampled from the node's bounding box in the unit cube rather than from the data range.
This also partitions the empty space around the inliers, giving points that fall there a short path.
"""

from __future__ import annotations

import math
from collections import deque
from dataclasses import dataclass

import numpy as np

# A point is routed to child ``low``, or to ``low + 1`` if its ``feature`` exceeds ``cut``. A leaf
# points to itself; its ``path_length`` is its depth plus the expected depth for its sample count.
_NODE = np.dtype(
    [("feature", int), ("cut", float), ("low", int), ("path_length", float)]
)


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of random trees, each trained on ``tree_size`` points with features in [0, 1]."""

    trees: tuple[np.ndarray, ...]
    tree_size: int

    @classmethod
    def fit(
        cls, points: np.ndarray, trees: int, tree_size: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on its own subsample of ``points``. Fewer than two points yield no trees."""
        rng = np.random.default_rng(seed)
        sample_size = min(tree_size, len(points))
        subsamples = (
            rng.choice(points, sample_size, replace=False)
            for _ in range(trees * (sample_size > 1))
        )
        return cls(
            tuple(_build_tree(subsample, rng) for subsample in subsamples), sample_size
        )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1], higher for shorter paths. An empty forest scores 0.5."""
        if not self.trees:
            return np.full(len(points), 0.5)
        rows, total_length = np.arange(len(points)), 0
        for tree in self.trees:
            nodes = np.zeros(len(points), np.intp)
            for _ in range(_max_tree_depth(self.tree_size)):
                is_right = points[rows, tree["feature"][nodes]] > tree["cut"][nodes]
                nodes = tree["low"][nodes] + is_right
            total_length += tree["path_length"][nodes]
        return 2 ** (-total_length / len(self.trees) / _expected_depth(self.tree_size))


def _build_tree(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    n_features, nodes = points.shape[1], []
    queue = deque([(0, points, np.tile([[0.0], [1.0]], n_features))])
    while queue:
        depth, samples, bounds = queue.popleft()
        if depth == _max_tree_depth(len(points)) or not len(samples):
            nodes.append((0, np.inf, len(nodes), depth + _expected_depth(len(samples))))
            continue
        feature = rng.integers(n_features)
        left_bounds = bounds.copy()
        right_bounds = bounds.copy()
        threshold = left_bounds[1, feature] = right_bounds[0, feature] = rng.uniform(
            *bounds[:, feature]
        )
        nodes.append((feature, threshold, len(nodes) + 1 + len(queue), 0))
        is_right = samples[:, feature] > threshold
        queue += [
            (depth + 1, samples[~is_right], left_bounds),
            (depth + 1, samples[is_right], right_bounds),
        ]
    return np.array(nodes, _NODE)


def _max_tree_depth(sample_size: int) -> int:
    return math.ceil(math.log2(sample_size))


def _expected_depth(n_samples: int) -> float:
    """Return the mean number of random splits needed to isolate a point from ``n_samples`` others."""
    if n_samples < 2:
        return n_samples
    return 2 * (math.log(n_samples) + np.euler_gamma) - 2 * n_samples / (n_samples + 1)
