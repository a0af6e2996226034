"""Gradient-boosted trees for binary classification, with monotonic constraints.

Trees are grown on histograms with Newton steps (Chen and Guestrin, KDD 2016) and stored as flat
node arrays, so that prediction is vectorised over all rows of a batch and all trees.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for ensemble size and regularisation."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.3
    bins: int = 128
    leaf_penalty: float = 0.5
    min_gain: float = 2.0


class Forest(NamedTuple):
    """A tree ensemble as flat node arrays. Leaves point to themselves, so extra steps are safe."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of ``features``."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return _logistic(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    settings: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit a forest with per-feature monotonic constraints: 1 non-decreasing, -1 non-increasing.

    A value of 0 leaves the feature unconstrained. With no training rows, every probability is 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, constraints, settings, np.full(len(labels), bias))
    roots = [builder.add_tree(labels) for _ in range(settings.trees)]
    columns = (np.array(column) for column in zip(*builder.nodes))
    return Forest(bias, settings.depth, np.array(roots), *columns)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


def _compute_bin_thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """Return up to ``bins - 1`` thresholds at midpoints between adjacent distinct values.

    Half are placed at quantiles and half in the widest gaps, which separate rare groups of rows
    from the bulk of the data.
    """
    distinct, counts = np.unique(values, return_counts=True)
    quantiles = np.cumsum(counts).searchsorted(
        np.arange(1, bins // 2) * len(values) / (bins // 2)
    )
    indices = np.union1d(
        quantiles, np.argsort(-np.diff(distinct), kind="stable")[: bins // 2]
    )
    indices = indices[indices < len(distinct) - 1]
    return (distinct[indices] + distinct[indices + 1]) / 2


class _TreeBuilder:
    """Appends trees to ``nodes`` and accumulates their outputs in ``margins``."""

    def __init__(
        self,
        features: np.ndarray,
        constraints: np.ndarray,
        settings: BoostingConfig,
        margins: np.ndarray,
    ):
        self.trends = constraints
        self.settings = settings
        self.margins = margins
        self.cuts = [
            _compute_bin_thresholds(column, settings.bins) for column in features.T
        ]
        self.binned = np.array(
            [c.searchsorted(column) for c, column in zip(self.cuts, features.T)]
        )
        self.nodes: list[tuple[int, float, int, int, float]] = []

    def add_tree(self, labels: np.ndarray) -> int:
        probs = _logistic(self.margins)
        grad_hess = np.array([labels - probs, probs * (1 - probs)])
        return self._grow(
            np.arange(len(labels)), grad_hess, self.settings.depth, (-np.inf, np.inf)
        )

    def _grow(
        self, rows: np.ndarray, grad_hess: np.ndarray, depth: int, bounds: tuple
    ) -> int:
        """Add a subtree for ``rows`` with leaf weights within ``bounds``; return its root index."""
        node = len(self.nodes)
        weight, score = self._best_leaf(grad_hess.sum(axis=1), bounds)
        step = self.settings.learning_rate * weight
        self.nodes.append((0, np.inf, node, node, step))
        split = self._best_split(rows, grad_hess, bounds, score) if depth else None
        if split is None:
            self.margins[rows] += step
            return node

        feature, split_bin, midpoint = split
        lower = (bounds[0], midpoint)
        upper = (midpoint, bounds[1])
        child_bounds = {1: (lower, upper), 0: (bounds, bounds), -1: (upper, lower)}[
            self.trends[feature]
        ]
        is_left = self.binned[feature, rows] <= split_bin
        left = self._grow(
            rows[is_left], grad_hess[:, is_left], depth - 1, child_bounds[0]
        )
        right = self._grow(
            rows[~is_left], grad_hess[:, ~is_left], depth - 1, child_bounds[1]
        )
        self.nodes[node] = (feature, self.cuts[feature][split_bin], left, right, 0.0)
        return node

    def _best_split(
        self,
        rows: np.ndarray,
        grad_hess: np.ndarray,
        bounds: tuple,
        parent_score: float,
    ) -> tuple[int, int, float] | None:
        """Return the best split's feature, bin and child-weight midpoint, or None for no split."""
        binned = self.binned[:, rows]
        bins = self.settings.bins
        histograms = [
            [np.bincount(b, w, bins) for b in binned] for w in (None, *grad_hess)
        ]
        sizes, *left_sums = np.cumsum(histograms, axis=2)
        left, left_score = self._best_leaf(left_sums, bounds)
        right, right_score = self._best_leaf(
            [sums[:, -1:] - sums for sums in left_sums], bounds
        )
        is_valid = (
            (sizes > 0)
            & (sizes < len(rows))
            & (self.trends[:, None] * (right - left) >= 0)
        )
        gains = np.where(is_valid, left_score + right_score - parent_score, -np.inf)
        feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        if gains[feature, split_bin] <= self.settings.min_gain:
            return None
        return (
            int(feature),
            int(split_bin),
            (left[feature, split_bin] + right[feature, split_bin]) / 2,
        )

    def _best_leaf(self, sums, bounds: tuple) -> tuple[np.ndarray, np.ndarray]:
        """Return the Newton step clipped to ``bounds`` and the resulting loss reduction."""
        neg_gradient = sums[0]
        hessian = sums[1] + self.settings.leaf_penalty
        weight = np.clip(neg_gradient / hessian, *bounds)
        return weight, weight * (neg_gradient - hessian * weight / 2)
