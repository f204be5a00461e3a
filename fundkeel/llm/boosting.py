"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fundkeel.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``ridge`` is the L2 penalty, which shrinks the values of leaves with little support."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_rows: int = 3
    bins: int = 128


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as flat node arrays. Both children of a leaf point to the leaf, so traversal stays there."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row. Traversal is vectorized over rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            above_threshold = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = self.children[nodes, above_threshold.astype(np.intp)]
        return sigmoid(self.prior + self.value[nodes].sum(axis=1))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    directions: np.ndarray,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit trees using Newton steps on the logistic loss. With no training rows, the model always predicts 0.5.

    ``directions`` sets each feature's monotonic constraint on the predicted probability: 1 for non-decreasing,
    -1 for non-increasing and 0 for unconstrained.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, labels, directions, prior, params)
    roots = np.array([builder.add_tree() for _ in range(params.trees)])
    return BoostedTrees(*map(np.array, zip(*builder.nodes)), roots, params.depth, prior)


class _Node(NamedTuple):
    feature: int
    threshold: float
    children: tuple[int, int]
    value: float


class _TreeBuilder:
    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        directions: np.ndarray,
        prior: float,
        params: BoostingParams,
    ) -> None:
        self.features = features
        self.labels = labels
        self.directions = directions
        self.settings = params
        ranks = np.array(
            [np.searchsorted(np.sort(column), column) for column in features.T]
        )
        self.bins = ranks * params.bins // max(len(labels), 1)
        self.logits = np.full(len(labels), prior)
        self.errors = self.curvatures = np.zeros(len(labels))
        self.nodes: list[_Node] = []

    def add_tree(self) -> int:
        predictions = sigmoid(self.logits)
        self.errors, self.curvatures = self.labels - predictions, predictions * (
            1 - predictions
        )
        return self._add_node(
            np.arange(len(self.labels)), self.settings.depth, (-np.inf, np.inf)
        )

    def _add_node(
        self, rows: np.ndarray, depth: int, bounds: tuple[float, float]
    ) -> int:
        index = len(self.nodes)
        step, gain = self._newton_step(
            self.errors[rows].sum(), self.curvatures[rows].sum(), bounds
        )
        self.nodes.append(
            _Node(0, 0.0, (index, index), self.settings.learning_rate * step)
        )
        split = self._best_split(rows, bounds, gain) if depth else None
        if split is None:
            self.logits[rows] += self.nodes[index].value
            return index
        feature, split_bin, midpoint = split
        is_left = self.bins[feature, rows] <= split_bin
        left_rows = rows[is_left]
        right_rows = rows[~is_left]
        # Enforce monotonicity: leaf values on one side of a constrained split never exceed those on the other.
        lower_range = (bounds[0], midpoint)
        upper_range = (midpoint, bounds[1])
        child_bounds = {
            1: (lower_range, upper_range),
            0: (bounds, bounds),
            -1: (upper_range, lower_range),
        }[self.directions[feature]]
        children = self._add_node(
            left_rows, depth - 1, child_bounds[0]
        ), self._add_node(right_rows, depth - 1, child_bounds[1])
        threshold = (
            self.features[left_rows, feature].max()
            + self.features[right_rows, feature].min()
        ) / 2
        self.nodes[index] = _Node(feature, threshold, children, 0.0)
        return index

    def _best_split(
        self, rows: np.ndarray, bounds: tuple[float, float], parent_gain: float
    ):
        """Return the best split's feature, last left bin and mean child step, or None if no split reduces the loss."""
        bins = self.bins[:, rows]
        histogram_weights = (self.errors[rows], self.curvatures[rows], None)
        left_stats = np.cumsum(
            [
                [
                    np.bincount(feature_bins, weights, self.settings.bins)
                    for feature_bins in bins
                ]
                for weights in histogram_weights
            ],
            axis=2,
        )
        right_stats = left_stats[:, :, -1:] - left_stats
        left_step, left_gain = self._newton_step(left_stats[0], left_stats[1], bounds)
        right_step, right_gain = self._newton_step(
            right_stats[0], right_stats[1], bounds
        )
        is_valid_split = (
            np.minimum(left_stats[2], right_stats[2]) >= self.settings.min_leaf_rows
        )
        is_valid_split &= self.directions[:, None] * (right_step - left_step) >= 0
        gains = np.where(is_valid_split, left_gain + right_gain - parent_gain, 0)
        best_idx = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best_idx, (left_step[best_idx] + right_step[best_idx]) / 2)
            if gains[best_idx] > 1e-6
            else None
        )

    def _newton_step(self, residual_sum, hessian_sum, bounds: tuple[float, float]):
        """Return the optimal logit update within ``bounds`` and the resulting loss reduction."""
        regularized_hessian = hessian_sum + self.settings.ridge
        step = np.clip(residual_sum / regularized_hessian, *bounds)
        return step, step * (residual_sum - regularized_hessian * step / 2)
