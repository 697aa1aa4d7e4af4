"""Array-backed gradient-boosted trees for binary classification, with monotonic constraints."""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

_BINS = 64
_LEAF_PENALTY = 1.0
_MIN_LEAF_ROWS = 5


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Forest:
    """Tree ensemble in flat arrays. Leaves point to themselves, so all rows descend in lockstep."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of a feature matrix."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return sigmoid(self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    num_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.25,
) -> Forest:
    """Fit boosted trees with logistic loss. An empty training set gives probabilities of 0.5.

    Predictions are non-decreasing in features with constraint 1 and non-increasing with -1.
    """
    builder = _TreeBuilder(features, np.array(monotone_constraints))
    logits, roots = np.zeros(len(labels)), []
    for _ in range(num_trees):
        probs = sigmoid(logits)
        root, predictions = builder.add_tree(labels - probs, probs * (1 - probs), depth)
        roots.append(root)
        logits += learning_rate * predictions
    feature, threshold, left, right, value = map(
        np.array, zip(*builder.nodes, strict=True)
    )
    return Forest(
        np.array(roots), feature, threshold, left, right, learning_rate * value, depth
    )


@dataclass
class _TreeBuilder:
    """Grows trees from histograms over quantile bins, appending to a shared node list."""

    features: np.ndarray
    directions: np.ndarray
    nodes: list[tuple] = field(default_factory=list)

    def __post_init__(self) -> None:
        ranks = [np.searchsorted(np.sort(column), column) for column in self.features.T]
        self.bins = np.array(ranks) * _BINS // max(len(self.features), 1)

    def add_tree(
        self, residuals: np.ndarray, hessians: np.ndarray, depth: int
    ) -> tuple[int, np.ndarray]:
        """Fit one tree as a Newton step; return its root and its prediction for each row."""
        predictions = np.zeros(len(residuals))

        def grow(
            rows: np.ndarray, remaining_depth: int, low: float, high: float
        ) -> int:
            node = len(self.nodes)
            value, _ = _fit_leaf(residuals[rows].sum(), hessians[rows].sum(), low, high)
            self.nodes.append((0, 0.0, node, node, value))
            split = remaining_depth and self._best_split(
                rows, residuals, hessians, low, high
            )
            if not split:
                predictions[rows] = value
                return node
            feature, left_mask, mid = split
            # Enforce monotonicity: bound both subtrees of a constrained split at the midpoint.
            ascending = [(low, mid), (mid, high)]
            bounds = {1: ascending, -1: ascending[::-1], 0: [(low, high)] * 2}[
                self.directions[feature]
            ]
            left = grow(rows[left_mask], remaining_depth - 1, *bounds[0])
            right = grow(rows[~left_mask], remaining_depth - 1, *bounds[1])
            feature_values = self.features[rows, feature]
            threshold = (
                feature_values[left_mask].max() + feature_values[~left_mask].min()
            ) / 2
            self.nodes[node] = feature, threshold, left, right, value
            return node

        return grow(np.arange(len(residuals)), depth, -np.inf, np.inf), predictions

    def _best_split(
        self,
        rows: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        *bounds: float
    ) -> tuple[int, np.ndarray, float] | None:
        """Return the best split as (feature, left row mask, midpoint of child values), or None."""
        bins = self.bins[:, rows]
        left_sums = np.cumsum(
            [
                [np.bincount(column, weights, _BINS) for column in bins]
                for weights in (residuals[rows], hessians[rows], None)
            ],
            axis=2,
        )
        totals = left_sums[:, :, -1:]
        right_sums = totals - left_sums
        (left, left_gain), (right, right_gain), (_, parent_gain) = (
            _fit_leaf(sums[0], sums[1], *bounds)
            for sums in (left_sums, right_sums, totals)
        )
        is_valid = np.minimum(left_sums[2], right_sums[2]) >= _MIN_LEAF_ROWS
        is_valid &= (right - left) * self.directions[:, None] >= 0
        gain = np.where(is_valid, left_gain + right_gain - parent_gain, 0)
        best = np.unravel_index(gain.argmax(), gain.shape)
        if gain[best] <= 1e-6:
            return None
        return best[0], bins[best[0]] <= best[1], (left[best] + right[best]) / 2


def _fit_leaf(
    residual: np.ndarray, hessian: np.ndarray, low: float, high: float
) -> tuple:
    """Return the optimal leaf value within [low, high] and its loss reduction."""
    value = np.clip(residual / (hessian + _LEAF_PENALTY), low, high)
    return value, residual * value - (hessian + _LEAF_PENALTY) * value**2 / 2
