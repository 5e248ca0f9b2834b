"""Gradient-boosted trees with logistic loss, trained on a small sample and exported as a SQL expression.

Unlike an MLlib model, the SQL expression can score array elements without exploding the array.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for Newton boosting.

    ``trees`` is the number of trees, ``depth`` their maximum depth, ``step`` the learning rate and ``ridge`` the
    L2 regularisation strength.
    """

    trees: int = 30
    depth: int = 6
    step: float = 0.4
    ridge: float = 1.0
    min_gain: float = 1.0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> str:
        """Train the model and return a SQL expression for the positive-class probability.

        The expression uses ``{features}`` as a placeholder for the feature array.
        """
        columns = [np.unique(column, return_inverse=True) for column in features.T]
        margins, trees = np.zeros(len(labels)), []
        for _ in range(self.trees):
            probabilities = 1 / (1 + np.exp(-margins))
            derivatives = np.stack(
                [labels - probabilities, probabilities * (1 - probabilities)]
            )
            trees.append(
                self._grow(
                    columns, derivatives, np.arange(len(labels)), self.depth, margins
                )
            )
        return f"1 / (1 + exp(-({' + '.join(trees)})))"

    def _worth(self, derivative_sums: np.ndarray) -> np.ndarray:
        return derivative_sums[0] ** 2 / (derivative_sums[1] + self.ridge)

    def _best_split(
        self, columns: list, derivatives: np.ndarray, rows: np.ndarray
    ) -> tuple[int, int] | None:
        """Return the highest-gain split as its feature index and the rank of the last value on the left.

        Return None if no split exceeds ``min_gain``.
        """
        best_split, best_gain = None, self.min_gain
        for feature, (values, ranks) in enumerate(columns):
            left_sums = np.cumsum(
                [
                    np.bincount(ranks[rows], weights[rows], len(values))
                    for weights in derivatives
                ],
                axis=1,
            )
            gains = (
                self._worth(left_sums)
                + self._worth(left_sums[:, -1:] - left_sums)
                - self._worth(left_sums[:, -1])
            )
            if gains.max() > best_gain:
                best_split = (feature, int(gains.argmax()))
                best_gain = gains.max()
        return best_split

    def _grow(
        self,
        columns: list,
        derivatives: np.ndarray,
        rows: np.ndarray,
        depth: int,
        margins: np.ndarray,
    ) -> str:
        """Build a subtree for ``rows`` and return its SQL. Also adds the leaf values to ``margins`` in place."""
        split = self._best_split(columns, derivatives, rows) if depth else None
        if split is None:
            gradient, hessian = derivatives[:, rows].sum(axis=1)
            leaf_value = round(float(self.step * gradient / (hessian + self.ridge)), 4)
            margins[rows] += leaf_value
            return f"{leaf_value}D"
        feature, rank = split
        values, ranks = columns[feature]
        is_left = ranks[rows] <= rank
        threshold = (values[rank] + values[ranks[rows[~is_left]].min()]) / 2
        left, right = (
            self._grow(columns, derivatives, rows[mask], depth - 1, margins)
            for mask in (is_left, ~is_left)
        )
        return f"IF({{features}}[{feature}] <= {threshold}D, {left}, {right})"
