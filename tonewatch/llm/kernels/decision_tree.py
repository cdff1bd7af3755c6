"""A binary decision tree classifier using Gini impurity, intended for small, hand-labelled datasets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Leaf:
    verdict: bool

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return np.full(len(rows), self.verdict)


@dataclass(frozen=True)
class Split:
    feature: int
    threshold: float
    low: Leaf | Split
    high: Leaf | Split

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return np.where(
            rows[:, self.feature] <= self.threshold,
            self.low.predict(rows),
            self.high.predict(rows),
        )


def grow_tree(rows: np.ndarray, labels: np.ndarray, max_depth: int) -> Leaf | Split:
    """Fit a tree by splitting greedily until the leaves are pure or ``max_depth`` is reached.

    Ties between splits go to the lowest feature index. A leaf with equal class counts predicts False.
    """
    candidates = [
        (
            _impurity(labels[values <= threshold])
            + _impurity(labels[values > threshold]),
            feature,
            float(threshold),
        )
        for feature, values in enumerate(rows.T)
        for threshold in _midpoints(np.unique(values))
    ]
    if not candidates or not max_depth or not _impurity(labels):
        return Leaf(bool(2 * labels.sum() > len(labels)))
    _, feature, threshold = min(candidates)
    low = rows[:, feature] <= threshold
    return Split(
        feature,
        threshold,
        *(grow_tree(rows[mask], labels[mask], max_depth - 1) for mask in (low, ~low)),
    )


def _midpoints(values: np.ndarray) -> np.ndarray:
    return (values[1:] + values[:-1]) / 2


def _impurity(labels: np.ndarray) -> float:
    return labels.sum() * (1 - labels.mean())
