"""Gradient-boosted trees that train on a small sample and score NumPy arrays inside a Python task.

A Spark ML model can only score DataFrame rows, which would require exploding every candidate into a row and shuffling
its prediction back to the source text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from martwright.llm.calibration import sigmoid

_MAX_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class _Tree:
    """A full binary tree. Each level stores a split feature and threshold per node; values above it go right."""

    levels: Sequence[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def values(self, features: np.ndarray) -> np.ndarray:
        rows = np.arange(len(features))
        nodes = np.zeros(len(features), np.int64)
        for split_features, thresholds in self.levels:
            nodes = 2 * nodes + (
                features[rows, split_features[nodes]] > thresholds[nodes]
            )
        return self.leaves[nodes]


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble where each tree takes a Newton step on the log loss of earlier trees (Chen and Guestrin, 2016)."""

    trees: Sequence[_Tree]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 40,
        depth: int = 6,
        learning_rate: float = 0.5,
    ) -> "BoostedTrees":
        """Fit `n_trees` trees to a feature matrix with one row per boolean label. Training is deterministic."""
        bin_edges = np.array([_compute_bin_edges(column) for column in features.T])
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, features.T)]
        )
        margins, trees = np.zeros(len(labels)), []
        for _ in range(n_trees):
            probs = sigmoid(margins)
            # Skip rows with near-zero residuals, which contribute almost nothing to split gain.
            mask = np.abs(labels - probs) > 1e-3
            trees.append(
                _grow_tree(
                    bins[mask],
                    bin_edges,
                    (labels - probs)[mask],
                    probs[mask],
                    depth,
                    learning_rate,
                )
            )
            margins += trees[-1].values(features)
        return cls(trees)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the sum of the tree outputs for each row. A higher margin means a positive label is more likely."""
        return sum(tree.values(features) for tree in self.trees)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Compute a feature's upper bin edges from its distinct values, evenly subsampled if there are too many."""
    values = np.unique(column)
    return np.append(values[:-1], np.inf)[
        np.linspace(0, len(values) - 1, _MAX_BINS).round().astype(int)
    ]


def _grow_tree(
    bins: np.ndarray,
    bin_edges: np.ndarray,
    residuals: np.ndarray,
    probs: np.ndarray,
    depth: int,
    learning_rate: float,
) -> _Tree:
    """Grow a tree level by level, computing the gains of all candidate splits in a level from one histogram."""
    (n_rows, n_features), hessians = bins.shape, probs * (1 - probs)
    bin_ids = bins + np.arange(n_features) * _MAX_BINS
    weights = [np.repeat(w, n_features) for w in (residuals, hessians)]
    nodes, levels = np.zeros(n_rows, np.int64), []
    for level in range(depth):
        shape = (2**level, n_features, _MAX_BINS)
        hist_idx = (nodes[:, None] * n_features * _MAX_BINS + bin_ids).ravel()
        resid_sum, hess_sum = (
            np.bincount(hist_idx, w, np.prod(shape)).reshape(shape).cumsum(axis=2)
            for w in weights
        )
        gains = resid_sum**2 / (hess_sum + _L2_PENALTY)
        gains += (resid_sum[..., -1:] - resid_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + _L2_PENALTY
        )
        split_features, split_bins = np.divmod(
            gains.reshape(2**level, -1).argmax(axis=1), _MAX_BINS
        )
        levels.append((split_features, bin_edges[split_features, split_bins]))
        nodes = 2 * nodes + (
            bins[np.arange(n_rows), split_features[nodes]] > split_bins[nodes]
        )
    resid_sum, hess_sum = (
        np.bincount(nodes, w, 2**depth) for w in (residuals, hessians)
    )
    return _Tree(levels, learning_rate * resid_sum / (hess_sum + _L2_PENALTY))
