"""An isolation forest (Liu, Ting and Zhou): outliers take fewer random splits to isolate."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ROWS_PER_TREE = 256
_MAX_DEPTH = 8


def _average_path_length(n_rows: int) -> float:
    """Return the mean depth at which a random tree isolates one of ``n_rows`` rows."""
    return 2 * sum(1 / count for count in range(2, n_rows + 1))


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees in arrays indexed by tree and node; node n has children 2n and 2n + 1.

    Each node stores the range of its training rows on its split feature. A value outside that range
    is isolated at the node with probability ``gap / (gap + range)``, where ``gap`` is its distance
    from the range, and path lengths are expected values under these probabilities. This lets a
    forest trained only on inliers detect values not seen in training.
    """

    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    steps: np.ndarray
    usual_length: float
    resolution: float

    @classmethod
    def grow(
        cls,
        sample: np.ndarray,
        n_trees: int = 100,
        resolution: float = 0.05,
        seed: int = 0,
    ) -> IsolationForest:
        """Fit each tree on up to 256 rows. ``resolution`` is the minimum range width in scoring."""
        rng = np.random.default_rng(seed)
        subsample_size = min(_ROWS_PER_TREE, len(sample))
        feature = rng.integers(sample.shape[1], size=(n_trees, 2 << _MAX_DEPTH))
        threshold, low, high, steps = (
            np.full(feature.shape, value) for value in (np.inf, -np.inf, np.inf, 0.0)
        )
        for tree in range(n_trees):
            stack = [
                (1, sample[rng.choice(len(sample), subsample_size, replace=False)])
            ]
            while stack:
                node, rows = stack.pop()
                idx = tree, node
                if len(rows) < 2 or node >> _MAX_DEPTH:
                    steps[idx] = _average_path_length(len(rows))
                    continue
                values = rows[:, feature[idx]]
                low[idx], high[idx], steps[idx] = values.min(), values.max(), 1
                if low[idx] < high[idx]:
                    threshold[idx] = rng.uniform(low[idx], high[idx])
                is_above = values > threshold[idx]
                stack += [(2 * node, rows[~is_above]), (2 * node + 1, rows[is_above])]
        return cls(
            feature,
            threshold,
            low,
            high,
            steps,
            _average_path_length(subsample_size),
            resolution,
        )

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Score each row from 0 to 1: about 0.5 for an average path length, higher for a shorter one."""
        n_trees, n_nodes = self.feature.shape
        tree_offsets = n_nodes * np.arange(n_trees)
        node = np.ones((len(rows), n_trees), np.intp)
        path_length = np.zeros(node.shape)
        survival_prob = np.ones(node.shape)
        for _ in range(_MAX_DEPTH + 1):
            idx = tree_offsets + node
            values = np.take_along_axis(rows, self.feature.take(idx), axis=1)
            low = self.low.take(idx)
            high = self.high.take(idx)
            gap = np.maximum(np.maximum(low - values, values - high), 0)
            path_length += survival_prob * self.steps.take(idx)
            survival_prob *= 1 - gap / (gap + np.maximum(high - low, self.resolution))
            node = 2 * node + (values > self.cut.take(idx))
        return 2 ** (-path_length.mean(axis=1) / self.usual_length)
