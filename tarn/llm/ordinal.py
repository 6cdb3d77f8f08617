"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

Each row has a single linear score, and ``P(level <= k) = sigmoid(thresholds[k] - score)``. The
weights are shared across all thresholds.
"""

from dataclasses import dataclass

import numpy as np

from tarn.llm.fitting import Adam, sigmoid

LEARNING_RATE = 0.2
# Gaps between thresholds are fitted in log space, scaled to reduce their effective step size.
GAP_SCALE = 0.1


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in COO format: ``rows``, ``columns`` and ``values`` of non-zero entries."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X.T @ weights``."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )

    def only(self, column_mask: np.ndarray) -> "SparseRows":
        """Return a copy with all columns outside ``column_mask`` set to zero."""
        entry_mask = column_mask[self.columns]
        return SparseRows(
            self.rows[entry_mask],
            self.columns[entry_mask],
            self.values[entry_mask],
            self.shape,
        )


@dataclass(frozen=True)
class OrdinalRegression:
    """An ordinal model with one weight per feature and K - 1 ascending thresholds for K levels."""

    weights: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the predicted probability of each level for each row."""
        cumulative_probs = sigmoid(
            self.thresholds - features.times(self.weights)[:, None]
        )
        return np.diff(cumulative_probs, axis=1, prepend=0, append=1)

    @classmethod
    def fit(
        cls, features: SparseRows, levels: np.ndarray, sparsity: float, n_steps: int
    ) -> "OrdinalRegression":
        """Fit by maximum likelihood with an L1 penalty of strength ``sparsity``.

        ``levels`` must be consecutive integers from 0. Weights are constrained to be non-negative,
        so a feature can only raise the level, and most weights end up exactly 0.
        """
        weights = np.zeros(features.shape[1])
        cumulative_counts = np.cumsum(np.bincount(levels))[:-1]
        initial_thresholds = np.log(
            cumulative_counts / (len(levels) - cumulative_counts)
        )
        if not len(initial_thresholds):
            return cls(weights, initial_thresholds)
        first_threshold = initial_thresholds[:1].copy()
        log_gaps = np.log(np.diff(initial_thresholds)) / GAP_SCALE

        def compute_thresholds() -> np.ndarray:
            return np.cumsum(
                np.concatenate([first_threshold, np.exp(GAP_SCALE * log_gaps)])
            )

        optimizer = Adam([weights, first_threshold, log_gaps], LEARNING_RATE, n_steps)
        for _ in range(n_steps):
            grad_scores, grad_thresholds = nll_gradients(
                compute_thresholds(), features.times(weights), levels
            )
            grad_increments = np.cumsum(grad_thresholds[::-1])[::-1]
            grad_log_gaps = (
                grad_increments[1:] * np.diff(compute_thresholds()) * GAP_SCALE
            )
            grad_weights = features.transposed_times(grad_scores) + sparsity
            optimizer.step([grad_weights, grad_increments[:1], grad_log_gaps])
            np.maximum(weights, 0, out=weights)
        return cls(weights, compute_thresholds())


def nll_gradients(
    thresholds: np.ndarray, scores: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and thresholds.

    A level's probability factors into ``sigmoid(upper) * sigmoid(-lower) * (1 - exp(-gap))``, which
    is numerically stable where the difference of two sigmoids would round to 0.
    """
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    prob_above = sigmoid(scores - edges[levels + 1])
    prob_below = sigmoid(edges[levels] - scores)
    gaps = np.diff(edges)
    gap_term = (np.exp(-gaps) / -np.expm1(-gaps))[levels]
    grad_upper = np.bincount(levels, -prob_above - gap_term, len(gaps))[:-1]
    grad_lower = np.bincount(levels, prob_below + gap_term, len(gaps))[1:]
    return prob_above - prob_below, grad_upper + grad_lower
