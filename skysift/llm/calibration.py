"""Probability calibration for raw classifier scores."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Calibration:
    """Non-decreasing, piecewise linear mapping from raw score to positive-class probability."""

    measures: np.ndarray
    shares: np.ndarray

    @classmethod
    def constant(cls, probability: float) -> "Calibration":
        """Create a calibration that maps every score to the same probability."""
        return cls(np.zeros(1), np.array([probability]))

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "Calibration":
        """Fit a weighted isotonic regression on one or more held-out samples.

        Probabilities are smoothed towards 0.5 with one pseudo-sample, so none is exactly 0 or 1.
        """
        unique_scores, inverse = np.unique(scores, return_inverse=True)
        total_weights = np.bincount(inverse, weights)
        pos_weights = np.bincount(inverse, weights * labels)
        pools: list[tuple[float, float, float, float]] = []
        for score, weight, pos_weight in zip(unique_scores, total_weights, pos_weights):
            min_score = score
            while pools and pools[-1][3] * weight >= pos_weight * pools[-1][2]:
                min_score, _, pooled_weight, pooled_pos_weight = pools.pop()
                weight = weight + pooled_weight
                pos_weight = pos_weight + pooled_pos_weight
            pools.append((min_score, score, weight, pos_weight))
        pool_stats = np.array(pools)
        probs = (pool_stats[:, 3] / pool_stats[:, 2] * len(scores) + 0.5) / (
            len(scores) + 1
        )
        return cls(pool_stats[:, :2].ravel(), np.repeat(probs, 2))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.measures, self.shares)
