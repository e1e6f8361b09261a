"""Probability calibration for raw classifier scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear map from raw scores to probabilities."""

    scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)


def fit_isotonic(
    scores: np.ndarray, positive_counts: np.ndarray, row_counts: np.ndarray
) -> Calibration:
    """Fit an isotonic regression to per-score counts using pool adjacent violators (PAVA).

    If the input is empty, every score maps to 0.
    """
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    pools: list[tuple[float, float, float, float]] = []
    for high, positives, total in zip(
        unique_scores,
        np.bincount(inverse, positive_counts),
        np.bincount(inverse, row_counts),
    ):
        low = high
        while pools and pools[-1][2] * total >= positives * pools[-1][3]:
            low, _, prev_positives, prev_total = pools.pop()
            positives, total = positives + prev_positives, total + prev_total
        pools.append((low, high, positives, total))
    knots = {
        score: positives / total
        for low, high, positives, total in pools
        for score in (low, high)
    }
    return Calibration(
        np.array([*knots] or [0.0]), np.array([*knots.values()] or [0.0])
    )
