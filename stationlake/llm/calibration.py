"""Platt scaling: a logistic curve that turns a model's raw scores into probabilities."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_NEWTON_STEPS = 50
_RIDGE = 1e-6


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


class Calibration(NamedTuple):
    """A linear mapping from a raw score to the log-odds of the positive class."""

    slope: float = 1.0
    intercept: float = 0.0

    def probability(self, score: Column) -> Column:
        return (1 + F.tanh((score * self.slope + self.intercept) / 2)) / 2


def fit_calibration(score_counts: Sequence[Sequence[float]]) -> Calibration:
    """Fit the calibration curve to held-out rows of (score, positives, negatives).

    If either class is missing, the raw scores are used as log-odds unchanged.
    """
    scores, positives, negatives = np.array(score_counts, float).reshape(-1, 3).T
    if not positives.sum() or not negatives.sum():
        return Calibration()
    # Smooth the targets away from 0 and 1 to keep the slope finite when the classes are perfectly separable.
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    inputs, totals, coefs = (
        np.column_stack([scores, np.ones(len(scores))]),
        positives + negatives,
        np.zeros(2),
    )

    def log_loss(candidate: np.ndarray) -> float:
        return (
            totals @ np.logaddexp(0, inputs @ candidate) - targets @ inputs @ candidate
        )

    for _ in range(_NEWTON_STEPS):
        probs = logistic(inputs @ coefs)
        hessian = inputs.T * (totals * probs * (1 - probs)) @ inputs + _RIDGE * np.eye(
            2
        )
        step = np.linalg.solve(hessian, inputs.T @ (targets - totals * probs))
        coefs = min(
            (coefs + step * step_size for step_size in (0, 1, 0.3, 0.1, 0.01)),
            key=log_loss,
        )
    return Calibration(*coefs.tolist())
