"""Positive-unlabelled (PU) logistic regression using the non-negative risk estimator of Kiryo et al. (2017).

Unlabelled rows are a mixture with a known positive class prior, so the negative-class risk is the risk on unlabelled
rows minus the prior-weighted risk on positives. A flexible model can drive this estimate below zero by overfitting
the positives. When that happens, the optimizer takes a gradient ascent step on the estimate instead.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class SparseMatrix(NamedTuple):
    """A sparse matrix with `n_rows` rows in coordinate (COO) format, where `slots` holds the column indices."""

    n_rows: int
    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.rows, weights[self.slots] * self.values, self.n_rows)
            + weights[-1]
        )

    def mean_gradient(self, grad_margins: np.ndarray, n_slots: int) -> np.ndarray:
        grad_weights = np.bincount(
            self.slots, grad_margins[self.rows] * self.values, n_slots
        )
        return np.append(grad_weights, grad_margins.sum()) / self.n_rows


def negative_risk(
    positive_margins: np.ndarray, unlabelled_margins: np.ndarray, prior: float
) -> float:
    """Estimate the logistic loss on the negative class, weighted by its class prior."""
    return (
        np.logaddexp(0, unlabelled_margins).mean()
        - prior * np.logaddexp(0, positive_margins).mean()
    )


def fit_weights(
    positive: SparseMatrix,
    unlabelled: SparseMatrix,
    prior: float,
    n_slots: int,
    n_steps: int = 300,
    learning_rate: float = 0.3,
) -> np.ndarray:
    """Fit the model with Adam and return one weight per feature slot, followed by the bias.

    Feature weights are constrained to be non-negative so that one word cannot offset another's contribution.
    """
    weights = np.append(np.zeros(n_slots), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, n_steps + 1):
        positive_margins = positive.margins(weights)
        unlabelled_margins = unlabelled.margins(weights)
        gradient = unlabelled.mean_gradient(_sigmoid(unlabelled_margins), n_slots)
        if negative_risk(positive_margins, unlabelled_margins, prior) >= 0:
            # For the positive rows, loss(label=1) - loss(label=0) simplifies to -margin.
            gradient -= prior * positive.mean_gradient(
                np.ones_like(positive_margins), n_slots
            )
        else:
            gradient = (
                prior * positive.mean_gradient(_sigmoid(positive_margins), n_slots)
                - gradient
            )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        step_size = (
            learning_rate
            * (1 - step / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
