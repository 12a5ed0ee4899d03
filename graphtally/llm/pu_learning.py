"""Sparse linear positive-unlabelled (PU) classifier using the non-negative risk estimator of Kiryo et al. (2017).

Unlabelled data is a mixture of negatives and a known fraction ``prior`` of positives. The negative-class risk is
therefore the risk on the unlabelled examples minus ``prior`` times that on the positives. Overfitting the positives
drives this estimate below zero, which is impossible for a true risk, so training then takes a gradient ascent step.
"""

from dataclasses import dataclass

import numpy as np

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99


@dataclass(frozen=True)
class CooMatrix:
    """A sparse matrix in coordinate (COO) format: non-zero ``values`` with their ``rows`` and ``columns``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def estimate_pu_risks(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> tuple[float, float]:
    """Estimate the positive-class and negative-class risks under sigmoid loss. The latter may be below zero."""
    scores = sigmoid(margins)
    mean_positive_score = scores[is_positive].mean()
    return (
        prior * (1 - mean_positive_score),
        scores[~is_positive].mean() - prior * mean_positive_score,
    )


def fit_non_negative_pu(
    examples: CooMatrix, is_positive: np.ndarray, prior: float, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias with Adam, minimising the corrected risk plus an L1 ``penalty``."""
    positive_weight = prior * is_positive / is_positive.sum()
    unlabelled_weight = ~is_positive / (~is_positive).sum()
    parameters = np.append(np.full(examples.shape[1], 0.5), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _TRAINING_STEPS + 1):
        margins = examples.times(parameters[:-1]) + parameters[-1]
        _, negative_risk = estimate_pu_risks(margins, is_positive, prior)
        loss_grad = (
            unlabelled_weight - 2 * positive_weight
            if negative_risk >= 0
            else positive_weight - unlabelled_weight
        )
        loss_grad = loss_grad * sigmoid(margins) * sigmoid(-margins)
        gradient = np.append(
            examples.transposed_times(loss_grad) + penalty, loss_grad.sum()
        )

        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + 1e-12)
        )
        parameters -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])
