"""Least-squares models.

Squared error depends on the data only through its first and second moments. A single pass (`moments_by_part` over
vectors of the label followed by the features) is therefore enough for any number of gradient descent steps,
ridge penalties and error evaluations.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column

from sievelab.functions.expressions import ColumnOrName, literal_array
from sievelab.functions.numeric import logistic
from sievelab.functions.vectors import dot
from sievelab.operators.moments import Moments


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    intercept: float = 0.0

    def margin(self, vector: ColumnOrName) -> Column:
        """Return the prediction of a linear regression model, or the log odds of a logistic one."""
        return dot(vector, literal_array(self.weights)) + float(self.intercept)

    def probability(self, vector: ColumnOrName) -> Column:
        return logistic(self.margin(vector))


def add_interaction_terms(rows: np.ndarray) -> np.ndarray:
    """Append the products of all ordered feature pairs. Each input row holds a label followed by its features."""
    features = rows[:, 1:]
    return np.hstack(
        [rows, (features[:, :, None] * features[:, None, :]).reshape(len(rows), -1)]
    )


def select_first_features(moments: Moments, num_features: int) -> Moments:
    """Restrict the moments to the label and the first `num_features` features."""
    selected = slice(num_features + 1)
    mean = moments.mean[selected]
    scatter = moments.scatter[selected, selected]
    return Moments(
        moments.count, mean, scatter, moments.low[selected], moments.high[selected]
    )


def shift_label(moments: Moments, offset: float) -> Moments:
    """Return the moments after subtracting `offset` from every label."""
    shift = np.zeros_like(moments.mean)
    shift[0] = offset
    return replace(
        moments,
        mean=moments.mean - shift,
        low=moments.low - shift,
        high=moments.high - shift,
    )


def rmse(model: LinearModel, moments: Moments) -> float:
    """Compute the model's root mean squared error from the moments, ignoring trailing features with no weight."""
    moments = select_first_features(moments, len(model.weights))
    residual_coeffs = np.concatenate([[-1.0], model.weights])
    bias = residual_coeffs @ moments.mean + model.intercept
    return float(
        np.sqrt(
            max(residual_coeffs @ moments.covariance @ residual_coeffs, 0.0) + bias**2
        )
    )


def fit_mean_baseline(moments: Moments) -> LinearModel:
    """Fit a baseline model that always predicts the mean label."""
    return LinearModel(np.zeros(len(moments.mean) - 1), moments.mean[0])


def fit_ridge(moments: Moments, reg_param: float) -> LinearModel:
    """Fit ridge regression in closed form, minimising `MSE + reg_param * ||w||^2`. The intercept is not penalised."""
    covariance = moments.covariance
    eigvals, eigvecs = np.linalg.eigh(covariance[1:, 1:])
    # Zero-variance directions get zero weight, however small the penalty.
    nonzero = eigvals > 1e-14 * eigvals[-1]
    weights = eigvecs[:, nonzero] @ (
        eigvecs[:, nonzero].T @ covariance[1:, 0] / (eigvals[nonzero] + reg_param)
    )
    return LinearModel(weights, moments.mean[0] - weights @ moments.mean[1:])


def gradient_descent(moments: Moments, steps: int) -> Iterator[LinearModel]:
    """Run full-batch gradient descent from zero weights, without an intercept.

    Yields the initial model, then the model after each step. Step i uses the mean gradient and learning rate 1/sqrt(i).
    """
    second_moments = moments.covariance + np.outer(moments.mean, moments.mean)
    weights = np.zeros(len(second_moments) - 1)
    yield LinearModel(weights)
    for step in range(1, steps + 1):
        weights = weights - (
            second_moments[1:, 1:] @ weights - second_moments[1:, 0]
        ) / np.sqrt(step)
        yield LinearModel(weights)
