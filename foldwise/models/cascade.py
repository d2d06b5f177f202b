"""Cascade-correlation classifiers (Fahlman and Lebiere 1990) trained on class counts per pattern.

The network grows one sigmoid unit at a time. Each new unit takes the indicator features and all earlier units as
inputs and is trained to correlate with the residuals. It is then frozen and used as an additional input column.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from foldwise.functions.networks import adam_step, logistic
from foldwise.models.pattern_search import ClassifierFamily, FitResult
from foldwise.roles import CategoricalDomain
from foldwise.runtime import SEED


class CascadeSetting(NamedTuple):
    """Cascade-correlation hyperparameters.

    Growth stops at ``max_units``, when the MSE falls below ``enough_mse``, or when a new unit's relative error
    reduction is below ``min_share``.
    """

    max_units: int = 10
    max_epochs: int = 100
    rate: float = 0.01
    patience: int = 5
    min_gain: float = 0.0001
    enough_mse: float = 0.01
    min_share: float = 0.01

    def ends_growth(self, mse_history: Sequence[float]) -> bool:
        """Return whether to stop adding units, given the MSE with no hidden units and after each added unit."""
        stalled = (
            len(mse_history) > 1
            and mse_history[-1] > (1 - self.min_share) * mse_history[-2]
        )
        return (
            stalled
            or mse_history[-1] < self.enough_mse
            or len(mse_history) > self.max_units
        )


def _squared_error(
    inputs: np.ndarray, shares: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    output = logistic(inputs @ weights)
    errors = output[:, None] - (0, 1)
    return float((shares * errors**2).sum()), inputs.T @ (
        2 * (shares * errors).sum(axis=1) * output * (1 - output)
    )


def _correlation_loss(
    inputs: np.ndarray, shares: np.ndarray, residuals: np.ndarray, weights: np.ndarray
) -> tuple:
    """Return the negative absolute correlation between a unit's output and the residuals, and its gradient."""
    output = logistic(inputs @ weights)
    pattern_freq = shares.sum(axis=1)
    centred = output - pattern_freq @ output
    residuals = residuals - (shares * residuals).sum()
    weighted_residuals = (shares * residuals).sum(axis=1)
    variance = pattern_freq @ centred**2 + 1e-16
    covariance = weighted_residuals @ centred
    std_product = np.sqrt(variance * ((shares * residuals**2).sum() + 1e-16))
    grad = (
        np.sign(covariance)
        * (weighted_residuals - covariance / variance * pattern_freq * centred)
        / std_product
    )
    return -abs(covariance) / std_product, -inputs.T @ (grad * output * (1 - output))


def run_phase(
    objective: Callable, init_weights: np.ndarray, setting: CascadeSetting
) -> tuple[np.ndarray, float]:
    """Run one phase of full-batch Adam with early stopping, and return the best weights and their loss."""
    weights = init_weights.copy()
    first_moment = np.zeros_like(init_weights)
    second_moment = np.zeros_like(init_weights)
    (best_loss, gradient), best_weights, best_epoch = (
        objective(init_weights),
        init_weights,
        0,
    )
    for epoch in range(1, setting.max_epochs + 1):
        adam_step(weights, gradient, first_moment, second_moment, setting.rate, epoch)
        loss, gradient = objective(weights)
        if loss < best_loss - setting.min_gain:
            best_loss = loss
            best_weights = weights.copy()
            best_epoch = epoch
        elif epoch - best_epoch >= setting.patience:
            break
    return best_weights, best_loss


def _grow(
    indicators: np.ndarray, shares: np.ndarray, setting: CascadeSetting
) -> FitResult:
    inputs = np.column_stack([np.ones(len(indicators)), indicators])
    rng = np.random.default_rng(SEED)
    weights = rng.normal(0, 0.1, inputs.shape[1])
    mse_history = []
    while True:
        weights, mse = run_phase(
            partial(_squared_error, inputs, shares), weights, setting
        )
        mse_history.append(mse)
        output = logistic(inputs @ weights)
        if setting.ends_growth(mse_history):
            return FitResult(output, len(mse_history) - 1, (mse_history,))
        unit_objective = partial(
            _correlation_loss, inputs, shares, (0, 1) - output[:, None]
        )
        unit_weights, _ = run_phase(
            unit_objective, rng.normal(0, 0.1, inputs.shape[1]), setting
        )
        inputs = np.column_stack([inputs, logistic(inputs @ unit_weights)])
        weights = np.append(weights, 0)


def fit_cascades(
    domain: CategoricalDomain, counts: np.ndarray, settings: Sequence[CascadeSetting]
) -> list[FitResult]:
    """Fit one network per setting. The result details hold the MSE with no hidden units and after each added unit."""
    return [
        _grow(domain.indicators(), counts / counts.sum(), setting)
        for setting in settings
    ]


CASCADE = ClassifierFamily(
    fit_cascades,
    setting_schema=(
        "max_units int, max_epochs int, rate double, patience int, min_gain double, enough_mse double, min_share double"
    ),
    size_name="units",
    detail_schema="errors array<double>",
)
