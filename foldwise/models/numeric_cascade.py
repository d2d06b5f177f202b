"""Cascade-correlation classifiers on numeric features, with each epoch computed as one exact aggregation over all rows.

A unit's correlation with the residuals, and its gradient, are derived from sums that need no precomputed means, so the
network does not depend on how the rows are partitioned. Once a unit is frozen, its activations are cached with the rows
as an extra column and reused in later epochs.
"""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np

from foldwise.functions.networks import logistic
from foldwise.models.cascade import CascadeSetting, run_phase
from foldwise.models.shards import Block, Shards, TrainingRows
from foldwise.operators.features import AffineMap
from foldwise.operators.moments import table_moments
from foldwise.runtime import SEED

log = logging.getLogger(__name__)

# Added to variances, so that a constant unit or residual has a correlation of 0.
EPSILON = 1e-16


@dataclass(frozen=True)
class CascadeNetwork:
    """A fitted cascade-correlation network.

    Each of the hidden ``units`` and the ``output`` has weights for the bias, the standardised features and all earlier
    units. ``errors`` holds the training MSE with no hidden units and after each unit is added.
    """

    scaling: AffineMap
    units: list[np.ndarray]
    output: np.ndarray
    errors: list[float]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Return one activation column per hidden unit, in the order added, followed by the output score."""
        columns = _with_bias(x, self.scaling)
        for weights in (*self.units, self.output):
            columns = np.column_stack([columns, logistic(columns @ weights)])
        return columns[:, 1 + x.shape[1] :]


def _with_bias(x: np.ndarray, scaling: AffineMap) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), scaling(x)])


def _activate(block: Block, weights: np.ndarray) -> np.ndarray:
    """Compute a unit's activation from the block's inputs and the frozen activations cached in ``block.state``."""
    n_inputs = block.x.shape[1]
    return logistic(
        block.x @ weights[:n_inputs]
        + (0 if block.state is None else block.state @ weights[n_inputs:])
    )


def _dot_with_columns(block: Block, values: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [values @ columns for columns in (block.x, block.state) if columns is not None],
        axis=-1,
    )


def _freeze_unit(block: Block, unit: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            column
            for column in (block.state, _activate(block, unit))
            if column is not None
        ]
    )


def _error_sums(block: Block, output: np.ndarray) -> tuple:
    score = _activate(block, output)
    error = score - block.y[:, 0]
    return error @ error, _dot_with_columns(block, 2 * error * score * (1 - score))


def _correlation_sums(block: Block, weights: tuple[np.ndarray, np.ndarray]) -> tuple:
    """Return the Gram matrix of ``[1, candidate, residual]`` and their dot products with the candidate's derivatives."""
    candidate, score = (_activate(block, unit_weights) for unit_weights in weights)
    factors = np.array([np.ones(len(score)), candidate, block.y[:, 0] - score])
    return factors @ factors.T, _dot_with_columns(
        block, factors * (candidate * (1 - candidate))
    )


def _squared_error(shards: Shards, output: np.ndarray) -> tuple[float, np.ndarray]:
    ((error, gradient),) = shards.total(_error_sums, [output])
    return float(error) / shards.rows.count(), gradient / shards.rows.count()


def _correlation_loss(
    shards: Shards, output: np.ndarray, candidate: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative absolute correlation between a candidate unit and the residuals, and its gradient."""
    (sums,) = shards.total(_correlation_sums, [(candidate, output)])
    products, derivative_products = (total / shards.rows.count() for total in sums)
    (variance, covariance), (_, residual_variance) = (
        products - np.outer(products[0], products[0])
    )[1:, 1:]
    half_variance_grad, covariance_grad = (
        derivative_products - np.outer(products[0], derivative_products[0])
    )[1:]
    variance = max(variance, 0) + EPSILON
    std_product = np.sqrt(variance * (max(residual_variance, 0) + EPSILON))
    gradient = (
        covariance_grad - covariance / variance * half_variance_grad
    ) / std_product
    return -abs(covariance) / std_product, -np.sign(covariance) * gradient


def grow_cascade(
    rows: TrainingRows, setting: CascadeSetting = CascadeSetting()
) -> CascadeNetwork:
    """Train a cascade-correlation network. ``rows`` must be non-empty and have a single binary (0/1) target."""
    scaling = AffineMap.standardising(table_moments(rows.frame, rows.roles.inputs))
    rng = np.random.default_rng(SEED)
    units = []
    errors = []
    output = rng.normal(0, 0.1, 1 + len(rows.roles.inputs))
    with Shards(
        rows,
        min_rows=1 << 16,
        prepare=partial(_with_bias, scaling=scaling),
        few_partials=4096,
    ) as shards:
        while True:
            output, error = run_phase(partial(_squared_error, shards), output, setting)
            errors.append(error)
            log.info("With %d units the mean squared error is %.5f", len(units), error)
            if setting.ends_growth(errors):
                return CascadeNetwork(scaling, units, output, errors)
            units.append(
                run_phase(
                    partial(_correlation_loss, shards, output),
                    rng.normal(0, 0.1, len(output)),
                    setting,
                )[0]
            )
            shards.update(_freeze_unit, units[-1:])
            output = np.append(output, 0)
