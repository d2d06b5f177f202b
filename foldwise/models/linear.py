"""Least squares, ridge, lasso, elastic net and Bayesian ridge, all solved from ``Moments``.

The data is scanned once to compute the moments. Fitting a setting then takes a few operations on a
feature-by-feature matrix, regardless of the number of rows.
"""

import itertools
import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from foldwise.models.shards import DataSplit, unchanged
from foldwise.operators.features import AffineMap
from foldwise.operators.moments import (
    VARIANCE_TOLERANCE,
    Moments,
    spectrum,
    table_moments,
)
from foldwise.roles import ColumnRoles

MAX_ITERATIONS = 100_000

# Shape and rate of the nearly flat gamma priors on both precisions of a Bayesian ridge model.
PRECISION_PRIOR = 1e-6


class LinearSetting(NamedTuple):
    """Hyperparameters of a linear model. L1 and L2 below are the weight norms; the intercept is never penalised.

    Objectives: ``ols``: RSS. ``ridge``: RSS + alpha L2^2. ``lasso``: RSS/2n + alpha L1.
    ``elastic_net``: RSS/2n + alpha (r L1 + (1 - r) L2^2/2). ``bayesian_ridge``: ridge with a learned alpha.
    If ``components`` is set, the features are that many principal components of the standardised inputs.
    """

    family: str
    alpha: float | None = None
    r: float | None = None
    components: int | None = None


RIDGE = LinearSetting("ridge", 1.0)


def linear_grid(
    components, ridge_alphas, lasso_alphas, net_alphas, l1_shares
) -> list[LinearSetting]:
    """Build the hyperparameter grid in tie-break order: family, alpha, L1 ratio, then components, each as listed."""
    penalties = [
        ("ols", None, None),
        *itertools.product(["ridge"], ridge_alphas, [None]),
        *itertools.product(["lasso"], lasso_alphas, [None]),
        *itertools.product(["elastic_net"], net_alphas, l1_shares),
    ]
    return [
        LinearSetting(*penalty, n_components)
        for penalty in penalties
        for n_components in components
    ]


@dataclass(frozen=True)
class LinearModels:
    """Variants of a model that is linear in ``expand(x)``, with ``weights[feature, target, variant]``."""

    centre: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    expand: Callable = unchanged

    def __call__(self, x: np.ndarray) -> np.ndarray:
        predictions = np.tensordot(self.expand(x) - self.centre, self.weights, 1)
        predictions += self.offset
        return predictions

    def affine(self, variant: int = 0) -> AffineMap:
        """Return one variant as an affine map of the expanded features."""
        return AffineMap(
            self.centre, self.weights[..., variant], self.offset[..., variant]
        )

    def predictor(self, variant: int = 0) -> Callable:
        """Return one variant as a prediction function of the raw inputs."""
        affine, expand = self.affine(variant), self.expand
        return lambda x: affine(expand(x))

    def mse(self, moments: Moments) -> np.ndarray:
        """Compute mean squared errors ``[target, variant]`` from a dataset's moments, or NaN if it is empty."""
        if not moments:
            return np.full(self.offset.shape, np.nan)
        width = len(self.centre)
        scatter_terms = (
            np.tensordot(moments.scatter[:width, :width], self.weights, 1)
            - 2 * moments.scatter[:width, width:, None]
        )
        residual_variance = (
            moments.variance[width:, None]
            + (self.weights * scatter_terms).sum(axis=0) / moments.count
        )
        bias = (
            np.tensordot(moments.mean[:width] - self.centre, self.weights, 1)
            + self.offset
            - moments.mean[width:, None]
        )
        return np.maximum(residual_variance, 0) + bias**2


@dataclass(frozen=True)
class Design:
    """The design matrix of one fit, ``(expand(x) - mean) @ basis``. Penalties apply to the weights in this basis.

    ``moments`` describes ``expand(x)`` followed by the targets, over the training rows of the split ``cut``.
    """

    moments: Moments
    basis: np.ndarray
    expand: Callable = unchanged
    cut: DataSplit = DataSplit((0,))

    @classmethod
    def standardised(
        cls, moments: Moments, width: int, components: int | None = None, **kwargs
    ) -> "Design":
        inputs = moments.select(slice(width))
        transform = (
            AffineMap.principal_components(inputs, components)
            if components
            else AffineMap.standardising(inputs)
        )
        return cls(moments, transform.weights, **kwargs)

    @cached_property
    def gram(self) -> np.ndarray:
        width = len(self.basis)
        return self.basis.T @ self.moments.scatter[:width, :width] @ self.basis

    @cached_property
    def cross(self) -> np.ndarray:
        width = len(self.basis)
        return self.basis.T @ self.moments.scatter[:width, width:]

    @cached_property
    def eigen(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The non-zero eigenvalues of ``gram``, their eigenvectors, and ``cross`` projected onto those vectors."""
        eigvals, eigvecs = spectrum(self.gram)
        return (
            eigvals[eigvals > 0],
            eigvecs[:, eigvals > 0],
            eigvecs[:, eigvals > 0].T @ self.cross,
        )

    @property
    def centre(self) -> np.ndarray:
        return self.moments.mean[: len(self.basis)]

    @property
    def targets(self) -> Moments:
        return self.moments.select(slice(len(self.basis), None))

    def rotated(self) -> "RotatedDesign":
        eigvals, eigvecs, cross = self.eigen
        target_stats = (self.moments.count, self.targets.mean, self.targets.variance)
        return RotatedDesign(
            self.cut,
            self.expand,
            self.centre,
            self.basis @ eigvecs,
            eigvals,
            cross,
            *target_stats,
        )

    def models(
        self, weights: np.ndarray, intercepts: np.ndarray | None = None
    ) -> LinearModels:
        """Build models from the given feature weights. Intercepts default to the target means."""
        offset = (
            np.broadcast_to(self.targets.mean[:, None], weights.shape[1:])
            if intercepts is None
            else intercepts
        )
        return LinearModels(
            self.centre, np.tensordot(self.basis, weights, 1), offset, self.expand
        )


class RotatedDesign(NamedTuple):
    """A design rotated onto its principal axes. The features are uncorrelated, with sums of squares ``values``."""

    cut: DataSplit
    expand: Callable
    centre: np.ndarray
    basis: np.ndarray
    values: np.ndarray
    cross: np.ndarray
    rows: int
    target_mean: np.ndarray
    target_variance: np.ndarray


def ridge_weights(design: Design, alpha: float | np.ndarray) -> np.ndarray:
    """Solve for ridge weights ``[feature, target]``, returning the minimum-norm solution if there are several."""
    eigvals, eigvecs, cross = design.eigen
    return eigvecs @ (cross / (eigvals[:, None] + alpha))


def elastic_net_weights(
    design: Design, alphas: np.ndarray, l1_shares: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve for elastic net weights ``[feature, target, penalty]`` with ADMM (Boyd et al. 2011).

    The solver alternates a ridge solve with soft thresholding. Unlike coordinate descent, it is not slowed down
    by strongly correlated features. It is initialised with the solution for uncorrelated features, so fits on
    principal components converge in one iteration.
    """
    n_rows = design.moments.count
    l1 = alphas * l1_shares
    l2 = alphas * (1 - l1_shares)
    eigvals, eigvecs = spectrum(design.gram / n_rows)
    cross = design.cross[:, :, None] / n_rows
    variance = np.diag(design.gram)[:, None, None] / n_rows
    dual = np.clip(cross, -l1, l1)
    sparse = (cross - dual) / np.where(
        variance > VARIANCE_TOLERANCE * variance.max(), variance + l2, np.inf
    )
    rho = np.full(sparse.shape[1:], eigvals.mean() or 1.0)
    for iteration in range(1, MAX_ITERATIONS):
        rotated_rhs = np.tensordot(eigvecs.T, cross - dual + rho * sparse, 1)
        dense = np.tensordot(
            eigvecs, rotated_rhs / (eigvals[:, None, None] + l2 + rho), 1
        )
        scale = np.abs(dense).max(axis=0) + np.abs(cross).max(axis=0) / (
            eigvals[0] or 1.0
        )
        if (np.abs(dense - sparse).max(axis=0) <= tolerance * scale).all():
            break
        relaxed = 1.6 * dense - 0.6 * sparse + dual / rho
        sparse = relaxed - np.clip(relaxed, -l1 / rho, l1 / rho)
        dual = rho * (relaxed - sparse)
        if iteration in (8, 16, 32, 64, 128):
            # ADMM converges for any positive rho. This value balances the two updates, even with collinear features.
            balanced_rho = np.maximum(
                4 * l1 / np.where(scale > 0, scale, 1),
                np.sqrt(eigvals[0] * eigvals[-1]),
            )
            rho = np.where(balanced_rho > 0, balanced_rho, rho)
    else:
        warnings.warn(
            f"An L1 fit has not converged after {MAX_ITERATIONS} steps.", stacklevel=2
        )
    return sparse


class BayesianRidgeFit(NamedTuple):
    """Per-target precisions and effective number of parameters estimated by Bayesian ridge regression."""

    noise_precision: np.ndarray
    weight_precision: np.ndarray
    effective_weights: np.ndarray


def maximise_evidence(design: Design) -> BayesianRidgeFit:
    """Iterate MacKay's (1992) updates to convergence, starting from weight precision 1 and the target precision."""
    eigvals, _, cross = design.eigen
    eigvals = eigvals[:, None]
    n_rows = design.moments.count
    ols_rss = np.maximum(
        n_rows * design.targets.variance - (cross**2 / eigvals).sum(axis=0), 0
    )
    noise_precision = design.targets.deviation**-2
    weight_precision = np.ones(cross.shape[1])
    for _ in range(MAX_ITERATIONS):
        alpha = weight_precision / noise_precision
        effective_dof = (eigvals / (eigvals + alpha)).sum(axis=0)
        squared_weights = (cross / (eigvals + alpha)) ** 2
        rss = ols_rss + (squared_weights * alpha**2 / eigvals).sum(axis=0)
        weight_precision = (effective_dof + 2 * PRECISION_PRIOR) / (
            squared_weights.sum(axis=0) + 2 * PRECISION_PRIOR
        )
        noise_precision = (n_rows - effective_dof + 2 * PRECISION_PRIOR) / (
            rss + 2 * PRECISION_PRIOR
        )
        if (np.abs(weight_precision / noise_precision - alpha) <= 1e-11 * alpha).all():
            break
    else:
        warnings.warn(
            f"The evidence did not settle in {MAX_ITERATIONS} iterations.", stacklevel=2
        )
    return BayesianRidgeFit(noise_precision, weight_precision, effective_dof)


def solve(
    design: Design, settings: Sequence[LinearSetting], tolerance: float = 1e-11
) -> np.ndarray:
    """Solve for weights ``[feature, target, setting]``. ``tolerance`` is the relative stopping threshold for L1 fits."""
    weights = np.zeros((*design.cross.shape, len(settings)))
    l1_penalties = {}
    for index, setting in enumerate(settings):
        if setting.family in ("ols", "ridge"):
            weights[..., index] = ridge_weights(design, setting.alpha or 0)
        elif setting.family == "bayesian_ridge":
            bayesian_fit = maximise_evidence(design)
            weights[..., index] = ridge_weights(
                design, bayesian_fit.weight_precision / bayesian_fit.noise_precision
            )
        elif setting.family in ("lasso", "elastic_net"):
            l1_penalties[index] = (
                setting.alpha,
                1.0 if setting.family == "lasso" else setting.r,
            )
        else:
            raise ValueError(f"Unknown linear family: {setting.family}")
    if l1_penalties:
        weights[..., list(l1_penalties)] = elastic_net_weights(
            design, *np.array(list(l1_penalties.values())).T, tolerance
        )
    return weights


def fit_linear(
    moments: Moments, width: int, settings: Sequence[LinearSetting]
) -> LinearModels:
    """Standardise, optionally apply PCA, and fit every setting. The first ``width`` columns are the inputs."""
    weights = np.zeros((width, len(moments.mean) - width, len(settings)))
    for components in {setting.components for setting in settings}:
        design = Design.standardised(moments, width, components)
        indices = [
            index
            for index, setting in enumerate(settings)
            if setting.components == components
        ]
        weights[..., indices] = design.models(
            solve(design, [settings[index] for index in indices])
        ).weights
    return Design(moments, np.eye(width)).models(weights)


def fit_table(
    samples: DataFrame, roles: ColumnRoles, setting: LinearSetting
) -> AffineMap:
    """Fit one setting in a single scan. Values must be finite; a model fitted to an empty table predicts null."""
    width = len(roles.inputs)
    n_targets = len(roles.targets)
    if moments := table_moments(samples, roles.values):
        return fit_linear(moments, width, [setting]).affine()
    return AffineMap(
        np.zeros(width), np.zeros((width, n_targets)), np.full(n_targets, np.nan)
    )
