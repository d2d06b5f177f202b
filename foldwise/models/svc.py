"""Soft-margin support vector classifiers with exact kernels, trained on per-pattern counts.

Duplicate samples share one dual variable, bounded by C times their count, so the dual problem has at most
two variables per pattern. Features are one-hot encoded with the first category dropped, then standardised
over the training samples.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from foldwise.models.pattern_search import ClassifierFamily, FitResult
from foldwise.models.svr import radial_kernel
from foldwise.operators.moments import spectrum
from foldwise.roles import CategoricalDomain

MAX_ITERATIONS = 200

# The solver targets a duality gap of RELATIVE_GAP. A fit fails if rounding error keeps the gap above ACCEPTED_GAP.
RELATIVE_GAP, ACCEPTED_GAP = 1e-6, 1e-3


class SvcSetting(NamedTuple):
    """SVC hyperparameters.

    Kernels: ``linear`` is the dot product, ``rbf`` is exp(-gamma * distance^2) and ``poly`` is
    (gamma * dot + offset)^degree.
    """

    kernel: str
    c: float
    gamma: float | None = None
    degree: int | None = None
    offset: float | None = None

    def gram(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self.kernel == "rbf":
            return radial_kernel(left, right, self.gamma)
        dot_products = left @ right.T
        return (
            dot_products
            if self.kernel == "linear"
            else (self.gamma * dot_products + self.offset) ** self.degree
        )


def _newton_step(
    design: np.ndarray,
    parameters: np.ndarray,
    slacks: np.ndarray,
    multipliers: np.ndarray,
    centring: float,
):
    """Return Newton steps for the parameters, slacks and multipliers, targeting ``centring`` times the duality gap."""
    target = centring * np.mean(slacks * multipliers) / slacks
    barrier_curvature = multipliers / slacks
    inv_curvature = 1 / barrier_curvature.sum(axis=0)
    residual = target[0] - target[1] + 1 - design @ parameters
    penalty_mask = np.append(np.ones(len(parameters) - 1), 0)
    weighted_design = design * np.sqrt(inv_curvature)[:, None]
    system = weighted_design.T @ weighted_design
    system[np.diag_indices_from(system)] += penalty_mask + 1e-14 * system.diagonal()
    step = np.linalg.solve(
        system,
        design.T @ (slacks[0] + inv_curvature * residual) - penalty_mask * parameters,
    )
    slack_step = np.outer([1, -1], inv_curvature * (residual - design @ step))
    return step, slack_step, target - multipliers - barrier_curvature * slack_step


def _dual_objective(design: np.ndarray, duals: np.ndarray) -> float:
    """Return a lower bound on the objective, after scaling down the class with the larger dual sum to match the other."""
    is_positive = design[:, -1] > 0
    class_totals = np.where(
        is_positive, duals[is_positive].sum(), duals[~is_positive].sum()
    )
    balanced_duals = duals * class_totals.min() / class_totals
    return balanced_duals.sum() - np.sum((balanced_duals @ design[:, :-1]) ** 2) / 2


def _solve_interior_point(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> tuple[float, np.ndarray, float]:
    """Return the objective, weights and intercept found by a primal-dual interior-point method (Wright 1997).

    The iteration count barely grows with the costs, which here scale with the data size. The weights are solved for
    directly, because deriving them from sums of duals would cause catastrophic cancellation at very large costs.
    """
    design = signs[:, None] * np.column_stack([features, np.ones(len(signs))])
    # Row 0 is each dual's slack to its lower bound (0), row 1 to its upper bound (its cost). Each has a multiplier.
    slacks = np.array([costs, costs]) / 2
    best_parameters = parameters = np.zeros(design.shape[1])
    multipliers = costs.max() / slacks
    centring = 0.1
    objective = costs.sum()
    lower_bound = 0.0
    for _ in range(MAX_ITERATIONS):
        step, slack_step, multiplier_step = _newton_step(
            design, parameters, slacks, multipliers, centring
        )
        step_size = 1 / max(
            1,
            -(slack_step / slacks).min() / 0.99,
            -(multiplier_step / multipliers).min() / 0.99,
        )
        parameters = parameters + step_size * step
        slacks = slacks + step_size * slack_step
        multipliers = multipliers + step_size * multiplier_step
        new_objective = parameters[:-1] @ parameters[:-1] / 2 + costs @ np.maximum(
            1 - design @ parameters, 0
        )
        if new_objective < objective:
            best_parameters = parameters
            objective = new_objective
        centring = max(0.02, (1 - step_size) ** 2)
        lower_bound = max(lower_bound, _dual_objective(design, slacks[0]))
        if (
            objective - lower_bound <= RELATIVE_GAP * objective
            or np.vdot(slacks, multipliers) <= RELATIVE_GAP**2 * objective
        ):
            break
    if objective - lower_bound > ACCEPTED_GAP * objective:
        raise FloatingPointError(
            f"the duality gap is still {1 - lower_bound / objective:.2%}"
        )
    return objective, best_parameters[:-1], best_parameters[-1]


def _kernel_features(
    setting: SvcSetting, features: np.ndarray, observed_mask: np.ndarray
) -> np.ndarray:
    """Embed every pattern so that its dot products with the observed patterns reproduce the kernel."""
    gram = setting.gram(features, features[observed_mask])
    eigenvalues, eigenvectors = spectrum(gram[observed_mask])
    return gram @ (
        eigenvectors[:, eigenvalues > 0] / np.sqrt(eigenvalues[eigenvalues > 0])
    )


def fit_svcs(
    domain: CategoricalDomain, counts: np.ndarray, settings: Sequence[SvcSetting]
) -> list[FitResult]:
    """Fit one SVC per setting. Scores are decision values; weights in the details are null for non-linear kernels."""
    indicators = domain.indicators(drop_first=True)
    pattern_counts = counts.sum(axis=1)
    mean = pattern_counts @ indicators / pattern_counts.sum()
    features = (indicators - mean) / np.where(
        (mean > 0) & (mean < 1), np.sqrt(mean * (1 - mean)), 1
    )
    patterns, labels = np.nonzero(counts)
    signs = 2.0 * labels - 1
    sample_weights = counts[patterns, labels].astype(float)
    fits = []
    for setting in settings:
        embedding = (
            features
            if setting.kernel == "linear"
            else _kernel_features(setting, features, pattern_counts > 0)
        )
        objective, weights, intercept = _solve_interior_point(
            embedding[patterns], signs, setting.c * sample_weights
        )
        scores = intercept + embedding @ weights
        num_support_vectors = int((signs * scores[patterns] < 1.001).sum())
        details = (
            objective,
            intercept,
            weights if setting.kernel == "linear" else None,
        )
        fits.append(FitResult(scores, num_support_vectors, details))
    return fits


SVC = ClassifierFamily(
    fit_svcs,
    setting_schema="kernel string, c double, gamma double, degree int, offset double",
    size_name="support_vectors",
    detail_schema="objective double, intercept double, weights array<double>",
    threshold=0.0,
)
