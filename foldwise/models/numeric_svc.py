"""Soft-margin support vector classifiers on numeric inputs, trained in the primal on all rows.

The single target is -1 or 1, and each fit standardises the inputs using its own training rows. Linear and polynomial
kernels use an exact feature map of weighted monomials. The RBF kernel is approximated with landmarks.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from foldwise.functions.arrays import monomial_terms, monomials
from foldwise.models.linear import Design, LinearModels, RotatedDesign
from foldwise.models.shards import DataSplit, Shards, TrainingRows, measure_features
from foldwise.models.svc import SvcSetting
from foldwise.models.svr import LANDMARKS, Kernel, Tube, fit_svr, kernel_designs
from foldwise.models.validation import score_fits
from foldwise.operators.features import AffineMap
from foldwise.operators.moments import Moments, merge_moments

MAX_MONOMIALS = 4096


def polynomial_feature_map(scaling: AffineMap, kernel: SvcSetting) -> Callable:
    """Return a feature map on raw inputs whose dot products equal the kernel on the scaled inputs."""
    degree, gamma, offset = (
        (1, 1, 0)
        if kernel.kernel == "linear"
        else (kernel.degree, kernel.gamma, kernel.offset)
    )
    if math.comb(len(scaling.centre) + degree, degree) > MAX_MONOMIALS:
        raise ValueError(
            f"The kernel has more than {MAX_MONOMIALS} monomials; project the inputs first."
        )

    def compute_weight(term: tuple[int, ...]) -> float:
        offset_power = degree - len(term)
        multinomial = math.factorial(degree) / math.prod(
            map(math.factorial, [offset_power, *Counter(term).values()])
        )
        return math.sqrt(multinomial * gamma ** len(term) * offset**offset_power)

    weights = np.array(
        [compute_weight(term) for term in monomial_terms(len(scaling.centre), degree)]
    )
    return (
        lambda x: monomials(scaling(x), degree)[:, weights > 0] * weights[weights > 0]
    )


def _predict_signs(models: LinearModels, x: np.ndarray) -> np.ndarray:
    return np.where(models(x) > 0, 1.0, -1.0)


@dataclass(frozen=True)
class NumericSvc:
    """Fits and validates one classifier per ``SvcSetting``. All C values for a kernel share passes over the data."""

    rows: TrainingRows
    landmarks: int = LANDMARKS
    tolerance: float = 0.01

    def fit(self, split: DataSplit, settings: Sequence[SvcSetting]) -> list[Callable]:
        """Return a fitted decision function for each setting."""
        with Shards(self.rows, len(settings), spread=True) as shards:
            fits, indices = self._fit(shards, split, settings)
        return [
            fits[kernel_index].predictor(cost_index)
            for kernel_index, cost_index in indices
        ]

    def validate(self, split: DataSplit, settings: Sequence[SvcSetting]) -> np.ndarray:
        """Return the training (row 0) and held-out (row 1) accuracies, with one column per setting."""
        with Shards(
            self.rows,
            len({setting._replace(c=None) for setting in settings}),
            spread=True,
        ) as shards:
            fits, indices = self._fit(shards, split, settings)
            split_metrics = score_fits(
                shards, [(split, partial(_predict_signs, models)) for models in fits]
            )
        return np.array(
            [
                [1 - metrics.mae[index] / 2 for index in indices]
                for metrics in split_metrics
            ]
        )

    def _fit(
        self, shards: Shards, split: DataSplit, settings: Sequence[SvcSetting]
    ) -> tuple[list[LinearModels], list[tuple]]:
        """Return the fitted models per kernel and the (kernel, cost) index of each setting."""
        kernels = list(dict.fromkeys(setting._replace(c=None) for setting in settings))
        costs = sorted({setting.c for setting in settings})
        fits = fit_svr(
            shards,
            self._designs(shards, split, kernels),
            list(map(Tube, costs)),
            self.tolerance,
            hinge=True,
        )
        return fits, [
            (kernels.index(setting._replace(c=None)), costs.index(setting.c))
            for setting in settings
        ]

    def _designs(
        self, shards: Shards, split: DataSplit, kernels: Sequence[SvcSetting]
    ) -> list[RotatedDesign]:
        num_features = len(self.rows.roles.inputs)
        input_stats = Moments.of_groups(shards.moments_by_group(), split.fitted).select(
            slice(num_features)
        )
        feature_maps = {
            k: polynomial_feature_map(AffineMap.standardising(input_stats), k)
            for k in kernels
            if k.kernel != "rbf"
        }
        states = shards.total(
            measure_features,
            [(split.fitted, expand) for expand in feature_maps.values()],
            merge=merge_moments,
        )
        designs = {
            kernel: Design(
                Moments(*state), np.eye(len(state[1]) - 1), expand, split
            ).rotated()
            for (kernel, expand), state in zip(feature_maps.items(), states)
        }
        if rbf_requests := {
            kernel: (split, Kernel(num_features, kernel.gamma))
            for kernel in kernels
            if kernel not in feature_maps
        }:
            designs |= zip(
                rbf_requests,
                kernel_designs(shards, list(rbf_requests.values()), self.landmarks),
            )
        return [designs[kernel] for kernel in kernels]
