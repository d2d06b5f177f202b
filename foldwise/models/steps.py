"""Preprocessing and model steps for ``StepSearch`` chains.

A step is a frozen dataclass whose fields are its parameters. ``needs`` names the input statistic it requires, and
``fit`` uses that statistic to build a function from an input matrix to an output matrix. Because steps only declare
their requirements, a search can compute the statistics for all trials and folds in the same passes.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial
from typing import ClassVar

import numpy as np

from foldwise.functions.arrays import monomials
from foldwise.models.forest import ForestSetting, RandomForest
from foldwise.models.linear import Design, LinearSetting, solve
from foldwise.models.shards import TrainingRows, unchanged
from foldwise.operators.features import AffineMap
from foldwise.operators.moments import Moments, spectrum


@dataclass(eq=False)
class StepInputs:
    """Training statistics passed to a step for one fit. Only the one the step needs is guaranteed to be set.

    ``moments`` covers the ``width`` inputs followed by the targets. ``extremes`` and the exact ``quartiles`` have one
    column per input. ``rows`` holds the inputs and targets themselves, for models that run their own passes.
    """

    width: int
    moments: Moments | None = None
    extremes: np.ndarray | None = None
    quartiles: np.ndarray | None = None
    rows: TrainingRows | None = None

    @property
    def input_moments(self) -> Moments:
        return self.moments.select(slice(self.width))


@dataclass(frozen=True)
class Step:
    """Base class for steps. Defaults to the identity transform."""

    needs: ClassVar[str | None] = None

    @property
    def label(self) -> str:
        """The step's display name in the trial results table."""
        return type(self).__name__.lower()

    def fit(self, inputs: StepInputs) -> Callable[[np.ndarray], np.ndarray]:
        return unchanged


class Passthrough(Step):
    """A no-op step. Chains and grids accept the string ``passthrough`` as an alias."""


@dataclass(frozen=True)
class Function(Step):
    """Apply a stateless function to the input matrix."""

    function: Callable[[np.ndarray], np.ndarray]

    def fit(self, inputs: StepInputs) -> Callable:
        return self.function


@dataclass(frozen=True)
class Polynomial(Step):
    """Generate polynomial features of degree 1 to ``degree``, optionally limited to products of distinct inputs."""

    degree: int = 2
    interactions_only: bool = False

    @property
    def label(self) -> str:
        return f"{'interactions' if self.interactions_only else 'poly'}{self.degree}"

    def fit(self, inputs: StepInputs) -> Callable:
        return partial(
            monomials, degree=self.degree, interactions_only=self.interactions_only
        )


def _build_scaling_map(centre: np.ndarray, scale: np.ndarray) -> AffineMap:
    return AffineMap(
        centre, np.diag(1 / np.where(scale > 0, scale, 1)), np.zeros(len(centre))
    )


class StandardScaler(Step):
    """Standardise using the mean and population standard deviation. All scalers treat a scale of 0 as 1."""

    needs = "moments"

    def fit(self, inputs: StepInputs) -> AffineMap:
        return AffineMap.standardising(inputs.input_moments)


class RobustScaler(Step):
    """Subtract the median and divide by the interquartile range."""

    needs = "quartiles"

    def fit(self, inputs: StepInputs) -> AffineMap:
        lower, median, upper = inputs.quartiles
        return _build_scaling_map(median, upper - lower)


class MinMaxScaler(Step):
    """Subtract the minimum and divide by the range."""

    needs = "extremes"

    def fit(self, inputs: StepInputs) -> AffineMap:
        data_min, data_max = inputs.extremes
        return _build_scaling_map(data_min, data_max - data_min)


@dataclass(frozen=True)
class PCA(Step):
    """Centre and project onto the leading principal ``components`` (all by default), without scaling or whitening."""

    needs = "moments"
    components: int | None = None

    @property
    def label(self) -> str:
        return str(self.components or "all")

    def fit(self, inputs: StepInputs) -> AffineMap:
        axes = spectrum(inputs.input_moments.scatter)[1][:, : self.components]
        return AffineMap(inputs.input_moments.mean, axes, np.zeros(axes.shape[1]))


@dataclass(frozen=True)
class Ridge(Step):
    """Minimise the residual sum of squares plus ``alpha`` times the sum of squared weights. Intercepts are unpenalised."""

    needs = "moments"
    alpha: float = 1.0

    def fit(self, inputs: StepInputs) -> AffineMap:
        width, moments = inputs.width, inputs.moments
        system = moments.scatter[:width, :width] + self.alpha * np.eye(width)
        # Unscaled monomials span many orders of magnitude, so rescale the system to a unit diagonal before solving.
        norms = np.sqrt(np.where(system.diagonal() > 0, system.diagonal(), 1))[:, None]
        weights = np.linalg.lstsq(
            system / norms / norms.T,
            moments.scatter[:width, width:] / norms,
            rcond=1e-15,
        )[0]
        return AffineMap(moments.mean[:width], weights / norms, moments.mean[width:])


@dataclass(frozen=True)
class ElasticNet(Step):
    """A linear model with L1 and L2 penalties. ``l1_share`` is the L1 fraction; a value of 1 gives the lasso."""

    needs = "moments"
    alpha: float = 1.0
    l1_share: float = 0.5

    def fit(self, inputs: StepInputs) -> AffineMap:
        design = Design(inputs.moments, np.eye(inputs.width))
        return design.models(
            solve(design, [LinearSetting("elastic_net", self.alpha, self.l1_share)])
        ).affine()


@dataclass(frozen=True)
class Forest(Step):
    """A multi-output random forest; see ``ForestSetting`` for the parameters."""

    needs = "rows"
    trees: int = 200
    depth: int = 7
    min_split: int = 20
    min_leaf: int = 10
    input_share: float = 0.5

    def fit(self, inputs: StepInputs) -> Callable:
        return RandomForest(inputs.rows).fit(ForestSetting(**asdict(self)))
