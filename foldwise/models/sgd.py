"""L2-regularised least squares by stochastic gradient descent with a decaying learning rate.

Each shard runs SGD on its local rows starting from the shared weights, and the results are averaged
(Zinkevich et al. 2010). Steps are taken along the principal axes of the features and divided by each
axis's variance, so correlated inputs do not slow convergence. The objective is ``RSS / (2n) + alpha * ||w||^2 / 2``.
"""

import math
import warnings
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from foldwise.models.linear import Design, RotatedDesign, ridge_weights
from foldwise.models.shards import Block, Shards
from foldwise.runtime import SEED

BATCH_ROWS = 64
MIN_STEPS_PER_PASS = 500
MAX_EPOCHS = 5000
START_RATE, MIN_START_RATE = 0.25, 0.001


class _TrainingRound(NamedTuple):
    """One design's training round between averaging steps. ``weights`` has one column per target and alpha."""

    design: RotatedDesign
    alphas: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    start_rate: float
    epochs_done: int
    epochs: int


def _train_shard(block: Block, leg: _TrainingRound) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean weights and intercepts over the second half of the shard's steps, multiplied by its row count."""
    design = leg.design
    weights = leg.weights.copy()
    intercepts = leg.intercepts.copy()
    weight_sum = np.zeros_like(weights)
    intercept_sum = np.zeros_like(intercepts)
    if not len(rows := block.rows(design.cut.fitted)):
        return weight_sum, intercept_sum
    features = (design.expand(block.x[rows]) - design.centre) @ design.basis
    targets = np.repeat(block.y[rows], len(leg.alphas), axis=1)
    decay = np.tile(leg.alphas, block.y.shape[1])
    curvature = design.values[:, None] / design.rows + decay
    leverage = features**2 @ (1 / curvature.min(axis=1))

    rng = np.random.default_rng([SEED, block.shard, leg.epochs_done])
    steps_per_epoch = math.ceil(len(rows) / BATCH_ROWS)
    batches = [
        batch
        for _ in range(leg.epochs)
        for batch in np.array_split(rng.permutation(len(rows)), steps_per_epoch)
    ]
    for step, batch in enumerate(batches):
        rate = leg.start_rate / math.sqrt(
            1 + (leg.epochs_done * steps_per_epoch + step) / 10
        )
        # Reduce the step size for batches with a high-leverage row to prevent divergence.
        rate /= max(1, rate * leverage[batch].max() / len(batch))
        x = features[batch]
        residuals = (x @ weights + intercepts - targets[batch]) / len(batch)
        weights -= rate * (x.T @ residuals + decay * weights) / curvature
        intercepts -= rate * residuals.sum(axis=0)
        if step >= len(batches) // 2:
            weight_sum += weights
            intercept_sum += intercepts
    scale = len(rows) / (len(batches) - len(batches) // 2)
    return scale * weight_sum, scale * intercept_sum


class SgdFit:
    """SGD state for one design: ``weights[feature, target, alpha]``, intercepts, objective values and epoch count."""

    def __init__(self, design: Design, alphas: np.ndarray):
        self.design, self.alphas = design, alphas
        self.weights = np.zeros((*design.cross.shape, len(alphas)))
        self.intercepts = np.zeros(self.weights.shape[1:])
        self.objective = np.full(self.intercepts.shape, np.inf)
        self.start_rate = START_RATE
        self.epochs = 0
        self.done = False

    def next_leg(self, num_shards: int) -> _TrainingRound | None:
        if self.done:
            return None
        steps_per_epoch = math.ceil(self.design.moments.count / num_shards / BATCH_ROWS)
        epochs = min(
            math.ceil(MIN_STEPS_PER_PASS / steps_per_epoch), MAX_EPOCHS - self.epochs
        )
        rotated_weights = self.design.eigen[1].T @ self.weights.reshape(
            len(self.weights), -1
        )
        model = (rotated_weights, self.intercepts.ravel())
        return _TrainingRound(
            self.design.rotated(),
            self.alphas,
            *model,
            self.start_rate,
            self.epochs,
            epochs,
        )

    def finish_leg(
        self, leg: _TrainingRound, sums: tuple[np.ndarray, np.ndarray], tolerance: float
    ) -> None:
        """Average the shard results and check for convergence.

        The objective and its minimum are both computed from the moments, so no extra pass over the data is needed.
        """
        num_rows = self.design.moments.count
        previous_objective = self.objective
        self.weights = (self.design.eigen[1] @ sums[0] / num_rows).reshape(
            self.weights.shape
        )
        self.intercepts = (sums[1] / num_rows).reshape(self.intercepts.shape)
        self.objective = self._objective(self.weights, self.intercepts)
        self.epochs += leg.epochs
        optimum = self._objective(
            np.dstack(
                [ridge_weights(self.design, alpha * num_rows) for alpha in self.alphas]
            )
        )
        converged = self.objective <= (1 + tolerance) * optimum
        # Averaging per-shard optima misses the global optimum; a lower learning rate reduces drift between shards.
        if (
            converged | (self.objective - optimum > (previous_objective - optimum) / 2)
        ).all():
            self.start_rate /= 4
        self.done = (
            converged.all()
            or self.start_rate < MIN_START_RATE
            or self.epochs == MAX_EPOCHS
        )
        if self.done and not converged.all():
            warnings.warn(
                f"Gradient descent stopped short of its tolerance after {self.epochs} epochs.",
                stacklevel=3,
            )

    def _objective(
        self, weights: np.ndarray, intercepts: np.ndarray | None = None
    ) -> np.ndarray:
        mse = self.design.models(weights, intercepts).mse(self.design.moments)
        return (mse + self.alphas * (weights**2).sum(axis=0)) / 2


def fit_sgd(
    shards: Shards, designs: Sequence[Design], alphas: Sequence[float], tolerance=0.02
) -> list[SgdFit]:
    """Run SGD from zero weights until every objective is within ``tolerance`` of its minimum or stops improving."""
    fits = [SgdFit(design, np.array(alphas, dtype=float)) for design in designs]
    while any(rounds := [fit.next_leg(shards.count) for fit in fits]):
        for fit, training_round, sums in zip(
            fits, rounds, shards.total(_train_shard, rounds)
        ):
            if training_round:
                fit.finish_leg(training_round, sums, tolerance)
    return fits
