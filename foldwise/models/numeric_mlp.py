"""Small MLP classifiers that predict the probability of label 1 from standardised numeric features.

Training runs in rounds as in ``mlp``, with one worker per shard. In the first pass, each shard trains every network in
the search on its local rows for one round, and the weights are averaged across shards for each epoch. A second pass
evaluates the averaged weights on all rows, so the stopping criterion uses the exact loss of every epoch.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from foldwise.functions import networks
from foldwise.functions.arrays import chunk_slices
from foldwise.functions.networks import as_layers, forward
from foldwise.models.mlp import (
    DTYPE,
    CASES_PER_WORKER,
    MlpSetting,
    TrainingProgress,
    initial_parameters,
    epochs_in_round,
    scale_learning_rate,
)
from foldwise.models.shards import Block, DataSplit, Shards, TrainingRows
from foldwise.operators.moments import Moments
from foldwise.runtime import SEED

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Perceptron:
    """An MLP and its input scaling. ``sizes`` lists the layer widths, starting with the input layer."""

    mean: np.ndarray
    deviation: np.ndarray
    sizes: tuple[int, ...]
    activation: str
    parameters: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Return a column of scores. Uses explicit sums because matrix product rounding can vary with the batch."""
        values, layers = (x - self.mean) / self.deviation, as_layers(
            self.parameters.astype(float), self.sizes
        )
        for depth, (weights, biases) in enumerate(layers, start=1):
            values = sum(
                (column[:, None] * row for column, row in zip(values.T, weights)),
                biases,
            )
            values = (
                networks.ACTIVATIONS[self.activation][0]
                if depth < len(layers)
                else networks.logistic
            )(values)
        return values

    def cases(
        self, block: Block, groups: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the standardised inputs of the given groups and their labels encoded as -1 or 1."""
        rows = block.rows(groups)
        return ((block.x[rows] - self.mean) / self.deviation).astype(
            DTYPE
        ), 2 * block.y[rows].astype(DTYPE) - 1


class _TrainingRound(NamedTuple):
    """A network's state at the start of a training round. ``decay`` is the L2 penalty per parameter."""

    groups: tuple[int, ...]
    network: Perceptron
    setting: MlpSetting
    decay: np.ndarray
    moments: np.ndarray
    workers: int
    done: int = 0


def _train_shard(block: Block, leg: _TrainingRound) -> tuple[np.ndarray, np.ndarray]:
    """Train a shard for one round. Return its per-epoch weights and final Adam moments, multiplied by its row count."""
    network, (x, signs) = leg.network, leg.network.cases(block, leg.groups)
    parameters = network.parameters.copy()
    gradient = np.zeros_like(leg.decay)
    moments = leg.moments.copy()
    layers = as_layers(parameters, network.sizes)
    gradients = as_layers(gradient, network.sizes)
    (activate, derivative), rate = networks.ACTIVATIONS[
        network.activation
    ], scale_learning_rate(leg.setting.rate, leg.workers)
    batches = list(chunk_slices(len(x), leg.setting.batch))
    rng = np.random.default_rng([SEED, block.shard, leg.done])
    weights = np.empty(
        (
            epochs_in_round(leg.done, leg.workers, leg.setting.max_epochs),
            len(parameters),
        )
    )
    for epoch in range(len(weights)):
        order = rng.permutation(len(x))
        x = x.take(order, axis=0)
        signs = signs.take(order, axis=0)
        for step, batch in enumerate(
            batches, start=(leg.done + epoch) * len(batches) + 1
        ):
            outputs = forward(layers, x[batch], activate)
            error = (np.tanh(outputs[-1] / 2) - signs[batch]) / (2 * len(outputs[-1]))
            networks.backward(layers, outputs, error, derivative, gradients)
            gradient += leg.decay * parameters
            networks.adam_step(parameters, gradient, *moments, rate, step)
        networks.flush_to_zero(parameters, moments[0])
        weights[epoch] = parameters
    return len(x) * weights, len(x) * moments.astype(float)


def _log_losses(block: Block, judged: tuple[_TrainingRound, np.ndarray]) -> np.ndarray:
    """Return the shard's total log loss for each epoch's weights."""
    (state, weights), network = judged, judged[0].network
    (x, signs), (activate, _) = (
        network.cases(block, state.groups),
        networks.ACTIVATIONS[network.activation],
    )
    losses = np.zeros(len(weights))
    for epoch, parameters in enumerate(weights):
        margins = signs * forward(as_layers(parameters, network.sizes), x, activate)[-1]
        losses[epoch] = (
            np.log1p(np.exp(-np.abs(margins))) - np.minimum(margins, 0)
        ).sum(dtype=float)
    return losses


def _hits(block: Block, fit: tuple[DataSplit, Perceptron]) -> np.ndarray:
    split, network = fit
    is_correct = (network(block.x) > 0.5) == block.y
    return np.array(
        [
            is_correct[block.among(groups)].sum()
            for groups in (split.fitted, split.held_out)
        ]
    )


class NetworkFit(NamedTuple):
    """A trained network and its regularised training loss per epoch. Accuracy is NaN when there are no rows."""

    network: Perceptron
    losses: list[float]
    train_accuracy: float
    held_out_accuracy: float


class NumericNetworks:
    """Trains MLPs with Adam on a single 0/1 target, using shards of about ``worker_rows`` rows."""

    def __init__(self, rows: TrainingRows, worker_rows: int = CASES_PER_WORKER):
        self.rows, self.worker_rows = rows, worker_rows

    def fit(self, split: DataSplit, settings: Sequence[MlpSetting]) -> list[NetworkFit]:
        """Fit one network per setting in shared passes. Input scaling is learned from the training rows only."""
        if any(
            setting.solver != "adam" or setting.early_stopping for setting in settings
        ):
            raise ValueError(
                "On numeric features, networks are trained by Adam and stop on their training loss."
            )
        with Shards(
            self.rows, len(settings), self.worker_rows, self.worker_rows
        ) as shards:
            input_stats = Moments.of_groups(
                shards.moments_by_group(), split.fitted
            ).select(slice(-1))
            states = [
                self._start(split, input_stats, setting, shards.count)
                for setting in settings
            ]
            runs = self._train(shards, list(states), input_stats.count)
            models = [
                replace(state.network, parameters=run.scores)
                for state, run in zip(states, runs)
            ]
            correct_counts = np.array(
                shards.total(_hits, [(split, network) for network in models])
            )
        accuracies = correct_counts / [
            input_stats.count,
            self.rows.count(split.held_out) or np.nan,
        ]
        return [
            NetworkFit(network, run.losses, *metrics)
            for network, run, metrics in zip(models, runs, accuracies)
        ]

    @staticmethod
    def _start(
        split: DataSplit, input_stats: Moments, setting: MlpSetting, num_workers: int
    ) -> _TrainingRound:
        sizes = (len(input_stats.mean), *setting.layers, 1)
        parameters, is_weight = initial_parameters(sizes, np.random.default_rng(SEED))
        network = Perceptron(
            input_stats.mean,
            input_stats.deviation,
            sizes,
            setting.activation,
            parameters,
        )
        decay = is_weight * (
            setting.alpha
            / (setting.penalty_cases or min(setting.batch, input_stats.count))
        )
        return _TrainingRound(
            split.fitted,
            network,
            setting,
            decay,
            np.zeros((2, len(parameters)), DTYPE),
            num_workers,
        )

    @staticmethod
    def _train(
        shards: Shards, states: list[_TrainingRound | None], num_rows: int
    ) -> list[TrainingProgress]:
        """Train each network until it stops and return its history, with the final parameters in ``scores``."""
        runs = [TrainingProgress(state.setting) for state in states]
        while any(states):
            means = shards.total(
                _train_shard,
                states,
                lambda _, sums: [(total / num_rows).astype(DTYPE) for total in sums],
            )
            losses = shards.total(
                _log_losses,
                [state and (state, mean[0]) for state, mean in zip(states, means)],
            )
            for i in (i for i, state in enumerate(states) if state):
                state, run, (weights, moments) = states[i], runs[i], means[i]
                for loss, parameters in zip(
                    losses[i] / num_rows + weights.astype(float) ** 2 @ state.decay / 2,
                    weights,
                ):
                    if run.going:
                        run.record(float(loss), parameters)
                network = replace(state.network, parameters=weights[-1])
                states[i] = (
                    state._replace(
                        network=network, moments=moments, done=len(run.losses)
                    )
                    if run.going
                    else None
                )
            log.info(
                "%d networks go on after %d epochs",
                sum(map(bool, states)),
                max(len(run.losses) for run in runs),
            )
        return runs
