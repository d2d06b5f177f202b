"""Small MLP classifiers trained on per-pattern counts, mapping one-hot inputs to the probability of label 1.

The loss of a batch is its mean log loss plus alpha / (2 batch) times the sum of squared weights. Networks that differ
only in alpha, learning rate or momentum are trained as one vectorised stack from the same initial parameters.

Training uses local SGD with parameter averaging. An epoch's batches are partitioned across *workers*, whose number
grows with the sample count. During a *round* (``leg`` in names) of several epochs, each worker trains on its own batches.
The model for an epoch is the mean of the workers' weights at the end of that epoch, and is evaluated on all samples. The
next round starts from the last mean. Early rounds are short because the weights are still changing quickly.

Each worker runs only a fraction of an epoch's steps, so its learning rate is scaled up to match (Goyal et al., 2017). The
averaged model then makes as much progress per epoch as a single worker would, with similar gradient noise.
"""

import copy
import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from foldwise.functions import networks
from foldwise.functions.arrays import chunk_slices
from foldwise.functions.networks import as_layers, forward
from foldwise.functions.quasi_newton import QuasiNewton
from foldwise.models.pattern_search import ClassifierFamily, FitResult
from foldwise.operators.patterns import accuracy
from foldwise.roles import CategoricalDomain
from foldwise.runtime import SEED

DTYPE = np.float32
PATIENCE = 10
MIN_GAIN = 0.000001
VALIDATION_FRACTION = 0.15

CASES_PER_WORKER = 8192
FIRST_LEG, LONGEST_LEG = 16, 256
# Upper limit for learning rate scaling. Beyond this, a worker's updates begin to overshoot.
MAX_WORKER_RATE = 0.03
# Approximate number of values per step when vectorising across workers, chosen to fit in the CPU cache.
VALUES_PER_STEP = 1 << 16


class MlpSetting(NamedTuple):
    """MLP hyperparameters. Training stops after ``max_epochs`` or ten consecutive epochs of negligible improvement.

    Improvement is measured by training loss or, with ``early_stopping``, by validation accuracy.
    ``solver`` is ``adam``, ``sgd`` with Nesterov ``momentum``, or full-batch ``lbfgs``. If set,
    ``snapshot_every`` is the number of epochs between saved scores. ``penalty_cases`` replaces the batch
    size as the divisor of the L2 penalty.
    """

    layers: tuple[int, ...] = (8,)
    activation: str = "relu"
    solver: str = "adam"
    alpha: float = 0.0001
    rate: float = 0.001
    batch: int = 200
    momentum: float = 0.9
    early_stopping: bool = False
    max_epochs: int = 3000
    snapshot_every: int | None = None
    penalty_cases: int | None = None


def scale_learning_rate(rate: np.ndarray | float, n_workers: int) -> np.ndarray:
    """Scale ``rate`` linearly with the worker count, up to ``MAX_WORKER_RATE``. Higher rates are left unchanged."""
    return np.minimum(rate * n_workers, np.maximum(rate, MAX_WORKER_RATE)).astype(DTYPE)


def epochs_in_round(completed_epochs: int, n_workers: int, max_epochs: int) -> int:
    """Return the next round's epoch count. More workers diverge sooner, so they start with shorter rounds."""
    return min(
        max(completed_epochs, FIRST_LEG // n_workers, 1),
        LONGEST_LEG,
        max_epochs - completed_epochs,
    )


def initial_parameters(
    layer_sizes: Sequence[int], rng: np.random.Generator
) -> np.ndarray:
    """Return randomly initialised parameters and a mask that is 1 for weights and 0 for biases."""
    parameters, is_weight = parameters_and_mask = np.zeros(
        (2, networks.parameter_count(layer_sizes)), DTYPE
    )
    for (weights, biases), (mask, _) in zip(
        as_layers(parameters, layer_sizes), as_layers(is_weight, layer_sizes)
    ):
        limit = math.sqrt(6 / sum(weights.shape))
        weights[:], biases[:], mask[:] = (
            rng.uniform(-limit, limit, weights.shape),
            0.1,
            1,
        )
    return parameters_and_mask


def _interleave_cases(counts: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Return the cell indices of samples ``start`` to ``stop`` in a global order that spreads every cell evenly."""
    n_samples = int(counts.sum())
    stride = next(
        step
        for step in itertools.count(int(0.618034 * n_samples))
        if math.gcd(step, n_samples) == 1
    )
    positions = (
        start * stride % n_samples + stride * np.arange(min(stop, n_samples) - start)
    ) % n_samples
    return np.searchsorted(counts.cumsum(), positions, side="right")


def _sample_validation_counts(
    counts: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Draw validation counts stratified by label, using systematic sampling to keep the fraction exact."""
    order = rng.permutation(len(counts))
    validation_counts = np.zeros_like(counts)
    validation_counts[order] = np.diff(
        np.ceil(counts[order].cumsum(axis=0) * VALIDATION_FRACTION), axis=0, prepend=0
    )
    return validation_counts


def _stack_hyperparameter(settings: Sequence[MlpSetting], name: str) -> np.ndarray:
    return np.array([[getattr(setting, name)] for setting in settings], DTYPE)


class _Stack:
    """Networks that share an architecture and training data, with one row of ``parameters`` each.

    The data is stored as *cells*: the (pattern, label) pairs with a non-zero count.
    """

    def __init__(
        self,
        domain: CategoricalDomain,
        counts: np.ndarray,
        settings: Sequence[MlpSetting],
        rng: np.random.Generator,
    ):
        setting, (patterns, labels) = settings[0], np.nonzero(counts)
        self.indicators = domain.indicators().astype(DTYPE)
        self.patterns, self.x = patterns, self.indicators[patterns]
        self.signs = (2 * labels[:, None] - 1).astype(DTYPE)
        self.counts = counts[patterns, labels]
        self.cases = int(counts.sum())
        self.sizes = (self.x.shape[1], *setting.layers, 1)
        self.activate, self.slope = networks.ACTIVATIONS[setting.activation]

        parameters, is_weight = initial_parameters(self.sizes, rng)
        l2_divisor = setting.penalty_cases or (
            self.cases if setting.solver == "lbfgs" else min(setting.batch, self.cases)
        )
        self.hold(
            np.tile(parameters, (len(settings), 1)),
            _stack_hyperparameter(settings, "alpha") / l2_divisor * is_weight,
        )

    def hold(self, parameters: np.ndarray, decay: np.ndarray) -> None:
        self.parameters, self.decay, self.gradient = (
            parameters,
            decay,
            np.zeros_like(parameters),
        )
        self._layers, self._gradients = as_layers(parameters, self.sizes), as_layers(
            self.gradient, self.sizes
        )

    def holding(self, parameters: np.ndarray) -> "_Stack":
        """Return a shallow copy with the given parameters."""
        clone = copy.copy(self)
        clone.hold(parameters.astype(DTYPE), self.decay)
        return clone

    def differentiate(
        self, cell_indices: np.ndarray, sample_weights: np.ndarray | float
    ) -> np.ndarray:
        """Compute each network's gradient on a batch."""
        outputs = forward(
            self._layers, self.x.take(cell_indices, axis=0), self.activate
        )
        error = np.tanh(outputs[-1] / 2) - self.signs.take(cell_indices, axis=0)
        error *= sample_weights / 2
        networks.backward(self._layers, outputs, error, self.slope, self._gradients)
        self.gradient += self.decay * self.parameters
        return self.gradient

    def assess(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each network's regularised loss over all samples and its predicted probability for every pattern."""
        logits = forward(self._layers, self.indicators, self.activate)[-1][
            ..., 0
        ].astype(float)
        log_loss = (
            np.logaddexp(0, -self.signs[:, 0] * logits[:, self.patterns])
            @ self.counts
            / self.cases
        )
        return log_loss + (self.decay * self.parameters**2).sum(
            axis=1
        ) / 2, networks.logistic(logits)


class _FullBatchSolver:
    """A full-batch solver that takes one quasi-Newton step per epoch."""

    def __init__(self, stack: _Stack):
        self.stack = stack
        self.searches = [
            QuasiNewton(parameters.astype(float)) for parameters in stack.parameters
        ]

    def run_epoch(self) -> None:
        stack = self.stack
        stack.parameters[:] = [optimiser.trial for optimiser in self.searches]
        gradients = stack.differentiate(
            np.arange(len(stack.counts)), stack.counts[:, None] / stack.cases
        )
        for optimiser, loss, gradient in zip(
            self.searches, stack.assess()[0], gradients
        ):
            optimiser.tell(loss, gradient)
        stack.parameters[:] = [optimiser.best for optimiser in self.searches]


@dataclass
class TrainingProgress:
    """One network's training history, and the scores to return if training stops now."""

    setting: MlpSetting
    scores: np.ndarray | None = None
    best: float = math.inf
    stale: int = 0
    going: bool = True
    losses: list = field(default_factory=list)
    snapshots: list = field(default_factory=list)

    def record(
        self,
        loss: float,
        scores: np.ndarray,
        validation_counts: np.ndarray | None = None,
    ) -> None:
        """Record an epoch and check the stopping criteria."""
        self.losses.append(loss)
        if (
            self.setting.snapshot_every
            and len(self.losses) % self.setting.snapshot_every == 0
        ):
            self.snapshots.append(scores)
        monitored_metric = (
            -accuracy(scores > 0.5, validation_counts)
            if self.setting.early_stopping
            else loss
        )
        if monitored_metric < self.best or not self.setting.early_stopping:
            self.scores = scores
        self.stale = 0 if monitored_metric <= self.best - MIN_GAIN else self.stale + 1
        self.best = min(self.best, monitored_metric)
        self.going = (
            math.isfinite(loss)
            and self.stale < PATIENCE
            and len(self.losses) < self.setting.max_epochs
        )

    def result(self) -> FitResult | Exception:
        if not math.isfinite(self.losses[-1]):
            return FloatingPointError(
                f"the loss of epoch {len(self.losses)} is not finite"
            )
        return FitResult(self.scores, len(self.losses), (self.losses, self.snapshots))


class Training:
    """The state of a network stack between rounds. With early stopping, each network keeps its best epoch's scores.

    Full-batch fits need only the counts, regardless of dataset size, so they run to completion in the constructor.
    """

    def __init__(
        self,
        domain: CategoricalDomain,
        counts: np.ndarray,
        settings: Sequence[MlpSetting],
        worker_cases=CASES_PER_WORKER,
    ):
        self.shape = settings[0]
        rng = np.random.default_rng(SEED)
        self.withheld = (
            _sample_validation_counts(counts, rng.spawn(1)[0])
            if self.shape.early_stopping
            else np.zeros_like(counts)
        )
        self.stack = _Stack(domain, counts - self.withheld, settings, rng)
        self.active = self.runs = [TrainingProgress(setting) for setting in settings]
        self.epochs, self.moments = 0, np.zeros(
            (2, *self.stack.parameters.shape), DTYPE
        )
        self.batches = math.ceil(self.stack.cases / self.shape.batch)
        self.workers = min(
            self.batches, max(2, math.ceil(self.stack.cases / worker_cases))
        )
        if self.shape.solver == "lbfgs":
            solver = _FullBatchSolver(self.stack)
            while any(run.going for run in self.runs):
                solver.run_epoch()
                self._record(self.stack.parameters)
            self.active = []

    def cases_of(self, worker: int) -> np.ndarray:
        """Return the cell index of each sample assigned to a worker. Workers are assigned whole batches."""
        start_batch, stop_batch = (
            boundary * self.batches // self.workers for boundary in (worker, worker + 1)
        )
        return _interleave_cases(
            self.stack.counts,
            start_batch * self.shape.batch,
            stop_batch * self.shape.batch,
        )

    def descend(self, worker: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Run one round for a worker.

        Summing all workers' results gives the mean weights per epoch, the optimiser moments and the total step count.
        """
        return next(self.descend_together([worker]))

    @property
    def abreast(self) -> int:
        """The number of workers that can share a vectorised step that fits in the CPU cache."""
        values_per_worker = 8 * self.stack.parameters.size + len(
            self.active
        ) * self.shape.batch * sum(self.shape.layers)
        return max(1, VALUES_PER_STEP // max(values_per_worker, 1))

    def descend_together(
        self, workers: Sequence[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Run one round for each worker, with results identical to running them separately.

        Call overhead dominates a small network's step, so workers with equal sample counts are vectorised together.
        Sample counts differ by a batch, so each chunk takes enough workers to fill the steps for each count.
        """
        for chunk in itertools.batched(workers, 4 * self.abreast):
            samples, results = {worker: self.cases_of(worker) for worker in chunk}, {}
            for size in set(map(len, samples.values())):
                same_size_workers = [
                    worker for worker in chunk if len(samples[worker]) == size
                ]
                for group in np.array_split(
                    same_size_workers, math.ceil(len(same_size_workers) / self.abreast)
                ):
                    worker_ids = group.tolist()
                    results |= zip(
                        worker_ids,
                        self._descend_in_step(
                            worker_ids,
                            np.array([samples[worker] for worker in worker_ids]),
                        ),
                    )
            yield from map(results.pop, chunk)

    def _descend_in_step(
        self, workers: Sequence[int], cell_indices: np.ndarray
    ) -> Iterator[tuple]:
        """Run a vectorised round. ``cell_indices`` has one row per worker; parameters are indexed ``[worker, network]``."""
        stack = self.stack.holding(np.tile(self.stack.parameters, (len(workers), 1, 1)))
        rate, momentum = (
            _stack_hyperparameter([run.setting for run in self.active], name)
            for name in ("rate", "momentum")
        )
        first_moment, second_moment = moments = self.moments[:, None].repeat(
            len(workers), axis=1
        )
        batches = list(chunk_slices(cell_indices.shape[1], self.shape.batch))
        rngs = [
            np.random.default_rng([SEED, worker, self.epochs]) for worker in workers
        ]
        rate = scale_learning_rate(rate, self.workers)
        epochs = epochs_in_round(self.epochs, self.workers, self.shape.max_epochs)
        weights = np.empty((epochs, *first_moment.shape), DTYPE)
        with np.errstate(all="ignore"):
            for epoch in range(epochs):
                for rng, worker_cells in zip(rngs, cell_indices):
                    rng.shuffle(worker_cells)
                for step, batch in enumerate(
                    batches, start=(self.epochs + epoch) * len(batches) + 1
                ):
                    gradient = stack.differentiate(
                        cell_indices[:, None, batch], 1 / (batch.stop - batch.start)
                    )
                    if self.shape.solver == "adam":
                        networks.adam_step(
                            stack.parameters,
                            gradient,
                            first_moment,
                            second_moment,
                            rate,
                            step,
                        )
                    else:
                        first_moment[:] = momentum * first_moment + gradient
                        stack.parameters -= rate * (gradient + momentum * first_moment)
                    if step % 64 == 0:
                        networks.flush_to_zero(stack.parameters, first_moment)
                weights[epoch] = stack.parameters
        fraction = cell_indices.shape[1] / stack.cases
        return (
            (fraction * weights[:, i], fraction * moments[:, i], epochs * len(batches))
            for i in range(len(workers))
        )

    def finish_leg(self, weights: np.ndarray, moments: np.ndarray, _steps: int) -> None:
        """Finish a round by applying the summed worker results and dropping networks that have stopped."""
        for parameters in weights:
            if any(run.going for run in self.active):
                self._record(parameters)
        is_active = np.array([run.going for run in self.active])
        self.stack.hold(weights[-1, is_active], self.stack.decay[is_active])
        self.active, self.moments = (
            list(itertools.compress(self.active, is_active)),
            moments[:, is_active],
        )
        self.epochs += len(weights)

    def results(self) -> list[FitResult | Exception]:
        return [run.result() for run in self.runs]

    def _record(self, parameters: np.ndarray) -> None:
        with np.errstate(all="ignore"):
            for run, loss, scores in zip(
                self.active, *self.stack.holding(parameters).assess()
            ):
                if run.going:
                    run.record(float(loss), scores, self.withheld)


MLP = ClassifierFamily(
    Training,
    setting_schema=(
        "layers array<int>, activation string, solver string, alpha double, rate double, batch int, momentum double, "
        "early_stopping boolean, max_epochs int, snapshot_every int, penalty_cases int"
    ),
    size_name="iterations",
    detail_schema="losses array<double>, snapshots array<array<double>>",
    stack_key=lambda setting: setting._replace(alpha=None, rate=None, momentum=None),
)
