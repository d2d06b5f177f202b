"""Cross-validated grid search over a chain of named steps. A grid can replace steps, skip them or set their parameters.

All trials and folds are fitted together, one step at a time. Trials with a common prefix share the fitted steps of
that prefix, and a single pass computes a statistic for every fit that needs it. Moments are propagated analytically
through scalings and projections, and these steps are fused with a linear model into one matrix. The number of passes
therefore depends on the length of the chain rather than the size of the grid.
"""

import itertools
import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, fields, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foldwise.models.order_statistics import feature_extremes, feature_quartiles
from foldwise.models.shards import (
    DataSplit,
    Shards,
    TrainingRows,
    measure_features,
    unchanged,
)
from foldwise.models.steps import StepInputs, Passthrough, Step
from foldwise.models.validation import places, score_fits
from foldwise.operators.features import AffineMap, apply_model
from foldwise.operators.moments import Moments, merge_moments
from foldwise.runtime import create_small_dataframe, stage

log = logging.getLogger(__name__)

PASSTHROUGH = "passthrough"
Chain = Mapping[str, Step | str]
ParamGrid = Mapping[str, Sequence] | Sequence[Mapping[str, Sequence]]


def configure_chain(chain: Chain, overrides: Mapping[str, object]) -> dict[str, Step]:
    """Return a copy of the chain, first replacing steps by name and then applying ``step__parameter`` overrides."""
    steps = {name: overrides.get(name, step) for name, step in chain.items()}
    steps = {
        name: Passthrough() if step == PASSTHROUGH else step
        for name, step in steps.items()
    }
    if invalid_names := [
        name for name, step in steps.items() if not isinstance(step, Step)
    ]:
        raise ValueError(
            f"Neither a step nor {PASSTHROUGH}: {', '.join(invalid_names)}"
        )
    for key, value in overrides.items():
        name, _, parameter = key.partition("__")
        if name not in steps:
            raise ValueError(f"The chain has no step {name}.")
        if parameter and parameter not in _get_parameters(steps[name]):
            raise ValueError(
                f"Step {name} is {steps[name].label}, which has no parameter {parameter}."
            )
        steps[name] = (
            replace(steps[name], **{parameter: value}) if parameter else steps[name]
        )
    return steps


def _get_parameters(step: Step) -> dict[str, object]:
    return {field.name: getattr(step, field.name) for field in fields(step)}


@dataclass(frozen=True)
class FittedChain:
    """Matrix transforms applied in sequence. Consecutive affine transforms are fused."""

    functions: tuple[Callable, ...] = ()

    def __call__(self, x: np.ndarray) -> np.ndarray:
        for transform in self.functions:
            x = transform(x)
        return x

    def then(self, transform: Callable) -> "FittedChain":
        head, tail = self.split()
        if tail and isinstance(transform, AffineMap):
            fused = AffineMap(
                tail.centre, tail.weights @ transform.weights, transform(tail.offset)
            )
            return FittedChain((*head.functions, fused))
        return FittedChain((*self.functions, transform))

    def split(self) -> tuple["FittedChain", AffineMap | None]:
        """Split the chain into its prefix and its trailing affine transform, or None if it has none."""
        if self.functions and isinstance(self.functions[-1], AffineMap):
            return FittedChain(self.functions[:-1]), self.functions[-1]
        return self, None


@dataclass(frozen=True, eq=False)
class _Reached:
    """A chain prefix fitted on the rows in ``groups``, together with the inputs for the next step."""

    groups: tuple[int, ...]
    chain: FittedChain
    inputs: StepInputs

    def through(self, step: Step) -> "_Reached":
        if (transform := step.fit(self.inputs)) is unchanged:
            return self
        with np.errstate(all="ignore"):
            outputs = StepInputs(transform(np.ones((1, self.inputs.width))).shape[1])
        if isinstance(transform, AffineMap) and (moments := self.inputs.moments):
            width = self.inputs.width
            scatter = moments.scatter
            for _ in range(2):
                scatter = np.hstack(
                    [scatter[:, :width] @ transform.weights, scatter[:, width:]]
                ).T
            mean = np.append(transform(moments.mean[:width]), moments.mean[width:])
            outputs.moments = Moments(moments.count, mean, scatter)
        return _Reached(self.groups, self.chain.then(transform), outputs)

    def as_rows(self, rows: TrainingRows) -> TrainingRows:
        roles = replace(
            rows.roles,
            inputs=tuple(f"_feature{idx}" for idx in range(self.inputs.width)),
        )
        train_df = rows.frame.filter(rows.frame["_group"].isin(*self.groups))
        return TrainingRows(
            stage(
                roles.select(
                    apply_model(train_df, rows.roles.inputs, roles.inputs, self.chain)
                )
            ),
            roles,
        )


def _compute_statistic(
    shards: Shards, statistic: str, prefixes: Sequence[_Reached]
) -> list:
    requests = [(prefix.groups, prefix.chain) for prefix in prefixes]
    log.info("Measuring the %s of %d fits", statistic, len(requests))
    match statistic:
        case "moments":
            return [
                Moments(*state)
                for state in shards.total(
                    measure_features, requests, merge=merge_moments
                )
            ]
        case "extremes":
            return feature_extremes(shards, requests)
        case "quartiles":
            return feature_quartiles(
                shards, requests, [prefix.inputs.width for prefix in prefixes]
            )
    return [prefix.as_rows(shards.rows) for prefix in prefixes]


def fit_multiple(
    shards: Shards, fits: Sequence[tuple[DataSplit, tuple[Step, ...]]]
) -> list[FittedChain]:
    """Fit equal-length chains on their splits' training rows, fitting each step on the previous step's output."""
    width = len(shards.rows.roles.inputs)
    empty_prefixes = {
        split.fitted: _Reached(split.fitted, FittedChain(), StepInputs(width))
        for split, _ in fits
    }
    prefixes = [empty_prefixes[split.fitted] for split, _ in fits]
    for steps in zip(*(chain for _, chain in fits), strict=True):
        unique_pairs = dict.fromkeys(zip(prefixes, steps))
        for statistic in sorted({step.needs for step in steps} - {None}):
            required_for = dict.fromkeys(
                prefix for prefix, step in unique_pairs if step.needs == statistic
            )
            if uncached := [
                prefix
                for prefix in required_for
                if getattr(prefix.inputs, statistic) is None
            ]:
                for prefix, value in zip(
                    uncached, _compute_statistic(shards, statistic, uncached)
                ):
                    setattr(prefix.inputs, statistic, value)
        next_prefixes = {
            (prefix, step): prefix.through(step) for prefix, step in unique_pairs
        }
        prefixes = [next_prefixes[pair] for pair in zip(prefixes, steps)]
    return [prefix.chain for prefix in prefixes]


def _stack_chain_outputs(
    x: np.ndarray, head: FittedChain, tails: AffineMap | None, targets: int
) -> np.ndarray:
    outputs = np.array(head(x)) if tails is None else tails(head(x))
    return outputs.reshape(len(x), targets, -1)


def _score(shards: Shards, fits: Sequence[tuple[DataSplit, FittedChain]]) -> np.ndarray:
    """Return mean Euclidean errors indexed by ``[train/validation, fit]``.

    Chains that differ only in their trailing affine transform are evaluated in a single matrix product.
    """
    fits_by_prefix = defaultdict(list)
    batches_by_size = defaultdict(list)
    errors = np.empty((2, len(fits)))
    for idx, (split, chain) in enumerate(fits):
        head, tail = chain.split()
        fits_by_prefix[split, tuple(map(id, head.functions)) if tail else idx].append(
            idx
        )
    for fit_indices in fits_by_prefix.values():
        split, chain = fits[fit_indices[0]]
        head, affine = chain.split()
        if affine:
            tails = [fits[idx][1].split()[1] for idx in fit_indices]
            weights = np.stack([tail.weights for tail in tails], axis=2).reshape(
                len(affine.centre), -1
            )
            affine = AffineMap(
                affine.centre,
                weights,
                np.column_stack([tail(affine.centre) for tail in tails]).ravel(),
            )
        model = partial(
            _stack_chain_outputs,
            head=head,
            tails=affine,
            targets=len(shards.rows.roles.targets),
        )
        batches_by_size[len(fit_indices)].append((fit_indices, (split, model)))
    for batches in batches_by_size.values():
        fit_indices, models = zip(*batches)
        errors[:, np.array(fit_indices)] = [
            metrics.mee for metrics in score_fits(shards, models)
        ]
    return errors


class StepSearch:
    """Grid search over a ``chain`` of steps, the last of which predicts the targets.

    A ``grid`` maps step names to replacement steps, or ``step__parameter`` keys to values. The trials are the
    Cartesian product of its entries, with the last entry varying fastest; a list of grids is expanded in order.
    Anything a trial does not override keeps its value from the chain.
    """

    def __init__(self, chain: Chain, grid: ParamGrid):
        subgrids = [grid] if isinstance(grid, Mapping) else grid
        self.chain = chain
        self.changes = [
            dict(zip(subgrid, values))
            for subgrid in subgrids
            for values in itertools.product(*subgrid.values())
        ]
        self.trials = [configure_chain(chain, overrides) for overrides in self.changes]
        if not self.trials or not chain:
            raise ValueError("A search needs at least one step and one trial.")

    def cross_validate(self, rows: TrainingRows) -> np.ndarray:
        """Return mean Euclidean errors indexed by ``[train/validation, trial]``, averaged over the folds."""
        fits = [
            (split, tuple(trial.values()))
            for split in rows.folds()
            for trial in self.trials
        ]
        with Shards(rows, len(rows.folds())) as shards:
            chains = fit_multiple(shards, fits)
            errors = _score(
                shards, [(split, chain) for (split, _), chain in zip(fits, chains)]
            )
        return errors.reshape(2, -1, len(self.trials)).mean(axis=1)

    def fit(self, rows: TrainingRows, trial_idx: int) -> FittedChain:
        """Fit the chain of the trial at zero-based index ``trial_idx`` on all rows."""
        with Shards(rows) as shards:
            return fit_multiple(
                shards, [(rows.everything(), tuple(self.trials[trial_idx].values()))]
            )[0]

    def table(self, spark: SparkSession, errors: np.ndarray) -> DataFrame:
        """Return a DataFrame with each trial's errors and rank.

        ``place`` ranks trials by validation error rounded to six decimals, breaking ties by trial order. The
        ``changes`` map holds the trial's parameter overrides, and ``settings`` merges them over the labels and
        default parameters of all its steps.
        """

        def describe_trial(
            trial: dict[str, Step], overrides: dict
        ) -> list[list[tuple[str, str]]]:
            param_overrides = {
                key: value for key, value in overrides.items() if "__" in key
            }
            steps = configure_chain(
                self.chain,
                {
                    key: step
                    for key, step in overrides.items()
                    if key not in param_overrides
                },
            )
            defaults = {
                f"{name}__{key}": value
                for name in steps
                for key, value in _get_parameters(steps[name]).items()
            }
            maps = (
                {name: step.label for name, step in trial.items()},
                defaults,
                param_overrides,
            )
            return [
                [
                    (key, getattr(value, "__name__", str(value)))
                    for key, value in mapping.items()
                ]
                for mapping in maps
            ]

        results = zip(
            map(describe_trial, self.trials, self.changes), places(errors[1]), *errors
        )
        rows = (
            (trial_number, *maps, *metrics)
            for trial_number, (maps, *metrics) in enumerate(results, start=1)
        )
        maps = ", ".join(
            f"{name} map<string, string>" for name in ("labels", "defaults", "changes")
        )
        settings_expr = "map_concat(labels, map_zip_with(defaults, changes, (key, usual, own) -> coalesce(own, usual)))"
        return create_small_dataframe(
            spark,
            rows,
            f"trial int, {maps}, place int, train_mee double, cv_mee double",
        ).selectExpr(
            "place",
            "trial",
            "changes",
            f"{settings_expr} AS settings",
            "train_mee",
            "cv_mee",
            "cv_mee - train_mee AS gap",
        )
