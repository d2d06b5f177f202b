"""Compare feature transforms across linear models, predicting the last input from the others.

Every transform is an affine map of a column subset of one wide feature expansion. One set of moments
per fold therefore defines all 48 designs, and their iterative solvers share passes over the data.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.arrays import monomial_terms, monomials
from foldwise.models.linear import Design, LinearModels, LinearSetting, solve
from foldwise.models.sgd import fit_sgd
from foldwise.models.shards import Block, DataSplit, Shards
from foldwise.models.svr import Tube, fit_svr
from foldwise.models.validation import r_squared, score_fits
from foldwise.operators.moments import Moments
from foldwise.operators.partials import map_on_executors
from foldwise.operators.profiling import unpivot_values
from foldwise.operators.quantiles import column_quartiles
from foldwise.plans.regression import DEVELOPMENT_FIT, Experiment
from foldwise.roles import ColumnRoles
from foldwise.runtime import run_concurrently, create_small_dataframe
from foldwise.sources.outputs import Output
from foldwise.sources.tables import INPUTS, read_table

ROLES = ColumnRoles("sample_id", INPUTS[:-1], INPUTS[-1:])
NUM_INPUTS = len(ROLES.inputs)

TRANSFORMS = (
    "standard",
    "robust",
    "minmax",
    "poly2",
    "poly3",
    "interactions",
    "log",
    "pca10",
)

# (degree, interactions_only) for each polynomial expansion.
EXPANSIONS = {"poly2": (2, False), "poly3": (3, False), "interactions": (2, True)}

# Hyperparameter settings, grouped by solver. For linear SVR, the numeric parameter is the cost C.
DIRECT_SETTINGS = [
    LinearSetting("ols"),
    LinearSetting("bayesian_ridge"),
    *(LinearSetting("ridge", alpha) for alpha in (0.1, 1, 10)),
    *(LinearSetting("lasso", alpha) for alpha in (0.01, 0.05, 0.1, 1)),
    *(
        LinearSetting("elastic_net", *penalty)
        for penalty in itertools.product((0.01, 0.1, 1), (0.1, 0.5, 0.9))
    ),
]
SGD_ALPHAS = (0.0001, 0.001, 0.01)
SVR_COSTS = (0.1, 1, 10)
SETTINGS = [
    *DIRECT_SETTINGS,
    *(LinearSetting("sgd", alpha) for alpha in SGD_ALPHAS),
    *(LinearSetting("linear_svr", cost) for cost in SVR_COSTS),
]

# Untuned hyperparameters for each model.
BASELINES = [
    LinearSetting("ols"),
    LinearSetting("bayesian_ridge"),
    LinearSetting("ridge", 1),
    LinearSetting("lasso", 1),
    LinearSetting("elastic_net", 1, 0.5),
    LinearSetting("sgd", 0.0001),
    LinearSetting("linear_svr", 1),
]

R2_SCHEMA = "r2_train double, r2_validation double, r2_test double"
SCHEMA = f"model string, transform string, {R2_SCHEMA}, gain double"


def _apply_log1p(x: np.ndarray, chosen: np.ndarray | bool = True) -> np.ndarray:
    return np.where(chosen, np.log1p(np.maximum(x, 0)), x)


def _expand_all_features(x: np.ndarray) -> np.ndarray:
    return np.hstack([monomials(x, 3), _apply_log1p(x)])


def _input_extrema(block: Block, cut: DataSplit) -> np.ndarray:
    """Return ``[-min, max]`` of each input over the training rows, so both can be merged with an element-wise max."""
    x = block.x[block.rows(cut.fitted)]
    return np.max([-x, x], axis=1, initial=-np.inf)


def _interquartile_ranges(
    development_df: DataFrame, splits: list[DataSplit]
) -> np.ndarray:
    """Return the exact interquartile ranges of the training rows, indexed by ``[split, input]``."""
    fold_predicates = ", ".join(f"fold IN {split.fitted}" for split in splits)
    train_df = development_df.selectExpr(
        "*", f"posexplode(array({fold_predicates})) AS (cut, used)"
    ).filter("used")
    values_df = unpivot_values(train_df, ROLES.inputs, ["cut"]).selectExpr(
        f"cut * {NUM_INPUTS} + column AS column", "value"
    )
    iqr_rows = sorted(
        column_quartiles(values_df).selectExpr("column", "q3 - q1").collect()
    )
    return np.array(iqr_rows)[:, 1].reshape(len(splits), NUM_INPUTS)


class _TransformFitter:
    """Fits each transform on the training rows of each split."""

    def __init__(self, experiment: Experiment, shards: Shards, splits: list[DataSplit]):
        self.cuts = splits
        self.terms = monomial_terms(NUM_INPUTS, 3)
        self.ends = shards.total(_input_extrema, splits, merge=np.maximum)
        self.by_group, self.spreads = run_concurrently(
            experiment.spark,
            lambda: shards.moments_by_group(_expand_all_features),
            lambda: _interquartile_ranges(experiment.development, splits),
        )

    def learn(self, transform: str, split_index: int) -> tuple[Design, Moments]:
        """Fit ``transform`` on the given split and return the design and the moments of the held-out rows."""
        split = self.cuts[split_index]
        log_mask = self.ends[split_index][0] <= 0
        if transform == "log":
            column_indices, expand = np.arange(NUM_INPUTS) + len(
                self.terms
            ) * log_mask, partial(_apply_log1p, chosen=log_mask)
        else:
            degree, interactions_only = EXPANSIONS.get(transform, (1, False))
            column_indices = [
                self.terms.index(term)
                for term in monomial_terms(NUM_INPUTS, degree, interactions_only)
            ]
            expand = partial(
                monomials, degree=degree, interactions_only=interactions_only
            )
        moments_by_group = {
            group: moments.select([*column_indices, -1])
            for group, moments in self.by_group.items()
        }
        train_moments, held_out_moments = (
            Moments.of_groups(moments_by_group, groups)
            for groups in (split.fitted, split.held_out)
        )
        design = Design.standardised(
            train_moments,
            len(column_indices),
            10 if transform == "pca10" else None,
            expand=expand,
            cut=split,
        )
        if transform in ("robust", "minmax"):
            scale = (
                self.spreads[split_index]
                if transform == "robust"
                else self.ends[split_index].sum(axis=0)
            )
            design = replace(design, basis=np.diag(1 / np.where(scale > 0, scale, 1)))
        return design, held_out_moments


def _fit_all_settings(
    spark: SparkSession, shards: Shards, designs: list[Design]
) -> Iterator[LinearModels]:
    """Fit all ``SETTINGS`` and yield the stacked models for each design."""
    rotated_designs = [design.rotated() for design in designs]
    results_by_solver = run_concurrently(
        spark,
        lambda: map_on_executors(
            spark, partial(solve, settings=DIRECT_SETTINGS), designs
        ),
        lambda: fit_sgd(shards, designs, SGD_ALPHAS),
        lambda: fit_svr(shards, rotated_designs, [Tube(cost) for cost in SVR_COSTS]),
    )
    for design, direct, sgd, svr in zip(designs, *results_by_solver):
        models_by_solver = [
            design.models(direct),
            design.models(sgd.weights, sgd.intercepts),
            svr,
        ]
        weights, offsets = zip(
            *((models.weights, models.offset) for models in models_by_solver)
        )
        yield replace(svr, weights=np.dstack(weights), offset=np.hstack(offsets))


class _Fit(NamedTuple):
    design: Design
    held_out: Moments
    models: LinearModels


class _Scores:
    """R-squared of every setting under one transform. Expects the fold fits first, then the full development fit."""

    def __init__(self, fits: Iterable[_Fit]):
        *fold_fits, self.final = fits
        train_moments = self.final.design.moments
        test_moments = self.final.held_out
        fold_errors = [
            (fit.held_out, fit.models.mse(fit.held_out)) for fit in fold_fits
        ]
        self.fold_average = np.mean(
            [r_squared(mse, moments) for moments, mse in fold_errors], axis=0
        )
        self.train = r_squared(self.final.models.mse(train_moments), train_moments)
        self.pooled = r_squared(
            sum(moments.count * mse for moments, mse in fold_errors)
            / train_moments.count,
            train_moments,
        )
        self.test = r_squared(self.final.models.mse(test_moments), test_moments)

    def of(self, setting: LinearSetting) -> tuple[float, float, float]:
        index = SETTINGS.index(setting)
        return self.train[index], self.pooled[index], self.test[index]

    def best(self, family: str) -> LinearSetting:
        candidates = (setting for setting in SETTINGS if setting.family == family)
        return max(
            candidates, key=lambda setting: self.fold_average[SETTINGS.index(setting)]
        )


def _compare_to_baselines(scores_by_transform: dict[str, _Scores]) -> Iterator[tuple]:
    for baseline in BASELINES:
        baseline_r2 = scores_by_transform["standard"].of(baseline)
        tuned_r2 = {
            transform: scores.of(scores.best(baseline.family))
            for transform, scores in scores_by_transform.items()
        }
        for transform, r2 in ({"baseline": baseline_r2} | tuned_r2).items():
            yield baseline.family, transform, *r2, r2[-1] - baseline_r2[-1]


def transform_sweep_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune seven linear models under eight feature transforms, and report each pair's gain over the untuned model.

    Predicts ``x12`` of the blind samples, with 25% held out for testing. Writes ``set_aside``, ``baselines``
    and ``improvements`` (the pairs with a positive gain). The last two are sorted best first.
    """
    experiment = Experiment(
        read_table(spark, data_dir, "blind_samples"), ROLES, test_share=0.25
    )
    if not experiment.all_rows.folds():
        return experiment.too_small(output, SCHEMA)
    splits = [*experiment.all_rows.folds(), DEVELOPMENT_FIT]
    with Shards(
        experiment.all_rows, len(TRANSFORMS) * len(splits), max_rows=1 << 16
    ) as shards:
        fitter = _TransformFitter(experiment, shards, splits)
        designs, held_out_moments = zip(
            *(fitter.learn(name, i) for name in TRANSFORMS for i in range(len(splits)))
        )
        fits = map(
            _Fit, designs, held_out_moments, _fit_all_settings(spark, shards, designs)
        )
        scores = dict(
            zip(TRANSFORMS, map(_Scores, itertools.batched(fits, len(splits))))
        )
        _, test_metrics = score_fits(
            shards,
            [(DEVELOPMENT_FIT, scores["standard"].final.models)],
            chunk_rows=4096,
        )
    baseline_rows = [
        (
            SETTINGS[i].family,
            *scores["standard"].of(SETTINGS[i]),
            test_metrics.mae[0, i],
            test_metrics.mse[0, i] ** 0.5,
        )
        for i in sorted(
            map(SETTINGS.index, BASELINES), key=lambda i: test_metrics.mse[0, i]
        )
    ]
    comparison_df = create_small_dataframe(spark, _compare_to_baselines(scores), SCHEMA)
    Output(spark, output).save_all(
        set_aside=experiment.set_aside,
        baselines=create_small_dataframe(
            spark,
            baseline_rows,
            f"model string, {R2_SCHEMA}, test_mae double, test_rmse double",
        ),
        improvements=comparison_df.filter("gain > 0").orderBy("gain", ascending=False),
    )
    return comparison_df
