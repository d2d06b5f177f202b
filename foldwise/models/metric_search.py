"""Cross-validated grid search with user-supplied transforms, regressors and metrics."""

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from foldwise.functions.expressions import join_column_names, quoted, text
from foldwise.models.validation import places
from foldwise.roles import ColumnRoles
from foldwise.runtime import run_concurrently, materialise, stage

GROUP_KEYS = ("transform", "regressor", "held_out", "fold")


class Metric(NamedTuple):
    """An evaluation metric. ``measure(predictions, keys)`` returns the grouping ``keys`` plus one score column."""

    measure: Callable[[DataFrame, Sequence[str]], DataFrame]
    larger_is_better: bool = False


class Trial(NamedTuple):
    """Scores for a transform and regressor index on one metric. Only the best trial (``place`` 1) has a test score."""

    metric: str
    transform: str
    regressor: int
    place: int
    train_score: float
    cv_score: float
    test_score: float | None = None


@dataclass(frozen=True)
class MetricSearch:
    """Grid search over ``transforms`` and ``regressors``, both ``pyspark.ml`` estimators.

    Regressors add the prediction columns. Each transform is fitted once per fold and shared by all regressors,
    and all metrics are evaluated on the same predictions.
    """

    roles: ColumnRoles
    transforms: Mapping[str, Estimator]
    regressors: Sequence[Estimator]
    metrics: Mapping[str, Metric]

    def run(
        self, development_df: DataFrame, folds: Sequence[int], test_df: DataFrame
    ) -> list[Trial]:
        """Cross-validate over the given ``fold`` values, then refit each metric's best model and score ``test_df``."""
        grid = list(itertools.product(self.transforms, range(len(self.regressors))))
        splits = {
            fold: development_df.selectExpr("*", f"fold = {fold} AS held_out")
            for fold in folds
        }
        trials = []
        for name, scores in self._scores(splits, grid).items():
            train, validation = (
                np.array([scores[*setting, held_out] for setting in grid])
                for held_out in (False, True)
            )
            ranks = places(
                -validation if self.metrics[name].larger_is_better else validation
            )
            trials += [
                Trial(name, *setting, *result)
                for setting, *result in zip(grid, ranks, train, validation)
            ]
        combined_df = development_df.selectExpr("*", "false AS held_out").unionByName(
            test_df.selectExpr("*", "true AS held_out")
        )
        refit_scores = self._scores(
            {0: combined_df},
            sorted({trial[1:3] for trial in trials if trial.place == 1}),
        )
        return [
            (
                trial._replace(
                    test_score=refit_scores[trial.metric].get((*trial[1:3], True))
                )
                if trial.place == 1
                else trial
            )
            for trial in trials
        ]

    def _scores(
        self, splits: Mapping[int, DataFrame], grid: Sequence[tuple[str, int]]
    ) -> dict[str, dict]:
        """Return each metric's mean score across splits, keyed by ``(transform, regressor, held_out)``."""
        spark = next(iter(splits.values())).sparkSession
        fit_tasks = (
            partial(
                self._predict,
                df,
                fold,
                transform,
                [regressor for _, regressor in settings],
            )
            for fold, df in splits.items()
            for transform, settings in itertools.groupby(
                grid, lambda setting: setting[0]
            )
        )
        predictions_df = reduce(DataFrame.union, run_concurrently(spark, *fit_tasks))

        def evaluate(metric: Metric) -> dict:
            scores_df = metric.measure(predictions_df, GROUP_KEYS)
            (score_col,) = scores_df.drop(*GROUP_KEYS).columns
            return {
                tuple(key): mean
                for *key, mean in scores_df.groupBy(*GROUP_KEYS[:-1])
                .avg(score_col)
                .collect()
            }

        return dict(
            zip(
                self.metrics,
                run_concurrently(
                    spark,
                    *(partial(evaluate, metric) for metric in self.metrics.values()),
                ),
            )
        )

    def _predict(
        self, df: DataFrame, fold: int, transform: str, regressor_indices: Sequence[int]
    ) -> DataFrame:
        """Fit the transform once, fit each regressor on its output, and return the staged predictions."""
        features_df = (
            self.transforms[transform].fit(df.filter("NOT held_out")).transform(df)
        )
        scored_df = features_df = materialise(features_df)
        for index in regressor_indices:
            predictions_df = (
                self.regressors[index]
                .fit(features_df.filter("NOT held_out"))
                .transform(scored_df)
            )
            struct_expr = f"struct({index} AS regressor, {join_column_names(self.roles.predictions)}) AS _predicted{index}"
            scored_df = predictions_df.selectExpr(
                *map(quoted, scored_df.columns), struct_expr
            )
        unpivot_expr = f"inline(array({join_column_names(f'_predicted{index}' for index in regressor_indices)}))"
        key_exprs = f"{text(transform)} AS transform", "held_out", f"{fold} AS fold"
        return stage(
            scored_df.selectExpr(
                *key_exprs, *map(quoted, self.roles.targets), unpivot_expr
            )
        )
