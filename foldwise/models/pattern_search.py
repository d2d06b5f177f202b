"""Fit, tune and test any classifier that trains on per-pattern counts, for all problems at once."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from foldwise.functions.expressions import number, over
from foldwise.operators.joins import skew_join, broadcast_if_small
from foldwise.operators.patterns import PatternCounts, accuracy, map_problems
from foldwise.roles import CategoricalDomain
from foldwise.runtime import materialise, get_parallelism


class FitResult(NamedTuple):
    """A fitted classifier's per-pattern scores, size metric and model-specific details."""

    scores: np.ndarray
    size: int
    details: tuple


@dataclass(frozen=True)
class ClassifierFamily:
    """The fit function and result schema for a type of classifier.

    ``fit(domain, counts, settings)`` returns one ``FitResult`` per setting. Settings with the same
    ``stack_key`` are fitted in one batch. Label 1 is predicted where the score is above ``threshold``.
    """

    fit: Callable[[CategoricalDomain, np.ndarray, Sequence], list[FitResult]]
    setting_schema: str
    size_name: str
    detail_schema: str
    threshold: float = 0.5
    stack_key: Callable[[tuple], Hashable] = tuple


class TrialBatch(NamedTuple):
    """Settings fitted together, keyed by trial number. For a refit, ``validated`` is the original validation accuracy."""

    settings: dict[int, tuple]
    counts: PatternCounts
    validated: float | None = None

    @property
    def distinct(self) -> list[tuple]:
        return list(dict.fromkeys(self.settings.values()))

    def rows(
        self, fits: Sequence[FitResult | Exception], threshold: float
    ) -> Iterator[tuple]:
        """Yield one result row per trial, given the fit result or exception for each ``distinct`` setting."""
        for trial, setting in self.settings.items():
            if isinstance(fit := fits[self.distinct.index(setting)], Exception):
                yield trial, *setting, *[None] * 6, f"{type(fit).__name__}: {fit}"
            else:
                train, validation, test = (
                    accuracy(fit.scores > threshold, counts) for counts in self.counts
                )
                yield trial, *setting, *fit, train, (
                    validation if self.validated is None else self.validated
                ), test, None


@dataclass(frozen=True)
class PatternSearch:
    """Per-problem grid search for a classifier family. ``problems`` is the materialised output of ``pack_problems``."""

    problems: DataFrame
    domain: CategoricalDomain
    family: ClassifierFamily
    grid: Callable[[str], Sequence[tuple]]
    lanes: int = 8

    def fit_all(self) -> DataFrame:
        """Fit every setting on each problem's ``fit`` split. Return one row per problem and ``trial``, numbered from 1.

        Each row holds the setting, ``scores`` by pattern, the family's size and details, and the accuracy on each
        split. A fit that fails with a numerical error has the message in ``failure`` and null results.
        """
        family = self.family
        grid = self.grid
        num_buckets = self.lanes

        def plan_batches(row: dict, counts: PatternCounts) -> list[TrialBatch]:
            batches = {}
            for trial, setting in enumerate(grid(row["problem"]), start=1):
                batches.setdefault(family.stack_key(setting), {})[trial] = setting
            return [
                TrialBatch(batch, counts)
                for batch in list(batches.values())[row["lane"] :: num_buckets]
            ]

        exploded_df = self.problems.selectExpr(
            "*", f"explode(sequence(0, {num_buckets - 1})) AS lane"
        )
        return self._fit(self._spread(exploded_df, num_buckets), plan_batches)

    def tune(self) -> tuple[DataFrame, DataFrame]:
        """Return all trials ranked by validation accuracy in ``place``, and a refit of each problem's best trial.

        Ties go to the earlier trial. Refits use the full training set, and only they report test accuracy.
        """
        grid = self.grid
        rank_expr = f"row_number() {over(['problem'], ['validation_accuracy DESC NULLS LAST', 'trial'])} AS place"
        trials_df = materialise(
            self.fit_all()
            .drop("scores", "details", "test_accuracy")
            .selectExpr("*", rank_expr)
        )

        def plan_refit(row: dict, counts: PatternCounts) -> list[TrialBatch]:
            best_trial = {row["trial"]: grid(row["problem"])[row["trial"] - 1]}
            return [
                TrialBatch(
                    best_trial,
                    counts._replace(fit=counts.train),
                    row["validation_accuracy"],
                )
            ]

        best_df = trials_df.filter("place = 1").select(
            "problem", "trial", "validation_accuracy"
        )
        return trials_df, materialise(
            self._fit(
                self._spread(self.problems.join(best_df, "problem"), 1), plan_refit
            )
        )

    def pattern_scores(self, fits_df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Return ``score`` and ``predicted`` per fit and ``pattern``, plus the SQL expressions in ``extra_exprs``."""
        scores_df = fits_df.selectExpr(
            "problem", *extra_exprs, "posexplode(scores) AS (pattern, score)"
        )
        return scores_df.selectExpr(
            "*", f"int(score > {number(self.family.threshold)}) AS predicted"
        )

    def score(
        self, samples_df: DataFrame, fits_df: DataFrame, *extra_exprs: str
    ) -> DataFrame:
        """Join ``pattern_scores`` to the samples on problem and pattern."""
        return skew_join(
            samples_df,
            broadcast_if_small(self.pattern_scores(fits_df, *extra_exprs)),
            ["problem", "pattern"],
        )

    def scored_cells(self, fits_df: DataFrame) -> DataFrame:
        """Join scores to each problem's counts ``n`` per split, pattern and label. Reports need only these aggregates."""
        cells_df = self.problems.selectExpr("problem", "inline(cells)")
        return cells_df.join(self.pattern_scores(fits_df), ["problem", "pattern"])

    def _fit(
        self,
        problems_df: DataFrame,
        plan: Callable[[dict, PatternCounts], Iterable[TrialBatch]],
    ) -> DataFrame:
        """Fit the trial batches that ``plan`` returns for each packed row."""
        domain, family = self.domain, self.family

        def fit_batches(row: dict, counts: PatternCounts) -> Iterator[tuple]:
            for batch in plan(row, counts):
                yield from batch.rows(
                    _fit_with_fallback(
                        domain, family, batch.distinct, batch.counts.fit
                    ),
                    family.threshold,
                )

        return map_problems(problems_df, domain, fit_batches, self._schema)

    @property
    def _schema(self) -> str:
        return (
            f"trial int, {self.family.setting_schema}, scores array<double>, {self.family.size_name} int, "
            f"details struct<{self.family.detail_schema}>, "
            "train_accuracy double, validation_accuracy double, test_accuracy double, failure string"
        )

    def _spread(self, df: DataFrame, rows_per_problem: int) -> DataFrame:
        """Repartition a few compute-heavy rows evenly, since AQE would otherwise coalesce them based on byte size."""
        return df.repartition(
            max(
                1,
                min(
                    self.problems.count() * rows_per_problem,
                    8 * get_parallelism(df.sparkSession),
                ),
            )
        )


def _fit_with_fallback(
    domain: CategoricalDomain,
    family: ClassifierFamily,
    settings: Sequence[tuple],
    counts: np.ndarray,
) -> list:
    """Fit settings as a batch. On a numerical error, retry individually and return the exception for any that fail."""
    try:
        with np.errstate(over="raise", invalid="raise", divide="raise"):
            return family.fit(domain, counts, settings)
    except (FloatingPointError, np.linalg.LinAlgError) as error:
        if len(settings) == 1:
            return [error]
        return [
            fit
            for setting in settings
            for fit in _fit_with_fallback(domain, family, [setting], counts)
        ]
