"""Cross-validation, learning curves and resumable grid searches for linear models."""

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from foldwise.functions.arrays import chunk_slices
from foldwise.functions.expressions import (
    digest,
    bucket_index,
    join_column_names,
    quoted,
    uniform,
)
from foldwise.models.linear import LinearModels, LinearSetting, fit_linear
from foldwise.models.shards import DataSplit, Shards, TrainingRows
from foldwise.models.validation import (
    LEARNING_CURVE_STEPS,
    CurveCuts,
    ErrorMetrics,
    places,
    score_fits,
)
from foldwise.operators.moments import Moments, grouped_moments
from foldwise.operators.ordering import Ordered
from foldwise.roles import ColumnRoles
from foldwise.runtime import SEED, create_small_dataframe
from foldwise.sources.outputs import KeyedTable, Output

SETTING_SCHEMA = "family string, alpha double, r double, components int"
CURVE_SCHEMA = "family string, tenth int, train_rows bigint, train_mse double, validation_mse double"


class LinearSearch:
    """Fits linear models to any split of the shards' groups from precomputed moments, and scores them in one pass."""

    def __init__(self, shards: Shards):
        self.shards = shards
        self.by_group = shards.moments_by_group()

    def fit(self, split: DataSplit, settings: Sequence[LinearSetting]) -> LinearModels:
        return fit_linear(
            Moments.of_groups(self.by_group, split.fitted),
            len(self.shards.rows.roles.inputs),
            settings,
        )

    def score(
        self, splits: Sequence[DataSplit], settings: Sequence[LinearSetting]
    ) -> tuple[ErrorMetrics, ErrorMetrics]:
        """Return the training and validation errors for every split and setting."""
        fits = [(split, self.fit(split, settings)) for split in splits]
        return score_fits(self.shards, fits, chunk_rows=max(32, 2**14 // len(settings)))


def _evaluate_learning_curve(
    ordered: Ordered,
    bucket_sql: str,
    points: Sequence[tuple],
    roles: ColumnRoles,
    settings: Sequence,
) -> DataFrame:
    """Evaluate ``points`` from per-bucket moments. ``bucket_sql`` maps a row's ``_number`` to its bucket."""
    moments_by_bucket = grouped_moments(
        ordered.numbered("_number"), roles.values, bucket_sql
    )

    def evaluate_split(split: DataSplit) -> list[np.ndarray]:
        train, validation = (
            Moments.of_groups(moments_by_bucket, groups)
            for groups in (split.fitted, split.held_out)
        )
        models = fit_linear(train, len(roles.inputs), settings)
        return [models.mse(train).mean(axis=0), models.mse(validation).mean(axis=0)]

    rows = (
        (setting.family, tenth, size, *errors)
        for tenth, size, splits in points
        for setting, *errors in zip(
            settings, *np.mean([evaluate_split(split) for split in splits], axis=0)
        )
    )
    return create_small_dataframe(ordered.frame.sparkSession, rows, CURVE_SCHEMA)


def cross_validated_curve(
    samples: DataFrame, roles: ColumnRoles, settings: Sequence[LinearSetting]
) -> DataFrame:
    """Compute mean squared errors at ten training sizes, averaged over five folds of consecutive ids."""
    ordered = Ordered.by_range(roles.select(samples), [], [quoted(roles.id)])
    splits = CurveCuts.over(ordered.frame.count())
    return _evaluate_learning_curve(
        ordered, splits.group_sql("_number - 1"), splits.points, roles, settings
    )


def holdout_curve(
    samples: DataFrame,
    roles: ColumnRoles,
    settings: Sequence[LinearSetting],
    min_rows: int = 10,
) -> DataFrame:
    """Compute a learning curve on nested random subsets of the development split, scored on the full test split."""
    ordered = Ordered.by_range(
        samples,
        ["split"],
        [uniform(digest("shuffle", SEED, roles.id)), quoted(roles.id)],
    )
    development_count = ordered.frame.filter("split = 'development'").count()
    sizes = {tenth: development_count * tenth // 10 for tenth in LEARNING_CURVE_STEPS}
    bucket_sql = (
        f"if(split = 'test', -1, {bucket_index('_number - 1', list(sizes.values()))})"
    )
    points = [
        (tenth, size, [DataSplit(tuple(range(tenth)), (-1,))])
        for tenth, size in sizes.items()
        if size >= min_rows
    ]
    return _evaluate_learning_curve(ordered, bucket_sql, points, roles, settings)


class ResumableSearch:
    """A cross-validated grid search that checkpoints its results after each batch of trials.

    Trials are stored under a fingerprint of the rows, their folds and the grid, so a search never reuses
    results from a different one.
    """

    SCHEMA = f"trial int, {SETTING_SCHEMA}, cv_mee double, train_mee double"

    def __init__(
        self, rows: TrainingRows, grid: Sequence[LinearSetting], output: Output
    ):
        self.rows, self.grid = rows, grid
        checksum = rows.frame.selectExpr(
            f"bit_xor(xxhash64({join_column_names(rows.frame.columns)}))"
        ).first()[0]
        fingerprint = hashlib.sha256(
            repr((rows.roles, rows.count(), checksum, list(grid))).encode()
        ).hexdigest()
        self.store = KeyedTable(
            output.child(f"search-{fingerprint[:20]}"),
            self.SCHEMA,
            ["trial"],
            revision="trial",
        )

    def run(self, batch_trials: int = 48) -> Iterator[list[int]]:
        """Run the pending trials, yielding each batch's trial numbers once its results are written."""
        completed = {trial for (trial,) in self.store.read().select("trial").collect()}
        pending = [
            trial for trial in range(1, len(self.grid) + 1) if trial not in completed
        ]
        if not (pending and self.rows.folds()):
            return
        with Shards(self.rows) as shards:
            search = LinearSearch(shards)
            for trials in (
                pending[batch_slice]
                for batch_slice in chunk_slices(len(pending), batch_trials)
            ):
                settings = [self.grid[trial - 1] for trial in trials]
                train_mee, cv_mee = (
                    metrics.mee.mean(axis=0)
                    for metrics in search.score(self.rows.folds(), settings)
                )
                results = zip(trials, *zip(*settings), cv_mee, train_mee)
                self.store.put(
                    create_small_dataframe(
                        self.store.output.spark, results, self.SCHEMA
                    )
                )
                yield trials

    def ranked(self) -> DataFrame:
        """Return the stored trials, at most one per grid setting, with their rank in the ``place`` column."""
        trials = sorted(self.store.read().collect())
        ranked = (
            (*trial, rank)
            for trial, rank in zip(trials, places([trial.cv_mee for trial in trials]))
        )
        return create_small_dataframe(
            self.store.output.spark, ranked, f"{self.SCHEMA}, place int"
        )
