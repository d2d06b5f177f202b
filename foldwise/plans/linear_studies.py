"""Grid searches over linear model families. Each grid needs one pass for fitting and one for scoring."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.expressions import schema_fragment
from foldwise.models import linear_search
from foldwise.models.linear import LinearSetting, linear_grid
from foldwise.models.linear_search import SETTING_SCHEMA, LinearSearch, ResumableSearch
from foldwise.models.shards import Shards, TrainingRows
from foldwise.models.validation import places, r_squared, rank_trials
from foldwise.operators.moments import Moments
from foldwise.operators.regression_metrics import error_bounds, with_error
from foldwise.plans.regression import (
    DEVELOPMENT_FIT,
    FINAL_FIT,
    Experiment,
    with_literal_columns,
)
from foldwise.runtime import run_concurrently, create_small_dataframe
from foldwise.sources.csv_exports import write_submission
from foldwise.sources.outputs import Output
from foldwise.sources.tables import (
    INPUTS,
    MEASUREMENT_ROLES,
    PREDICTIONS,
    read_blind_samples,
    read_invalid_blind_samples,
)

# Hyperparameter grids: 136 settings for the standard search and 865 for the wide search.
GRID = linear_grid(
    components=(12, 4, 6, 8),
    ridge_alphas=(0.01, 0.1, 1, 10, 50, 100, 500, 1000),
    lasso_alphas=(0.001, 0.01, 0.1, 1, 10),
    net_alphas=(0.001, 0.01, 0.1, 1, 10),
    l1_shares=(0.1, 0.5, 0.9, 0.99),
)
WIDE_GRID = linear_grid(
    components=(12, 2, 4, 6, 8),
    ridge_alphas=(
        0.001,
        0.01,
        0.1,
        0.5,
        1,
        5,
        10,
        50,
        100,
        200,
        500,
        1000,
        2000,
        5000,
        10000,
    ),
    lasso_alphas=(
        0.0001,
        0.001,
        0.005,
        0.01,
        0.05,
        0.1,
        0.5,
        1,
        5,
        10,
        50,
        100,
        200,
        500,
    ),
    net_alphas=(0.0001, 0.001, 0.005, 0.01, 0.05, 0.1, 0.5, 1, 5, 10, 50, 100, 200),
    l1_shares=(0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99),
)

NUM_EXTRA_CANDIDATES = 10
NUM_FINALISTS = 6
TRIAL_SCHEMA = f"{SETTING_SCHEMA}, train_mse double, train_mee double, mse double, mee double, gap double"
FINALIST_SCHEMA = f"place int, kind string, {SETTING_SCHEMA}, mse double, mee double, gap double, score double"


def linear_search_and_submit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grid: Sequence[LinearSetting] = GRID,
) -> DataFrame:
    """Cross-validate a linear grid, test the best model, refit it on all rows and predict the blind samples.

    Writes ``set_aside``, ``blind_set_aside``, the ranked ``trials``, the best model's ``report``, ``preview`` and
    ``learning_curve``, and the CSV ``submission``. Returns the blind predictions with the best model's family,
    component count and errors.
    """
    experiment = Experiment.of_labelled(spark, data_dir)
    if not (folds := experiment.all_rows.folds()):
        summary_schema = "family string, components int, cv_mee double, test_mee double"
        return experiment.too_small(
            output,
            f"sample_id bigint, {schema_fragment(PREDICTIONS)}, {summary_schema}",
        )
    with Shards(experiment.all_rows) as shards:
        search = LinearSearch(shards)
        train_metrics, holdout_metrics = search.score([*folds, DEVELOPMENT_FIT], grid)
    train_mee = train_metrics.mee[:-1].mean(axis=0)
    cv_mee = holdout_metrics.mee[:-1].mean(axis=0)
    test_mee = holdout_metrics.mee[-1]
    best_idx = rank_trials(cv_mee)[0]
    best_setting = grid[best_idx]
    development_model, final_model = (
        search.fit(split, [best_setting]).affine()
        for split in (DEVELOPMENT_FIT, FINAL_FIT)
    )
    scored_df = development_model.transform(experiment.samples, INPUTS, PREDICTIONS)
    submission_df = final_model.transform(
        read_blind_samples(spark, data_dir), INPUTS, PREDICTIONS
    ).select("sample_id", *PREDICTIONS)
    trial_rows = sorted(
        zip(places(cv_mee), *zip(*grid), train_mee, cv_mee, cv_mee - train_mee)
    )
    tables = {
        "set_aside": experiment.set_aside,
        "blind_set_aside": read_invalid_blind_samples(spark, data_dir),
        "trials": create_small_dataframe(
            spark,
            trial_rows,
            f"place int, {SETTING_SCHEMA}, {schema_fragment(['train_mee', 'cv_mee', 'gap'])}",
        ),
        "report": experiment.report(
            scored_df, setting=repr(best_setting), cv_mee=cv_mee[best_idx]
        ),
        "preview": with_error(
            scored_df.filter("split = 'test'").orderBy("sample_id").limit(10),
            MEASUREMENT_ROLES,
        ),
        "learning_curve": lambda: linear_search.cross_validated_curve(
            experiment.development, MEASUREMENT_ROLES, [best_setting]
        ),
    }
    with Output(spark, output).publish() as version:
        submission_path = version.path("submission")
        run_concurrently(
            spark,
            lambda: version.save_all(**tables),
            lambda: write_submission(submission_df, submission_path),
        )
    errors = {"cv_mee": cv_mee[best_idx], "test_mee": test_mee[best_idx]}
    return with_literal_columns(
        submission_df,
        family=best_setting.family,
        components=best_setting.components,
        **errors,
    )


def resumable_linear_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grid: Sequence[LinearSetting] = GRID,
) -> DataFrame:
    """Cross-validate a linear grid on all labelled rows, save the trials to a table and return them ranked.

    Rerunning with the same ``output`` after an interruption computes only the missing trials.
    """
    training_rows = TrainingRows(
        Experiment.of_labelled(spark, data_dir).samples, MEASUREMENT_ROLES, "fold"
    )
    search = ResumableSearch(training_rows, grid, Output(spark, output))
    list(search.run())
    return search.ranked()


def _candidates(
    grid: Sequence[LinearSetting], mse: np.ndarray, mee: np.ndarray, gap: np.ndarray
) -> dict[str, list]:
    """Select the lowest-MSE setting per family and the settings with the lowest overfitting gap plus MEE.

    Both lists are in grid order, which is used to break ties.
    """
    best_by_family = {}
    for trial_idx in rank_trials(mse):
        best_by_family.setdefault(grid[trial_idx].family, trial_idx)
    indices_by_kind = {
        "winner": best_by_family.values(),
        "wildcard": rank_trials(gap + mee)[:NUM_EXTRA_CANDIDATES],
    }
    return {
        kind: [grid[trial_idx] for trial_idx in sorted(indices)]
        for kind, indices in indices_by_kind.items()
    }


def _rescore(search: LinearSearch, candidates: dict[str, list]) -> list[tuple]:
    """Rank the candidates on the test set, returning ``FINALIST_SCHEMA`` rows with MAE and R-squared appended."""
    kinds, settings = zip(
        *(
            (kind, setting)
            for kind, kind_settings in candidates.items()
            for setting in kind_settings
        )
    )
    train_metrics, test_metrics = search.score([DEVELOPMENT_FIT], settings)
    gap = test_metrics.mse[0] - train_metrics.mse[0]
    score = test_metrics.mse[0] + 0.3 * test_metrics.mee[0] + 0.5 * gap
    r2 = r_squared(
        test_metrics.target_mse[0],
        Moments.of_groups(search.by_group, DEVELOPMENT_FIT.held_out),
    )
    return sorted(
        zip(
            places(score),
            kinds,
            *zip(*settings),
            test_metrics.mse[0],
            test_metrics.mee[0],
            gap,
            score,
            test_metrics.mae[0],
            r2,
        )
    )


def linear_finalists_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grid: Sequence[LinearSetting] = WIDE_GRID,
) -> DataFrame:
    """Cross-validate a wide linear grid, rescore the candidates on the test set and return the top six.

    Candidates are the lowest-MSE setting per family and the ten settings with the lowest overfitting gap plus MEE.
    Writes ``set_aside``, ``trials``, ``candidates``, the targets' ``error_bounds`` and the ``learning_curves`` of
    each family's best setting.
    """
    experiment = Experiment.of_labelled(spark, data_dir)
    if not (folds := experiment.all_rows.folds()):
        return experiment.too_small(output, FINALIST_SCHEMA)
    with Shards(experiment.all_rows) as shards:
        search = LinearSearch(shards)
        train_metrics, holdout_metrics = search.score(folds, grid)
        train_mse, train_mee, mse, mee = np.mean(
            [
                train_metrics.mse,
                train_metrics.mee,
                holdout_metrics.mse,
                holdout_metrics.mee,
            ],
            axis=1,
        )
        candidates = _candidates(grid, mse, mee, mse - train_mse)
        ranked_df = create_small_dataframe(
            spark,
            _rescore(search, candidates),
            f"{FINALIST_SCHEMA}, mae double, r2 double",
        )
    trial_rows = zip(*zip(*grid), train_mse, train_mee, mse, mee, mse - train_mse)
    Output(spark, output).save_all(
        set_aside=experiment.set_aside,
        trials=create_small_dataframe(spark, trial_rows, TRIAL_SCHEMA),
        candidates=ranked_df,
        error_bounds=lambda: error_bounds(experiment.samples, MEASUREMENT_ROLES),
        learning_curves=lambda: linear_search.holdout_curve(
            experiment.samples, MEASUREMENT_ROLES, candidates["winner"]
        ),
    )
    return ranked_df.filter(f"place <= {NUM_FINALISTS}").drop("mae", "r2")
