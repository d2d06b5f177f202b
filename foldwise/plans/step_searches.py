"""Joint grid search over all steps of a regression pipeline."""

from numbers import Real

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.expressions import distance, number, quoted, text
from foldwise.models.step_search import PASSTHROUGH, Chain, ParamGrid, StepSearch
from foldwise.models.steps import (
    MinMaxScaler,
    Polynomial,
    PCA,
    Ridge,
    RobustScaler,
    StandardScaler,
)
from foldwise.models.validation import rank_trials
from foldwise.plans.regression import Experiment
from foldwise.sources.outputs import Output

PIPELINE_STEPS = {
    "poly": Polynomial(),
    "scaler": StandardScaler(),
    "pca": PCA(),
    "model": Ridge(),
}
GRID = {
    "poly": [PASSTHROUGH, Polynomial(degree=2)],
    "scaler": [PASSTHROUGH, StandardScaler(), RobustScaler(), MinMaxScaler()],
    "pca": [PASSTHROUGH, PCA(4), PCA(6), PCA(8)],
    "model__alpha": [0.01, 0.1, 1.0, 10.0, 50.0, 100.0, 500.0, 1000.0],
}


def _grid_param_columns(search: StepSearch) -> list[str]:
    """Build a SQL expression per grid key, aliased to its step or parameter name, or to the full key if ambiguous."""
    keys = list(dict.fromkeys(key for overrides in search.changes for key in overrides))
    short_names = [key.rpartition("__")[2] for key in keys]
    select_exprs = []
    for key, name in zip(keys, short_names):
        values = [overrides[key] for overrides in search.changes if key in overrides]
        is_numeric = all(
            isinstance(value, Real) and not isinstance(value, bool) for value in values
        )
        value = f"try_cast(try_element_at(settings, {text(key)}) AS {'double' if is_numeric else 'string'})"
        select_exprs.append(
            f"{value} AS {quoted(name if short_names.count(name) == 1 else key)}"
        )
    return select_exprs


def run_step_search(
    experiment: Experiment, search: StepSearch, output: str | None = None
) -> DataFrame:
    """Return each trial's ``cv_mee``, flagging the best as ``chosen`` and adding its ``test_mee`` after refitting.

    Returns no trials if any fold is empty.
    """
    training_rows = experiment.development_rows
    roles = experiment.roles
    errors = np.empty((2, 0))
    test_mee = None
    if len(training_rows.folds()) == training_rows.fold_count:
        errors = search.cross_validate(training_rows)
        predictions_df = experiment.predict(
            experiment.test, search.fit(training_rows, rank_trials(errors[1])[0])
        )
        (test_mee,) = predictions_df.selectExpr(
            f"avg({distance(roles.targets, roles.predictions)})"
        ).first()
    trials_df = search.table(experiment.spark, errors)
    Output(experiment.spark, output).save_all(
        set_aside=experiment.set_aside, trials=trials_df
    )
    result_exprs = (
        "cv_mee",
        "place = 1 AS chosen",
        f"if(place = 1, {number(test_mee)}, NULL) AS test_mee",
    )
    return trials_df.selectExpr(*_grid_param_columns(search), *result_exprs)


def step_search_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    chain: Chain = PIPELINE_STEPS,
    grid: ParamGrid = GRID,
) -> DataFrame:
    """Cross-validate 256 combinations of polynomial expansion, scaling, PCA and ridge, then refit and test the best.

    Any step may be skipped; see ``StepSearch`` for custom pipelines and grids. Writes ``set_aside`` and the ranked
    ``trials`` with their full settings, training error, validation error and generalisation gap.
    """
    return run_step_search(
        Experiment.of_labelled(spark, data_dir), StepSearch(chain, grid), output
    )
