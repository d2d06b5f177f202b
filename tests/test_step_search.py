import itertools

import numpy as np
import pandas as pd
import pytest

from foldwise.models.order_statistics import feature_extremes, feature_quartiles
from foldwise.models.shards import Shards, TrainingRows
from foldwise.models.step_search import PASSTHROUGH, StepSearch, configure_chain
from foldwise.models.steps import (
    ElasticNet,
    Forest,
    Function,
    Passthrough,
    Polynomial,
    PCA,
    Ridge,
    StandardScaler,
)
from foldwise.plans.regression import Experiment
from foldwise.plans.step_searches import (
    PIPELINE_STEPS,
    GRID,
    step_search_study,
    run_step_search,
)
from foldwise.roles import ColumnRoles
from foldwise.sources.outputs import Output
from tests import brute_force, tables
from tests.tables import X, Y

SCALE_FUNCTIONS = {
    PASSTHROUGH: lambda x: np.ones(x.shape[1]),
    "standard": lambda x: x.std(axis=0),
    "robust": lambda x: np.subtract(*np.percentile(x, [75, 25], axis=0)),
    "minmax": lambda x: np.ptp(x, axis=0),
}
ALPHAS = [0.01, 0.1, 1, 10, 50, 100, 500, 1000]
PIPELINE_GRID = list(
    itertools.product(
        [PASSTHROUGH, "poly2"], SCALE_FUNCTIONS, [PASSTHROUGH, "4", "6", "8"]
    )
)


def compute_errors_by_alpha(
    samples: pd.DataFrame, train_mask, eval_mask, poly: str, scaler: str, pca: str
) -> list[float]:
    """Fit one pipeline step by step directly on the samples and return its held-out MEE for each ridge alpha."""
    x, y = samples[X].to_numpy(), samples[Y].to_numpy()
    if poly != PASSTHROUGH:
        x = np.column_stack(
            [x, *(a * b for a, b in itertools.combinations_with_replacement(x.T, 2))]
        )
    x = (x - x[train_mask].mean(axis=0)) / SCALE_FUNCTIONS[scaler](x[train_mask])
    u, s, vt = np.linalg.svd(x[train_mask], full_matrices=False)
    components = slice(None if pca == PASSTHROUGH else int(pca))
    y_mean = y[train_mask].mean(axis=0)
    projected_x = x[eval_mask] @ vt[components].T
    projected_y = (u.T @ (y[train_mask] - y_mean))[components]
    predictions = (
        projected_x * (s / (s**2 + alpha))[components] @ projected_y + y_mean
        for alpha in ALPHAS
    )
    return [brute_force.mee(predicted, y[eval_mask]) for predicted in predictions]


def test_all_256_trials_match_individually_fitted_pipelines(
    spark, data_dir, tmp_path, monkeypatch
):
    passes, original_total = [], Shards.total
    monkeypatch.setattr(
        Shards,
        "total",
        lambda *args, **kwargs: passes.append(1) or original_total(*args, **kwargs),
    )
    result = (
        step_search_study(spark, data_dir, tmp_path)
        .toPandas()
        .set_index(["poly", "scaler", "pca", "alpha"])
    )
    assert len(passes) < 25
    samples = tables.samples(data_dir)
    folds = [
        (~samples.test & (samples.fold != fold), ~samples.test & (samples.fold == fold))
        for fold in range(5)
    ]
    expected = np.mean(
        [
            [
                compute_errors_by_alpha(samples, *fold, *pipeline)
                for pipeline in PIPELINE_GRID
            ]
            for fold in folds
        ],
        axis=0,
    )
    result = result.loc[
        [(*pipeline, alpha) for pipeline in PIPELINE_GRID for alpha in ALPHAS]
    ]
    np.testing.assert_allclose(result.cv_mee, expected.ravel(), rtol=1e-7)
    pipeline_index, alpha_index = divmod(
        best_index := expected.round(6).argmin(), len(ALPHAS)
    )
    assert (
        np.flatnonzero(result.chosen).tolist()
        == np.flatnonzero(result.test_mee.notna()).tolist()
        == [best_index]
    )
    assert result.test_mee.max() == pytest.approx(
        compute_errors_by_alpha(
            samples, ~samples.test, samples.test, *PIPELINE_GRID[pipeline_index]
        )[alpha_index]
    )
    trials = Output(spark, tmp_path).current().read("trials").orderBy("place").collect()
    assert len(trials) == 256 and trials[0].trial == best_index + 1
    assert trials[0].gap == trials[0].cv_mee - trials[0].train_mee > 0


def test_multiple_grids_replace_skip_and_tune_steps_and_store_full_settings(
    spark, tmp_path
):
    df = spark.range(300).selectExpr(
        "id", "sin(id) AS a", "cos(3 * id) AS b", "2 * abs(a) AS y"
    )
    pipeline = {
        "bend": Function(np.abs),
        "scale": StandardScaler(),
        "model": Ridge(alpha=0.001),
    }
    grids = [
        {"bend": [PASSTHROUGH], "model": [ElasticNet(), Forest(trees=4, depth=2)]},
        {"bend": [Polynomial()], "bend__degree": [1, 4]},
        {},
    ]
    result = run_step_search(
        Experiment(df, ColumnRoles("id", ("a", "b"), ("y",))),
        StepSearch(pipeline, grids),
        tmp_path,
    )
    assert result.columns == ["bend", "model", "degree", "cv_mee", "chosen", "test_mee"]
    assert result.where("chosen").select(
        "bend", "degree", result.test_mee < 1e-4
    ).first() == ("function", None, True)
    trials = Output(spark, tmp_path).current().read("trials").orderBy("trial").collect()
    assert [trial.place for trial in trials][3:] == [2, 1] and trials[
        1
    ].cv_mee < trials[0].cv_mee
    assert trials[0].settings == {
        "bend": PASSTHROUGH,
        "scale": "standard",
        "model": "elasticnet",
        "model__alpha": "1.0",
        "model__l1_share": "0.5",
    }
    assert trials[3].changes == {"bend__degree": "4"}
    assert (
        trials[3].settings.items()
        >= {"bend": "poly4", "bend__degree": "4", "model__alpha": "0.001"}.items()
    )


def test_trial_keeps_defaults_that_are_not_overridden():
    trial = configure_chain(PIPELINE_STEPS, {"poly": PASSTHROUGH, "pca__components": 3})
    assert trial == {
        "poly": Passthrough(),
        "scaler": StandardScaler(),
        "pca": PCA(3),
        "model": Ridge(),
    }


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"whitening": StandardScaler()}, "no step whitening"),
        ({"model__depth": 3}, "no parameter depth"),
        ({"pca": PASSTHROUGH, "pca__components": 3}, "pca is passthrough"),
        ({"scaler": "standard"}, "Neither a step"),
    ],
)
def test_rejects_invalid_pipeline_overrides(changes, message):
    with pytest.raises(ValueError, match=message):
        configure_chain(PIPELINE_STEPS, changes)


def test_returns_no_trials_when_a_fold_is_empty(spark):
    df = spark.range(4).selectExpr("id", "sin(id) AS a", "cos(id) AS y")
    assert (
        run_step_search(
            Experiment(df, ColumnRoles("id", ("a",), ("y",))),
            StepSearch(PIPELINE_STEPS, GRID),
        ).collect()
        == []
    )


def test_quartiles_and_extremes_are_exact_with_ties_mixed_signs_and_single_row(spark):
    rng = np.random.default_rng(0)
    x = np.column_stack(
        [rng.normal(size=703) ** 9, rng.integers(-1, 2, 703) * 0.1, np.full(703, -0.0)]
    )
    df = spark.createDataFrame(
        pd.DataFrame(x, columns=list("abc")).assign(y=0.0).reset_index(names="id")
    )
    requests = [((0, 1), np.negative), ((0,), np.square), ((1,), np.positive)]
    with Shards(
        TrainingRows(df, ColumnRoles("id", tuple("abc"), ("y",)), "id = 0"), 3
    ) as shards:
        results = zip(
            feature_quartiles(shards, requests, [3] * 3),
            feature_extremes(shards, requests),
        )
    for (quartiles, extremes), values in zip(results, (-x, x[1:] ** 2, x[:1])):
        np.testing.assert_allclose(
            quartiles, np.percentile(values, [25, 50, 75], axis=0), rtol=1e-14
        )
        np.testing.assert_array_equal(
            extremes, [values.min(axis=0), values.max(axis=0)]
        )
