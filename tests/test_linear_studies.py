import numpy as np
import pandas as pd
import pytest

from foldwise.functions.arrays import monomials
from foldwise.models.linear import Design, solve
from foldwise.models.linear_search import ResumableSearch
from foldwise.models.shards import TrainingRows
from foldwise.operators.moments import Moments, compute_moments
from foldwise.plans import linear_studies, transform_sweep
from foldwise.plans.linear_studies import GRID, WIDE_GRID
from foldwise.sources.outputs import Output
from foldwise.sources.tables import MEASUREMENT_ROLES
from tests import brute_force, tables
from tests.comparing import read_submission
from tests.tables import P, X, Y


def assess(train_df, holdout_df, setting) -> dict[str, float]:
    model = brute_force.fit_linear_model(train_df, setting)
    splits = {
        "train_": (model(train_df), train_df[Y]),
        "": (model(holdout_df), holdout_df[Y]),
    }
    return {
        prefix + name: getattr(brute_force, name)(*pair)
        for prefix, pair in splits.items()
        for name in ("mee", "mse")
    }


def cross_validate(df, grid) -> pd.DataFrame:
    folds = [(df.drop(fold_df.index), fold_df) for _, fold_df in df.groupby("fold")]
    scores = pd.DataFrame(
        [assess(*fold, setting) for setting in grid for fold in folds]
    )
    return scores.groupby(scores.index // len(folds)).mean()


def test_grids_have_expected_sizes():
    assert (len(GRID), len(WIDE_GRID)) == (136, 865)


def test_search_selects_best_setting_and_writes_submission(
    spark, awkward_dir, tmp_path
):
    result = (
        linear_studies.linear_search_and_submit(spark, awkward_dir, tmp_path)
        .toPandas()
        .sort_values("sample_id")
    )
    df = tables.samples(awkward_dir)
    blind_df = tables.samples(awkward_dir, "blind_samples")
    scores = cross_validate(df[~df.test], GRID)
    best_setting = GRID[scores.mee.round(6).idxmin()]
    assert set(zip(result.family, result.components)) == {
        (best_setting.family, best_setting.components)
    }
    np.testing.assert_allclose(result.cv_mee, scores.mee.min(), atol=1e-6)
    np.testing.assert_allclose(
        result.test_mee, assess(df[~df.test], df[df.test], best_setting)["mee"]
    )
    expected = brute_force.fit_linear_model(df, best_setting)(blind_df)
    np.testing.assert_allclose(result[P].dropna(), expected, atol=1e-8)
    version = Output(spark, tmp_path).current()
    np.testing.assert_allclose(
        read_submission(version.path("submission")).loc[blind_df.sample_id],
        expected,
        atol=1e-8,
    )
    expected_counts = {"trials": 136, "report": 2, "preview": 10, "learning_curve": 10}
    assert {
        name: len(pd.read_parquet(version.path(name))) for name in expected_counts
    } == expected_counts


def test_finalists_are_the_best_rescored_candidates(spark, tiny_dir):
    result = linear_studies.linear_finalists_study(spark, tiny_dir).collect()
    df = tables.samples(tiny_dir)
    scores = cross_validate(df[~df.test], WIDE_GRID)
    best_per_family = (
        scores.mse.round(6).groupby([setting.family for setting in WIDE_GRID]).idxmin()
    )
    best_gap_adjusted = (
        (scores.mse - scores.train_mse + scores.mee)
        .round(6)
        .sort_values(kind="stable")
        .index[:10]
    )
    candidates = []
    for kind, trials in (("winner", best_per_family), ("wildcard", best_gap_adjusted)):
        for trial in sorted(trials):
            metrics = assess(df[~df.test], df[df.test], WIDE_GRID[trial])
            score = (
                metrics["mse"]
                + 0.3 * metrics["mee"]
                + 0.5 * (metrics["mse"] - metrics["train_mse"])
            )
            candidates.append((round(score, 6), (kind, *WIDE_GRID[trial])))
    expected = sorted(candidates, key=lambda candidate: candidate[0])[:6]
    assert [(round(row.score, 6), row[1:6]) for row in sorted(result)] == expected


def test_interrupted_search_resumes_without_repeating_or_mixing_trials(
    spark, tiny_dir, tmp_path
):
    df = tables.samples(tiny_dir)

    def create_search(samples, grid):
        training = TrainingRows(
            spark.createDataFrame(samples), MEASUREMENT_ROLES, "fold"
        )
        return ResumableSearch(training, grid, Output(spark, tmp_path))

    assert next(create_search(df, GRID).run(batch_trials=30)) == list(range(1, 31))
    assert next(create_search(df, GRID).run(batch_trials=30)) == list(range(31, 61))
    assert create_search(df.assign(y1=df.y1 + 1), GRID).store.read().isEmpty()
    assert create_search(df, GRID[::-1]).store.read().isEmpty()
    result = (
        linear_studies.resumable_linear_search(spark, tiny_dir, tmp_path)
        .toPandas()
        .sort_values("trial")
    )
    scores = cross_validate(df, GRID)
    np.testing.assert_allclose(
        result[["cv_mee", "train_mee"]], scores[["mee", "train_mee"]]
    )
    assert result.place.tolist() == scores.mee.round(6).rank(method="first").tolist()
    assert (
        sum(
            len(pd.read_parquet(batch_dir))
            for batch_dir in tmp_path.glob("*/*/changes")
        )
        == 136
    )


def test_transform_sweep_sparse_models_converge_on_cubic_features(data_dir):
    df = tables.samples(data_dir, "blind_samples")
    features = monomials(df[X[:11]].to_numpy(), 3)
    y = (df.x12 - df.x12.mean()).to_numpy()
    design = Design.standardised(
        Moments(*compute_moments(np.column_stack([features, y]))), features.shape[1]
    )
    z = brute_force.fit_standardiser(features)(features)
    settings = transform_sweep.DIRECT_SETTINGS
    for setting, weights in list(zip(settings, solve(design, settings)[:, 0].T))[5:]:
        l1 = setting.alpha * (setting.r or 1)
        l2 = setting.alpha * (1 - (setting.r or 1))
        residuals = y - z @ weights
        smooth_loss = (residuals @ residuals / len(y) + l2 * weights @ weights) / 2
        dual_scale = min(1, l1 / np.abs(z.T @ residuals / len(y) - l2 * weights).max())
        lower_bound = dual_scale * y @ residuals / len(y) - dual_scale**2 * smooth_loss
        assert (
            smooth_loss + l1 * np.abs(weights).sum() <= 1.00001 * lower_bound
        ), setting


@pytest.mark.filterwarnings("error:.*not converged")
def test_transform_sweep_ridge_tuning_matches_direct_search(spark, data_dir):
    result = (
        transform_sweep.transform_sweep_study(spark, data_dir)
        .toPandas()
        .set_index(["model", "transform"])
    )
    df = tables.samples(data_dir, "blind_samples", test_share=0.25)
    x = df[X[:11]].to_numpy()
    y = df.x12.to_numpy()
    test_mask = df.test.to_numpy()
    fold = df.fold.to_numpy()
    poly_features = {
        "poly2": monomials(x, 2),
        "poly3": monomials(x, 3),
        "interactions": monomials(x, 2, True),
    }

    def build_features(transform, train_mask):
        if transform in ("robust", "minmax"):
            return x / np.ptp(
                np.quantile(
                    x[train_mask],
                    [0.25, 0.75] if transform == "robust" else [0, 1],
                    axis=0,
                ),
                axis=0,
            )
        log_features = np.where(x[train_mask].min(axis=0) >= 0, np.log1p(x.clip(0)), x)
        features = (poly_features | {"log": log_features}).get(transform, x)
        z = brute_force.fit_standardiser(features[train_mask])(features)
        return (
            z @ brute_force.principal_axes(z[train_mask])[:, :10]
            if transform == "pca10"
            else z
        )

    def predict(transform, alpha, train_mask):
        z = build_features(transform, train_mask)
        z = z - z[train_mask].mean(axis=0)
        return (
            z @ brute_force.fit_ridge_weights(z[train_mask], y[train_mask], alpha)
            + y[train_mask].mean()
        )

    fold_masks = [~test_mask & (fold == fold_id) for fold_id in range(5)]
    for transform in transform_sweep.TRANSFORMS:
        oof_preds = {
            a: np.choose(
                fold, [predict(transform, a, ~test_mask & ~mask) for mask in fold_masks]
            )
            for a in (0.1, 1, 10)
        }
        alpha = max(
            oof_preds,
            key=lambda a: np.mean(
                [brute_force.r2(oof_preds[a][mask], y[mask]) for mask in fold_masks]
            ),
        )
        refit_preds = predict(transform, alpha, ~test_mask)
        eval_sets = (
            (refit_preds, ~test_mask),
            (oof_preds[alpha], ~test_mask),
            (refit_preds, test_mask),
        )
        expected = [
            brute_force.r2(predicted[mask], y[mask]) for predicted, mask in eval_sets
        ]
        np.testing.assert_allclose(
            result.loc["ridge", transform].iloc[:3], expected, err_msg=transform
        )
    baselines = result.xs("baseline", level="transform")
    assert len(result) == 63 and (baselines.r2_train > 0.75).all()
    np.testing.assert_allclose(
        result.gain, result.r2_test.sub(baselines.r2_test, level="model"), atol=1e-12
    )
