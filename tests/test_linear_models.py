import numpy as np
import pytest
from pyspark.ml import PipelineModel

from foldwise.models.linear import RIDGE, LinearSetting
from foldwise.plans import linear_models
from foldwise.roles import ColumnRoles
from foldwise.sources.outputs import Output
from tests import brute_force, tables
from tests.tables import P, X, Y

SMALL_ROLES = ColumnRoles("id", ("a", "b"), ("u", "v"))


@pytest.fixture
def rows(awkward_dir):
    return tables.samples(awkward_dir)


@pytest.fixture
def z(rows):
    return brute_force.fit_standardiser(rows[X])(rows[X])


@pytest.fixture
def plane(spark):
    return spark.range(60).selectExpr(
        "id", "sin(id) AS a", "cos(id) AS b", "2 * a - b AS u", "b + 3 AS v"
    )


def get_weights(model) -> np.ndarray:
    return np.array([model[f"w{i}"] for i in range(1, 13)])


def compute_residuals(model, rows, z) -> np.ndarray:
    return rows[model.target].to_numpy() - model.intercept - z @ get_weights(model)


def test_ridge_path_matches_direct_least_squares(
    spark, scattered, awkward_dir, rows, z
):
    result = linear_models.ridge_path(spark, awkward_dir).collect()
    assert len(result) == 36
    for model in result:
        expected = brute_force.fit_ridge_weights(z, rows[model.target], model.alpha)
        np.testing.assert_allclose(get_weights(model), expected, atol=1e-7)
        assert model.train_mse == pytest.approx(
            (compute_residuals(model, rows, z) ** 2).mean()
        )


def test_elastic_net_path_satisfies_kkt_conditions(spark, awkward_dir, rows, z):
    result = linear_models.elastic_net_path(spark, awkward_dir).collect()
    assert len(result) == 100
    for model in result:
        weights = get_weights(model)
        residuals = compute_residuals(model, rows, z)
        l1 = model.alpha * model.l1_ratio
        l2 = model.alpha * (1 - model.l1_ratio)
        neg_grad = z.T @ residuals / len(z) - l2 * weights
        np.testing.assert_allclose(
            neg_grad,
            np.where(weights, l1 * np.sign(weights), neg_grad.clip(-l1, l1)),
            atol=1e-7,
        )
        penalty = l1 * np.abs(weights).sum() + l2 * weights @ weights / 2
        assert model.objective == pytest.approx((residuals**2).mean() / 2 + penalty)
        assert model.nonzero == np.count_nonzero(weights)


def test_bayesian_ridge_converges_to_fixed_point(spark, awkward_dir, rows, z):
    result = linear_models.bayesian_ridge_fit(spark, awkward_dir).collect()
    assert len(result) == 4
    for model in result:
        alpha = model.weight_precision / model.noise_precision
        eigvals = np.linalg.eigvalsh(z.T @ z)
        weights = brute_force.fit_ridge_weights(z, rows[model.target], alpha)
        effective_dof = (eigvals / (eigvals + alpha)).sum()
        rss = (compute_residuals(model, rows, z) ** 2).sum()
        np.testing.assert_allclose(get_weights(model), weights, atol=1e-7)
        assert model.effective_weights == pytest.approx(effective_dof)
        assert model.weight_precision == pytest.approx(
            (effective_dof + 2e-6) / (weights @ weights + 2e-6)
        )
        assert model.noise_precision == pytest.approx(
            (len(z) - effective_dof + 2e-6) / (rss + 2e-6)
        )


def test_sgd_converges_near_optimum(spark, awkward_dir, rows, z):
    result = linear_models.sgd_regression_fit(spark, awkward_dir).collect()
    assert len(result) == 12
    for model in result:
        y = rows[model.target]
        weights = get_weights(model)
        ref_weights = brute_force.fit_ridge_weights(z, y, model.alpha * len(z))
        loss = (
            compute_residuals(model, rows, z) ** 2
        ).mean() + model.alpha * weights @ weights
        assert 2 * model.objective == pytest.approx(loss)
        assert loss <= 1.03 * (
            np.var(y - z @ ref_weights) + model.alpha * ref_weights @ ref_weights
        )


def test_linear_svr_is_within_one_percent_of_reweighted_least_squares(
    spark, awkward_dir, rows, z
):
    result = linear_models.linear_svr_fit(spark, awkward_dir).collect()
    design = np.column_stack([z, np.ones(len(z))])
    assert len(result) == 12
    for model in result:
        y = rows[model.target].to_numpy()
        penalty = np.diag([1 / model.c] * 12 + [0])
        sample_weights = np.ones(len(z))
        for _ in range(200):
            ref_weights = np.linalg.solve(
                design.T * sample_weights @ design + penalty,
                design.T * sample_weights @ y,
            )
            sample_weights = 1 / np.maximum(np.abs(y - design @ ref_weights), 1e-7)
        abs_errors = np.abs(compute_residuals(model, rows, z))
        weights = get_weights(model)
        assert model.train_mae == pytest.approx(abs_errors.mean())
        assert model.objective == pytest.approx(
            weights @ weights / 2 + model.c * abs_errors.sum()
        )
        assert model.objective <= 1.01 * (
            ref_weights[:-1] @ ref_weights[:-1] / 2
            + model.c * (1 / sample_weights).sum()
        )


def test_out_of_fold_predictions_use_models_trained_on_other_folds(
    spark, scattered, awkward_dir, rows
):
    result = (
        linear_models.out_of_fold_predictions(spark, awkward_dir)
        .toPandas()
        .sort_values("sample_id")
    )
    folds = np.array_split(range(len(rows)), 5)
    expected = np.vstack(
        [
            brute_force.fit_linear_model(rows.drop(fold), RIDGE)(rows.loc[fold])
            for fold in folds
        ]
    )
    assert result.fold.tolist() == [
        fold_id for fold_id, fold in enumerate(folds) for _ in fold
    ]
    np.testing.assert_allclose(result[P], expected, atol=1e-8)
    np.testing.assert_allclose(result.pooled_r2, brute_force.r2(expected, rows[Y]))


def compute_curve_point(train_df, holdout_df, setting) -> list[float]:
    model = brute_force.fit_linear_model(train_df, setting)
    return [brute_force.mse(model(df), df[Y]) for df in (train_df, holdout_df)]


def test_cv_learning_curve_matches_per_fold_fits(spark, scattered, awkward_dir, rows):
    result = linear_models.learning_curve_cv(spark, awkward_dir).collect()
    folds = np.array_split(range(len(rows)), 5)
    max_train_rows = len(rows) - len(folds[0])
    assert [point.train_rows for point in result] == [
        max_train_rows * tenth // 10 for tenth in range(1, 11)
    ]
    for point in result:
        errors = [
            compute_curve_point(
                rows.drop(fold).head(point.train_rows), rows.loc[fold], RIDGE
            )
            for fold in folds
        ]
        assert point[-2:] == pytest.approx(np.mean(errors, axis=0))


def test_holdout_learning_curve_uses_nested_training_sets(
    spark, scattered, awkward_dir, rows
):
    result = linear_models.learning_curve_holdout(spark, awkward_dir).collect()
    train_df = rows[~rows.test]
    train_df = train_df.iloc[
        tables.uniform("shuffle", train_df.sample_id).argsort(kind="stable")
    ]
    penalties = {
        "ols": (None, None),
        "ridge": (1, None),
        "lasso": (1, None),
        "elastic_net": (1, 0.5),
    }
    assert len(result) == 40
    for point in result:
        setting = LinearSetting(point.family, *penalties[point.family], 8)
        subset_df = train_df.head(len(train_df) * point.tenth // 10)
        assert point[-2:] == pytest.approx(
            compute_curve_point(subset_df, rows[rows.test], setting)
        )


def test_saved_model_matches_direct_fit_and_rejects_missing_columns(
    spark, awkward_dir, rows, tmp_path
):
    result = (
        linear_models.score_with_saved_model(spark, awkward_dir, tmp_path)
        .toPandas()
        .sort_values("sample_id")
    )
    model = brute_force.fit_linear_model(rows, LinearSetting("ridge", 10, components=6))
    for source, scored_df in result.groupby("source"):
        assert len(scored_df) == len(
            tables.samples(awkward_dir, f"{source}_samples", finite=[])
        )
        expected = model(tables.samples(awkward_dir, f"{source}_samples", finite=X))
        np.testing.assert_allclose(scored_df[P].dropna(), expected, atol=1e-8)
    np.testing.assert_allclose(
        result.error.dropna(), np.linalg.norm(model(rows) - rows[Y], axis=1), atol=1e-8
    )
    loaded_model = PipelineModel.load(Output(spark, tmp_path).current().path("model"))
    with pytest.raises(ValueError, match="lacks required columns: x7"):
        loaded_model.transform(spark.createDataFrame(rows.head().drop(columns="x7")))
