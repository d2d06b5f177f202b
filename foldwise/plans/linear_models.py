"""Standalone fits and diagnostics for linear models. Weights ``w1``..``w12`` apply to standardised inputs."""

import itertools
from collections.abc import Callable, Iterable, Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.expressions import distance, is_finite, schema_fragment
from foldwise.models.linear import (
    RIDGE,
    Design,
    LinearSetting,
    fit_linear,
    maximise_evidence,
    ridge_weights,
    solve,
)
from foldwise.models.linear_search import cross_validated_curve, holdout_curve
from foldwise.models.pipeline import LinearRegressor, PrincipalComponents, Standardiser
from foldwise.models.sgd import fit_sgd
from foldwise.models.shards import Shards, TrainingRows, make_fold_splits
from foldwise.models.svr import Tube, fit_svr
from foldwise.models.validation import score_fits
from foldwise.operators.features import apply_model
from foldwise.operators.moments import Moments, grouped_moments, table_moments
from foldwise.operators.splits import consecutive_folds, hashed_split
from foldwise.plans.regression import with_literal_columns
from foldwise.runtime import materialise, create_small_dataframe
from foldwise.sources.outputs import Output
from foldwise.sources.tables import (
    INPUTS,
    MEASUREMENT_ROLES,
    PREDICTIONS,
    TARGETS,
    read_all_samples,
    read_valid_samples,
)

NUM_INPUTS = len(INPUTS)
MODEL_SCHEMA = (
    f"intercept double, {schema_fragment(f'w{i}' for i in range(1, NUM_INPUTS + 1))}"
)

# Hyperparameter values for each model family's regularisation path.
RIDGE_ALPHAS = (0, 0.01, 0.1, 1, 10, 50, 100, 500, 1000)
ELASTIC_NET_ALPHAS = (0.001, 0.01, 0.1, 1, 10)
L1_RATIOS = (0.1, 0.5, 0.9, 0.99, 1)
SGD_ALPHAS = (0.0001, 0.001, 0.01)
SVR_COSTS = (0.1, 1, 10)


def _model_rows(settings: Sequence, *columns: np.ndarray) -> Iterable[tuple]:
    """Yield one row per target and setting: the target name, the hyperparameters and each column's value."""
    for (target_idx, target), (setting_idx, setting) in itertools.product(
        enumerate(TARGETS), enumerate(settings)
    ):
        yield target, *np.array(setting, dtype=float, ndmin=1), *(
            values[target_idx, setting_idx] for values in columns
        )


def _fit_from_moments(
    spark: SparkSession, data_dir: str, build_rows: Callable, schema: str
) -> DataFrame:
    moments = table_moments(
        read_valid_samples(spark, data_dir), MEASUREMENT_ROLES.values
    )
    return create_small_dataframe(
        spark,
        build_rows(Design.standardised(moments, NUM_INPUTS)) if moments else [],
        schema,
    )


def _fit_from_shards(
    spark: SparkSession, data_dir: str, build_rows: Callable, schema: str
) -> DataFrame:
    samples = TrainingRows(
        materialise(read_valid_samples(spark, data_dir)), MEASUREMENT_ROLES
    )
    with Shards(samples, min_rows=8192) as shards:
        moments = Moments.merged(shards.moments_by_group().values())
        return create_small_dataframe(
            spark,
            (
                build_rows(shards, Design.standardised(moments, NUM_INPUTS))
                if moments
                else []
            ),
            schema,
        )


def ridge_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least squares and ridge regression for every target over a range of penalties, in one scan."""

    def build_rows(design: Design) -> Iterable[tuple]:
        weights = solve(
            design, [LinearSetting("ridge", alpha) for alpha in RIDGE_ALPHAS]
        )
        models = design.models(weights)
        return _model_rows(
            RIDGE_ALPHAS, models.offset, *weights, models.mse(design.moments)
        )

    return _fit_from_moments(
        spark,
        data_dir,
        build_rows,
        f"target string, alpha double, {MODEL_SCHEMA}, train_mse double",
    )


def elastic_net_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit lasso and elastic-net models for every target over a grid of penalties, in one scan."""
    param_grid = list(itertools.product(ELASTIC_NET_ALPHAS, L1_RATIOS))

    def build_rows(design: Design) -> Iterable[tuple]:
        weights = solve(
            design, [LinearSetting("elastic_net", *params) for params in param_grid]
        )
        models, (alpha, l1_ratio) = design.models(weights), np.transpose(param_grid)
        penalty = alpha * (
            l1_ratio * np.abs(weights) + (1 - l1_ratio) * weights**2 / 2
        ).sum(axis=0)
        objective = models.mse(design.moments) / 2 + penalty
        return _model_rows(
            param_grid,
            models.offset,
            *weights,
            objective,
            np.count_nonzero(weights, axis=0),
        )

    schema = f"target string, alpha double, l1_ratio double, {MODEL_SCHEMA}, objective double, nonzero int"
    return _fit_from_moments(spark, data_dir, build_rows, schema)


def bayesian_ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Bayesian ridge regression per non-constant target, estimating noise and weight precisions from the data."""

    def build_rows(design: Design) -> Iterable[tuple]:
        evidence = maximise_evidence(design)
        weights = ridge_weights(
            design, evidence.weight_precision / evidence.noise_precision
        )
        return itertools.compress(
            zip(TARGETS, *evidence, design.targets.mean, *weights),
            design.targets.variance,
        )

    schema = f"target string, noise_precision double, weight_precision double, effective_weights double, {MODEL_SCHEMA}"
    return _fit_from_moments(spark, data_dir, build_rows, schema)


def sgd_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regularised linear regressors with stochastic gradient descent, which approximates the optimum."""

    def build_rows(shards: Shards, design: Design) -> Iterable[tuple]:
        (fit,) = fit_sgd(shards, [design], SGD_ALPHAS)
        return (
            (*row, fit.epochs)
            for row in _model_rows(
                SGD_ALPHAS, fit.intercepts, *fit.weights, fit.objective
            )
        )

    schema = (
        f"target string, alpha double, {MODEL_SCHEMA}, objective double, epochs int"
    )
    return _fit_from_shards(spark, data_dir, build_rows, schema)


def linear_svr_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear support vector regressors with epsilon = 0, which are robust to large residuals."""

    def build_rows(shards: Shards, design: Design) -> Iterable[tuple]:
        (models,) = fit_svr(
            shards, [design.rotated()], [Tube(cost) for cost in SVR_COSTS]
        )
        weights = models.weights * design.moments.deviation[:NUM_INPUTS, None, None]
        (mae,) = score_fits(shards, [(design.cut, models)], chunk_rows=4096)[
            0
        ].target_mae
        objective = (weights**2).sum(
            axis=0
        ) / 2 + design.moments.count * mae * SVR_COSTS
        return _model_rows(SVR_COSTS, models.offset, *weights, objective, mae)

    schema = (
        f"target string, c double, {MODEL_SCHEMA}, objective double, train_mae double"
    )
    return _fit_from_shards(spark, data_dir, build_rows, schema)


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every labelled sample with a ridge model trained on the other folds, and compute the pooled R2."""
    samples = consecutive_folds(read_valid_samples(spark, data_dir), "sample_id")
    moments_by_fold = grouped_moments(samples, MEASUREMENT_ROLES.values, "fold")
    if len(moments_by_fold) < 2:
        return create_small_dataframe(
            spark,
            [],
            f"sample_id bigint, fold int, {schema_fragment(PREDICTIONS)}, pooled_r2 double",
        )
    models = [
        fit_linear(
            Moments.of_groups(moments_by_fold, split.fitted), NUM_INPUTS, [RIDGE]
        )
        for split in make_fold_splits()
    ]
    pooled_moments = Moments.merged(moments_by_fold.values())
    mse = (
        sum(
            moments.count * models[fold].mse(moments)[:, 0]
            for fold, moments in moments_by_fold.items()
        )
        / pooled_moments.count
    )
    pooled_r2 = np.mean(1 - mse / pooled_moments.deviation[NUM_INPUTS:] ** 2)

    def predict_out_of_fold(batch: np.ndarray) -> np.ndarray:
        return np.choose(
            batch[:, :1].astype(int), [model(batch[:, 1:])[..., 0] for model in models]
        )

    scored = apply_model(samples, ["fold", *INPUTS], PREDICTIONS, predict_out_of_fold)
    return with_literal_columns(
        scored.select("sample_id", "fold", *PREDICTIONS), pooled_r2=pooled_r2
    )


def learning_curve_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ridge model's cross-validated training and validation errors by training set size."""
    return cross_validated_curve(
        read_valid_samples(spark, data_dir), MEASUREMENT_ROLES, [RIDGE]
    ).drop("family")


def learning_curve_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute learning curves for four linear model families on eight principal components, using one holdout set."""
    settings = [
        LinearSetting("ols"),
        RIDGE,
        LinearSetting("lasso", 1),
        LinearSetting("elastic_net", 1, 0.5),
    ]
    samples = hashed_split(read_valid_samples(spark, data_dir), "sample_id").drop(
        "fold"
    )
    return holdout_curve(
        samples,
        MEASUREMENT_ROLES,
        [setting._replace(components=8) for setting in settings],
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a scaling, PCA and ridge regression pipeline, then reload it and score all samples.

    Writes ``model`` and ``scores``. Returns ``scores``.
    """
    train_samples = materialise(read_valid_samples(spark, data_dir))
    all_samples = read_all_samples(spark, data_dir).distinct()
    if train_samples.isEmpty():
        return all_samples.selectExpr(
            "source",
            "sample_id",
            *(f"double(NULL) AS {name}" for name in (*PREDICTIONS, "error")),
        )
    scaled_cols = [f"scaled_{name}" for name in INPUTS]
    component_cols = [f"pc{i}" for i in range(1, 7)]
    stages = [
        Standardiser(inputCols=INPUTS, outputCols=scaled_cols),
        PrincipalComponents(inputCols=scaled_cols, outputCols=component_cols),
        LinearRegressor(
            inputCols=component_cols,
            outputCols=PREDICTIONS,
            targetCols=TARGETS,
            family="ridge",
            alpha=10.0,
        ),
    ]
    with Output(spark, output).publish() as version:
        Pipeline(stages=stages).fit(train_samples).save(version.path("model"))
        scored = PipelineModel.load(version.path("model")).transform(all_samples)
        error_sql = f"if({is_finite(*TARGETS)}, {distance(TARGETS, PREDICTIONS)}, NULL) AS error"
        return version.save(
            "scores", scored.selectExpr("source", "sample_id", *PREDICTIONS, error_sql)
        )
