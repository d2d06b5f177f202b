"""A ridge search with feature transforms and metrics defined as plain functions, as a template for custom searches."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.expressions import schema_fragment
from foldwise.models.metric_search import Metric, MetricSearch
from foldwise.models.pipeline import FunctionEstimator, LinearRegressor, Standardiser
from foldwise.operators.features import find_non_negative_columns
from foldwise.operators.quantiles import column_quartiles
from foldwise.operators.regression_metrics import compute_error_metrics, with_error
from foldwise.plans.regression import Experiment
from foldwise.runtime import create_small_dataframe
from foldwise.sources.outputs import Output
from foldwise.sources.tables import INPUTS, MEASUREMENT_ROLES, PREDICTIONS, TARGETS

SCHEMA = "metric string, transform string, alpha double, cv_score double, chosen boolean, test_score double"


def on_non_negative_inputs(func: Callable[[Column], Column]) -> Callable:
    """Build a transform that applies ``func`` to the inputs that are non-negative in the training data.

    Values are clipped to a minimum of 0 before ``func`` is applied.
    """

    def fit(train_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
        non_negative_cols = find_non_negative_columns(train_df, INPUTS)
        return lambda df: df.withColumns(
            {name: func(F.greatest(name, F.lit(0.0))) for name in non_negative_cols}
        )

    return fit


def _median_error(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    errors = with_error(scored, MEASUREMENT_ROLES).withColumnRenamed("error", "value")
    return column_quartiles(errors, keys).select(*keys, "median")


TRANSFORMS = {
    "log": on_non_negative_inputs(F.log1p),
    "root": on_non_negative_inputs(F.sqrt),
    "reciprocal": on_non_negative_inputs(lambda value: 1 / (value + 0.000001)),
}
METRICS = {
    "mee": Metric(
        lambda scored, keys: compute_error_metrics(
            scored, keys, MEASUREMENT_ROLES
        ).select(*keys, "mee")
    ),
    "median_error": Metric(_median_error),
    "r2": Metric(
        lambda scored, keys: compute_error_metrics(
            scored, keys, MEASUREMENT_ROLES
        ).select(*keys, "r2"),
        True,
    ),
}


def custom_metric_transform_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    transforms: Mapping[str, Callable] = TRANSFORMS,
    metrics: Mapping[str, Metric] = METRICS,
    alphas: Sequence[float] = (0.1, 1.0, 10.0),
) -> DataFrame:
    """Cross-validate ridge models with custom transforms and metrics, then refit and test the best model per metric.

    A transform takes the training DataFrame and returns a DataFrame-to-DataFrame function. Writes ``set_aside``
    and the ``trials`` ranked per metric.
    """
    experiment = Experiment.of_labelled(spark, data_dir)
    scaled_cols = [f"scaled_{name}" for name in INPUTS]
    if not (
        folds := [split.held_out[0] for split in experiment.development_rows.folds()]
    ):
        return experiment.too_small(output, SCHEMA)
    scaler = Standardiser(inputCols=list(INPUTS), outputCols=scaled_cols)
    column_params = {
        "inputCols": scaled_cols,
        "targetCols": list(TARGETS),
        "outputCols": list(PREDICTIONS),
    }
    search = MetricSearch(
        MEASUREMENT_ROLES,
        {
            name: Pipeline(stages=[FunctionEstimator(fit_fn), scaler])
            for name, fit_fn in transforms.items()
        },
        [LinearRegressor(alpha=alpha, **column_params) for alpha in alphas],
        metrics,
    )
    results = search.run(experiment.development, folds, experiment.test)
    trials = create_small_dataframe(
        spark,
        (trial._replace(regressor=alphas[trial.regressor]) for trial in results),
        f"metric string, transform string, alpha double, place int, {schema_fragment(['train_score', 'cv_score', 'test_score'])}",
    )
    ranked_trials = trials.selectExpr("*", "cv_score - train_score AS gap").orderBy(
        "metric", "place"
    )
    Output(spark, output).save_all(set_aside=experiment.set_aside, trials=ranked_trials)
    return trials.selectExpr(
        "metric", "transform", "alpha", "cv_score", "place = 1 AS chosen", "test_score"
    )
