"""Save the non-linear regressors and use them to score raw files in a later session."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from foldwise.models.pipeline import BoostedRegressor, ForestRegressor, KernelRegressor
from foldwise.operators.features import apply_model
from foldwise.operators.regression_metrics import with_error
from foldwise.plans.kernel_regression import FINAL_KERNEL, FINAL_TUBE
from foldwise.plans.regression import with_literal_columns
from foldwise.plans.tree_ensembles import DEPTHWISE, FOREST, LEAFWISE
from foldwise.runtime import run_concurrently, stage
from foldwise.sources import text_files
from foldwise.sources.outputs import Output
from foldwise.sources.tables import (
    INPUTS,
    MEASUREMENT_ROLES,
    PREDICTIONS,
    TARGETS,
    read_valid_samples,
)

# Estimator class and hyperparameters for each model family.
FAMILIES = {
    "svr": (KernelRegressor, FINAL_KERNEL._asdict() | FINAL_TUBE._asdict()),
    "forest": (ForestRegressor, FOREST._asdict()),
    "depthwise": (BoostedRegressor, DEPTHWISE._asdict()),
    "leafwise": (BoostedRegressor, LEAFWISE._asdict()),
}
HEADER_LINES = 7


def save_models(
    samples_df: DataFrame, model_store: Output, families: Mapping[str, tuple] = FAMILIES
) -> None:
    """Fit each family on valid samples and publish it as a pipeline under its name. Empty input saves no models."""
    column_params = {
        "inputCols": list(INPUTS),
        "targetCols": list(TARGETS),
        "outputCols": list(PREDICTIONS),
    }
    with model_store.publish() as version:

        def fit_and_save(
            family: str, estimator_cls: type[Estimator], setting: dict
        ) -> None:
            estimator = estimator_cls(
                idCol=MEASUREMENT_ROLES.id, setting=setting, **column_params
            )
            Pipeline(stages=[estimator]).fit(samples_df).save(version.path(family))

        if not samples_df.isEmpty():
            run_concurrently(
                model_store.spark,
                *(
                    partial(fit_and_save, family, *spec)
                    for family, spec in families.items()
                ),
            )


def score_files(
    input_path: str,
    model_store: Output,
    output: Output,
    skip: int,
    families=tuple(FAMILIES),
) -> DataFrame:
    """Score each file with every saved model family, skipping the first ``skip`` lines.

    ``input_path`` holds text files or the table of raw lines. Lines that are not complete records get null
    predictions and are written to ``quarantine``. Returns the saved ``scored`` table.
    """
    spark = output.spark
    model_version = model_store.current()
    if not model_version:
        raise ValueError(f"No models have been saved in {model_store.location}.")
    parsed_df = stage(
        text_files.parse_numeric_lines(
            text_files.read_numeric_lines(spark, input_path), prologue=skip
        )
    )
    value_exprs = (
        f"if(status = 'ok', {name}, NULL) AS {name}"
        for name in (MEASUREMENT_ROLES.id, *MEASUREMENT_ROLES.values)
    )
    records_df = parsed_df.selectExpr("file_name", "line_no", *value_exprs)

    def score_family(family: str) -> DataFrame:
        if model_version.has(family):
            predictions_df = PipelineModel.load(model_version.path(family)).transform(
                records_df
            )
        else:
            predictions_df = apply_model(records_df, INPUTS, PREDICTIONS, None)
        scored_df = with_literal_columns(
            with_error(predictions_df, MEASUREMENT_ROLES), family=family
        )
        return scored_df.select(
            "family",
            "file_name",
            "line_no",
            MEASUREMENT_ROLES.id,
            *PREDICTIONS,
            "error",
        )

    tables = {
        "scored": reduce(DataFrame.union, map(score_family, families)),
        "quarantine": text_files.get_quarantined_lines(parsed_df),
    }
    return output.save_all(**tables)["scored"]


def saved_nonlinear_file_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    skip: int = HEADER_LINES,
    families: Mapping[str, tuple] = FAMILIES,
) -> DataFrame:
    """Fit and save the kernel regressor, the forest and both boosted models, then reload them and score the raw files.

    Writes ``models``, ``scored`` and a ``quarantine`` table of malformed lines. Returns ``scored``.
    """
    output_store = Output(spark, output)
    save_models(
        stage(read_valid_samples(spark, data_dir)),
        output_store.child("models"),
        families,
    )
    return score_files(
        data_dir, output_store.child("models"), output_store, skip, list(families)
    )
