"""Neural networks for binary classification on any table of numeric features."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.expressions import number, quoted
from foldwise.models.cascade import CascadeSetting
from foldwise.models.mlp import CASES_PER_WORKER, MlpSetting
from foldwise.models.numeric_cascade import grow_cascade
from foldwise.models.numeric_mlp import NumericNetworks
from foldwise.models.shards import TrainingRows
from foldwise.operators.features import apply_model
from foldwise.operators.splits import hashed_split
from foldwise.plans.network_classifiers import SHORTLIST
from foldwise.plans.numeric_classifiers import (
    LABEL,
    REFIT,
    SEARCH,
    LabelledRows,
    run_numeric_study,
)
from foldwise.plans.regression import with_literal_columns
from foldwise.roles import ColumnRoles
from foldwise.runtime import create_small_dataframe, stage
from foldwise.sources.outputs import Output
from foldwise.sources.tables import (
    INPUTS,
    read_table,
    get_invalid_rows,
    get_valid_samples,
)

TRIAL_SCHEMA = (
    "setting int, layers array<int>, activation string, alpha double, train_accuracy double, "
    "validation_accuracy double, epochs int"
)


def study_networks(
    data: LabelledRows, grid: Sequence[MlpSetting], worker_rows: int = CASES_PER_WORKER
) -> tuple[DataFrame, dict]:
    """Tune an MLP, refit the best setting and return all scored rows and the report tables.

    Ties are broken by grid order. Both results are empty unless the validation set contains both classes.
    """
    if data.validation_labels < 2:
        return (
            data.nothing(
                "setting int, validation_accuracy double, epochs int, score double, predicted int"
            ),
            {},
        )
    estimator = NumericNetworks(data.training(), worker_rows)
    fit_results = estimator.fit(SEARCH, grid)
    best_idx = max(range(len(grid)), key=lambda i: fit_results[i].held_out_accuracy)
    (refit_result,), validation_accuracy = (
        estimator.fit(REFIT, [grid[best_idx]]),
        fit_results[best_idx].held_out_accuracy,
    )
    best_trial = {
        "setting": best_idx + 1,
        "validation_accuracy": validation_accuracy,
        "epochs": len(refit_result.losses),
    }
    scored_df = with_literal_columns(
        apply_model(data.rows, data.roles.inputs, ["score"], refit_result.network),
        **best_trial,
    )
    scored_df = stage(
        scored_df.selectExpr(
            quoted(data.roles.id),
            "split",
            "label",
            *best_trial,
            "score",
            "int(score > 0.5) AS predicted",
        )
    )
    trial_rows = (
        (
            trial_number,
            setting.layers,
            setting.activation,
            setting.alpha,
            result.train_accuracy,
            result.held_out_accuracy,
            len(result.losses),
        )
        for trial_number, (setting, result) in enumerate(
            zip(grid, fit_results), start=1
        )
    )
    reports = data.reports(scored_df, validation_accuracy, is_tree=False)
    return scored_df, {
        "trials": create_small_dataframe(data.spark, trial_rows, TRIAL_SCHEMA),
        "losses": create_small_dataframe(
            data.spark,
            enumerate(refit_result.losses, start=1),
            "epoch int, loss double",
        ),
        "summary": with_literal_columns(
            reports.pop("verdicts"), setting=best_idx + 1, network=repr(grid[best_idx])
        ),
        **reports,
        **data.roc_reports(scored_df),
    }


def numeric_mlp_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    features: Sequence[str] = INPUTS,
    label: str = LABEL,
    grid: Sequence[MlpSetting] = SHORTLIST,
    worker_rows: int = CASES_PER_WORKER,
) -> DataFrame:
    """Select the best of ten small MLPs on numeric features with a validation split, refit it and score every sample.

    Writes ``set_aside``, the ``trials``, the refitted model's ``losses`` and ``summary``, and its test
    ``confusion_matrix``, ``class_report``, ``roc_curve`` and ``roc_summary``.
    """
    study_fn = partial(study_networks, worker_rows=worker_rows)
    return run_numeric_study(study_fn, spark, data_dir, output, features, label, grid)


def cascade_scores(
    samples_df: DataFrame, roles: ColumnRoles, setting: CascadeSetting
) -> tuple[DataFrame, DataFrame]:
    """Train a cascade-correlation network on the development split of the materialised samples.

    The only target is the 0/1 ``label``. Returns all samples with their ``hidden`` outputs and ``score``, and the
    training MSE by number of hidden ``units``. Both results are empty if there are no development rows.
    """
    training_rows = TrainingRows(samples_df.filter("split = 'development'"), roles)
    network = grow_cascade(training_rows, setting) if training_rows.count() else None
    errors = network.errors if network else []
    unit_columns = [f"_unit{i}" for i in range(len(errors) - 1)]
    outputs_df = apply_model(
        samples_df if network else samples_df.limit(0),
        roles.inputs,
        [*unit_columns, "_score"],
        network,
    )
    scored_df = outputs_df.selectExpr(
        quoted(roles.id),
        "split",
        "label",
        f"CAST(array({', '.join(unit_columns)}) AS array<double>) AS hidden",
        f"{len(unit_columns)} AS units",
        "_score AS score",
        "int(_score > 0.5) AS predicted",
        f"{number(errors[-1] if errors else None)} AS train_mse",
    )
    return scored_df, create_small_dataframe(
        samples_df.sparkSession, enumerate(errors), "units int, train_mse double"
    )


def numeric_cascade_predict(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    features: Sequence[str] = INPUTS,
    label: str = "y1 > 0",
    setting: CascadeSetting = CascadeSetting(),
) -> DataFrame:
    """Train a cascade-correlation classifier on numeric features and return each sample's score and hidden outputs.

    Writes ``set_aside`` and ``growth``, the training MSE with no hidden units and after each unit is added.
    """
    raw_df = read_table(spark, data_dir, "labelled_samples")
    roles = ColumnRoles("sample_id", tuple(features), ("label",))
    labelled_df = get_valid_samples(raw_df).selectExpr(
        roles.id, *map(quoted, features), f"int({label}) AS label"
    )
    scored_df, training_curve_df = cascade_scores(
        stage(hashed_split(labelled_df, roles.id)), roles, setting
    )
    Output(spark, output).save_all(
        set_aside=get_invalid_rows(raw_df), growth=training_curve_df
    )
    return scored_df
