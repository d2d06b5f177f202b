"""Unweighted, weighted, validity-weighted and radius nearest-neighbour classifiers for numeric features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.expressions import quoted
from foldwise.models.numeric_votes import (
    WEIGHT_EXPRESSIONS,
    NeighbourClassifier,
    VoteSetting,
)
from foldwise.plans.indexed_neighbours import RADII
from foldwise.plans.numeric_classifiers import LABEL, LabelledRows, run_numeric_study
from foldwise.plans.regression import with_literal_columns
from foldwise.runtime import create_small_dataframe, stage
from foldwise.sources.tables import INPUTS

GRID = [
    *(
        VoteSetting(method, float(k))
        for method in WEIGHT_EXPRESSIONS
        for k in range(3, 15)
    ),
    *(VoteSetting("radius", radius) for radius in RADII),
]
TRIAL_SCHEMA = "method string, parameter double, validation_accuracy double"


def study_votes(
    data: LabelledRows, grid: Sequence[VoteSetting]
) -> tuple[DataFrame, dict]:
    """Tune each voting method and return the test rows scored by its best setting, and the report tables.

    Ties are broken by grid order. Both results are empty if there are no validation rows.
    """
    columns = [
        "method",
        quoted(data.roles.id),
        "label",
        "parameter",
        "validation_accuracy",
        "chosen",
    ]
    columns += ["score", "predicted"]
    if not data.validation_labels:
        return (
            data.nothing(
                f"{TRIAL_SCHEMA}, chosen boolean, score double, predicted int"
            ).select(columns),
            {},
        )
    train_df, validation_df = (
        data.development.filter(f"split = '{name}'") for name in ("fit", "validation")
    )
    metrics_df = (
        NeighbourClassifier(train_df, data.roles)
        .score(validation_df, grid, ["label"])
        .groupBy("method", "parameter")
        .agg(F.expr("count_if(predicted = label) / count(*)"), F.avg("neighbours"))
    )
    metrics_by_setting = {
        VoteSetting(*row[:2]): row[2:] for row in metrics_df.collect()
    }
    best_by_method = {}
    for setting in sorted(grid, key=lambda setting: -metrics_by_setting[setting][0]):
        best_by_method.setdefault(setting.method, setting)
    best_setting = next(iter(best_by_method.values()))
    refitted_model = NeighbourClassifier(data.development, data.roles)
    test_scores_df = stage(
        refitted_model.score(
            data.rows.filter("split = 'test'"),
            list(best_by_method.values()),
            ["split", "label"],
        )
    )
    train_scores_df = stage(
        refitted_model.score(data.development, [best_setting], ["split", "label"])
    )
    best_test_scores_df = test_scores_df.filter(F.col("method") == best_setting.method)
    reports = data.reports(
        best_test_scores_df.union(train_scores_df),
        metrics_by_setting[best_setting][0],
        is_tree=False,
    )
    best_trial_rows = (
        (*setting, metrics_by_setting[setting][0], setting == best_setting)
        for setting in best_by_method.values()
    )
    best_trials_df = F.broadcast(
        create_small_dataframe(
            data.spark, best_trial_rows, f"{TRIAL_SCHEMA}, chosen boolean"
        )
    )
    trial_rows = ((*setting, *metrics_by_setting[setting]) for setting in grid)
    return test_scores_df.drop("parameter").join(best_trials_df, "method").select(
        columns
    ), {
        "trials": create_small_dataframe(
            data.spark, trial_rows, f"{TRIAL_SCHEMA}, mean_neighbours double"
        ),
        "summary": with_literal_columns(
            reports.pop("verdicts"),
            method=best_setting.method,
            parameter=float(best_setting.parameter),
        ),
        **reports,
        **data.roc_reports(best_test_scores_df),
    }


def numeric_knn_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    features: Sequence[str] = INPUTS,
    label: str = LABEL,
    grid: Sequence[VoteSetting] = GRID,
) -> DataFrame:
    """Tune four nearest-neighbour voting methods on a validation split, refit the best of each and score the test set.

    Writes ``set_aside``, the ``trials`` with their mean number of neighbours, and the best model's ``summary``,
    ``confusion_matrix``, ``class_report``, ``roc_curve`` and ``roc_summary``.
    """
    return run_numeric_study(
        study_votes, spark, data_dir, output, features, label, grid
    )
