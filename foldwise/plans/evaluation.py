"""Evaluation of logged regressor and classifier predictions against the ground truth.

Both sides of the ground-truth join grow with the data, so neither has a broadcast hint. Both feed the join directly
from a shuffle, which lets adaptive query execution split partitions skewed by a frequently scored sample or case.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.expressions import finite_or_null, is_finite
from foldwise.operators import class_metrics
from foldwise.operators.joins import skew_join
from foldwise.operators.ordering import first_per_group, top_per_group
from foldwise.operators.regression_metrics import (
    compute_error_metrics,
    compute_residuals,
    tube_coverage,
    with_error,
    with_plot_range,
)
from foldwise.sources.tables import (
    INPUTS,
    MEASUREMENT_ROLES,
    PREDICTIONS,
    TARGETS,
    read_table,
)

STAGE_KEYS = ["model_id", "stage"]
LABELLED_STAGES = "stage <> 'blind'"
TEST_STAGE = "stage = 'test'"


def _join_predictions_to_targets(
    spark: SparkSession,
    data_dir: str,
    stage_filter: str,
    input_cols: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate finite predictions and join them to the finite targets on ``sample_id``."""
    predictions = read_table(spark, data_dir, "regression_predictions").filter(
        f"{stage_filter} AND {is_finite(*PREDICTIONS)}"
    )
    samples = read_table(spark, data_dir, "labelled_samples").select(
        "sample_id", *input_cols, *TARGETS
    )
    return (
        predictions.drop("scored_at")
        .distinct()
        .join(samples.filter(is_finite(*TARGETS)).distinct(), "sample_id")
    )


def _join_scores_to_labels(
    spark: SparkSession, data_dir: str, prediction_col: str, condition: str
) -> DataFrame:
    """Deduplicate classifier outputs matching ``condition`` and join them to the binary labels on ``case_id``."""
    scores = (
        read_table(spark, data_dir, "class_scores")
        .filter(condition)
        .select("score_id", "case_id", *STAGE_KEYS, prediction_col)
    )
    labels = (
        read_table(spark, data_dir, "categorical_cases")
        .filter("label IN (0, 1)")
        .select("case_id", "label")
    )
    return scores.distinct().join(labels.distinct(), "case_id")


def _join_classes_to_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _join_scores_to_labels(spark, data_dir, "predicted", "predicted IN (0, 1)")


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all error metrics per regressor and stage, with the gap to the model's training MSE."""
    metrics = compute_error_metrics(
        _join_predictions_to_targets(spark, data_dir, LABELLED_STAGES),
        STAGE_KEYS,
        MEASUREMENT_ROLES,
    )
    return metrics.selectExpr(
        "*",
        "mse - max(if(stage = 'train', mse, NULL)) OVER (PARTITION BY model_id) AS mse_gap",
    )


def residual_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual value, predicted value, residual and plot range per test prediction and target."""
    predictions = _join_predictions_to_targets(spark, data_dir, TEST_STAGE)
    residuals = with_plot_range(
        compute_residuals(
            predictions, ["prediction_id", "model_id", "sample_id"], MEASUREMENT_ROLES
        ),
        ["model_id"],
    )
    return residuals.select(
        "prediction_id",
        "target",
        "model_id",
        "sample_id",
        "actual",
        "predicted",
        "residual",
        "range_low",
        "range_high",
    )


def epsilon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many predictions fall within the epsilon tube of each model that has a finite epsilon."""
    epsilons = (
        read_table(spark, data_dir, "fitted_models")
        .filter(is_finite("epsilon"))
        .select("model_id", "epsilon")
    )
    predictions = skew_join(
        _join_predictions_to_targets(spark, data_dir, LABELLED_STAGES),
        epsilons,
        ["model_id"],
    )
    return tube_coverage(
        compute_residuals(predictions, [*STAGE_KEYS, "epsilon"], MEASUREMENT_ROLES),
        STAGE_KEYS,
    )


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's first ten test predictions with their inputs, true targets and errors."""
    predictions = _join_predictions_to_targets(spark, data_dir, TEST_STAGE, INPUTS)
    first_predictions = top_per_group(
        predictions, ["model_id"], ["sample_id", "prediction_id"], 10
    )
    input_exprs = (f"{finite_or_null(name)} AS {name}" for name in INPUTS)
    preview = first_predictions.selectExpr(
        "model_id",
        "place",
        "prediction_id",
        "sample_id",
        *input_exprs,
        *TARGETS,
        *PREDICTIONS,
    )
    return with_error(preview, MEASUREMENT_ROLES)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for every classifier and stage."""
    return class_metrics.confusion_counts(
        _join_classes_to_labels(spark, data_dir), STAGE_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, their means, and accuracy for every classifier and stage."""
    return class_metrics.class_report(
        _join_classes_to_labels(spark, data_dir), STAGE_KEYS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's exact test ROC curve, dropping redundant points."""
    scored = _join_scores_to_labels(
        spark, data_dir, "score", f"{TEST_STAGE} AND {is_finite('score')}"
    )
    return class_metrics.roc_points(scored, ["model_id"])


def auc_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and the best decision threshold for every classifier and stage."""
    return class_metrics.roc_summary(
        _join_scores_to_labels(spark, data_dir, "score", is_finite("score")), STAGE_KEYS
    )


def generalisation_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each classifier's training, validation and test accuracy, and assess overfitting by fixed thresholds."""
    counts = class_metrics.stage_counts(
        _join_classes_to_labels(spark, data_dir), ["model_id"]
    )
    enriched_counts = counts.join(
        read_table(spark, data_dir, "fitted_models"), "model_id", "left"
    )
    assessments = class_metrics.assess_generalisation(
        enriched_counts, ["model_id", "dataset", "family"], is_tree="family = 'tree'"
    )
    return assessments.drop("validation_gap", "test_gap")


def family_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accuracies of the best model per dataset and classifier family, selected by validation accuracy."""
    candidates = generalisation_verdicts(spark, data_dir).dropna(
        subset=["family", "validation_accuracy"]
    )
    best_models = first_per_group(
        candidates, ["dataset", "family"], ["validation_accuracy DESC", "model_id"]
    )
    return best_models.select(
        "dataset",
        "family",
        "model_id",
        "train_accuracy",
        "validation_accuracy",
        "test_accuracy",
    )
