"""Test jobs on synthetic tables small enough to compute the expected results by hand."""

import math

import pytest

from foldwise.plans import evaluation, trial_analysis
from foldwise.sources.tables import SCHEMAS, table_path


def write(spark, data_dir, table_name: str, columns: str, rows: list[tuple]) -> None:
    """Write a Parquet table with its standard schema, leaving unspecified columns null."""
    records = [dict(zip(columns.split(), row)) for row in rows]
    spark.createDataFrame(records, SCHEMAS[table_name]).coalesce(1).write.parquet(
        table_path(data_dir, table_name)
    )


@pytest.fixture(scope="module")
def scored_dir(spark, tmp_path_factory) -> str:
    """Write labels and scores for two models and return the data directory.

    Model 1 has four positives and three negatives, with one tied positive-negative pair. Model 2 has no negatives.
    """
    data_dir = tmp_path_factory.mktemp("scored")
    write(
        spark,
        data_dir,
        "categorical_cases",
        "case_id label",
        [*enumerate([1, 1, 1, 1, 0, 0, 0, 2]), (0, 1)],
    )
    valid_scores = [
        (i, 1, i, "test", score)
        for i, score in enumerate([0.9, 0.8, 0.7, 0.5, 0.5, 0.3, 0.1])
    ]
    excluded_scores = [
        valid_scores[0],
        (7, 1, 7, "test", 0.6),
        (8, 1, 99, "test", 0.6),
        (9, 1, 4, "test", math.nan),
    ]
    scores = [*valid_scores, *excluded_scores, (10, 2, 0, "test", 0.4)]
    write(
        spark, data_dir, "class_scores", "score_id model_id case_id stage score", scores
    )
    return str(data_dir)


def test_roc_curve_retains_endpoints_and_corners(spark, scored_dir):
    assert sorted(evaluation.roc_curve(spark, scored_dir).collect()) == [
        (1, 0, None, 0, 0, 0, 0),
        (1, 1, 0.9, 1, 0, 1 / 4, 0),
        (1, 2, 0.7, 3, 0, 3 / 4, 0),
        (1, 3, 0.5, 4, 1, 1, 1 / 3),
        (1, 4, 0.1, 4, 3, 1, 1),
    ]


def test_auc_gives_tied_pairs_half_weight(spark, scored_dir):
    two_class_result, single_class_result = sorted(
        evaluation.auc_best_threshold(spark, scored_dir).collect()
    )
    assert two_class_result == (
        1,
        "test",
        4,
        3,
        pytest.approx(11.5 / 12),
        0.7,
        3 / 4,
        0,
    )
    assert single_class_result == (2, "test", 1, 0, None, None, None, None)


def test_box_plot_whiskers_end_at_most_extreme_scores_within_fences(spark, tmp_path):
    latest_attempts = [
        (trial_id, 2, 7, "relu", score)
        for trial_id, score in enumerate([1.0, 2.0, 3.0, 5.0, 6.0, 100.0, math.nan])
    ]
    superseded_attempt = (6, 1, 7, "relu", 4.0)
    write(
        spark,
        tmp_path,
        "trials",
        "trial_id attempt study_id activation val_score",
        [*latest_attempts, superseded_attempt],
    )
    box_stats = trial_analysis.score_box_stats(spark, str(tmp_path)).collect()
    assert box_stats == [(7, "score_by_activation", "relu", 6, 2.25, 4, 5.75, 1, 6, 1)]
