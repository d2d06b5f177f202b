import pandas as pd
import pytest

from foldwise.models.numeric_votes import NeighbourClassifier, VoteSetting
from foldwise.plans.numeric_voting import numeric_knn_study
from foldwise.roles import ColumnRoles
from foldwise.runtime import create_small_dataframe
from foldwise.sources.outputs import Output

ROLES = ColumnRoles("id", ("x",), ("label",))
SCHEMA = "id bigint, x double, label int"


def test_votes_match_hand_computed_values(spark):
    # The standard deviation of x is 1. Rows 1, 3 and 4 have validity 2/3, and row 2 has validity 0.
    train_df = create_small_dataframe(
        spark, [(1, -1.0, 1), (2, -1.0, 0), (3, 1.0, 1), (4, 1.0, 1)], SCHEMA
    )
    query_df = create_small_dataframe(spark, [(7, -1.0, None), (8, -0.5, None)], SCHEMA)
    expected = {
        ("plain", 2): [(1 / 2, 0), (1 / 2, 0)],
        ("plain", 9): [(3 / 4, 1), (3 / 4, 1)],
        ("weighted", 3): [(1 / 2, 0), ((2 + 2 / 3) / (4 + 2 / 3), 1)],
        ("modified", 2): [(1, 1), (1, 1)],
        ("radius", 0.25): [(1 / 2, 0), (3 / 4, 1)],
        ("radius", 0.5): [(1 / 2, 0), (1 / 2, 0)],
    }
    classifier = NeighbourClassifier(train_df, ROLES, broadcast_bytes=0)
    scored = classifier.score(
        query_df, [VoteSetting(*setting) for setting in expected]
    ).collect()
    assert len(scored) == 12
    for row in scored:
        assert (row.score, row.predicted) == pytest.approx(
            expected[row.method, row.parameter][row.id - 7]
        )


def test_falls_back_to_nearest_label_with_null_score_when_no_neighbour_is_valid(spark):
    classifier = NeighbourClassifier(
        create_small_dataframe(spark, [(1, 0.0, 0), (2, 1.0, 1)], SCHEMA), ROLES
    )
    query_df = create_small_dataframe(spark, [(7, 0.9, None)], SCHEMA)
    assert classifier.score(query_df, [VoteSetting("modified", 3)]).collect() == [
        (7, "modified", 3, 2, None, 1)
    ]
    with pytest.raises(ValueError, match="Unknown methods of voting: loudest"):
        classifier.score(query_df, [VoteSetting("loudest", 3)])


def test_knn_study_accepts_custom_features_and_label_and_reports_best_setting(
    spark, tiny_dir, tmp_path
):
    grid = [
        VoteSetting("plain", 500),
        VoteSetting("radius", 0.3),
        VoteSetting("radius", 99),
    ]
    result = numeric_knn_study(
        spark, tiny_dir, tmp_path, ["y1", "x1"], "y1 > 0", grid
    ).toPandas()
    version = Output(spark, tmp_path).current()
    chosen = result[result.chosen]
    trials, summary, confusion_matrix = map(
        pd.read_parquet, map(version.path, ("trials", "summary", "confusion_matrix"))
    )
    assert (
        set(zip(chosen.method, chosen.parameter))
        == {("radius", 0.3)}
        == set(zip(summary.method, summary.parameter))
    )
    assert summary.test_accuracy[0] == pytest.approx(
        (chosen.predicted == chosen.label).mean()
    )
    large_k_count, small_radius_count, large_radius_count = trials.sort_values(
        ["method", "parameter"]
    ).mean_neighbours
    assert (
        small_radius_count < large_radius_count == large_k_count
        and confusion_matrix.n.sum() == len(chosen)
    )
    assert all(
        map(version.has, ("set_aside", "class_report", "roc_curve", "roc_summary"))
    )
