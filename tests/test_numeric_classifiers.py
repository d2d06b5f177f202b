import hashlib

import numpy as np
import pandas as pd
import pytest

from foldwise.models.decision_tree import TreeSetting, impurity
from foldwise.models.numeric_svc import NumericSvc, polynomial_feature_map
from foldwise.models.numeric_tree import NumericTrees
from foldwise.models.shards import DataSplit, TrainingRows
from foldwise.models.svc import SvcSetting
from foldwise.operators.features import AffineMap
from foldwise.plans import numeric_classifiers
from foldwise.roles import ColumnRoles
from foldwise.sources.outputs import Output
from tests import brute_force, tables

ROLES = ColumnRoles("id", ("a", "b", "c"), ("label",))
CUT = DataSplit((0,), (1,))
RNG = np.random.default_rng(0)
POINTS = RNG.integers(0, 12, (600, 3)).astype(float)
LABELS = (POINTS[:, 0] * POINTS[:, 1] + RNG.normal(0, 15, 600) > 30).astype(float)


def make_training_rows(spark, target: np.ndarray) -> TrainingRows:
    pdf = (
        pd.DataFrame(np.column_stack([POINTS, target]), columns=ROLES.values)
        .rename_axis("id")
        .reset_index()
    )
    return TrainingRows(spark.createDataFrame(pdf), ROLES, "id % 2")


def predict_tree_probabilities(
    x, labels, queries, setting: TreeSetting, depth: int = 0
) -> np.ndarray:
    """Return each query's probability of label 1 from a tree built by exhaustive split search."""

    def weighted_impurity(mask) -> float:
        return mask.sum() * impurity(
            np.bincount(labels[mask].astype(int), minlength=2), setting.criterion
        )

    probabilities = np.full(len(queries), labels.mean())
    candidate_splits = [
        (
            weighted_impurity(column <= threshold)
            + weighted_impurity(column > threshold),
            feature,
            threshold,
        )
        for feature, column in enumerate(x.T)
        for threshold in np.unique(column)
        if setting.min_leaf <= (column <= threshold).sum() <= len(x) - setting.min_leaf
    ]
    if (
        candidate_splits
        and 0 < labels.mean() < 1
        and len(x) >= setting.min_split
        and depth < setting.max_depth
    ):
        _, feature, threshold = min(candidate_splits)
        for compare in (np.less_equal, np.greater):
            mask, query_mask = compare(x[:, feature], threshold), compare(
                queries[:, feature], threshold
            )
            probabilities[query_mask] = predict_tree_probabilities(
                x[mask], labels[mask], queries[query_mask], setting, depth + 1
            )
    return probabilities


def expected_splits(data_dir: str) -> pd.DataFrame:
    samples = tables.samples(data_dir).assign(
        label=lambda pdf: (pdf.y2 > 0).astype(int)
    )
    samples["digest"] = [
        hashlib.md5(f"split:42:{sample_id}".encode()).hexdigest()
        for sample_id in samples.sample_id
    ]
    by_label = samples.sort_values("digest").groupby("label")
    rank = by_label.cumcount().sort_index()
    class_size = by_label.label.transform("size").sort_index()
    boundaries = [
        class_size // 5,
        class_size // 5 + (class_size - class_size // 5) // 5,
    ]
    splits = pd.Series(
        np.select([rank < end for end in boundaries], ["test", "validation"], "fit"),
        rank.index,
    )
    return samples.assign(split=splits)[["sample_id", "split", "label"]]


def test_full_and_pruned_trees_match_exhaustive_split_search(spark, monkeypatch):
    monkeypatch.setattr("foldwise.models.numeric_tree.NODES_PER_ITEM", 3)
    settings = [
        TreeSetting("gini", 6, 2, 5),
        TreeSetting("gini", 2, 2, 5),
        TreeSetting("entropy", 5, 7, 40),
    ]
    learner = NumericTrees(make_training_rows(spark, LABELS))
    expected = [
        predict_tree_probabilities(POINTS[::2], LABELS[::2], POINTS[1::2], setting)
        for setting in settings
    ]
    np.testing.assert_allclose(
        learner.validate(CUT, settings),
        ((np.array(expected) > 0.5) == LABELS[1::2]).mean(axis=1),
    )
    np.testing.assert_allclose(
        learner.fit(CUT, settings[0])(POINTS[1::2])[:, 1], expected[0]
    )


@pytest.mark.parametrize(
    "kernel",
    [
        SvcSetting("linear", 1),
        SvcSetting("poly", 1, 0.3, 3, 0),
        SvcSetting("poly", 1, 2, 2, 5),
    ],
)
def test_polynomial_feature_map_matches_kernel_up_to_a_constant(kernel):
    features = polynomial_feature_map(
        AffineMap(np.zeros(3), np.eye(3), np.zeros(3)), kernel
    )(POINTS[:20])
    assert np.ptp(features @ features.T - kernel.gram(POINTS[:20], POINTS[:20])) < 1e-6


def test_linear_svc_minimises_regularised_hinge_loss(spark):
    (model,) = NumericSvc(make_training_rows(spark, 2 * LABELS - 1)).fit(
        CUT, [SvcSetting("linear", 3)]
    )
    z = np.column_stack(
        [np.ones(300), brute_force.fit_standardiser(POINTS[::2])(POINTS[::2])]
    )
    design = (2 * LABELS[::2, None] - 1) * z
    residuals = np.ones(300)
    for _ in range(300):
        irls_solution = np.linalg.solve(
            design.T / residuals @ design + np.diag([0, 2, 2, 2]) / 3,
            design.T @ (1 + 1 / residuals),
        )
        residuals = np.abs(1 - design @ irls_solution).clip(1e-7)
    solutions = (np.linalg.lstsq(z, model(POINTS[::2])[:, 0])[0], irls_solution)
    loss, optimal_loss = (
        weights[1:] @ weights[1:] / 2 + 3 * (1 - design @ weights).clip(0).sum()
        for weights in solutions
    )
    assert loss <= 1.01 * optimal_loss


def test_tree_study_refits_best_setting_on_non_test_rows(spark, data_dir, tmp_path):
    result = (
        numeric_classifiers.numeric_tree_study(spark, data_dir, tmp_path)
        .toPandas()
        .sort_values("sample_id")
    )
    version = Output(spark, tmp_path).current()
    train_rows = result[result.split != "test"]
    trials, nodes = (
        pd.read_parquet(version.path(name)) for name in ("trials", "nodes")
    )
    assert (
        result[["sample_id", "split", "label"]].values.tolist()
        == expected_splits(data_dir).values.tolist()
    )
    assert len(trials) == 160 and set(result.validation_accuracy) == {
        trials.validation_accuracy.max()
    }
    np.testing.assert_allclose(
        result.score, result.leaf.map(train_rows.groupby("leaf").label.mean())
    )
    assert set(result.leaf) == set(nodes[nodes.feature.isna()].path)
    accuracy = (result.predicted == result.label)[result.split == "test"].mean()
    assert (
        pd.read_parquet(version.path("verdicts")).test_accuracy.item()
        == pytest.approx(accuracy)
        and accuracy > 0.88
    )


@pytest.mark.filterwarnings("error:.*not converged")
def test_svc_study_scores_every_row_with_each_kernel(spark, data_dir, tmp_path):
    result = numeric_classifiers.numeric_svc_study(spark, data_dir, tmp_path).toPandas()
    trials = pd.read_parquet(Output(spark, tmp_path).current().path("trials"))
    test_rows = result[result.split == "test"]
    assert len(trials) == 29 and len(result) == 3 * len(tables.samples(data_dir))
    assert result.validation_accuracy.equals(
        result.kernel.map(trials.groupby("kernel").validation_accuracy.max())
    )
    assert result.chosen.equals(result.gamma.notna()) and result.degree.notna().equals(
        result.kernel == "poly"
    )
    accuracy = (test_rows.predicted == test_rows.label).groupby(test_rows.kernel).mean()
    assert accuracy["rbf"] > 0.9 and accuracy.min() > 0.65
