"""Decision tree classifiers for the categorical cases, one per problem."""

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.models.decision_tree import (
    DECISION_TREE,
    TreeSetting,
    important_features,
    tree_nodes,
)
from foldwise.models.pattern_search import PatternSearch
from foldwise.plans.classification import (
    HAS_TRAINING,
    HAS_VALIDATION_AND_TEST,
    Problems,
    summary,
)
from foldwise.sources.outputs import Output
from foldwise.sources.tables import ATTRIBUTES

# Candidate (max_depth, min_leaf, min_split) values for each problem. None means unlimited depth.
GRID_AXES = {
    "p1": ((None, 10, 15), (1,), (2,)),
    "p2": ((3, 5, 7, 10), (2, 4, 6, 8), (5, 10, 15, 20)),
}
DEFAULT_AXES = ((3, 5, 7, 10, 15), (2, 4, 8, 16), (5, 10, 20, 30))


def tree_grid(problem: str | None = None) -> list[TreeSetting]:
    """Return the hyperparameter grid for a problem, in tie-break order."""
    axes = GRID_AXES.get(problem, DEFAULT_AXES)
    return [
        TreeSetting(*values) for values in itertools.product(("gini", "entropy"), *axes)
    ]


def accuracy_aggregates() -> list[Column]:
    """Return aggregate expressions for the mean, population standard deviation and maximum of validation accuracy."""
    agg_funcs = {"mean": "avg", "sd": "stddev_pop", "best": "max"}
    return [
        F.expr(f"{agg_func}(validation_accuracy) AS {name}_accuracy")
        for name, agg_func in agg_funcs.items()
    ]


def _grow(spark: SparkSession, data_dir: str, setting: TreeSetting) -> DataFrame:
    problems = Problems(spark, data_dir, HAS_TRAINING)
    return PatternSearch(
        problems.packed, ATTRIBUTES, DECISION_TREE, lambda _: [setting], lanes=1
    ).fit_all()


def decision_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unpruned Gini tree per problem and list its nodes with their split features, class counts and impurity."""
    nodes_df = tree_nodes(
        _grow(spark, data_dir, TreeSetting("gini"))
    ).withColumnRenamed("impurity", "gini")
    return nodes_df.select(
        "problem", "path", "depth", "feature", "count_0", "count_1", "gini", "predicted"
    )


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten one-hot features by information gain in each problem's lightly pruned tree."""
    setting = TreeSetting("entropy", max_depth=10, min_leaf=2, min_split=5)
    return important_features(_grow(spark, data_dir, setting), ATTRIBUTES)


def tree_classifier_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grid: Callable[[str], list] = tree_grid,
) -> DataFrame:
    """Tune a decision tree per problem on a validation split, then refit and test the best model.

    Writes the ranked ``trials``, ``scores_by_depth``, ``scores_by_criterion``, the final tree's ``nodes`` and
    ``important_features``, ``verdicts``, the test reports and ``summary``. Returns each problem's best
    hyperparameters and their metrics.
    """
    problems = Problems(spark, data_dir, HAS_VALIDATION_AND_TEST, validation_share=0.2)
    search = PatternSearch(problems.packed, ATTRIBUTES, DECISION_TREE, grid, lanes=4)
    trials_df, best_models_df = search.tune()
    Output(spark, output).save_all(
        trials=trials_df,
        scores_by_depth=trials_df.groupBy("problem", "max_depth").agg(
            *accuracy_aggregates()
        ),
        scores_by_criterion=trials_df.groupBy("problem", "criterion").agg(
            *accuracy_aggregates()
        ),
        nodes=tree_nodes(best_models_df),
        important_features=important_features(best_models_df, ATTRIBUTES),
        verdicts=problems.verdicts(best_models_df, trees=True),
        summary=summary(best_models_df),
        **problems.reports(search.scored_cells(best_models_df)),
    )
    metric_columns = (
        "validation_accuracy",
        "leaves",
        "train_accuracy",
        "test_accuracy",
    )
    return best_models_df.select("problem", *TreeSetting._fields, *metric_columns)
