"""Support vector classifiers (SVCs) for the categorical cases, with one model per problem and setting."""

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from foldwise.models.pattern_search import PatternSearch
from foldwise.models.svc import SVC, SvcSetting
from foldwise.operators.ordering import first_per_group
from foldwise.operators.trials import mean_scores
from foldwise.plans.classification import (
    HAS_BOTH_LABELS,
    HAS_FIVE_PER_CLASS,
    Problems,
    summary,
)
from foldwise.sources.outputs import Output
from foldwise.sources.tables import ATTRIBUTES

NUM_FEATURES = len(ATTRIBUTES.levels(drop_first=True))

# 1 / n_features is a suitable gamma for standardised features.
DEFAULT_GAMMA = 1 / NUM_FEATURES


def _build_kernel_grid(
    kernel: str, c_values, gammas=(None,), degrees=(None,), offsets=(None,)
) -> list[SvcSetting]:
    combinations = itertools.product(c_values, degrees, gammas, offsets)
    return [
        SvcSetting(kernel, c, gamma, degree, offset)
        for c, degree, gamma, offset in combinations
    ]


# Hyperparameter grids by problem.
GRIDS = {
    "p1": [
        *_build_kernel_grid("linear", (0.1, 1, 10, 100, 1000)),
        *_build_kernel_grid(
            "rbf", (0.1, 1, 10, 100, 1000), gammas=(DEFAULT_GAMMA, 0.001, 0.01, 0.1, 1)
        ),
        *_build_kernel_grid(
            "poly",
            (0.1, 1, 10, 100),
            degrees=(2, 3, 4),
            gammas=(DEFAULT_GAMMA,),
            offsets=(0,),
        ),
    ],
    "p2": [
        *_build_kernel_grid("linear", (0.1, 1, 10, 100)),
        *_build_kernel_grid(
            "rbf", (1, 10, 100, 1000), gammas=(DEFAULT_GAMMA, 0.01, 0.1, 1, 10)
        ),
        *_build_kernel_grid(
            "poly",
            (1, 10, 100, 1000),
            degrees=(2, 3, 4, 5),
            gammas=(DEFAULT_GAMMA, 0.1, 1),
            offsets=(0, 1, 10),
        ),
    ],
}


def default_grid(base_gamma: float) -> list[SvcSetting]:
    """Build the grid for problems not in ``GRIDS``, where ``base_gamma`` is 1 / n_features."""
    return [
        *_build_kernel_grid("linear", (0.01, 0.1, 1, 10, 100)),
        *_build_kernel_grid(
            "rbf", (0.1, 1, 10, 100), gammas=(base_gamma, 0.01, 0.1, 1)
        ),
        *_build_kernel_grid(
            "poly",
            (0.1, 1, 10, 100),
            degrees=(2, 3),
            gammas=(base_gamma,),
            offsets=(0,),
        ),
    ]


def margin_grid(problem: str) -> list[SvcSetting]:
    """Return the SVC hyperparameter grid for a problem, in tie-break order."""
    return GRIDS.get(problem) or default_grid(DEFAULT_GAMMA)


def linear_svc_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit soft-margin linear SVCs per problem over a range of C values and evaluate them on the test set."""
    problems = Problems(spark, data_dir, HAS_BOTH_LABELS)
    settings = _build_kernel_grid("linear", (0.01, 0.1, 1, 10, 100))
    models_df = PatternSearch(
        problems.packed, ATTRIBUTES, SVC, lambda _: settings, lanes=len(settings)
    ).fit_all()
    weight_exprs = (f"details.weights[{i}] AS w{i + 1}" for i in range(NUM_FEATURES))
    metric_columns = ("details.objective", "train_accuracy", "test_accuracy")
    return models_df.selectExpr(
        "problem", "c", "details.intercept", *weight_exprs, *metric_columns
    )


def kernel_svc_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an RBF and a quadratic-kernel SVC on each problem's training set and classify its test set."""
    problems = Problems(spark, data_dir, HAS_BOTH_LABELS)
    settings = [
        SvcSetting("rbf", c=10, gamma=DEFAULT_GAMMA),
        SvcSetting("poly", c=1, gamma=1, degree=2, offset=1),
    ]
    search = PatternSearch(
        problems.packed, ATTRIBUTES, SVC, lambda _: settings, lanes=len(settings)
    )
    scored_df = search.score(problems.test_cases, search.fit_all(), "kernel")
    return scored_df.select(
        "case_id", "kernel", "problem", "label", "score", "predicted"
    )


def svc_classifier_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grid: Callable[[str], list] = margin_grid,
) -> DataFrame:
    """Tune linear, RBF and polynomial SVCs per problem on a validation split, then refit the best model.

    Writes the ranked ``trials``, ``best_per_kernel``, ``scores_by_cost_and_gamma``, the test reports and a
    ``summary``. Returns the best model's predictions on the test set.
    """
    problems = Problems(spark, data_dir, HAS_FIVE_PER_CLASS, validation_share=0.2)
    search = PatternSearch(problems.packed, ATTRIBUTES, SVC, grid)
    trials_df, best_models_df = search.tune()
    Output(spark, output).save_all(
        trials=trials_df,
        best_per_kernel=first_per_group(trials_df, ["problem", "kernel"], ["place"]),
        scores_by_cost_and_gamma=mean_scores(
            trials_df, ["problem", "kernel", "c", "gamma"], "validation_accuracy"
        ),
        summary=summary(best_models_df),
        **problems.reports(search.scored_cells(best_models_df)),
    )
    setting_expr = f"to_json(struct({', '.join(SvcSetting._fields)})) AS setting"
    scored_df = search.score(
        problems.test_cases, best_models_df, setting_expr, "validation_accuracy"
    )
    return scored_df.select(
        "case_id", "problem", "setting", "validation_accuracy", "score", "predicted"
    )
