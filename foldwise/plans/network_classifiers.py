"""Neural classifiers for the categorical cases: three MLP searches, a regularisation study and cascade correlation."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.expressions import text
from foldwise.models.cascade import CASCADE, CascadeSetting
from foldwise.models.mlp import MLP, CASES_PER_WORKER, MlpSetting
from foldwise.models.network_search import NetworkSearch
from foldwise.models.pattern_search import PatternSearch
from foldwise.operators.histories import gap_verdict
from foldwise.operators.ordering import top_per_group
from foldwise.operators.trials import mean_scores
from foldwise.plans.classification import (
    HAS_FIVE_PER_CLASS,
    HAS_TRAINING,
    Problems,
    summary,
)
from foldwise.runtime import materialise
from foldwise.sources.csv_exports import write_results
from foldwise.sources.outputs import Output
from foldwise.sources.tables import ATTRIBUTES

# Ten hand-picked MLP settings, given as (hidden layers, activation, L2 penalty).
SHORTLIST = [
    MlpSetting(layers, activation, alpha=alpha, max_epochs=2000)
    for layers, activation, alpha in (
        ((3,), "tanh", 0.0001),
        ((4,), "tanh", 0.0001),
        ((5,), "tanh", 0.001),
        ((6,), "relu", 0.0001),
        ((8,), "relu", 0.0001),
        ((10,), "relu", 0.001),
        ((4, 3), "tanh", 0.0001),
        ((5, 3), "tanh", 0.001),
        ((6, 4), "relu", 0.0001),
        ((8, 4), "relu", 0.0001),
    )
]

# One-factor-at-a-time sweep around the default MLP: 30 (factor, level, setting) trials.
PLAIN_SGD = MlpSetting(solver="sgd", rate=0.01)
SWEPT_LAYERS = ((4,), (8,), (16,), (8, 4), (12, 6), (16, 8, 4))
FACTOR_SWEEP = [
    *(
        ("alpha", str(alpha), MlpSetting(alpha=alpha))
        for alpha in (0.0001, 0.001, 0.01, 0.1)
    ),
    *(
        ("momentum", str(momentum), PLAIN_SGD._replace(momentum=momentum))
        for momentum in (0.5, 0.7, 0.9, 0.95, 0.99)
    ),
    *(
        ("rate", str(rate), MlpSetting(rate=rate))
        for rate in (0.0001, 0.001, 0.01, 0.1)
    ),
    *(
        ("batch", str(batch_size), MlpSetting(batch=batch_size))
        for batch_size in (8, 16, 32, 64)
    ),
    ("batch", "auto", MlpSetting()),
    *(
        ("activation", name, MlpSetting(activation=name))
        for name in ("relu", "tanh", "logistic")
    ),
    *(
        ("layers", "-".join(map(str, layers)), MlpSetting(layers))
        for layers in SWEPT_LAYERS
    ),
    ("solver", "sgd", PLAIN_SGD),
    ("solver", "adam", MlpSetting()),
    ("solver", "lbfgs", MlpSetting(solver="lbfgs")),
]

# The full grid of 72 MLP settings.
FULL_GRID = [
    MlpSetting(
        layers, activation, alpha=alpha, rate=rate, early_stopping=early_stopping
    )
    for layers, activation, alpha, rate, early_stopping in itertools.product(
        ((4,), (8,), (8, 4)),
        ("relu", "tanh"),
        (0.0001, 0.001, 0.01),
        (0.001, 0.01),
        (True, False),
    )
]

# The same large MLP without and with L2 regularisation. The penalty is alpha / 16 regardless of batch size.
OVERPARAMETERISED_MLP = MlpSetting(
    (32, 16), rate=0.01, max_epochs=400, snapshot_every=10, penalty_cases=8
)
REGULARISATION_RUNS = [
    OVERPARAMETERISED_MLP._replace(alpha=0.0),
    OVERPARAMETERISED_MLP._replace(alpha=0.1),
]

OUTCOME_COLUMNS = ("train_accuracy", "validation_accuracy", "iterations", "converged")


def _build_search(
    problems: Problems, settings: Sequence[MlpSetting], cases_per_worker: int
) -> NetworkSearch:
    return NetworkSearch(
        problems.packed,
        ATTRIBUTES,
        MLP,
        lambda _: settings,
        lanes=1,
        worker_cases=cases_per_worker,
    )


def _with_outcome(trials_df: DataFrame, best_models_df: DataFrame) -> DataFrame:
    """Join the best models' test accuracy onto the trials, format ``layers`` as a string and add ``converged``."""
    joined_df = trials_df.join(
        best_models_df.select("problem", "trial", "test_accuracy"),
        ["problem", "trial"],
        "left",
    )
    flattened_df = joined_df.withColumn("layers", F.expr("array_join(layers, '-')"))
    return flattened_df.selectExpr("*", "iterations < max_epochs AS converged")


def mlp_classifier_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grid: Sequence[MlpSetting] = SHORTLIST,
    cases_per_worker: int = CASES_PER_WORKER,
) -> DataFrame:
    """Select the best of ten small MLPs per problem on a validation split, refit it and score the test set.

    Writes ``trials``, the refitted model's ``losses``, the test reports with the ROC curve, and a ``summary``.
    """
    problems = Problems(spark, data_dir, HAS_FIVE_PER_CLASS, validation_share=0.2)
    search = _build_search(problems, grid, cases_per_worker)
    trials_df, best_models_df = search.tune()
    losses_df = best_models_df.selectExpr(
        "problem", "posexplode(details.losses) AS (done, loss)"
    )
    Output(spark, output).save_all(
        trials=trials_df,
        losses=losses_df.selectExpr("problem", "done + 1 AS epoch", "loss"),
        summary=summary(best_models_df),
        **problems.reports(search.scored_cells(best_models_df), roc=True),
    )
    scored_df = search.score(
        problems.test_cases, best_models_df, "trial AS setting", "validation_accuracy"
    )
    return scored_df.select(
        "case_id", "problem", "setting", "validation_accuracy", "score", "predicted"
    )


def mlp_factor_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cases_per_worker: int = CASES_PER_WORKER,
) -> DataFrame:
    """Vary one MLP hyperparameter at a time over 30 trials per problem, then refit and test the best model.

    Writes the ``trials`` as CSV by problem, failures included, ``best_per_factor``, ``verdicts`` and the test reports.
    """
    problems = Problems(spark, data_dir, HAS_FIVE_PER_CLASS, validation_share=0.2)
    factors, levels, settings = zip(*FACTOR_SWEEP)
    search = _build_search(problems, settings, cases_per_worker)
    trials_df, best_models_df = search.tune()
    sweep_df = _with_outcome(trials_df, best_models_df).selectExpr(
        "*",
        f"elt(trial, {', '.join(map(text, factors))}) AS factor",
        f"elt(trial, {', '.join(map(text, levels))}) AS level",
    )
    with Output(spark, output).publish() as version:
        write_results(
            sweep_df.repartition("problem"), version.path("trials"), per="problem"
        )
        version.save_all(
            best_per_factor=top_per_group(
                sweep_df, ["problem", "factor"], ["place"], 3, "place_in_factor"
            ),
            verdicts=problems.verdicts(best_models_df, trees=False),
            **problems.reports(search.scored_cells(best_models_df)),
        )
    return sweep_df.selectExpr(
        "problem",
        "factor",
        "level",
        *OUTCOME_COLUMNS,
        "place = 1 AS chosen",
        "test_accuracy",
    )


def mlp_grid_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grid: Sequence[MlpSetting] = FULL_GRID,
    cases_per_worker: int = CASES_PER_WORKER,
) -> DataFrame:
    """Rank a grid of 72 MLPs per problem, with and without early stopping, then refit and test the best model.

    Writes ``set_aside``, ``trials`` with any failures, ``early_stopping_effect``, ``scores_by_alpha_and_rate``
    and ``scores_by_layers_and_activation``.
    """
    problems = Problems(spark, data_dir, HAS_FIVE_PER_CLASS, validation_share=0.2)
    trials_df = _with_outcome(*_build_search(problems, grid, cases_per_worker).tune())
    Output(spark, output).save_all(
        set_aside=problems.set_aside,
        trials=trials_df,
        early_stopping_effect=trials_df.groupBy("problem", "early_stopping").agg(
            F.expr("avg(validation_accuracy) AS mean_accuracy"),
            F.expr("max(validation_accuracy) AS best_accuracy"),
            F.expr("avg(iterations) AS mean_iterations"),
        ),
        scores_by_alpha_and_rate=mean_scores(
            trials_df, ["problem", "alpha", "rate"], "validation_accuracy"
        ),
        scores_by_layers_and_activation=mean_scores(
            trials_df, ["problem", "layers", "activation"], "validation_accuracy"
        ),
    )
    setting_columns = ("layers", "activation", "alpha", "rate", "early_stopping")
    return trials_df.select(
        "problem", *setting_columns, *OUTCOME_COLUMNS, "place", "test_accuracy"
    )


def _accuracy_curves(problems: Problems, runs_df: DataFrame) -> DataFrame:
    """Compute train and validation accuracy at each snapshot epoch, forward-filling runs that stopped early."""

    def build_accuracy_expr(split: str) -> str:
        cells_expr = f"filter(cells, cell -> cell.part = '{split}')"
        correct_expr = f"filter({cells_expr}, cell -> cell.label = int(snapshot[cell.pattern] > 0.5D))"
        return " / ".join(
            f"aggregate({array_expr}, 0L, (total, cell) -> total + cell.n)"
            for array_expr in (correct_expr, cells_expr)
        )

    epoch_expr = (
        "explode(sequence(snapshot_every, max_epochs, snapshot_every)) AS epoch"
    )
    snapshot_expr = "coalesce(try_element_at(details.snapshots, int(epoch div snapshot_every)), scores) AS snapshot"
    curves_df = (
        runs_df.join(problems.packed, "problem")
        .selectExpr("*", epoch_expr)
        .selectExpr("*", snapshot_expr)
        .selectExpr(
            *("problem", "alpha", "epoch", "test_accuracy"),
            f"{build_accuracy_expr('fit')} AS train_accuracy",
            f"{build_accuracy_expr('validation')} AS validation_accuracy",
        )
    )
    return curves_df.selectExpr("*", "train_accuracy - validation_accuracy AS gap")


def mlp_regularisation_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cases_per_worker: int = CASES_PER_WORKER,
) -> DataFrame:
    """Train a large MLP with and without L2 regularisation and track the train-validation accuracy gap.

    Writes ``set_aside``, both ``networks`` with their test accuracy and largest gap, and the metric ``changes`` due
    to regularisation. Returns train and validation accuracy at every tenth epoch with the ``verdict``.
    """
    problems = Problems(spark, data_dir, HAS_FIVE_PER_CLASS, validation_share=0.3)
    curves_df = materialise(
        _accuracy_curves(
            problems,
            _build_search(problems, REGULARISATION_RUNS, cases_per_worker).fit_all(),
        )
    )
    metric_columns = ("gap", "validation_accuracy", "test_accuracy")
    networks_df = curves_df.groupBy("problem", "alpha").agg(
        F.expr("max(gap) AS largest_gap"),
        *(F.expr(f"max_by({name}, epoch) AS {name}") for name in metric_columns),
    )
    changes_df = networks_df.groupBy("problem").agg(
        *(
            F.expr(f"max_by({name}, alpha) - min_by({name}, alpha) AS {name}_change")
            for name in metric_columns
        )
    )
    assessment_df = changes_df.selectExpr(
        "*", f"{gap_verdict('-gap_change')} AS verdict"
    )
    saved_tables = Output(spark, output).save_all(
        set_aside=problems.set_aside, networks=networks_df, changes=assessment_df
    )
    return curves_df.drop("test_accuracy").join(
        saved_tables["changes"].select("problem", "verdict"), "problem"
    )


def cascade_network_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a cascade-correlation classifier per problem and score all its cases.

    Writes ``growth``, the training MSE by number of hidden units.
    """
    problems = Problems(spark, data_dir, HAS_TRAINING)
    search = PatternSearch(
        problems.packed, ATTRIBUTES, CASCADE, lambda _: [CascadeSetting()], lanes=1
    )
    networks_df = materialise(search.fit_all())
    training_curve_df = networks_df.selectExpr(
        "problem", "posexplode(details.errors) AS (units, train_mse)"
    )
    Output(spark, output).save_all(growth=training_curve_df)
    scored_df = search.score(
        problems.cases, networks_df, "units", "details.errors[units] AS train_mse"
    )
    return scored_df.select(
        "case_id",
        "problem",
        "subset",
        "label",
        "score",
        "predicted",
        "units",
        "train_mse",
    )
