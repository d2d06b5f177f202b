"""Decision trees and support vector machines for binary classification on any table of numeric features."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.expressions import number, quoted
from foldwise.models.decision_tree import TreeSetting, impurity
from foldwise.models.exact_tree import ExactTrees
from foldwise.models.numeric_svc import NumericSvc
from foldwise.models.numeric_tree import NumericTrees, Tree
from foldwise.models.shards import DataSplit, TrainingRows
from foldwise.models.svc import SVC, SvcSetting
from foldwise.models.validation import places
from foldwise.operators import class_metrics
from foldwise.operators.features import apply_model
from foldwise.operators.ordering import first_per_group
from foldwise.operators.splits import ExactSplit
from foldwise.operators.trials import mean_scores
from foldwise.plans.margin_classifiers import default_grid
from foldwise.plans.regression import with_literal_columns
from foldwise.plans.tree_classifiers import accuracy_aggregates, tree_grid
from foldwise.roles import ColumnRoles
from foldwise.runtime import materialise, create_small_dataframe, stage
from foldwise.sources.outputs import Output
from foldwise.sources.tables import (
    INPUTS,
    read_table,
    read_valid_samples,
    get_invalid_rows,
    get_valid_samples,
)

# Default SQL expression for deriving the binary label from the measurements.
LABEL = "y2 > 0"

SEARCH = DataSplit((0,), (1,))
REFIT = DataSplit((0, 1))
TREE_SETTING_SCHEMA = "criterion string, max_depth int, min_leaf int, min_split int"
NODE_PATH_SQL = "concat('r', translate(substr(bin(bigint(path)), 2), '01', 'lh'))"


class LabelledRows:
    """A stratified split of distinct samples with finite ``features`` and a 0/1 ``label`` SQL expression.

    Within each class, 20% of the rows go to ``test`` and 20% of the remainder to ``validation``, both rounded down.
    The rest go to ``fit``. The assignment is stored in the ``split`` column.
    """

    def __init__(
        self, samples_df: DataFrame, id_column: str, features: Sequence[str], label: str
    ):
        self.spark = samples_df.sparkSession
        self.roles = ColumnRoles(id_column, tuple(features), ("label",))
        feature_exprs = (
            f"double({quoted(name)}) AS {quoted(name)}" for name in features
        )
        remaining_df = materialise(
            samples_df.selectExpr(
                quoted(id_column), *feature_exprs, f"int({label}) AS label"
            )
        )
        split_dfs = []
        for holdout_name in ("test", "validation"):
            split_df = stage(
                ExactSplit.per_stratum(remaining_df, id_column, ["label"])
                .assign(remaining_df, holdout_name)
                .drop("quota")
            )
            remaining_df = split_df.filter("split = 'fit'").drop("split")
            split_dfs.append(split_df)
        self.development = split_dfs[1]
        self.rows = split_dfs[0].filter("split = 'test'").union(split_dfs[1])
        self.validation_labels = (
            split_dfs[1]
            .filter("split = 'validation'")
            .select("label")
            .distinct()
            .count()
        )

    def training(self, target_expr: str = "label") -> TrainingRows:
        """Return the rows for the ``SEARCH`` and ``REFIT`` splits, with the SQL ``target_expr`` as the target."""
        columns = map(quoted, (self.roles.id, *self.roles.inputs))
        development_df = self.development.selectExpr(
            *columns, "split", f"double({target_expr}) AS label"
        )
        return TrainingRows(development_df, self.roles, "split = 'validation'")

    def reports(
        self, scored_df: DataFrame, validation_accuracy: float, is_tree: bool
    ) -> dict[str, DataFrame]:
        """Build a refitted model's test ``confusion_matrix`` and ``class_report``, and its ``verdicts``.

        ``verdicts`` holds the accuracy per split, the gaps between splits and the generalisation assessment.
        """
        test_df = scored_df.filter("split = 'test'")
        validation_count = self.development.filter("split = 'validation'").count()
        counts_df = class_metrics.stage_counts(
            scored_df.selectExpr("*", "if(split = 'test', 'test', 'train') AS stage"),
            [],
        )
        all_counts_df = counts_df.drop("validation_n", "validation_hits").selectExpr(
            "*",
            f"CAST({validation_count} AS decimal(16)) AS validation_n",
            f"CAST({number(validation_accuracy * validation_count)} AS decimal(16)) AS validation_hits",
        )
        return {
            "confusion_matrix": class_metrics.confusion_counts(test_df, []),
            "class_report": class_metrics.class_report(test_df, []),
            "verdicts": class_metrics.assess_generalisation(
                all_counts_df, [], str(is_tree)
            ),
        }

    def roc_reports(self, scored_df: DataFrame) -> dict[str, Callable[[], DataFrame]]:
        """Return callables that build ``roc_curve`` and ``roc_summary`` (AUC and best threshold).

        Only test rows with a non-null score are used.
        """
        test_df = scored_df.filter("split = 'test' AND score IS NOT NULL")
        metric_fns = {
            "roc_curve": class_metrics.roc_points,
            "roc_summary": class_metrics.roc_summary,
        }
        return {
            name: partial(metric_fn, test_df, [])
            for name, metric_fn in metric_fns.items()
        }

    def nothing(self, schema: str) -> DataFrame:
        """Return an empty DataFrame with the ID, ``split`` and ``label`` columns, followed by those in ``schema``."""
        id_field = f"{quoted(self.roles.id)} {self.rows.dtypes[0][1]}"
        return create_small_dataframe(
            self.spark, [], f"{id_field}, split string, label int, {schema}"
        )


def _describe_tree(
    spark: SparkSession, tree: Tree, features: Sequence[str]
) -> dict[str, DataFrame]:
    split_features = np.where(
        tree.is_inner, np.array(features, object)[tree.inputs], None
    )
    thresholds = np.where(tree.is_inner, tree.thresholds, np.nan)
    importances = tree.importances(len(features))
    nodes_df = create_small_dataframe(
        spark,
        zip(
            tree.paths,
            split_features,
            thresholds,
            *tree.counts.T.astype(int),
            impurity(tree.counts, tree.setting.criterion),
        ),
        "path bigint, feature string, threshold double, count_0 bigint, count_1 bigint, impurity double",
    )
    top_features = sorted(zip(places(-importances), features, importances))[:10]
    return {
        "nodes": nodes_df.selectExpr(f"{NODE_PATH_SQL} AS path", *nodes_df.columns[1:]),
        "important_features": create_small_dataframe(
            spark, top_features, "place int, feature string, importance double"
        ),
    }


def study_trees(
    data: LabelledRows, grid: Sequence[TreeSetting]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Tune a decision tree, refit the best setting and return all scored rows and the report tables.

    Ties are broken by grid order. Both results are empty if there are no validation rows.
    """
    if not data.validation_labels:
        return (
            data.nothing(
                f"{TREE_SETTING_SCHEMA}, validation_accuracy double, leaf string, score double, predicted int"
            ),
            {},
        )
    estimator = NumericTrees(data.training())
    validation_accuracy = estimator.validate(SEARCH, grid)
    best_trial = grid[validation_accuracy.argmax()]._asdict() | {
        "validation_accuracy": validation_accuracy.max()
    }
    tree = estimator.fit(REFIT, grid[validation_accuracy.argmax()])
    scored_df = stage(
        with_literal_columns(
            apply_model(data.rows, data.roles.inputs, ["path", "score"], tree),
            **best_trial,
        ).selectExpr(
            quoted(data.roles.id),
            "split",
            "label",
            *best_trial,
            f"{NODE_PATH_SQL} AS leaf",
            "score",
            "int(score > 0.5) AS predicted",
        )
    )
    trial_rows = sorted(
        zip(places(-validation_accuracy), *zip(*grid), validation_accuracy)
    )
    trials_df = create_small_dataframe(
        data.spark,
        trial_rows,
        f"place int, {TREE_SETTING_SCHEMA}, validation_accuracy double",
    )
    return scored_df, {
        "trials": trials_df,
        "scores_by_depth": trials_df.groupBy("max_depth").agg(*accuracy_aggregates()),
        "scores_by_criterion": trials_df.groupBy("criterion").agg(
            *accuracy_aggregates()
        ),
        **_describe_tree(data.spark, tree, data.roles.inputs),
        **data.reports(scored_df, validation_accuracy.max(), is_tree=True),
    }


def study_margins(
    data: LabelledRows, grid: Sequence[SvcSetting]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Tune SVCs, refit the best setting per kernel and return all rows scored by each, and the report tables.

    Both results are empty unless the validation set contains both classes.
    """
    trial_schema = "kernel string, c double, gamma double, degree int, validation_accuracy double, chosen boolean"
    columns = [
        "kernel",
        quoted(data.roles.id),
        "split",
        "label",
        "c",
        "gamma",
        "degree",
        "validation_accuracy",
    ]
    columns += ["chosen", "score", "predicted"]
    if data.validation_labels < 2:
        return (
            data.nothing(f"{trial_schema}, score double, predicted int").select(
                columns
            ),
            {},
        )
    estimator = NumericSvc(data.training("2 * label - 1"))
    best_by_kernel = {}
    train_accuracy, validation_accuracy = estimator.validate(SEARCH, grid)
    for trial_idx in np.argsort(-validation_accuracy, kind="stable"):
        best_by_kernel.setdefault(grid[trial_idx].kernel, trial_idx)

    def score_rows(trial_idx: int, model) -> DataFrame:
        kernel, c, gamma, degree, _ = grid[trial_idx]
        params = {
            "kernel": kernel,
            "c": float(c),
            "gamma": float(gamma) if kernel == "rbf" else np.nan,
        }
        model_scores_df = apply_model(
            data.rows, data.roles.inputs, ["score"], model
        ).drop(*data.roles.inputs)
        annotated_df = with_literal_columns(
            model_scores_df,
            **params,
            validation_accuracy=validation_accuracy[trial_idx],
            chosen=bool(trial_idx == validation_accuracy.argmax()),
        )
        return annotated_df.selectExpr(
            "*", f"int({number(degree)}) AS degree", "int(score > 0) AS predicted"
        )

    refitted_models = estimator.fit(
        REFIT, [grid[trial_idx] for trial_idx in best_by_kernel.values()]
    )
    scored_df = stage(
        reduce(
            DataFrame.union, map(score_rows, best_by_kernel.values(), refitted_models)
        ).select(columns)
    )
    trials_df = create_small_dataframe(
        data.spark,
        sorted(
            zip(
                places(-validation_accuracy),
                *zip(*grid),
                train_accuracy,
                validation_accuracy,
            )
        ),
        f"place int, {SVC.setting_schema}, train_accuracy double, validation_accuracy double",
    )
    reports = data.reports(
        scored_df.filter("chosen"), validation_accuracy.max(), is_tree=False
    )
    return scored_df, {
        "trials": trials_df,
        "best_per_kernel": first_per_group(trials_df, ["kernel"], ["place"]),
        "scores_by_cost_and_gamma": mean_scores(
            trials_df, ["kernel", "c", "gamma"], "validation_accuracy"
        ),
        "summary": with_literal_columns(
            reports.pop("verdicts"), setting=repr(grid[validation_accuracy.argmax()])
        ),
        **reports,
    }


def run_numeric_study(
    study_fn, spark: SparkSession, data_dir: str, output, features, label, grid
) -> DataFrame:
    """Run ``study_fn`` on the valid samples, write its report tables and return the scored rows.

    Invalid rows are written to ``set_aside``.
    """
    raw_df = read_table(spark, data_dir, "labelled_samples")
    scored_df, tables = study_fn(
        LabelledRows(get_valid_samples(raw_df), "sample_id", features, label), grid
    )
    Output(spark, output).save_all(set_aside=get_invalid_rows(raw_df), **tables)
    return scored_df


def numeric_tree_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    features: Sequence[str] = INPUTS,
    label: str = LABEL,
    grid: Sequence[TreeSetting] | None = None,
) -> DataFrame:
    """Tune a decision tree on numeric features with a validation split, refit it and score every sample.

    Writes ``set_aside``, the ranked ``trials``, ``scores_by_depth``, ``scores_by_criterion``, the final tree's
    ``nodes`` and ``important_features``, ``verdicts`` and the test reports.
    """
    return run_numeric_study(
        study_trees, spark, data_dir, output, features, label, grid or tree_grid()
    )


def exact_numeric_tree_nodes(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = INPUTS,
    label: str = LABEL,
) -> DataFrame:
    """Fit Gini and entropy trees on all valid samples, with exact splits and no depth limit, and return the nodes."""
    return ExactTrees(features).grow(read_valid_samples(spark, data_dir), label)


def numeric_svc_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    features: Sequence[str] = INPUTS,
    label: str = LABEL,
    grid: Sequence[SvcSetting] | None = None,
) -> DataFrame:
    """Tune linear, RBF and polynomial SVCs on numeric features, refit the best per kernel and score every sample.

    Writes ``set_aside``, the ranked ``trials``, ``best_per_kernel``, ``scores_by_cost_and_gamma``, and the best
    model's ``summary`` and test reports.
    """
    settings = grid or default_grid(1 / len(features))
    return run_numeric_study(
        study_margins, spark, data_dir, output, features, label, settings
    )
