"""Shared helpers for classification jobs: per-problem pattern counts and test reports for the best model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators import class_metrics
from foldwise.operators.patterns import assign_splits, pack_problems, count_patterns
from foldwise.runtime import materialise
from foldwise.sources.tables import read_invalid_cases, read_valid_cases

# SQL predicates that select the problems eligible for a job.
HAS_TRAINING = "train_0 + train_1 > 0"
HAS_BOTH_LABELS = "train_0 > 0 AND train_1 > 0"
HAS_FIVE_PER_CLASS = "train_0 >= 5 AND train_1 >= 5"
HAS_VALIDATION_AND_TEST = "validation_cases > 0 AND test_cases > 0"


class Problems:
    """The valid cases, and their pattern counts materialised as one row per eligible problem."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        eligibility_filter: str,
        validation_share: float = 0.0,
    ):
        cases = read_valid_cases(spark, data_dir)
        # Materialise because an exact validation split scans the cases several times.
        self.cases = materialise(cases) if validation_share else cases
        self.test_cases = self.cases.filter("subset = 'test'")
        self.parted = assign_splits(self.cases, validation_share)
        self.packed = materialise(
            pack_problems(count_patterns(self.parted)).filter(eligibility_filter)
        )
        self.set_aside = read_invalid_cases(spark, data_dir)

    def reports(self, scored_counts: DataFrame, roc: bool = False) -> dict:
        """Return the outputs ``set_aside`` (invalid cases), ``confusion_matrix`` and ``class_report``.

        Metrics are computed on the test cases. ``roc`` adds ``roc_curve`` and ``roc_summary`` (AUC and best threshold).
        """
        test_counts = materialise(scored_counts.filter("part = 'test'"))
        metric_fns = {
            "confusion_matrix": class_metrics.confusion_counts,
            "class_report": class_metrics.class_report,
        }
        if roc:
            metric_fns |= {
                "roc_curve": class_metrics.roc_points,
                "roc_summary": class_metrics.roc_summary,
            }
        report_builders = {
            name: partial(metric_fn, test_counts, ["problem"], weight="n")
            for name, metric_fn in metric_fns.items()
        }
        return {"set_aside": self.set_aside} | report_builders

    def verdicts(self, best_trials: DataFrame, trees: bool) -> DataFrame:
        """Return overfitting gaps and verdicts for the best trials, using counts recovered from their accuracies."""
        count_sql_by_stage = {
            "train": "train_0 + train_1",
            "validation": "validation_cases",
            "test": "test_cases",
        }
        counts = best_trials.join(self.packed, "problem").selectExpr(
            "problem",
            *(
                f"CAST({n} AS decimal(16)) AS {stage}_n"
                for stage, n in count_sql_by_stage.items()
            ),
            *(
                f"CAST({stage}_accuracy * ({n}) AS decimal(16)) AS {stage}_hits"
                for stage, n in count_sql_by_stage.items()
            ),
        )
        return class_metrics.assess_generalisation(
            counts, ["problem"], is_tree=str(trees)
        )


def summary(best_trials: DataFrame) -> DataFrame:
    """Return each problem's best hyperparameters with their training, validation and test accuracy."""
    return best_trials.drop("scores", "details")
