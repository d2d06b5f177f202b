"""Shared setup for the regression jobs: a fixed test split, five cross-validation folds and common reports."""

import time
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.expressions import number
from foldwise.models.shards import DataSplit, TrainingRows
from foldwise.operators.features import apply_model
from foldwise.operators.regression_metrics import compute_error_metrics, with_error
from foldwise.operators.splits import FOLDS, hashed_split
from foldwise.roles import ColumnRoles
from foldwise.runtime import SEED, materialise, create_small_dataframe
from foldwise.sources.outputs import Output
from foldwise.sources.tables import (
    MEASUREMENT_ROLES,
    read_table,
    get_invalid_rows,
    get_valid_samples,
)

# Test rows get their own group ID, numbered after the development folds.
TEST_GROUP = FOLDS
DEVELOPMENT_FIT = DataSplit(tuple(range(FOLDS)), (TEST_GROUP,))
FINAL_FIT = DataSplit((*range(FOLDS), TEST_GROUP))


def with_literal_columns(frame: DataFrame, **values) -> DataFrame:
    """Add a literal column for each keyword argument. NaN becomes null."""
    return frame.withColumns(
        {
            name: F.expr(number(value)) if isinstance(value, float) else F.lit(value)
            for name, value in values.items()
        }
    )


class Experiment:
    """A table's valid samples, cleaned once and materialised with ``split`` and ``fold`` columns."""

    def __init__(
        self,
        rows: DataFrame,
        roles: ColumnRoles = MEASUREMENT_ROLES,
        test_share: float = 0.2,
    ):
        self.spark = rows.sparkSession
        self.roles = roles
        self.started = time.monotonic()
        self.samples = materialise(
            hashed_split(get_valid_samples(rows, roles), roles.id, test_share)
        )
        self.development = self.samples.filter("split = 'development'")
        self.test = self.samples.filter("split = 'test'")
        self.set_aside = get_invalid_rows(rows, roles)

    @classmethod
    def of_labelled(cls, spark: SparkSession, data_dir: str) -> "Experiment":
        return cls(read_table(spark, data_dir, "labelled_samples"))

    @cached_property
    def development_rows(self) -> TrainingRows:
        return TrainingRows(self.development, self.roles, "fold")

    @cached_property
    def all_rows(self) -> TrainingRows:
        """Development and test rows, grouped to support the folds as well as ``DEVELOPMENT_FIT`` and ``FINAL_FIT``."""
        return TrainingRows(
            self.samples, self.roles, f"if(split = 'test', {TEST_GROUP}, fold)"
        )

    def predict(self, rows: DataFrame, model: Callable | None) -> DataFrame:
        return apply_model(rows, self.roles.inputs, self.roles.predictions, model)

    def fit_and_predict(
        self, fit_model: Callable[[TrainingRows], Callable]
    ) -> DataFrame:
        """Fit on the development rows and return each sample's split, predictions and error."""
        model = (
            fit_model(self.development_rows) if self.development_rows.count() else None
        )
        scored_df = with_error(self.predict(self.samples, model), self.roles)
        return scored_df.select(
            self.roles.id, "split", *self.roles.predictions, "error"
        )

    def report(self, scored_df: DataFrame, **values) -> DataFrame:
        """Return error metrics per split, with the given values, seed, elapsed time and finish time as columns."""
        metrics_df = compute_error_metrics(scored_df, ["split"], self.roles)
        report_df = with_literal_columns(
            metrics_df, **values, seed=SEED, run_seconds=time.monotonic() - self.started
        )
        return report_df.withColumn("finished_at", F.current_timestamp())

    def too_small(self, output: str | None, schema: str) -> DataFrame:
        """Write ``set_aside`` and return an empty result for a search with too few valid rows to cross-validate."""
        Output(self.spark, output).save_all(set_aside=self.set_aside)
        return create_small_dataframe(self.spark, [], schema)
