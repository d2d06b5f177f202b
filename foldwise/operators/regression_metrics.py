"""Error metrics for multi-target regression. Each is computed for all groups of ``keys`` in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.expressions import (
    distance,
    number,
    quoted,
    squared_distance,
    text,
)
from foldwise.operators.joins import skew_join
from foldwise.operators.neighbours import NeighbourJoin, as_vectors
from foldwise.roles import ColumnRoles


def compute_error_metrics(
    predictions: DataFrame, keys: Sequence[str], roles: ColumnRoles
) -> DataFrame:
    """Compute ``n``, mean Euclidean error ``mee``, ``mse``, ``rmse``, ``mae`` and ``r2`` per group.

    ``r2`` is the unweighted mean over the targets; a constant target scores 1 if predicted exactly, else 0.
    """
    column_pairs = [
        (quoted(y_true), quoted(y_pred))
        for y_true, y_pred in zip(roles.targets, roles.predictions)
    ]
    mse_sql = f"avg({squared_distance(roles.targets, roles.predictions)}) / {len(column_pairs)}"

    def r2_sql(y_true: str, y_pred: str) -> str:
        target_mse = f"avg(({y_true} - {y_pred}) * ({y_true} - {y_pred}))"
        return f"if(min({y_true}) = max({y_true}), double({target_mse} = 0), 1 - try_divide({target_mse}, var_pop({y_true})))"

    aggregates = (
        "count(*) AS n",
        f"avg({distance(roles.targets, roles.predictions)}) AS mee",
        f"{mse_sql} AS mse",
        f"sqrt({mse_sql}) AS rmse",
        f"avg({' + '.join(f'abs({y_true} - {y_pred})' for y_true, y_pred in column_pairs)}) / {len(column_pairs)} AS mae",
        f"({' + '.join(r2_sql(y_true, y_pred) for y_true, y_pred in column_pairs)}) / {len(column_pairs)} AS r2",
    )
    return predictions.groupBy(*keys).agg(*map(F.expr, aggregates))


def with_error(predictions: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Add each row's Euclidean ``error``."""
    return predictions.selectExpr(
        "*", f"{distance(roles.targets, roles.predictions)} AS error"
    )


def compute_residuals(
    predictions: DataFrame, passthrough_columns: Sequence[str], roles: ColumnRoles
) -> DataFrame:
    """Unpivot by ``target``, returning ``passthrough_columns``, ``actual``, ``predicted`` and ``residual``."""
    stack_args = ", ".join(
        f"{text(y_true)}, {quoted(y_true)}, {quoted(y_pred)}"
        for y_true, y_pred in zip(roles.targets, roles.predictions)
    )
    unpivoted = predictions.selectExpr(
        *passthrough_columns,
        f"stack({len(roles.targets)}, {stack_args}) AS (target, actual, predicted)",
    )
    return unpivoted.selectExpr("*", "actual - predicted AS residual")


def with_plot_range(residuals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``range_low`` and ``range_high``, spanning all actual and predicted values per group and target."""
    ranges = residuals.groupBy(*keys, "target").agg(
        F.expr("min(least(actual, predicted)) AS range_low"),
        F.expr("max(greatest(actual, predicted)) AS range_high"),
    )
    return skew_join(residuals, ranges, [*keys, "target"])


def tube_coverage(residuals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count and percentage of absolute residuals at most the ``epsilon`` column, per group and target."""
    counts = residuals.groupBy(*keys, "target", "epsilon").agg(
        F.expr("count(*) AS n"), F.expr("count_if(abs(residual) <= epsilon) AS inside")
    )
    return counts.selectExpr("*", "100D * inside / n AS percent_inside")


def distance_to_mean(samples: DataFrame, roles: ColumnRoles) -> str:
    """Return SQL for the per-row Euclidean error of a baseline that predicts the target means of ``samples``."""
    means = samples.selectExpr(
        *(f"avg({quoted(name)})" for name in roles.targets)
    ).first()
    squared_errors = (
        f"pow({quoted(name)} - {number(mean)}, 2)"
        for name, mean in zip(roles.targets, means)
    )
    return f"sqrt({' + '.join(squared_errors)})"


def error_bounds(samples: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Estimate bounds on the achievable mean Euclidean error. Samples must be distinct and have finite targets.

    ``optimistic_mee`` is the mean distance to the nearest other target vector, and ``pessimistic_mee``
    is the error of always predicting the mean.
    """
    neighbours = NeighbourJoin(1, [1.0] * len(roles.targets)).within(
        as_vectors(samples, roles.id, roles.targets)
    )
    baseline_errors = samples.selectExpr(
        f"{distance_to_mean(samples, roles)} AS spread"
    )
    combined = baseline_errors.unionByName(
        neighbours.select("distance"), allowMissingColumns=True
    )
    return combined.selectExpr(
        "count(spread) AS n",
        "avg(distance) AS optimistic_mee",
        "avg(spread) AS pessimistic_mee",
    )
