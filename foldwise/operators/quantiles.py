"""Exact quartiles that, unlike Spark's ``percentile``, avoid collecting a whole column in one task.

All functions expect a non-null ``value`` column. Quartiles are linearly interpolated between the sorted
values at the 0-based position ``(n - 1) * p``.
"""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.expressions import numbers
from foldwise.operators.ordering import Ordered
from foldwise.runtime import create_small_dataframe

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Number of equal steps at which the quantile sketch is queried. Its rank error is at most a quarter of a step.
SKETCH_STEPS = 500


def quartile_aggregates() -> list[Column]:
    """Build quartile aggregates over distinct values with an inclusive cumulative count ``upto`` and group total ``n``."""

    def quantile_sql(probability: float) -> str:
        lower, upper = (
            f"min(if(upto > {round_func}((n - 1) * {probability}D), value, NULL))"
            for round_func in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ((max(n) - 1) * {probability}D % 1)"

    return [
        F.expr(f"{quantile_sql(probability)} AS {name}")
        for name, probability in QUARTILES.items()
    ]


def _ranked(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_counts = values.groupBy(*keys, "value").agg(F.expr("count(*) AS copies"))
    return (
        Ordered.by_range(value_counts, keys, ["value"])
        .running({"upto": "copies"}, totals={"n": "copies"})
        .rows()
    )


def grouped_quartiles(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``q1``, ``median`` and ``q3`` for any number of groups of any size."""
    return (
        _ranked(values, keys)
        .groupBy(*keys)
        .agg(F.expr("max(n) AS n"), *quartile_aggregates())
    )


def column_quartiles(values: DataFrame, keys: Sequence[str] = ("column",)) -> DataFrame:
    """Compute ``n`` and exact quartiles for a few large columns, identified by non-null ``keys``.

    A quantile sketch first identifies value ranges that cannot contain a quartile. These only need to be
    counted, so about 2% of the values are shuffled and the result is still exact.
    """
    return grouped_quartiles(
        _compress_between_quantiles(values, QUARTILES.values(), keys), keys
    )


def equal_frequency_edges(values: DataFrame, num_bins: int) -> dict[int, list[float]]:
    """Return exact bin edges per ``column``: the ``ceil(n * b / num_bins)``-th smallest value for ``0 < b < num_bins``."""
    ranked = _ranked(
        _compress_between_quantiles(
            values, [edge / num_bins for edge in range(1, num_bins)]
        ),
        ["column"],
    )
    edges = (
        f"min(if(upto * {num_bins} >= n * {edge}, value, NULL))"
        for edge in range(1, num_bins)
    )
    return dict(
        ranked.groupBy("column").agg(F.expr(f"array({', '.join(edges)})")).collect()
    )


def _compress_between_quantiles(
    values: DataFrame,
    probabilities: Collection[float],
    keys: Sequence[str] = ("column",),
) -> DataFrame:
    """Keep values near the requested quantiles and replace the rest with the lower bound of their interval.

    ``probabilities`` must be in ascending order.
    """
    probability_grid = numbers(step / SKETCH_STEPS for step in range(SKETCH_STEPS + 1))
    sketch = F.expr(f"percentile_approx(value, {probability_grid}, {4 * SKETCH_STEPS})")
    sketches = values.groupBy(*keys).agg(F.count("*"), sketch).collect()
    interval_indices = range(len(probabilities) + 1)
    bounds = create_small_dataframe(
        values.sparkSession,
        [
            (*key, *_compression_bounds(count, estimates, probabilities))
            for *key, count, estimates in sketches
        ],
        ", ".join(
            [
                values.select(*keys).schema.toDDL(),
                *(f"from{i} double, to{i} double" for i in interval_indices),
            ]
        ),
    )
    when_clauses = " ".join(
        f"WHEN value > from{i} AND value < to{i} THEN from{i}" for i in interval_indices
    )
    return values.join(F.broadcast(bounds), list(keys)).selectExpr(
        *keys, f"CASE {when_clauses} ELSE value END AS value"
    )


def _compression_bounds(
    count: int, estimates: list[float], probabilities: Collection[float]
) -> list[float]:
    """Return the endpoints of the open intervals before, between and after the ranks needed for ``probabilities``."""

    def get_estimate(step: int) -> float:
        return (
            -math.inf
            if step < 0
            else math.inf if step > SKETCH_STEPS else estimates[step]
        )

    bounds = [-math.inf]
    for probability in probabilities:
        rank = math.floor((count - 1) * probability)
        bounds.append(get_estimate(math.floor((rank - 1) / count * SKETCH_STEPS - 0.5)))
        bounds.append(get_estimate(math.ceil((rank + 3) / count * SKETCH_STEPS + 0.5)))
    return [*bounds, math.inf]


def approximate_quartiles(
    values: DataFrame, keys: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles to within ``rank_error * n`` ranks in a single scan, with one row per group and ``percent``."""
    sketch_sql = f"percentile_approx(value, {numbers(QUARTILES.values())}, {math.ceil(4 / rank_error)}) AS estimates"
    sketches = values.groupBy(*keys).agg(F.expr("count(*) AS n"), F.expr(sketch_sql))
    exploded = sketches.selectExpr(
        *keys, "n", "posexplode(estimates) AS (quartile, estimate)"
    )
    return exploded.selectExpr(*keys, "25 * (quartile + 1) AS percent", "n", "estimate")
