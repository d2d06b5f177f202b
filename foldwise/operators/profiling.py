"""Column profiling for numeric and categorical data.

Numeric profiles use finite values only and include duplicate rows. All columns share the same scans,
and statistics that are collected or broadcast have one row per column.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from foldwise.functions.expressions import (
    INFINITY,
    finite_or_null,
    is_finite,
    number,
    over,
    quoted,
    text,
)
from foldwise.operators.quantiles import column_quartiles, quartile_aggregates
from foldwise.roles import CategoricalDomain
from foldwise.runtime import run_concurrently, create_small_dataframe

# Binned kernel density settings: bins per bandwidth, and the kernel truncation radius in bandwidths.
# Together they keep the approximation error within 0.2% of the peak density.
CELLS_PER_BANDWIDTH = 64
KERNEL_CUTOFF = 9


def column_name(columns: Sequence[str]) -> str:
    """Return SQL that maps the ``column`` index from ``unpivot_values`` to ``column_name``."""
    return f"array({', '.join(map(text, columns))})[column] AS column_name"


def unpivot_values(
    frame: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format: ``keys``, the ``column`` index and its ``value`` as a double."""
    stack_args = ", ".join(
        f"{i}, double({quoted(name)})" for i, name in enumerate(columns)
    )
    return frame.selectExpr(
        *keys, f"stack({len(columns)}, {stack_args}) AS (column, value)"
    )


def unpivot_finite_values(
    frame: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the output of ``unpivot_values``, filtered to finite values."""
    return unpivot_values(frame, columns, keys).filter(is_finite("value"))


def _collect_to_local_frame(column_stats: DataFrame) -> DataFrame:
    return column_stats.sparkSession.createDataFrame(column_stats.toArrow())


class NumericProfile:
    """Profile of a set of numeric columns. Statistics shared by several outputs are computed once."""

    def __init__(self, frame: DataFrame, columns: Sequence[str]):
        self.frame = frame
        self.columns = list(columns)
        self.values = unpivot_finite_values(frame, columns)

    @cached_property
    def statistics(self) -> DataFrame:
        """Counts, moments, minimum and maximum of every column, computed in a single scan."""
        unpivoted = unpivot_values(self.frame, self.columns).selectExpr(
            "*", f"{finite_or_null('value')} AS x"
        )
        aggregates = (
            "count(x) AS n",
            f"count_if(abs(value) = {INFINITY}) AS n_infinite",
            "100D * count_if(value IS NULL OR isnan(value)) / count(*) AS missing_percent",
            "if(min(x) = max(x), min(x), avg(x)) AS mean",
            "if(min(x) = max(x), 0, var_pop(x)) AS variance",
            "if(min(x) = max(x), 0, skewness(x)) AS skew",
            "min(x) AS minimum",
            "max(x) AS maximum",
        )
        column_stats = unpivoted.groupBy("column").agg(*map(F.expr, aggregates))
        table = column_stats.toArrow()
        if not table.num_rows:
            default_rows = [
                {"column": i, "n": 0, "n_infinite": 0} for i in range(len(self.columns))
            ]
            table = table.from_pylist(default_rows, table.schema)
        return self.frame.sparkSession.createDataFrame(table.sort_by("column"))

    @cached_property
    def with_quartiles(self) -> DataFrame:
        statistics, quartiles = run_concurrently(
            self.frame.sparkSession,
            lambda: self.statistics,
            lambda: _collect_to_local_frame(column_quartiles(self.values)),
        )
        return statistics.join(F.broadcast(quartiles.drop("n")), "column", "left")

    def per_column(self) -> list[Row]:
        """Collect ``statistics`` to the driver, in column order."""
        return self.statistics.collect()

    def describe(self) -> DataFrame:
        """Return the missing rate, mean, sample standard deviation, min/max, exact quartiles and bias-adjusted skewness."""
        return self.with_quartiles.selectExpr(
            column_name(self.columns),
            *("n", "n_infinite", "missing_percent", "mean"),
            "if(n > 1, sqrt(variance * n / (n - 1)), NULL) AS sd",
            *("minimum", "q1", "median", "q3", "maximum"),
            "if(n > 2, skew * sqrt(double(n) * (n - 1)) / (n - 2), NULL) AS skewness",
        )

    def outliers(self, z_threshold: float = 3) -> DataFrame:
        """Rank columns by the fraction of values over ``z_threshold`` population standard deviations from the mean."""
        outlier_count = F.expr(
            f"count_if(abs(value - mean) > {number(z_threshold)} * sqrt(variance)) AS outliers"
        )
        counts = dict(
            self.values.join(F.broadcast(self.statistics), "column")
            .groupBy("column")
            .agg(outlier_count)
            .collect()
        )
        outlier_stats = [
            (
                name,
                row.n,
                counts.get(row.column, 0),
                counts[row.column] / row.n if row.n else None,
            )
            for name, row in zip(self.columns, self.per_column())
        ]
        ranked = sorted(
            outlier_stats,
            key=lambda stats: math.inf if stats[-1] is None else -stats[-1],
        )
        rows = [(*stats, rank) for rank, stats in enumerate(ranked, start=1)]
        schema = (
            "column_name string, n bigint, outliers bigint, fraction double, place int"
        )
        return create_small_dataframe(self.frame.sparkSession, rows, schema)

    def histograms(self) -> DataFrame:
        """Return non-empty equal-width bins, using the larger of the Sturges and Freedman-Diaconis bin counts."""
        sturges = "length(bin(n - 1)) + 1"
        freedman_diaconis = (
            "ceil(try_divide(maximum - minimum, 2 * (q3 - q1) * pow(n, -1D / 3)))"
        )
        bin_params = self.with_quartiles.filter("n > 0").selectExpr(
            "column",
            f"if(minimum = maximum, 1, greatest({sturges}, {freedman_diaconis})) AS bins",
            "if(minimum = maximum, minimum - 0.5D, minimum) AS origin",
            "if(minimum = maximum, 1, maximum - minimum) AS span",
        )
        binned = self.values.join(F.broadcast(bin_params), "column").selectExpr(
            "*", "least(floor(bins * (value - origin) / span), bins - 1) AS bin"
        )
        counts = binned.groupBy("column", "bin", "bins", "origin", "span").agg(
            F.expr("count(*) AS n_values")
        )
        edges = (
            "origin + bin * span / bins AS low",
            "origin + (bin + 1) * span / bins AS high",
        )
        return counts.selectExpr(
            column_name(self.columns), "bin", "bins", *edges, "n_values"
        )

    def densities(self, num_points: int = 200) -> DataFrame:
        """Evaluate a Gaussian KDE with Scott's bandwidth on an evenly spaced grid for each non-constant column."""
        kde_params = F.broadcast(
            self.statistics.filter("minimum < maximum").selectExpr(
                *("column", "n", "minimum", "maximum - minimum AS span"),
                "sqrt(variance * n / (n - 1)) * pow(n, -0.2D) AS h",
            )
        )
        scaled = self.values.join(kde_params, "column").selectExpr(
            "column", "(value - minimum) / h AS z"
        )
        binned = scaled.groupBy(
            "column", F.expr(f"floor(z * {CELLS_PER_BANDWIDTH}) AS cell")
        ).agg(F.expr("count(*) AS weight"), F.expr("avg(z) AS z"))
        step = f"(span / {num_points - 1} / h)"
        # Expand the first bin to the whole grid so that grid points far from all values still get a row.
        first_point = f"greatest(0, floor((z - {KERNEL_CUTOFF}) / {step}))"
        last_point = f"if(cell = 0, {num_points - 1}, least({num_points - 1}, ceil((z + {KERNEL_CUTOFF}) / {step})))"
        exploded = binned.join(kde_params, "column").selectExpr(
            "*", f"explode(sequence(int({first_point}), int({last_point}))) AS point"
        )
        kernel_sum_sql = (
            f"sum(weight * exp(-0.5D * pow(point * {step} - z, 2))) AS height"
        )
        curves = (
            exploded.groupBy("column", "point")
            .agg(F.expr(kernel_sum_sql))
            .join(kde_params, "column")
        )
        return curves.selectExpr(
            column_name(self.columns),
            "point",
            f"minimum + point * span / {num_points - 1} AS x",
            "h AS bandwidth",
            f"height / (n * h * {number(math.sqrt(2 * math.pi))}) AS density",
        )


def class_counts(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n``, ``share`` and a ``majority`` flag per group and ``label``. Ties resolve to the smallest label."""
    counts = samples.groupBy(*keys, "label").agg(F.expr("count(*) AS n"))
    majority_sql = f"row_number() {over(keys, ['n DESC', 'label'])} = 1 AS majority"
    return counts.selectExpr("*", f"n / sum(n) {over(keys)} AS share", majority_sql)


def class_crosstab(
    samples: DataFrame, keys: Sequence[str], domain: CategoricalDomain
) -> DataFrame:
    """Cross-tabulate each attribute value in ``domain`` against the binary label, as counts and per-label fractions."""
    pattern_counts = samples.groupBy(*keys, "label", *domain.attributes).agg(
        F.expr("count(*) AS n")
    )
    levels = [
        f"{text(name)}, {value}, {quoted(name)} = {value}"
        for name, value in domain.levels()
    ]
    stack_sql = f"stack({len(levels)}, {', '.join(levels)}) AS (attribute, value, has)"
    indicators = pattern_counts.selectExpr(*keys, "label", "n", stack_sql)
    counts = {label: f"sum(if(label = {label} AND has, n, 0))" for label in (0, 1)}
    crosstab = indicators.groupBy(*keys, "attribute", "value").agg(
        *(F.expr(f"{count} AS count_{label}") for label, count in counts.items()),
        *(
            F.expr(f"{count} / sum(if(label = {label}, n, NULL)) AS share_{label}")
            for label, count in counts.items()
        ),
    )
    return crosstab.selectExpr("*", "share_1 - share_0 AS difference")


def describe_codes(
    samples: DataFrame, keys: Sequence[str], domain: CategoricalDomain
) -> DataFrame:
    """Return each attribute's count, mean, sample standard deviation, min/max, quartiles and distinct values (``seen``).

    Values must lie within ``domain``, which keeps the value counts small enough to rank with plain window functions.
    """
    group_keys = [*keys, "column"]
    pattern_counts = samples.groupBy(*keys, *domain.attributes).count()
    values = unpivot_values(pattern_counts, domain.attributes, [*keys, "count"])
    ranked = (
        values.groupBy(*group_keys, "value")
        .agg(F.expr("sum(count) AS copies"))
        .selectExpr(
            "*",
            f"sum(copies) {over(group_keys, ['value'])} AS upto",
            f"sum(copies) {over(group_keys)} AS n",
            f"sum(copies * value) {over(group_keys)} / sum(copies) {over(group_keys)} AS mean",
        )
    )
    summary = ranked.groupBy(*group_keys, "n", "mean").agg(
        F.expr("sqrt(try_divide(sum(copies * pow(value - mean, 2)), n - 1)) AS sd"),
        F.expr("min(value) AS minimum"),
        *quartile_aggregates(),
        F.expr("max(value) AS maximum"),
        F.expr("array_sort(collect_list(int(value))) AS seen"),
    )
    return summary.selectExpr(
        *keys, column_name(domain.attributes), *summary.columns[len(group_keys) :]
    )
