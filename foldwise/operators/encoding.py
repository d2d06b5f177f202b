"""One-hot and ordinal encoding for categorical columns, and quantile binning for numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.expressions import finite_or_null, number, over, quoted, text
from foldwise.operators.joins import skew_join
from foldwise.operators.profiling import unpivot_finite_values
from foldwise.operators.quantiles import equal_frequency_edges
from foldwise.roles import CategoricalDomain


def one_hot_expressions(
    domain: CategoricalDomain, drop_first: bool = False
) -> list[str]:
    """Build a 0/1 SQL expression for each declared category. Null and unknown values encode as all zeros."""
    levels = zip(domain.levels(drop_first), domain.indicator_names(drop_first))
    return [
        f"int({quoted(attribute)} <=> {value}) AS {quoted(name)}"
        for (attribute, value), name in levels
    ]


def fit_categories(
    frame: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return one row per group, ``attribute`` and distinct non-null ``value``, with its ``indicator`` name."""
    stack_args = ", ".join(f"{text(name)}, {quoted(name)}" for name in attributes)
    unpivoted = frame.selectExpr(
        *keys, f"stack({len(attributes)}, {stack_args}) AS (attribute, value)"
    ).dropna(subset="value")
    return unpivoted.distinct().selectExpr(
        "*", "concat(attribute, '_', value) AS indicator"
    )


def encode_categories(
    frame: DataFrame,
    categories: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Add the one-hot arrays ``encoded`` and ``drop_first``, and a count of attributes with ``unseen`` values.

    Each group's categories are collected into arrays, which are never longer than a single row's encoding.
    """
    array_columns = [f"_categories{i}" for i in range(len(attributes))]
    group_categories = categories.groupBy(*keys).agg(
        *(
            F.expr(
                f"array_sort(collect_list(if(attribute = {text(name)}, value, NULL))) AS {column}"
            )
            for name, column in zip(attributes, array_columns)
        )
    )
    indicator_exprs = (
        f"coalesce(transform({column}, category -> int(category <=> {quoted(name)})), array()) AS {column}"
        for name, column in zip(attributes, array_columns)
    )
    encoded = skew_join(frame, group_categories, keys, "left").selectExpr(
        *map(quoted, frame.columns), *indicator_exprs
    )
    return encoded.selectExpr(
        *map(quoted, frame.columns),
        f"concat({', '.join(array_columns)}) AS encoded",
        f"concat({', '.join(f'slice({column}, 2, size({column}))' for column in array_columns)}) AS drop_first",
        " + ".join(f"int(NOT array_contains({column}, 1))" for column in array_columns)
        + " AS unseen",
    )


def ordinal_encode_by_appearance(
    frame: DataFrame, keys: Sequence[str], order_column: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_code``, numbering values from 0 in order of first appearance.

    Intended for small groups, such as top-N lists.
    """
    first_seen = {
        f"{name}_code": F.expr(f"min({quoted(order_column)}) {over([*keys, name])}")
        for name in columns
    }
    codes = {
        name: F.expr(f"dense_rank() {over(keys, [quoted(name)])} - 1")
        for name in first_seen
    }
    return frame.withColumns(first_seen).withColumns(codes)


@dataclass(frozen=True)
class QuantileCodes:
    """Discretises numeric columns into approximately equal-frequency bins, numbered from 0.

    A value that exceeds s of a column's n training values falls in bin ``min(bins - 1, floor(bins * s / n))``.
    Non-finite values become null, as do all values of a column that had no finite training values.
    """

    edges: dict[str, list[float | None]]

    @classmethod
    def learn(
        cls, frame: DataFrame, columns: Sequence[str], bins: int
    ) -> "QuantileCodes":
        if bins < 2:
            raise ValueError("Codes need at least two bins.")
        edges = equal_frequency_edges(unpivot_finite_values(frame, columns), bins)
        return cls({name: edges.get(i, [None]) for i, name in enumerate(columns)})

    def transform(self, frame: DataFrame) -> DataFrame:
        return frame.withColumns(
            {
                name: F.expr(
                    " + ".join(
                        f"int({finite_or_null(name)} > {number(edge)})"
                        for edge in edges
                    )
                )
                for name, edges in self.edges.items()
            }
        )
