"""Column roles and categorical domains that describe a model's input table."""

import itertools
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from foldwise.functions.expressions import quoted


def require_columns(df: DataFrame, columns) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"The input lacks required columns: {', '.join(missing)}")


@dataclass(frozen=True)
class ColumnRoles:
    """The ID, numeric input and numeric target columns of a regression table. A column can have only one role."""

    id: str
    inputs: tuple[str, ...]
    targets: tuple[str, ...] = ()

    def __post_init__(self):
        if len({self.id, *self.values}) != 1 + len(self.values):
            raise ValueError(
                "The id, the inputs and the targets must be different columns."
            )

    @property
    def values(self) -> tuple[str, ...]:
        return (*self.inputs, *self.targets)

    @property
    def predictions(self) -> tuple[str, ...]:
        return tuple(f"p{i}" for i in range(1, len(self.targets) + 1))

    def select(self, df: DataFrame) -> DataFrame:
        """Select the ID, input and target columns, casting inputs and targets to double."""
        require_columns(df, (self.id, *self.values))
        cast_exprs = (
            f"double({quoted(name)}) AS {quoted(name)}" for name in self.values
        )
        return df.selectExpr(quoted(self.id), *cast_exprs)


@dataclass(frozen=True)
class CategoricalDomain:
    """Categorical attributes, each encoded as an integer from 1 to its declared cardinality.

    A *pattern* is one combination of codes, indexed from 0 with the last attribute varying fastest.
    """

    attributes: tuple[str, ...]
    sizes: tuple[int, ...]

    @property
    def patterns(self) -> int:
        return math.prod(self.sizes)

    def levels(self, drop_first: bool = False) -> list[tuple[str, int]]:
        """Return the ``(attribute, value)`` pair for each one-hot column, ordered by attribute and then value."""
        cardinalities = zip(self.attributes, self.sizes)
        return [
            (name, value)
            for name, size in cardinalities
            for value in range(1 + drop_first, size + 1)
        ]

    def indicator_names(self, drop_first: bool = False) -> list[str]:
        return [f"{name}_{value}" for name, value in self.levels(drop_first)]

    def contains_sql(self) -> str:
        """Return a SQL predicate that checks every code is within its domain. It never evaluates to null."""
        predicates = (
            f"{quoted(name)} BETWEEN 1 AND {size}"
            for name, size in zip(self.attributes, self.sizes)
        )
        return f"coalesce({' AND '.join(predicates)}, false)"

    def pattern_sql(self) -> str:
        """Return a SQL expression for a row's pattern index."""
        strides = (math.prod(self.sizes[i + 1 :]) for i in range(len(self.sizes)))
        return " + ".join(
            f"({quoted(name)} - 1) * {stride}"
            for name, stride in zip(self.attributes, strides)
        )

    def codes(self) -> np.ndarray:
        """Return the matrix of attribute codes, with one row per pattern."""
        return np.array(
            list(itertools.product(*(range(1, size + 1) for size in self.sizes)))
        )

    def indicators(self, drop_first: bool = False) -> np.ndarray:
        """Return the one-hot encoded matrix, with one row per pattern."""
        codes = dict(zip(self.attributes, self.codes().T))
        return np.column_stack(
            [codes[name] == value for name, value in self.levels(drop_first)]
        ).astype(float)
