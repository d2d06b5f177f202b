"""Counts, means and centred cross-products: the sufficient statistics for scalers, projections and least squares.

Moments of disjoint row sets merge exactly (Chan, Golub and LeVeque 1979), so one scan grouped by fold
can be reused for every cross-validation training set and every parameter combination in a grid search.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from foldwise.functions.arrays import members, to_matrix, to_vector
from foldwise.functions.expressions import quoted
from foldwise.operators.partials import tree_aggregate

# Variances below this fraction of the largest are floating-point noise and are treated as zero.
VARIANCE_TOLERANCE = 1e-13


def compute_moments(values: np.ndarray) -> tuple:
    """Compute the ``(count, mean, scatter)`` state of a matrix's rows. A constant column has a scatter of exactly 0."""
    shifted = values - values[0]
    shifted_mean = shifted.mean(axis=0)
    shifted -= shifted_mean
    return len(values), values[0] + shifted_mean, shifted.T @ shifted


def merge_moments(left: tuple, right: tuple) -> tuple:
    """Merge the moment states of two disjoint sets of rows."""
    (left_count, left_mean, left_scatter), (right_count, right_mean, right_scatter) = (
        left,
        right,
    )
    if not left_count or not right_count:
        return left if left_count else right
    count = left_count + right_count
    delta = right_mean - left_mean
    scatter = (
        left_scatter
        + right_scatter
        + np.outer(delta, delta) * (left_count * right_count / count)
    )
    return count, left_mean + delta * (right_count / count), scatter


EMPTY_MOMENTS = (0, None, None)


def spectrum(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return eigenvalues in descending order and column eigenvectors, each with its largest loading made positive."""
    eigvals, eigvecs = np.linalg.eigh(matrix)
    eigvals, eigvecs = eigvals[::-1], eigvecs[:, ::-1]
    max_loading_idx = np.argmax(
        np.abs(eigvecs) >= np.abs(eigvecs).max(axis=0) - 1e-12, axis=0
    )
    signs = np.sign(eigvecs[max_loading_idx, np.arange(len(eigvals))])
    return (
        np.where(eigvals > VARIANCE_TOLERANCE * max(eigvals[0], 0), eigvals, 0.0),
        eigvecs * signs,
    )


@dataclass(frozen=True)
class Moments:
    """The count, mean and scatter matrix of a set of rows. Falsy when the set is empty."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    def __bool__(self) -> bool:
        return self.count > 0

    @classmethod
    def merged(cls, partials: Iterable["Moments"]) -> "Moments":
        return cls(
            *reduce(
                merge_moments,
                ((part.count, part.mean, part.scatter) for part in partials),
                EMPTY_MOMENTS,
            )
        )

    @classmethod
    def of_groups(
        cls, by_group: dict[int, "Moments"], groups: Iterable[int]
    ) -> "Moments":
        return cls.merged(by_group[group] for group in groups if group in by_group)

    def select(self, columns: slice | Sequence[int]) -> "Moments":
        return Moments(
            self.count, self.mean[columns], self.scatter[columns][:, columns]
        )

    @property
    def variance(self) -> np.ndarray:
        return np.diag(self.scatter) / self.count

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations, with zeros replaced by 1."""
        return np.where(self.variance > 0, np.sqrt(self.variance), 1.0)

    def principal_axes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the variances and axes of the principal components of the standardised columns."""
        return spectrum(
            self.scatter / self.count / np.outer(self.deviation, self.deviation)
        )


def grouped_moments(
    df: DataFrame, columns: Sequence[str], group_expr: str
) -> dict[int, Moments]:
    """Compute the moments of finite ``columns``, grouped by a SQL expression such as a fold number."""

    def compute_batch_moments(batch):
        values = to_matrix(batch, columns)
        return (
            (key, compute_moments(values[rows]))
            for key, rows in members(to_vector(batch, "_group"))
        )

    states = tree_aggregate(
        df.selectExpr(f"{group_expr} AS _group", *map(quoted, columns)),
        compute_batch_moments,
        merge_moments,
    )
    if not all(np.isfinite(mean).all() for _, mean, _ in states.values()):
        raise ValueError(
            "Rows with null, NaN or infinite values must be set aside before fitting."
        )
    return {key: Moments(*state) for key, state in states.items()}


def table_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of finite ``columns`` over the whole table in a single scan."""
    return Moments.merged(grouped_moments(df, columns, "0").values())
