"""Pairwise Pearson correlations, each computed over the rows where both columns are finite."""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from foldwise.functions.arrays import to_matrix
from foldwise.functions.expressions import quoted
from foldwise.operators.partials import tree_aggregate
from foldwise.runtime import create_small_dataframe

REDUNDANCY_THRESHOLD = 0.85


def _compute_pair_moments(values: np.ndarray) -> tuple:
    """Return square matrices of counts, means, and centred sums of squares and cross products.

    Entry ``[i, j]`` describes column i over the rows where columns i and j are both finite.
    """
    is_finite = np.isfinite(values)
    count = is_finite.T.astype(float) @ is_finite
    mean, squares, products = (np.zeros_like(count) for _ in range(3))
    for i, j in itertools.combinations_with_replacement(range(values.shape[1]), 2):
        if count[i, j]:
            pair_values = values.T[[i, j]].compress(
                is_finite[:, i] & is_finite[:, j], axis=1
            )
            shifted = pair_values - pair_values[:, :1]
            shifted_mean = shifted.mean(axis=1)
            shifted -= shifted_mean[:, None]
            mean[i, j], mean[j, i] = pair_values[:, 0] + shifted_mean
            (squares[i, j], products[i, j]), (products[j, i], squares[j, i]) = (
                shifted @ shifted.T
            )
    return count, mean, squares, products


def _merge_pair_moments(left: tuple, right: tuple) -> tuple:
    left_count, left_mean, left_squares, left_products = left
    right_count, right_mean, right_squares, right_products = right
    count = left_count + right_count
    delta = right_mean - left_mean
    right_weight = right_count / np.maximum(count, 1)
    squares = left_squares + right_squares + delta**2 * left_count * right_weight
    products = (
        left_products + right_products + delta * delta.T * left_count * right_weight
    )
    return count, left_mean + delta * right_weight, squares, products


class PairMoments:
    """Counts, standard deviations and correlations for all column pairs, computed in a single scan."""

    def __init__(self, frame: DataFrame, columns: Sequence[str]):
        self.spark = frame.sparkSession
        self.place = {name: i for i, name in enumerate(columns)}
        states = tree_aggregate(
            frame.select(*map(quoted, columns)),
            lambda batch: [
                (0, _compute_pair_moments(np.asfortranarray(to_matrix(batch, columns))))
            ],
            _merge_pair_moments,
        )
        state = states.get(0) or _compute_pair_moments(np.zeros((0, len(columns))))
        self._count, self._mean, self._squares, self._products = state

    def count(self, a: str, b: str) -> int:
        return int(self._count[self.place[a], self.place[b]])

    def means(self, a: str, b: str) -> np.ndarray:
        i, j = self.place[a], self.place[b]
        return self._mean[[i, j], [j, i]]

    def deviations(self, a: str, b: str) -> np.ndarray:
        i, j = self.place[a], self.place[b]
        return np.sqrt(self._squares[[i, j], [j, i]] / max(self.count(a, b), 1))

    def correlation(self, a: str, b: str) -> float | None:
        """Return Pearson's r, or None if either column is constant."""
        norm = self.deviations(a, b).prod() * self.count(a, b)
        return (
            float(np.clip(self._products[self.place[a], self.place[b]] / norm, -1, 1))
            if norm
            else None
        )

    def redundant_pairs(
        self, columns: Sequence[str], threshold: float = REDUNDANCY_THRESHOLD
    ) -> list[tuple[str, str]]:
        return [
            pair
            for pair in itertools.combinations(columns, 2)
            if abs(self.correlation(*pair) or 0) > threshold
        ]

    def matrix(self, inputs: Sequence[str], targets: Sequence[str]) -> DataFrame:
        """Return the input and target correlation matrices in long format, with one row per ordered pair.

        Each redundant input pair is flagged only once, in column order.
        """
        redundant = set(self.redundant_pairs(inputs))
        rows = (
            (*pair, role, self.count(*pair), self.correlation(*pair), pair in redundant)
            for role, columns in (("input", inputs), ("target", targets))
            for pair in itertools.product(columns, repeat=2)
        )
        schema = "column_a string, column_b string, role string, n bigint, r double, redundant boolean"
        return create_small_dataframe(self.spark, rows, schema)
