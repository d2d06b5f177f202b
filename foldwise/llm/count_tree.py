"""A task-local R-tree over the count vectors of sets (Zhang, Li, Wang, Zhang, Xing and Yuan, 2017).

Tokens are hashed into buckets, and each set is represented by its per-bucket counts. For two sets, the sum of the
element-wise minima is an upper bound on the intersection size, and the sum of the maxima is a lower bound on the
union size. The corners of a bounding box bound both sums for every point inside it.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from foldwise.llm.words import group_indices

FAN_OUT = 16


def count_vectors(
    tokens: np.ndarray, bounds: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Count each set's tokens per hash bucket, given concatenated token hashes delimited by ``bounds``."""
    num_sets = len(bounds) - 1
    counts = np.bincount(
        group_indices(bounds) * num_buckets + tokens % num_buckets,
        minlength=num_sets * num_buckets,
    ).reshape(num_sets, num_buckets)
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


class _Boxes(NamedTuple):
    """One tree level: each bounding box's lower and upper corners, and its minimum and maximum set size."""

    low: np.ndarray
    high: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Boxes":
        starts = np.arange(0, len(self.low), FAN_OUT)
        return _Boxes(
            *(
                ufunc.reduceat(values, starts)
                for ufunc, values in zip((np.minimum, np.maximum) * 2, self)
            )
        )


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order ``indices`` by recursively splitting along the widest dimension. Splits align with box boundaries."""
    if len(indices) <= FAN_OUT:
        return indices
    subset = points[indices]
    indices = indices[
        np.argsort(subset[:, np.ptp(subset, axis=0).argmax()], kind="stable")
    ]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [
            _bulk_load_order(points, indices[:split]),
            _bulk_load_order(points, indices[split:]),
        ]
    )


class CountTree:
    """A bulk-loaded R-tree over count vectors, with set size as an extra dimension."""

    def __init__(self, counts: np.ndarray):
        sizes = counts.sum(axis=1, dtype=np.int64)
        self._order = _bulk_load_order(
            np.column_stack([sizes, counts]), np.arange(len(counts))
        )
        points = counts[self._order]
        sizes = sizes[self._order]
        self._levels = [_Boxes(points, points, sizes, sizes)]
        while len(self._levels[0].low) > FAN_OUT:
            self._levels.insert(0, self._levels[0].parents())

    def search(self, counts: np.ndarray, similarity: Fraction) -> np.ndarray:
        """Return the indices of sets whose Jaccard similarity to the query ``counts`` could reach ``similarity``."""
        query_size = int(counts.sum())
        boxes = np.zeros(1, np.int64)
        for level in self._levels:
            boxes = (FAN_OUT * boxes[:, None] + np.arange(FAN_OUT)).ravel()
            boxes = boxes[boxes < len(level.low)]
            minima = np.minimum(level.high[boxes], counts).sum(axis=1, dtype=np.int64)
            maxima = np.maximum(level.low[boxes], counts).sum(axis=1, dtype=np.int64)
            max_overlap = np.minimum(minima, level.largest[boxes])
            min_union = np.maximum(
                maxima, query_size + level.smallest[boxes] - max_overlap
            )
            boxes = boxes[
                similarity.denominator * max_overlap >= similarity.numerator * min_union
            ]
        return self._order[boxes]
