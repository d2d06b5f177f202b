"""Exact nearest-neighbour join for high-dimensional vectors, using Voronoi partitioning around a few pivots.

Axis-aligned splits prune poorly in high dimensions, so this uses the hyperplanes between cluster centres. The distance
between a query and a point on the opposite side of a hyperplane is at least the sum of their distances to it. One pass
computes each cell's minimum margin to its hyperplanes, and queries then prune cells beyond their radius (Ramaswamy and
Rose, 2011). Pivot selection affects only performance, not results. On unclustered data, queries still scan every cell.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from foldwise.functions.arrays import chunk_slices, members
from foldwise.functions.spatial import SLACK
from foldwise.operators.neighbours import (
    MAX_SAMPLE_VALUES,
    SAMPLES_PER_CELL,
    NeighbourJoin,
)
from foldwise.operators.partials import tree_aggregate
from foldwise.operators.splits import sample_for_partitioning
from foldwise.runtime import SEED, materialise, schema_with_column

MIN_PIVOTS = 16
LLOYD_STEPS = 8


def choose_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Return up to ``num_pivots`` k-means centroids, initialised with k-means++ (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(SEED)
    pivot_indices = [0]
    squared_distances = ((sample - sample[0]) ** 2).sum(axis=1)
    while len(pivot_indices) < num_pivots and squared_distances.any():
        pivot_indices.append(
            rng.choice(len(sample), p=squared_distances / squared_distances.sum())
        )
        squared_distances = np.minimum(
            squared_distances, ((sample - sample[pivot_indices[-1]]) ** 2).sum(axis=1)
        )
    pivots = sample[pivot_indices]
    for _ in range(LLOYD_STEPS):
        for cell, member_indices in members(
            (sample @ pivots.T - (pivots**2).sum(axis=1) / 2).argmax(axis=1)
        ):
            pivots[cell] = sample[member_indices].mean(axis=0)
    return pivots


class PivotCells:
    """Voronoi cells of up to ``num_pivots`` pivots, for Minkowski distance of order ``power`` after dividing by ``scale``.

    A vector's *score* for a pivot increases as their Euclidean distance decreases. ``margins[i, j]`` is the minimum, over
    the points in cell j, of the score for pivot j minus the score for pivot i. It is infinite if the cell is empty.
    """

    def __init__(
        self, sample: np.ndarray, scale: np.ndarray, power: float, num_pivots: int
    ):
        self.centre = np.median(sample, axis=0)
        self.scale = scale
        self.pivots = choose_pivots((sample - self.centre) / scale, num_pivots)
        # By Hölder's inequality, the dual norm bounds the change in a score difference per unit of distance.
        dual_power = np.inf if power == 1 else 1 / (1 - 1 / power)
        self.slopes = np.array(
            [
                np.linalg.norm(self.pivots - pivot, ord=dual_power, axis=1)
                for pivot in self.pivots
            ]
        )
        self.margins = np.full(self.slopes.shape, np.inf)

    def _scores(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds, indexed by ``[point, pivot]``, that allow for floating-point error."""
        scaled = (points - self.centre) / self.scale
        squared_norms = (self.pivots**2).sum(axis=1)
        scores = scaled @ self.pivots.T - squared_norms / 2
        tolerance = SLACK * ((scaled**2).sum(axis=1)[:, None] + squared_norms)
        return scores - tolerance, scores + tolerance

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each point."""
        cells = np.empty(len(points), np.int64)
        for chunk in chunk_slices(len(points), 1024):
            cells[chunk] = self._scores(points[chunk])[0].argmax(axis=1)
        return cells

    def margins_of(self, points: np.ndarray):
        """Yield each cell and its partial ``margins`` column per chunk. Boundary points count in all adjacent cells."""
        for chunk in chunk_slices(len(points), 1024):
            lower, upper = self._scores(points[chunk])
            row_indices, cells = np.nonzero(upper >= lower.max(axis=1, keepdims=True))
            for cell, member_indices in members(cells):
                yield cell, (
                    lower[row_indices[member_indices], cell][:, None]
                    - upper[row_indices[member_indices]]
                ).min(axis=0)

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate ``(row, cell)`` pairs covering every indexed point within each row's radius."""
        lower, upper = self._scores(points)
        home_cells = lower.argmax(axis=1)
        has_finite_radius = np.isfinite(radius)[:, None]
        score_gaps = lower.max(axis=1, keepdims=True) - upper + self.margins[home_cells]
        max_gaps = (
            (1 + SLACK)
            * np.where(has_finite_radius, radius[:, None], 0)
            * self.slopes[home_cells]
        )
        return np.nonzero(
            (score_gaps <= max_gaps) | ~has_finite_radius & np.isfinite(score_gaps)
        )


@dataclass(frozen=True)
class PivotJoin(NeighbourJoin):
    """A ``NeighbourJoin`` with one pivot per ``block_rows`` points.

    ``max_pivots`` caps the pivot count to bound the lookup tables sent to tasks. Oversized cells are searched in blocks.
    """

    block_rows: int = 1 << 15
    max_pivots: int = 1024

    def _cut_space(self, points: DataFrame, num_points: int) -> PivotCells:
        num_pivots = min(
            max(math.ceil(num_points / self.block_rows), MIN_PIVOTS), self.max_pivots
        )
        sample_size = min(
            SAMPLES_PER_CELL * max(num_pivots, 256),
            MAX_SAMPLE_VALUES // len(self.scale),
        )
        sample = sample_for_partitioning(
            points.select("neighbour_id", "vector"),
            "neighbour_id",
            sample_size,
            num_points,
        ).toArrow()
        cells = PivotCells(
            self._vectors(sample.sort_by("neighbour_id")),
            np.asarray(self.scale),
            self._power,
            num_pivots,
        )
        margins_by_cell = tree_aggregate(
            points.select("vector"),
            lambda batch: cells.margins_of(self._vectors(batch)),
            np.minimum,
        )
        for cell, margins in margins_by_cell.items():
            cells.margins[:, cell] = margins
        return cells

    def _visits(
        self, queries: DataFrame, reference_points: DataFrame, cells: PivotCells
    ) -> DataFrame:
        """Expand queries to their candidate cells lazily. Fan-out can be large, so materialise before expanding."""
        radius_schema = schema_with_column(queries.drop("cell"), "radius", "double")
        with_radius = self._meet(
            queries,
            reference_points,
            lambda *sides: [self._with_radius(*sides)],
            radius_schema,
            every_point=False,
        )
        output_schema = schema_with_column(with_radius, "cell", "long")
        return materialise(with_radius).mapInArrow(
            lambda batches: self._travel(batches, cells), output_schema
        )
