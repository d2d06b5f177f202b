"""Neighbour counts for the mutual information estimator of Kraskov, Stögbauer and Grassberger (2004).

For a pair of standardised columns, a row's *radius* is the Chebyshev distance to its k-th nearest neighbour. Its *span*
in each column is the open interval within that radius of its value. The rows in every span are counted exactly.

Duplicate rows are collapsed into one *point*, a complex number weighted by its row count. Each pair's 2D space is
partitioned into cells and each column into range slices. The boundaries come from a bounded sample and affect only
performance, never the result. Points are shuffled between partitions as serialised *messages*. A point's radius is
first bounded within its own cell, and other cells are searched only if they lie within that radius. A span is counted
in the slices that contain its endpoints. No task holds a whole column, and large tables run a few pairs at a time.
"""

import itertools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from foldwise.functions.arrays import chunk_slices, list_to_matrix, members, to_table
from foldwise.functions.spatial import SLACK, Cells, PointBlock, Probes
from foldwise.operators.neighbours import MAX_SAMPLE_VALUES, SAMPLES_PER_CELL
from foldwise.operators.partials import tree_aggregate
from foldwise.operators.splits import sample_for_partitioning
from foldwise.runtime import freeze_worker_gc, get_parallelism, stage

# ``space`` identifies a column pair or, in later steps, one column. Messages with a partition's own points sort first.
MESSAGE_SCHEMA = pa.schema(
    {
        "space": pa.int32(),
        "part": pa.int32(),
        "sender": pa.int32(),
        "content": pa.binary(),
    }
)
LOCAL_SENDER = -1
# Column pairs are batched into shared shuffles up to this many points in total. A point takes about 115 bytes of disk.
POINTS_AT_ONCE = 1 << 21


def digamma(x):
    """Compute the digamma function for x >= 1 using its recurrence relation and asymptotic series."""
    shifted = x + 6.0
    series = (
        np.log(shifted)
        - 1 / (2 * shifted)
        - 1 / (12 * shifted**2)
        + 1 / (120 * shifted**4)
        - 1 / (252 * shifted**6)
    )
    return series - sum(1 / (x + step) for step in range(6))


class ColumnPair(NamedTuple):
    """The indices of two columns in a row's ``values``, and their standard deviations."""

    columns: list[int]
    spread: np.ndarray

    def points(self, values: np.ndarray) -> np.ndarray:
        """Return the two scaled columns as complex numbers, dropping rows where either is not finite."""
        with np.errstate(over="ignore"):
            points = (
                np.ascontiguousarray(values[:, self.columns] / self.spread)
                .view(complex)
                .ravel()
            )
        return points[np.isfinite(points)]


class _Slices(NamedTuple):
    """Range slices of a column. Slice i starts at partition ``parts[i]``; only a skewed slice has several partitions."""

    edges: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(cls, sample: np.ndarray, capacity: int) -> "_Slices":
        values, counts = np.unique(sample, return_counts=True)
        partition_ids, starts = np.unique(
            (counts.cumsum() - counts) // capacity, return_index=True
        )
        edges = values[starts[1:] - 1] / 2 + values[starts[1:]] / 2
        return cls(edges, np.append(partition_ids, math.ceil(len(sample) / capacity)))

    def holding(self, values: np.ndarray) -> np.ndarray:
        return self.edges.searchsorted(values)

    def sizes(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.holding(values), minlength=len(self.edges) + 1)


def _split_coordinates(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return points.real, points.imag


def _vectors(points: np.ndarray) -> np.ndarray:
    return points.view(float).reshape(-1, 2)


def _sum_weights_by_key(
    keys: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, weights)


def _concat_payloads(payloads: Iterable[Sequence]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*payloads)]


def _build_messages(
    space: int, partition_ids: np.ndarray, sender: int, *columns: np.ndarray
) -> Iterator[tuple]:
    return (
        (space, partition_id, sender, [column[idx] for column in columns])
        for partition_id, idx in members(partition_ids)
    )


def _serialise_messages(messages: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    for chunk in itertools.batched(messages, 64):
        yield from to_table(
            ((*header, pickle.dumps(payload)) for *header, payload in chunk),
            MESSAGE_SCHEMA,
        ).to_batches()


def _weighted_digamma_sum(span_counts: np.ndarray, weights: np.ndarray) -> float:
    return float(weights @ digamma(np.maximum(span_counts, 1)))


def _sum_cell_digammas(key: tuple, messages: pa.Table) -> pa.Table:
    """Sum one column's digamma terms for a cell, adding up the two partial counts of each span that crosses slices."""
    sums, rows, span_counts, weights = _concat_payloads(
        pickle.loads(payload.as_buffer()) for payload in messages["content"]
    )
    total = sums.sum() + _weighted_digamma_sum(
        _sum_weights_by_key(rows, span_counts)[1],
        _sum_weights_by_key(rows, weights / 2)[1],
    )
    return pa.table({"pair": [key[0].as_py() // 2], "total": [total]})


@dataclass(frozen=True)
class _KraskovSearch:
    """Distributed neighbour search for a batch of column pairs. Pair i uses ``slices`` and ``sizes`` 2i and 2i + 1."""

    k: int
    planes: Sequence[ColumnPair]
    cells: Sequence[Cells]
    slices: Sequence[_Slices]
    sizes: Sequence[np.ndarray]

    def totals(
        self, df: DataFrame, num_columns: int, num_partitions: int
    ) -> list[float]:
        """Return each pair's digamma sum, splitting its 2D space and columns into about ``num_partitions`` each."""
        num_tasks = min(
            len(self.planes) * num_partitions,
            max(
                get_parallelism(df.sparkSession), len(self.planes) * num_partitions // 8
            ),
        )

        def route_to_cells(batches):
            for values in (
                list_to_matrix(batch, "values", num_columns) for batch in batches
            ):
                for pair_id, (pair, cells) in enumerate(zip(self.planes, self.cells)):
                    points, weights = np.unique(pair.points(values), return_counts=True)
                    yield from _build_messages(
                        pair_id,
                        cells.home(_vectors(points)),
                        LOCAL_SENDER,
                        points,
                        weights,
                    )

        def shuffle_and_apply(messages: DataFrame, step: Callable) -> DataFrame:
            def process_partition(batches):
                freeze_worker_gc()
                rows = (
                    row for batch in batches for row in zip(*batch.to_pydict().values())
                )
                for key, group in itertools.groupby(rows, itemgetter(0, 1)):
                    yield from _serialise_messages(
                        step(
                            *key,
                            (
                                (sender, pickle.loads(payload))
                                for *_, sender, payload in group
                            ),
                        )
                    )

            partitioned = messages.repartitionById(
                num_tasks,
                F.expr(f"int((space * {num_partitions}L + part) % {num_tasks})"),
            )
            return partitioned.sortWithinPartitions(
                "space", "part", "sender"
            ).mapInArrow(process_partition, messages.schema)

        messages = df.mapInArrow(
            lambda batches: _serialise_messages(route_to_cells(batches)),
            from_arrow_schema(MESSAGE_SCHEMA),
        )
        for step in (
            self._search_at_home,
            self._search_for_visitors,
            self._list_spans,
            self._count_in_slice,
        ):
            messages = shuffle_and_apply(messages, step)
        by_cell = messages.groupBy("space", "part")
        sums = by_cell.applyInArrow(
            lambda key, group: _sum_cell_digammas(key, group),
            "pair bigint, total double",
        )
        return [
            total
            for _, total in sorted(
                stage(sums.groupBy("pair").agg(F.sum("total").alias("total"))).collect()
            )
        ]

    def _closest(
        self,
        block: PointBlock,
        weights: np.ndarray,
        points: np.ndarray,
        radius: np.ndarray,
    ) -> np.ndarray:
        """Return each point's k + 1 smallest distances to a block's rows, with infinity for any beyond its radius."""
        probes = Probes(_vectors(points), np.ones((len(points), 2)), radius)
        query_idx, point_idx, distance, rank = block.nearest(probes, self.k + 1)
        counts = weights[point_idx].astype(np.int64)
        offsets = counts.cumsum() - counts
        offsets -= offsets[np.arange(len(rank)) - rank]
        knn_distances = np.full((len(points), self.k + 1), np.inf)
        in_top_k = offsets <= self.k
        knn_distances[
            query_idx[in_top_k], np.minimum(offsets + counts - 1, self.k)[in_top_k]
        ] = distance[in_top_k]
        return np.minimum.accumulate(knn_distances[:, ::-1], axis=1)[:, ::-1]

    def _search_at_home(
        self, pair_id: int, cell_id: int, messages: Iterator[tuple]
    ) -> Iterator[tuple]:
        """Bound each point's radius with a local search, then send the point to every other cell within that radius."""
        points, weights = _sum_weights_by_key(
            *_concat_payloads(payload for _, payload in messages)
        )
        block = PointBlock(_vectors(points), np.ones(2), math.inf)
        knn_distances = self._closest(
            block, weights, points, np.full(len(points), np.inf)
        )
        rows, target_cells = self.cells[pair_id].within(
            _vectors(points), knn_distances[:, -1]
        )
        rows = rows[target_cells != cell_id]
        target_cells = target_cells[target_cells != cell_id]
        boundary_rows = np.unique(rows)
        yield pair_id, cell_id, LOCAL_SENDER, (
            points,
            weights,
            knn_distances[:, -1],
            boundary_rows,
            knn_distances[boundary_rows],
        )
        yield from _build_messages(
            pair_id, target_cells, cell_id, rows, points[rows], knn_distances[rows, -1]
        )

    def _search_for_visitors(
        self, pair_id: int, cell_id: int, messages: Iterator[tuple]
    ) -> Iterator[tuple]:
        sender, local_payload = next(messages)
        if sender != LOCAL_SENDER:
            return
        yield pair_id, cell_id, LOCAL_SENDER, local_payload
        block = PointBlock(_vectors(local_payload[0]), np.ones(2), math.inf)
        for source_cell, (rows, points, radius) in messages:
            knn_distances = self._closest(block, local_payload[1], points, radius)
            has_match = np.isfinite(knn_distances[:, 0])
            yield pair_id, source_cell, cell_id, (
                rows[has_match],
                knn_distances[has_match],
            )

    def _list_spans(
        self, pair_id: int, cell_id: int, messages: Iterator[tuple]
    ) -> Iterator[tuple]:
        """Finalise the radii. Replicate values to all partitions of their slice, and send spans to one per endpoint."""
        _, (points, weights, radius, boundary_rows, local_distances) = next(messages)
        rows, knn_distances = _concat_payloads(
            [(boundary_rows, local_distances), *(payload for _, payload in messages)]
        )
        rows = rows.repeat(self.k + 1)
        distances = knn_distances.ravel()
        order = np.lexsort((distances, rows))
        radius[boundary_rows] = distances[
            order[rows[order].searchsorted(boundary_rows) + self.k]
        ]
        radius *= 1 - SLACK
        for column_id, values in enumerate(
            _split_coordinates(points), start=2 * pair_id
        ):
            slices, (unique_values, value_counts) = self.slices[
                column_id
            ], _sum_weights_by_key(values, weights)
            for slice_id, idx in members(slices.holding(unique_values)):
                for partition_id in range(*slices.parts[slice_id : slice_id + 2]):
                    yield column_id, partition_id, LOCAL_SENDER, (
                        unique_values[idx],
                        value_counts[idx],
                    )
            low, high = values - radius, values + radius
            first_slice = slices.holding(low)
            last_slice = slices.holding(high)
            crossing = np.flatnonzero(first_slice != last_slice)
            rows = np.append(np.arange(len(low)), crossing).astype(np.int32)
            slice_ids = np.append(first_slice, last_slice[crossing])
            partition_ids = (slices.parts[:-1] + cell_id % np.diff(slices.parts))[
                slice_ids
            ]
            yield from _build_messages(
                column_id,
                partition_ids,
                cell_id,
                rows,
                low[rows],
                high[rows],
                weights[rows],
            )

    def _count_in_slice(
        self, column_id: int, partition_id: int, messages: Iterator[tuple]
    ) -> Iterator[tuple]:
        """Send each cell the digamma sum of its spans inside this slice, and the signed endpoint ranks of the rest."""
        slices = self.slices[column_id]
        slice_id = slices.parts.searchsorted(partition_id, "right") - 1
        values = np.zeros(0)
        cum_counts = self.sizes[column_id][:slice_id].sum(keepdims=True)
        for sender, group in itertools.groupby(messages, itemgetter(0)):
            arrays = _concat_payloads(payload for _, payload in group)
            if sender == LOCAL_SENDER:
                values, value_counts = _sum_weights_by_key(*arrays)
                cum_counts = np.append(cum_counts, value_counts).cumsum()
                continue
            rows, low, high, weights = arrays
            has_start = slices.holding(low) == slice_id
            has_end = slices.holding(high) == slice_id
            span_counts = (
                has_end * cum_counts[values.searchsorted(high)]
                - has_start * cum_counts[values.searchsorted(low, "right")]
            )
            split = has_start != has_end
            yield column_id, sender, partition_id, (
                [_weighted_digamma_sum(span_counts[~split], weights[~split])],
                rows[split],
                span_counts[split],
                weights[split],
            )


def compute_digamma_sums(
    df: DataFrame,
    num_columns: int,
    pairs: Sequence[ColumnPair],
    k: int,
    block_rows: int,
) -> list[float]:
    """For each column pair, sum the digamma of the span's row count over all rows and both columns.

    ``df`` has a ``values`` array of ``num_columns`` doubles and is read several times. Each pair needs more than k rows.
    """
    row_count = df.count()
    num_partitions = max(math.ceil(2 * row_count / block_rows), 2)
    sample_size = min(
        SAMPLES_PER_CELL * max(num_partitions, 512),
        MAX_SAMPLE_VALUES // num_columns,
        row_count,
    )
    sample = list_to_matrix(
        sample_for_partitioning(
            df.distinct(), "values", sample_size, row_count
        ).toArrow(),
        "values",
        num_columns,
    )
    # Add the origin so that a pair with no sampled rows still gets a cell.
    pair_samples = [np.unique(np.append(pair.points(sample), 0)) for pair in pairs]
    capacity = sample_size // num_partitions + 1
    cells = [
        Cells(_vectors(points), np.ones(2), math.inf, capacity)
        for points in pair_samples
    ]
    slices = [
        _Slices.of(values, capacity)
        for points in pair_samples
        for values in _split_coordinates(points)
    ]

    def count_rows_per_slice(batch):
        values = list_to_matrix(batch, "values", num_columns)
        yield 0, tuple(
            map(
                _Slices.sizes,
                slices,
                (
                    column
                    for pair in pairs
                    for column in _split_coordinates(pair.points(values))
                ),
            )
        )

    sizes = tree_aggregate(df, count_rows_per_slice)[0]
    totals = []
    for chunk in chunk_slices(len(pairs), POINTS_AT_ONCE // row_count):
        columns = slice(2 * chunk.start, 2 * chunk.stop)
        totals += _KraskovSearch(
            k, pairs[chunk], cells[chunk], slices[columns], sizes[columns]
        ).totals(df, num_columns, num_partitions)
    return totals
