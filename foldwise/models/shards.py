"""Training rows cached as NumPy blocks for models that make multiple passes over the data.

Rows are hash-partitioned into at least two *shards* of bounded size. Each pass sends a list of work items, such as the
hyperparameters and folds of a search, to every shard and aggregates the results per item, so an entire search takes as
many Spark jobs as a single fit. A task processes several shards, up to a byte limit, and pre-aggregates their results
before any shuffle. If that would leave cores idle, each task's shards are replicated into *lanes* and the items are
divided among the lanes. Blocks are deterministic, so a lost block can be recomputed.

Python workers serialise and process one block at a time. They load all of a task's blocks only when the partial
aggregates would take more memory than the blocks.
"""

import logging
import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.functions.arrays import chunk_slices, to_matrix, to_vector, rebatch_by_key
from foldwise.functions.expressions import quoted
from foldwise.operators.moments import (
    EMPTY_MOMENTS,
    Moments,
    compute_moments,
    merge_moments,
)
from foldwise.operators.partials import (
    PARTIAL_SCHEMA,
    add,
    collect_merged,
    merge_tree,
    partial_rows,
)
from foldwise.operators.splits import FOLDS
from foldwise.roles import ColumnRoles
from foldwise.runtime import (
    STAGING_CONF,
    materialise,
    freeze_worker_gc,
    shipped,
    unless_set,
)

log = logging.getLogger(__name__)

BLOCK_SCHEMA = StructType().add("lane", "long").add("block", "binary")

# Target number of rows per shard. Shards shrink if a pass would otherwise have fewer than
# FEW_TASKS tasks, and grow, up to the model's limit, if it would have more than MANY_TASKS.
TYPICAL_SHARD_ROWS = 1 << 16
FEW_TASKS = 8
MANY_TASKS = 4096
# Minimum rows per core needed to distribute a table across all cores without replication.
SPREAD_ROWS = 1 << 15
TASK_BYTES = 256 << 20
MAX_COLLECT_BYTES = 64 << 20

UPDATES_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class DataSplit:
    """The training (``fitted``) and validation (``held_out``) groups for one fit."""

    fitted: tuple[int, ...]
    held_out: tuple[int, ...] = ()


def make_fold_splits(folds: int = FOLDS) -> list[DataSplit]:
    """Return one split per fold, holding out that fold and training on the rest."""
    return [
        DataSplit(tuple(other for other in range(folds) if other != fold), (fold,))
        for fold in range(folds)
    ]


def unchanged(x: np.ndarray) -> np.ndarray:
    return x


class TrainingRows:
    """Distinct samples with finite values, each assigned a small integer ``group`` such as its fold.

    Groups below ``fold_count`` are the cross-validation folds. ``frame`` is read several times,
    so it should be persisted or checkpointed.
    """

    def __init__(
        self,
        frame: DataFrame,
        roles: ColumnRoles,
        group: str = "0",
        fold_count: int = FOLDS,
    ):
        self.roles, self.fold_count = roles, fold_count
        self.frame = frame.selectExpr(
            quoted(roles.id), *map(quoted, roles.values), f"int({group}) AS _group"
        )
        self.sizes: dict[int, int] = dict(
            self.frame.groupBy("_group").count().collect()
        )

    def count(self, groups: Sequence[int] | None = None) -> int:
        return sum(
            size
            for group, size in self.sizes.items()
            if groups is None or group in groups
        )

    def everything(self) -> DataSplit:
        return DataSplit(tuple(sorted(self.sizes)))

    def folds(self) -> list[DataSplit]:
        """Return the cross-validation splits, skipping any with an empty training or validation set."""
        return [
            split
            for split in make_fold_splits(self.fold_count)
            if self.count(split.fitted) and self.count(split.held_out)
        ]


class Block(NamedTuple):
    """The rows of one shard. ``draw`` holds 32 random bits per row; ``state`` is the item's state from ``update``."""

    shard: int
    draw: np.ndarray
    group: np.ndarray
    x: np.ndarray
    y: np.ndarray
    state: object

    def among(self, groups: Sequence[int]) -> np.ndarray:
        """Return a boolean mask of the rows that belong to ``groups``."""
        return np.isin(self.group, groups, kind="sort")

    def rows(self, groups: Sequence[int]) -> np.ndarray:
        return np.flatnonzero(self.among(groups))

    def pieces(
        self, groups: Sequence[int], size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over the inputs and targets of ``groups`` in batches of up to ``size`` rows."""
        row_indices = self.rows(groups)
        return (
            (self.x[row_indices[chunk]], self.y[row_indices[chunk]])
            for chunk in chunk_slices(len(row_indices), size)
        )


def _shard_count(rows: int, items: int, min_rows: int, max_rows: int) -> int:
    """Derive the shard count from the data and the search only, so results do not depend on cluster size."""
    rows_per_shard = min(max_rows, max(TYPICAL_SHARD_ROWS, rows // MANY_TASKS))
    num_shards = max(
        2,
        math.ceil(rows / rows_per_shard),
        min(rows // min_rows, math.ceil(FEW_TASKS / items)),
    )
    # Round up to a divisor or multiple of common core counts to avoid a mostly idle final wave of tasks.
    step = min(FEW_TASKS, 1 << (num_shards - 1).bit_length())
    return step * math.ceil(num_shards / step)


def _serialise_block(lane: int, *fields) -> pa.RecordBatch:
    return pa.record_batch(
        {"lane": [lane], "block": [pickle.dumps(fields, pickle.HIGHEST_PROTOCOL)]}
    )


def _load_blocks(
    batches, items: Sequence, num_lanes: int
) -> Iterator[tuple[int, Block, list[tuple]]]:
    """Yield ``(lane, block, lane_items)`` per block. Blocks hold all item states; items are ``(index, item)`` pairs."""
    indexed_items = list(enumerate(items))
    for lane, payload in (
        record
        for batch in batches
        for record in zip(batch["lane"].to_pylist(), batch["block"])
    ):
        lane_items = [
            (idx, item)
            for idx, item in indexed_items[lane::num_lanes]
            if item is not None
        ]
        yield lane, Block(*pickle.loads(payload.as_buffer())), lane_items


def _select_item_state(block: Block, item_idx: int) -> Block:
    return block._replace(state=block.state.get(item_idx))


def _aggregate_by_block(
    loaded: Iterator[tuple], measure: Callable, merge: Callable
) -> Iterator[pa.RecordBatch]:
    """Compute a task's partial aggregates, keeping one block and every item's running total in memory."""
    shard_ids, totals = [], {}
    for _, block, lane_items in loaded:
        shard_ids.append(block.shard)
        for idx, item in lane_items:
            block_result = measure(_select_item_state(block, idx), item)
            totals[idx] = (
                merge(totals[idx], block_result) if idx in totals else block_result
            )
    return partial_rows(min(shard_ids, default=0), totals.items())


def _aggregate_by_item(
    loaded: Iterator[tuple], measure: Callable, merge: Callable
) -> Iterator[pa.RecordBatch]:
    """Compute a task's partial aggregates, keeping every block and one item's running total in memory."""
    if not (entries := list(loaded)):
        return
    _, blocks, (lane_items, *_) = zip(*entries)
    totals = (
        (
            idx,
            reduce(
                merge,
                (measure(_select_item_state(block, idx), item) for block in blocks),
            ),
        )
        for idx, item in lane_items
    )
    yield from partial_rows(blocks[0].shard, totals)


class Shards:
    """Context manager that caches ``rows`` as blocks, sized for passes over roughly ``items`` work items.

    Each shard has roughly ``min_rows`` to ``max_rows`` rows. ``prepare`` transforms the inputs once, before caching.
    A pass collects at most ``few_partials`` unmerged partial aggregates; lower it for models with large partials.
    ``state_bytes`` is the size of the state that ``update`` stores per row, across all items.

    Lanes are prone to skew: those that finish early sit idle until the slowest item completes. ``spread`` disables
    replication for large tables, so every core processes all items on its own shards at the cost of one partial per core.
    """

    def __init__(
        self,
        rows: TrainingRows,
        items: int = 1,
        min_rows: int = 2048,
        max_rows: int = 1 << 20,
        prepare: Callable = unchanged,
        few_partials: int = 64,
        state_bytes: int = 0,
        spread: bool = False,
    ):
        self.rows, self._few_partials = rows, few_partials
        self.count = _shard_count(rows.count(), items, min_rows, max_rows)
        cores = rows.frame.sparkSession.sparkContext.defaultParallelism
        dummy_row = np.zeros((1, len(rows.roles.inputs)))
        prepared_bytes = prepare(dummy_row).nbytes
        extra_bytes = 8 * len(rows.roles.targets) + state_bytes
        min_tasks = math.ceil(
            rows.count()
            * (max(dummy_row.nbytes, prepared_bytes) + extra_bytes)
            / TASK_BYTES
        )
        self.holders = min(self.count, max(2, min_tasks, math.ceil(cores / items)))
        if spread and cores <= min(self.count, rows.count() // SPREAD_ROWS):
            self.holders = min(self.count, cores * math.ceil(self.holders / cores))
        self._task_bytes = rows.count() * (prepared_bytes + extra_bytes) // self.holders
        self.lanes = max(1, min(items, cores // self.holders))
        self._frame = self._pack(prepare).persist()
        self._outdated: list[DataFrame] = []
        self._updates = 0
        log.info(
            "Training on %d rows in %d shards of %d lanes",
            rows.count(),
            self.count,
            self.lanes,
        )

    def __enter__(self) -> "Shards":
        return self

    def __exit__(self, *_) -> None:
        self._frame.unpersist()
        self._release_outdated()

    def _pack(self, prepare: Callable) -> DataFrame:
        roles, num_lanes = self.rows.roles, self.lanes

        def serialise_shards(batches):
            for shard in (
                table[key_slice]
                for table, key_slices in rebatch_by_key(batches, ["_shard"])
                for key_slice in key_slices
            ):
                table = shard.sort_by([("_hash", "ascending"), (roles.id, "ascending")])
                x = to_matrix(table, roles.inputs)
                y = to_matrix(table, roles.targets)
                if not (np.isfinite(x).all() and np.isfinite(y).all()):
                    raise ValueError(
                        "Rows with null, NaN or infinite values must be set aside before fitting."
                    )
                lane = table["_task"][0].as_py() % num_lanes
                groups = to_vector(table, "_group").copy()
                random_bits = (to_vector(table, "_hash") >> 32).astype(np.uint32)
                yield _serialise_block(
                    lane,
                    table["_shard"][0].as_py(),
                    random_bits,
                    groups,
                    prepare(x),
                    y,
                    {},
                )

        hashed_df = self.rows.frame.selectExpr(
            "*", f"xxhash64({quoted(roles.id)}, 'shard') AS _hash"
        )
        sharded_df = hashed_df.selectExpr("*", f"pmod(_hash, {self.count}) AS _shard")
        first_task = f"int(_shard % {self.holders} * {num_lanes})"
        replicated_df = sharded_df.selectExpr(
            "*",
            f"explode(sequence({first_task}, {first_task} + {num_lanes - 1})) AS _task",
        )
        partitioned_df = replicated_df.repartitionById(
            self.holders * num_lanes, F.col("_task")
        )
        return partitioned_df.sortWithinPartitions("_shard").mapInArrow(
            serialise_shards, BLOCK_SCHEMA
        )

    def total(
        self,
        measure: Callable,
        items: Sequence,
        finalise: Callable | None = None,
        merge: Callable = add,
        size: int = 0,
    ) -> list:
        """Merge ``measure(block, item)`` across blocks and return ``finalise(item, total)`` for each item.

        Items that are None are skipped. Items are sent with each task, so their size must depend on the model and the
        grid, never on the row count. A small number of partials is merged and finalised on the driver; otherwise totals
        are finalised at the root of a tree aggregation. If ``size`` (bytes per partial) is given, partials are merged
        on the driver when they fit within ``MAX_COLLECT_BYTES``.
        """
        num_partials = self.holders * sum(item is not None for item in items)
        merge_on_driver = (
            num_partials * size <= MAX_COLLECT_BYTES
            if size
            else num_partials <= self._few_partials
        )
        finalise, num_lanes = finalise or (lambda _, total: total), self.lanes
        aggregate = (
            _aggregate_by_item
            if size * ((len(items) - 1) // num_lanes) > self._task_bytes
            else _aggregate_by_block
        )

        def compute_partials(batches):
            freeze_worker_gc()
            measure_item, all_items = get_payload()
            return aggregate(
                _load_blocks(batches, all_items, num_lanes), measure_item, merge
            )

        spark = self._frame.sparkSession
        with shipped(spark, (measure, items)) as get_payload, unless_set(
            spark, STAGING_CONF
        ):
            partials_df = self._frame.mapInArrow(compute_partials, PARTIAL_SCHEMA)
            if not merge_on_driver:
                partials_df = merge_tree(
                    partials_df,
                    self.holders,
                    merge,
                    lambda idx, total: finalise(items[idx], total),
                )
            totals = collect_merged(partials_df, merge)
        self._release_outdated()
        if merge_on_driver:
            totals = {idx: finalise(items[idx], total) for idx, total in totals.items()}
        return [totals.get(idx) for idx in range(len(items))]

    def update(self, update_fn: Callable, items: Sequence) -> None:
        """Store ``update_fn(block, item)`` in each block as ``block.state`` for the item at the same list index.

        The update runs lazily on the next pass. Blocks are checkpointed periodically to limit recomputation after
        an executor is lost.
        """
        num_lanes = self.lanes

        def update_blocks(batches):
            for lane, block, lane_items in _load_blocks(batches, items, num_lanes):
                new_states = {
                    idx: update_fn(_select_item_state(block, idx), item)
                    for idx, item in lane_items
                }
                yield _serialise_block(
                    lane, *block._replace(state=block.state | new_states)
                )

        updated_df = self._frame.mapInArrow(update_blocks, BLOCK_SCHEMA)
        self._updates += 1
        self._outdated.append(self._frame)
        self._frame = (
            updated_df
            if self._updates % UPDATES_PER_CHECKPOINT
            else materialise(updated_df)
        ).persist()

    def _release_outdated(self) -> None:
        while self._outdated:
            self._outdated.pop().unpersist()

    def target_means(self, splits: Sequence[DataSplit]) -> dict[DataSplit, np.ndarray]:
        """Return the target means over each split's training rows."""
        sums = self.total(
            lambda block, split: block.y[block.rows(split.fitted)].sum(axis=0), splits
        )
        return {
            split: total / self.rows.count(split.fitted)
            for split, total in zip(splits, sums)
        }

    def moments_by_group(self, feature_map: Callable = unchanged) -> dict[int, Moments]:
        """Return per-group moments of the transformed inputs followed by the targets."""
        states = self.total(
            measure_features,
            [((group,), feature_map) for group in self.rows.sizes],
            merge=merge_moments,
        )
        return {group: Moments(*state) for group, state in zip(self.rows.sizes, states)}


def measure_features(block: Block, request: tuple[Sequence[int], Callable]) -> tuple:
    """Compute the moment state of the requested groups after applying a feature map, with the targets last."""
    groups, feature_map = request
    states = (
        compute_moments(np.hstack([feature_map(x), y]))
        for x, y in block.pieces(groups, 4096)
    )
    return reduce(merge_moments, states, EMPTY_MOMENTS)
