"""Tree aggregation over NumPy array state: compute partial aggregates in each task, then merge them level by level.

A *partial* is a ``(key, slot, state)`` row. Only one merged state per key, or a small bounded number, is collected.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.runtime import get_parallelism

PARTIAL_SCHEMA = (
    StructType().add("key", "long").add("slot", "long").add("state", "binary")
)
FAN_IN = 16


def partial_row(key: int, slot: int, state) -> pa.RecordBatch:
    """Serialise one partial as a single-row record batch."""
    return pa.record_batch(
        {
            "key": [key],
            "slot": [slot],
            "state": [pickle.dumps(state, pickle.HIGHEST_PROTOCOL)],
        }
    )


def partial_rows(
    slot: int, states: Iterable[tuple[int, object]]
) -> Iterator[pa.RecordBatch]:
    """Serialise a task's ``(key, state)`` partials, batching small ones together to reduce per-batch overhead."""
    keys, payloads, buffered_bytes = [], [], 0
    for key, state in states:
        keys.append(key)
        payloads.append(pickle.dumps(state, pickle.HIGHEST_PROTOCOL))
        if (buffered_bytes := buffered_bytes + len(payloads[-1])) > 1 << 20:
            yield pa.record_batch(
                {"key": keys, "slot": [slot] * len(keys), "state": payloads}
            )
            keys, payloads, buffered_bytes = [], [], 0
    if keys:
        yield pa.record_batch(
            {"key": keys, "slot": [slot] * len(keys), "state": payloads}
        )


def add(left, right):
    """Add two arrays, or two tuples of arrays, element-wise."""
    return tuple(map(add, left, right)) if isinstance(left, tuple) else left + right


def merge_level(
    partials: DataFrame,
    num_slots: int,
    merge: Callable,
    finalise: Callable | None = None,
) -> DataFrame:
    """Merge each key's partials down to at most ``num_slots``, then apply ``finalise(key, state)`` if given."""

    def merge_group(group_key, table):
        key, slot = (scalar.as_py() for scalar in group_key)
        state = reduce(
            merge,
            (
                pickle.loads(payload.as_buffer())
                for payload in table.sort_by("slot")["state"]
            ),
        )
        return pa.Table.from_batches(
            [partial_row(key, slot, finalise(key, state) if finalise else state)]
        )

    grouped = partials.withColumn("parent", F.expr(f"slot % {num_slots}")).groupBy(
        "key", "parent"
    )
    return grouped.applyInArrow(merge_group, PARTIAL_SCHEMA)


def merge_tree(
    partials: DataFrame, num_slots: int, merge: Callable, finalise: Callable
) -> DataFrame:
    """Reduce each key's ``num_slots`` states to one finalised partial, merging at most ``FAN_IN`` at a time."""
    while (num_slots := math.ceil(num_slots / FAN_IN)) > 1:
        partials = merge_level(partials, num_slots, merge)
    return merge_level(partials, 1, merge, finalise)


def collect_merged(partials: DataFrame, merge: Callable) -> dict:
    """Collect a small number of partials per key to the driver and merge them in slot order."""
    merged = {}
    for key, _, state in sorted(partials.collect(), key=lambda row: row[:2]):
        merged[key] = (
            merge(merged[key], pickle.loads(state))
            if key in merged
            else pickle.loads(state)
        )
    return merged


def tree_aggregate(
    frame: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], Iterable[tuple]],
    merge: Callable = add,
) -> dict:
    """Merge the ``(key, state)`` pairs that ``aggregate_batch`` yields per batch. Keys must be low-cardinality integers.

    At most ``FAN_IN`` states per key are collected to the driver, regardless of cluster size.
    """

    def aggregate_partition(batches):
        states = {}
        for batch in filter(len, batches):
            for key, state in aggregate_batch(batch):
                states[key] = merge(states[key], state) if key in states else state
        for key, state in states.items():
            yield partial_row(key, TaskContext.get().partitionId(), state)

    num_slots = math.isqrt(get_parallelism(frame.sparkSession))
    partials = merge_level(
        frame.mapInArrow(aggregate_partition, PARTIAL_SCHEMA), num_slots, merge
    )
    while num_slots > FAN_IN:
        partials = merge_level(
            partials, num_slots := math.ceil(num_slots / FAN_IN), merge
        )
    return collect_merged(partials, merge)


def map_on_executors(spark: SparkSession, function: Callable, items: Sequence) -> list:
    """Apply an expensive function in parallel on the executors to model-sized items, such as the folds of a search."""

    def map_partition(batches):
        for batch in batches:
            yield from (
                partial_row(idx, 0, function(items[idx]))
                for idx in batch["id"].to_pylist()
            )

    num_tasks = max(1, min(len(items), spark.sparkContext.defaultParallelism))
    item_ids_expr = f"explode(sequence(id, {len(items) - 1}, {num_tasks})) AS id"
    item_ids_df = spark.range(num_tasks, numPartitions=num_tasks).selectExpr(
        item_ids_expr
    )
    return (
        list(
            collect_merged(
                item_ids_df.mapInArrow(map_partition, PARTIAL_SCHEMA), add
            ).values()
        )
        if items
        else []
    )
