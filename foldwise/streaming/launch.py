"""Shared streaming utilities: checkpoint recovery, RocksDB for larger-than-memory state, and deduplication."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from foldwise.functions.arrays import to_vector
from foldwise.runtime import unless_set
from foldwise.sources.outputs import Output

# Use RocksDB because Spark's default state store keeps every seen id on the executor heap.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_query(writer: DataStreamWriter, output: Output, **trigger) -> StreamingQuery:
    """Start a query that resumes from ``checkpoint`` in its output location. The default trigger is ``availableNow``.

    A query copies the session config on startup, so unset state store settings are applied only while it starts.
    """
    checkpointed_writer = writer.option(
        "checkpointLocation", output.child("checkpoint").location
    )
    with unless_set(output.spark, ROCKSDB_STATE_STORE_CONFIG):
        return checkpointed_writer.trigger(
            **(trigger or {"availableNow": True})
        ).start()


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by id. State is retained indefinitely because a duplicate may arrive at any time.

    Unlike batch ``distinct``, streaming deduplication has no partial aggregation before the shuffle. Duplicates
    are therefore dropped within each Arrow batch first, so that a hot key does not overload a single task.
    """

    def deduplicate_arrow_batches(batches):
        return (
            batch.take(np.unique(to_vector(batch, id_column), return_index=True)[1])
            for batch in batches
        )

    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates([id_column])
