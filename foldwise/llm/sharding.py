"""Sharding by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A shard holds the documents whose hashed ids share a bit prefix. A bucket is split on its next bit only if it exceeds
the byte limit. So when a corpus grows, a document stays in its shard or moves to one of that shard's descendants.

The directory maps hash prefixes to shards and is built in *levels*: the first has a few slots per expected shard, and
only oversized slots get another level. This keeps a few huge documents from inflating the directory.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.corpus import BROADCAST_BYTES, among
from foldwise.operators.joins import skew_join, broadcast_if_small
from foldwise.runtime import get_parallelism, stage

HASH_BITS = 62
SPARE_BITS, BITS_PER_LEVEL = 3, 8
SHARD_COLUMNS = (
    "doc_bytes",
    "shard_id",
    "local_depth",
    "shard_bytes",
    "shard_documents",
)


def _hash_prefix_sql(depth: int) -> str:
    return f"shiftright(hash, {HASH_BITS - depth})"


@dataclass(frozen=True)
class DirectoryLevel:
    """Maps each ``slot`` (a hash prefix of ``depth`` bits) to its ``bucket``, or null if a deeper level resolves it."""

    depth: int
    slots: DataFrame

    def look_up(self, df: DataFrame, output_col: str) -> DataFrame:
        with_slot = df.withColumn("slot", F.expr(_hash_prefix_sql(self.depth)))
        return skew_join(
            with_slot,
            self.slots.withColumnRenamed("bucket", output_col),
            ["slot"],
            "left",
        )


def _hash_documents(documents: DataFrame) -> DataFrame:
    """Return each ``row`` with its ``doc_bytes`` and ``hash``. Duplicate ids get a unique, materialised salt."""
    df = documents.drop(*SHARD_COLUMNS).select(
        F.struct("*").alias("row"),
        "doc_id",
        F.expr("bigint(coalesce(octet_length(text), 0)) AS doc_bytes"),
    )
    duplicate_ids = df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    df = df.withColumn("copy", F.lit(None).cast("bigint"))
    if not duplicate_ids.isEmpty():
        duplicates = among(df, F.col("doc_id"), duplicate_ids).withColumn(
            "copy", F.monotonically_increasing_id()
        )
        df = among(df, F.col("doc_id"), duplicate_ids, "left_anti").unionByName(
            stage(duplicates)
        )
    hash_sql = (
        f"shiftrightunsigned(xxhash64(doc_id IS NULL, doc_id, copy), {64 - HASH_BITS})"
    )
    return df.selectExpr("row", "doc_bytes", f"{hash_sql} AS hash")


def _split_buckets(
    entries: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DirectoryLevel:
    """Assign each slot to its shortest prefix of ``min_depth`` to ``max_depth`` bits that needs no further split.

    A shard id is the hash prefix with a leading 1 bit, so the children of shard ``s`` are ``2s`` and ``2s + 1``.
    """
    slots = entries.groupBy(F.expr(f"{_hash_prefix_sql(max_depth)} AS slot")).agg(
        F.sum("doc_bytes").alias("bytes"), F.count("*").alias("documents")
    )
    prefixes = slots.selectExpr(
        "*", f"explode(sequence({min_depth}, {max_depth})) AS local_depth"
    ).selectExpr(
        "*",
        f"shiftleft(1L, local_depth) + shiftright(slot, {max_depth} - local_depth) AS shard_id",
    )
    buckets = prefixes.groupBy("shard_id").agg(
        F.sum("bytes").alias("shard_bytes"), F.sum("documents").alias("shard_documents")
    )
    stop_condition = f"shard_bytes <= {max_bytes} OR shard_documents = 1 OR local_depth = {HASH_BITS}"
    shortest_prefix = F.expr(
        f"min(if({stop_condition}, struct({', '.join(SHARD_COLUMNS[1:])}), NULL)) AS bucket"
    )
    directory = (
        skew_join(prefixes, buckets, ["shard_id"]).groupBy("slot").agg(shortest_prefix)
    )
    return DirectoryLevel(max_depth, broadcast_if_small(directory, BROADCAST_BYTES))


def build_directory(entries: DataFrame, max_bytes: int) -> list[DirectoryLevel]:
    """Build the directory levels from a materialised table of ``hash`` and ``doc_bytes``."""
    total_bytes = entries.agg(F.sum("doc_bytes")).first()[0] or 0
    levels = [
        _split_buckets(
            entries,
            0,
            min(
                HASH_BITS, math.ceil(total_bytes / max_bytes).bit_length() + SPARE_BITS
            ),
            max_bytes,
        )
    ]
    while not (level := levels[-1]).slots.filter("bucket IS NULL").isEmpty():
        entries = stage(
            level.look_up(entries, "bucket")
            .filter("bucket IS NULL")
            .select("hash", "doc_bytes")
        )
        levels.append(
            _split_buckets(
                entries,
                level.depth + 1,
                min(HASH_BITS, level.depth + BITS_PER_LEVEL),
                max_bytes,
            )
        )
    return levels


def assign_shards(documents: DataFrame, max_bytes: int) -> DataFrame:
    """Add ``doc_bytes``, ``shard_id``, ``local_depth``, ``shard_bytes`` and ``shard_documents`` to every row.

    A shard holds at most ``max_bytes`` bytes of UTF-8 text, except that a larger document gets its own shard.
    Null and empty texts count as zero bytes. Rows with a duplicate or null id are all kept and distributed like any
    others, but their shards may differ between runs. Other columns pass through, unless overwritten by a new column
    of the same name. An empty table produces no shards.
    """
    df = _hash_documents(documents)
    levels = build_directory(stage(df.select("hash", "doc_bytes")), max_bytes)
    bucket_cols = [f"bucket_{level.depth}" for level in levels]
    for level, bucket_col in zip(levels, bucket_cols):
        df = level.look_up(df, bucket_col)
    return df.withColumn("bucket", F.coalesce(*bucket_cols)).select(
        "row.*", "doc_bytes", "bucket.*"
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one Parquet file per shard to a new directory, partitioned by ``shard_id``, and read the table back."""
    spark = sharded_df.sparkSession
    sorted_df = sharded_df.repartition(
        get_parallelism(spark), "shard_id"
    ).sortWithinPartitions("shard_id", "doc_id")
    sorted_df.write.parquet(output_dir, partitionBy="shard_id", compression="zstd")
    return spark.read.schema(sharded_df.schema).parquet(output_dir)
