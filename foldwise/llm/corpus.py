"""Corpus table schemas, and the id and text helpers shared by the corpus operators.

A *documents* table has an integer ``doc_id`` and a ``text``. Operators read only these two columns, so other
columns may have any name.
"""

import itertools
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.functions.arrays import to_table
from foldwise.operators.joins import skew_join, broadcast_if_small
from foldwise.operators.ordering import top_per_group
from foldwise.operators.partials import PARTIAL_SCHEMA, partial_row
from foldwise.runtime import create_small_dataframe, stage
from foldwise.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Approximate amount of text a task processes at once. Temporary arrays are many times larger than the text.
BATCH_BYTES = 1 << 20
# Broadcast an id list only if its measured size is within this threshold. Larger lists use a shuffle join.
BROADCAST_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from its Parquet file or directory using the declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def deduplicate_by_id(
    df: DataFrame, id_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Drop rows with a null id and keep the first row per id according to ``order_by``.

    The id column is checked for duplicates first, to avoid shuffling the full table when ids are already unique.
    """
    non_null_df = df.where(F.col(id_column).isNotNull())
    if non_null_df.groupBy(id_column).count().where("count > 1").isEmpty():
        return non_null_df
    rank_column = temp_column_name()
    return top_per_group(non_null_df, [id_column], order_by, 1, rank_column).drop(
        rank_column
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping the row with the longest text."""
    return deduplicate_by_id(documents, "doc_id", ["octet_length(text) DESC", "text"])


def among(
    df: DataFrame, key: Column, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose ``key`` is in the single-column table ``keys`` (null-safe), or drop them with ``left_anti``."""
    key_column = temp_column_name()
    return df.join(
        broadcast_if_small(keys.distinct().toDF(key_column), BROADCAST_BYTES),
        key.eqNullSafe(F.col(key_column)),
        how,
    )


def find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return rows that share a ``digest`` with a smaller ``doc_id``, adding the smallest such id as ``original``."""
    originals = texts.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    return skew_join(
        texts, originals.where("copies > 1").drop("copies"), ["digest"]
    ).where("doc_id != original")


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_documents`` untruncated documents, totalling at most ``max_bytes`` of text.

    Each row includes its ``label`` and a pseudorandom sort key, ``draw``. ``labels`` has ``doc_id`` and ``label``.
    Labels other than 0 and 1 are ignored, and documents with conflicting labels are excluded.
    """
    mean_labels = (
        labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    valid_labels = mean_labels.where("label IN (0, 1)").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = (
        valid_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_documents)
    )
    sample = deduplicate_documents(
        stage(
            documents.select("doc_id", "text").join(
                F.broadcast(sampled_labels), "doc_id"
            )
        )
    )
    selected_keys, remaining_bytes = [], max_bytes
    for sort_key, size in sorted(
        sample.selectExpr("draw", "coalesce(octet_length(text), 0)").collect()
    ):
        if size <= remaining_bytes:
            selected_keys.append((sort_key,))
            remaining_bytes -= size
    return sample.join(
        F.broadcast(
            create_small_dataframe(sample.sparkSession, selected_keys, "draw bigint")
        ),
        "draw",
        "left_semi",
    )


def fit_on_executor(sample: DataFrame, fit: Callable[[pa.RecordBatch], object]) -> dict:
    """Fit a model on a single executor and return its attributes.

    ``sample`` comes from ``sample_labelled_documents`` and is passed to ``fit`` sorted by ``draw``.
    """

    def fit_partition(batches):
        table = (
            pa.Table.from_batches(list(batches))
            .filter(pc.field("draw").is_valid())
            .sort_by("draw")
        )
        model = fit(
            pa.record_batch(
                {name: table[name].combine_chunks() for name in ("text", "label")}
            )
        )
        yield partial_row(0, 0, vars(model))

    # Add an all-null row so the task runs even when the sample is empty.
    padded = sample.union(
        create_small_dataframe(
            sample.sparkSession, [[None] * len(sample.columns)], sample.schema.toDDL()
        )
    )
    return pickle.loads(
        padded.repartition(1)
        .mapInArrow(fit_partition, PARTIAL_SCHEMA)
        .collect()[0]["state"]
    )


def slice_by_size(sizes: np.ndarray, max_size: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``max_size``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, ends[start] - sizes[start] + max_size, side="right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return slices of about ``batch_bytes`` bytes each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), batch_bytes)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty Arrow batch. It must yield lists of columns, which are cast to ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches):
        for batch in filter(len, batches):
            for columns in func(batch):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def map_texts(
    df: DataFrame, func: Callable, schema: str, text_column: str = "text"
) -> DataFrame:
    """Apply ``func`` to batches with a bounded amount of text. It must return the columns of ``schema``."""
    return map_batches(
        df,
        lambda batch: (func(batch[rows]) for rows in slice_texts(batch[text_column])),
        schema,
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows in order through ``func``, which must yield rows matching ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches):
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for output_rows in itertools.batched(func(rows), 4096):
            yield from to_table(output_rows, arrow_schema).to_batches()

    return df.mapInArrow(map_partition, spark_schema)


def text_scores(
    text: Column | str, score_func: Callable[[pa.Array], np.ndarray]
) -> Column:
    """Return a column with one score per text, calling ``score_func`` on size-bounded batches."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [np.empty(0), *(score_func(texts[rows]) for rows in slice_texts(texts))]
            )
        )

    return scores(text)
