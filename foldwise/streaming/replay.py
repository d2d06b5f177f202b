"""Replay a stored table through an incremental job in batches, as in a backfill."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from foldwise.sources import folders
from foldwise.sources.outputs import Output
from foldwise.sources.tables import SCHEMAS, read_table, table_path

DEFAULT_NUM_BATCHES = 3
MAX_BYTES_PER_TRIGGER = 8 << 30


def _build_row_batch_expr(num_batches: int) -> str:
    return f"pmod(xxhash64(_metadata.file_name, _metadata.row_index), {num_batches})"


def iter_table_batches(
    df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> Iterator[DataFrame]:
    """Split a Parquet table into disjoint batches. Given enough files, each batch scans only its own files."""
    split_by_file = len(df.inputFiles()) >= 10 * num_batches
    batch_expr = (
        f"pmod(xxhash64(_metadata.file_name), {num_batches})"
        if split_by_file
        else _build_row_batch_expr(num_batches)
    )
    return (df.filter(f"{batch_expr} = {batch_id}") for batch_id in range(num_batches))


def read_table_stream(
    data_dir: str,
    name: str,
    output: Output,
    num_batches: int = DEFAULT_NUM_BATCHES,
    trigger_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read a standard table as a file stream with its declared schema, in micro-batches of at most ``trigger_bytes``.

    A table with enough files is streamed in place, so later runs also pick up new files. Otherwise it is first
    split into ``arrivals`` in the output location. This happens only once, so that a restart sees the same stream.
    """
    spark = output.spark
    source_path = table_path(data_dir, name)
    df = read_table(spark, data_dir, name)
    if len(df.inputFiles()) < num_batches:
        staging_output = output.child("arrivals")
        if not staging_output.current():
            with staging_output.publish() as version:
                version.save(
                    "rows",
                    df.selectExpr(
                        "*", f"{_build_row_batch_expr(num_batches)} AS batch"
                    ),
                    ["batch"],
                )
        source_path = staging_output.current().path("rows")
    batch_bytes = max(
        1, min(trigger_bytes, folders.total_bytes(spark, source_path) // num_batches)
    )
    # Raise maxFileAge: by default Spark ignores files more than a week older than the newest it has seen.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return reader.schema(SCHEMAS[name]).parquet(source_path).select(*df.columns)
