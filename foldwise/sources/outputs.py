"""Versioned output locations with atomic publishing.

A job writes all its tables to a new version folder and then commits it with a completion marker. Readers use
the latest committed version. A rerun therefore supersedes the previous result without deleting anything, and a
failed run leaves the previous result readable. Each location supports one writer at a time.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.functions.expressions import quoted
from foldwise.operators.ordering import first_per_group
from foldwise.runtime import run_concurrently, new_scratch_path, create_small_dataframe
from foldwise.sources import folders

log = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"
MANIFEST = "_manifest.json"
VERSION_NAME = re.compile(r"v(\d{10})-[0-9a-f]{8}")


@dataclass(frozen=True)
class OutputVersion:
    """A folder of named tables written by a single run."""

    spark: SparkSession
    folder: str
    number: int

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        return folders.exists(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        return self.spark.read.load(self.path(name), "parquet", schema)

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table as Parquet and read it back."""
        df.write.parquet(self.path(name), partitionBy=list(partition_by) or None)
        return self.read(name, df.schema)

    def save_all(
        self, **tables: DataFrame | Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back.

        If building a table triggers Spark jobs, pass it as a callable so that those jobs also run concurrently.
        """

        def save_table(name: str) -> DataFrame:
            return self.save(
                name, tables[name]() if callable(tables[name]) else tables[name]
            )

        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, *(partial(save_table, name) for name in tables)
                ),
            )
        )


class Output:
    """A location that holds a job's versioned output. Defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (
            str(location).rstrip("/") if location else new_scratch_path(spark)
        )

    def child(self, name: str) -> "Output":
        return Output(self.spark, f"{self.location}/{name}")

    def versions(self) -> Iterator[OutputVersion]:
        """Yield the committed versions, newest first."""
        names = folders.children(self.spark, self.location)
        for match in filter(
            None, map(VERSION_NAME.fullmatch, sorted(names, reverse=True))
        ):
            version = OutputVersion(
                self.spark, f"{self.location}/{match[0]}", int(match[1])
            )
            if version.has(COMPLETE_MARKER):
                yield version

    def current(self) -> OutputVersion | None:
        return next(self.versions(), None)

    @contextmanager
    def publish(self) -> Iterator[OutputVersion]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        current = self.current()
        next_number = current.number + 1 if current else 1
        version = OutputVersion(
            self.spark,
            f"{self.location}/v{next_number:010d}-{uuid.uuid4().hex[:8]}",
            next_number,
        )
        yield version
        folders.touch(self.spark, version.path(COMPLETE_MARKER))
        log.info("Published %s", version.folder)

    def save_all(
        self, **tables: DataFrame | Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Publish a new version containing only the given tables."""
        with self.publish() as version:
            return version.save_all(**tables)


class KeyedTable:
    """A merge-on-read table with one row per key: the highest ``revision``, with ties going to the earliest write.

    The integer SQL expression ``bucket`` assigns keys to at most ``BUCKETS`` buckets and should co-locate keys that
    are updated together. Each batch writes only its own rows. A bucket is compacted into a snapshot once it exceeds
    ``snapshot_every`` parts, which bounds its read cost; other buckets are neither read nor rewritten.
    Each version has a manifest listing every bucket's parts, so earlier versions need not be opened.
    """

    BUCKETS = 4096

    def __init__(
        self,
        output: Output,
        schema: str,
        keys: Sequence[str],
        revision: str,
        bucket="0",
        snapshot_every: int = 16,
    ):
        self.output = output
        self.schema = schema
        self.keys = list(keys)
        self.revision = revision
        self.bucket = F.expr(f"coalesce(pmod({bucket}, {self.BUCKETS}), 0)")
        self.snapshot_every = snapshot_every

    def read(self) -> DataFrame:
        manifest = self._manifest()
        return self._newest(manifest, manifest)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the buckets that the keys in ``df`` map to."""
        affected_buckets = df.select(self.bucket).distinct().collect()
        return self._newest(
            self._manifest(), (str(bucket) for (bucket,) in affected_buckets)
        )

    def put(self, df: DataFrame) -> None:
        """Upsert rows that are already unique by key. Writing the same rows again is idempotent."""
        manifest = self._manifest()
        with self.output.publish() as version:
            for bucket, part in self._write(version, "changes", df).items():
                manifest.setdefault(bucket, []).append(part)
            if buckets_to_compact := [
                bucket
                for bucket, parts in manifest.items()
                if len(parts) > self.snapshot_every
            ]:
                compacted_parts = self._write(
                    version, "snapshot", self._newest(manifest, buckets_to_compact)
                )
                manifest |= {bucket: [part] for bucket, part in compacted_parts.items()}
            folders.write_text(
                version.spark, version.path(MANIFEST), json.dumps(manifest)
            )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert the highest revision of each key. Rows no newer than the stored revision are ignored on read."""
        self.put(
            first_per_group(batch_df, self.keys, [f"{quoted(self.revision)} DESC"])
        )

    def _manifest(self) -> dict[str, list[str]]:
        current = self.output.current()
        return (
            json.loads(folders.read_text(current.spark, current.path(MANIFEST)))
            if current
            else {}
        )

    def _write(
        self, version: OutputVersion, name: str, df: DataFrame
    ) -> dict[str, str]:
        """Write ``df`` partitioned by bucket and return each bucket's new part path, relative to the table location."""
        bucketed_df = df.withColumn("key_bucket", self.bucket).hint(
            "rebalance", "key_bucket"
        )
        bucketed_df.write.parquet(version.path(name), partitionBy="key_bucket")
        relative_path = version.path(name).removeprefix(f"{self.output.location}/")
        partition_dirs = (
            child
            for child in folders.children(version.spark, version.path(name))
            if "=" in child
        )
        return {
            child.partition("=")[2]: f"{relative_path}/{child}"
            for child in partition_dirs
        }

    def _newest(
        self, manifest: dict[str, list[str]], buckets: Iterable[str]
    ) -> DataFrame:
        paths = [
            f"{self.output.location}/{part}"
            for bucket in buckets
            for part in manifest.get(bucket, ())
        ]
        if not paths:
            return create_small_dataframe(self.output.spark, [], self.schema)
        stored_df = self.output.spark.read.schema(self.schema).parquet(*paths)
        with_path_df = stored_df.selectExpr("*", "_metadata.file_path AS _file")
        return first_per_group(
            with_path_df, self.keys, [f"{quoted(self.revision)} DESC", "_file"]
        ).drop("_file")
