"""Write and read WARC 1.1 archives through a chunked record table.

Each record is split into rows keyed by ``record_id`` and ``chunk_no``, each holding a size-limited part of the payload.
The writer compresses chunks incrementally, and the reader streams a file into chunks with the cumulative length and
SHA-256 of the payload. Neither buffers a whole record in memory.

Executors open the files with Arrow, so archives must be on shared storage that Arrow supports, such as HDFS, S3,
GCS or a mounted directory. Paths without a scheme resolve against Spark's default file system. Unsupported schemes
are rejected before anything is written.
"""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.functions.arrays import to_table
from foldwise.llm.corpus import BROADCAST_BYTES
from foldwise.operators.joins import skew_join, broadcast_if_small
from foldwise.runtime import get_parallelism, stage
from foldwise.sources import folders

CHUNK_BYTES = 1 << 16
ARROW_BATCH_BYTES = 4 << 20
MAX_HEADER_BYTES = 64 << 20
CHUNK_SCHEMA = (
    "path string, record_no bigint, record_id string, chunk_no bigint, is_last boolean, headers map<string, string>, "
    "data binary, bytes_so_far bigint, digest_so_far string"
)
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# WARC profile URI for a revisit record whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maps Hadoop URI schemes to their Arrow equivalents, for the file systems that both support.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def to_arrow_uri(uri: str) -> str:
    """Convert a fully qualified Hadoop URI to its Arrow equivalent."""
    scheme, _, rest = uri.partition(":")
    if scheme not in ARROW_SCHEMES:
        raise ValueError(
            f"Archives must lie on one of {', '.join(ARROW_SCHEMES)}, which {uri} does not."
        )
    return f"{ARROW_SCHEMES[scheme]}:{rest}"


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file://").removeprefix("file:")
    return fs.FileSystem.from_uri(to_arrow_uri(uri))


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 100, date: datetime | None = None
) -> DataFrame:
    """Build a WARC record (``record_id``, ``head``, ``payload``) for each page (``page_id``, ``url``, ``html``).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` gets a response
    record and the others get revisit records, which refer to it and store no payload. A null ``html`` is treated as
    empty and a null ``url`` as ``about:blank``. A row with a null ID is never the target of a revisit. Rows with the
    same ID and payload share a record ID and are written once per occurrence. Other columns are ignored.
    """

    def record_id_sql(id_col: str) -> str:
        regex_args = f"md5(concat_ws(':', {id_col}, digest)), '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})'"
        return f"regexp_replace({regex_args}, '<urn:uuid:$1-$2-3$3-8$4-$5>')"

    payloads = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    payloads = payloads.selectExpr(
        "*", "octet_length(payload) AS size", "sha2(payload, 256) AS digest"
    )
    originals = (
        payloads.where(f"size >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
    )
    duplicate_digests = broadcast_if_small(
        originals.where("copies > 1").drop("copies"), BROADCAST_BYTES
    )
    records = skew_join(payloads, duplicate_digests, ["digest"], "left").withColumns(
        {
            "record_id": F.expr(record_id_sql("page_id")),
            "revisit": F.expr("original IS NOT NULL AND NOT original <=> page_id"),
            "http": F.format_string(HTTP_HEADER_TEMPLATE, "size"),
        }
    )
    header_exprs = {
        "WARC-Type": "if(revisit, 'revisit', 'response')",
        "WARC-Record-ID": "record_id",
        "WARC-Date": f"'{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}'",
        "WARC-Target-URI": r"replace(replace(coalesce(url, 'about:blank'), '\r', '%0D'), '\n', '%0A')",
        "WARC-Payload-Digest": "concat('sha256:', digest)",
        "WARC-Profile": f"if(revisit, '{REVISIT_PROFILE}', NULL)",
        "WARC-Refers-To": f"if(revisit, {record_id_sql('original')}, NULL)",
        "Page-ID": "string(page_id)",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": "string(length(http) + if(revisit, 0L, size))",
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), F.expr(expr))
        for name, expr in header_exprs.items()
    )
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *header_lines, F.lit(""), "http"
    ).cast("binary")
    return records.select(
        "record_id",
        header.alias("head"),
        F.expr("if(revisit, X'', payload) AS payload"),
    )


def to_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split each record into consecutive rows of ``record_id``, ``chunk_no``, ``is_last``, ``head`` and ``data``.

    ``head`` is empty in all but the first chunk.
    """
    last_chunk_sql = f"int(greatest(octet_length(payload) - 1, 0) div {chunk_bytes})"
    return records.selectExpr(
        "*", f"posexplode(sequence({last_chunk_sql}, 0)) AS (chunk_no, to_come)"
    ).selectExpr(
        "record_id",
        "chunk_no",
        "to_come = 0 AS is_last",
        "if(chunk_no = 0, head, X'') AS head",
        f"substring(payload, chunk_no * {chunk_bytes} + 1, {chunk_bytes}) AS data",
    )


def _write_file(uri: str, rows: Iterable[dict], file_bytes: int) -> pa.RecordBatch:
    """Write one gzip member per record until ``rows`` is exhausted or the file reaches ``file_bytes``."""
    filesystem, path = _locate(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    record_count = 0
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    ) as stream:
        for row in rows:
            if row["chunk_no"] == 0:
                compressor = zlib.compressobj(level=3, wbits=16 + zlib.MAX_WBITS)
            stream.write(compressor.compress(row["head"] + row["data"]))
            if row["is_last"]:
                stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
                record_count += 1
                if stream.tell() >= file_bytes:
                    break
        return pa.record_batch(
            {"path": [uri], "records": [record_count], "bytes": [stream.tell()]}
        )


def write_archives(
    chunks: DataFrame, folder: str, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write the output of ``to_chunks`` to a new folder and return its manifest (``path``, ``records``, ``bytes``).

    Each task attempt writes uniquely named files, and Spark commits the manifest under ``_manifest``. The manifest
    therefore covers each record exactly once, even if lost executors leave orphaned files. Empty input produces no
    archives.
    """
    to_arrow_uri(folder := folders.qualify_path(chunks.sparkSession, folder))

    def write_partition(batches):
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 64)
            for row in batch.slice(i, 64).to_pylist()
        )
        for first_row in rows:
            yield _write_file(
                f"{folder}/{uuid.uuid4().hex}.warc.gz",
                chain([first_row], rows),
                file_bytes,
            )

    df = chunks.select("chunk_no", "is_last", "head", "data")
    df.mapInArrow(
        write_partition, "path string, records bigint, bytes bigint"
    ).write.parquet(f"{folder}/_manifest/files")
    return read_manifest(chunks.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of the archives that ``write_archives`` committed to ``folder``."""
    return spark.read.schema("path string, records bigint, bytes bigint").parquet(
        f"{folder}/_manifest/files"
    )


def _read_header_fields(
    stream: io.BufferedIOBase, max_bytes: float = float("inf")
) -> tuple[dict[str, str], int]:
    """Parse header fields up to a blank line. Return them keyed by lowercase name, with the number of bytes read."""
    fields, name, bytes_read = {}, "", 0
    while bytes_read < max_bytes:
        line = stream.readline(min(max_bytes - bytes_read, MAX_HEADER_BYTES + 1))
        bytes_read += len(line)
        if not line or bytes_read > MAX_HEADER_BYTES:
            raise ValueError("a header does not end")
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields, bytes_read


def read_records(stream: io.BufferedIOBase, chunk_bytes: int) -> Iterator[tuple]:
    """Yield the chunks of one archive as ``CHUNK_SCHEMA`` rows, without the ``path`` column."""
    version_lines = filter(
        bytes.strip, iter(lambda: stream.readline(MAX_HEADER_BYTES), b"")
    )
    for record_no, version_line in enumerate(version_lines):
        headers, _ = _read_header_fields(stream)
        if not (
            version_line.startswith(b"WARC/")
            and headers.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"record {record_no} has no version or no length")
        size = int(headers["content-length"])
        if headers.get("content-type", "").startswith("application/http"):
            size -= _read_header_fields(stream, size)[1]
        digest = hashlib.sha256()
        record_id = headers.get("warc-record-id")
        for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
            stop = min(size, start + chunk_bytes)
            digest.update(data := stream.read(stop - start))
            if len(data) < stop - start:
                raise ValueError(f"record {record_no} is cut short")
            chunk_headers = list(headers.items()) if start == 0 or stop == size else []
            yield record_no, record_id, chunk_no, stop == size, chunk_headers, data, stop, digest.hexdigest()


def _read_file(
    uri: str, chunk_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _locate(uri)
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=None), 1 << 20
    ) as raw:
        stream, rows, buffered_bytes = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2)[:2] == b"\x1f\x8b" else raw,
            [],
            0,
        )
        try:
            for *chunk_metadata, headers, data, size, digest in read_records(
                stream, chunk_bytes
            ):
                rows.append((uri, *chunk_metadata, headers, data, size, digest))
                buffered_bytes += len(data) + sum(
                    len(name) + len(value) for name, value in headers
                )
                if buffered_bytes >= ARROW_BATCH_BYTES:
                    yield from to_table(rows, schema).to_batches()
                    rows, buffered_bytes = [], 0
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{uri} is damaged: {error}") from error
        yield from to_table(rows, schema).to_batches()


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the uncompressed or gzipped archives listed in the ``path`` column into a chunked record table.

    The payload is the record's content block, excluding any HTTP headers. An empty payload yields one empty chunk.
    Only the first and last chunks include ``headers``, and the last holds the length and digest of the full payload.
    A corrupt archive raises an error.
    """
    spark_schema = StructType.fromDDL(CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)
    root = folders.default_root(archives.sparkSession)

    def read_partition(batches):
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from _read_file(
                    path if re.match(r"\w+:", path) else root + path,
                    chunk_bytes,
                    arrow_schema,
                )

    num_partitions = max(
        1, min(archives.count(), 16 * get_parallelism(archives.sparkSession))
    )
    return (
        archives.select("path")
        .repartitionByRange(num_partitions, "path")
        .mapInArrow(read_partition, spark_schema)
    )


def summarise_records(chunks: DataFrame) -> DataFrame:
    """Summarise each record and verify its payload digest.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``intact``.
    Length and digest are computed from the bytes read; a revisit takes them, and ``refers_to``, from the record
    it references. ``intact`` is true if that digest matches the one declared in the record's header.
    """
    records = stage(
        chunks.where("is_last").selectExpr(
            "record_id",
            "try_cast(headers['page-id'] AS bigint) AS page_id",
            "headers['warc-type'] AS record_type",
            "headers['warc-refers-to'] AS original",
            "headers['warc-payload-digest'] AS declared",
            "bytes_so_far AS payload_bytes",
            "digest_so_far AS payload_digest",
        )
    )
    non_revisits = records.where("NOT record_type <=> 'revisit'")
    revisits = records.where("record_type = 'revisit'")
    originals = non_revisits.where("record_id IS NOT NULL").selectExpr(
        "record_id AS original",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    resolved = skew_join(
        revisits.drop("payload_bytes", "payload_digest"),
        originals.distinct(),
        ["original"],
        "left",
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "declared <=> concat('sha256:', payload_digest) AS intact",
    )
