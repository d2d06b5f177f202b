import gzip
import hashlib
import io
import tracemalloc
import uuid
from collections import Counter
from itertools import groupby
from pathlib import Path

import pytest

from foldwise.llm import warc
from foldwise.runtime import get_checkpoint_folder, create_small_dataframe
from tests.llm.texts import add_conflicting_columns

# Synthetic third-party archive with a folded header field, a block without HTTP headers, and a binary payload.
EXTERNAL_WARC_BYTES = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nNote: one\r\n two\r\ncontent-length: 4\r\n\r\n\xff\r\n\0\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: 21\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nhi\r\n\r\n"
)


def write(spark, rows, output_dir, chunk_bytes=warc.CHUNK_BYTES, **settings):
    pages_df = add_conflicting_columns(
        create_small_dataframe(
            spark, rows, "page_id bigint, url string, html string"
        ).coalesce(2)
    )
    return warc.write_archives(
        warc.to_chunks(warc.build_page_records(pages_df), chunk_bytes),
        str(output_dir),
        **settings,
    )


def read_file(spark, path: Path, content: bytes):
    path.write_bytes(content)
    return warc.read_chunks(
        create_small_dataframe(spark, [(path.as_uri(),)], "path string")
    ).collect()


def test_round_trips_edge_case_pages(spark, tmp_path):
    large_html = "é" * 50
    small_html = "x" * 99
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0" * 30_000
    rows = [
        (7, "a", large_html, 3),
        (3, None, large_html, None),
        (3, None, large_html, None),
        (None, "b", large_html, 3),
        (7, "a", large_html, 3),
        (1, "c", small_html, None),
        (2, "d\r\nWARC-Type: x", small_html, None),
        (4, "", None, None),
        (5, "é", "", None),
        (6, "e" * 2_000_000, warc_like_html, None),
        (8, "f", warc_like_html, 6),
        (None, "g", "y" * 200, None),
        (None, "g", "y" * 200, None),
    ]
    expected = Counter(
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
            True,
        )
        for page_id, _, html, original_id in rows
        for payload in [(html or "").encode()]
    )
    chunks_df = warc.read_chunks(write(spark, [row[:3] for row in rows], tmp_path))
    assert Counter(map(tuple, warc.summarise_records(chunks_df).collect())) == expected


def test_chunks_include_running_digest(spark, tmp_path):
    html_by_page_id = {size: "é" * size for size in (0, 1, 4, 8, 9, 40)}
    manifest_df = write(
        spark,
        [(page_id, "url", html) for page_id, html in html_by_page_id.items()],
        tmp_path,
        5,
        file_bytes=1,
    )
    chunks = (
        warc.read_chunks(manifest_df, chunk_bytes=8)
        .orderBy("record_id", "chunk_no")
        .collect()
    )
    assert [row.records for row in manifest_df.collect()] == [1] * 6
    for _, record_chunks in groupby(chunks, lambda chunk: chunk.record_id):
        record_chunks, payload = list(record_chunks), b""
        for chunk_no, chunk in enumerate(record_chunks):
            payload += chunk.data
            assert len(chunk.data) <= 8 and (chunk.chunk_no, chunk.is_last) == (
                chunk_no,
                chunk is record_chunks[-1],
            )
            assert (chunk.bytes_so_far, chunk.digest_so_far) == (
                len(payload),
                hashlib.sha256(payload).hexdigest(),
            )
        assert payload.decode() == html_by_page_id.pop(
            int(record_chunks[0].headers["page-id"])
        )
    assert not html_by_page_id


def test_writes_standard_warc_and_ignores_files_not_in_manifest(spark, tmp_path):
    write(spark, [(1, "http://example.org/", "<p>")], tmp_path)
    (tmp_path / "left-by-a-lost-executor.warc.gz").write_bytes(b"\x1f\x8b")
    ((path, *_),) = warc.read_manifest(spark, str(tmp_path)).collect()
    header, _, block = (
        gzip.decompress(Path(path.removeprefix("file:")).read_bytes())
        .decode()
        .partition("\r\n\r\n")
    )
    version, *lines = header.split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    assert version == "WARC/1.1" and {
        "WARC-Type",
        "WARC-Record-ID",
        "WARC-Date",
        "WARC-Target-URI",
    } < set(fields)
    assert (
        block.endswith("\r\n\r\n<p>\r\n\r\n")
        and int(fields["Content-Length"]) == len(block) - 4
    )


@pytest.mark.parametrize("encode", [bytes, gzip.compress])
def test_reads_third_party_archives(spark, tmp_path, encode):
    first, second = read_file(spark, tmp_path / "foreign", encode(EXTERNAL_WARC_BYTES))
    assert (first.headers["note"], first.data, second.data) == (
        "one two",
        b"\xff\r\n\0",
        b"hi",
    )


def test_truncated_archive_raises(spark, tmp_path):
    with pytest.raises(Exception, match="is damaged: record 1 is cut short"):
        read_file(spark, tmp_path / "cut", EXTERNAL_WARC_BYTES[:-5])


def test_streams_large_record_with_bounded_memory():
    size = 64 << 20
    archive = io.BytesIO(
        gzip.compress(b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % size + bytes(size), 1)
    )
    tracemalloc.start()
    bytes_read = max(
        row[-2]
        for row in warc.read_records(gzip.GzipFile(fileobj=archive), warc.CHUNK_BYTES)
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == size and peak_memory < 2 << 20


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        warc.summarise_records(warc.read_chunks(write(spark, [], tmp_path))).collect()
        == []
    )
    assert not list(tmp_path.glob("*.gz"))


@pytest.fixture
def mounted(spark, tmp_path):
    """Use ViewFs as the default file system and yield the temporary directory mounted at ``/shared``."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    mount_table = uuid.uuid4().hex
    get_checkpoint_folder(spark)
    (tmp_path / "storage").mkdir()
    original_default_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./shared",
        (tmp_path / "storage").as_uri(),
    )
    hadoop_conf.set("fs.defaultFS", f"viewfs://{mount_table}")
    yield tmp_path / "storage"
    hadoop_conf.set("fs.defaultFS", original_default_fs)


def test_path_without_scheme_resolves_to_default_file_system(spark, mounted):
    manifest_df = write(spark, [(1, "http://example.org/", "<p>")], "/shared/archives")
    assert (
        len(list((mounted / "archives").glob("*.warc.gz"))) == 1
        and not Path("/shared/archives").exists()
    )
    assert [chunk.data for chunk in warc.read_chunks(manifest_df).collect()] == [b"<p>"]


def test_to_arrow_uri_converts_s3a_and_rejects_unsupported_schemes():
    assert warc.to_arrow_uri("s3a://bucket/archives") == "s3://bucket/archives"
    with pytest.raises(ValueError, match="Archives must lie on"):
        warc.to_arrow_uri("ftp://host/archives")
