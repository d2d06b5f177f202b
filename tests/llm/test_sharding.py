from collections import Counter

import pandas as pd

from foldwise.llm import jobs
from foldwise.llm.sharding import SHARD_COLUMNS, assign_shards
from tests.llm.texts import documents, read


def brute_force_shard_assignments(
    entries: list[tuple[int, int, int]], max_bytes: int, shard_id: int = 1
) -> dict[int, int]:
    """Assign a shard to each ``(doc_id, hash, bytes)`` entry by recursively splitting oversized buckets."""
    if len(entries) <= 1 or sum(size for *_, size in entries) <= max_bytes:
        return {doc_id: shard_id for doc_id, *_ in entries}
    low, high = (
        [
            entry
            for entry in entries
            if entry[1] >> 64 - shard_id.bit_length() & 1 == bit
        ]
        for bit in (0, 1)
    )
    return brute_force_shard_assignments(
        low, max_bytes, 2 * shard_id
    ) | brute_force_shard_assignments(high, max_bytes, 2 * shard_id + 1)


def assert_within_limit(sharded_pdf: pd.DataFrame, max_bytes: int) -> None:
    bytes_by_shard = sharded_pdf.groupby("shard_id").doc_bytes
    assert (bytes_by_shard.transform("sum") == sharded_pdf.shard_bytes).all()
    assert (bytes_by_shard.transform("size") == sharded_pdf.shard_documents).all()
    assert (
        (sharded_pdf.shard_bytes <= max_bytes) | (sharded_pdf.shard_documents == 1)
    ).all()


def make_corpus(spark, num_docs: int):
    return spark.range(num_docs).selectExpr(
        "id AS doc_id", "repeat('é', if(id % 700 = 0, 3000, id % 9)) AS text"
    )


def test_splits_only_oversized_buckets(spark, scattered):
    docs_df = make_corpus(spark, 3000)
    sharded_pdf = assign_shards(docs_df, 4000).toPandas()
    entries = docs_df.selectExpr(
        "doc_id", "xxhash64(false, doc_id)", "octet_length(text)"
    ).collect()
    assert dict(
        zip(sharded_pdf.doc_id, sharded_pdf.shard_id)
    ) == brute_force_shard_assignments(entries, 4000)
    assert sharded_pdf.local_depth.max() > sharded_pdf.local_depth.min() + 6
    assert_within_limit(sharded_pdf, 4000)


def test_corpus_growth_moves_documents_only_to_descendant_shards(spark):
    before_pdf, after_pdf = (
        assign_shards(make_corpus(spark, num_docs), 9000).toPandas()
        for num_docs in (1000, 4000)
    )
    for row in before_pdf.merge(after_pdf, on="doc_id").itertuples():
        assert (
            row.shard_id_y >> (row.local_depth_y - row.local_depth_x) == row.shard_id_x
        )


def test_preserves_edge_case_rows_and_respects_size_limit(spark):
    rows = (
        [(1, "same row")] * 300
        + [(None, "no id")] * 100
        + [(2, None), (3, ""), (4, "x" * 2_000_000), (5, "tie")]
    )
    docs_df = documents(spark, rows)
    sharded_df = assign_shards(docs_df.selectExpr("*", "'old' AS shard_id"), 200)
    assert sharded_df.columns == [*docs_df.columns, *SHARD_COLUMNS]
    assert Counter(row[:2] for row in sharded_df.collect()) == Counter(rows)
    assert_within_limit(sharded_df.toPandas(), 200)


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(documents(spark, []), 10).collect() == []


def test_job_writes_full_corpus_with_one_file_per_shard(spark, tiny_dir, tmp_path):
    sharded_pdf = jobs.sharded_documents(
        spark, tiny_dir, tmp_path, limit=60_000
    ).toPandas()
    files = list(tmp_path.glob("*/shards/*/*.parquet"))
    output_pdf = pd.concat(
        pd.read_parquet(file, partitioning=None) for file in files
    ).sort_values("doc_id")
    assert_within_limit(sharded_pdf, 60_000)
    assert len(files) == sharded_pdf.hash_prefix.nunique() > 8
    assert (
        output_pdf.text.tolist()
        == read(tiny_dir, "documents").sort_values("doc_id").text.tolist()
    )
