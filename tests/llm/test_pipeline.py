from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from foldwise.llm.corpus import SCHEMAS
from foldwise.runtime import create_small_dataframe, stage
from tests.llm.texts import (
    generate_unique_words,
    read,
    add_conflicting_columns,
    tokenise,
)


def select_clean_lines(data_dir: str) -> list[str]:
    """Return long lines from high-quality documents that share no word 5-gram with each other or the benchmark."""

    def extract_shingles(text: str) -> set:
        words = tokenise(text)
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    high_quality_pdf = (
        read(data_dir, "documents")
        .merge(read(data_dir, "labels"))
        .query("quality == 1")
    )
    seen_shingles = set().union(
        *map(extract_shingles, read(data_dir, "benchmark").text)
    )
    lines = []
    for line in "\n".join(high_quality_pdf.text).split("\n"):
        if len(line) > 400 and seen_shingles.isdisjoint(extract_shingles(line)):
            seen_shingles |= extract_shingles(line)
            lines.append(line)
    return lines


def test_each_stage_removes_only_expected_rows(spark, data_dir, lose_executors):
    lines = select_clean_lines(data_dir)
    benchmark_text = read(data_dir, "benchmark").text[0]
    rows = [
        (1, "\n".join(lines[:3])),
        (2, "\n".join([lines[3], *lines[1:3]])),
        (3, "\n".join(lines[:3])),
        (4, f"{lines[4]} {lines[5]}"),
        (5, f"{lines[4]} and {lines[5]}"),
        (6, f"{lines[6]} {benchmark_text}"),
        (7, "WIN!! NOW!! " * 80),
        (8, None),
        (9, ""),
        *[(10, lines[7])] * 2,
        (11, "\n".join(lines[9:])),
        (None, lines[8]),
    ]
    docs_df = create_small_dataframe(
        spark,
        [(*row, None, "web", len(row[1] or "")) for row in rows],
        SCHEMAS["documents"],
    )
    expected_ids = Counter(doc_id for doc_id, _ in rows)
    for (_, run_stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ([7, 8, 9], [3, 10], [5], [6])
    ):
        result_df = run_stage(spark, add_conflicting_columns(docs_df), data_dir)
        lose_executors()
        docs_df, expected_ids = stage(result_df), expected_ids - Counter(dropped_ids)
        assert (
            docs_df.schema.simpleString()
            == create_small_dataframe(
                spark, [], SCHEMAS["documents"]
            ).schema.simpleString()
        )
        assert Counter(row.doc_id for row in docs_df.collect()) == expected_ids
    assert docs_df.where("doc_id = 2").first() == (
        2,
        lines[3],
        None,
        "web",
        len(lines[3]),
    )
    packed_df = corpus_pipeline.pack_sequences(
        spark, add_conflicting_columns(docs_df), data_dir
    )
    assert (
        Counter(row.doc_id for row in packed_df.where("piece = 0").collect())
        == expected_ids
    )


def test_drops_near_duplicate_after_line_dedup_removes_shared_lines(spark, tmp_path):
    # Synthetic documents: a 12-line original, a near-duplicate with three words added, and one that shares two lines.
    lines = [" ".join(generate_unique_words(30, i)) for i in range(20)]
    near_duplicate = [
        f"changed {line}" if i % 4 == 0 else line for i, line in enumerate(lines[:12])
    ]
    texts = map("\n".join, (lines[:12], near_duplicate, lines[10:]))
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    create_small_dataframe(spark, rows, SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    docs_df = stage(
        corpus_pipeline.delete_repeated_lines(
            spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), ""
        )
    )
    assert docs_df.where("doc_id = 1").first().text == "\n".join(near_duplicate[::4])
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, docs_df, str(tmp_path)
    )
    assert sorted(deduplicated_df.collect()) == sorted(
        docs_df.where("doc_id != 1").collect()
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_classifier", [3, 3, 3, None]),
        ("line_dedup", [1, 2, 3, None]),
        ("near_dedup", [1, 3, None]),
        ("decontamination", [1, 2, 3, 3, 3, None]),
        ("packing", [1, 2, 3, 3, 3, None]),
    ],
)
def test_each_stage_handles_null_empty_and_duplicate_rows(spark, tiny_dir, name, kept):
    lines = select_clean_lines(tiny_dir)
    rows = [
        (1, None),
        (2, ""),
        (3, lines[0]),
        (3, lines[0]),
        (3, lines[1]),
        (None, lines[2]),
    ]
    docs_df = add_conflicting_columns(
        create_small_dataframe(
            spark, [(*row, None, None, None) for row in rows], SCHEMAS["documents"]
        )
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs_df, tiny_dir).collect()
    assert Counter(
        row.doc_id for row in result if not getattr(row, "piece", 0)
    ) == Counter(kept)


def test_pipeline_retention_rate_by_quality_label(spark, tiny_dir):
    retained_ids = corpus_pipeline.run(spark, tiny_dir).toPandas().doc_id
    labels_pdf = read(tiny_dir, "labels")
    retention_rate = (
        labels_pdf.doc_id.isin(retained_ids).groupby(labels_pdf.quality).mean()
    )
    assert retention_rate[0] < 0.1 and retention_rate[1] > 0.7


def test_empty_tables_yield_no_sequences_and_filter_no_documents(
    spark, tiny_dir, tmp_path
):
    for name in ("documents", "labels", "benchmark"):
        create_small_dataframe(spark, [], SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    docs_df = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    filtered_df = corpus_pipeline.keep_good_documents(spark, docs_df, str(tmp_path))
    pd.testing.assert_frame_equal(filtered_df.toPandas(), read(tiny_dir, "documents"))
