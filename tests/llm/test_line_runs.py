import os.path
import random
from collections import Counter

import pytest

import corpus_pipeline
from foldwise.llm import jobs
from foldwise.llm.corpus import read_table
from foldwise.llm.line_runs import SuffixArray, remove_repeated_runs, find_repeated_runs
from tests.llm.texts import documents, read


def brute_force_deduplicate_lines(
    texts: dict[int, str], min_lines: int
) -> dict[int, str]:
    seen, cleaned = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, duplicates = text.split("\n"), set()
        nonblank_indices = [
            index for index, line in enumerate(lines) if line.strip(" \t\r")
        ]
        for i in range(len(nonblank_indices) - min_lines + 1):
            run = tuple(
                lines[index].strip(" \t\r")
                for index in nonblank_indices[i : i + min_lines]
            )
            duplicates.update(range(i, i + min_lines) if run in seen else ())
            seen.add(run)
        removed_indices = {nonblank_indices[i] for i in duplicates}
        removed_indices.update(
            *(
                range(nonblank_indices[i], nonblank_indices[i + 1])
                for i in duplicates
                if i + 1 in duplicates
            )
        )
        cleaned[doc_id] = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
    return cleaned


def test_suffix_array_is_sorted_with_correct_lcp_values(spark, scattered):
    rng = random.Random(0)
    common_lines = rng.choices("ab", k=23)
    texts = [
        rng.choices("abc", k=rng.randrange(5))
        + common_lines[: rng.randrange(24)]
        + ["c"]
        for _ in range(30)
    ]
    texts += [common_lines + ["a"], common_lines + ["b"], ["a"] * 17]
    line_hashes = {
        line: spark.sql(f"SELECT xxhash64('{line}')").first()[0] for line in "abc"
    }
    suffix_counts = Counter(
        tuple(map(line_hashes.get, lines[i:]))
        for lines in texts
        for i in range(len(lines))
    )
    suffixes = sorted(suffix_counts)
    lcp_lengths = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
        0,
    ]
    suffix_array = SuffixArray.build(
        documents(spark, enumerate(map("\n".join, texts))), min_lines=1
    )
    entries = suffix_array.entries.rows().orderBy("rank").collect()
    assert suffix_array.entries.slices > 1
    assert [
        tuple(map(line_hashes.get, texts[entry.first.doc_id][entry.first.at :]))
        for entry in entries
    ] == suffixes
    assert [entry.copies for entry in entries] == list(map(suffix_counts.get, suffixes))
    assert [(entry.lcp, entry.next_lcp) for entry in entries] == list(
        zip(lcp_lengths, lcp_lengths[1:])
    )


@pytest.mark.parametrize("min_lines", [1, 3])
def test_duplicate_removal_matches_sequential_scan(spark, scattered, min_lines):
    rng = random.Random(min_lines)
    lines = ["a", "b", " b\r", "c", "d", "", " "]
    texts = {
        i: "\n".join(rng.choices([*lines, f"own {i}"], k=rng.randrange(11)))
        for i in range(120)
    }
    cleaned_df = remove_repeated_runs(documents(spark, texts.items()), min_lines)
    assert sorted(cleaned_df.select("doc_id", "text").collect()) == sorted(
        brute_force_deduplicate_lines(texts, min_lines).items()
    )


def test_runs_are_maximal_and_reference_source_document(spark):
    texts = {
        1: "x\na\nb\nc\nd",
        2: "a\nb\ny",
        3: "own\na\n\nb\nc\nd\nother\nc\nd",
        4: "a\nalone",
    }
    runs = find_repeated_runs(documents(spark, texts.items())).collect()
    assert sorted(runs) == [(2, 0, 1, 2, 1, 2), (3, 1, 5, 4, 1, 4), (3, 7, 8, 2, 1, 2)]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {number}" for number in range(100_000))
    unchanged_rows = [
        (1, None, 0),
        (2, "", 0),
        (None, "a\nb", 0),
        (None, "a\nb", 0),
        (3, "a\nb", 0),
    ]
    rows = [row[:2] for row in unchanged_rows] + [
        (3, "a\nb"),
        (3, "a"),
        (4, "a\nb"),
        (5, f"a\nb\n{long_text}\na\nb"),
    ]
    docs_df = documents(spark, rows)
    cleaned_df = remove_repeated_runs(docs_df.selectExpr("*", "'old' AS removed_lines"))
    assert cleaned_df.columns == [*docs_df.columns, "removed_lines", "longest_repeat"]
    actual = Counter(cleaned_df.select("doc_id", "text", "removed_lines").collect())
    assert actual == Counter([*unchanged_rows, (4, "", 2), (5, long_text, 4)])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(documents(spark, [])).collect() == []


def test_line_repeated_across_documents_is_kept_once(spark, tmp_path):
    # Each document has the same synthetic footer between two unique lines.
    texts = {i: f"above {i}\nthe same footer\nbelow {i}" for i in range(40)}
    documents(spark, texts.items()).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    folder = str(tmp_path)
    expected = {i: f"above {i}\nbelow {i}" for i in texts} | {0: texts[0]}
    pipeline_df = corpus_pipeline.delete_repeated_lines(
        spark, read_table(spark, folder, "documents"), folder
    )
    for cleaned_df in (jobs.deduplicated_lines(spark, folder), pipeline_df):
        assert dict(cleaned_df.select("doc_id", "text").collect()) == expected


def test_corpus_line_deduplication_matches_brute_force(spark, tiny_dir):
    texts = dict(
        read(tiny_dir, "documents")[["doc_id", "text"]].itertuples(index=False)
    )
    assert dict(
        jobs.deduplicated_lines(spark, tiny_dir).select("doc_id", "text").collect()
    ) == brute_force_deduplicate_lines(texts, 1)
