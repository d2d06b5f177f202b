import random
from collections import Counter

import numpy as np
import pytest

from foldwise.llm.decontamination import (
    _build_bloom_filter,
    _bloom_filter_slots,
    drop_contaminated,
    find_overlaps,
)
from tests.llm.texts import documents, generate_unique_words, tokenise


def brute_force_contamination(text, items) -> tuple:
    words = tokenise(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = tokenise(item_text)
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in ngrams:
                matched_positions.update(range(i, i + size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        tuple(sorted(matched_positions)),
        tuple(sorted(matched_item_ids - {None})),
    )


def assert_matches_brute_force(spark, rows, items, **settings):
    actual = find_overlaps(
        documents(spark, rows), documents(spark, items, "item_id"), **settings
    ).collect()
    expected = Counter(
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    )
    assert (
        Counter(
            (row.doc_id, row.n_words, tuple(row.hit_words), tuple(row["items"]))
            for row in actual
        )
        == expected
    )


@pytest.mark.parametrize("kmer", [2, 7])
def test_finds_all_shared_ngrams_with_small_vocabulary(spark, scattered, kmer):
    rng = random.Random(kmer)
    rows = [
        (i, " ".join(rng.choices(["a", "B,"], k=rng.randrange(60)))) for i in range(300)
    ]
    items = [
        (i, " ".join(rng.choices("Ab", k=size)))
        for i, size in enumerate([6, 8, 9, 10, 11, 25, 25])
    ]
    assert_matches_brute_force(spark, rows, items, kmer=kmer)


def test_handles_edge_case_rows(spark):
    leaked_text = " ".join(generate_unique_words(14, "leak"))
    long_text = " ".join([*generate_unique_words(200_000, "long"), leaked_text])
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, leaked_text),
        (4, leaked_text),
        (4, leaked_text),
    ]
    rows += [(4, "Solo-É é"), (5, long_text), (6, leaked_text[9:])]
    items = [
        (9, leaked_text),
        (10, leaked_text),
        (10, leaked_text),
        (None, "solo"),
        (1, "É"),
        (2, None),
        (3, ""),
    ]
    assert_matches_brute_force(spark, rows, items)


def test_ngrams_do_not_cross_document_boundaries(spark):
    words = generate_unique_words(10, 0)
    rows = [(i, " ".join(words[5 * (i % 2) :][:5])) for i in range(40)]
    assert_matches_brute_force(spark, rows, [(1, " ".join(words))])


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr("foldwise.llm.decontamination.MAX_SCREEN_BYTES", 1)
    texts = [(i, " ".join(generate_unique_words(50, i))) for i in range(6)]
    assert_matches_brute_force(spark, texts, texts[:2])


def test_driver_collects_one_bloom_filter_regardless_of_task_count(
    spark, configure, peak_bytes
):
    configure({"spark.sql.shuffle.partitions": "64"})
    fingerprints_df = spark.range(20_000, numPartitions=8).selectExpr(
        "xxhash64(id % 15000) AS fingerprint"
    )
    bloom_filters = []
    peak = peak_bytes(
        lambda: bloom_filters.append(_build_bloom_filter(fingerprints_df, 20_000))
    )
    expected = np.zeros(1 + 20_000 * 512, np.uint8)
    for byte, bit in _bloom_filter_slots(
        fingerprints_df.toPandas().fingerprint.to_numpy(), len(expected)
    ):
        np.bitwise_or.at(expected, byte, bit)
    assert np.array_equal(bloom_filters[0], expected)
    assert peak < 2 * len(expected)


def test_handles_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "some item")])
    assert_matches_brute_force(spark, [(1, "some text")], [])


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = documents(
        spark,
        [
            (1, "the Answer is 42"),
            (1, "clean"),
            (None, "answer, is"),
            (None, None),
            (2, ""),
        ],
    )
    cleaned_df = drop_contaminated(
        docs_df, documents(spark, [(1, "answer is")], "item_id")
    )
    assert cleaned_df.columns == docs_df.columns
    assert Counter(row[:2] for row in cleaned_df.collect()) == Counter(
        [(1, "clean"), (None, None), (2, "")]
    )
