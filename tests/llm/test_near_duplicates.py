import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from foldwise.llm import jobs
from foldwise.llm.components import components
from foldwise.llm.near_duplicates import OrderMinHash
from foldwise.runtime import create_small_dataframe
from tests.llm.texts import (
    documents,
    apply_random_edits,
    generate_unique_words,
    levenshtein,
    read,
    tokenise,
)


def find_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def brute_force_duplicate_clusters(texts: dict[int, list[str]]) -> dict[int, int]:
    """Cluster near-duplicates by computing the edit distance of every pair with enough shared shingles to match."""
    shingles = {
        doc_id: [hash(tuple(words[i : i + 5])) for i in range(max(1, len(words) - 4))]
        for doc_id, words in texts.items()
    }
    shingle_sets = {doc_id: set(hashes) for doc_id, hashes in shingles.items()}

    def is_near_duplicate(left_id, right_id) -> bool:
        left = shingles[left_id]
        right = shingles[right_id]
        max_len = max(len(left), len(right))
        return (
            2 * sum(map(shingle_sets[right_id].__contains__, left)) > max_len
            and 5 * levenshtein(left, right) <= max_len
        )

    return find_connected_components(
        texts, (pair for pair in combinations(texts, 2) if is_near_duplicate(*pair))
    )


def test_components_of_paths_stars_and_cycles(spark, scattered):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(300, 600)),
        (1000, 1001),
        (1001, 1000),
        (7, 7),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    blocks = [generate_unique_words(200, i) for i in range(6)]
    minhash = OrderMinHash(sketches=400)
    words = sum(blocks, [])
    variants = [
        words,
        apply_random_edits(words, 6, 0),
        sum(blocks[::-1], []),
        words * 3,
    ]
    original, *others = minhash.sketch(
        *minhash.shingles(pa.array(" ".join(variant) for variant in variants))
    )
    edited, reordered, repeated = (np.mean(original == other) for other in others)
    assert edited > 0.75 and reordered < 0.1 and repeated < 0.1


@pytest.mark.parametrize("block", [3, 256])
def test_buckets_with_many_clusters_match_brute_force(spark, block):
    rng = random.Random(1)
    base = generate_unique_words(100, "base")
    passage = generate_unique_words(70, "passage")
    texts = [apply_random_edits(base, rng.randint(1, 6), i) for i in range(50)]
    texts += [passage + generate_unique_words(rng.randint(5, 40), i) for i in range(40)]
    parts = [generate_unique_words(30, ("part", i)) for i in range(4)]
    texts += [
        apply_random_edits(sum(rng.sample(parts, 4), []), 1, i) for i in range(30)
    ]
    for step in range(12):
        texts.append(apply_random_edits(texts[-1], 3, ("drift", step)))
    texts = dict(enumerate(rng.sample(texts + texts[:10], len(texts) + 10)))
    clusters_df = OrderMinHash(block=block).classes(documents(spark, texts.items()))
    assert sorted(clusters_df.collect()) == sorted(
        brute_force_duplicate_clusters(texts).items()
    )


def test_later_joins_exclude_shingles_of_resolved_documents(spark, monkeypatch):
    def viable_spy(minhash, members, shingles):
        row_counts.append(shingles.count())
        return original_viable(minhash, members, shingles)

    row_counts = []
    original_viable = OrderMinHash._viable
    base = generate_unique_words(300, "base")
    monkeypatch.setattr(OrderMinHash, "_viable", viable_spy)
    clusters_df = OrderMinHash().classes(
        documents(spark, [(i, apply_random_edits(base, 1, i)) for i in range(6)])
    )
    assert {row.class_id for row in clusters_df.collect()} == {0} and row_counts == [0]


def test_handles_edge_case_rows(spark):
    long_doc = generate_unique_words(200_000, "long")
    expected_rows = [
        (1, None),
        (3, "?"),
        (4, "!"),
        (6, "Two words"),
        (8, "twice over"),
        (None, "?"),
        (None, "?"),
        (9, long_doc),
    ]
    duplicate_rows = [
        (2, ""),
        (5, "?"),
        (7, "two, WORDS"),
        (8, "twice over"),
        (8, "less"),
        (10, apply_random_edits(long_doc, 50, 0)),
    ]
    docs_df = documents(spark, expected_rows + duplicate_rows)
    deduplicated_df = OrderMinHash().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(deduplicated_df.collect()) == Counter(
        documents(spark, expected_rows).collect()
    )


@pytest.mark.parametrize("first_id", [-2, 2**63 - 6])
def test_drops_documents_duplicated_in_current_or_previous_version(spark, first_id):
    text = generate_unique_words(200, "text")
    other = generate_unique_words(200, "other")
    current = [text, text[:9], other, apply_random_edits(other, 1, 0), "abba"]
    previous = [text, apply_random_edits(text, 2, 0), [], ["x"], "abba"]
    deduplicated_df = OrderMinHash().deduplicate(
        *(documents(spark, enumerate(texts, first_id)) for texts in (current, previous))
    )
    assert sorted(row.doc_id - first_id for row in deduplicated_df.collect()) == [
        0,
        2,
        4,
    ]


def test_empty_input_returns_no_rows(spark):
    assert OrderMinHash().deduplicate(documents(spark, [])).collect() == []


def test_corpus_clusters_match_brute_force(spark, tiny_dir):
    expected = brute_force_duplicate_clusters(
        {
            row.doc_id: tokenise(row.text)
            for row in read(tiny_dir, "documents").itertuples()
        }
    )
    actual = jobs.near_duplicate_classes(spark, tiny_dir).collect()
    assert sorted(actual) == sorted(
        (doc_id, root, doc_id == root) for doc_id, root in expected.items()
    )
