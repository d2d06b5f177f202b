import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from foldwise.llm import jobs
from foldwise.llm.corpus import map_texts
from foldwise.llm.count_tree import CountTree, count_vectors
from foldwise.llm.jaccard_join import SHINGLE_SET_SCHEMA, JaccardJoin
from foldwise.llm.words import sizes_to_bounds
from foldwise.sources.outputs import Output
from tests.llm.texts import (
    ASCII_LOWERCASE_TABLE,
    documents,
    apply_random_edits,
    generate_unique_words,
    read,
)


def build_shingle_set(text: str | None, size: int) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_components(
    texts: dict[int, str | None], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = {
        doc_id: build_shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    components = {doc_id: {doc_id} for doc_id in texts}
    for doc_id, shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if (
                100 * overlap
                >= threshold_percent
                * (len(shingles) + len(shingle_sets[other_id]) - overlap)
                and other_id not in components[doc_id]
            ):
                components[other_id] |= components[doc_id]
                components |= dict.fromkeys(components[doc_id], components[other_id])
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return sorted(
        (doc_id, len(shingles), min(components[doc_id]))
        for doc_id, shingles in shingle_sets.items()
    )


def collect_component_rows(result) -> list[tuple]:
    return sorted(
        map(
            tuple,
            result.documents.select("doc_id", "n_shingles", "component_id").collect(),
        )
    )


def test_count_tree_returns_exactly_the_points_meeting_similarity_bound():
    rng = np.random.default_rng(0)
    base_sets = [
        rng.integers(-(2**62), 2**62, size) for size in rng.integers(5, 200, 40)
    ]
    token_sets = [
        tokens[rng.random(len(tokens)) < 0.93]
        for tokens in base_sets
        for _ in range(15)
    ]
    counts = count_vectors(
        np.concatenate(token_sets),
        sizes_to_bounds(np.array(list(map(len, token_sets)))),
        24,
    )
    tree, token_sets = CountTree(counts), [
        set(tokens.tolist()) for tokens in token_sets
    ]
    for query, point in zip(token_sets[::4], counts[::4]):
        meets_bound = 5 * np.minimum(counts, point).sum(axis=1) >= 4 * np.maximum(
            counts, point
        ).sum(axis=1)
        candidates = set(tree.search(point, Fraction(4, 5)))
        assert (
            candidates == set(np.flatnonzero(meets_bound))
            and len(candidates) < len(token_sets) / 10
        )
        assert candidates >= {
            i
            for i, other in enumerate(token_sets)
            if 5 * len(query & other) >= 4 * len(query | other)
        }


def test_many_near_duplicates_across_tiles_match_brute_force(spark, scattered):
    # Synthetic texts: a third are copies of one text with varying numbers of edits, and a third share a long passage.
    rng = random.Random(0)
    original = generate_unique_words(120, "original")
    passage = generate_unique_words(100, "passage")
    texts = [apply_random_edits(original, rng.randint(0, 4), i) for i in range(120)]
    texts += [
        passage + generate_unique_words(rng.choice([3, 8, 9, 12, 60]), i)
        for i in range(120)
    ]
    edited = original
    for i in range(60):
        texts += [
            edited := apply_random_edits(edited, 1, ("drift", i)),
            generate_unique_words(rng.randint(1, 90), ("alone", i)),
        ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    result = JaccardJoin(4, 0.85, block_shingles=4000).run(
        documents(spark, texts.items())
    )
    assert collect_component_rows(result) == brute_force_components(texts, 4, 85)
    for doc_id, other_doc_id, *sizes in result.links.collect():
        left = build_shingle_set(texts[doc_id], 4)
        right = build_shingle_set(texts[other_doc_id], 4)
        assert doc_id < other_doc_id and sizes == [len(left & right), len(left | right)]


def test_long_chain_of_overlapping_texts_is_split_into_small_neighbourhoods(
    spark, monkeypatch
):
    # Synthetic texts: sliding windows over one long text. Only the smaller strides meet the similarity threshold.
    starts = np.cumsum(random.Random(2).choices([1, 2, 4, 5], k=400)).tolist()
    words = generate_unique_words(starts[-1] + 60, "chain")
    texts = {i: " ".join(words[start : start + 60]) for i, start in enumerate(starts)}
    join = JaccardJoin(4, 0.85, block_shingles=1000)
    docs_df = documents(spark, texts.items())
    assert collect_component_rows(join.run(docs_df)) == brute_force_components(
        texts, 4, 85
    )
    shingle_sets_df = map_texts(
        docs_df.select("doc_id", "text"), join._whole_sets, SHINGLE_SET_SCHEMA
    )
    sizes = Counter(
        row.neighbourhood for row in join._neighbourhoods(shingle_sets_df).collect()
    )
    assert (
        sizes.total() > len(texts)
        and sum(size**2 for size in sizes.values()) < len(texts) ** 2 / 10
    )


def test_low_threshold_with_small_vocabulary_matches_brute_force(spark):
    rng = random.Random(1)
    texts = {
        i: " ".join(rng.choices("abcdefgh", k=rng.randint(0, 14))) for i in range(250)
    }
    result = JaccardJoin(2, 0.5, block_shingles=3000).run(
        documents(spark, texts.items())
    )
    assert collect_component_rows(result) == brute_force_components(texts, 2, 50)


def test_handles_edge_case_rows(spark):
    words = generate_unique_words(23, "border")
    long_doc = generate_unique_words(150_000, "long")
    rows = [
        *[(1, None), (2, ""), (3, " \t\x0b\x0c\r\n"), (None, "a b")],
        *[
            (4, "A  b"),
            (5, "a\x0bB"),
            (5, "a"),
            (6, "a\x00b"),
            (7, "a\xa0b"),
            (8, "É"),
            (9, "é"),
            (9, "é"),
        ],
        *[
            (10, words),
            (11, words[:20]),
            (12, words[4:]),
            (13, "la " * 9),
            (14, "la " * 5),
        ],
        *[(15, long_doc), (16, [*long_doc[:70_000], "changed", *long_doc[70_001:]])],
    ]
    assert collect_component_rows(JaccardJoin(4, 0.85).run(documents(spark, rows))) == [
        *[
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (5, 1, 4),
            (6, 1, 6),
            (7, 1, 7),
            (8, 1, 8),
            (9, 1, 9),
        ],
        *[
            (10, 20, 10),
            (11, 17, 10),
            (12, 16, 12),
            (13, 1, 13),
            (14, 1, 13),
            (15, 149_997, 15),
            (16, 149_997, 15),
        ],
    ]


def test_empty_input_returns_no_documents_or_links(spark):
    assert [df.collect() for df in JaccardJoin().run(documents(spark, []))] == [[], []]


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError, match="above 0"):
        JaccardJoin(similarity=0)


def test_corpus_components_match_brute_force(spark, data_dir, tmp_path):
    texts = dict(
        read(data_dir, "documents")[["doc_id", "text"]].itertuples(index=False)
    )
    actual = jobs.jaccard_components(spark, data_dir, str(tmp_path)).collect()
    assert sorted(map(tuple, actual)) == brute_force_components(texts, 4, 85)
    assert Output(spark, str(tmp_path)).current().read("links").count() > 0
