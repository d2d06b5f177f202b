import random
from collections import Counter
from itertools import combinations, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import jobs
from foldwise.llm.alignment import edit_distance
from foldwise.llm.chaining import OVERLAP, Match, chain_matches
from foldwise.llm.passages import PassageFinder, remove_passages
from foldwise.sources.outputs import Output
from tests.llm.texts import (
    documents,
    apply_random_edits,
    generate_unique_words,
    levenshtein,
    read,
    tokenise,
)


def find_duplicate_word_positions(
    texts: dict[int, list[str]], ngram_size: int
) -> set[tuple[int, int]]:
    """Return ``(doc_id, position)`` for each word of an n-gram that also occurs in a document with a lower ID."""
    first_doc_by_hash, duplicate_positions = {}, set()
    for doc_id, words in sorted(texts.items()):
        for start in range(len(words) - ngram_size + 1):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + ngram_size])), doc_id
                )
                != doc_id
            ):
                duplicate_positions.update(
                    (doc_id, pos) for pos in range(start, start + ngram_size)
                )
    return duplicate_positions


def assert_passages_complete_and_valid(
    passages, texts: dict[int, list[str]], min_words: int = 50
) -> None:
    assert find_duplicate_word_positions(texts, min_words) <= {
        (row.doc_id, pos) for row in passages for pos in range(row.start, row.stop)
    }
    for row in passages:
        passage_words = texts[row.doc_id][row.start : row.stop]
        source_words = texts[row.source_doc_id][row.source_start : row.source_stop]
        assert (
            row.source_doc_id < row.doc_id
            and len(passage_words) >= min_words
            and row.similarity >= 0.8
        )
        assert (
            edit_distance(np.array(passage_words), np.array(source_words)) <= row.edits
        )


@settings(deadline=None)
@given(
    st.lists(
        st.builds(Match, st.integers(0, 60), st.integers(0, 60), st.integers(3, 20)),
        min_size=1,
        unique=True,
    )
)
def test_first_chain_has_optimal_score(matches):
    def gap_score(left: Match, right: Match) -> float:
        in_order = (
            left.ends(OVERLAP)[0] <= right.start
            and left.ends(OVERLAP)[1] <= right.source_start
        )
        return (
            (sum(left.ends()) - right.start - right.source_start) / 2
            if in_order
            else -np.inf
        )

    matches, best_scores = sorted(matches), {}
    for match in matches:
        best_scores[match] = match.length + max(
            [
                0,
                *(
                    score + gap_score(left, match)
                    for left, score in best_scores.items()
                ),
            ]
        )
    first_chain, *other_chains = chain_matches(matches, 0.5)
    assert sum(match.length for match in first_chain) + sum(
        map(gap_score, first_chain, first_chain[1:])
    ) == max(best_scores.values())
    assert sorted(sum(other_chains, first_chain)) == matches


def test_reports_near_duplicate_as_one_passage_and_ignores_short_matches(spark):
    passage = generate_unique_words(300, "passage")
    near_duplicate = (
        passage[:10] + apply_random_edits(passage[10:-10], 20, 0) + passage[-10:]
    )
    texts = {
        1: generate_unique_words(40, 1) + passage + generate_unique_words(40, 2),
        2: generate_unique_words(70, 3) + near_duplicate + generate_unique_words(10, 4),
        3: generate_unique_words(30, 5)
        + passage[100:149]
        + generate_unique_words(30, 6),
        4: passage[200:260] + generate_unique_words(80, 7) + passage[:50],
    }
    actual = PassageFinder().find(documents(spark, texts.items())).collect()
    assert_passages_complete_and_valid(actual, texts)
    expected_spans = [
        (2, 1, 70, 70 + len(near_duplicate), 40, 340),
        (4, 1, 0, 60, 240, 300),
        (4, 1, 140, 190, 40, 90),
    ]
    assert sorted(row[:6] for row in actual) == expected_spans


def test_finds_short_passages_down_to_similarity_threshold(spark):
    # Synthetic passages, each paired with a near-duplicate that has 5-20% of its words edited.
    texts, expected = {}, {}
    for size, edit_percent, _ in product((50, 60, 100), (5, 10, 15, 20), range(40)):
        source_id = len(texts)
        passage = generate_unique_words(size, source_id)
        near_duplicate = [
            passage[0],
            *apply_random_edits(passage[1:-1], size * edit_percent // 100, source_id),
            passage[-1],
        ]
        for doc_id, words in ((source_id, passage), (source_id + 1, near_duplicate)):
            texts[doc_id] = (
                generate_unique_words(30, ("before", doc_id))
                + words
                + generate_unique_words(30, ("after", doc_id))
            )
        if len(near_duplicate) >= 50 and 5 * levenshtein(
            near_duplicate, passage
        ) <= max(len(near_duplicate), size):
            expected.setdefault((size, edit_percent), set()).add(
                (source_id + 1, source_id)
            )
    actual = PassageFinder().find(documents(spark, texts.items())).collect()
    assert_passages_complete_and_valid(actual, texts)
    misses_by_case = {
        case: len(pairs - {row[:2] for row in actual})
        for case, pairs in expected.items()
    }
    assert (
        len(misses_by_case) == 12 and sum(misses_by_case.values()) <= 2
    ), misses_by_case


def test_finds_heavily_duplicated_passage_despite_earlier_partial_matches(
    spark, scattered
):
    passage = generate_unique_words(50, "passage")
    partial_matches = [
        passage[:32] + generate_unique_words(30, "a"),
        generate_unique_words(30, "b") + passage[18:],
    ]
    texts = dict(
        enumerate(
            partial_matches
            + [generate_unique_words(i % 20 + 1, i) + passage for i in range(400)]
        )
    )
    actual = PassageFinder().find(documents(spark, texts.items())).collect()
    assert_passages_complete_and_valid(actual, texts)
    assert sorted(row[:2] for row in actual) == [
        (doc_id, 2) for doc_id in range(3, 402)
    ]


def test_finds_near_duplicate_source_despite_earlier_partial_matches(spark):
    # A synthetic passage, three overlapping fragments of it, and a near-duplicate with one word changed.
    passage = generate_unique_words(90, "passage")
    variants = [
        passage[:45],
        passage[23:68],
        passage[45:],
        passage,
        [*passage[:45], "changed", *passage[46:]],
    ]
    texts = {
        i: generate_unique_words(20, ("a", i))
        + words
        + generate_unique_words(20, ("b", i))
        for i, words in enumerate(variants)
    }
    actual = PassageFinder().find(documents(spark, texts.items())).collect()
    assert [row[:7] for row in actual] == [(4, 3, 20, 110, 20, 110, 1)]


def test_near_duplicate_matches_full_passage_despite_partial_matches_in_source(spark):
    # Each synthetic source has both halves of a passage before the full passage. Its near-duplicate has one word changed.
    texts = {}
    for i in range(40):
        passage, (first_gap, second_gap) = generate_unique_words(80, i), (
            generate_unique_words(60, (name, i)) for name in "ab"
        )
        texts[i] = passage[:40] + first_gap + passage[40:] + second_gap + passage
        texts[100 + i] = (
            generate_unique_words(10, ("c", i))
            + passage[: 20 + i]
            + ["changed"]
            + passage[21 + i :]
        )
    actual = PassageFinder().find(documents(spark, texts.items())).collect()
    assert sorted(row[:7] for row in actual) == [
        (100 + i, i, 10, 90, 200, 280, 1) for i in range(40)
    ]


def find_aligned_word_positions(
    words: np.ndarray, source: np.ndarray, span_size: int = 50
) -> set[int]:
    """Return the word positions in spans of ``span_size`` words that align to ``source`` with at most 20% edits.

    An alignment must start and end on matching words. Every span is aligned at every source position
    using the full dynamic programming cost matrix.
    """
    spans = np.lib.stride_tricks.sliding_window_view(words, span_size)
    source_positions = np.arange(len(source))
    costs = np.where(spans[:, :1] == source, 0, span_size)
    for column in spans.T[1:-1]:
        costs = (
            np.minimum.accumulate(costs - source_positions, axis=1) + source_positions
        )
        diagonal = costs[:, :-1] + (column[:, None] != source[1:])
        costs = np.minimum(
            costs + 1, np.pad(diagonal, ((0, 0), (1, 0)), constant_values=span_size)
        )
    costs = np.minimum.accumulate(costs - source_positions, axis=1) + source_positions
    min_edits = np.where(spans[:, -1:] == source[1:], costs[:, :-1], span_size).min(
        axis=1
    )
    return {
        pos
        for start in np.flatnonzero(5 * min_edits <= span_size)
        for pos in range(start, start + span_size)
    }


def test_recall_of_overlapping_near_duplicates_against_all_pairs_alignment(
    spark, scattered
):
    # Synthetic documents that quote overlapping parts of one base text, and of each other, with up to 20% of words edited.
    rng = random.Random(0)
    sources = [generate_unique_words(400, "text")]
    texts = {}
    for doc_id in range(50):
        excerpt = rng.choice([sources[0], sources[0], rng.choice(sources)])
        size = rng.randint(20, 130)
        start = rng.randrange(max(len(excerpt) - size, 1))
        excerpt = excerpt[start : start + size]
        sources.append(
            apply_random_edits(
                excerpt, len(excerpt) * rng.randint(0, 20) // 100, doc_id
            )
        )
        texts[doc_id] = (
            generate_unique_words(20, ("before", doc_id))
            + sources[-1]
            + generate_unique_words(20, ("after", doc_id))
        )
    hashes = {
        doc_id: np.array(list(map(hash, words))) for doc_id, words in texts.items()
    }
    expected = {
        (b, pos)
        for a, b in combinations(hashes, 2)
        for pos in find_aligned_word_positions(hashes[b], hashes[a])
    }
    actual = PassageFinder().find(documents(spark, texts.items())).collect()
    assert_passages_complete_and_valid(actual, texts)
    missed = expected - {
        (row.doc_id, pos) for row in actual for pos in range(row.start, row.stop)
    }
    assert len(expected) > 1500 and len(missed) <= 0.05 * len(expected), (
        len(missed),
        len(expected),
    )


def test_finds_all_exact_duplicates_in_repetitive_text(spark):
    rng = random.Random(0)
    phrases = [
        *(generate_unique_words(rng.randint(2, 14), i) for i in range(7)),
        ["again"] * 9,
    ]
    texts = {
        doc_id: sum(rng.choices(phrases, k=rng.randint(1, 14)), [])
        for doc_id in range(150)
    }
    passages_df = PassageFinder(min_words=24, kmer=4, window=7).find(
        documents(spark, texts.items())
    )
    assert_passages_complete_and_valid(passages_df.collect(), texts, 24)


def test_remove_passages_handles_edge_case_rows(spark):
    passage = " ".join(generate_unique_words(60, "passage"))
    long_text = " ".join(generate_unique_words(200_000, "long"))
    unaffected_rows = [
        (1, None),
        (2, ""),
        (None, passage),
        (3, f"{long_text} {passage}"),
        (6, "la " * 20_000),
    ]
    text_with_passage = f"Ünë, ({passage})."
    affected_rows = [
        (4, text_with_passage),
        (4, text_with_passage),
        (4, "less"),
        (5, text_with_passage),
        (7, "la " * 30_000 + "end"),
    ]
    docs_df = documents(spark, unaffected_rows + affected_rows)
    cleaned_df = remove_passages(docs_df, PassageFinder().find(docs_df))
    assert cleaned_df.columns == docs_df.columns
    assert Counter(row[:2] for row in cleaned_df.collect()) == Counter(
        [*unaffected_rows, (4, "Ünë, ()."), (5, ")."), (7, " end")]
    )


def test_empty_input_returns_no_passages(spark):
    docs_df = documents(spark, [])
    assert remove_passages(docs_df, PassageFinder().find(docs_df)).collect() == []


def test_job_finds_and_removes_all_duplicate_passages(spark, data_dir, tmp_path):
    texts = {
        row.doc_id: tokenise(row.text)
        for row in read(data_dir, "documents").itertuples()
    }
    passages = jobs.repeated_passages(spark, data_dir, tmp_path).collect()
    assert_passages_complete_and_valid(passages, texts)
    removed_positions = {
        (row.doc_id, pos) for row in passages for pos in range(row.start, row.stop)
    }
    output_texts = {
        row.doc_id: tokenise(row.text)
        for row in Output(spark, tmp_path).current().read("documents").collect()
    }
    assert output_texts == {
        doc_id: [
            word
            for pos, word in enumerate(texts[doc_id])
            if (doc_id, pos) not in removed_positions
        ]
        for doc_id in texts
    }
