import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm.alignment import banded_distance, edit_distance
from foldwise.llm.corpus import slice_by_size
from foldwise.llm.words import Words, occurrence_numbers, window_minima
from tests.llm.texts import generate_unique_words, levenshtein, tokenise

SEQUENCES = st.lists(st.integers(0, 3), max_size=60).map(np.array)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aZ9 _\n.Éß\0😀", max_size=12), max_size=5))
def test_words_match_reference_tokenizer(texts):
    words = Words.of(pa.array(["ignored", *texts], pa.string())[1:])
    expected = [tokenise(text) for text in texts]
    word_bytes = words.spelled(np.arange(len(words.hashes))).to_pylist()
    assert words.counts.tolist() == list(map(len, expected))
    assert word_bytes == [word.encode() for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(word_bytes, words.hashes)))
        == len(set(word_bytes))
        == len(set(words.hashes))
    )


def test_word_hash_is_independent_of_position_and_case():
    words = Words.of(
        pa.array([" ".join(["Word", *generate_unique_words(40_000, 0), "wORD"])])
    )
    assert words.hashes[0] == words.hashes[-1]


def test_window_minima_returns_leftmost_index_on_ties():
    values = np.random.default_rng(0).integers(5, size=40_000)
    assert window_minima(values, 4).tolist() == [
        i + values[i : i + 4].argmin() for i in range(len(values) - 3)
    ]


@settings(deadline=None)
@given(SEQUENCES)
def test_occurrences_are_numbered_in_order(keys):
    assert occurrence_numbers(keys).tolist() == [
        list(keys[:i]).count(key) for i, key in enumerate(keys)
    ]


def test_slices_respect_size_limit_except_for_oversized_items():
    assert list(slice_by_size(np.array([3, 3, 0, 9, 1, 5, 1]), 6)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
        slice(6, 7),
    ]


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(0, 30))
def test_banded_alignment_matches_reference_levenshtein(left, right, limit):
    distance = levenshtein(left, right)
    banded = banded_distance(left, right, limit)
    assert edit_distance(left, right) == distance
    assert (edit_distance(left, right, limit=limit) <= limit) == (distance <= limit)
    assert (
        banded == distance
        if distance <= abs(len(left) - len(right)) + 2 * limit
        else banded >= distance
    )


def test_edit_distance_widens_band_for_moved_block():
    assert edit_distance(np.arange(1000), np.roll(np.arange(1000), 90)) == 180
