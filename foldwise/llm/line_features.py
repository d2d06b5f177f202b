"""Language-independent, per-line text features for the quality classifier."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from foldwise.llm.words import (
    NEWLINE,
    Words,
    group_sums,
    occurrence_numbers,
    group_indices,
    range_hashes,
    hash_with_group,
)

CHAR_CLASSES = {
    "blank": string.whitespace.encode(),
    "lower": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "pause": b".,",
    "emphasis": b"!?",
    "aside": b"'\"()-:;",
}
# Any other character is a symbol. UTF-8 continuation bytes are not counted.
SYMBOL = len(CHAR_CLASSES)
CONTINUATION = len(CHAR_CLASSES) + 1
UPPER = list(CHAR_CLASSES).index("upper")
PAUSE = list(CHAR_CLASSES).index("pause")
SHORT_WORD_BYTES = 3


def _classify_byte(byte: int) -> int:
    matches = (
        class_id
        for class_id, members in enumerate(CHAR_CLASSES.values())
        if byte in members
    )
    return next(matches, SYMBOL if byte < 0x80 else CONTINUATION)


BYTE_CLASS_TABLE = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)


class LineFeatures(NamedTuple):
    """Concatenated features of the non-blank lines in a batch of texts. Text ``t`` starts at row ``bounds[t]``."""

    features: np.ndarray
    characters: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray


def _word_flags(
    words: Words, byte_classes: np.ndarray, bounds: np.ndarray
) -> list[np.ndarray]:
    """Flag words that are short, are capitalised, or repeat the previous word, an earlier word or a trigram in their line."""
    line_idx = group_indices(bounds)
    positions = np.arange(len(words.hashes))
    unigrams = hash_with_group(words.hashes, line_idx)
    trigrams = hash_with_group(
        range_hashes(
            words.hashes, positions, np.minimum(positions + 3, bounds[line_idx + 1])
        ),
        line_idx,
    )
    return [
        words.ends - words.starts <= SHORT_WORD_BYTES,
        byte_classes[words.starts] == UPPER,
        np.diff(unigrams, prepend=~unigrams[:1]) == 0,
        occurrence_numbers(unigrams) > 0,
        occurrence_numbers(trigrams) > 0,
    ]


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute each line's character-class and word-flag ratios, length, mean word length and trailing punctuation."""
    words = Words.of(texts)
    byte_classes = BYTE_CLASS_TABLE[words.data]
    line_bounds = np.append(0, np.flatnonzero(words.data == NEWLINE) + 1)
    word_bounds = np.searchsorted(words.starts, line_bounds)
    class_counts = np.column_stack(
        [
            group_sums(byte_classes == class_id, line_bounds)
            for class_id in range(CONTINUATION)
        ]
    )
    non_blank = np.flatnonzero(class_counts[:, 1:].any(axis=1))
    class_counts = class_counts[non_blank]
    class_counts[:, 0] -= 1
    char_counts = class_counts.sum(axis=1)
    word_counts = np.maximum(np.diff(word_bounds)[non_blank], 1)
    flag_counts = (
        group_sums(flags, word_bounds)[non_blank]
        for flags in _word_flags(words, byte_classes, word_bounds)
    )
    features = np.column_stack(
        [
            np.sqrt(class_counts / char_counts[:, None]),
            *(count / word_counts for count in flag_counts),
            np.log(char_counts),
            np.log1p(
                group_sums(words.ends - words.starts, word_bounds)[non_blank]
                / word_counts
            ),
            byte_classes[line_bounds[non_blank + 1] - 2] == PAUSE,
        ]
    ).astype(np.float32)
    first_lines = np.searchsorted(line_bounds, words.text_bounds)
    bounds = np.searchsorted(non_blank, first_lines)
    return LineFeatures(
        features, char_counts, non_blank - first_lines[group_indices(bounds)], bounds
    )
