"""Vectorised NumPy helpers for extracting words, k-mers and minimisers from text batches on executors.

A *word* is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased. A *k-mer* is k
consecutive words. Both are represented by 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from foldwise.functions.arrays import chunk_slices

NEWLINE = ord("\n")
# Maps each byte to its case-folded value, or to 0 if it is a word separator.
CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
        for byte in range(256)
    ],
    "u1",
)
# The odd base of the polynomial hashes, and the shifts and multipliers of the SplitMix64 finaliser.
HASH_BASE = 0x9E3779B97F4A7C15
MIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every output bit depends on all input bits."""
    for shift, multiplier in MIX_ROUNDS:
        values = (values ^ (values >> shift)) * multiplier
    return values ^ (values >> 31)


def range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each ``values[start:end]`` using prefix sums, so the cost is independent of the range lengths."""
    powers = np.full(len(values) + 1, HASH_BASE, np.uint64).cumprod()
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return mix64(
        (sums[ends] - sums[starts])
        * powers[len(values) - starts]
        * pow(HASH_BASE, -len(values), 1 << 64)
    )


def kmer_hashes(word_hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash each sliding window of ``k`` values."""
    starts = np.arange(max(0, len(word_hashes) - k + 1))
    return range_hashes(word_hashes, starts, starts + k)


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window. Ties go to the leftmost."""
    positions = np.arange(max(0, len(hashes) - window + 1))
    for chunk in chunk_slices(len(positions), 1 << 14):
        positions[chunk] += sliding_window_view(
            hashes[chunk.start : chunk.stop + window - 1], window
        ).argmin(axis=1)
    return positions


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the group offsets."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def span_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return the start position of every span of ``length`` elements that fits within a single group."""
    return np.flatnonzero(
        np.arange(bounds[-1]) + length <= np.repeat(bounds[1:], np.diff(bounds))
    )


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values in each group. Empty groups sum to 0."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]))
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], dtype=np.int32 if values.dtype == bool else None
    )
    return sums


def hash_with_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Combine each hash with its group ID, so that equal hashes only match within the same group."""
    return hashes + mix64(group_ids.astype(np.uint64))


def occurrence_numbers(keys: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each key."""
    order = np.argsort(keys, kind="stable")
    positions = np.arange(len(keys))
    is_new_key = np.diff(keys[order], prepend=keys[order[:1]]) != 0
    occurrences = np.empty(len(keys), np.int64)
    occurrences[order] = positions - np.maximum.accumulate(positions * is_new_key)
    return occurrences


def unpack_binary(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at ``bounds``, without copying the values."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(values, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``bounds``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, stored as flat arrays.

    ``data`` holds the concatenated bytes with a newline after each text, and ``text_bounds`` holds the texts' offsets.
    Each word is ``data[start:end]``. Text ``t`` contains the words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_table: np.ndarray = CASE_FOLD_TABLE) -> "Words":
        """Tokenise ``texts``. ``fold_table`` normalises bytes and marks separators, like ``CASE_FOLD_TABLE``."""
        data, text_bounds = unpack_binary(texts)
        data = np.insert(data, text_bounds[1:], NEWLINE)
        text_bounds = text_bounds + np.arange(len(text_bounds))
        folded = fold_table[data]
        word_offsets = np.flatnonzero(np.diff(folded > 0, prepend=False))
        starts = word_offsets[0::2].copy()
        ends = word_offsets[1::2].copy()
        hashes = np.empty(len(starts), np.uint64)
        for chunk in chunk_slices(len(starts), 1 << 14):
            start = starts[chunk.start]
            end = ends[chunk.stop - 1]
            hashes[chunk] = range_hashes(
                folded[start:end], starts[chunk] - start, ends[chunk] - start
            )
        return cls(
            data,
            text_bounds,
            starts,
            ends,
            hashes,
            np.searchsorted(starts, text_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing the word at each position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def spelled(
        self, positions: np.ndarray, null_mask: np.ndarray | None = None
    ) -> pa.Array:
        """Return the case-folded bytes of the words at ``positions``, or null where ``null_mask`` is set."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return (
            pack_binary(CASE_FOLD_TABLE[self.data], offsets)
            .take(pa.array(2 * positions, mask=null_mask))
            .cast(pa.binary())
        )
