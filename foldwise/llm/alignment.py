"""Banded edit distance between two sequences of hashes, for checking candidate pairs inside tasks."""

import math

import numpy as np

MIN_BAND_WIDTH = 8


def max_allowed_edits(length: int, similarity: float) -> int:
    """The most edits at which ``1 - edits / length`` still reaches ``similarity``."""
    return math.floor((1 - similarity) * length + 1e-9)


def common_prefix_length(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading values agree, in time proportional to that number."""
    agreed, most = 0, min(len(one), len(other))
    while agreed < most:
        stop = min(most, 2 * agreed + 256)
        differs = one[agreed:stop] != other[agreed:stop]
        if differs[first := int(differs.argmax())]:
            return agreed + first
        agreed = stop
    return most


def banded_distance(one: np.ndarray, other: np.ndarray, band: int) -> int:
    """The cost of aligning within ``band`` diagonals beyond those between the corners (Hyyrö, 2003).

    It is never below the edit distance, and equals it if that is at most the difference in length plus ``2 * band``.
    A column of the table is held as two integers, with a bit for each row where the cost rises or falls.
    """
    longer, shorter = sorted((one.tolist(), other.tolist()), key=len, reverse=True)
    cost = len(longer) - len(shorter)
    last_diagonal = cost + band
    inside = (1 << (cost + 2 * band + 1)) - 1
    falls = (1 << band) - 1
    rises = inside ^ falls
    # Each value's recent rows, as bits counted from the first of them.
    rows_of: dict[int, tuple[int, int]] = {}
    entered = 0
    for column, value in enumerate(shorter):
        top = column - band
        while entered < len(longer) and entered <= column + last_diagonal:
            bits, first = rows_of.get(longer[entered], (0, entered))
            if first < top:
                bits, first = bits >> (top - first), top
            rows_of[longer[entered]] = (
                (bits | 1 << (entered - first), first) if bits else (1, entered)
            )
            entered += 1
        bits, first = rows_of.get(value, (0, top))
        equal = bits << (first - top) if first >= top else bits >> (top - first)
        free = ((((equal & rises) + rises) ^ rises) | equal | falls) & inside
        dearer = falls | (inside ^ (free | rises))
        cheaper = free & rises
        rises = cheaper | (inside ^ (free >> 1 | dearer))
        falls = free >> 1 & dearer
        cost += 1 - (free >> last_diagonal & 1)
    return cost


def edit_distance(one: np.ndarray, other: np.ndarray, limit: int | None = None) -> int:
    """The edit distance, found by widening the band until it must hold the best alignment.

    With a ``limit`` the band stops widening once it is known on which side of the limit the distance lies, and the
    result is only a cost on that same side.
    """
    head = common_prefix_length(one, other)
    tail = common_prefix_length(one[head:][::-1], other[head:][::-1])
    one = one[head : len(one) - tail]
    other = other[head : len(other) - tail]
    band = MIN_BAND_WIDTH
    while True:
        cost = banded_distance(one, other, band)
        certain = abs(len(one) - len(other)) + 2 * band
        if cost <= certain or limit is not None and (cost <= limit or limit <= certain):
            return cost
        band *= 8
