"""Find fuzzy shared passages between two excerpts using exact matching, collinear chaining and alignment."""

import bisect
import math
from collections.abc import Iterator
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

from foldwise.llm.alignment import (
    max_allowed_edits,
    common_prefix_length,
    edit_distance,
)
from foldwise.llm.words import HASH_BASE, sizes_to_bounds, group_indices

MIN_MATCH_WORDS = 3
# Maximum overlap between consecutive matches. Overlaps occur when an inserted word repeats its neighbour.
OVERLAP = MIN_MATCH_WORDS - 1
# A k-mer with more source occurrences than this is lengthened until within the limit, then matched to all of them.
MAX_OCCURRENCES = 8


class Match(NamedTuple):
    """An exact word match at ``start`` in the later text and ``source_start`` in the earlier one."""

    start: int
    source_start: int
    length: int

    def ends(self, trim: int = 0) -> tuple[int, int]:
        return self.start + self.length - trim, self.source_start + self.length - trim


class PrefixMaxTree:
    """A Fenwick tree for prefix maximum queries over ``(score, index)`` entries."""

    NOTHING = (-math.inf, -1)

    def __init__(self, size: int):
        self.cells = [self.NOTHING] * (size + 1)

    def store(self, position: int, entry: tuple[float, int]) -> None:
        position += 1
        while position < len(self.cells):
            self.cells[position] = max(self.cells[position], entry)
            position += position & -position

    def below(self, position: int) -> tuple[float, int]:
        best = self.NOTHING
        while position:
            best = max(best, self.cells[position])
            position -= position & -position
        return best


def _hash_kmers(words: np.ndarray, k: int) -> np.ndarray:
    """Hash every k-mer of word codes. Uses span doubling, which works best for short excerpts."""
    hashes, span = words.astype(np.uint64), 1
    while span < k:
        step = min(span, k - span)
        hashes = hashes[:-step] * pow(HASH_BASE, span, 1 << 64) + hashes[step:]
        span = span + step
    return hashes


def _match_first_occurrences(
    words: np.ndarray, source: np.ndarray, k: int, starts: np.ndarray
) -> Iterator[Match]:
    """Match each k-mer at ``starts`` to its first source occurrence and extend it as far as the texts agree.

    K-mers inside a match are skipped, so even a text of one repeated word has fewer matches than words.
    """
    if len(source) < k or not len(starts):
        return
    hashes, (source_hashes, first_positions) = _hash_kmers(words, k)[starts], np.unique(
        _hash_kmers(source, k), return_index=True
    )
    indices = np.minimum(source_hashes.searchsorted(hashes), len(source_hashes) - 1)
    is_shared = source_hashes[indices] == hashes
    seeds = starts[is_shared].tolist()
    source_starts = first_positions[indices[is_shared]]
    i = 0
    while i < len(seeds):
        start = seeds[i]
        source_start = int(source_starts[i])
        length = common_prefix_length(words[start:], source[source_start:])
        if length >= k:
            yield Match(start, source_start, length)
        i = max(i + 1, bisect.bisect_right(seeds, start + length - k))


def _match_all_occurrences(
    words: np.ndarray, source: np.ndarray, k: int, starts: np.ndarray
) -> tuple[list[Match], np.ndarray]:
    """Return the source matches of the k-mers at ``starts``, and the starts that exceed ``MAX_OCCURRENCES``."""
    if len(source) < k or not len(starts := starts[starts + k <= len(words)]):
        return [], starts[:0]
    hashes = _hash_kmers(words, k)[starts]
    source_hashes = _hash_kmers(source, k)
    stride = len(source) + 1
    order = np.argsort(source_hashes)
    low, high = (
        source_hashes.searchsorted(hashes, side, order) for side in ("left", "right")
    )
    is_frequent = high - low > MAX_OCCURRENCES
    seed_ids = group_indices(bounds := sizes_to_bounds((high - low) * ~is_frequent))
    pairs = set(
        (
            starts[seed_ids] * stride
            + order[low[seed_ids] + np.arange(len(seed_ids)) - bounds[seed_ids]]
        ).tolist()
    )
    run_starts = (
        divmod(pair, stride) for pair in pairs if pair - stride - 1 not in pairs
    )
    matches = [
        Match(pos, source_pos, common_prefix_length(words[pos:], source[source_pos:]))
        for pos, source_pos in run_starts
    ]
    longer_matches, _ = _match_all_occurrences(
        words, source, 2 * k, starts[is_frequent]
    )
    return [match for match in matches if match.length >= k] + longer_matches, starts[
        is_frequent
    ]


def find_exact_matches(
    words: np.ndarray, source: np.ndarray, long_k: int
) -> list[Match]:
    """Return matches covering every shared run of ``long_k`` words and the short runs in between, sorted by start.

    Short runs are matched to every source occurrence, so a partial match cannot mask a full one. Only repeats
    that no longer k-mer can disambiguate fall back to the first occurrence.
    """

    def filter_uncovered(starts: np.ndarray) -> np.ndarray:
        covered = np.zeros(len(words), bool)
        for match in matches:
            covered[match.start : match.start + match.length] = True
        return starts[~covered[starts]]

    matches = list(
        _match_first_occurrences(
            words, source, long_k, np.arange(len(words) - long_k + 1)
        )
    )
    short_matches, frequent_starts = _match_all_occurrences(
        words, source, MIN_MATCH_WORDS, filter_uncovered(np.arange(len(words)))
    )
    matches += short_matches
    return sorted(
        [
            *matches,
            *_match_first_occurrences(
                words, source, MIN_MATCH_WORDS, filter_uncovered(frequent_starts)
            ),
        ]
    )


def chain_matches(matches: list[Match], gap_cost: float) -> Iterator[list[Match]]:
    """Yield disjoint collinear chains of matches, highest score first.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either text. The gap cost splits
    into one term for each of two consecutive matches, so the best predecessor is a prefix maximum over source ends.
    """
    source_ends = sorted(match.ends(OVERLAP)[1] for match in matches)
    pending = sorted(range(len(matches)), key=lambda i: matches[i].ends(), reverse=True)
    score_tree = PrefixMaxTree(len(matches))
    scores = []
    predecessors = []
    for match in matches:
        while pending and matches[pending[-1]].ends(OVERLAP)[0] <= match.start:
            i = pending.pop()
            position = bisect.bisect_left(source_ends, matches[i].ends(OVERLAP)[1])
            score_tree.store(
                position, (scores[i] + gap_cost * sum(matches[i].ends()), i)
            )
        prefix_max, predecessor = score_tree.below(
            bisect.bisect_right(source_ends, match.source_start)
        )
        chain_score = prefix_max - gap_cost * (match.start + match.source_start)
        scores.append(match.length + max(chain_score, 0))
        predecessors.append(predecessor if chain_score > 0 else None)
    visited = {None}
    for i in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while i not in visited:
            visited.add(i)
            chain.append(matches[i])
            i = predecessors[i]
        if chain:
            yield chain[::-1]


def screen_anchors(
    contexts: np.ndarray, source_contexts: np.ndarray, similarity: float
) -> np.ndarray:
    """Return a mask of anchors with a minimum-length window in which half the words match near the diagonal.

    Each row holds the word signatures for one minimum passage length on either side of the anchor, zero-padded beyond
    the text. Passages of that length always pass. Longer ones may have a local edit density of up to 2.5 times what
    ``similarity`` allows.
    """
    (contexts, source_contexts), length = (
        np.ascontiguousarray(side.T) for side in (contexts, source_contexts)
    ), contexts.shape[1] // 2
    matched = contexts == source_contexts
    for shift in range(
        1, min(max_allowed_edits(length / similarity, similarity), length) + 1
    ):
        matched[shift:] |= contexts[shift:] == source_contexts[:-shift]
        matched[:-shift] |= contexts[:-shift] == source_contexts[shift:]
    prefix_sums = np.cumsum(matched & (contexts > 0), axis=0, dtype=np.int32)
    return (prefix_sums[length:] - prefix_sums[:length]).max(axis=0) >= length * min(
        1 - 2.5 * (1 - similarity), 0.5
    )


def _has_shared_span(is_shared: np.ndarray, length: int, similarity: float) -> bool:
    """Return whether any span of at least ``length`` words has enough shared words to reach ``similarity``."""
    surplus = sizes_to_bounds(is_shared) - similarity * np.arange(len(is_shared) + 1)
    return (
        len(is_shared) >= length
        and (surplus[length:] - np.minimum.accumulate(surplus[:-length])).max() > -1e-6
    )


def _may_share_passage(
    words: np.ndarray, source: np.ndarray, min_words: int, similarity: float
) -> bool:
    """Return whether the texts' multiset intersection is large enough and both have a span with enough shared words.

    Words are counted in hash buckets, so collisions can only cause false positives.
    """
    min_shared = max(min_words - max_allowed_edits(min_words, similarity), 1)
    num_buckets = 8 * (len(words) + len(source)) + 1
    counts, source_counts = (
        np.bincount(side % num_buckets, minlength=num_buckets)
        for side in (words, source)
    )
    return (
        np.minimum(counts, source_counts).sum() >= min_shared
        and _has_shared_span(
            source_counts[words % num_buckets] > 0, min_words, similarity
        )
        and _has_shared_span(counts[source % num_buckets] > 0, min_shared, similarity)
    )


def _find_extensions(
    words: np.ndarray, source: np.ndarray, edit_budget: int
) -> list[tuple[int, int, int]]:
    """Return ``(length, source_length, edits)`` of the longest aligned prefixes ending in a match, per edit count.

    Tracks the furthest position reachable on each diagonal with that many edits (Ukkonen, 1985).
    """
    words_view = memoryview(words)
    source_view = memoryview(source)
    extensions = [(0, 0, 0)]
    size = len(words_view)
    source_size = len(source_view)
    furthest = [-1] * (2 * edit_budget + 3)
    for edits in range(edit_budget + 1):
        best, left = extensions[-1], -1
        for diagonal in range(-min(edits, size), min(edits, source_size) + 1):
            current = furthest[diagonal]
            right = furthest[diagonal + 1]
            end = source_size - diagonal
            pos = current + 1 if current > right else right + 1
            end = size if size < end else end
            pos = run_start = left if left > pos else pos
            while pos < end and words_view[pos] == source_view[pos + diagonal]:
                pos += 1
            left, furthest[diagonal] = current, pos if pos < end else end
            if pos > run_start and pos > best[0]:
                best = pos, pos + diagonal, edits
        if best != extensions[-1]:
            extensions.append(best)
    return extensions


def _max_extension_edits(
    words: np.ndarray, source: np.ndarray, edit_budget: int
) -> int:
    """Return the maximum edits, up to ``edit_budget``, of any prefix of ``words`` with at least as many matches."""
    source_vocab = set(source[: 3 * edit_budget].tolist())
    num_missing = 0
    max_edits = 0
    for length, word in enumerate(words[: 2 * edit_budget].tolist(), start=1):
        num_missing += word not in source_vocab
        max_edits = length // 2 if length >= 2 * num_missing else max_edits
    return max_edits


def find_shared_passages(
    words: np.ndarray,
    source: np.ndarray,
    min_words: int,
    similarity: float,
    gap_cost: float,
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield ``(start, stop, source_start, source_stop, edits)`` for each chain that is long and similar enough.

    Gaps within a chain are aligned exactly, as are the words beyond its ends, where edits may be too dense to
    leave an exact match. A chain with too many edits is split at its costliest gap and both parts are retried.
    """
    margin = 2 * min_words
    edit_budget = max_allowed_edits(margin, similarity)

    def count_gap_edits(left: Match, right: Match) -> int:
        start, source_start = left.ends(OVERLAP)
        return edit_distance(
            words[start : right.start], source[source_start : right.source_start]
        )

    def is_passage(
        start: int, stop: int, source_start: int, source_stop: int, edits: int
    ) -> bool:
        max_length = max(stop - start, source_stop - source_start)
        return stop - start >= min_words and edits <= max_allowed_edits(
            max_length, similarity
        )

    def extend_alignment(
        start: int, stop: int, source_start: int, source_stop: int, edits: int
    ) -> tuple | None:
        """Return the passage around this alignment that maximises matching words minus edits, or None."""
        already_valid = is_passage(start, stop, source_start, source_stop, edits)
        window = words[max(start - margin, 0) : stop + margin]
        source_window = source[max(source_start - margin, 0) : source_stop + margin]
        if not (
            already_valid
            or _may_share_passage(window, source_window, min_words, similarity)
        ):
            return None
        flanks = (words[:start][::-1], source[:source_start][::-1]), (
            words[stop:],
            source[source_stop:],
        )
        extensions = (
            _find_extensions(
                *flank,
                (
                    _max_extension_edits(*flank, edit_budget)
                    if already_valid
                    else edit_budget
                ),
            )
            for flank in flanks
        )
        passages = []
        for head, tail in product(*extensions):
            span = (
                start - head[0],
                stop + tail[0],
                source_start - head[1],
                source_stop + tail[1],
            )
            length = span[1] - span[0]
            total_edits = edits + head[2] + tail[2]
            if is_passage(*span, total_edits):
                passages.append(
                    (length - 2 * total_edits, length, (*span, total_edits))
                )
        return max(passages)[-1] if passages else None

    if not _may_share_passage(words, source, min_words, similarity):
        return
    covered = np.zeros(len(words), bool)
    for full_chain in chain_matches(
        find_exact_matches(words, source, min_words), gap_cost
    ):
        pending = [
            (full_chain, [count_gap_edits(*pair) for pair in pairwise(full_chain)])
        ]
        while pending:
            chain, edits = pending.pop()
            (start, source_start, _), (stop, source_stop) = chain[0], chain[-1].ends()
            if covered[start:stop].all():
                continue
            if passage := extend_alignment(
                start, stop, source_start, source_stop, sum(edits)
            ):
                covered[passage[0] : passage[1]] = True
                yield passage
            elif sum(edits) > max_allowed_edits(
                max(stop - start, source_stop - source_start), similarity
            ):
                worst_gap = edits.index(max(edits))
                pending += (chain[: worst_gap + 1], edits[:worst_gap]), (
                    chain[worst_gap + 1 :],
                    edits[worst_gap + 1 :],
                )
