"""Generate *anchors* from a corpus's words: seed occurrences, each paired with that seed's first occurrence.

Each occurrence is joined only to the first one, never to all of them, so a passage with a million copies yields a
million anchors. There is a seed for every other word, which is too many to shuffle as rows. Seeds are shuffled as
packed binary cells, one per batch and hash bucket, and only repeated seeds are expanded into rows. A seed that recurs
every few words, as in a text of one repeated phrase, is collapsed into one occurrence whose ``length`` extends to its
last recurrence.

*Short* seeds are the minimisers of a document's k-mers. The first document containing one may share only a fragment of
a passage. So when the short seeds of a passage-length span have been seen before, the whole span becomes a *long* seed,
which identifies its true source. An edited copy has no such span. So two repeated seeds that are close together, but
whose first occurrences are not, form a *paired* seed, which identifies the first document containing both.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from foldwise.functions.arrays import chunk_slices, to_vector, rebatch_by_key
from foldwise.functions.expressions import schema_fragment
from foldwise.llm.corpus import map_batches, slice_texts
from foldwise.llm.words import (
    sizes_to_bounds,
    kmer_hashes,
    to_list_array,
    mix64,
    group_indices,
    pack_binary,
    range_hashes,
    span_starts,
    unpack_binary,
    window_minima,
    hash_with_group,
)
from foldwise.operators.joins import salted_join
from foldwise.runtime import Relay, get_parallelism

# Approximate number of words a task processes at a time, and of seeds per hash bucket.
BATCH_WORDS, RANGE_SEEDS = 1 << 18, 1 << 19
# Occurrences of a seed at most this many words apart are collapsed into one.
RECURRENCE = 32
OCCURRENCE_FIELDS = {
    "seed": "long",
    "doc_id": "long",
    "at": "int",
    "length": "int",
    "places": "int",
}
SEED_MATCH_FIELDS = {
    "at": "int",
    "length": "int",
    "seed": "long",
    "source_doc_id": "long",
    "source_at": "int",
}
INTEGERS = {"long": np.int64, "int": np.int32}
WORD = np.dtype(np.uint32)


def unpack_word_codes(cells: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary cells into a flat array of word codes and the offsets of each cell."""
    data, bounds = unpack_binary(cells)
    return data.view(WORD), bounds // WORD.itemsize


def _find_repeated_seeds(
    seeds: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the indices of entries with a duplicate seed, sorted by seed, document and position."""
    order = np.argsort(seeds)
    same_seed = np.diff(seeds[order]) == 0
    repeats = order[np.append(False, same_seed) | np.append(same_seed, False)]
    return repeats[np.lexsort((positions[repeats], doc_ids[repeats], seeds[repeats]))]


def _count_occurrences(
    seeds: np.ndarray, counts: np.ndarray, repeats: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's first-occurrence index, and each seed's summed ``counts`` at that index (0 elsewhere)."""
    first_idx = np.arange(len(seeds))
    totals = counts.astype(np.int64)
    starts = np.flatnonzero(np.diff(seeds[repeats], prepend=~seeds[repeats[:1]]))
    first_idx[repeats], totals[repeats] = (
        np.repeat(repeats[starts], np.diff(starts, append=len(repeats))),
        0,
    )
    totals[repeats[starts]] = np.add.reduceat(counts[repeats], starts, dtype=np.int64)
    return first_idx, totals


def _pack_by_range(
    seeds: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray, num_buckets: int
) -> tuple:
    """Return the seeds' target hash buckets and, per bucket, a packed cell for each ``OCCURRENCE_FIELDS`` column."""
    repeats, lengths, keep = (
        _find_repeated_seeds(seeds, doc_ids, positions),
        np.zeros_like(positions),
        np.ones(len(positions), bool),
    )
    recurs = np.zeros(len(repeats), bool)
    recurs[1:] = ~np.diff([seeds[repeats], doc_ids[repeats]]).any(axis=0) & (
        np.diff(positions[repeats]) <= RECURRENCE
    )
    run_starts = repeats[~recurs]
    run_ends = repeats[~np.roll(recurs, -1)]
    lengths[run_starts], keep[repeats[recurs]] = (
        positions[run_ends] - positions[run_starts],
        False,
    )
    counts, keep = _count_occurrences(seeds, np.ones_like(positions), run_starts)[
        1
    ], np.flatnonzero(keep)
    buckets = (
        np.where(counts > 0, seeds, doc_ids + positions)[keep] % num_buckets
    ).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(buckets, kind="stable")
    bounds = np.flatnonzero(np.diff(buckets[order], prepend=-1, append=-1))
    columns = zip(
        (seeds, doc_ids, positions, lengths, counts), OCCURRENCE_FIELDS.values()
    )
    cells = (
        pack_binary(values[keep[order]].astype(INTEGERS[sql_type]), bounds)
        for values, sql_type in columns
    )
    return buckets[order[bounds[:-1]]].astype(np.int64), *cells


def _filter_repeated_seeds(cells):
    """Return the occurrences of repeated seeds in one hash bucket.

    Occurrences bucketed by position rather than by seed have a null source, to be resolved by a later join. Each
    seed's first occurrence counts them in ``absent``.
    """
    columns = (
        unpack_binary(cells[name].combine_chunks())[0].view(INTEGERS[sql_type])
        for name, sql_type in OCCURRENCE_FIELDS.items()
    )
    seeds, doc_ids, positions, lengths, counts = columns
    repeats = _find_repeated_seeds(seeds, doc_ids, positions)
    is_repeated = counts != 1
    is_repeated[repeats] = True
    first_idx, unresolved_counts = (
        column[is_repeated]
        for column in _count_occurrences(seeds, np.maximum(counts - 1, 0), repeats)
    )
    source_columns = (
        pa.array(column[first_idx], mask=counts[is_repeated] == 0)
        for column in (doc_ids, positions)
    )
    occurrence_columns = (
        column[is_repeated] for column in (doc_ids, positions, lengths, seeds)
    )
    return pa.table(
        [*occurrence_columns, *source_columns, unresolved_counts],
        ["doc_id", *SEED_MATCH_FIELDS, "absent"],
    )


def find_first_occurrences(
    df: DataFrame,
    extract_seeds: Callable[..., Iterable[tuple]],
    expected_seeds: int,
    relay: Relay,
) -> DataFrame:
    """Return each occurrence of a repeated ``seed``, with its first occurrence as ``source_doc_id`` and ``source_at``.

    ``extract_seeds`` maps a batch of ``df`` to arrays of seeds, document ids and positions, about ``expected_seeds``
    across all batches. Only a seed's first occurrence in each batch goes to that seed's hash bucket. The rest are
    known duplicates and are spread across buckets, so a seed found in every document causes no skew; a join resolves
    their source. The occurrences are materialised in ``relay``.
    """
    num_buckets = max(
        get_parallelism(df.sparkSession), math.ceil(expected_seeds / RANGE_SEEDS)
    )

    def pack_batch(batch):
        return (
            _pack_by_range(seeds.view(np.int64), ids, positions, num_buckets)
            for seeds, ids, positions in extract_seeds(batch)
            if len(seeds)
        )

    # A retried task must produce the same batches, or an occurrence could go to a bucket that has already finished.
    packed = map_batches(
        df.sortWithinPartitions("doc_id"),
        pack_batch,
        f"goal bigint, {schema_fragment(OCCURRENCE_FIELDS, 'binary')}",
    )
    by_bucket = packed.repartition(get_parallelism(df.sparkSession), "goal").groupBy(
        "goal"
    )
    schema = ", ".join(
        ["doc_id long", *map(" ".join, SEED_MATCH_FIELDS.items()), "absent long"]
    )
    repeated = relay.advance(by_bucket.applyInArrow(_filter_repeated_seeds, schema))
    sources = repeated.filter("absent > 0").select(
        "seed", "source_doc_id", "source_at", "absent"
    )
    unresolved = repeated.filter("source_at IS NULL").drop(*sources.columns[1:])
    resolved = salted_join(unresolved, sources, ["seed"], "absent", "doc_id, at")
    return repeated.filter("source_at IS NOT NULL").unionByName(resolved).drop("absent")


def _group_by_document(occurrences: DataFrame) -> DataFrame:
    """Group the output of ``find_first_occurrences`` into one row of arrays per document, sorted by position."""

    def collect_occurrences(batches):
        for batch, doc_slices in rebatch_by_key(batches, ["doc_id"]):
            bounds = np.array([0, *(doc_slice.stop for doc_slice in doc_slices)])
            order = np.argsort((group_indices(bounds) << 32) + to_vector(batch, "at"))
            columns = {
                name: to_list_array(to_vector(batch, name)[order], bounds)
                for name in SEED_MATCH_FIELDS
            }
            yield pa.record_batch(
                {"doc_id": to_vector(batch, "doc_id")[bounds[:-1]], **columns}
            )

    sorted_df = occurrences.repartition(
        get_parallelism(occurrences.sparkSession), "doc_id"
    ).sortWithinPartitions("doc_id")
    return sorted_df.mapInArrow(
        collect_occurrences,
        ", ".join(
            [
                "doc_id bigint",
                *(
                    f"{name} array<{SEED_MATCH_FIELDS[name]}>"
                    for name in SEED_MATCH_FIELDS
                ),
            ]
        ),
    )


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows] for rows in slice_texts(batch["words"], WORD.itemsize * BATCH_WORDS)
    )


def _locate_words(
    batch: pa.RecordBatch, bounds: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert batch-wide word positions to document ids and positions within each document."""
    doc_idx = bounds.searchsorted(positions, side="right") - 1
    return to_vector(batch, "doc_id")[doc_idx], positions - bounds[doc_idx]


def _find_diagonal_outliers(
    diagonals: np.ndarray, positions: np.ndarray, max_gap: int
) -> np.ndarray:
    """Flag isolated seeds between two seeds that share a diagonal, such as those of a common phrase inside a copy."""
    order = np.argsort(diagonals, kind="stable")
    linked = (np.diff(diagonals[order]) == 0) & (np.diff(positions[order]) <= max_gap)
    spans_gap = linked & (np.diff(order) > 1)
    gap_starts, gap_ends = (
        np.bincount(endpoints, minlength=len(positions))
        for endpoints in (order[:-1][spans_gap] + 1, order[1:][spans_gap])
    )
    run_ids = sizes_to_bounds(~linked)
    in_copy = np.empty(len(positions), bool)
    in_copy[order] = np.isin(run_ids, run_ids[1:][spans_gap])
    return (np.cumsum(gap_starts - gap_ends) > 0) & ~in_copy


@dataclass(frozen=True)
class SeedSelector:
    """Selects one seed of ``kmer`` words per ``window`` to detect passages of at least ``min_words`` words."""

    min_words: int
    kmer: int
    window: int

    @contextmanager
    def anchors(self, words: DataFrame) -> Iterator[DataFrame]:
        """Yield anchors to earlier documents, given a materialised table of ``doc_id``, ``size`` and ``words``.

        The result depends on temporary tables that are deleted when the context exits.
        """
        with Relay(words.sparkSession) as short_relay, Relay(
            words.sparkSession
        ) as derived_relay:
            expected_seeds = (
                2 * (words.selectExpr("sum(size)").first()[0] or 0) // (self.window + 1)
            )
            words = words.select("doc_id", "words")
            short_matches = short_relay.advance(
                _group_by_document(
                    find_first_occurrences(
                        words, self._short_seeds, expected_seeds, short_relay
                    )
                )
            )
            # Each repeated seed yields at most ``window`` long seeds, plus a pair for each seed expected nearby.
            num_repeated = short_matches.selectExpr("sum(size(at))").first()[0] or 0
            expected_seeds = (
                self.window * num_repeated
                + self.min_words * num_repeated**2 // max(2 * expected_seeds, 1)
            )
            derived_matches = find_first_occurrences(
                short_matches.join(words, "doc_id"),
                self._further_seeds,
                expected_seeds,
                derived_relay,
            )
            short_anchors = short_matches.selectExpr(
                "doc_id", "inline(arrays_zip(at, length, source_doc_id, source_at))"
            )
            yield short_anchors.unionByName(derived_matches.drop("seed")).filter(
                "doc_id != source_doc_id"
            )

    def _short_seeds(self, input_batch: pa.RecordBatch) -> Iterator[tuple]:
        for batch in _parts(input_batch):
            codes, bounds = unpack_word_codes(batch["words"])
            hashes = kmer_hashes(codes, self.kmer)
            minimisers = window_minima(hashes, self.window)[
                span_starts(bounds, self.kmer + self.window - 1)
            ]
            minimisers = minimisers[np.diff(minimisers, prepend=-1) > 0]
            yield hashes[minimisers], *_locate_words(batch, bounds, minimisers)

    def _further_seeds(self, input_batch: pa.RecordBatch) -> Iterator[tuple]:
        for batch in _parts(input_batch):
            yield self._long_seeds(batch)
            yield from self._paired_seeds(batch)

    def _long_seeds(self, batch: pa.RecordBatch) -> tuple:
        """Hash the spans of ``min_words`` words in which every window contains a previously seen seed."""
        (codes, bounds), doc_idx = (
            unpack_word_codes(batch["words"]),
            pc.list_parent_indices(batch["at"]).to_numpy(),
        )
        positions, lengths, _, source_ids, source_positions = (
            batch[name].flatten().to_numpy() for name in SEED_MATCH_FIELDS
        )
        is_first = (source_ids == to_vector(batch, "doc_id")[doc_idx]) & (
            source_positions == positions
        )
        batch_positions = bounds[doc_idx] + positions
        start_counts, end_counts = (
            np.bincount(batch_positions + offset, minlength=len(codes) + 1)
            for offset in (is_first, lengths + 1)
        )
        seen_cumsum = sizes_to_bounds(np.cumsum(start_counts - end_counts) > 0)
        empty_window_cumsum = sizes_to_bounds(
            seen_cumsum[self.window :] == seen_cumsum[: -self.window]
        )
        starts = span_starts(bounds, self.min_words)
        num_windows = self.min_words - self.kmer - self.window + 2
        starts = starts[
            empty_window_cumsum[starts + num_windows] == empty_window_cumsum[starts]
        ]
        return range_hashes(codes, starts, starts + self.min_words), *_locate_words(
            batch, bounds, starts
        )

    def _paired_seeds(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Yield pairs of repeated seeds that follow each other within ``min_words`` here, but not at their sources."""
        doc_ids = to_vector(batch, "doc_id")[
            pc.list_parent_indices(batch["at"]).to_numpy()
        ]
        positions, _, seeds, source_ids, source_positions = match_columns = [
            batch[name].flatten().to_numpy() for name in SEED_MATCH_FIELDS
        ]
        diagonals = hash_with_group(
            mix64(
                hash_with_group(
                    (source_positions - positions).astype(np.uint64), source_ids
                )
            ),
            doc_ids,
        )
        is_inlier = ~_find_diagonal_outliers(diagonals, positions, self.min_words // 2)
        doc_ids, positions, _, seeds, source_ids, source_positions = (
            column[is_inlier] for column in (doc_ids, *match_columns)
        )

        def is_nearby(
            ids: np.ndarray, offsets: np.ndarray, left: np.ndarray, step: int
        ) -> np.ndarray:
            gaps = offsets[left + step] - offsets[left]
            return (
                (ids[left + step] == ids[left]) & (gaps > 0) & (gaps <= self.min_words)
            )

        for chunk in chunk_slices(len(positions), 4 * BATCH_WORDS // self.min_words):
            left, candidates = np.arange(chunk.start, chunk.stop), []
            for step in range(1, self.min_words + 1):
                left = left[left + step < len(positions)]
                left = left[is_nearby(doc_ids, positions, left, step)]
                pair_starts = left[~is_nearby(source_ids, source_positions, left, step)]
                candidates.append(
                    (
                        pair_starts,
                        hash_with_group(
                            seeds[pair_starts + step].view(np.uint64),
                            seeds[pair_starts],
                        ),
                    )
                )
            left, pair_hashes = (np.concatenate(column) for column in zip(*candidates))
            unique_idx = np.sort(
                np.unique(
                    hash_with_group(pair_hashes, doc_ids[left]), return_index=True
                )[1]
            )
            yield pair_hashes[unique_idx], doc_ids[left[unique_idx]], positions[
                left[unique_idx]
            ]
