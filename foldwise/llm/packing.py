"""Sequence packing of document pieces using best-fit decreasing, refined by a swap-based local search.

Pieces are hash-partitioned into *pools* of bounded size, and each task packs one pool using only the lengths. The
search moves a piece, or swaps pieces one-for-one or two-for-one, between two underfull bins whenever that increases the
sum of squared fills. This concentrates the free space in a few bins until they are empty. Bins that remain underfull
are then repartitioned into new pools and searched again, so that bins from different pools can be combined.
"""

import bisect
import heapq
import math
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.runtime import stage

PLACEMENT_SCHEMA = (
    "item bigint, length bigint, sequence_id bigint, offset bigint, fill bigint"
)


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Place each item, longest first, in the fullest bin it fits in. Return the bins as lists of item indices."""
    bins, open_bins = [], []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        position = bisect.bisect_left(open_bins, (lengths[item], 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_idx = open_bins.pop(position)
        bins[bin_idx].append(item)
        if free_space > lengths[item]:
            bisect.insort(open_bins, (free_space - lengths[item], bin_idx))
    return bins


class SwapSearch:
    """Local search over the bins of one pool.

    Each item and each pair of items in an underfull bin is a swap candidate, or *offer*. ``self.offers[size]`` is a
    min-heap, keyed by fill, of the bins with an offer of that size, so the best partner is found without a full scan.
    """

    def __init__(self, lengths: list[int], bins: list[list[int]], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.full: list[list[int]] = []
        self.open: dict[int, tuple[int, list[int], dict[int, tuple[int, ...]]]] = {}
        self.offers: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.next_name = 0
        for items in bins:
            self._add(items)

    def run(self) -> list[list[int]]:
        """Apply moves and swaps until none increases the sum of squared fills, then return the bins."""
        improved = True
        while improved:
            improved = False
            for bin_id in sorted(self.open, key=lambda bin_id: -self.open[bin_id][0]):
                if bin_id in self.open and (swap := self._best_exchange(bin_id)):
                    self._exchange(bin_id, *swap)
                    improved = True
        return self.full + [items for _, items, _ in self.open.values()]

    def _add(self, items: list[int]) -> None:
        """Register a bin. A modified bin gets a new id, which invalidates the heap entries under its old id."""
        fill = sum(self.lengths[item] for item in items)
        if fill == self.capacity:
            self.full.append(items)
        elif items:
            by_length = defaultdict(list)
            for item in items:
                by_length[self.lengths[item]].append(item)
            candidates = [item for group in by_length.values() for item in group[:2]]
            subsets = {
                self.lengths[i] + self.lengths[j]: (i, j)
                for i, j in combinations(candidates, 2)
            }
            subsets |= {self.lengths[item]: (item,) for item in candidates}
            for size in subsets:
                heapq.heappush(self.offers[size], (fill, self.next_name))
            self.open[self.next_name] = (fill, items, subsets | {0: ()})
            self.next_name += 1

    def _emptiest(self, size: int, excluded_id: int) -> tuple[int, int] | None:
        heap = self.offers[size]
        while heap and heap[0][1] not in self.open:
            heapq.heappop(heap)
        if not heap or heap[0][1] != excluded_id:
            return heap[0] if heap else None
        excluded_entry = heapq.heappop(heap)
        next_best = self._emptiest(size, excluded_id)
        heapq.heappush(heap, excluded_entry)
        return next_best

    def _best_exchange(self, bin_id: int) -> tuple[int, int, int] | None:
        """Return (partner id, outgoing size, incoming size) for the highest-gain swap that fills this bin further."""
        fill, _, subsets = self.open[bin_id]
        best_swap, best_gain = None, 0
        for delta in range(self.capacity - fill, 0, -1):
            if delta * (fill + delta) <= best_gain:
                break
            for out_size in subsets:
                if offer := self._emptiest(out_size + delta, bin_id):
                    gain = delta * (fill + delta - offer[0])
                    if gain > best_gain:
                        best_swap = (offer[1], out_size, out_size + delta)
                        best_gain = gain
        return best_swap

    def _exchange(
        self, bin_id: int, partner_id: int, out_size: int, in_size: int
    ) -> None:
        (_, items, subsets), (_, partner_items, partner_subsets) = self.open.pop(
            bin_id
        ), self.open.pop(partner_id)
        outgoing = subsets[out_size]
        incoming = partner_subsets[in_size]
        self._add([*(item for item in items if item not in outgoing), *incoming])
        self._add(
            [*(item for item in partner_items if item not in incoming), *outgoing]
        )


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Pack one pool, using the id of each sequence's first item as its sequence id.

    The search starts from best-fit decreasing, or from the pool's existing packing if that uses no more bins.
    """
    pool = pool.sort_by("item")
    item_ids = pool["item"].to_pylist()
    lengths = pool["length"].to_pylist()
    bins = best_fit_decreasing(lengths, capacity)
    if "sequence_id" in pool.column_names:
        existing_bins = defaultdict(list)
        for i, seq_id in enumerate(pool["sequence_id"].to_pylist()):
            existing_bins[seq_id].append(i)
        bins = min(list(existing_bins.values()), bins, key=len)
    seq_ids, offsets, fills = ([0] * len(item_ids) for _ in range(3))
    for items in SwapSearch(lengths, bins, capacity).run():
        offset = 0
        fill = sum(lengths[item] for item in items)
        for item in items:
            seq_ids[item], offsets[item], fills[item] = item_ids[items[0]], offset, fill
            offset += lengths[item]
    return pa.table(
        {
            "item": item_ids,
            "length": lengths,
            "sequence_id": seq_ids,
            "offset": offsets,
            "fill": fills,
        }
    )


def _pack_pools(
    items: DataFrame, key_col: str, num_pools: int, capacity: int
) -> DataFrame:
    pooled = items.withColumn(
        "pool", F.expr(f"int(pmod(xxhash64({key_col}, '{key_col}'), {num_pools}))")
    )
    by_pool = pooled.repartitionById(num_pools, "pool").groupBy("pool")
    return by_pool.applyInArrow(
        lambda pool: _pack_pool(pool, capacity), PLACEMENT_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, pool_size: int = 1 << 15
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Pieces in a sequence are contiguous, starting at 0.

    Only ``length`` is read, and every row is packed, including duplicates. Other columns pass through, but existing
    ``sequence_id`` and ``offset`` columns are replaced. Both are null if the length is null or not between 1 and
    ``capacity``. Sequence ids are arbitrary, and pieces of equal length may be placed interchangeably. Empty input
    produces an empty DataFrame.
    """
    payload = pieces.drop("sequence_id", "offset")
    indexed = stage(
        payload.select(
            F.struct("*").alias("piece"),
            F.col("length").cast("bigint"),
            F.monotonically_increasing_id().alias("item"),
        )
    )
    short_items = indexed.filter(f"length BETWEEN 1 AND {capacity - 1}").select(
        "item", "length"
    )
    first_pass = stage(
        _pack_pools(
            short_items,
            "item",
            max(1, math.ceil(short_items.count() / pool_size)),
            capacity,
        )
    )
    underfull = first_pass.filter(f"fill < {capacity}")
    repacked = _pack_pools(
        underfull,
        "sequence_id",
        max(1, math.ceil(underfull.count() / pool_size)),
        capacity,
    )
    placements = first_pass.filter(f"fill = {capacity}").unionByName(repacked)
    is_full_length = f"length = {capacity}"
    return indexed.join(placements.drop("length"), "item", "left").selectExpr(
        "piece.*",
        f"if({is_full_length}, item, sequence_id) AS sequence_id",
        f"if({is_full_length}, 0L, offset) AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, and its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
