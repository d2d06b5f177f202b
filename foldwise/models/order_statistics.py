"""Minima, maxima and exact quartiles of features computed on the fly, for many fits in shared passes.

A *request* pairs row groups with a feature transform. Quartiles are found by radix selection: doubles are encoded as
order-preserving integer keys, and each counting pass determines one more byte of every target value. Only the counts
are shuffled, and their size depends on the number of features rather than the number of rows.
"""

from collections.abc import Callable, Sequence

import numpy as np

from foldwise.models.shards import Block, Shards

FeatureRequest = tuple[Sequence[int], Callable[[np.ndarray], np.ndarray]]
CHUNK_ROWS = 1 << 14
SIGN_BIT = np.uint64(1 << 63)


def _iter_feature_chunks(block: Block, groups: Sequence[int], expand: Callable):
    return (expand(x) for x, _ in block.pieces(groups, CHUNK_ROWS))


def _block_extremes(block: Block, request: FeatureRequest) -> np.ndarray:
    """Return the negated minimum and the maximum of each feature in the block."""
    bounds = [
        [-values.min(axis=0), values.max(axis=0)]
        for values in _iter_feature_chunks(block, *request)
    ]
    return np.max(bounds, axis=0, initial=-np.inf)


def feature_extremes(
    shards: Shards, requests: Sequence[FeatureRequest]
) -> list[np.ndarray]:
    """Return the minimum and maximum of every feature for each request."""
    return [
        bounds * [[-1], [1]]
        for bounds in shards.total(_block_extremes, requests, merge=np.maximum)
    ]


def _count_below(block: Block, item: tuple) -> np.ndarray:
    """Count the values below each candidate key, indexed by ``[feature, target rank, next byte]``."""
    (groups, expand), _, prefixes, shift = item
    candidates = (
        prefixes[..., None] + (np.arange(256, dtype=np.uint64) << shift)
    ).reshape(len(prefixes), -1)
    counts = np.zeros(candidates.shape, np.int64)
    for values in _iter_feature_chunks(block, groups, expand):
        bits = np.ascontiguousarray(values.T, float).view(np.uint64)
        for feature_counts, keys, probes in zip(
            counts,
            np.sort(np.where(bits >= SIGN_BIT, ~bits, bits | SIGN_BIT)),
            candidates,
        ):
            feature_counts += keys.searchsorted(probes)
    return counts.reshape(*prefixes.shape, 256)


def _select_next_byte(item: tuple, below: np.ndarray) -> np.ndarray:
    _, ranks, prefixes, shift = item
    return prefixes + (
        (below[..., 1:] <= ranks[:, None]).sum(axis=2).astype(np.uint64) << shift
    )


def feature_quartiles(
    shards: Shards, requests: Sequence[FeatureRequest], feature_dims: Sequence[int]
) -> list[np.ndarray]:
    """Return every feature's three quartiles per request, interpolated at the zero-based position ``(n - 1) * p``.

    ``feature_dims`` gives the number of features in each request.
    """
    positions = [
        (shards.rows.count(groups) - 1) * np.array([0.25, 0.5, 0.75])
        for groups, _ in requests
    ]
    ranks = [np.concatenate([np.floor(pos), np.ceil(pos)]) for pos in positions]
    prefixes = [np.zeros((num_features, 6), np.uint64) for num_features in feature_dims]
    for shift in range(56, -1, -8):
        items = [(*state, shift) for state in zip(requests, ranks, prefixes)]
        prefixes = shards.total(
            _count_below,
            items,
            _select_next_byte,
            size=256 * max(prefix.nbytes for prefix in prefixes),
        )
    bounds = (
        np.where(keys >= SIGN_BIT, keys ^ SIGN_BIT, ~keys).view(float).T
        for keys in prefixes
    )
    return [
        values[:3] + (values[3:] - values[:3]) * (pos % 1)[:, None]
        for values, pos in zip(bounds, positions)
    ]
