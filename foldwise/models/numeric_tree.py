"""Classification trees on numeric features, grown one level per pass from histograms over quantile bins.

The single target is the label, 0 or 1. A tree with a lower ``max_depth`` or a higher ``min_split`` is a pruned copy
of the largest tree, so a search grows only one tree per combination of criterion and ``min_leaf``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from foldwise.functions.arrays import chunk_slices
from foldwise.models.decision_tree import TreeSetting, impurity
from foldwise.models.histograms import (
    NO_CUT,
    Binning,
    add_thinned,
    descend,
    filled_in,
    thinned,
)
from foldwise.models.shards import Block, DataSplit, Shards, TrainingRows

NODES_PER_ITEM = 1024
# Evaluating a node's candidate splits takes ten times the memory of its histograms, so limit the batch size.
NODES_PER_BATCH = 32
# A node's path is encoded as the bits of an integer, which must be exactly representable as a double.
MAX_DEPTH = 50


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as arrays indexed by node, with children after their parent.

    A row goes to the left child, ``lower``, or to ``lower + 1`` if it is above the threshold. A leaf points to itself.
    ``counts`` holds the training row count per label. ``paths`` holds a leading 1 followed by one bit per branch taken.
    During training, the thresholds are bin indices.
    """

    setting: TreeSetting
    inputs: np.ndarray
    thresholds: np.ndarray
    lower: np.ndarray
    paths: np.ndarray
    counts: np.ndarray

    @property
    def is_inner(self) -> np.ndarray:
        return self.lower != np.arange(len(self.lower))

    def may_split(self, setting: TreeSetting) -> np.ndarray:
        """Return a mask of the nodes that ``setting`` would split, provided a valid split exists."""
        has_enough_rows = self.counts.sum(axis=1) >= setting.min_split
        return (
            has_enough_rows
            & self.counts.all(axis=1)
            & (self.paths < 2**setting.max_depth)
        )

    def leaves(self, x: np.ndarray) -> np.ndarray:
        return descend(x, self.inputs, self.thresholds, self.lower)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Return each row's leaf path and the fraction of that leaf's training rows with label 1."""
        return np.column_stack(
            [self.paths, self.counts[:, 1] / self.counts.sum(axis=1)]
        )[self.leaves(x)]

    def split(
        self,
        nodes: np.ndarray,
        features: np.ndarray,
        split_bins: np.ndarray,
        child_counts: np.ndarray,
    ) -> "Tree":
        """Return a copy of the tree with two new leaves under each of the given nodes."""
        children = len(self.lower) + np.arange(2 * len(nodes))
        tree = Tree(
            self.setting,
            np.append(self.inputs, 0 * children),
            np.append(self.thresholds, np.full(len(children), NO_CUT)),
            np.append(self.lower, children),
            np.append(self.paths, 2 * self.paths[nodes, None] + [0, 1]),
            np.vstack([self.counts, child_counts.reshape(-1, 2)]),
        )
        tree.inputs[nodes], tree.thresholds[nodes], tree.lower[nodes] = (
            features,
            split_bins,
            children[::2],
        )
        return tree

    def importances(self, num_features: int) -> np.ndarray:
        """Return each feature's fraction of the total row-weighted impurity decrease."""
        is_inner = self.is_inner
        weighted_impurity = self.counts.sum(axis=1) * impurity(
            self.counts, self.setting.criterion
        )
        gains = (
            weighted_impurity[is_inner]
            - weighted_impurity[self.lower[is_inner]]
            - weighted_impurity[self.lower[is_inner] + 1]
        )
        return np.bincount(self.inputs[is_inner], gains, num_features) / (
            gains.sum() or 1
        )


class _Frontier(NamedTuple):
    cut: DataSplit
    tree: Tree
    nodes: np.ndarray
    bins: int


def _build_frontier_histograms(block: Block, frontier: _Frontier) -> tuple:
    """Return compacted histograms of row counts and label sums, indexed by ``[statistic, node, feature, bin]``."""
    data_split, tree, nodes, bins = frontier
    rows = block.rows(data_split.fitted)
    leaves = tree.leaves(block.x[rows])
    in_frontier = np.isin(leaves, nodes)
    rows = rows[in_frontier]
    offsets = nodes.searchsorted(leaves[in_frontier]) * bins
    histograms = np.empty((2, len(nodes), block.x.shape[1], bins))
    for feature, column in enumerate(block.x.T):
        for histogram, weights in zip(histograms, (None, block.y[rows, 0])):
            histogram[:, feature] = np.bincount(
                offsets + column[rows], weights, len(nodes) * bins
            ).reshape(-1, bins)
    return thinned(histograms)


def _split_frontier(frontier: _Frontier, thin: tuple) -> tuple[np.ndarray, ...]:
    """Return the splittable nodes with the feature, bin and child label counts of each one's best split.

    Ties go to the first candidate.
    """
    histograms = filled_in(thin)
    batches = chunk_slices(len(frontier.nodes), NODES_PER_BATCH)
    splits = (
        _split_nodes(
            frontier._replace(nodes=frontier.nodes[batch]), histograms[:, batch]
        )
        for batch in batches
    )
    return tuple(map(np.concatenate, zip(*splits)))


def _split_nodes(frontier: _Frontier, histograms: np.ndarray) -> tuple[np.ndarray, ...]:
    setting, (row_counts, positive_counts) = frontier.tree.setting, histograms.cumsum(
        axis=-1
    )
    left = np.stack([row_counts - positive_counts, positive_counts], axis=-1)
    child_counts = np.stack([left, left[:, :, -1:] - left], axis=-2).reshape(
        len(left), -1, 2, 2
    )
    sizes = child_counts.sum(axis=-1)
    split_impurity = np.full(child_counts.shape[:2], np.inf)
    is_valid = (sizes.min(axis=-1) >= setting.min_leaf) & (histograms[0] > 0).reshape(
        split_impurity.shape
    )
    split_impurity[is_valid] = (
        sizes[is_valid] * impurity(child_counts[is_valid], setting.criterion)
    ).sum(axis=-1)
    splittable = np.flatnonzero(is_valid.any(axis=1))
    best = split_impurity[splittable].argmin(axis=1)
    return (
        frontier.nodes[splittable],
        *np.divmod(best, frontier.bins),
        child_counts[splittable, best],
    )


def _count_held_out(block: Block, request: tuple[DataSplit, Tree]) -> np.ndarray:
    """Count the held-out rows by ``[node, label]``."""
    data_split, tree = request
    rows = block.rows(data_split.held_out)
    counts = np.zeros(tree.counts.shape)
    np.add.at(counts, (tree.leaves(block.x[rows]), block.y[rows, 0].astype(int)), 1)
    for node in np.flatnonzero(tree.is_inner)[::-1]:
        counts[node] = counts[tree.lower[node]] + counts[tree.lower[node] + 1]
    return counts


def _pruned_accuracy(
    tree: Tree, held_out_counts: np.ndarray, setting: TreeSetting
) -> float:
    """Compute held-out accuracy after pruning, from the root's correct count plus the gain of each retained split."""
    correct = np.where(
        tree.counts[:, 1] > tree.counts[:, 0],
        held_out_counts[:, 1],
        held_out_counts[:, 0],
    )
    is_split = tree.is_inner & tree.may_split(setting)
    return (
        correct[0]
        + (
            correct[tree.lower[is_split]]
            + correct[tree.lower[is_split] + 1]
            - correct[is_split]
        ).sum()
    ) / held_out_counts[0].sum()


@dataclass(frozen=True)
class NumericTrees:
    """Fits and validates decision trees. Every ``TreeSetting`` must specify ``max_depth``."""

    rows: TrainingRows
    bins: int = 256

    def fit(self, data_split: DataSplit, setting: TreeSetting) -> Tree:
        """Fit a tree on the training rows and convert its thresholds from bin indices to raw feature values."""
        binning = Binning.learn(self.rows, [data_split], self.bins)
        with Shards(self.rows, prepare=binning, min_rows=1 << 14) as shards:
            (tree,) = self._grow(shards, data_split, [setting])
        return replace(
            tree,
            thresholds=binning.thresholds(data_split)[tree.inputs, tree.thresholds],
        )

    def validate(
        self, data_split: DataSplit, settings: Sequence[TreeSetting]
    ) -> np.ndarray:
        """Return the held-out accuracy of each setting."""
        _, depths, _, split_sizes = zip(*settings)
        loosest_limits = {"max_depth": max(depths), "min_split": min(split_sizes)}
        unpruned_settings = sorted(
            {setting._replace(**loosest_limits) for setting in settings}
        )
        binning = Binning.learn(self.rows, [data_split], self.bins)
        with Shards(
            self.rows, len(unpruned_settings), prepare=binning, few_partials=4
        ) as shards:
            trees = self._grow(shards, data_split, unpruned_settings)
            results = dict(
                zip(
                    unpruned_settings,
                    zip(
                        trees,
                        shards.total(
                            _count_held_out, [(data_split, tree) for tree in trees]
                        ),
                    ),
                )
            )
        return np.array(
            [
                _pruned_accuracy(*results[setting._replace(**loosest_limits)], setting)
                for setting in settings
            ]
        )

    def _grow(
        self, shards: Shards, data_split: DataSplit, settings: Sequence[TreeSetting]
    ) -> list[Tree]:
        if not all(setting.max_depth in range(MAX_DEPTH + 1) for setting in settings):
            raise ValueError(f"Give a depth of at most {MAX_DEPTH}.")
        num_rows = self.rows.count(data_split.fitted)
        num_positives = round(
            shards.target_means([data_split])[data_split][0] * num_rows
        )
        root = [
            np.array([value])
            for value in (0, NO_CUT, 0, 1, [num_rows - num_positives, num_positives])
        ]
        trees = [Tree(setting, *root) for setting in settings]
        for depth in range(MAX_DEPTH):
            if not (work_items := list(self._frontiers(data_split, trees, depth))):
                break
            frontiers = [frontier for _, frontier in work_items]
            node_bytes = 16 * len(self.rows.roles.inputs) * self.bins
            max_bytes = node_bytes * max(len(frontier.nodes) for frontier in frontiers)
            splits = shards.total(
                _build_frontier_histograms,
                frontiers,
                _split_frontier,
                add_thinned,
                max_bytes,
            )
            for (tree_index, _), best_splits in zip(work_items, splits):
                trees[tree_index] = trees[tree_index].split(*best_splits)
        return trees

    def _frontiers(
        self, data_split: DataSplit, trees: Sequence[Tree], depth: int
    ) -> Iterator[tuple[int, _Frontier]]:
        for tree_index, tree in enumerate(trees):
            nodes = np.flatnonzero(
                tree.may_split(tree.setting) & (tree.paths >= 2**depth)
            )
            for chunk in chunk_slices(len(nodes), NODES_PER_ITEM):
                yield tree_index, _Frontier(data_split, tree, nodes[chunk], self.bins)
