"""Prefix trie of conversations, built as a burst trie (Heinz, Zobel and Williams, 2002).

Each conversation is encoded as a *path* of 128-bit turn ids. The upper trie nodes are *heads*. Under each head and
next turn id, a *container* holds the remaining suffixes. A container with too many turns *bursts*: it becomes a head,
and its suffixes are split into new containers by their next turn id. Containers are then partitioned into shards,
sorted, and converted to nodes in a stack-based scan. A head spans many shards, so its partial aggregates are summed.

To avoid skew from frequent conversations or prefixes, identical conversations are deduplicated into one path and
heads are stored as table rows. Very long conversations are also spread across tasks by splitting them into *segments*.
Segments with the same *stem* (the prefix of earlier turns) form a subtrie, whose aggregates are rolled up into the
node it attaches to.
"""

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.expressions import over, schema_fragment
from foldwise.llm.corpus import among, map_rows
from foldwise.operators.joins import broadcast_or_salted_join, salted_join
from foldwise.operators.ordering import PRECEDING_ROWS_FRAME, Ordered
from foldwise.runtime import get_parallelism, stage

ID_BYTES = 16
CONTAINER_TURNS, SEGMENT_TURNS = 1024, 4096
# The number of levels burst doubles each iteration, up to this cap, so long shared prefixes need few iterations.
MAX_LEVELS = 1024

SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_COLUMNS = ("node", "conv_id", "depth", "parent_conv_id")
SEGMENT_KEYS = ["conv_id", "segment"]
# Aggregates that later segments contribute to the last node of a path.
DESCENDANT_COLUMNS = ("more_children", "more_leaves", "more_saved")


def _order_turns(turns_df: DataFrame, tokens: str) -> DataFrame:
    """Return each turn's ``conv_id``, ``text`` and ``step``, its sort key within the conversation."""
    filled_df = turns_df.filter("conv_id IS NOT NULL").fillna("", ["role", "text"])
    turn_id_expr = (
        f"left(sha2(concat(length(role), ':', role, text), 256), {2 * ID_BYTES})"
    )
    step_expr = f"struct(turn, role, {turn_id_expr} AS turn_id, coalesce(bigint({tokens}), 0) AS tokens)"
    return filled_df.selectExpr(
        "bigint(conv_id) AS conv_id", "text", f"{step_expr} AS step"
    )


def _assign_segments(
    steps_df: DataFrame, long_convs_df: DataFrame, segment_turns: int
) -> DataFrame:
    """Add a ``segment`` index to each step. A long conversation always ends in a partial, possibly empty, segment."""
    long_steps_df, short_steps_df = (
        among(steps_df, F.col("conv_id"), long_convs_df.select("conv_id"), how)
        for how in ("left_semi", "left_anti")
    )
    numbered_df = Ordered.by_range(
        long_steps_df.filter("step IS NOT NULL"), ["conv_id"], ["step"]
    ).numbered("place")
    return reduce(
        DataFrame.union,
        [
            short_steps_df.selectExpr("conv_id", "step", "0L AS segment"),
            numbered_df.selectExpr(
                "conv_id", "step", f"(place - 1) DIV {segment_turns}"
            ),
            long_convs_df.selectExpr("conv_id", "NULL", f"count DIV {segment_turns}"),
        ],
    )


def _compute_prefix_digests(
    segments: Iterable[tuple[int, int, bytes]],
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the chained digest of each sorted segment's predecessors (empty for a conversation's first segment)."""
    prefix_digest = b""
    for conv_id, segment, digest in segments:
        yield conv_id, segment, (prefix_digest := prefix_digest if segment else b"")
        prefix_digest = hashlib.sha256(prefix_digest + digest).digest()


def _build_paths(steps_df: DataFrame) -> DataFrame:
    segments_df = steps_df.groupBy(SEGMENT_KEYS).agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )
    return stage(
        segments_df.selectExpr(
            *SEGMENT_KEYS,
            "unhex(array_join(steps.turn_id, '')) AS path",
            "steps.tokens",
        )
    )


def _burst_paths(paths: DataFrame, container_turns: int) -> DataFrame:
    """Add ``heads`` to distinct paths: the minimum ``conv_id`` of each head along the path, starting at the root."""
    roots_df = stage(
        paths.groupBy("stem").agg(
            F.array(F.min("conv_id")).alias("heads"), F.count("*").alias("suffixes")
        )
    )
    pending_df = broadcast_or_salted_join(
        paths, roots_df, ["stem"], "suffixes", "conv_id"
    ).drop("suffixes")
    completed_dfs, depth, levels = [], 0, 1
    while True:
        level_expr = (
            f"explode(sequence(1, least(size(tokens) - {depth}, {levels}))) AS level"
        )
        suffixes_df = (
            pending_df.filter(f"size(tokens) > {depth}")
            .selectExpr("*", level_expr)
            .selectExpr(
                *SEGMENT_KEYS,
                f"heads[{depth}] AS head",
                f"unhex(sha2(substring(path, {ID_BYTES * depth + 1}, {ID_BYTES} * level), 256)) AS next_turns",
                f"size(tokens) - {depth} - level + 1 AS turns",
            )
        )
        containers_df = suffixes_df.groupBy("segment", "head", "next_turns").agg(
            F.min("conv_id").alias("first"),
            F.count("*").alias("suffixes"),
            F.sum("turns").alias("load"),
        )
        oversized_df = stage(
            containers_df.filter(f"load > {container_turns} AND suffixes > 1")
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, pending_df)
        # The minimum conv_id never decreases along a path, so sorting by it orders the new heads by depth.
        matched_df = salted_join(
            suffixes_df,
            oversized_df,
            ["segment", "head", "next_turns"],
            "suffixes",
            "conv_id",
        )
        new_heads_df = matched_df.groupBy(SEGMENT_KEYS).agg(
            F.sort_array(F.collect_list("first")).alias("gained")
        )
        updated_df = pending_df.join(new_heads_df, SEGMENT_KEYS, "left")
        updated_df = stage(
            updated_df.withColumn(
                "heads", F.expr("heads || coalesce(gained, array())")
            ).drop("gained")
        )
        depth = depth + levels
        levels = min(2 * levels, MAX_LEVELS)
        completed_dfs.append(updated_df.filter(f"size(heads) <= {depth}"))
        pending_df = updated_df.filter(f"size(heads) > {depth}")


@dataclass
class _OpenNode:
    """A trie node that is still being aggregated on the stack.

    ``first`` is its minimum ``conv_id`` in this shard. For head nodes, ``head`` is the minimum across all shards.
    ``children`` buffers completed child rows until this node's minimum ``conv_id`` is known.
    """

    digest: "hashlib._Hash"
    tokens: int
    head: int | None
    segment: int
    first: float = math.inf
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    children: list = field(default_factory=list)


def _close_node(stack: list[_OpenNode]) -> Iterator[tuple]:
    """Pop and finalize the top node.

    To avoid double counting, a head's once-per-node contributions come only from the shard with its minimum id.
    """
    node = stack.pop()
    is_head = node.head is not None
    conv_id = node.head if is_head else node.first
    is_owner_shard = conv_id == node.first
    n_leaves = node.n_leaves or int(not is_head)
    saved_tokens = node.saved_tokens + (node.n_convs - is_owner_shard) * node.tokens
    sums = node.n_convs, node.n_children, n_leaves, saved_tokens
    row = is_head, node.segment, *sums, node.digest.digest(), conv_id, len(stack)
    yield from ((*child, conv_id) for child in node.children)
    if not stack:
        yield *row, None
        return
    parent = stack[-1]
    parent.first = min(parent.first, node.first)
    parent.n_convs += node.n_convs
    parent.n_children += is_owner_shard
    parent.n_leaves += n_leaves
    parent.saved_tokens += saved_tokens
    if parent.head is None:
        parent.children.append(row)
    else:
        yield *row, parent.head


def _build_shard_nodes(paths: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the trie nodes for one shard's sorted paths."""
    stack = []
    prev_prefix_digest = None
    prev_path = b""
    for (
        prefix_digest,
        path,
        tokens,
        heads,
        conv_id,
        segment,
        n_convs,
        more_children,
        more_leaves,
        more_saved,
    ) in paths:
        common_depth = (
            len(commonprefix([path, prev_path])) // ID_BYTES
            if prefix_digest == prev_prefix_digest
            else -1
        )
        while len(stack) > common_depth + 1:
            yield from _close_node(stack)
        if not stack:
            stack.append(_OpenNode(hashlib.sha256(prefix_digest), 0, heads[0], segment))
        for depth in range(len(stack), len(tokens) + 1):
            digest = stack[-1].digest.copy()
            digest.update(path[ID_BYTES * (depth - 1) : ID_BYTES * depth])
            stack.append(
                _OpenNode(
                    digest,
                    tokens[depth - 1],
                    heads[depth] if depth < len(heads) else None,
                    segment,
                )
            )
        terminal_node = stack[-1]
        prev_prefix_digest = prefix_digest
        prev_path = path
        terminal_node.first, terminal_node.n_convs = conv_id, n_convs
        if more_children:
            (
                terminal_node.n_children,
                terminal_node.n_leaves,
                terminal_node.saved_tokens,
            ) = (more_children, 1 + more_leaves, more_saved)
    while stack:
        yield from _close_node(stack)


def _build_trie_nodes(paths: DataFrame, container_turns: int) -> DataFrame:
    """Build one trie per ``stem`` and return the nodes with their ``segment`` and segment-relative depth."""
    distinct_df = stage(
        paths.groupBy("segment", "stem", "path").agg(
            F.min_by("tokens", "conv_id").alias("tokens"),
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("copies"),
            *(
                F.sum(name if name in paths.columns else F.lit(0)).alias(name)
                for name in DESCENDANT_COLUMNS
            ),
        )
    )
    container_key = F.expr(f"substring(path, 1, {ID_BYTES} * size(heads))")
    partitioned_df = _burst_paths(distinct_df, container_turns).repartition(
        get_parallelism(paths.sparkSession), "stem", container_key
    )
    sorted_df = partitioned_df.sortWithinPartitions("stem", "path")
    shard_nodes_df = stage(
        map_rows(
            sorted_df.select(
                "stem",
                "path",
                "tokens",
                "heads",
                *SEGMENT_KEYS,
                "copies",
                *DESCENDANT_COLUMNS,
            ),
            _build_shard_nodes,
            f"is_head boolean, {schema_fragment(['segment', *SUM_COLUMNS], 'bigint')}, node binary, {schema_fragment(NODE_COLUMNS[1:], 'bigint')}",
        )
    )
    heads_df = (
        shard_nodes_df.filter("is_head")
        .groupBy("segment", *NODE_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in SUM_COLUMNS))
    )
    heads_df = heads_df.withColumn(
        "n_leaves", F.expr("if(n_children = 0, 1L, n_leaves)")
    )
    return shard_nodes_df.filter("NOT is_head").select(heads_df.columns).union(heads_df)


def _link_segments(paths: DataFrame, container_turns: int) -> DataFrame:
    """Add ``stem`` and the ``DESCENDANT_COLUMNS`` to each segment.

    Each subtrie is attributed only to its minimum ``conv_id``, so every ancestor node counts it exactly once.
    """
    digests_df = (
        paths.selectExpr(*SEGMENT_KEYS, "unhex(sha2(path, 256))")
        .repartition("conv_id")
        .sortWithinPartitions(SEGMENT_KEYS)
    )
    prefixed_df = stage(
        paths.join(
            map_rows(
                digests_df,
                _compute_prefix_digests,
                f"{schema_fragment(SEGMENT_KEYS, 'bigint')}, stem binary",
            ),
            SEGMENT_KEYS,
        )
    )
    roots_df = _build_trie_nodes(
        prefixed_df.filter("segment > 0"), container_turns
    ).filter("depth = 0")
    later_segments_window = over(["conv_id"], ["segment DESC"], PRECEDING_ROWS_FRAME)
    descendants_df = (
        prefixed_df.select(SEGMENT_KEYS)
        .join(roots_df, SEGMENT_KEYS, "left")
        .selectExpr(
            *SEGMENT_KEYS,
            f"lag(n_children) {over(['conv_id'], ['segment DESC'])} AS more_children",
            f"sum(n_leaves - 1) {later_segments_window} AS more_leaves",
            f"sum(saved_tokens) {later_segments_window} AS more_saved",
        )
    )
    return stage(prefixed_df.join(descendants_df, SEGMENT_KEYS))


def _hash_id_lists(pieces: Iterable[tuple[bytes, str]]) -> Iterator[tuple[bytes, str]]:
    for node, group in itertools.groupby(pieces, lambda row: row[0]):
        digest = hashlib.sha256(next(group)[1].encode())
        for _, ids in group:
            digest.update(f",{ids}".encode())
        yield node, digest.hexdigest()


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct conversation prefix. The root is the empty prefix and has no text.

    ``nodes`` contains ``node``, a digest of the prefix that is stable across corpora with the same segment length;
    ``conv_id`` and ``n_convs``, the minimum id and count of conversations sharing the prefix; ``depth``;
    ``parent_conv_id``; and ``n_children``. Two columns aggregate the subtree, including the node itself: ``n_leaves``,
    the leaf count, and ``saved_tokens``, the tokens saved by storing each node's last turn once instead of once per
    conversation. ``ends`` maps every ``conv_id`` to its terminal ``node``.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def build(
        cls,
        turns_df: DataFrame,
        conversations_df: DataFrame | None = None,
        tokens: str = "octet_length(text)",
        container_turns: int = CONTAINER_TURNS,
        segment_turns: int = SEGMENT_TURNS,
    ) -> "PrefixTrie":
        """Build a trie from ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``).

        ``tokens`` is a SQL expression for the length of a turn. ``conversations_df`` may list additional ``conv_id``
        values; those without turns end at the root.

        Turns are equal when role and full text match, treating null as empty. They are sorted by ``turn``, nulls
        first, with ties broken by role and turn id. Duplicate rows count as separate turns. Rows with a null
        ``conv_id`` and extra columns are ignored, and empty input produces no nodes. Conversations can be any length;
        a single row stores at most ``segment_turns`` turns.
        """
        steps_df = _order_turns(turns_df, tokens).drop("text")
        long_convs_df = stage(
            steps_df.groupBy("conv_id").count().filter(f"count >= {segment_turns}")
        )
        if conversations_df is not None:
            conv_ids_df = conversations_df.selectExpr(
                "bigint(conv_id) AS conv_id"
            ).dropna()
            steps_df = steps_df.unionByName(conv_ids_df, allowMissingColumns=True)
        if long_convs_df.isEmpty():
            paths = _build_paths(steps_df.selectExpr("*", "0L AS segment")).withColumn(
                "stem", F.lit(b"")
            )
        else:
            paths = _link_segments(
                _build_paths(_assign_segments(steps_df, long_convs_df, segment_turns)),
                container_turns,
            )
        nodes_df = _build_trie_nodes(paths, container_turns).filter(
            "segment = 0 OR depth > 0"
        )
        terminal_node = F.expr(
            "max_by(unhex(sha2(stem || path, 256)), segment) AS node"
        )
        return cls(
            nodes_df.withColumn(
                "depth", F.expr(f"segment * {segment_turns} + depth")
            ).drop("segment"),
            paths.filter("segment = 0 OR size(tokens) > 0")
            .groupBy("conv_id")
            .agg(terminal_node),
        )

    def with_texts(self, turns_df: DataFrame) -> DataFrame:
        """Join each node to the ``role`` and ``text`` of its last turn, giving a prefix-deduplicated corpus."""
        ordered_turns = Ordered.by_range(
            _order_turns(turns_df, "0"), ["conv_id"], ["step"]
        )
        numbered_df = ordered_turns.numbered("depth").select(
            "conv_id", "depth", "step.role", "text"
        )
        return self.nodes.join(numbered_df, ["conv_id", "depth"], "left").select(
            *self.nodes.columns, "role", "text"
        )

    def with_end_digests(self) -> DataFrame:
        """Add ``ends_sha256`` to each node: the digest of the sorted, comma-separated conversation ids ending there.

        Ids are sorted and concatenated in parallel over small ranges. Only hashing a node's list is sequential, as
        SHA-256 requires, and it keeps one range in memory at a time.
        """
        id_ranges = self.ends.groupBy(
            "node", F.shiftright("conv_id", 12).alias("range")
        )
        chunks_df = id_ranges.agg(
            F.expr("array_join(sort_array(collect_list(conv_id)), ',') AS ids")
        )
        sorted_df = (
            chunks_df.repartition("node")
            .sortWithinPartitions("node", "range")
            .select("node", "ids")
        )
        digests_df = map_rows(
            sorted_df, _hash_id_lists, "node binary, ends_sha256 string"
        )
        return self.nodes.join(digests_df, "node", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )
