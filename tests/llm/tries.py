"""Brute-force reference implementation of a prefix trie."""

import hashlib
from collections import defaultdict


def build_expected_trie_rows(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Return one expected row per trie node.

    Each row holds the node's minimum conversation ID, its depth, the parent's minimum conversation ID,
    the member, child and leaf counts, the bytes saved, and a digest of the conversation IDs ending at the node.
    """
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts = defaultdict(int)
    saved_bytes = defaultdict(int)
    for node, conv_ids in members.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            saved_bytes[node[:depth]] += (
                (len(conv_ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    rows = []
    for node, conv_ids in members.items():
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        key_fields = conv_ids[0], len(node), members[node[:-1]][0] if node else None
        metrics = (
            len(conv_ids),
            len(children[node]),
            leaf_counts[node],
            saved_bytes[node],
        )
        rows.append(
            (*key_fields, *metrics, hashlib.sha256(terminal_ids.encode()).hexdigest())
        )
    return sorted(rows, key=lambda row: row[:2])


def collect_node_rows(nodes_df) -> list[tuple]:
    return sorted(map(tuple, nodes_df.drop("node").collect()), key=lambda row: row[:2])
