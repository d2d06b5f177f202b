"""Tests for the conversation prefix trie. All conversations are synthetic."""

import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foldwise.llm import jobs
from foldwise.llm.burst_trie import ID_BYTES, PrefixTrie, _burst_paths
from foldwise.llm.corpus import SCHEMAS
from foldwise.runtime import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.texts import read, add_conflicting_columns
from tests.llm.tries import collect_node_rows, build_expected_trie_rows


def table(spark, rows):
    df = add_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMAS["conversations"]).repartition(3)
    )
    return df.selectExpr("*", "1 AS step", "2 AS path", "3 AS node", "4 AS depth")


def make_turns_df(spark, conversations: dict):
    return table(
        spark,
        [
            (conv_id, i, *turn)
            for conv_id, turns in conversations.items()
            for i, turn in enumerate(turns)
        ],
    )


def make_branching_conversations() -> dict:
    """Generate conversations: a third identical, a third random, and a third branching off one at varying depths."""
    rng = random.Random(0)
    turn_pool = [("user", "a"), ("bot", "a"), ("user", "éé"), ("use", "ra")]
    base_turns = [("user", str(i)) for i in range(30)]
    conversations = [turn_pool[:3]] * 100 + [
        rng.choices(turn_pool, k=rng.randint(1, 6)) for _ in range(100)
    ]
    conversations += [
        base_turns[: rng.randint(1, 30)] + rng.choices(turn_pool, k=rng.randint(0, 2))
        for _ in range(100)
    ]
    return dict(zip(rng.sample(range(-9000, 9000), len(conversations)), conversations))


@pytest.mark.parametrize(
    ("container", "segment"),
    [(8, 4096), (100_000, 4096), (8, 3), (100_000, 1), (100_000, 10)],
)
def test_nodes_are_independent_of_container_and_segment_size(
    spark, scattered, container, segment
):
    conversations = make_branching_conversations()
    trie = PrefixTrie.build(
        make_turns_df(spark, conversations),
        container_turns=container,
        segment_turns=segment,
    )
    assert collect_node_rows(trie.with_end_digests()) == build_expected_trie_rows(
        conversations
    )
    end_depths_df = trie.ends.join(trie.nodes.select("node", "depth"), "node").select(
        "conv_id", "depth"
    )
    assert dict(end_depths_df.collect()) == {
        conv_id: len(turns) for conv_id, turns in conversations.items()
    }


def test_bursts_oversized_containers_with_multiple_suffixes(spark):
    words = ["0000" + format(number, "b") for number in range(100)]
    paths = ("".join(char * ID_BYTES for char in word).encode() for word in words)
    rows = [(i, path, [1] * (len(path) // ID_BYTES)) for i, path in enumerate(paths)]
    paths_df = create_small_dataframe(
        spark, rows, "conv_id bigint, path binary, tokens array<bigint>"
    )
    burst_df = _burst_paths(
        paths_df.selectExpr("*", "0L AS segment", "X'' AS stem"), 20
    )
    containers = burst_df.groupBy(
        F.expr(f"substring(path, 1, {ID_BYTES} * size(heads))")
    )
    sizes = [
        size
        for _, size in containers.agg(
            F.expr("sum(size(tokens) - size(heads) + 1)")
        ).collect()
    ]
    assert burst_df.count() == 100 and 10 < max(sizes) <= 20


def test_handles_edge_case_rows(spark):
    long_text = "é" * 2_000_000
    rows = [
        *[
            (1, 0, "user", long_text),
            (1, None, None, None),
            (2, 5, "", ""),
            (2, 7, "user", long_text),
            (2, 7, "user", long_text),
        ],
        *[
            (3, 0, "b", "tied"),
            (3, 0, "a", "tied"),
            (None, 0, "user", "nobody's"),
            (4, 0, "user", f"{long_text}!"),
        ],
    ]
    conv_ids_df = create_small_dataframe(
        spark, [(0,), (0,), (1,), (None,)], "conv_id bigint"
    )
    trie = PrefixTrie.build(table(spark, rows), conv_ids_df)
    assert collect_node_rows(trie.with_end_digests()) == build_expected_trie_rows(
        {
            0: [],
            1: [("", ""), ("user", long_text)],
            2: [("", ""), ("user", long_text), ("user", long_text)],
            3: [("a", "tied"), ("b", "tied")],
            4: [("user", f"{long_text}!")],
        }
    )


def test_very_long_conversation_forms_single_path(spark):
    turn_ids_df = spark.range(30_000).selectExpr(
        "explode(array(1L, 2L)) AS conv_id", "id AS turn"
    )
    turns_df = turn_ids_df.selectExpr("*", "'user' AS role", "'abc' AS text")
    nodes_df = PrefixTrie.build(turns_df, tokens="2").nodes
    assert nodes_df.selectExpr(
        "count(*)", "max(n_leaves)", "max(saved_tokens)"
    ).first() == (30_001, 1, 60_000)


def test_trie_without_turns_has_at_most_root_node(spark):
    assert PrefixTrie.build(table(spark, [])).with_end_digests().collect() == []
    trie = PrefixTrie.build(
        table(spark, []), create_small_dataframe(spark, [(10,), (9,)], "conv_id bigint")
    )
    assert collect_node_rows(trie.with_end_digests()) == build_expected_trie_rows(
        {9: [], 10: []}
    )


def test_job_matches_sql_on_tied_null_and_duplicate_turns(spark, tiny_dir, tmp_path):
    turns = read(tiny_dir, "conversations")
    (
        turns.loc[turns.turn < 2, "text"],
        turns.loc[::11, "role"],
        turns.loc[::7, "turn"],
    ) = ("héllo", None, 3)
    turns.iloc[[*turns.index, *turns.index[::13]]].to_parquet(
        tmp_path / "conversations.parquet"
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW conversations AS FROM '{tmp_path}/conversations.parquet'"
        )
        expected = pa.table(connection.sql(jobs.statement("conversation_trie")))
    assert_same_rows(
        jobs.conversation_trie(spark, str(tmp_path)).drop("node").toArrow(), expected
    )


def test_all_conversations_can_be_reconstructed_from_trie(spark, data_dir):
    nodes = {
        (row.conv_id, row.depth): row
        for row in jobs.conversation_trie(spark, data_dir).collect()
    }

    def rebuild_prefix(row) -> tuple:
        return (
            (
                *rebuild_prefix(nodes[row.parent_conv_id, row.depth - 1]),
                (row.role, row.text),
            )
            if row.depth
            else ()
        )

    grouped_turns = (
        read(data_dir, "conversations").sort_values("turn").groupby("conv_id")
    )
    conversations = [tuple(zip(group.role, group.text)) for _, group in grouped_turns]
    assert sorted(map(rebuild_prefix, nodes.values())) == sorted(
        {turns[:i] for turns in conversations for i in range(len(turns) + 1)}
    )
