import gc

import numpy as np
import pytest
from foldwise.models.shards import UPDATES_PER_CHECKPOINT, Shards, TrainingRows
from foldwise.roles import ColumnRoles

ROLES = ColumnRoles("id", ("x",), ("y",))


@pytest.fixture
def rows(spark):
    return TrainingRows(
        spark.range(2000).selectExpr("id", "double(id) AS x", "0.1D AS y"),
        ROLES,
        "id % 3",
    )


@pytest.mark.parametrize(("max_rows", "count"), [(2000, 2), (500, 4), (100, 24)])
def test_totals_are_independent_of_shard_count(rows, max_rows, count):
    with Shards(rows, items=4, max_rows=max_rows) as shards:
        totals = shards.total(
            lambda block, power: (block.x**power).sum(),
            [0, None, 1],
            lambda power, total: -total,
        )
        moments = shards.moments_by_group()[1]
    assert shards.count == count
    assert totals == [-2000, None, -1999000]
    assert moments.variance.tolist() == [pytest.approx(np.arange(1, 2000, 3).var()), 0]


def test_tasks_are_sized_by_bytes_and_tree_aggregated(rows, monkeypatch):
    monkeypatch.setattr("foldwise.models.shards.TASK_BYTES", 1000)
    with Shards(rows, items=1000, max_rows=20, few_partials=1) as shards:
        assert (shards.count, shards.holders) == (104, 32)
        assert shards.total(lambda block, _: block.x.sum(), [0]) == [1999000]


def test_task_loads_one_block_at_a_time_unless_partial_aggregates_are_larger(rows):
    def count_blocks_in_memory(block, _) -> int:
        return len({obj.shard for obj in gc.get_objects() if type(obj) is type(block)})

    with Shards(rows, items=1000, max_rows=250) as shards:
        items = [0, *[None] * shards.lanes]
        assert shards.total(count_blocks_in_memory, items, merge=max)[0] == 1
        assert (
            shards.total(count_blocks_in_memory, items, merge=max, size=1 << 20)[0]
            == shards.count // shards.holders
            > 1
        )


def test_updated_state_survives_executor_loss_before_and_after_checkpoint(
    rows, lose_executors
):
    with Shards(rows, items=2, max_rows=1000) as shards:
        shards.update(lambda block, factor: block.x * factor, [2, 3])
        for num_updates in range(1, UPDATES_PER_CHECKPOINT + 2):
            shards.update(lambda block, increment: block.state + increment, [None, 1])
            lose_executors()
            assert shards.total(lambda block, _: block.state.sum(), [0, 0]) == [
                2 * 1999000,
                3 * 1999000 + num_updates * 2000,
            ]


def test_rejects_non_finite_rows(spark):
    rows = TrainingRows(
        spark.range(3).selectExpr("id", "double('nan') AS x", "0D AS y"), ROLES
    )
    with Shards(rows) as shards, pytest.raises(Exception, match="must be set aside"):
        shards.moments_by_group()


def test_spread_layout_gives_same_totals_without_replication(rows, monkeypatch):
    monkeypatch.setattr("foldwise.models.shards.SPREAD_ROWS", 1)
    with Shards(rows, items=6, max_rows=10, spread=True) as shards:
        assert shards.total(
            lambda block, power: (block.x**power).sum(), [0, None, 1]
        ) == [2000, None, 1999000]
    assert shards.lanes == 1
