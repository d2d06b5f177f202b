import gc

import pytest

from foldwise.operators import partials
from foldwise.runtime import freeze_worker_gc


@pytest.mark.parametrize("width", ["8", "2000"])
def test_tree_aggregate_bounds_collected_states_for_any_partition_count(
    spark, configure, monkeypatch, width
):
    original_collect = partials.collect_merged
    state_counts = []

    def count_and_collect(states, merge):
        state_counts.append(states.count())
        return original_collect(states, merge)

    configure({"spark.sql.shuffle.partitions": width})
    monkeypatch.setattr(partials, "collect_merged", count_and_collect)
    df = spark.range(1000, numPartitions=2 * partials.FAN_IN)
    assert partials.tree_aggregate(
        df, lambda batch: [(7, sum(batch["id"].to_pylist()))]
    ) == {7: 499500}
    assert max(state_counts) <= partials.FAN_IN


def test_worker_gc_is_frozen_only_once(spark):
    def check_second_freeze_is_noop(_):
        freeze_worker_gc()
        created_after_freeze = []
        freeze_worker_gc()
        return gc.get_freeze_count() > 0 and any(
            tracked is created_after_freeze for tracked in gc.get_objects()
        )

    assert partials.map_on_executors(spark, check_second_freeze_is_noop, [0]) == [True]
