import numpy as np
import pandas as pd
import pytest
from foldwise.operators.joins import skew_join, broadcast_if_small
from foldwise.operators.ordering import SLICE, Ordered, top_per_group
from foldwise.operators.quantiles import column_quartiles
from tests.comparing import get_executed_plan


@pytest.fixture
def skewed(spark):
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 = 0 THEN NULL ELSE id % 50 END AS key"
    )
    return spark.range(3000, numPartitions=8).selectExpr(
        "id", key_expr, "bigint(hash(id) % 100) AS value"
    )


def test_running_totals_span_range_partitions_of_hot_key(scattered, skewed):
    ordered = Ordered.by_range(skewed, ["key"], ["id"])
    result = (
        ordered.adjacent("value")
        .running({"upto": "value"}, {"total": "value"})
        .frame.toPandas()
    )
    result = result.sort_values("id")
    groups = result.groupby("key", dropna=False).value
    assert result[result.key == 0][SLICE].nunique() >= 4
    assert result.upto.tolist() == groups.cumsum().tolist()
    assert result.total.tolist() == groups.transform("sum").tolist()
    np.testing.assert_array_equal(
        result[["previous", "next"]].T, [groups.shift(1), groups.shift(-1)]
    )


def test_row_numbers_are_stable_after_executor_loss(scattered, skewed, lose_executors):
    numbered_df = Ordered.by_range(skewed, [], ["id"]).numbered("number")
    for _ in range(2):
        assert all(row.number == row.id + 1 for row in numbered_df.collect())
        lose_executors()


def test_top_per_group_applies_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_executed_plan(
        top_per_group(skewed, ["key"], ["value", "id"], 3)
    )


def test_skew_join_splits_hot_key_when_group_stats_cannot_be_broadcast(
    configure, skewed
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = skew_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(joined_df)
    assert joined_df.count() == 3000


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (4000, "SortMergeJoin")]
)
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, configure, skewed, limit, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = spark.range(50).selectExpr("id AS key", "repeat('x', 100) AS note")
    assert join in get_executed_plan(
        skew_join(skewed, broadcast_if_small(lookup_df, limit), ["key"])
    )


def test_column_quartiles_are_exact_for_any_length_and_ties(spark, scattered):
    rng = np.random.default_rng(0)
    columns = [rng.normal(size=size) for size in (1, 2, 3, 4, 5, 11, 499, 502, 20_002)]
    columns += [
        np.zeros(50),
        np.maximum(rng.normal(size=9001), 0),
        np.repeat([0.0, 1.0], 4000),
    ]
    values = pd.concat(
        pd.DataFrame({"column": i, "value": column}) for i, column in enumerate(columns)
    )
    result = column_quartiles(
        spark.createDataFrame(values, "column int, value double")
    ).toPandas()
    expected = [np.quantile(column, [0.25, 0.5, 0.75]) for column in columns]
    np.testing.assert_allclose(
        result.sort_values("column")[["q1", "median", "q3"]], expected, rtol=1e-12
    )
