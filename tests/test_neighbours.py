import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings
from foldwise.operators import neighbours
from foldwise.operators.neighbours import NeighbourJoin, NeighbourLists, as_vectors
from tests import brute_force, tables
from tests.tables import X

MINKOWSKI_POWERS = {"euclidean": 2, "manhattan": 1}
PARTITIONED_JOIN_OPTIONS = {"broadcast_bytes": 0, "block_rows": 25}


@pytest.mark.parametrize("metric", MINKOWSKI_POWERS)
def test_partitioned_join_matches_brute_force_on_skewed_data(
    spark, scattered, awkward_dir, metric
):
    points = tables.samples(awkward_dir)
    queries = tables.samples(awkward_dir, "blind_samples")
    scale = brute_force.compute_feature_ranges(points[X])
    inputs = (
        as_vectors(spark.createDataFrame(df), "sample_id", X)
        for df in (queries, points)
    )
    result = (
        NeighbourJoin(7, scale, metric, **PARTITIONED_JOIN_OPTIONS)
        .between(*inputs)
        .toPandas()
        .sort_values(["id", "place"])
    )
    indices, distances = brute_force.nearest(
        queries[X], points[X], 7, scale, MINKOWSKI_POWERS[metric]
    )
    assert (
        result.neighbour_id.tolist()
        == points.sample_id.to_numpy()[indices].ravel().tolist()
    )
    np.testing.assert_allclose(result.distance, distances.ravel())


@pytest.mark.parametrize(("queries", "points"), [(0, 5), (5, 0), (5, 1), (3, 40)])
def test_partitioned_join_returns_all_points_when_fewer_than_k(spark, queries, points):
    columns = ("id", "array(sin(id)) AS vector", "'note' AS note")
    inputs = (spark.range(size).selectExpr(*columns) for size in (queries, points))
    result = NeighbourJoin(50, [1.0], block_rows=4).between(*inputs).collect()
    assert sorted((row.id, row.neighbour_id) for row in result) == list(
        np.ndindex(queries, points)
    )
    assert all(row.note == row.neighbour_note == "note" for row in result)


def test_neighbour_lists_contain_nearest_points_in_fewer_rows_than_pairs(
    spark, scattered
):
    df = spark.range(1500).selectExpr("id", "array(sin(id), cos(3 * id)) AS vector")
    lists_df = (
        NeighbourLists(20, [1.0, 1.0], broadcast_bytes=0).between(df, df).toPandas()
    )
    pairs_df = lists_df.explode(["neighbour_id", "distance"]).sort_values(
        ["id", "distance", "neighbour_id"]
    )
    vectors = np.array([row.vector for row in df.collect()])
    expected, _ = brute_force.nearest(vectors, vectors, 20)
    assert (
        pairs_df.groupby("id").head(20).neighbour_id.tolist()
        == expected.ravel().tolist()
        and len(lists_df) < 5 * 1500
    )


def test_approximate_join_result_is_independent_of_broadcast_threshold(spark, tiny_dir):
    points = tables.samples(tiny_dir)
    queries = tables.samples(tiny_dir, "blind_samples")
    inputs = [
        as_vectors(spark.createDataFrame(df), "sample_id", X)
        for df in (queries, points)
    ]
    scale = brute_force.compute_feature_ranges(points[X])
    joins = (
        NeighbourJoin(4, scale, reach=0.3, broadcast_bytes=threshold)
        for threshold in (0, 1 << 30)
    )
    partitioned_rows, broadcast_enabled_rows = (
        sorted(join.between(*inputs).collect()) for join in joins
    )
    assert partitioned_rows == broadcast_enabled_rows


def test_partitioned_join_does_not_chain_python_workers_within_a_task(
    spark, monkeypatch
):
    def spy_stage(df):
        map_in_arrow_counts.append(
            df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")
        )
        return original_stage(df)

    original_stage = neighbours.stage
    map_in_arrow_counts = []
    monkeypatch.setattr(neighbours, "stage", spy_stage)
    pairs_df = NeighbourJoin(1, [1.0], **PARTITIONED_JOIN_OPTIONS).within(
        spark.range(60).selectExpr("id", "array(pow(id, 2)) AS vector")
    )
    assert sorted(pairs_df.select("id", "neighbour_id").collect()) == [
        (i, abs(i - 1)) for i in range(60)
    ]
    assert max(map_in_arrow_counts) == 1
