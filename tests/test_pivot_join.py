import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.operators.pivot_join import PivotCells, PivotJoin
from tests import brute_force


def make_clustered_points(
    num_points: int, num_clusters: int, num_dims: int = 64
) -> np.ndarray:
    rng = np.random.default_rng(num_points)
    return rng.normal(0, 2, (num_clusters, num_dims))[
        np.arange(num_points) % num_clusters
    ] + rng.normal(0, 1, (num_points, num_dims))


def build_cells_with_stats(
    points: np.ndarray, power: float, num_pivots: int
) -> PivotCells:
    cells = PivotCells(points[::3], np.ones(points.shape[1]), power, num_pivots)
    for cell, margins in cells.margins_of(points):
        cells.margins[:, cell] = np.minimum(cells.margins[:, cell], margins)
    return cells


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    size=st.integers(1, 150),
    width=st.integers(1, 20),
    power=st.sampled_from([1, 2, 3, np.inf]),
    decimals=st.integers(0, 2),
    spike=st.sampled_from([1, 1e3, 1e30]),
)
def test_cells_with_a_point_within_radius_are_never_pruned(
    size, width, power, decimals, spike
):
    rng = np.random.default_rng([size, width])
    points, queries = (
        rng.normal(1e6, 2, (count, width)).round(decimals) for count in (size, 30)
    )
    points[0, 0] *= spike
    distances = np.linalg.norm(queries[:, None] - points, ord=power, axis=2)
    radius = np.sort(distances, axis=1)[:, min(3, size - 1)]
    cells = build_cells_with_stats(points, power, 12)
    radius[0] = np.inf
    query_indices, point_indices = np.nonzero(distances <= radius[:, None])
    assert set(zip(query_indices, cells.home(points)[point_indices])) <= set(
        zip(*cells.within(queries, radius))
    )


def test_pruning_skips_most_points_in_high_dimensional_clusters():
    points = make_clustered_points(4000, 20)
    cells = build_cells_with_stats(points, 2, 40)
    radius = brute_force.nearest(points[:100], points, 6)[1][:, -1]
    _, visited_cells = cells.within(points[:100], radius)
    assert np.bincount(cells.home(points))[visited_cells].sum() < 0.15 * 100 * len(
        points
    )


@pytest.mark.parametrize(("metric", "power"), [("euclidean", 2), ("manhattan", 1)])
def test_join_matches_brute_force_with_duplicate_vectors(
    spark, scattered, metric, power
):
    vectors = make_clustered_points(450, 7)
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
    )
    join = PivotJoin(
        5, [1.0] * 64, metric, broadcast_bytes=0, block_rows=40, max_pivots=8
    )
    result = join.within(df).toPandas().sort_values(["id", "place"])
    nearest_ids, _ = brute_force.nearest(vectors, vectors, 6, power=power)
    assert result.neighbour_id.tolist() == [
        neighbour
        for i, ids in enumerate(nearest_ids)
        for neighbour in ids[ids != i][:5]
    ]


@pytest.mark.parametrize("size", [0, 1, 3])
def test_join_returns_all_pairs_with_fewer_than_k_rows(spark, size):
    df = spark.range(size).selectExpr("id", "array(sin(id), cos(id)) AS vector")
    result = PivotJoin(5, [1.0, 1.0], broadcast_bytes=0).within(df).collect()
    assert {(row.id, row.neighbour_id) for row in result} == {
        (a, b) for a, b in np.ndindex(size, size) if a != b
    }
