import numpy as np
import pytest

from foldwise.llm import jobs
from foldwise.llm.vantage_trees import TreeSearch, VantageIndex, build_tree_layout
from tests.llm.texts import read, add_conflicting_columns


def table(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    )


def brute_force_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        candidate_ids = (
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(vectors[query_id])
        )
        ranked = sorted(
            (-np.cumsum(np.multiply(vectors[query_id], vectors[vec_id]))[-1], vec_id)
            for vec_id in candidate_ids
        )
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def test_unrelaxed_search_is_exact_with_ties_duplicates_and_unequal_norms(
    spark, scattered
):
    rng = np.random.default_rng(0)
    random_points = rng.normal(size=(300, 3)) * rng.lognormal(size=(300, 1))
    points = np.vstack([random_points, rng.integers(1, 4, (300, 3))])
    points[::3] = [9, 9, 9]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, list(vectors.items()))
    neighbours_df = VantageIndex.build(vectors_df, shard_size=200, leaf_size=4).search(
        vectors_df.filter("vec_id % 5 = 0"), 7, block_size=50
    )
    assert sorted(map(tuple, neighbours_df.collect())) == brute_force_neighbours(
        vectors, range(0, 600, 5), 7
    )


def test_larger_relax_factor_trades_recall_for_fewer_comparisons():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(8000, 8))
    queries = rng.normal(size=(100, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    order, radii = build_tree_layout(vectors, 16)
    exact_neighbours = np.argsort(-queries @ vectors[order].T)[:, :10]
    comparison_rates = []
    recall = []
    for relax in (1, 2, 8):
        search = TreeSearch(vectors[order], radii, order, 16, relax)
        neighbours, _ = search.run(queries, 10)
        comparison_rates.append(search.compared / (8000 * 100))
        recall.append(
            np.mean(
                [
                    np.isin(expected, actual)
                    for expected, actual in zip(exact_neighbours, neighbours)
                ]
            )
        )
    assert 1 > comparison_rates[0] > 2 * comparison_rates[1] > 4 * comparison_rates[2]
    assert 1 == recall[0] > recall[1] > 0.9 > recall[2]


def test_ignores_invalid_vectors(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [-1.0, 2.0],
        3: [1e-170, 1e-170],
        4: [1.0, 1.0, 1.0],
        5: [2.0, 0.0, 0.0],
        6: [1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    vectors_df = table(
        spark,
        [
            *valid_vectors.items(),
            (1, [1.0, 0.0]),
            (2, [5.0, 5.0]),
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    assert sorted(
        map(tuple, VantageIndex.build(vectors_df).search(vectors_df, 20).collect())
    ) == brute_force_neighbours(valid_vectors, valid_vectors, 20)


def test_empty_index_returns_no_neighbours(spark):
    index = VantageIndex.build(table(spark, []))
    assert index.search(table(spark, [(1, [1.0])]), 3).collect() == []
    with pytest.raises(ValueError, match="relax"):
        index.search(table(spark, []), 3, relax=0.5)


def test_nearest_embeddings_meets_recall_threshold(spark, data_dir):
    vectors = {
        row.vec_id: row.embedding.astype(float)
        for row in read(data_dir, "embeddings").itertuples()
    }
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = {
        (query_id, neighbour_id, score)
        for query_id, _, neighbour_id, score in jobs.nearest_embeddings(
            spark, data_dir
        ).collect()
    }
    assert len(actual) == len(expected)
    assert (
        np.mean(
            [
                (query_id, neighbour_id, score) in actual
                for query_id, _, neighbour_id, score in expected
            ]
        )
        >= 0.95
    )
