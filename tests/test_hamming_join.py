import itertools

import numpy as np
import pandas as pd
import pytest

from foldwise.operators.encoding import QuantileCodes
from foldwise.operators.hamming_join import HammingJoin, build_multi_indexes
from foldwise.runtime import create_small_dataframe


def coded(spark, codes: np.ndarray):
    return spark.createDataFrame(
        pd.DataFrame(codes).add_prefix("a").reset_index(names="case")
    )


def brute_force_neighbours(
    queries: np.ndarray, points: np.ndarray, k: int
) -> list[tuple]:
    distances = (queries[:, None] != points).sum(axis=2)
    return [
        (query_id, rank, point_id, distances[query_id, point_id])
        for query_id, order in enumerate(distances.argsort(axis=1, kind="stable"))
        for rank, point_id in enumerate(order[:k], start=1)
    ]


def test_neighbours_are_exact_in_large_pattern_space(spark, scattered, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = np.random.default_rng(0)

    def generate_codes(num_rows: int) -> np.ndarray:
        """Generate skewed rows: about a third each are all-zero, mostly zero and uniformly random."""
        mutation_mask = rng.random((num_rows, 12)) < rng.choice(
            [0, 0.25, 1], (num_rows, 1)
        )
        return mutation_mask * rng.integers(4, size=(num_rows, 12))

    queries = np.vstack([generate_codes(150), np.full(12, 9), [*[9] * 11, 3]])
    points = generate_codes(1500)
    join = HammingJoin([f"a{i}" for i in range(12)], k=6, block_rows=100)
    result = join.between(coded(spark, queries), coded(spark, points), "case").collect()
    assert sorted(result) == brute_force_neighbours(queries, points, 6)


def test_join_handles_strings_and_nulls_and_returns_all_points_when_fewer_than_k(spark):
    schema = "id int, colour string, `the size` int"
    points = create_small_dataframe(
        spark, [(5, "red", 1), (3, None, 2), (4, "blue", None), (1, "red", 1)], schema
    )
    queries = create_small_dataframe(spark, [(1, None, 1), (2, "green", 7)], schema)
    result = sorted(
        HammingJoin(["colour", "the size"], k=9)
        .between(queries, points, "id")
        .collect()
    )
    assert [row[2:] for row in result] == [
        (1, 1),
        (3, 1),
        (5, 1),
        (4, 2),
        (1, 2),
        (3, 2),
        (4, 2),
        (5, 2),
    ]


@pytest.mark.parametrize("width", [1, 2, 3, 5, 6, 7, 12, 13])
def test_multi_index_covers_all_mismatches_within_search_radius(width):
    indexes = build_multi_indexes(width)
    assert [index.reach for index in indexes] == sorted(
        {width - 1, *(index.reach for index in indexes)}
    )
    for index in indexes:
        for mismatches in itertools.combinations(range(width), index.reach):
            assert (
                index.parts - len({position % index.parts for position in mismatches})
                >= index.agreeing
            )


def test_quantile_codes_bin_by_fraction_of_strictly_smaller_values(spark):
    train_values = np.round(np.random.default_rng(0).exponential(size=3001), 2).clip(
        0.4
    )
    encoder = QuantileCodes.learn(
        spark.createDataFrame(pd.DataFrame({"v": train_values, "none": np.nan})),
        ["v", "none"],
        8,
    )
    values = np.append(np.unique(train_values), [-1, 0.405, 99])
    result = encoder.transform(
        spark.createDataFrame(pd.DataFrame({"v": [*values, np.inf], "none": 1.0}))
    ).collect()
    expected = [min(7, 8 * (train_values < value).sum() // 3001) for value in values]
    assert result == [(code, None) for code in (*expected, None)]
