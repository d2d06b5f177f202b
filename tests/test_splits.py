import math

import numpy as np
import pandas as pd

from foldwise.operators import splits


def test_shuffle_depends_on_seed_but_not_partitioning(spark):
    def collect_shuffled(num_partitions, seed):
        return sorted(
            splits.shuffle(
                spark.range(200).repartition(num_partitions), "id", seed
            ).collect()
        )

    assert collect_shuffled(1, 42) == collect_shuffled(7, 42) != collect_shuffled(7, 43)


def test_stratified_quotas_use_largest_remainder_and_break_ties_by_smaller_label(spark):
    class_sizes = {
        ("even", 0): 62,
        ("even", 1): 62,
        ("rare", -1): 1,
        ("rare", 3): 7,
        ("rare", 9): 3,
        ("single", 1): 1,
    }
    row_keys = [key for key, size in class_sizes.items() for _ in range(size)]
    df = spark.createDataFrame(
        [(i, *key) for i, key in enumerate(row_keys)], ["id", "problem", "label"]
    )
    result = (
        splits.ExactSplit.stratified(df, "id", ["problem"], "label")
        .assign(df)
        .toPandas()
    )
    by_class = result.assign(held=result.split == "validation").groupby(
        ["problem", "label"]
    )
    assert (
        by_class.held.sum().tolist()
        == by_class.quota.max().tolist()
        == [13, 12, 0, 2, 1, 1]
    )


def test_fewer_rows_than_folds_fill_the_first_folds(spark):
    assert sorted(
        row.fold for row in splits.consecutive_folds(spark.range(3), "id").collect()
    ) == [0, 1, 2]
