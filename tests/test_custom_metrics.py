import numpy as np

from foldwise.operators import quantiles
from foldwise.plans.custom_search import METRICS
from tests.tables import P, Y


def test_median_error_is_exact_without_full_sort(spark, monkeypatch):
    def spy_ranked(df, keys):
        sorted_counts.append(df.distinct().count())
        return original_ranked(df, keys)

    original_ranked = quantiles._ranked
    sorted_counts = []
    keys = ["transform", "held_out"]
    monkeypatch.setattr(quantiles, "_ranked", spy_ranked)
    key_exprs = "if(id % 2 = 0, 'log', 'root') AS transform", "id % 5 = 0 AS held_out"
    scored_df = spark.range(20_001).selectExpr(
        *key_exprs, "exp(sin(id)) AS y1", *(f"0D AS {name}" for name in Y[1:] + P)
    )
    result = (
        METRICS["median_error"].measure(scored_df, keys).toPandas().sort_values(keys)
    )
    np.testing.assert_allclose(
        result["median"], scored_df.toPandas().groupby(keys).y1.median(), rtol=1e-14
    )
    assert sorted_counts[0] < 2000
