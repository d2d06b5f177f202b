import json

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from foldwise.models.metric_search import Metric
from foldwise.plans import custom_search, saved_models
from foldwise.sources.outputs import Output
from foldwise.sources.tables import read_valid_samples
from tests import brute_force, tables
from tests.tables import P, X, Y

TRANSFORMS = {
    "log": np.log1p,
    "root": np.sqrt,
    "reciprocal": lambda value: 1 / (value + 1e-6),
    "none": None,
}
METRICS = {
    "mee": brute_force.mee,
    "median_error": lambda predicted, actual: np.median(
        np.linalg.norm(predicted - actual, axis=1)
    ),
    "r2": brute_force.r2,
    "close": lambda predicted, actual: np.mean(np.abs(predicted - actual)[:, 0] < 5),
}
# The four model families, with a reduced tree count for the tree ensembles.
SMALL_FAMILIES = {
    family: (estimator_cls, setting | ({"trees": 3} if "trees" in setting else {}))
    for family, (estimator_cls, setting) in saved_models.FAMILIES.items()
}


def ridge_score(train_df: pd.DataFrame, holdout_df: pd.DataFrame, trial) -> float:
    def build_features(df):
        transform_fn = TRANSFORMS[trial["transform"]]
        return (
            np.where(train_df[X].min() >= 0, transform_fn(df[X].clip(0)), df[X])
            if transform_fn
            else df[X]
        )

    standardise = brute_force.fit_standardiser(build_features(train_df))
    weights = brute_force.fit_ridge_weights(
        standardise(build_features(train_df)), train_df[Y], trial.alpha
    )
    predicted = (
        standardise(build_features(holdout_df)) @ weights
        + train_df[Y].mean().to_numpy()
    )
    return METRICS[trial.metric](predicted, holdout_df[Y].to_numpy())


def assert_matches_brute_force_search(
    result, data_dir: str, maximised_metric: str
) -> None:
    df = tables.samples(data_dir)
    train_df = df[~df.test]
    for trial in result:
        fold_scores = [
            ridge_score(train_df.drop(fold_df.index), fold_df, trial)
            for _, fold_df in train_df.groupby("fold")
        ]
        cv_scores = [other.cv_score for other in result if other.metric == trial.metric]
        assert trial.cv_score == pytest.approx(np.mean(fold_scores))
        assert (
            sum(other.chosen for other in result if other.metric == trial.metric) == 1
        )
        if trial.chosen:
            assert trial.cv_score == pytest.approx(
                (max if trial.metric == maximised_metric else min)(cv_scores)
            )
            assert trial.test_score == pytest.approx(
                ridge_score(train_df, df[df.test], trial)
            )
        else:
            assert trial.test_score is None


def test_search_selects_best_trial_per_metric(spark, tiny_dir):
    result = custom_search.custom_metric_transform_search(spark, tiny_dir).collect()
    assert len(result) == 27
    assert_matches_brute_force_search(result, tiny_dir, "r2")


def test_search_accepts_custom_transform_and_metric(spark, tiny_dir):
    def compute_hit_rate(scored_df, keys):
        return (
            scored_df.selectExpr(*keys, "int(abs(p1 - y1) < 5) AS hit")
            .groupBy(*keys)
            .avg("hit")
        )

    transforms = {"none": lambda train_df: lambda df: df}
    metrics = {"close": Metric(compute_hit_rate, larger_is_better=True)}
    result = custom_search.custom_metric_transform_search(
        spark, tiny_dir, None, transforms, metrics, [1e6, 1.0]
    )
    assert_matches_brute_force_search(result.collect(), tiny_dir, "close")


def test_loaded_models_match_in_memory_models_on_raw_files(spark, tiny_dir, tmp_path):
    input_df = tables.samples(tiny_dir)[:5]
    train_df = read_valid_samples(spark, tiny_dir)
    models_dir = tmp_path / "models"
    result = saved_models.saved_nonlinear_file_scoring(
        spark, tiny_dir, tmp_path, families=SMALL_FAMILIES
    )
    assert (
        result.count() == 4 * (tables.read(tiny_dir, "numeric_lines").line_no > 7).sum()
    )

    # Synthetic input file: two header lines that look like records, five valid records and three invalid lines.
    records = [
        ",".join(map(str, row))
        for row in input_df[["sample_id", *X, *Y]].itertuples(index=False)
    ]
    (tmp_path / "raw").mkdir()
    lines = [*records[:2], *records, "", f"{records[0]} # note", "1" + ",nan" * 16]
    (tmp_path / "raw" / "a.csv").write_text("\n".join(lines))
    output = Output(spark, tmp_path / "later")
    scored_df = saved_models.score_files(
        str(tmp_path / "raw"), Output(spark, models_dir), output, skip=2
    ).toPandas()
    assert sorted(pd.read_parquet(output.current().path("quarantine")).line_no) == [
        8,
        9,
        10,
    ]
    for family, family_df in scored_df.sort_values("line_no").groupby("family"):
        estimator_cls, setting = SMALL_FAMILIES[family]
        model = estimator_cls(
            idCol="sample_id", inputCols=X, targetCols=Y, outputCols=P, setting=setting
        ).fit(train_df)
        expected = model.transform(spark.createDataFrame(input_df)).toPandas()[P]
        np.testing.assert_allclose(family_df[P][:5], expected)
        np.testing.assert_allclose(
            family_df.error[:5],
            np.linalg.norm(expected - input_df[Y].to_numpy(), axis=1),
        )
        assert len(family_df) == 8 and family_df[["sample_id", *P, "error"]][
            5:
        ].isna().all(axis=None)
        (loaded_model,) = PipelineModel.load(
            Output(spark, models_dir).current().path(family)
        ).stages
        assert (
            json.loads(loaded_model.getOrDefault("settings"))[estimator_cls.__name__][
                "setting"
            ]
            == setting
        )
