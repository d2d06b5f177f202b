import numpy as np
import pandas as pd
import pytest

from foldwise.operators.information import (
    compute_binned_mutual_information,
    digamma,
    mutual_information,
)
from foldwise.plans import profiles
from foldwise.sources.outputs import Output
from tests import brute_force, tables
from tests.tables import X, Y


def harmonic_digamma(counts):
    return (
        np.append(0, np.cumsum(1 / np.arange(1, np.max(counts))))[
            np.asarray(counts) - 1
        ]
        - np.euler_gamma
    )


def kraskov(points: np.ndarray) -> float:
    points = points[np.isfinite(points).all(axis=1)]
    distances = np.array(
        [np.abs(values[:, None] - values) / values.std() for values in points.T]
    )
    distances[:, range(len(points)), range(len(points))] = np.inf
    radius = np.partition(distances.max(axis=0), 2, axis=1)[:, [2]]
    marginals = (
        harmonic_digamma((distances < radius).sum(axis=2) + 1).sum(axis=0).mean()
    )
    return max(0, harmonic_digamma([len(points), 3]).sum() - marginals)


def compute_explained_variance_ratios(data_dir: str) -> np.ndarray:
    features = tables.samples(data_dir, finite=X)[X]
    variances = (
        np.linalg.svd(
            brute_force.fit_standardiser(features)(features), compute_uv=False
        )
        ** 2
    )
    return variances / variances.sum()


def test_digamma_matches_harmonic_number_formula():
    counts = np.arange(1, 500)
    np.testing.assert_allclose(digamma(counts), harmonic_digamma(counts), atol=1e-8)


@pytest.mark.parametrize("block_rows", [1 << 17, 200])
def test_mutual_information_matches_reference_with_ties_and_skew(
    spark, awkward_dir, block_rows
):
    samples = tables.samples(awkward_dir, finite=[])
    samples.loc[samples.x1 == 1.5, "y2"] = 0.0
    result = mutual_information(
        spark.createDataFrame(samples), ["x1", "x8", "x10"], ["y1", "y2"], 3, block_rows
    )
    for row in result.collect():
        expected = kraskov(samples[[row.input_name, row.target]].to_numpy())
        assert row.mi == pytest.approx(expected, abs=1e-6)


def test_mutual_information_batches_column_pairs_and_cleans_up_staged_points(
    spark, monkeypatch, scratch_bytes
):
    monkeypatch.setattr("foldwise.operators.kraskov.POINTS_AT_ONCE", 4000)
    signal, noise = np.random.default_rng(1).normal(size=(2, 2000))
    mostly_missing = np.where(np.arange(2000) < 9, signal, np.nan)
    samples = pd.DataFrame(
        {
            "hot": np.maximum(signal, 0),
            "steps": signal.round(),
            "rare": mostly_missing,
            "y": signal + 0.3 * noise,
        }
    )
    result = mutual_information(
        spark.createDataFrame(samples), ["hot", "steps", "rare"], ["y"], 3, 300
    ).collect()
    expected = [kraskov(samples[[row.input_name, "y"]].to_numpy()) for row in result]
    assert len(result) == 3 and [row.mi for row in result] == pytest.approx(
        expected, abs=1e-6
    )
    assert scratch_bytes() < samples.to_numpy().nbytes / 4


def test_binned_mutual_information_approximates_analytical_values(spark):
    signal, noise, unrelated = np.random.default_rng(0).normal(size=(3, 8000))
    features = pd.DataFrame(
        {
            "linked": np.exp(0.8 * signal + 0.6 * noise),
            "apart": unrelated,
            "flat": 1.0,
            "none": np.nan,
        }
    )
    df = spark.createDataFrame(features.assign(target=signal))
    result = (
        compute_binned_mutual_information(df, list(features.columns), ["target"])
        .toPandas()
        .set_index("input_name")
    )
    dependent, independent, constant, missing = result.loc[
        features.columns
    ].itertuples()
    assert dependent.bins == 20 and dependent.binned_mi == pytest.approx(
        -np.log(0.6), abs=0.04
    )
    assert independent.binned_mi < 0.005 and independent.plug_in_mi == pytest.approx(
        19**2 / (2 * 8000), rel=0.25
    )
    assert (constant.n, constant.binned_mi, missing.n) == (
        8000,
        pytest.approx(0),
        0,
    ) and np.isnan(missing.binned_mi)


def test_mutual_information_is_zero_for_constant_column_and_null_for_too_few_rows(
    spark,
):
    samples = pd.DataFrame(
        {"constant": 0.1, "few": [1, 2, 3, np.nan, np.inf], "target": np.arange(5.0)}
    )
    result = mutual_information(
        spark.createDataFrame(samples), ["constant", "few"], ["target"]
    ).collect()
    assert [(row.n, row.mi) for row in result] == [(5, 0.0), (3, None)]


def test_column_density_approximates_exact_kde(spark, scattered, awkward_dir):
    samples = tables.read(awkward_dir, "labelled_samples")
    result = profiles.column_density(spark, awkward_dir).toPandas()
    assert set(result.column_name) == set(X + Y) - {"x4"}
    for name, curve in result.sort_values("point").groupby("column_name"):
        values = samples[name][np.isfinite(samples[name])].to_numpy()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(values.min(), values.max(), 200)
        exact = (
            np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
            / bandwidth
            / np.sqrt(2 * np.pi)
        )
        np.testing.assert_allclose(curve.x, grid, atol=1e-9)
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(curve.density, exact, atol=0.002 * exact.max())


def test_approximate_quartiles_stay_within_rank_error_bound(spark, awkward_dir):
    result = profiles.approx_column_quartiles(spark, awkward_dir).collect()
    assert len(result) == 3 * (16 + 12)
    for row in result:
        values = tables.read(awkward_dir, f"{row.source}_samples")[row.column_name]
        values = values[np.isfinite(values)]
        assert row.n == len(values)
        assert (values < row.estimate).sum() <= (row.percent / 100 + 0.001) * row.n + 1
        assert (values <= row.estimate).sum() >= (row.percent / 100 - 0.001) * row.n - 1


def test_pca_spectrum_matches_svd(spark, awkward_dir):
    result = profiles.pca_spectrum(spark, awkward_dir).toPandas()
    ratios = compute_explained_variance_ratios(awkward_dir)
    np.testing.assert_allclose(
        result[["share", "cumulative"]].T, [ratios, ratios.cumsum()], atol=1e-10
    )
    assert set(result.dims_90) == {(ratios.cumsum() < 0.9).sum() + 1}


def test_dataset_study_returns_diagnostics_and_writes_all_profiles(
    spark, awkward_dir, tmp_path
):
    (result,) = profiles.numeric_dataset_study(spark, awkward_dir, tmp_path).collect()
    samples = tables.read(awkward_dir, "labelled_samples").replace(
        [np.inf, -np.inf], np.nan
    )
    num_redundant_pairs = np.triu(
        samples[X].drop(columns="x4").corr().abs() > 0.85, 1
    ).sum()
    dims_90 = (compute_explained_variance_ratios(awkward_dir).cumsum() < 0.9).sum() + 1
    counts = (
        len(samples),
        12,
        4,
        samples.sample_id.duplicated().sum(),
        samples.isna().any(axis=1).sum(),
    )
    assert tuple(result) == (
        *counts,
        num_redundant_pairs,
        num_redundant_pairs > 0,
        dims_90,
        dims_90 < 6,
    )
    version = Output(spark, tmp_path).current()
    expected_sizes = {
        "columns": 16,
        "outliers": 16,
        "correlations": 160,
        "mutual_information": 48,
        "spectrum": 12,
    }
    assert {
        name: len(pd.read_parquet(version.path(name))) for name in expected_sizes
    } == expected_sizes
    assert all(
        map(version.has, ["histograms", "densities", "redundant_pairs", "components"])
    )


def test_dataset_study_cleans_up_staged_samples(spark, tmp_path, scratch_bytes):
    samples = pd.DataFrame(
        np.random.default_rng(0).normal(size=(300, 16)), columns=X + Y
    )
    samples.rename_axis("sample_id").reset_index().to_parquet(
        tmp_path / "labelled_samples.parquet"
    )
    assert (
        profiles.numeric_dataset_study(spark, str(tmp_path), tmp_path / "study")
        .first()
        .n_rows
        == 300
    )
    assert scratch_bytes() == 0
