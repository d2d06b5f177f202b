import math

import numpy as np
import pytest

from foldwise.llm import jobs
from foldwise.llm.whitening import Whitening, compute_eigenvectors, whitening_report
from foldwise.runtime import create_small_dataframe
from foldwise.sources.outputs import Output
from tests.llm.texts import read, add_conflicting_columns

SPECTRA = {
    "separated": np.arange(1.0, 41),
    "clusters within clusters": np.concatenate(
        [1 + 1e-9 * np.arange(5), 1 + 1e-5 + 1e-13 * np.arange(5), [2, 3, 4]]
    ),
    "repeated": np.repeat([0.0, 1, 5], 7),
    "all equal": np.full(9, 0.1),
    "graded": np.logspace(-14, 0, 50),
    "beyond single precision": 1e60 * np.arange(1.0, 6),
    "one": np.array([3.0]),
}


def vectors(spark, rows, element_type="double"):
    return add_conflicting_columns(
        create_small_dataframe(
            spark, rows, f"vec_id bigint, embedding array<{element_type}>"
        ).repartition(3)
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_refinement_reaches_double_precision(name):
    eigenvalues = SPECTRA[name]
    basis = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    matrix = basis * eigenvalues @ basis.T
    eigenvectors = compute_eigenvectors((matrix + matrix.T) / 2)
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), rtol=0, atol=5e-15
    )
    np.testing.assert_allclose(
        matrix @ eigenvectors,
        eigenvectors * eigenvalues,
        rtol=0,
        atol=5e-15 * eigenvalues.max(),
    )


def test_recovers_eigenvectors_when_eigenvalues_are_equal_in_float32():
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(4, 4))).Q
    matrix = basis * [1, 1 + 1e-9, 1 + 2e-9, 2] @ basis.T
    float32_eigenvectors = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors
    assert np.abs(np.abs(float32_eigenvectors.T @ basis) - np.eye(4)).max() > 0.1
    np.testing.assert_allclose(
        np.abs(compute_eigenvectors(matrix).T @ basis), np.eye(4), atol=1e-5
    )


def test_whitening_is_accurate_with_large_offset_and_duplicate_vectors(
    spark, scattered
):
    rng = np.random.default_rng(2)
    x = np.rint(rng.normal(size=(900, 6)) @ rng.normal(0, 50, (6, 6))).astype(int)
    x[::3] = x[0]
    report_pdf = whitening_report(
        vectors(spark, enumerate((x + 10**9).tolist()), "bigint"), 4
    ).toPandas()
    variances, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(x.T, bias=True))
    )
    expected = ((x - x.mean(axis=0)) @ eigenvectors / np.sqrt(variances))[:, :4]
    whitened = report_pdf.pivot(
        index="vec_id", columns="component", values="whitened"
    ).to_numpy()
    np.testing.assert_allclose(
        whitened * np.sign(whitened[1] * expected[1]), expected, atol=1e-7
    )
    np.testing.assert_allclose(
        report_pdf.groupby("component").explained.max(),
        (variances / variances.sum())[:4],
    )
    assert list(report_pdf.groupby("vec_id").deviation.max()) == list(
        ((900 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    )
    assert set(report_pdf.n) == {900} and report_pdf.identity_error.max() < 1e-8


def test_whitening_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1.0, 5.0]),
        (1, [1.0, 5.0]),
        (2, [-1.0, 5.0]),
        (None, [-1.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    vectors_df = vectors(spark, [*valid_rows, *enumerate(invalid_vectors, start=3)])
    whitened = dict(
        vectors_df.select("vec_id", Whitening.fit(vectors_df).transform()).collect()
    )
    assert whitened == {1: [1, 0], 2: [-1, 0], None: [-1, 0]} | dict.fromkeys(
        range(3, 10)
    )
    report = whitening_report(vectors_df, 8).where("vec_id = 2").collect()
    assert sorted(report) == [(2, 1, 4, 16, -1, 1, 1), (2, 2, 4, 16, 0, 0, 1)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, []), (3, [math.nan])]])
def test_no_valid_vectors_yields_nulls_and_empty_report(spark, rows):
    vectors_df = vectors(spark, rows)
    model = Whitening.from_frame(Whitening.fit(vectors_df).to_frame(spark))
    assert vectors_df.select(model.transform()).collect() == [(None,)] * len(rows)
    assert whitening_report(vectors_df, 8).collect() == []


def test_saved_model_supports_pca_and_zca_whitening(spark, data_dir, tmp_path):
    whitened = np.array(
        [
            row.embedding
            for row in jobs.whitened_embeddings(
                spark, data_dir, str(tmp_path)
            ).collect()
        ]
    )
    np.testing.assert_allclose(np.cov(whitened.T, bias=True), np.eye(64), atol=1e-12)
    model = Whitening.from_frame(Output(spark, str(tmp_path)).current().read("model"))
    x = np.stack(read(data_dir, "embeddings").sort_values("vec_id").embedding).astype(
        float
    )
    variances, eigenvectors = np.linalg.eigh(np.cov(x.T, bias=True))
    zca_df = vectors(spark, enumerate(x.tolist())).select(
        "vec_id", model.transform(zca=True)
    )
    expected = (x - x.mean(axis=0)) @ (
        eigenvectors / np.sqrt(variances) @ eigenvectors.T
    )
    np.testing.assert_allclose(
        [values for _, values in sorted(zca_df.collect())], expected, atol=1e-11
    )
