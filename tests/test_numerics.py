"""Property tests for in-memory numerical routines that do not need a Spark session."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.functions.quasi_newton import QuasiNewton
from foldwise.models.linear import Design, LinearSetting, solve
from foldwise.models.validation import CurveCuts
from foldwise.operators.moments import Moments, compute_moments
from tests import brute_force

deterministic_settings = settings(
    max_examples=100, deadline=None, database=None, derandomize=True
)


@deterministic_settings
@given(st.lists(st.integers(1, 30), min_size=1, max_size=6))
def test_merging_moments_is_numerically_stable_for_large_means(sizes):
    values = np.random.default_rng(sizes).normal(
        [0, 1e8, 0.1], [1, 1, 0], (sum(sizes), 3)
    )
    merged = Moments.merged(
        Moments(*compute_moments(chunk))
        for chunk in np.split(values, np.cumsum(sizes)[:-1])
    )
    np.testing.assert_allclose(
        merged.scatter / merged.count, np.cov(values.T, bias=True), atol=1e-6
    )
    assert (merged.mean[2], merged.variance[2]) == (0.1, 0)


@deterministic_settings
@given(st.integers(5, 300))
def test_learning_curve_splits_train_on_first_rows_outside_each_fold(num_rows):
    curve = CurveCuts.over(num_rows)
    segment_ids = np.searchsorted(curve.edges, range(num_rows), side="right")
    for _, train_size, splits in curve.points:
        for split, fold in zip(splits, np.array_split(range(num_rows), 5), strict=True):
            assert (
                np.flatnonzero(np.isin(segment_ids, split.held_out)).tolist()
                == fold.tolist()
            )
            assert (
                np.flatnonzero(np.isin(segment_ids, split.fitted)).tolist()
                == np.delete(range(num_rows), fold)[:train_size].tolist()
            )


@pytest.mark.parametrize("rows", [1, 3, 200])
def test_linear_solvers_handle_collinear_and_constant_features(rows):
    a, b, noise = np.random.default_rng(0).normal(size=(3, rows))
    x = np.column_stack([a, 3 * a + 1, a + b / 100, b, np.full(rows, 0.1)])
    y = 2 * a - b + noise
    design = Design.standardised(
        Moments(*compute_moments(np.column_stack([x, y]))), width=5
    )
    least_squares, lasso = solve(
        design, [LinearSetting("ols"), LinearSetting("lasso", 0.01)]
    )[:, 0].T
    z = brute_force.fit_standardiser(x)(x)
    np.testing.assert_allclose(
        least_squares, brute_force.fit_ridge_weights(z, y, 0), atol=1e-8
    )
    neg_gradient = z.T @ (y - y.mean() - z @ lasso) / rows
    np.testing.assert_allclose(
        neg_gradient,
        np.where(lasso, 0.01 * np.sign(lasso), neg_gradient.clip(-0.01, 0.01)),
        atol=1e-8,
    )


def test_quasi_newton_solves_batch_of_differently_scaled_problems():
    curvature = np.outer([1, 10, 100], [0.01, 1, 1000])
    optimum = np.arange(9.0).reshape(3, 3)
    optimiser = QuasiNewton(np.zeros((3, 3)))
    for _ in range(60):
        offset = optimiser.trial - optimum
        optimiser.tell((curvature * offset**2).sum(axis=0) / 2, curvature * offset)
    np.testing.assert_allclose(optimiser.best, optimum, atol=1e-6)
