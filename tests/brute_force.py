"""Single-machine reference implementations of the models, used to validate the Spark jobs."""

import numpy as np
import pandas as pd

from tests.tables import P, X, Y


def mee(predicted, actual) -> float:
    return np.linalg.norm(np.asarray(predicted) - np.asarray(actual), axis=1).mean()


def mse(predicted, actual) -> float:
    return ((np.asarray(predicted) - np.asarray(actual)) ** 2).mean()


def r2(predicted, actual) -> float:
    return np.mean(
        1
        - ((np.asarray(predicted) - np.asarray(actual)) ** 2).mean(axis=0)
        / np.var(actual, axis=0)
    )


def relative_test_error(predictions: pd.DataFrame, rows: pd.DataFrame) -> float:
    """Return the test error relative to a baseline that predicts the development set mean."""
    test = rows[rows.test].merge(
        predictions, on="sample_id", how="left", validate="1:1"
    )
    return mee(test[P], test[Y]) / mee(test[Y], [rows[~rows.test][Y].mean()])


def fit_standardiser(x):
    x = np.asarray(x)
    mean, std = np.where(
        np.ptp(x, axis=0) > 0,
        [x.mean(axis=0), x.std(axis=0)],
        [x[0], np.ones(x.shape[1])],
    )
    return lambda rows: (np.asarray(rows) - mean) / std


def principal_axes(z: np.ndarray) -> np.ndarray:
    axes = np.linalg.svd(z, full_matrices=False)[2].T
    return axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(axes.shape[1])])


def fit_ridge_weights(z: np.ndarray, y, alpha: float) -> np.ndarray:
    y, n_features = np.asarray(y), z.shape[1]
    padded = np.concatenate([y - y.mean(axis=0), np.zeros((n_features, *y.shape[1:]))])
    return np.linalg.lstsq(
        np.vstack([z, np.sqrt(alpha) * np.eye(n_features)]), padded, rcond=1e-9
    )[0]


def fit_linear_model(rows: pd.DataFrame, setting):
    """Fit a model and return its prediction function. L1 penalties use coordinate descent and need ``components``."""
    family, alpha, l1_ratio, components = setting
    scale = fit_standardiser(rows[X])
    y = rows[Y].to_numpy()
    axes = (
        principal_axes(scale(rows[X]))[:, :components] if components else np.eye(len(X))
    )
    z = scale(rows[X]) @ axes
    if family in ("ols", "ridge"):
        weights = fit_ridge_weights(z, y, alpha or 0)
    else:
        l1_ratio, weights = l1_ratio or 1, np.zeros((z.shape[1], len(Y)))
        for i, column in enumerate(z.T):
            residual_cov = column @ (y - y.mean(axis=0) - z @ weights) / len(z)
            soft_thresholded = np.sign(residual_cov) * np.maximum(
                np.abs(residual_cov) - alpha * l1_ratio, 0
            )
            weights[i] = soft_thresholded / max(
                column @ column / len(z) + alpha * (1 - l1_ratio), 1e-12
            )
    return lambda new_rows: scale(new_rows[X]) @ axes @ weights + y.mean(axis=0)


def compute_feature_ranges(x) -> np.ndarray:
    ranges = np.ptp(np.asarray(x), axis=0)
    return np.where(ranges > 0, ranges, 1)


def nearest(
    queries, points, k: int, scale=1.0, power=2
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the k nearest neighbours, breaking ties by lowest index."""
    points = np.ascontiguousarray(points)
    distances = np.array(
        [
            np.linalg.norm((query - points) / scale, power, axis=1)
            for query in np.asarray(queries)
        ]
    )
    indices = distances.argsort(axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def average_neighbour_targets(
    targets: np.ndarray, distances: np.ndarray, weighting: str
) -> np.ndarray:
    weights = np.ones_like(distances)
    if weighting == "distance":
        weights = np.where(
            distances[:, :1] == 0, distances == 0, 1 / np.maximum(distances, 1e-300)
        )
    return (targets * weights[..., None]).sum(axis=1) / weights.sum(
        axis=1, keepdims=True
    )


def predict_leave_one_out(
    rows: pd.DataFrame, k: int, weighting: str, power=2
) -> np.ndarray:
    x = rows[X].to_numpy()
    y = rows[Y].to_numpy()
    predicted = []
    for i in range(len(rows)):
        train_indices = np.delete(np.arange(len(rows)), i)
        neighbours, distances = nearest(
            x[[i]], x[train_indices], k, compute_feature_ranges(x[train_indices]), power
        )
        predicted.append(
            average_neighbour_targets(
                y[train_indices][neighbours], distances, weighting
            )[0]
        )
    return np.array(predicted)
