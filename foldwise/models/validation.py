"""Single-pass scoring of multiple models on their training and validation rows, and splits for learning curves."""

import bisect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from foldwise.functions.expressions import bucket_index
from foldwise.models.shards import Block, DataSplit, Shards
from foldwise.operators.moments import Moments
from foldwise.operators.splits import FOLDS

LEARNING_CURVE_STEPS = range(1, 11)


@dataclass(frozen=True)
class ErrorMetrics:
    """Errors indexed by ``[fit, variant]``, or ``[fit, target, variant]`` for ``target_*``. NaN if there are no rows."""

    mee: np.ndarray
    target_mae: np.ndarray
    target_mse: np.ndarray

    @property
    def mae(self) -> np.ndarray:
        return self.target_mae.mean(axis=1)

    @property
    def mse(self) -> np.ndarray:
        return self.target_mse.mean(axis=1)


def r_squared(target_mse: np.ndarray, moments: Moments) -> np.ndarray:
    """Return each variant's R-squared, averaged over targets, from MSEs indexed by ``[target, variant]``.

    The targets must be the last columns of ``moments``. A constant target scores 1 if predicted exactly, otherwise 0.
    """
    if not moments:
        return np.full(target_mse.shape[1], np.nan)
    variance = moments.variance[-len(target_mse) :, None]
    return np.where(
        variance > 0,
        1 - target_mse / np.where(variance > 0, variance, 1),
        target_mse == 0,
    ).mean(axis=0)


def _sum_errors(
    block: Block, fit: tuple[DataSplit, Callable], chunk_rows: int
) -> np.ndarray:
    """Sum errors by ``[train/validation, metric, target, variant]``. The Euclidean error is repeated for each target."""
    split, predict = fit
    sums = np.zeros((2, 3, *predict(block.x[:1]).shape[1:]))
    for (euclidean, absolute, squared), groups in zip(
        sums, (split.fitted, split.held_out)
    ):
        for x, y in block.pieces(groups, chunk_rows):
            residuals = predict(x)
            residuals -= y[:, :, None]
            absolute += np.abs(residuals, out=residuals).sum(axis=0)
            residuals *= residuals
            euclidean += np.sqrt(residuals.sum(axis=1)).sum(axis=0)
            squared += residuals.sum(axis=0)
    return sums


def score_fits(
    shards: Shards, fits: Sequence[tuple[DataSplit, Callable]], chunk_rows: int = 256
) -> tuple[ErrorMetrics, ErrorMetrics]:
    """Return training and validation errors for each split's model. Models must output ``[row, target, variant]``."""
    sums = np.array(shards.total(partial(_sum_errors, chunk_rows=chunk_rows), fits))
    counts = [
        [
            shards.rows.count(groups) or np.nan
            for groups in (split.fitted, split.held_out)
        ]
        for split, _ in fits
    ]
    means = sums / np.array(counts)[:, :, None, None, None]
    return tuple(
        ErrorMetrics(means[:, subset, 0, 0], means[:, subset, 1], means[:, subset, 2])
        for subset in (0, 1)
    )


def rank_trials(errors: np.ndarray) -> np.ndarray:
    """Return zero-based trial indices sorted by ascending error rounded to six decimals. Ties keep trial order."""
    return np.argsort(np.round(errors, 6), kind="stable")


def places(errors: np.ndarray) -> np.ndarray:
    """Return each trial's one-based rank according to ``rank_trials``."""
    return np.argsort(rank_trials(errors)) + 1


@dataclass(frozen=True)
class CurveCuts:
    """Splits of increasing training size for a cross-validated learning curve, based on zero-based row positions.

    Folds are contiguous, and each training set consists of the first rows outside its validation fold. Every set is
    a union of the same few position buckets, so the rows only need to be grouped once for the whole curve.
    """

    edges: list[int]
    points: list[tuple[int, int, list[DataSplit]]]

    @classmethod
    def over(cls, num_rows: int, folds: int = FOLDS) -> "CurveCuts":
        """Build the splits. Each point holds the training fraction in tenths, its row count and one split per fold."""
        starts = [
            fold * (num_rows // folds) + min(fold, num_rows % folds)
            for fold in range(folds + 1)
        ]
        spans = list(zip(starts, starts[1:]))
        train_sizes = {
            tenths: size
            for tenths in LEARNING_CURVE_STEPS
            if num_rows >= folds and (size := (num_rows - starts[1]) * tenths // 10)
        }

        def get_train_end(size: int, start: int, stop: int) -> int:
            return size if size <= start else size + stop - start

        edges = sorted(
            {
                *starts[1:],
                *(
                    get_train_end(size, *span)
                    for size in train_sizes.values()
                    for span in spans
                ),
            }
        )

        def make_split(size: int, start: int, stop: int) -> DataSplit:
            held_out = range(bisect.bisect(edges, start), bisect.bisect(edges, stop))
            candidate_buckets = range(
                bisect.bisect(edges, get_train_end(size, start, stop))
            )
            return DataSplit(
                tuple(bucket for bucket in candidate_buckets if bucket not in held_out),
                tuple(held_out),
            )

        return cls(
            edges,
            [
                (tenths, size, [make_split(size, *span) for span in spans])
                for tenths, size in train_sizes.items()
            ],
        )

    def group_sql(self, position: str) -> str:
        return bucket_index(position, self.edges)
