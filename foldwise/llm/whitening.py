"""Embedding whitening, using mixed-precision eigenvector refinement (Ogita and Aishima, 2018 and 2019).

Each task centres its vectors before multiplying them, and the partial covariances are merged by tree aggregation, so a
large common offset causes no loss of accuracy. Eigenvectors of the merged matrix are computed in single precision and
refined in double precision using only matrix products. Refinement cannot separate close eigenvalues, so each such
*cluster* is shifted to zero, which increases its relative gaps, and solved recursively as a smaller problem.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from foldwise.functions.expressions import INFINITY, number, numbers, quoted
from foldwise.llm.words import sizes_to_bounds
from foldwise.operators.moments import (
    EMPTY_MOMENTS,
    VARIANCE_TOLERANCE,
    Moments,
    compute_moments,
    merge_moments,
)
from foldwise.operators.partials import tree_aggregate
from foldwise.runtime import create_small_dataframe, stage

# Eigenvalues are clustered unless their gap is at least this multiple of the single-precision solver's error.
SEPARATION_FACTOR = 100
MAX_REFINEMENT_STEPS = 12


def _evaluate_eigenvectors(
    matrix: np.ndarray, eigvecs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the eigenvalue estimates, the matrix in the ``eigvecs`` basis, and the orthonormality error."""
    projected = eigvecs.T @ matrix @ eigvecs
    ortho_error = np.eye(len(eigvecs)) - eigvecs.T @ eigvecs
    return (
        np.diag(projected) / (1 - np.diag(ortho_error)),
        (projected + projected.T) / 2,
        ortho_error,
    )


def compute_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    """Return double-precision unit eigenvectors of a symmetric matrix as columns, in ascending eigenvalue order."""
    if not matrix.any():
        return np.eye(len(matrix))
    matrix = matrix / np.abs(matrix).max()
    eigvecs = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(np.float64)
    eigvals, projected, ortho_error = _evaluate_eigenvectors(matrix, eigvecs)
    error = np.linalg.norm(projected - np.diag(eigvals), 2) + np.abs(
        eigvals
    ).max() * np.linalg.norm(ortho_error, 2)
    min_gap = max(2 * SEPARATION_FACTOR * error, float(np.finfo(np.float32).eps))
    cluster_ids = np.cumsum(np.diff(eigvals, prepend=eigvals[0]) > min_gap)
    separated = cluster_ids[:, None] != cluster_ids
    prev_norm = np.inf
    for _ in range(MAX_REFINEMENT_STEPS):
        step = np.divide(
            projected + ortho_error * eigvals,
            eigvals - eigvals[:, None],
            out=ortho_error / 2,
            where=separated,
        )
        eigvecs = eigvecs + eigvecs @ step
        eigvals, projected, ortho_error = _evaluate_eigenvectors(matrix, eigvecs)
        if (step_norm := np.abs(step).max()) >= prev_norm / 2:
            break
        prev_norm = step_norm
    for cluster_id in np.flatnonzero(np.bincount(cluster_ids) > 1):
        idx = np.flatnonzero(cluster_ids == cluster_id)
        block = projected[np.ix_(idx, idx)]
        eigvecs[:, idx] = eigvecs[:, idx] @ compute_eigenvectors(
            block - np.median(np.diag(block)) * np.eye(len(idx))
        )
    return eigvecs


def _extract_valid_vectors(
    vectors: pa.Array, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the vectors with exactly ``dim`` entries, all finite, and those vectors as a float64 matrix."""
    is_valid = pc.list_value_length(vectors).fill_null(-1).to_numpy() == dim
    entries = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    matrix = entries.astype(np.float64).reshape(is_valid.sum(), dim)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, matrix[is_finite]


def vector_moments(vectors: DataFrame, column: str) -> Moments:
    """Compute the moments of the finite vectors of the most common dimension. Ties go to the larger dimension."""
    dim_counts = (
        vectors.selectExpr(f"size({quoted(column)}) AS width")
        .filter("width > 0")
        .groupBy("width")
        .count()
    )
    if not (
        most_common := dim_counts.orderBy(F.desc("count"), F.desc("width")).first()
    ):
        return Moments(*EMPTY_MOMENTS)
    dim = most_common["width"]

    def map_batch(batch):
        if len(matrix := _extract_valid_vectors(batch[0], dim)[1]):
            yield 0, compute_moments(matrix)

    return Moments(
        *tree_aggregate(vectors.select(quoted(column)), map_batch, merge_moments).get(
            0, EMPTY_MOMENTS
        )
    )


@dataclass(frozen=True)
class Whitening:
    """Whitening model: the ``mean`` of ``count`` vectors and the eigendecomposition of their population covariance.

    ``variances`` holds the eigenvalues in descending order. ``axes`` holds the eigenvectors as columns, signed so that
    each one's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary orthonormal basis.
    """

    SCHEMA = (
        "count bigint, mean double, variance double, axis array<double>, component int"
    )

    count: int
    mean: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, column: str = "embedding") -> "Whitening":
        """Fit the model on all valid vectors, including duplicates. Other columns are ignored.

        A vector is invalid if it is null, contains a null, NaN or infinity, or does not have the most common dimension.
        If there are no valid vectors, as in an empty table, the model has no components.
        """
        if not (moments := vector_moments(vectors, column)):
            return cls(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)))
        covariance = moments.scatter / moments.count
        axes = compute_eigenvectors(covariance)
        variances = _evaluate_eigenvectors(covariance, axes)[0]
        variances[variances <= VARIANCE_TOLERANCE * variances.max()] = 0
        axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(axes))])
        order = np.argsort(-variances, kind="stable")
        return cls(moments.count, moments.mean, variances[order], axes[:, order])

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if the total variance is 0."""
        return self.variances / (self.variances.sum() or 1)

    def transform(
        self,
        column: Column | str = "embedding",
        components: int | None = None,
        zca: bool = False,
    ) -> Column:
        """Whiten a vector column using the leading ``components`` (all by default). Invalid vectors become null.

        Zero-variance components are set to 0. With ``zca``, the result is rotated back to the original coordinates.
        """
        mean = self.mean
        axes = self.axes[:, :components]
        stddevs = np.sqrt(self.variances[:components])
        weights = np.divide(axes, stddevs, out=np.zeros_like(axes), where=stddevs > 0)
        weights, is_fitted = weights @ axes.T if zca else weights, self.count > 0

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            is_valid, matrix = _extract_valid_vectors(vectors, len(mean))
            offsets = sizes_to_bounds(is_valid * weights.shape[1]).astype(np.int32)
            nulls = pa.array(~(is_valid & is_fitted))
            return pa.ListArray.from_arrays(
                offsets, ((matrix - mean) @ weights).ravel(), mask=nulls
            )

        return whiten(column)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the model as one row per component. Row ``i`` also stores the mean of input dimension ``i``."""
        rows = enumerate(zip(self.mean, self.variances, self.axes.T.tolist()), start=1)
        return create_small_dataframe(
            spark,
            ((self.count, *row, component) for component, row in rows),
            self.SCHEMA,
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "Whitening":
        rows = model_df.orderBy("component").collect()
        mean, variances, axes = (
            np.array([row[name] for row in rows])
            for name in ("mean", "variance", "axis")
        )
        return cls(
            rows[0]["count"] if rows else 0,
            mean,
            variances,
            axes.reshape(len(rows), len(rows)).T,
        )


def _scaled_deviation(vectors: DataFrame, count: int) -> Column:
    """Return the squared norm of ``count * embedding - sum(embeddings)``. Exact for integers; null on overflow."""
    dtype = (
        "bigint"
        if isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType)
        else "double"
    )
    entries = F.col("embedding").cast(f"array<{dtype}>")
    totals = (
        vectors.select(F.posexplode(entries))
        .groupBy("pos")
        .agg(F.try_sum("col"))
        .collect()
    )
    sums = F.lit([total for _, total in sorted(totals)]).cast(f"array<{dtype}>")
    diffs = F.zip_with(
        entries,
        sums,
        lambda entry, total: F.try_subtract(F.try_multiply(entry, F.lit(count)), total),
    )
    return F.aggregate(
        diffs,
        F.lit(0).cast(dtype),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )


def whitening_report(vectors: DataFrame, components: int) -> DataFrame:
    """Whiten a table of ``vec_id`` and ``embedding``, returning one row per valid vector and leading ``component``.

    Each row has the ``whitened`` value, the ``explained`` variance ratio, the valid vector count ``n``, the vector's
    ``deviation`` (``n**2`` times its squared distance from the mean), and ``identity_error``: the maximum absolute
    difference between the recomputed covariance of the whitened values and the identity matrix.
    """
    model = Whitening.fit(vectors)
    is_finite = f"forall(embedding, entry -> abs(double(entry)) < {INFINITY})"
    valid_df = vectors.select("vec_id", "embedding").filter(
        f"size(embedding) = {len(model.mean) or 'NULL'} AND {is_finite}"
    )
    deviation = _scaled_deviation(valid_df, model.count).alias("deviation")
    whitened_df = stage(
        valid_df.select(
            "vec_id", deviation, model.transform(components=components).alias("values")
        )
    )
    moments = vector_moments(whitened_df, "values")
    identity_error = (
        np.abs(moments.scatter / moments.count - np.eye(len(moments.mean))).max()
        if moments
        else None
    )
    return whitened_df.selectExpr(
        "vec_id", "deviation", "posexplode(values) AS (at, whitened)"
    ).selectExpr(
        "vec_id",
        "at + 1 AS component",
        f"{model.count}L AS n",
        "deviation",
        "whitened",
        f"double({numbers(model.explained[:components])}[at]) AS explained",
        f"{number(identity_error)} AS identity_error",
    )
