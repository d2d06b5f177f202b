"""Numeric feature transforms. Each is fitted with a single aggregation and applied as a stateless projection."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.arrays import (
    chunk_slices,
    list_to_matrix,
    matrix_to_list,
    monomials,
)
from foldwise.functions.expressions import (
    finite_or_null,
    join_column_names,
    number,
    quoted,
    schema_fragment,
)
from foldwise.operators.moments import Moments
from foldwise.operators.profiling import NumericProfile, unpivot_finite_values
from foldwise.operators.quantiles import column_quartiles
from foldwise.roles import require_columns
from foldwise.runtime import create_small_dataframe


def _replace(frame: DataFrame, changes: dict[str, str], *extra: str) -> DataFrame:
    require_columns(frame, changes)
    return frame.selectExpr(
        *(
            f"{changes.get(name, quoted(name))} AS {quoted(name)}"
            for name in frame.columns
        ),
        *extra,
    )


def extremes(
    frame: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float | None, float | None]]:
    """Return the minimum and maximum finite value of each column."""
    min_max_exprs = (
        f"struct(min({finite_or_null(name)}), max({finite_or_null(name)}))"
        for name in columns
    )
    return dict(zip(columns, map(tuple, frame.selectExpr(*min_max_exprs).first())))


@dataclass(frozen=True)
class Scaling:
    """Scales each column as ``(value - centre) / spread``, treating a spread of 0 as 1.

    Non-finite values become null, as do all values of a column that had no finite training values.
    """

    statistics: dict[str, tuple[float | None, float | None]]

    @classmethod
    def standard(cls, frame: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Fit a scaler using the mean and population standard deviation."""
        rows = NumericProfile(frame, columns).per_column()
        return cls(
            {
                name: (row.mean, row.variance and row.variance**0.5)
                for name, row in zip(columns, rows)
            }
        )

    @classmethod
    def minmax(cls, bounds: dict[str, tuple]) -> "Scaling":
        """Build a min-max scaler from the output of ``extremes``. Out-of-range values are not clipped."""
        return cls(
            {
                name: (low, None if low is None else high - low)
                for name, (low, high) in bounds.items()
            }
        )

    @classmethod
    def robust(cls, frame: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Fit a scaler using the exact median and interquartile range."""
        rows = column_quartiles(unpivot_finite_values(frame, columns)).collect()
        statistics = {
            columns[row["column"]]: (row["median"], row["q3"] - row["q1"])
            for row in rows
        }
        return cls({name: statistics.get(name, (None, None)) for name in columns})

    def only(self, columns: Sequence[str]) -> "Scaling":
        return Scaling({name: self.statistics[name] for name in columns})

    def transform(self, frame: DataFrame) -> DataFrame:
        return _replace(
            frame,
            {
                name: f"({finite_or_null(name)} - {number(centre)}) / {number(spread or 1)}"
                for name, (centre, spread) in self.statistics.items()
            },
        )

    def restore(self, frame: DataFrame) -> DataFrame:
        """Map scaled columns back to their original units."""
        return _replace(
            frame,
            {
                name: f"{quoted(name)} * {number(spread or 1)} + {number(centre)}"
                for name, (centre, spread) in self.statistics.items()
            },
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = ((name, *stats) for name, stats in self.statistics.items())
        return create_small_dataframe(
            spark, rows, "column_name string, centre double, spread double"
        )

    @classmethod
    def from_frame(cls, frame: DataFrame) -> "Scaling":
        return cls({name: (centre, spread) for name, centre, spread in frame.collect()})


def find_non_negative_columns(frame: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns whose minimum finite value exists and is at least 0."""
    return [
        name
        for name, (low, _) in extremes(frame, columns).items()
        if low is not None and low >= 0
    ]


def log_transform(
    frame: DataFrame, columns: Sequence[str], chosen: Sequence[str]
) -> DataFrame:
    """Apply ``ln(1 + value)`` to the ``chosen`` subset of ``columns``.

    Adds ``rejected``, the number of chosen values in each row that are -1 or less.
    """
    changes = {
        name: (
            f"log1p({finite_or_null(name)})" if name in chosen else finite_or_null(name)
        )
        for name in columns
    }
    rejected_count = " + ".join(
        ["0", *(f"if({finite_or_null(name)} <= -1, 1, 0)" for name in chosen)]
    )
    return _replace(frame, changes, f"{rejected_count} AS rejected")


def polynomial_features(
    columns: Sequence[str], degree: int, interactions_only: bool = False
) -> Column:
    """Return an array column of all monomials up to ``degree``, or only the products of distinct columns.

    Uses an Arrow UDF because the generated code for hundreds of products is too large for the JVM to compile.
    """

    @F.arrow_udf("array<double>")
    def expand(vectors: pa.Array) -> pa.Array:
        values = list_to_matrix(pa.table({"vector": vectors}), "vector", len(columns))
        return matrix_to_list(monomials(values, degree, interactions_only))

    return expand(F.expr(f"array({join_column_names(columns)})"))


@dataclass(frozen=True)
class AffineMap:
    """The transform ``(x - centre) @ weights + offset``, which can combine scaling, projection and a linear model."""

    SCHEMA = "centre array<double>, weights array<array<double>>, offset array<double>"

    centre: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def principal_components(cls, moments: Moments, components: int) -> "AffineMap":
        """Build a PCA transform that standardises, then projects onto the leading principal axes without whitening."""
        axes = moments.principal_axes()[1][:, :components]
        return cls(
            moments.mean, axes / moments.deviation[:, None], np.zeros(axes.shape[1])
        )

    @classmethod
    def standardising(cls, moments: Moments) -> "AffineMap":
        return cls(
            moments.mean, np.diag(1 / moments.deviation), np.zeros(len(moments.mean))
        )

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre) @ self.weights + self.offset

    def transform(
        self, frame: DataFrame, inputs: Sequence[str], outputs: Sequence[str]
    ) -> DataFrame:
        """Add ``outputs`` using native SQL expressions, null where any input is not finite. Supports streaming."""
        require_columns(frame, inputs)
        centres = enumerate(zip(inputs, self.centre, strict=True))
        centred_exprs = (
            f"{finite_or_null(name)} - {number(centre)} AS _input{i}"
            for i, (name, centre) in centres
        )
        weighted_sums = (
            " + ".join(
                [
                    *(
                        f"_input{i} * {number(weight)}"
                        for i, weight in enumerate(weights)
                    ),
                    number(offset),
                ]
            )
            for weights, offset in zip(self.weights.T, self.offset, strict=True)
        )
        output_exprs = (
            f"{expr} AS {quoted(name)}"
            for expr, name in zip(weighted_sums, outputs, strict=True)
        )
        return frame.selectExpr("*", *centred_exprs).selectExpr(
            *map(quoted, frame.columns), *output_exprs
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark, [(self.centre, self.weights.tolist(), self.offset)], self.SCHEMA
        )

    @classmethod
    def from_frame(cls, frame: DataFrame) -> "AffineMap":
        return cls(*(np.array(values, dtype=float) for values in frame.first()))


def explained_variance_spectrum(
    moments: Moments, target_ratio: float = 0.9
) -> list[tuple[int, float, float, int]]:
    """Return (component, explained variance ratio, cumulative ratio, components needed for ``target_ratio``) rows."""
    if not moments or not moments.variance.any():
        return []
    variances = moments.principal_axes()[0]
    ratios = variances / variances.sum()
    cumulative = np.cumsum(variances) / np.cumsum(variances)[-1]
    min_components = int(np.argmax(cumulative >= target_ratio - 1e-12)) + 1
    return [
        (i + 1, ratios[i], cumulative[i], min_components) for i in range(len(ratios))
    ]


def apply_model(
    frame: DataFrame,
    inputs: Sequence[str],
    outputs: Sequence[str],
    model: Callable | None,
) -> DataFrame:
    """Add the prediction columns ``outputs`` using a model that maps an input matrix to an output matrix.

    Predictions are null for rows with a non-finite input, and for all rows if ``model`` is None.
    """
    require_columns(frame, inputs)

    @F.arrow_udf(f"struct<{schema_fragment(outputs)}>")
    def predict(vectors: pa.Array) -> pa.Array:
        x = list_to_matrix(pa.table({"vector": vectors}), "vector", len(inputs))
        valid_indices = np.flatnonzero(np.isfinite(x).all(axis=1) & (model is not None))
        predicted = np.full((len(outputs), len(x)), np.nan)
        for chunk in chunk_slices(len(valid_indices), 10_000):
            predicted[:, valid_indices[chunk]] = model(x[valid_indices[chunk]]).T
        return pa.StructArray.from_arrays(
            [pa.array(column, from_pandas=True) for column in predicted], list(outputs)
        )

    scored = frame.withColumn(
        "_predicted", predict(F.expr(f"array({join_column_names(inputs)})"))
    )
    return scored.select(*map(quoted, frame.columns), "_predicted.*")
