"""Moving between Arrow batches and NumPy arrays inside tasks."""

import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def to_vector(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """One column as a NumPy array."""
    return batch.column(name).to_numpy(zero_copy_only=False)


def to_matrix(batch: pa.RecordBatch | pa.Table, names: Sequence[str]) -> np.ndarray:
    """Numeric columns as a row-major double matrix, with NaN for null."""
    return np.column_stack([to_vector(batch, name) for name in names]).astype(
        float, copy=False
    )


def list_to_matrix(
    batch: pa.RecordBatch | pa.Table, name: str, width: int
) -> np.ndarray:
    """A column of arrays of equal ``width`` as a double matrix."""
    column = batch.column(name)
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return (
        lists.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float, copy=False)
        .reshape(len(lists), width)
    )


def matrix_to_list(matrix: np.ndarray) -> pa.ListArray:
    """A matrix as a column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    """Python rows as an Arrow table, with null for NaN."""
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    arrays = [
        pa.array(values, field.type, from_pandas=True)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.Table.from_arrays(arrays, schema=schema)


def chunk_slices(length: int, size: int) -> Iterator[slice]:
    """Consecutive slices that keep temporary arrays small."""
    size = max(1, size)
    return (slice(start, min(start + size, length)) for start in range(0, length, size))


def members(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct integer label with the positions that hold it."""
    order = np.argsort(labels, kind="stable")
    found, starts = np.unique(labels[order], return_index=True)
    return zip(found.tolist(), np.split(order, starts[1:]))


def _find_group_starts(
    rows: pa.RecordBatch | pa.Table, keys: Sequence[str]
) -> np.ndarray:
    values = np.column_stack([to_vector(rows, key) for key in keys])
    return np.flatnonzero(np.append(True, (values[1:] != values[:-1]).any(axis=1)))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, list[slice]]]:
    """Regroup batches that are sorted by integer ``keys`` into tables of whole runs, with the slice of each run.

    Many small groups then share one conversion to NumPy, and no more than a batch and a run are held.
    """

    def with_runs(parts: list[pa.RecordBatch]) -> tuple[pa.Table, list[slice]]:
        table = pa.Table.from_batches(parts).combine_chunks()
        bounds = [*_find_group_starts(table, keys).tolist(), len(table)]
        return table, list(itertools.starmap(slice, itertools.pairwise(bounds)))

    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        before = held[-1][-1:] if held else batch[:1]
        last_start = (
            _find_group_starts(pa.Table.from_batches([before, batch]), keys)[-1] - 1
        )
        if last_start >= 0:
            yield with_runs([*held, batch[:last_start]])
            held = []
        held.append(batch[max(last_start, 0) :])
    if held:
        yield with_runs(held)


def monomial_terms(
    width: int, degree: int, interactions_only: bool = False
) -> list[tuple[int, ...]]:
    """The factors of every monomial, lowest degree first and then by factor."""
    choose = (
        itertools.combinations
        if interactions_only
        else itertools.combinations_with_replacement
    )
    return [
        term for size in range(1, degree + 1) for term in choose(range(width), size)
    ]


def monomials(
    x: np.ndarray, degree: int, interactions_only: bool = False
) -> np.ndarray:
    """The monomials of each row, in the order of ``monomial_terms``."""
    place = {
        term: at
        for at, term in enumerate(monomial_terms(x.shape[1], degree, interactions_only))
    }
    products = np.empty((len(place), len(x)))
    products[: x.shape[1]] = x.T
    for term, at in place.items():
        if len(term) > 1:
            np.multiply(
                products[place[term[:-1]]], products[term[-1]], out=products[at]
            )
    return products.T
