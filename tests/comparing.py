"""Helpers for comparing results regardless of row order and for running the jobs' SQL statements."""

import re
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that rounding cannot change the order of distinct keys."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_rows(actual).columns, _sort_rows(expected).columns
    ):
        assert (
            actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
        ), name
        if pa.types.is_nested(actual_col.type):
            assert (
                pc.list_value_length(actual_col).to_pylist()
                == pc.list_value_length(expected_col).to_pylist()
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-8,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def read_submission(folder: str) -> pd.DataFrame:
    """Read a submission's predictions indexed by ID, validating its headers, number format and row order."""
    files = [
        file
        for file in sorted(Path(folder).glob("*.csv"))
        if len(file.read_text().splitlines()) > 1
    ]
    for file in files:
        assert re.fullmatch(
            r"ID,TARGET_x,TARGET_y,TARGET_z,TARGET_w\n(\d+(,-?\d+\.\d{9}){4}\n)+",
            file.read_text(),
        )
    submission = pd.concat(pd.read_csv(file, index_col="ID") for file in files)
    assert submission.index.is_monotonic_increasing
    return submission


def get_executed_plan(df) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
